"""Link texts whose five-word shingles agree to a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest: each tree is a trie of signatures, and texts
below one prefix are candidates. Prefixes are shortened from their full depth until a
pair at the threshold meets in some tree with the target probability. Candidates that
hang together form a neighbourhood, within which all pairs are then verified on their
shingles, in blocks of bounded size. So no list of candidate pairs is ever made, and a
much copied text costs one comparison with each different text, not one with each copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.components import connected_components
from terrace.llm.words import mix, signed, stored, text_slices, word_hashes

SHINGLE = 5
TREES = 40
FULL_DEPTH = 12
HASHES = 240
BLOCK_TEXTS = 512
BLOCK_WORDS = 1 << 19


def prefix_depth(threshold: float, recall: float, trees: int = TREES, depth: int = FULL_DEPTH) -> int:
    """The longest prefix by which a pair at the threshold meets in one of the trees with probability recall."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct shingle hashes of each row; a text under five words is one shingle, an empty one none."""
    words, bounds = word_hashes(data, offsets)
    n = max(len(words) - SHINGLE + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        rolled = rolled * np.uint64(0x9FB21C651E98DF25) + words[i:i + n]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= SHINGLE:
            sets.append(np.unique(rolled[start:end - SHINGLE + 1]))
        else:
            short = np.uint64(end - start)
            for word in words[start:end]:
                short = mix(np.array([short ^ word]))[0]
            sets.append(np.array([short] if end > start else [], np.uint64))
    return sets


def tree_keys(shingles: np.ndarray, depth: int, seed: int = 5) -> np.ndarray:
    """One key per tree: the first depth values of the text's signature in the tree's order."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, HASHES, np.uint32)
    orders = np.array([rng.permutation(HASHES)[:FULL_DEPTH] for _ in range(TREES)])
    signature = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        hashed = short[start:start + 1024, None] * factors ^ offsets
        hashed *= np.uint32(0x9E3779B1)
        signature = np.minimum(signature, hashed.min(axis=0))
    keys = np.arange(TREES, dtype=np.uint64)
    for values in signature[orders[:, :depth]].T:
        keys = mix(keys ^ values.astype(np.uint64))
    return keys


def sketch(texts: DataFrame, depth: int) -> DataFrame:
    """(text_key, n_shingles, keys) for rows of (text_key, text) that have words."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                sets = shingle_sets(data, offsets)
                some = [i for i, s in enumerate(sets) if len(s)]
                keys = np.concatenate([tree_keys(sets[i], depth) for i in some]) if some else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("text_key").take(pa.array(some, pa.int64())), pa.array([len(sets[i]) for i in some], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * TREES, pa.int32()), signed(keys))],
                    ["text_key", "n_shingles", "keys"])

    return texts.select("text_key", "text").mapInArrow(make, "text_key long, n_shingles long, keys array<long>")


def verify_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the texts of one pair of blocks: text_key, links (copies counted) and least linked text_key.

    rows: text_key, text, copies, block, left, right. With two blocks only pairs across them
    count, as pairs within a block have a group of their own.
    """
    data = pa.RecordBatch.from_arrays([pa.array(rows["text"], pa.large_string())], ["text"])
    sets = [s for _, part, offsets in text_slices(data) for s in shingle_sets(part, offsets)]
    sizes = np.array([len(s) for s in sets])
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    texts = np.repeat(np.arange(len(sets)), sizes)
    shared = times[number] > 1
    order = np.argsort(number[shared], kind="stable")
    number, texts = np.unique(number[shared][order], return_inverse=True)[1], texts[shared][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    cuts = np.searchsorted(number, np.arange(0, number[-1] + 2049 if len(number) else 1, 2048))
    for start, end in zip(cuts[:-1], cuts[1:]):
        here, row = np.unique(texts[start:end], return_inverse=True)
        holds = np.zeros((len(here), 2048), np.float32)
        holds[row, number[start:end] - number[start]] = 1
        common[np.ix_(here, here)] += holds @ holds.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    block = rows["block"].to_numpy()
    if rows["left"].iloc[0] != rows["right"].iloc[0]:
        linked &= block[:, None] != block
    keys = rows["text_key"].to_numpy()
    least, reached = None, keys
    while least is None or (least != reached).any():
        least = reached
        reached = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
    return pd.DataFrame({"text_key": keys, "links": linked @ rows["copies"].to_numpy(), "least": least})


def link_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """(text_key, copies, links, class_key) for each distinct text of docs (doc_id, text) that has words.

    text_key is xxhash64 of the text; links counts other rows of docs that are alike, copies included.
    """
    keyed = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")
    sketches = stored(sketch(keyed, prefix_depth(threshold, recall)), "sketches")
    copies = sketches.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"))
    entries = sketches.select("text_key", F.explode("keys").alias("key"))
    meeting = (entries.groupBy("key").agg(F.min("text_key").alias("a"), F.max("text_key").alias("other"))
               .where("a <> other").select("key", "a"))
    near = connected_components(entries.join(meeting, "key").select("a", F.col("text_key").alias("b")))

    members = near.withColumnRenamed("node", "text_key").join(copies, "text_key")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_WORDS)).alias("blocks"))
    texts = keyed.join(members.select("text_key"), "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    grouped = (members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("text_key", F.lit(1)), F.col("blocks")))
               .join(texts, "text_key").select("component", "text_key", "text", "copies", "block", other.alias("other"))
               .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other"))
    found = stored(grouped.groupBy("component", "left", "right").applyInPandas(
        lambda rows: verify_block(rows, threshold), "text_key long, links long, least long"), "verified-links")
    classes = connected_components(found.select(F.col("least").alias("a"), F.col("text_key").alias("b")))
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    return (copies.join(links, "text_key", "left").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
            .select("text_key", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                    F.coalesce("component", "text_key").alias("class_key")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and links for each row of docs (doc_id, text).

    class_id is the smallest doc_id among all texts linked directly or through others, and
    links the number of other rows alike. NULL texts and texts without words are alike to
    nothing: their class is their own doc_id. Repeated rows count as copies. Other columns
    are ignored.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    linked = keyed.join(stored(link_texts(docs), "linked-texts"), "text_key", "left")
    names = linked.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return (linked.join(names, "class_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of docs without near duplicates: of each class the one with the smallest doc_id.

    Texts without words all stay.
    """
    classes = stored(link_texts(docs), "linked-texts").select(F.col("text_key").alias("_key"), F.col("class_key").alias("_class"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("_key")).join(classes, "_key")
    first = keyed.groupBy("_class").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first.*")
    first = first.withColumnRenamed("doc_id", "_first")
    same = docs["doc_id"].eqNullSafe(first["_first"]) & (F.xxhash64(docs["text"]) == first["_key"])
    one = docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])
    wordless = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    return one.unionByName(docs.where(wordless))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
