"""Find documents that hold passages of benchmark items, with some words replaced.

Spaced seeds are hashes of eight words in a row in which a fixed mask leaves out two, so
a replaced word there changes nothing. Documents and items that share seeds are laid on
each other at that offset, and the words their common seeds prove equal are counted: an
overlap of twenty words of the item, or the whole of a shorter one, with three quarters
equal is a leak. Items too short for such seeds have one seed, made of all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.words import mix, signed, stored, text_slices, word_hashes

SPAN = 8
SPACED = 3
# The words each seed is made of: three spaced ones, then one to seven words in a row for items of that length.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7), *(tuple(range(n)) for n in range(1, SPAN)))
FILTER_BITS = 25


def seed_rows(words: np.ndarray, bounds: np.ndarray, masks: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(seed, row, place in the row, mask) for each of the masks at each place where all of it fits."""
    found = []
    for number in masks:
        span = SPAN if number < SPACED else len(MASKS[number])
        places = np.arange(max(len(words) - span + 1, 0))
        rows = np.searchsorted(bounds, places, "right") - 1
        whole = places + span <= bounds[rows + 1]
        places, rows = places[whole], rows[whole]
        seed = np.full(len(places), number, np.uint64)
        for offset in MASKS[number]:
            seed = seed * np.uint64(0x9FB21C651E98DF25) + words[places + offset]
        found.append((mix(seed), rows, places - bounds[rows], np.full(len(places), number)))
    return tuple(np.concatenate(x) for x in zip(*found))


def seeds_of(texts: DataFrame, key: str, masks: Iterable[int], passing=None) -> DataFrame:
    """(key, text_key, n_words, seed, place, mask) of rows (key, text_key, text).

    passing: a broadcast bit set; seeds whose last FILTER_BITS bits aren't in it are left out.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words, bounds = word_hashes(data, offsets, lower=True, signs=False)
                seed, row, place, mask = seed_rows(words, bounds, masks)
                if passing is not None:
                    low = (seed & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                    keep = np.flatnonzero(passing.value[low >> 3] >> (low & 7) & 1)
                    seed, row, place, mask = seed[keep], row[keep], place[keep], mask[keep]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), rows.column(1).take(pa.array(row)), pa.array(np.diff(bounds)[row]),
                     signed(seed), pa.array(place), pa.array(mask)], names)

    names = [key, "text_key", "n_words", "seed", "place", "mask"]
    kind = dict(texts.dtypes)[key]
    return texts.select(key, "text_key", "text").mapInArrow(
        make, f"{key} {kind}, text_key long, n_words long, seed long, place long, mask long")


def _bit_set(seeds: DataFrame):
    """The last bits of all seeds as a broadcast bit set, whose size is fixed (4 MB)."""
    low = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    parts = (seeds.select(F.shiftright(low, 3).alias("byte"), F.expr("shiftleft(1, cast(seed & 7 AS int))").alias("bits"))
             .groupBy("byte").agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bits[parts["byte"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64)
    return seeds.sparkSession.sparkContext.broadcast(bits)


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: int = 20, share: float = 0.75, phrase: int = 5) -> DataFrame:
    """(doc_id, text_key, item_id, matched, compared) for documents that hold a passage of an item.

    Words go without ASCII signs, and A-Z count as a-z. Items under eight words match where all their
    words stand in a row; those under phrase words, which any text may hold by chance, only match a text
    that has no other words. NULL texts and texts without words match nothing. Rows repeated in either table count once; text_key
    (xxhash64 of the text) tells apart texts that share a doc_id. Other columns are ignored.
    """
    items = stored(seeds_of(benchmark.select("item_id", F.xxhash64("text").alias("text_key"), "text").distinct(), "item_id", range(len(MASKS)))
                   .where((F.col("mask") < SPACED) | (F.col("n_words") == F.col("mask") - SPACED + 1))
                   .select("item_id", F.col("text_key").alias("item_key"), F.col("n_words").alias("item_words"), "seed", "mask",
                           F.col("place").alias("item_place")), "benchmark-seeds")
    short = {row.mask for row in items.where(F.col("mask") >= SPACED).select("mask").distinct().collect()}  # seven at most
    hits = (seeds_of(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), "doc_id", [*range(SPACED), *sorted(short)], _bit_set(items))
            .where((F.col("mask") < SPACED) | (F.col("mask") - SPACED + 1 >= phrase) | (F.col("n_words") == F.col("mask") - SPACED + 1)))
    equal = F.get(F.array(*[F.array(*[F.lit(i) for i in mask]) for mask in MASKS]), F.col("mask").cast("int"))
    line = ["doc_id", "text_key", "item_id", "item_key", "item_words", "offset"]
    words = (hits.drop("n_words").join(items, ["seed", "mask"])
             .withColumn("offset", F.col("place") - F.col("item_place"))
             .select(*line, F.explode(F.transform(equal, lambda i: F.col("item_place") + i)).alias("word")).distinct())
    near = Window.partitionBy(*line).orderBy("word").rangeBetween(0, overlap - 1)
    compared = F.least(F.lit(overlap), "item_words")
    return (words.withColumn("matched", F.count("*").over(near)).withColumn("compared", compared)
            .where(F.col("matched") >= share * F.col("compared"))
            .groupBy("doc_id", "text_key", "item_id").agg(F.max("matched").alias("matched"), F.max("compared").alias("compared")))


def leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each doc_id with a leak: the items it holds and the longest match in words."""
    return (find_leaks(docs, benchmark).groupBy("doc_id")
            .agg(F.array_join(F.sort_array(F.collect_set("item_id")).cast("array<string>"), ",").alias("items"),
                 F.max("matched").alias("matched_words")))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that hold no passage of the benchmark, with all their columns."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked"), F.col("text_key").alias("_leaked_key")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["_leaked"]) & (F.xxhash64(docs["text"]) == leaks["_leaked_key"])
    return docs.join(leaks, same, "left_anti")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return leaked_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
