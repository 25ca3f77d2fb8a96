"""Score texts with a class-based bigram model learnt from the corpus itself.

Each word belongs to a class; a text's probability is the product of class transitions
and of each word's share in its class. The most frequent words are classed one by one,
all others by their last letters. Exchange clustering finds the classes: in each round a
part of these units moves to the class under which the corpus is likeliest, given the
classes of all neighbours. All counts are over the whole training corpus; what the driver
sees of it has a fixed size (units by classes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.words import signed, stored, text_slices, word_hashes

FREQUENT = 1 << 18
OWN_UNIT = 1 << 13
ENDINGS = 1 << 11
UNITS = 1 + OWN_UNIT + ENDINGS
CLASSES = 32
SMOOTHING = 0.1


def held_out(doc_id: Column) -> Column:
    """The tenth of documents that the model doesn't learn from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(10)) == 0


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n): how often each word occurs, by its hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, parts = [], text_slices(batch)
            for _, data, offsets in parts:
                words, _, endings = word_hashes(data, offsets, lower=True, ending=3)
                word, at, n = np.unique(words, return_index=True, return_counts=True)
                found.append((word, endings[at] % np.uint64(ENDINGS), n))
            if found:
                word, ending, n = map(np.concatenate, zip(*found))
                word, at, where = np.unique(word, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays([signed(word), pa.array(ending[at].astype(np.int32)),
                                                  pa.array(np.bincount(where, n).astype(np.int64))], ["word", "ending", "n"])

    return (texts.select("text").mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Frequent:
    """The most frequent words by hash, with their counts and units."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Frequent:
        """At most FREQUENT rows, 4 MB, whatever the vocabulary: all words above some count."""
        times = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().toArrow().to_pandas().sort_values("n", ascending=False)
        fitting = times["n"][times["count"].cumsum() <= FREQUENT]
        top = counts.where(F.col("n") >= int(fitting.min() if len(fitting) else 1 << 62)).select("word", "n").toArrow().to_pandas()
        top = top.sort_values(["n", "word"], ascending=[False, True])
        words = top["word"].to_numpy(np.int64).view(np.uint64)
        units = np.where(np.arange(len(top)) < OWN_UNIT, np.arange(len(top)) + 1, -1)
        order = np.argsort(words)
        return cls(words[order], top["n"].to_numpy(np.int64)[order], units[order])

    def find(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not among the frequent) and unit of each word."""
        units = 1 + OWN_UNIT + (endings % np.uint64(ENDINGS)).astype(np.int64)
        if not len(self.words):
            return np.full(len(words), -1), units
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        own = np.where(known, self.units[at], -1)
        return np.where(known, self.counts[at], -1), np.where(own > 0, own, units)


def encode(docs: DataFrame, frequent: Frequent) -> DataFrame:
    """Texts as units, with what their frequent words add to the score and the other words' hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words, bounds, endings = word_hashes(data, offsets, lower=True, ending=3)
                counts, units = shared.value.find(words, endings)
                rare = counts < 0
                logs = np.concatenate([[0], np.cumsum(np.where(rare, 0, np.log10(np.maximum(counts, 0) + SMOOTHING)))])
                before = np.concatenate([[0], np.cumsum(rare)])
                cut = bounds * 2
                coded = units.astype(np.uint16).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("doc_id"), rows.column("held_out"),
                     pa.array([coded[a:b] for a, b in zip(cut[:-1], cut[1:])], pa.binary()), pa.array(np.diff(logs[bounds])),
                     pa.ListArray.from_arrays(pa.array(before[bounds].astype(np.int32)), signed(words[rare]))],
                    ["row", "doc_id", "held_out", "units", "log_frequent", "rare"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("row", "doc_id", "held_out", "text").mapInArrow(
        code, f"row long, doc_id {kind}, held_out boolean, units binary, log_frequent double, rare array<long>")


def _neighbours(coded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Units by 2 * CLASSES: how often each class stands before and after each unit."""
    shared = coded.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * 2 * CLASSES, np.int64)
        for batch in batches:
            units = np.frombuffer(b"\0\0" + b"".join(x.as_py() + b"\0\0" for x in batch.column("units")), np.uint16).astype(np.int64)
            of = shared.value[units]
            total += np.bincount(units[1:] * 2 * CLASSES + of[:-1], minlength=len(total))
            total += np.bincount(units[:-1] * 2 * CLASSES + CLASSES + of[1:], minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["cell", "n"])

    found = (coded.select("units").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))).toArrow().to_pandas()
    table = np.zeros(UNITS * 2 * CLASSES)
    table[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return table.reshape(UNITS, 2 * CLASSES)


def _transitions(table: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    follows = np.zeros((CLASSES, CLASSES))
    np.add.at(follows, classes, table[:, CLASSES:])
    return follows


def exchange_classes(coded: DataFrame, rounds: int = 8, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit and the class transitions. The end of text, unit 0, is alone in class 0."""
    rng = np.random.default_rng(seed)
    classes = rng.integers(1, CLASSES, UNITS)
    classes[0] = 0
    for step in range(rounds):
        table = _neighbours(coded, classes)
        follows = _transitions(table, classes) + SMOOTHING
        after = np.log(follows / follows.sum(1, keepdims=True))
        gain = table[:, :CLASSES] @ after + table[:, CLASSES:] @ after.T - table[:, CLASSES:].sum(1)[:, None] * np.log(follows.sum(1))
        gain[:, 0] = -np.inf
        moving = (rng.random(UNITS) < (1 if step == 0 else 0.6)) & (table.sum(1) > 0)
        moving[0] = False
        classes = np.where(moving, gain.argmax(1), classes)
    return classes, _transitions(_neighbours(coded, classes), classes)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each row of docs (doc_id, text) by a model of the rows that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by single words) and score (by the model).
    A-Z count as a-z. NULL texts count as empty: an end alone. A NULL doc_id is learnt from.
    Repeated rows each get a row; other columns are ignored. Without training texts all
    tokens are unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       F.monotonically_increasing_id().alias("row"))
    counts = stored(count_words(docs.where("NOT held_out")), "word-counts")
    frequent = Frequent.of(counts)
    coded = stored(encode(docs, frequent), "coded-texts")
    training = coded.where("NOT held_out")
    classes, follows = exchange_classes(training)
    ends = training.count()

    top = counts.sparkSession.sparkContext.broadcast(frequent)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, UNITS), np.int64)
        for batch in batches:
            words = batch.column("word").to_numpy().view(np.uint64)
            _, units = top.value.find(words, batch.column("ending").to_numpy().astype(np.uint64))
            total[0] += np.bincount(units, batch.column("n").to_numpy(), UNITS).astype(np.int64)
            total[1] += np.bincount(units, minlength=UNITS)
        unit = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(unit), pa.array(total[0][unit]), pa.array(total[1][unit])], ["unit", "n", "kinds"])

    units = counts.mapInArrow(sizes, "unit long, n long, kinds long").groupBy("unit").agg(
        F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).toArrow().to_pandas()
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    np.add.at(tokens, classes[units["unit"].to_numpy(int)], units["n"].to_numpy(float))
    np.add.at(kinds, classes[units["unit"].to_numpy(int)], units["kinds"].to_numpy(float))
    tokens[0], kinds[0] = ends, int(ends > 0)
    n, v = int(tokens.sum()), int(kinds.sum())
    shares = np.log10((follows + SMOOTHING) / (follows + SMOOTHING).sum(1, keepdims=True)) - np.log10(tokens + SMOOTHING * (kinds + 1))
    model = counts.sparkSession.sparkContext.broadcast((classes, shares))

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, shares = model.value
        for batch in batches:
            sums = []
            for text in batch.column("units"):
                of = classes[np.frombuffer(b"\0\0" + text.as_py() + b"\0\0", np.uint16)]
                sums.append(shares[of[:-1], of[1:]].sum())
            size = np.array([len(x.as_py()) // 2 + 1 for x in batch.column("units")], np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "held_out", "log_frequent", "n_rare")),
                                              pa.array(size), pa.array(sums, pa.float64())], names)

    names = ["row", "doc_id", "held_out", "log_frequent", "n_rare", "n_tokens", "log_classes"]
    scored = coded.withColumn("n_rare", F.size("rare").cast("long")).select("row", "doc_id", "held_out", "log_frequent", "n_rare", "units") \
        .mapInArrow(transitions, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, log_frequent double, "
                                 "n_rare long, n_tokens long, log_classes double")
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("met"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("log_met")))
    met, unmet = F.coalesce("met", F.lit(0)), float(np.log10(SMOOTHING))
    words = (F.col("log_frequent") + F.coalesce("log_met", F.lit(0.0)) + (F.col("n_rare") - met) * unmet
             + float(np.log10(ends + SMOOTHING)))
    return (scored.join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + met - int(ends == 0)).alias("n_known"),
                    F.lit(n).cast("long").alias("train_tokens"),
                    (words - F.col("n_tokens") * float(np.log10(n + SMOOTHING * (v + 1)))).alias("base_score"),
                    (words + F.col("log_classes")).alias("score")))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
