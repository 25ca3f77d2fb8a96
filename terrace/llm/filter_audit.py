"""Audit how five document filters act together, for every order of applying them.

Each document becomes one 32-bit word: bit s is set if the document passes all filters of
subset s. How many documents pass each subset then follows from counting bits at each of the
32 places, which carry-save adders do for whole batches of words at once. All orders are read
from these 32 counts, so texts are read once, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.words import stored

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)


def text_facts(texts: DataFrame) -> DataFrame:
    """texts with n_words, n_distinct, n_capitals and has_signs of each whole text, whose words are cut once."""
    one_space = F.regexp_replace("text", r"[\x09-\x0D]", " ")
    return (texts.withColumn("words", F.array_remove(F.split(one_space, " "), ""))
            .withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words")),
                          "n_capitals": F.length(F.regexp_replace("text", "[^A-Z]+", "")),
                          "has_signs": F.col("text").rlike("[#$%&*|]")}).drop("words"))


# What fails filters A to D: few words, repeated words, capitals, and signs of tables and code.
TEXT_FAILURES = ["n_words < 50", "100 * n_distinct < 65 * n_words", "100 * n_capitals > 5 * length(text)", "has_signs"]


def marked_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic) for each row of docs (doc_id, text, source).

    Bit i of fails tells that the document fails filter i. Filter E, a text that a smaller
    doc_id has too, is found by the digests of whole texts: the first document of each text is
    looked up by its own id, so a much copied text is no hot key. Rows that repeat a doc_id
    count as documents each, and so do those without one, which have no smaller doc_id and are
    none. NULL texts are empty, NULL sources the part ''. Repeated labels of a document are
    joined: it is good, or toxic, if any says so.
    """
    texts = text_facts(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")))
    fails = sum((F.expr(failed).cast("int") * (1 << i) for i, failed in enumerate(TEXT_FAILURES)), F.lit(0))
    facts = stored(texts.select("doc_id", "part", fails.alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-facts")
    first = (facts.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("first", F.lit(True)))
    kinds = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(kind)
                                           for c, kind in (("quality", "good"), ("toxic", "toxic"))])
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (facts.join(first, ["doc_id", "digest"], "left").join(kinds, "doc_id", "left")
            .select("part", (F.col("fails") + 16 * repeated.cast("int")).alias("fails"),
                    *[F.coalesce(kind, F.lit(False)).alias(kind) for kind in ("good", "toxic")]))


def survival_word(fails: Column) -> Column:
    """The 32-bit word whose bit s is set where no filter of subset s fails."""
    words = [sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)]
    return F.element_at(F.lit(words), fails + 1).cast("long")


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many words have each of the 32 bits set.

    A carry-save adder turns three words into one of sums and one of carries, which weigh
    double, for all bits at once. Only the last two words of each weight are read bit by bit.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        counts += weight * (words[:, None] >> np.arange(SUBSETS) & 1).sum(axis=0)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(marked: DataFrame) -> DataFrame:
    """(part, every, good, toxic): for each part, how many documents of each kind pass each subset of filters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.to_pandas().groupby(["part", "good", "toxic"], sort=False)["word"]
            rows = [(*group, bit_counts(words.to_numpy())) for group, words in groups]
            if rows:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["part", "good", "toxic", "passed"]), preserve_index=False)

    counted = (marked.select("part", "good", "toxic", survival_word(F.col("fails")).alias("word"))
               .mapInArrow(count, "part string, good boolean, toxic boolean, passed array<long>"))

    def total(kind: Column) -> Column:
        return F.array(*[F.sum(F.when(kind, F.col("passed")[s]).otherwise(0)) for s in range(SUBSETS)])

    return counted.groupBy("part").agg(total(F.lit(True)).alias("every"), total(F.col("good")).alias("good"),
                                       total(F.col("toxic")).alias("toxic"))


def order_report(survivors: DataFrame) -> DataFrame:
    """What each step of each order of the filters removes, for each part of subset_survivors."""
    def removed_in_all_orders(i: int) -> Column:
        others = [s for s in range(SUBSETS) if not s >> i & 1]
        orders = {s: factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) for s in others}
        return sum((orders[s] * (F.col("every")[s] - F.col("every")[s + (1 << i)]) for s in others), F.lit(0))

    shares = survivors.withColumn("shares", F.array(*[removed_in_all_orders(i) for i in range(len(FILTERS))]))
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = (shares.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
             .withColumn("filter", F.expr(f"locate(substring(filter_order, step, 1), '{FILTERS}') - 1"))
             .withColumn("before", sum((F.when(F.instr("filter_order", f) < F.col("step"), 1 << i).otherwise(0)
                                        for i, f in enumerate(FILTERS)), F.lit(0)))
             .withColumn("own", F.expr("shiftleft(1, filter)")))
    every, before, after, own = F.col("every"), F.col("before"), F.col("before") + F.col("own"), F.col("own")
    removed = every[before] - every[after]
    return steps.select(
        "part", "filter_order", "step", every[after].alias("kept"), removed.alias("removed"),
        (every[0] - every[own] - removed).alias("redundant"),
        (every[SUBSETS - 1 - own] - every[SUBSETS - 1]).alias("unique_fails"),
        (F.col("good")[before] - F.col("good")[after]).alias("good_lost"),
        (F.col("toxic")[before] - F.col("toxic")[after]).alias("toxic_lost"), F.col("shares")[F.col("filter")].alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: documents kept, removed and failing otherwise.

    Parts are the sources of docs. redundant counts documents that fail the step's filter but
    were removed earlier, unique_fails those that fail no other, and shapley what the filter
    removes, summed over all orders. NULLs, copies and repeated rows count as
    marked_documents says; no documents give no rows. Other columns are ignored.
    """
    return order_report(subset_survivors(marked_documents(docs, labels)))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of the filters over all documents."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
