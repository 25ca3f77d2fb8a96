"""Mix text sources to target weights in fixed-length blocks of words.

Each source's documents stand in a line, cut into blocks of equal length. Every output
shard draws from a multinomial how many of its slots each source fills. The slots of a
source are numbered over all shards; slot k takes the block at place k of a pseudorandom
permutation, and a new permutation starts when all blocks have been taken. So a source
repeats no block before it has used all others, and nothing is sorted or kept in
memory to shuffle it. Slots and blocks meet in a join by block number.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.words import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Add target to sizes (source, source_size): words the mix takes of each source.

    Sources by code point, NULL last, weigh the weights in turn and share the words of
    all. No target passes max_repeats times its source's size; what is left over goes to
    the others by weight. Sources with the least size for their weight fill up first. In
    that order, the share of a unit of weight rises with each source that fills up and
    would fall with each that doesn't, so its maximum is the final one.
    """
    # One row per source, whatever the number of documents.
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    level = F.col("left") / F.col("open")
    return (sizes.withColumn("weight", weight).withColumn("room", max_repeats * F.col("source_size") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(Window.partitionBy())
                        - F.coalesce(F.sum(max_repeats * F.col("source_size")).over(before), F.lit(0)))
            .withColumn("open", F.sum("weight").over(onward))
            .withColumn("level", F.max(level).over(Window.partitionBy()))
            .withColumn("target", F.least(F.lit(float(max_repeats)) * F.col("source_size"),
                                          F.col("weight") * F.col("level")))
            .select("source", "source_size", "target"))


def permuted(place: Column, size: Column, key: Column, rounds: int = 24) -> Column:
    """Where a pseudorandom permutation of 0 to size - 1 sends place (swap-or-not shuffle)."""
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, r), size) - x, size)
        return F.when(F.pmod(F.xxhash64(key, r, F.greatest(x, other)), F.lit(2)) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), place.cast("long"), swap)


def _line_up(docs: DataFrame) -> DataFrame:
    """Add first: the number of words of the same source before each document.

    Sums over some thousand documents at a time, and over these groups, so that a source
    of any size is no single task.
    """
    groups = max(1, docs.count() // 4096)
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(groups)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (docs.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("part_first", F.coalesce(F.sum("part_size").over(before.partitionBy("source")), F.lit(0)))
             .select(F.col("source").alias("s"), F.col("part").alias("p"), "part_first"))
    within = Window.partitionBy("source", "part").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    return (docs.withColumn("upto", F.sum("size").over(within))
            .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("first", F.col("part_first") + F.col("upto") - F.col("size")).drop("upto", "s", "p", "part", "part_first"))


def draw_slots(targets: DataFrame, total: int, block: int, shard_slots: int, max_repeats: int, seed: int) -> DataFrame:
    """(source, shard, slot, block): the block that each slot of each output shard takes.

    A shard gives each source the whole part of its expected slots and draws the few that
    remain from a multinomial over the fractions. How many remain is rounded on the running
    total of all shards, so fractions that are too small for a slot in one shard add up.
    """
    shards = max(1, round(total / (block * shard_slots)))
    blocks = F.ceil(F.col("source_size") / block)
    expected = (targets.where("source_size > 0").withColumn("blocks", blocks)
                .withColumn("expected", F.col("target") * F.col("blocks") / F.col("source_size") / shards)
                .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last")
        whole = np.floor(rows["expected"].to_numpy() + 1e-9)
        part = np.maximum(rows["expected"].to_numpy() - whole, 0)
        part[part < 1e-6] = 0
        shard = int(rows["shard"].iloc[0])
        rest = round((shard + 1) * part.sum()) - round(shard * part.sum())
        if rest:
            whole += np.random.default_rng([seed, shard]).multinomial(rest, part / part.sum())
        return rows.assign(slots=whole.astype("int64"))[["source", "shard", "blocks", "slots"]]

    counts = expected.select("source", "shard", "blocks", "expected").groupBy("shard").applyInPandas(
        draw, "source string, shard int, blocks long, slots long")
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("first") + F.col("slot")
    epoch = F.floor(place / F.col("blocks"))
    # Rows are few here and their slots many: a fixed number of partitions keeps the slots of a large source apart.
    spread = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (counts.withColumn("first", F.sum("slots").over(earlier) - F.col("slots")).where("slots > 0")
            .repartition(spread, "source", "shard")
            .withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
            .where(place < F.col("blocks") * max_repeats)
            .select("source", "shard", "slot", permuted(F.pmod(place, F.col("blocks")), F.col("blocks"), F.xxhash64(
                F.lit(seed), F.coalesce("source", F.lit("\0")), epoch)).alias("block")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, block: int = 128,
                shard_slots: int = 8192, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Mix docs (doc_id, text, source); returns the mix and an account of it.

    The mix: source, shard, slot, and the document piece there (doc_id, from_word, words),
    several rows for a slot that spans documents. The account: one row per input row with
    doc_id, size (words), source_size, target and taken (words the mix takes, repeats
    counted). The same rows give the same mix, in whatever order they come.

    NULL and empty texts have no words and are never taken. A NULL source is a source of
    its own. Repeated rows count each. Other columns are ignored.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64("text").alias("text_hash")), "mix-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mix-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    lined = stored(_line_up(sized).withColumn("row", F.monotonically_increasing_id()), "mix-lines")
    first_block, last_block = F.floor(F.col("first") / block), F.floor((F.col("first") + F.col("size") - 1) / block)
    start = F.greatest(F.col("first"), F.col("block") * block)
    pieces = (lined.where("size > 0").withColumn("block", F.explode(F.sequence(first_block, last_block)))
              .select(F.coalesce("source", F.lit("\0")).alias("key"), "block", "row", "doc_id", (start - F.col("first")).alias("from_word"),
                      (F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block) - start).alias("words")))
    slots = draw_slots(targets, total, block, shard_slots, max_repeats, seed)
    # Spark takes the slots for as few as the sources they come from, and would broadcast them.
    mix = slots.withColumn("key", F.coalesce("source", F.lit("\0"))).hint("merge").join(pieces, ["key", "block"]).drop("key")
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    account = (lined.join(taken, "row", "left")
               .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
               .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    return mix.drop("row"), account


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the standing mix takes of each document."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))[1]
