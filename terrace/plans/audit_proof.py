"""Find the audit events in which two copies of the audit record differ, by comparing trees of digests.

Event ids are cut into runs of 64, whose digests are the leaves. Each node above digests the
1,024 nodes below it, up to a handful of roots. Where two nodes agree, nothing below them is
looked at, so a comparison reads a few nodes per level and then the events of the leaves
that differ. A leaf never holds more than its 64 ids, however many events a day has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.hashing import row_hash
from terrace.plans.audit import AUDIT_COLUMNS

LEAF_EVENTS = 64
CHILDREN = 1024
LEVELS = 4
NODES = "node long, digest string"


def leaf_of(event_id: Column) -> Column:
    return F.floor(event_id / LEAF_EVENTS)


def combined(entries: Column) -> Column:
    """One digest of a group's entries, whatever their order."""
    return F.sha2(F.array_join(F.sort_array(F.collect_list(entries)), ","), 256)


def row_counts(audit: DataFrame) -> DataFrame:
    """event_id, row (the hash of all eleven columns), copies and event_date of each different row."""
    return (audit.select("event_id", row_hash(audit, AUDIT_COLUMNS).alias("row"), F.to_date("event_ts").alias("event_date"))
            .groupBy("event_id", "row").agg(F.count(F.lit(1)).alias("copies"), F.min("event_date").alias("event_date")))


def write_tree(audit: DataFrame, folder: str) -> None:
    """Write the digests of audit to a folder that must not exist yet, one subfolder per level from the leaves up.

    Encoding: a row's entry is its hash (as in the daily digests), a colon and how often the
    row occurs; a node's entry is its number, a colon and its digest. A digest is the hex SHA-256
    of the sorted entries below it, joined by commas.
    """
    spark = audit.sparkSession
    nodes = (row_counts(audit).groupBy(leaf_of(F.col("event_id")).alias("node"))
             .agg(combined(F.concat_ws(":", "row", "copies")).alias("digest")))
    for level in range(LEVELS):
        nodes.write.mode("errorifexists").parquet(f"{folder}/level={level}")
        below = spark.read.schema(NODES).parquet(f"{folder}/level={level}")
        nodes = (below.groupBy(F.floor(F.col("node") / CHILDREN).alias("parent"))
                 .agg(combined(F.concat_ws(":", "node", "digest")).alias("digest")).withColumnRenamed("parent", "node"))


def differing_leaves(spark: SparkSession, original: str, copy: str) -> DataFrame:
    """The leaves (node) in which two written trees differ, found from the roots down."""
    differing = None
    for level in reversed(range(LEVELS)):
        sides = []
        for folder, name in ((original, "a"), (copy, "b")):
            nodes = spark.read.schema(NODES).parquet(f"{folder}/level={level}")
            if differing is not None:
                parents = differing.select(F.col("node").alias("parent"))
                nodes = nodes.join(parents, F.floor(F.col("node") / CHILDREN) == F.col("parent"), "left_semi")
            sides.append(nodes.withColumnRenamed("digest", name))
        differing = sides[0].join(sides[1], "node", "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).select("node")
    return differing


def differing_events(original: DataFrame, copy: DataFrame, leaves: DataFrame) -> DataFrame:
    """event_id, event_date and change (changed, removed or added) of each event of the leaves whose rows differ.

    Repeated deliveries count: an event delivered once more or less is changed. The date is
    that of the original, where it has the event.
    """
    sides = []
    for rows, name in ((original, "a"), (copy, "b")):
        near = rows.join(leaves, leaf_of(F.col("event_id")) == F.col("node"), "left_semi")
        sides.append(row_counts(near).groupBy("event_id").agg(combined(F.concat_ws(":", "row", "copies")).alias(name),
                                                              F.min("event_date").alias(f"{name}_date")))
    change = F.when(F.col("b").isNull(), "removed").when(F.col("a").isNull(), "added").otherwise("changed")
    return (sides[0].join(sides[1], "event_id", "full_outer").where(~F.col("a").eqNullSafe(F.col("b")))
            .select("event_id", F.coalesce("a_date", "b_date").alias("event_date"), change.alias("change")))
