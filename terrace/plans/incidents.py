"""How far bad data spread while an incident was open, and who read it.

Bad data moves when a request reads an affected dataset and later writes another. For each
incident the earliest time at which each dataset was reached is followed from dataset to dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.operators.intervals import count_between, time_slices
from terrace.plans.access import REVIEW_DATE
from terrace.plans.audit import events

SLICE_MOVES = 16


def moves(audit: DataFrame) -> DataFrame:
    """(dataset, read_at, downstream, written_at): each write with the last read of each other dataset before it.

    Only the last read matters: if it came too early to carry bad data, so did all others. Reads
    and writes are put in order per request and dataset read, so no request makes pairs of its events.
    """
    allowed = audit.where((F.col("outcome") == "allow") & F.col("dataset").isNotNull())
    reads = allowed.where(F.col("action") == "select").select("request_id", "dataset", F.col("event_ts").alias("read_at")).distinct()
    writes = (allowed.where(F.col("action").isin("insert", "update"))
              .select("request_id", F.col("dataset").alias("downstream"), F.col("event_ts").alias("written_at")).distinct())
    after = writes.join(reads.select("request_id", "dataset").distinct(), "request_id").where("dataset <> downstream")
    # At equal times the read counts as before the write: reads sort first.
    line = Window.partitionBy("request_id", "dataset").orderBy("at", F.col("written_at").isNotNull())
    steps = (reads.withColumn("at", F.col("read_at")).unionByName(after.withColumn("at", F.col("written_at")), allowMissingColumns=True)
             .withColumn("read_at", F.last("read_at", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0))))
    return (steps.where("written_at IS NOT NULL AND read_at IS NOT NULL")
            .groupBy("dataset", "downstream", "written_at").agg(F.max("read_at").alias("read_at")))


def by_slice(steps: DataFrame, slice_of) -> DataFrame:
    """The moves that bad data can take, by the time slice in which it reached their dataset.

    These are all moves read in that slice and, of those read later, the one written first
    for each downstream dataset: it is as good as all others.
    """
    steps = steps.withColumn("slice", slice_of("read_at"))
    line = Window.partitionBy("dataset", "downstream").orderBy("slice")
    later = (steps.groupBy("dataset", "downstream", "slice").agg(F.min(F.struct("written_at", "read_at")).alias("move"))
             .select("dataset", "downstream", F.min("move").over(line.rowsBetween(0, Window.unboundedFollowing)).alias("move"),
                     F.sequence(F.lag("slice", 1, -1).over(line), F.col("slice") - 1).alias("slices"))
             .select("dataset", "downstream", "move.*", F.explode("slices").alias("slice")))
    return steps.unionByName(later)


def reached(incidents: DataFrame, steps: DataFrame, folder: str) -> DataFrame:
    """(case_id, dataset, affected_from, ended_at) for every dataset that each incident reached.

    incidents: case_id, dataset, opened_at, ended_at. Each turn follows only what the turn before
    reached anew or earlier, and ends when there is nothing; turns are written under folder.
    """
    spark = incidents.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    steps = kept(steps, "moves")
    slice_of, _ = time_slices(steps, "dataset", "read_at", SLICE_MOVES)
    steps = kept(by_slice(steps, slice_of), "moves_by_slice")
    known = kept(incidents.select("case_id", "dataset", F.col("opened_at").alias("affected_from"), "ended_at", F.lit(True).alias("changed")), "turn0")
    turn = 0
    while not (fresh := known.where("changed")).isEmpty():
        turn += 1
        found = (fresh.withColumn("slice", slice_of("affected_from")).join(steps, ["dataset", "slice"])
                 .where("read_at >= affected_from AND written_at <= ended_at")
                 .groupBy("case_id", F.col("downstream").alias("dataset"))
                 .agg(F.min("written_at").alias("affected_from"), F.first("ended_at").alias("ended_at")))
        before = F.min(F.when(F.col("old"), F.col("affected_from")))
        known = kept(known.drop("changed").withColumn("old", F.lit(True)).unionByName(found.withColumn("old", F.lit(False)))
                     .groupBy("case_id", "dataset")
                     .agg(F.min("affected_from").alias("affected_from"), F.first("ended_at").alias("ended_at"), before.alias("before"))
                     .withColumn("changed", F.col("before").isNull() | (F.col("affected_from") < F.col("before"))).drop("before"), f"turn{turn}")
    return known.drop("changed")


def incident_spread(cases: DataFrame, audit: DataFrame, as_of: str, folder: str) -> DataFrame:
    """Each incident with every dataset it affected, from when, and who read or exported it from then on.

    Incidents still open last until as_of. Those without a dataset, or closed before they were opened, are left out.
    """
    ended = F.coalesce("closed_at", F.lit(as_of).cast("timestamp_ntz"))
    incidents = (cases.where("kind = 'incident' AND dataset IS NOT NULL").withColumn("ended_at", ended)
                 .where("ended_at >= opened_at").select("case_id", "dataset", "opened_at", "ended_at"))
    affected = reached(incidents, moves(audit), folder)
    used = events(audit.where((F.col("outcome") == "allow") & F.col("action").isin("select", "export")),
                  ["event_id", "event_ts", "user_id", "dataset", "action"])
    # One row per user and time, with the time before at which that user was there.
    visits = Window.partitionBy("dataset", "user_id").orderBy("event_ts")
    none = F.lit(0).cast("bigint")
    reader = F.struct(F.lag("event_ts").over(visits).alias("before"), F.col("user_id").isNotNull().cast("bigint").alias("readers"), none.alias("exports"))
    export = F.struct(F.lit(None).cast("timestamp_ntz").alias("before"), none.alias("readers"), F.col("exports"))
    uses = (used.where("dataset IS NOT NULL AND event_ts IS NOT NULL").groupBy("dataset", "user_id", "event_ts")
            .agg(F.count_if(F.col("action") == "export").alias("exports"))
            .select("dataset", "event_ts", F.array(reader, export).alias("uses")).select("dataset", "event_ts", F.inline("uses"))
            .where("readers > 0 OR exports > 0"))
    affected = affected.withColumnsRenamed({"affected_from": "since", "ended_at": "until"})
    counts = count_between(affected, uses, "dataset", "event_ts", "before", ["readers", "exports"])
    return (affected.join(counts, ["dataset", "since", "until"], "left")
            .select("case_id", "dataset", F.col("since").alias("affected_from"), *[F.coalesce(c, none).alias(c) for c in ("readers", "exports")]))


def run_incident_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets that each incident's bad data reached, and how many people read them."""
    from terrace.session import run_folder
    from terrace.sources.tables import read_table
    return incident_spread(read_table(spark, folder, "gov_cases"), read_table(spark, folder, "audit_log"), REVIEW_DATE,
                           run_folder(spark, "incident_spread"))


INCIDENT_SPREAD_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT event_id, event_ts, user_id, dataset, action, request_id FROM audit_log
                     WHERE outcome = 'allow' AND dataset IS NOT NULL),
i AS (SELECT case_id, dataset, opened_at, coalesce(closed_at, TIMESTAMP '2026-07-01 00:00:00') AS ended_at
      FROM gov_cases WHERE kind = 'incident' AND dataset IS NOT NULL),
m AS (SELECT r.dataset, r.event_ts AS read_at, w.dataset AS downstream, w.event_ts AS written_at
      FROM e r JOIN e w ON w.request_id = r.request_id AND w.event_ts >= r.event_ts AND w.dataset <> r.dataset
      WHERE r.action = 'select' AND w.action IN ('insert', 'update')),
s AS (SELECT case_id, dataset, opened_at AS since, ended_at FROM i WHERE ended_at >= opened_at
      UNION SELECT case_id, downstream, written_at, ended_at FROM s JOIN m USING (dataset)
      WHERE read_at >= since AND written_at <= ended_at),
a AS (SELECT case_id, dataset, min(since) AS affected_from, any_value(ended_at) AS ended_at FROM s GROUP BY 1, 2)
SELECT case_id, a.dataset, affected_from, count(DISTINCT user_id) AS readers, count(*) FILTER (WHERE action = 'export') AS exports
FROM a LEFT JOIN e ON e.dataset = a.dataset AND event_ts BETWEEN affected_from AND ended_at AND action IN ('select', 'export')
GROUP BY 1, 2, 3
"""
