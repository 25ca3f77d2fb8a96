"""Which datasets feed which, worked out from the audit record.

A request that reads one dataset and then writes another shows the first feeding the
second. Chains of such feeds lead to everything that a bad dataset reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def direct_feeds(audit: DataFrame) -> DataFrame:
    """Pairs of datasets (dataset, downstream) with the number of requests that show the feed.

    Each request is reduced to its first read and last write per dataset before pairs are
    made, so a request with many events, or a repeated delivery, weighs no more than others.
    """
    allowed = audit.where((F.col("outcome") == "allow") & F.col("dataset").isNotNull())
    reads = (allowed.where(F.col("action") == "select").groupBy("request_id", "dataset")
             .agg(F.min("event_ts").alias("read_at")))
    writes = (allowed.where(F.col("action").isin("insert", "update"))
              .groupBy("request_id", F.col("dataset").alias("downstream")).agg(F.max("event_ts").alias("written_at")))
    return (reads.join(writes, "request_id")
            .where((F.col("dataset") != F.col("downstream")) & (F.col("written_at") >= F.col("read_at")))
            .groupBy("dataset", "downstream").agg(F.count(F.lit(1)).alias("requests")))


def downstream_of(feeds: DataFrame, folder: str) -> DataFrame:
    """Every pair joined by a chain of ``feeds``, with the length of the shortest one.

    Chains double in length each turn, and the turns end when no pair is added. Each turn's
    pairs are written under ``folder``, so plans stay short and a lost executor costs one turn.
    """
    spark = feeds.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    feeds = kept(feeds, "feeds")
    pairs, before, turn = feeds.select("dataset", "downstream", F.lit(1).alias("hops")), 0, 0
    while (count := pairs.count()) > before:
        before, turn = count, turn + 1
        longer = (pairs.alias("a").join(pairs.alias("b"), F.col("a.downstream") == F.col("b.dataset"))
                  .where(F.col("a.dataset") != F.col("b.downstream"))
                  .select("a.dataset", "b.downstream", (F.col("a.hops") + F.col("b.hops")).alias("hops")))
        pairs = kept(pairs.unionByName(longer).groupBy("dataset", "downstream").agg(F.min("hops").alias("hops")),
                     f"turn{turn}")
    return (pairs.join(feeds, ["dataset", "downstream"], "left")
            .select("dataset", "downstream", "hops", F.coalesce("requests", F.lit(0).cast("bigint")).alias("requests")))


def run_dataset_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """All datasets downstream of each dataset, directly or through others."""
    from terrace.session import run_folder
    from terrace.sources.tables import read_table
    return downstream_of(direct_feeds(read_table(spark, folder, "audit_log")), run_folder(spark, "dataset_lineage"))


DATASET_LINEAGE_SQL = """
WITH RECURSIVE e AS (SELECT * FROM audit_log WHERE outcome = 'allow' AND dataset IS NOT NULL),
f AS (SELECT r.dataset, w.dataset AS downstream, count(DISTINCT r.request_id) AS requests
      FROM e r JOIN e w ON w.request_id = r.request_id AND w.event_ts >= r.event_ts AND w.dataset <> r.dataset
      WHERE r.action = 'select' AND w.action IN ('insert', 'update') GROUP BY 1, 2),
c AS (SELECT dataset, downstream, 1 AS hops FROM f
      UNION SELECT c.dataset, f.downstream, hops + 1 FROM c JOIN f ON f.dataset = c.downstream WHERE hops < 80)
SELECT c.dataset, c.downstream, min(hops) AS hops, coalesce(any_value(requests), 0) AS requests
FROM c LEFT JOIN f ON f.dataset = c.dataset AND f.downstream = c.downstream
WHERE c.dataset <> c.downstream GROUP BY 1, 2
"""
