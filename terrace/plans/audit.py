"""Audit-record analysis: search, anomaly scans, integrity digests and reports.

The audit record may deliver an event twice; copies are identical, so jobs that
count events first keep one row per ``event_id`` with a hash-aggregate dedup. User 1
(an ETL service account) holds about a tenth of all rows, so per-user work is done
with map-side-combined aggregates; windows run only over already-aggregated rows.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions.hashing import row_hash
from terrace.functions.times import elapsed_us, epoch_us
from terrace.session import ensure_checkpoint_dir, work_root

AUDIT_COLUMNS = ["event_id", "event_ts", "user_id", "role", "dataset", "action", "outcome",
                 "source_ip", "request_id", "detail", "ingested_at"]

AUDIT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# Actions that read or change data, as opposed to logins and administration.
DATA_ACTIONS = ("select", "insert", "update", "delete", "export")
# Administrative actions and privileged roles reported for compliance audits.
PRIVILEGED_ACTIONS = ("grant", "revoke", "ddl_alter", "schema_migration", "admin", "delete")
PRIVILEGED_ROLES = ("owner", "dba", "sre")
SCHEMA_CHANGE_ACTIONS = ("ddl_alter", "schema_migration")
AUTH_FAILURE_ACTIONS = ("login_failed", "authz_denied")


def events(audit: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event id, keeping ``columns`` (default: all).

    Repeated deliveries are identical copies, so ``distinct`` over the event id and
    the needed columns is one row per event: a hash aggregate with map-side combine,
    and only those columns are read from the scan.
    """
    cols = list(columns or audit.columns)
    if "event_id" not in cols:
        cols = ["event_id", *cols]
    return audit.select(*cols).distinct()


def month_start(c) -> F.Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


# ----------------------------------------------------------------------- search
def audit_search(audit: DataFrame, start, end, **equals) -> DataFrame:
    """Events with ``start <= event_ts < end`` and exact field matches, once each.

    The range and equality predicates reach the Parquet scan as pushed filters.
    """
    cond = (F.col("event_ts") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("event_ts") < F.lit(end).cast("timestamp_ntz"))
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return events(audit.where(cond), AUDIT_COLUMNS).select(*AUDIT_COLUMNS)


def export_records(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write matches as JSON-lines export files and return what was written."""
    (df.write.mode("errorifexists")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").option("ignoreNullFields", "false")
     .json(folder))
    return (spark.read.schema(df.schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder))


# ----------------------------------------------------------------- anomaly scan
def audit_anomalies(audit: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """User-days whose event count is more than ``z_limit`` deviations above the
    user's mean for that month (months with under two active days, or no spread,
    give nothing)."""
    daily = (events(audit, ["user_id", "event_ts"]).groupBy("user_id", F.to_date("event_ts").alias("event_date"))
             .agg(F.count(F.lit(1)).alias("events")))
    month = Window.partitionBy("user_id", month_start("event_date"))
    stats = daily.select(
        "*",
        F.avg("events").over(month).alias("month_mean"),
        F.stddev_samp("events").over(month).alias("month_stddev"),
        F.count(F.lit(1)).over(month).alias("days"),
    )
    scored = stats.where((F.col("days") >= 2) & (F.col("month_stddev") > 0)).select(
        "user_id", "event_date", F.col("events").cast("bigint"), "month_mean", "month_stddev",
        ((F.col("events") - F.col("month_mean")) / F.col("month_stddev")).alias("z"))
    return scored.where(F.col("z") > z_limit)


# ------------------------------------------------------------ integrity digests
DIGEST_BUCKET_HEX = 3  # 4,096 buckets per day, fixed so digests are comparable


def daily_digest(audit: DataFrame) -> DataFrame:
    """Order-independent SHA-256 digest of each day's multiset of rows.

    Encoding: a row is the JSON object of its eleven columns in table order, NULL
    written as null and timestamps as ``yyyy-MM-ddTHH:mm:ss.ffffff``; its hash is hex
    SHA-256 of that text. Rows fall into 4,096 buckets by the first three hex digits
    of their hash; a bucket's digest is SHA-256 of its sorted row hashes joined by
    ','; the day's digest is SHA-256 of its sorted ``prefix:bucket digest`` entries.
    Sorting makes the result independent of order and partitioning, and the fixed
    buckets keep every collected group small.
    """
    hashed = audit.select(F.to_date("event_ts").alias("event_date"),
                          row_hash(audit, AUDIT_COLUMNS).alias("h"))
    buckets = (hashed.groupBy("event_date", F.substring("h", 1, DIGEST_BUCKET_HEX).alias("prefix"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sha2(F.array_join(F.sort_array(F.collect_list("h")), ","), 256).alias("bd")))
    return (buckets.groupBy("event_date")
            .agg(F.sum("n").cast("bigint").alias("row_count"),
                 F.sha2(F.array_join(F.sort_array(F.collect_list(F.concat_ws(":", "prefix", "bd"))), ","),
                        256).alias("digest")))


def store_digests(spark: SparkSession, digests: DataFrame, folder: str) -> DataFrame:
    """Store each day's digest in a folder of its own, once, and return what is stored for these days.

    A day that is stored already keeps its digest. If the new one differs, the day's records
    have changed since, and nothing is written.
    """
    schema = "event_date date, row_count long, digest string"
    ensure_checkpoint_dir(spark)
    digests = digests.checkpoint()  # compared, then written: read the record once
    try:
        stored = spark.read.schema(schema).parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], schema)
    changed = digest_differences(stored.join(digests, "event_date", "left_semi"), digests.join(stored, "event_date", "left_semi"))
    days = [str(r.event_date) for r in changed.orderBy("event_date").limit(5).collect()]
    if days:
        raise ValueError(f"another digest is stored for {', '.join(days)}")
    (digests.join(stored, "event_date", "left_anti").repartition("event_date")
     .write.mode("append").partitionBy("event_date").parquet(folder))
    return spark.read.schema(schema).parquet(folder).join(digests.select("event_date"), "event_date", "left_semi")


def digest_differences(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Days whose row count or digest differs between two digest tables."""
    a = original.select("event_date", F.col("row_count").alias("original_rows"), F.col("digest").alias("da"))
    b = copy.select("event_date", F.col("row_count").alias("copy_rows"), F.col("digest").alias("db"))
    joined = a.join(b, "event_date", "full_outer")
    changed = ~(F.col("da").eqNullSafe(F.col("db")) & F.col("original_rows").eqNullSafe(F.col("copy_rows")))
    return joined.where(changed).select(
        "event_date", F.coalesce("original_rows", F.lit(0)).cast("bigint").alias("original_rows"),
        F.coalesce("copy_rows", F.lit(0)).cast("bigint").alias("copy_rows"),
        F.lit("changed").alias("status"))


# ------------------------------------------------------------------- reports
def privileged_activity(audit: DataFrame) -> DataFrame:
    """Monthly administrative and privileged-role actions per user, role and action."""
    ev = events(audit.where(F.col("action").isin(*PRIVILEGED_ACTIONS) | F.col("role").isin(*PRIVILEGED_ROLES)),
                ["event_ts", "user_id", "role", "action", "dataset"])
    return (ev.groupBy(month_start("event_ts").alias("month_start"), "user_id", "role", "action")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("dataset").alias("datasets"),
                 F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))


def auth_failure_spikes(audit: DataFrame, threshold: int = 10) -> DataFrame:
    """Clock hours in which a user had at least ``threshold`` failed logins or denials."""
    ev = events(audit.where(F.col("action").isin(*AUTH_FAILURE_ACTIONS)), ["user_id", "event_ts", "source_ip"])
    return (ev.groupBy("user_id", F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("source_ip").alias("source_ips"))
            .where(F.col("failures") >= threshold))


def ddl_change_history(audit: DataFrame) -> DataFrame:
    """Numbered schema changes per dataset with the previous change's time."""
    ev = events(audit.where(F.col("action").isin(*SCHEMA_CHANGE_ACTIONS) & F.col("dataset").isNotNull()),
                ["dataset", "event_ts", "user_id", "role", "action"])
    w = Window.partitionBy("dataset").orderBy("event_ts", "event_id")
    return ev.select("dataset", F.row_number().over(w).cast("bigint").alias("change_no"), "event_id",
                     "event_ts", "user_id", "role", "action", F.lag("event_ts").over(w).alias("previous_ts"))


def pii_access(audit: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly allowed reads and exports of personal-data datasets per user."""
    pii = catalog.where(F.col("classification") == "pii").select("dataset")
    ev = events(audit.where((F.col("outcome") == "allow") & F.col("action").isin("select", "export")),
                ["dataset", "event_ts", "user_id", "action"])
    ev = ev.join(F.broadcast(pii), "dataset", "left_semi")  # the catalog: one row per dataset
    return (ev.groupBy(month_start("event_ts").alias("month_start"), "dataset", "user_id")
            .agg(F.count_if(F.col("action") == "select").alias("reads"),
                 F.count_if(F.col("action") == "export").alias("exports"),
                 F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))


def access_rollup_daily(audit: DataFrame) -> DataFrame:
    """Daily events, exact distinct users and denials per dataset and action."""
    return (events(audit, ["event_ts", "dataset", "action", "user_id", "outcome"])
            .groupBy(F.to_date("event_ts").alias("event_date"), "dataset", "action")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                 F.count_if(F.col("outcome") == "deny").alias("denied")))


def top_export_datasets(audit: DataFrame, top: int = 5) -> DataFrame:
    """Top datasets by allowed exports per month, competition ranking, ties kept."""
    ev = events(audit.where((F.col("action") == "export") & (F.col("outcome") == "allow")
                            & F.col("dataset").isNotNull()), ["event_ts", "dataset"])
    counts = ev.groupBy(month_start("event_ts").alias("month_start"), "dataset").agg(
        F.count(F.lit(1)).alias("exports"))
    w = Window.partitionBy("month_start").orderBy(F.col("exports").desc())
    return counts.select("*", F.rank().over(w).cast("int").alias("rank_no")).where(F.col("rank_no") <= top)


def latest_activity_per_user(audit: DataFrame) -> DataFrame:
    """Latest event per user; among equal times the lowest event id."""
    packed = F.struct(F.col("event_ts"), (-F.col("event_id")).alias("neg_id"), "event_id", "action",
                      "dataset", "source_ip")
    return (audit.groupBy("user_id").agg(F.max(packed).alias("w"))
            .select("user_id", "w.event_id", "w.event_ts", "w.action", "w.dataset", "w.source_ip"))


def request_trace(audit: DataFrame) -> DataFrame:
    """Per request id: users, time span, event count, ordered actions, any denial."""
    ev = events(audit, ["request_id", "user_id", "event_ts", "action", "outcome"])
    steps = F.sort_array(F.collect_list(F.struct("event_ts", "event_id", "action")))
    return (ev.groupBy("request_id")
            .agg(F.sort_array(F.collect_set("user_id")).alias("user_ids"),
                 F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("events"), steps.alias("steps"),
                 F.max(F.col("outcome") == "deny").alias("denied"))
            .select("request_id", "user_ids", "first_ts", "last_ts", "events",
                    F.transform("steps", lambda s: s["action"]).alias("actions"), "denied"))


def approx_distinct_users_daily(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per day and dataset (about 1% standard error)."""
    return (audit.groupBy(F.to_date("event_ts").alias("event_date"), "dataset")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_approx")))


def ingest_lag_quantiles(audit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival delay per day."""
    ev = events(audit, ["event_ts", "ingested_at"]).select(
        F.to_date("event_ts").alias("event_date"),
        elapsed_us("ingested_at", "event_ts").cast("double").alias("us"))
    q = F.percentile_approx(F.col("us") / 1e6, [0.5, 0.95, 0.99], accuracy)
    return (ev.groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
            .select("event_date", "row_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def arrival_gaps(audit: DataFrame, max_gap_seconds: int = 24 * 3600, bucket_seconds: int = 3600) -> DataFrame:
    """Gaps between consecutive distinct arrivals per dataset longer than ``max_gap``.

    Arrivals are first reduced to the earliest and latest per dataset and hour, so a
    busy dataset costs one row per hour, not one per event; since a gap within an
    hour is shorter than the limit, only gaps between occupied hours can qualify.
    """
    if bucket_seconds > max_gap_seconds:
        raise ValueError("bucket must not be longer than the gap limit")
    hours = (audit.where(F.col("dataset").isNotNull())
             .groupBy("dataset", F.floor(epoch_us("ingested_at") / F.lit(bucket_seconds * 1_000_000)).alias("b"))
             .agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")))
    w = Window.partitionBy("dataset").orderBy("b")
    pairs = hours.select("dataset", F.lag("last").over(w).alias("gap_start"), F.col("first").alias("gap_end"))
    gap_us = elapsed_us("gap_end", "gap_start")
    return (pairs.where(F.col("gap_start").isNotNull() & (gap_us > max_gap_seconds * 1_000_000))
            .select("dataset", "gap_start", "gap_end", F.floor(gap_us / 1_000_000).cast("bigint").alias("gap_seconds")))


# ------------------------------------------------------------------------ jobs
def _audit(spark: SparkSession, folder: str) -> DataFrame:
    from terrace.sources.tables import read_table
    return read_table(spark, folder, "audit_log")


SEARCH_START = "2026-03-01 00:00:00"
SEARCH_END = "2026-03-08 00:00:00"


def run_audit_search_export(spark: SparkSession, folder: str) -> DataFrame:
    """Search one week of user 1's selects and export the matches as JSON files."""
    from terrace.session import run_folder
    found = audit_search(_audit(spark, folder), SEARCH_START, SEARCH_END, user_id=1, action="select")
    return export_records(spark, found, run_folder(spark, "audit_search_export"))


AUDIT_SEARCH_EXPORT_SQL = """
SELECT DISTINCT * FROM audit_log
WHERE event_ts >= TIMESTAMP '2026-03-01 00:00:00' AND event_ts < TIMESTAMP '2026-03-08 00:00:00'
  AND user_id = 1 AND action = 'select'
"""


def run_audit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """User-days far above the user's own daily mean for the month (z above 3)."""
    return audit_anomalies(_audit(spark, folder))


AUDIT_ANOMALIES_SQL = """
WITH ev AS (SELECT DISTINCT * FROM audit_log),
daily AS (SELECT user_id, CAST(event_ts AS DATE) AS event_date, count(*) AS events FROM ev GROUP BY 1, 2),
stats AS (SELECT *, avg(events) OVER w AS month_mean, stddev_samp(events) OVER w AS month_stddev,
                 count(*) OVER w AS days
          FROM daily WINDOW w AS (PARTITION BY user_id, date_trunc('month', event_date)))
SELECT user_id, event_date, events, month_mean, month_stddev, (events - month_mean) / month_stddev AS z
FROM stats WHERE days >= 2 AND month_stddev > 0 AND (events - month_mean) / month_stddev > 3
"""


def run_audit_daily_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest every day of the audit record and store the digests write-once, in one place per source folder."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return store_digests(spark, daily_digest(_audit(spark, folder)), f"{work_root(spark)}/terrace/audit_digests/{source}")


def run_privileged_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly administrative and privileged-role actions per user, for compliance evidence."""
    return privileged_activity(_audit(spark, folder))


PRIVILEGED_ACTIVITY_REPORT_SQL = """
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start, user_id, role, action,
       count(*) AS events, count(DISTINCT dataset) AS datasets, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT DISTINCT * FROM audit_log)
WHERE action IN ('grant', 'revoke', 'ddl_alter', 'schema_migration', 'admin', 'delete')
   OR role IN ('owner', 'dba', 'sre')
GROUP BY 1, 2, 3, 4
"""


def run_auth_failure_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Clock hours in which a user had ten or more failed logins or denials."""
    return auth_failure_spikes(_audit(spark, folder))


AUTH_FAILURE_SPIKES_SQL = """
SELECT user_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS failures,
       count(DISTINCT source_ip) AS source_ips
FROM (SELECT DISTINCT * FROM audit_log) WHERE action IN ('login_failed', 'authz_denied')
GROUP BY 1, 2 HAVING count(*) >= 10
"""


def run_ddl_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered schema changes per dataset, with who made them and the previous change's time."""
    return ddl_change_history(_audit(spark, folder))


DDL_CHANGE_HISTORY_SQL = """
SELECT dataset, row_number() OVER w AS change_no, event_id, event_ts, user_id, role, action,
       lag(event_ts) OVER w AS previous_ts
FROM (SELECT DISTINCT * FROM audit_log)
WHERE action IN ('ddl_alter', 'schema_migration') AND dataset IS NOT NULL
WINDOW w AS (PARTITION BY dataset ORDER BY event_ts, event_id)
"""


def run_pii_access_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly allowed reads and exports of personal-data datasets per user."""
    from terrace.sources.tables import read_table
    return pii_access(_audit(spark, folder), read_table(spark, folder, "catalog_entries"))


PII_ACCESS_REPORT_SQL = """
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start, dataset, user_id,
       count(*) FILTER (WHERE action = 'select') AS reads, count(*) FILTER (WHERE action = 'export') AS exports,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT DISTINCT * FROM audit_log)
WHERE outcome = 'allow' AND action IN ('select', 'export')
  AND dataset IN (SELECT dataset FROM catalog_entries WHERE classification = 'pii')
GROUP BY 1, 2, 3
"""


def run_audit_access_rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily rollup and publish it as a checked table version."""
    from terrace.session import run_folder
    from terrace.store import TableStore
    store = TableStore(spark, run_folder(spark, "audit_access_rollup_daily"))
    result = store.publish(access_rollup_daily(_audit(spark, folder)), "gold_audit_access_daily", "1",
                           required=["event_date", "action", "events"], keys=["event_date", "dataset", "action"])
    if not result.published:
        raise RuntimeError(f"rollup refused: {result.report}")
    return store.read("gold_audit_access_daily")


AUDIT_ACCESS_ROLLUP_DAILY_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, dataset, action, count(*) AS events,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE outcome = 'deny') AS denied
FROM (SELECT DISTINCT * FROM audit_log) GROUP BY 1, 2, 3
"""


def run_top_export_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Top five datasets by allowed exports each month, ties kept."""
    return top_export_datasets(_audit(spark, folder))


TOP_EXPORT_DATASETS_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start, dataset, count(*) AS exports
           FROM (SELECT DISTINCT * FROM audit_log)
           WHERE action = 'export' AND outcome = 'allow' AND dataset IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY exports DESC) AS INTEGER) AS rank_no FROM c)
SELECT * FROM r WHERE rank_no <= 5
"""


def run_latest_activity_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest audit event, ties going to the lowest event id."""
    return latest_activity_per_user(_audit(spark, folder))


LATEST_ACTIVITY_PER_USER_SQL = """
SELECT user_id, event_id, event_ts, action, dataset, source_ip FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id) AS rn
  FROM (SELECT DISTINCT * FROM audit_log)) WHERE rn = 1
"""


def run_request_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's users, time span, ordered actions and whether any was denied."""
    return request_trace(_audit(spark, folder))


REQUEST_TRACE_SQL = """
SELECT request_id, list_sort(list(DISTINCT user_id)) AS user_ids, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, count(*) AS events, list(action ORDER BY event_ts, event_id) AS actions,
       bool_or(outcome = 'deny') AS denied
FROM (SELECT DISTINCT * FROM audit_log) GROUP BY request_id
"""


def run_approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per dataset and day (about 1% standard error)."""
    return approx_distinct_users_daily(_audit(spark, folder))


def run_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival delay per day."""
    return ingest_lag_quantiles(_audit(spark, folder))


def run_dq_arrival_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than a day between consecutive audit arrivals per dataset."""
    return arrival_gaps(_audit(spark, folder))


DQ_ARRIVAL_GAPS_SQL = """
WITH a AS (SELECT DISTINCT dataset, ingested_at FROM audit_log WHERE dataset IS NOT NULL),
p AS (SELECT dataset, lag(ingested_at) OVER (PARTITION BY dataset ORDER BY ingested_at) AS gap_start,
             ingested_at AS gap_end FROM a)
SELECT dataset, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
"""
