"""Governance cases: deadline breaches and data-subject request service levels."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.times import elapsed_us

# Deadline per case kind, in hours: exceptions 90 days, data-subject requests 30
# days, incidents 72 hours, review replies 7 days.
DEADLINE_HOURS = {"exception": 2160, "dsar": 720, "incident": 72, "review_reply": 168}
DSAR_DAYS = 30


def deadline_breaches(spark: SparkSession, cases: DataFrame, as_of, limits: dict | None = None) -> DataFrame:
    """Cases past their deadline (open or closed late) and cases with impossible times."""
    limits = limits or DEADLINE_HOURS
    table = spark.createDataFrame(list(limits.items()), "kind string, limit_hours bigint")
    end = F.coalesce(F.col("closed_at"), F.lit(as_of).cast("timestamp_ntz"))
    taken_us = elapsed_us(end, "opened_at")
    invalid = F.col("closed_at").isNotNull() & (F.col("closed_at") < F.col("opened_at"))
    breached = ((taken_us > F.col("limit_hours") * 3_600_000_000)
                & ~((F.col("kind") == "dsar") & F.col("delay_reason").isNotNull()))
    status = (F.when(invalid, "invalid").when(breached & F.col("closed_at").isNull(), "breached_open")
              .when(breached, "breached_closed"))
    # The limits table has one row per case kind.
    return (cases.join(F.broadcast(table), "kind", "left")
            .select("case_id", "kind", "opened_at", "closed_at",
                    F.when(~invalid, F.floor(taken_us / 3_600_000_000)).cast("bigint").alias("elapsed_hours"),
                    "limit_hours", status.alias("status"))
            .where(F.col("status").isNotNull()))


def dsar_sla_monthly(cases: DataFrame, as_of) -> DataFrame:
    """Per month opened and request type: opened, closed on time, breached, still open."""
    dsar = cases.where(F.col("kind") == "dsar")
    limit_us = DSAR_DAYS * 24 * 3_600_000_000
    end = F.coalesce(F.col("closed_at"), F.lit(as_of).cast("timestamp_ntz"))
    closed = F.col("closed_at").isNotNull()
    on_time = (closed & (F.col("closed_at") >= F.col("opened_at"))
               & (elapsed_us("closed_at", "opened_at") <= limit_us))
    breached = (~on_time & (elapsed_us(end, "opened_at") > limit_us) & F.col("delay_reason").isNull()
                & ~(closed & (F.col("closed_at") < F.col("opened_at"))))
    return (dsar.groupBy(F.trunc("opened_at", "month").alias("open_month"), "request_type")
            .agg(F.count(F.lit(1)).alias("opened"), F.count_if(on_time).alias("closed_on_time"),
                 F.count_if(breached).alias("breached"), F.count_if(~closed).alias("still_open")))


def new_notices(found: DataFrame, cases: DataFrame, catalog: DataFrame, sent: DataFrame) -> DataFrame:
    """One notice per breached case and status that ``sent`` lacks, for the owner of its dataset.

    The owner is NULL where the case names no dataset or the catalog no owner.
    """
    owners = catalog.select("dataset", "owner")
    return (found.where(F.col("status") != "invalid").select("case_id", "kind", "status")
            .join(sent.select("case_id", "status"), ["case_id", "status"], "left_anti")
            .join(cases.select("case_id", "dataset").join(owners, "dataset", "left"), "case_id")
            .select("case_id", "kind", "status", "dataset", "owner"))


# ------------------------------------------------------------------------ jobs
NOTICE_SCHEMA = "case_id long, kind string, status string, dataset string, owner string"
CASE_DATE = "2026-07-01 00:00:00"


def run_deadline_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Flag breaches and add a notice to the owners' outbox for each one not noticed before.

    The outbox lies beside the other tables of the shared working folder, one for each input folder.
    """
    from terrace.session import work_root
    from terrace.sources.tables import read_table
    from terrace.store import TableStore
    cases = read_table(spark, folder, "gov_cases")
    found = deadline_breaches(spark, cases, CASE_DATE)
    feed = hashlib.sha256(folder.encode()).hexdigest()[:16]
    outbox = TableStore(spark, f"{work_root(spark)}/terrace/deadline_notices/{feed}")
    notices = new_notices(found, cases, read_table(spark, folder, "catalog_entries"),
                          outbox.read("notices", NOTICE_SCHEMA))
    outbox.append(notices, "notices", uuid.uuid4().hex)
    return found


DEADLINE_BREACHES_SQL = """
WITH l(kind, limit_hours) AS (VALUES ('exception', 2160), ('dsar', 720), ('incident', 72), ('review_reply', 168)),
c AS (SELECT g.*, CAST(l.limit_hours AS BIGINT) AS limit_hours,
             epoch_us(coalesce(closed_at, TIMESTAMP '2026-07-01 00:00:00')) - epoch_us(opened_at) AS us,
             closed_at IS NOT NULL AND closed_at < opened_at AS invalid
      FROM gov_cases g LEFT JOIN l ON g.kind = l.kind),
s AS (SELECT *, CASE WHEN invalid THEN 'invalid'
                     WHEN us > limit_hours * 3600000000 AND NOT (kind = 'dsar' AND delay_reason IS NOT NULL)
                       THEN CASE WHEN closed_at IS NULL THEN 'breached_open' ELSE 'breached_closed' END END AS status
      FROM c)
SELECT case_id, kind, opened_at, closed_at,
       CASE WHEN NOT invalid THEN CAST(floor(us / 3600000000) AS BIGINT) END AS elapsed_hours, limit_hours, status
FROM s WHERE status IS NOT NULL
"""


def run_dsar_sla_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Subject requests per opening month and type: opened, on time, breached, still open."""
    from terrace.sources.tables import read_table
    return dsar_sla_monthly(read_table(spark, folder, "gov_cases"), CASE_DATE)


DSAR_SLA_MONTHLY_SQL = """
WITH d AS (SELECT *, closed_at IS NOT NULL AND closed_at >= opened_at
                     AND epoch_us(closed_at) - epoch_us(opened_at) <= 30 * 86400000000 AS on_time,
                  epoch_us(coalesce(closed_at, TIMESTAMP '2026-07-01 00:00:00')) - epoch_us(opened_at) AS us
           FROM gov_cases WHERE kind = 'dsar')
SELECT CAST(date_trunc('month', opened_at) AS DATE) AS open_month, request_type, count(*) AS opened,
       count(*) FILTER (WHERE on_time) AS closed_on_time,
       count(*) FILTER (WHERE NOT on_time AND us > 30 * 86400000000 AND delay_reason IS NULL
                          AND NOT (closed_at IS NOT NULL AND closed_at < opened_at)) AS breached,
       count(*) FILTER (WHERE closed_at IS NULL) AS still_open
FROM d GROUP BY 1, 2
"""
