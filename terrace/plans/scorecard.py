"""Monthly governance scorecard per catalog dataset.

One row per (month, dataset) for every catalog dataset and every month the audit
record covers, combining:

* access: allowed and denied audit events, distinct users;
* deadlines: governance cases opened that month on the dataset, and how many of
  them breached their deadline (``cases.deadline_breaches``);
* reviews: active grants at the month's end whose review was overdue then;
* catalog health: ownership, stewardship, retention and lawful-basis gaps;
* freshness: whether the newest arrival before the month's end met the dataset's
  freshness limit (for the three raw feeds the platform ingests);
* quality: the worst customer-batch gate result of the month (customer raw data).

Each input is reduced to (month, dataset) first, so the joins are between small
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.times import elapsed_us
from terrace.plans.access import active_at
from terrace.plans.audit import events
from terrace.plans.cases import deadline_breaches
from terrace.plans.quality import batch_gate, catalog_gaps

SCORECARD_DATE = "2026-07-01 00:00:00"


def _months(lo, hi) -> list:
    out = []
    if lo is None:
        return out
    y, m = lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        out.append(lo.replace(year=y, month=m, day=1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def governance_scorecard(spark: SparkSession, catalog: DataFrame, audit: DataFrame, grants: DataFrame,
                         cases: DataFrame, feed_rows: DataFrame, landed_files: DataFrame,
                         purchases: DataFrame, as_of=SCORECARD_DATE) -> DataFrame:
    month = F.trunc("event_ts", "month")
    access = (events(audit.where(F.col("dataset").isNotNull()), ["event_ts", "dataset", "outcome", "user_id"])
              .groupBy(month.alias("month_start"), "dataset")
              .agg(F.count_if(F.col("outcome") == "allow").alias("allowed_events"),
                   F.count_if(F.col("outcome") == "deny").alias("denied_events"),
                   F.count_distinct("user_id").alias("users")))
    # The report's months, from the first to the last that any input has: a literal array of dates.
    spans = [df.agg(F.min(c), F.max(c)).first() for df, c in (
        (audit, month), (cases, F.trunc("opened_at", "month")), (landed_files, F.trunc("landed_at", "month")))]
    lo, hi = min((s[0] for s in spans if s[0]), default=None), max((s[1] for s in spans if s[1]), default=None)
    month_list = F.array(*[F.lit(m) for m in _months(lo, hi)])
    grid = catalog.select("dataset", "layer", "critical", F.explode(month_list).alias("month_start"))
    breaches = deadline_breaches(spark, cases, as_of).select("case_id", F.col("status").alias("deadline"))
    case_stats = (cases.where(F.col("dataset").isNotNull()).join(breaches, "case_id", "left")
                  .groupBy(F.trunc("opened_at", "month").alias("month_start"), "dataset")
                  .agg(F.count(F.lit(1)).alias("cases_opened"),
                       F.count_if(F.col("deadline").startswith("breached")).alias("cases_breached")))
    # Each grant is checked at the end of each report month (a fixed, small number).
    month_end = F.add_months(F.col("month_start"), 1).cast("timestamp_ntz")
    due = F.add_months(F.coalesce("last_review", F.to_date("granted_at")),
                       F.when(F.coalesce("privileged", F.lit(True)), 3).otherwise(12))
    reviews = (grants.select("*", F.explode(month_list).alias("month_start"))
               .where(active_at(month_end))
               .groupBy("month_start", "dataset")
               .agg(F.count(F.lit(1)).alias("active_grants"),
                    F.count_if(due < F.to_date(month_end)).alias("reviews_overdue")))
    gaps = catalog_gaps(catalog).select("dataset", F.size("issues").alias("catalog_issues"))
    feeds = [("bronze.customers_raw", landed_files, "landed_at"),
             ("bronze.purchases_raw", purchases, "received_at"),
             ("bronze.audit_log_raw", audit, "ingested_at")]
    arrivals = None
    for name, df, col in feeds:
        part = (df.groupBy(F.trunc(col, "month").alias("month_start"))
                .agg(F.max(col).alias("newest")).withColumn("dataset", F.lit(name)))
        arrivals = part if arrivals is None else arrivals.unionByName(part)
    # Newest arrival up to each month's end: a running max over the monthly maxima.
    upto = Window.partitionBy("dataset").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    newest = arrivals.select("month_start", "dataset", F.max("newest").over(upto).alias("newest"))
    limits = catalog.select("dataset", (F.col("freshness_sla_min") * 60).alias("limit_seconds"))
    age = elapsed_us(month_end, "newest") / 1_000_000
    fresh = newest.join(limits, "dataset").select("month_start", "dataset",
                                                  (age < F.col("limit_seconds")).alias("fresh_at_month_end"))
    gate = batch_gate(feed_rows, landed_files).join(
        landed_files.groupBy("batch_id").agg(F.max("landed_at").alias("ts")), "batch_id")
    quality = (gate.groupBy(F.trunc("ts", "month").alias("month_start"))
               .agg(F.min(F.col("status") == "passed").alias("quality_passed"))
               .withColumn("dataset", F.lit("bronze.customers_raw")))
    out = (grid.join(access, ["month_start", "dataset"], "left")
           .join(case_stats, ["month_start", "dataset"], "left")
           .join(reviews, ["month_start", "dataset"], "left")
           .join(gaps, "dataset", "left")
           .join(fresh, ["month_start", "dataset"], "left")
           .join(quality, ["month_start", "dataset"], "left"))
    zero = ["allowed_events", "denied_events", "users", "cases_opened", "cases_breached", "active_grants",
            "reviews_overdue", "catalog_issues"]
    return out.select("month_start", "dataset", "layer", "critical",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zero],
                      "fresh_at_month_end", "quality_passed")


def run_governance_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly governance scorecard over the platform's raw tables."""
    from terrace.sources.tables import read_table
    t = {n: read_table(spark, folder, n) for n in ("catalog_entries", "audit_log", "access_grants", "gov_cases",
                                                   "feed_rows", "landed_files", "purchases")}
    return governance_scorecard(spark, t["catalog_entries"], t["audit_log"], t["access_grants"], t["gov_cases"],
                                t["feed_rows"], t["landed_files"], t["purchases"])
