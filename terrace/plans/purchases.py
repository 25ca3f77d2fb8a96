"""Purchases: typed clean load with quarantine, curated revenue tables and drift.

The raw feed repeats a re-delivered purchase as an identical row, so the clean load
keeps one row per ``purchase_id``. Amounts are parsed from text; unreadable ones and
unknown currencies go to quarantine with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.amounts import amount_band, amount_bin, normalize_currency, parse_amount
from terrace.functions.emails import email_domain, normalize_email, trim_pad
from terrace.operators.dedup import one_per_key

CLEAN_COLUMNS = ["purchase_id", "customer_email", "amount", "currency", "channel", "purchased_at",
                 "received_at"]
REVENUE_TYPE = "decimal(24,2)"


def typed_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase with parsed amount, currency, e-mail and a quarantine reason."""
    one = one_per_key(purchases, ["purchase_id"])
    amount = parse_amount("amount")
    currency = normalize_currency("currency")
    reason = F.when(amount.isNull(), "amount").when(currency.isNull(), "currency")
    return one.select("purchase_id", normalize_email("customer_email").alias("customer_email"),
                      amount.alias("amount"), currency.alias("currency"), "channel", "purchased_at",
                      "received_at", reason.alias("reason"))


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases whose amount and currency are readable, typed and normalised."""
    return typed_purchases(purchases).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_purchases(purchases: DataFrame) -> DataFrame:
    """purchase_id and reason of every purchase the clean load refuses."""
    return typed_purchases(purchases).where(F.col("reason").isNotNull()).select("purchase_id", "reason")


def known_customers(dimension: DataFrame) -> DataFrame:
    """Dimension e-mails trimmed of spaces and tabs; lowest key per trimmed value."""
    trimmed = dimension.select("customer_key", trim_pad("customer_email").alias("customer_email"))
    return (trimmed.groupBy("customer_email").agg(F.min("customer_key").alias("customer_key")))


def with_customer(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Clean purchases by customers known to the dimension, with their customer key.

    ``dimension`` is the customer dimension, or its ``known_customers`` mapping.
    """
    known = dimension if "customer_id" not in dimension.columns else known_customers(dimension)
    return clean.join(known, "customer_email", "inner")


def revenue_daily(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily purchases, customers, revenue and refunds per channel and currency."""
    known = with_customer(clean, dimension)
    return (known.groupBy(F.to_date("purchased_at").alias("purchase_date"), "channel", "currency")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("customer_email").alias("customers"),
                 F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
                 F.count_if(F.col("amount") < 0).alias("refunds")))


def customer_revenue_summary(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per customer and currency: purchases, revenue, first and last purchase."""
    known = with_customer(clean, dimension)
    return (known.groupBy("customer_key", "currency")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
                 F.min("purchased_at").alias("first_purchase_at"),
                 F.max("purchased_at").alias("last_purchase_at")))


def revenue_by_domain_monthly(clean: DataFrame) -> DataFrame:
    """Monthly revenue per e-mail domain and currency, plus a total row per month and currency.

    One ``rollup`` pass computes both levels; ``grouping`` tells them apart, so a
    detail row for a NULL domain is not confused with the total.
    """
    base = clean.select(F.trunc("purchased_at", "month").alias("month_start"), "currency",
                        email_domain("customer_email").alias("domain"), "amount")
    rolled = (base.rollup("month_start", "currency", "domain")
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
                   F.grouping_id().alias("gid"), F.grouping("domain").alias("g_domain")))
    return (rolled.where(F.col("gid") <= 1)
            .select("month_start", "domain", "currency", (F.col("g_domain") == 1).alias("is_total"),
                    "purchases", "revenue"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again, month by month.

    Refunds and guests are left out. Purchases are first summed per customer and month, so
    the window over a customer sees one row a month, however much they buy.
    """
    monthly = (clean.where((F.col("amount") >= 0) & F.col("customer_email").isNotNull())
               .groupBy("customer_email", F.trunc("purchased_at", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    cohort = F.min("month").over(Window.partitionBy("customer_email"))
    months = [F.year(c) * 12 + F.month(c) for c in ("month", "cohort_month")]
    cells = (monthly.withColumn("cohort_month", cohort)
             .groupBy("cohort_month", (months[0] - months[1]).cast("int").alias("month_no"))
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("purchases")))
    # Every customer buys in the month that makes the cohort, so month 0 has them all.
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort_month", "month_no", "cohort_size", "customers", "purchases",
                    (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention")))


def purchase_facts(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Each clean purchase with the version of the customer's name that was valid at the time.

    names: customer_email, version_no, customer_name, valid_from and valid_to (NULL: still valid).
    Versions of a customer don't overlap, so each purchase appears once; guests, purchases before
    the first version and those without an e-mail have no name. Later versions change no earlier row.
    """
    valid = ((F.col("p.customer_email") == F.col("v.customer_email")) & (F.col("v.valid_from") <= F.col("p.purchased_at"))
             & (F.col("v.valid_to").isNull() | (F.col("v.valid_to") > F.col("p.purchased_at"))))
    return (clean.alias("p").join(names.alias("v"), valid, "left")
            .select("purchase_id", "p.customer_email", "version_no", "customer_name", "amount", "currency", "channel", "purchased_at"))


def late_restatements(clean: DataFrame) -> DataFrame:
    """Purchases arriving after their day's totals were first published (day + 2, 00:00)."""
    day = F.to_date("purchased_at")
    published = F.date_add(day, 2).cast("timestamp_ntz")
    late = clean.where(F.col("received_at") >= published)
    return (late.groupBy(day.alias("purchase_date"), "currency")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.sum("amount").cast(REVENUE_TYPE).alias("late_amount")))


def k_anonymous_release(clean: DataFrame, k: int = 5) -> DataFrame:
    """Purchases without identifiers whose quasi-identifier group has at least k rows.

    Group sizes come from an aggregate (one row per group, small), joined back on
    the quasi-identifiers null-safely.
    """
    qi = ["channel", "currency", "purchase_month", "amount_band"]
    released = clean.select("channel", "currency", F.trunc("purchased_at", "month").alias("purchase_month"),
                            amount_band("amount").alias("amount_band"), "amount")
    sizes = released.groupBy(*qi).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    cond = [released[c].eqNullSafe(sizes[c]) for c in qi]
    return released.join(sizes, cond, "left_semi")


def drift_psi(clean_or_typed: DataFrame, baseline: tuple, current: tuple) -> DataFrame:
    """Population stability index of amounts per channel between two periods.

    One aggregate computes, per channel, the row count and mean of each period and
    the count in each of the nine amount bins; PSI uses add-one smoothing:
    share = (count + 1) / (rows + 9).
    """
    n_bins = 9
    ts = F.col("purchased_at")
    rows = clean_or_typed.where(F.col("amount").isNotNull()).select(
        "channel", "amount", amount_bin("amount").alias("bin"),
        F.when((ts >= F.lit(baseline[0]).cast("timestamp_ntz")) & (ts < F.lit(baseline[1]).cast("timestamp_ntz")), "b")
        .when((ts >= F.lit(current[0]).cast("timestamp_ntz")) & (ts < F.lit(current[1]).cast("timestamp_ntz")), "c")
        .alias("period"))
    rows = rows.where(F.col("period").isNotNull())
    aggs = []
    for p in ("b", "c"):
        in_p = F.col("period") == p
        aggs.append(F.count_if(in_p).alias(f"{p}_rows"))
        aggs.append(F.avg(F.when(in_p, F.col("amount").cast("double"))).alias(f"{p}_mean"))
        for i in range(n_bins):
            aggs.append(F.count_if(in_p & (F.col("bin") == i)).alias(f"{p}{i}"))
    per = rows.groupBy("channel").agg(*aggs)
    psi = F.lit(0.0)
    for i in range(n_bins):
        bs = (F.col(f"b{i}") + 1) / (F.col("b_rows") + n_bins)
        cs = (F.col(f"c{i}") + 1) / (F.col("c_rows") + n_bins)
        psi = psi + (cs - bs) * F.ln(cs / bs)
    return per.select("channel", F.col("b_rows").alias("baseline_rows"), F.col("c_rows").alias("current_rows"),
                      F.col("b_mean").alias("baseline_mean"), F.col("c_mean").alias("current_mean"),
                      psi.alias("psi"))


# ------------------------------------------------------------------------ jobs
def _read(spark, folder, name):
    from terrace.sources.tables import read_table
    return read_table(spark, folder, name)


def _dimension(spark, folder):
    from terrace.plans.customers import derive_dimension
    return derive_dimension(_read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files"))


def run_purchase_clean_load(spark, folder: str) -> DataFrame:
    """Publish the clean purchase table and write refused purchases to quarantine."""
    from terrace.session import run_folder
    from terrace.store import TableStore
    store = TableStore(spark, run_folder(spark, "purchase_clean_load"))
    typed = typed_purchases(_read(spark, folder, "purchases"))
    staged = store.version_path("purchases_stage", "1")
    typed.write.mode("errorifexists").parquet(staged)  # one pass feeds both outputs
    typed = spark.read.parquet(staged)
    store.append(typed.where(F.col("reason").isNotNull()).select("purchase_id", "reason"),
                 "purchases_quarantine", "1")
    result = store.publish(typed.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS), "purchases_clean", "1",
                           required=["purchase_id", "amount", "currency"], keys=["purchase_id"])
    if not result.published:
        raise RuntimeError(f"clean purchases refused: {result.report}")
    return store.read("purchases_clean")


# Readable amount per the clean-load rule, in DuckDB.
CLEAN_CTE = r"""
clean AS (
  SELECT purchase_id, lower(trim(customer_email, ' ' || chr(9))) AS customer_email,
         CAST(trim(amount, ' ') AS DECIMAL(14,2)) AS amount, upper(trim(currency)) AS currency,
         channel, purchased_at, received_at
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE regexp_full_match(trim(amount, ' '), '-?[0-9]+([.][0-9]{1,2})?')
    AND upper(trim(currency)) IN ('EUR', 'USD', 'GBP'))"""

PURCHASE_CLEAN_LOAD_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"


def run_revenue_by_domain_monthly(spark, folder: str) -> DataFrame:
    """Monthly revenue per e-mail domain and currency, with a total row per month and currency."""
    return revenue_by_domain_monthly(clean_purchases(_read(spark, folder, "purchases")))


REVENUE_BY_DOMAIN_MONTHLY_SQL = "WITH " + CLEAN_CTE + r""",
b AS (SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month_start, currency, amount,
             CASE WHEN strpos(customer_email, '@') > 0 THEN regexp_extract(customer_email, '@([^@]*)$', 1) END AS domain
      FROM clean)
SELECT month_start, domain, currency, false AS is_total, count(*) AS purchases,
       CAST(sum(amount) AS DECIMAL(24,2)) AS revenue FROM b GROUP BY 1, 2, 3
UNION ALL
SELECT month_start, NULL, currency, true, count(*), CAST(sum(amount) AS DECIMAL(24,2)) FROM b GROUP BY 1, 3
"""


def run_purchase_late_restatements(spark, folder: str) -> DataFrame:
    """Purchases per day and currency that arrived after the day's totals were first published."""
    return late_restatements(clean_purchases(_read(spark, folder, "purchases")))


PURCHASE_LATE_RESTATEMENTS_SQL = "WITH " + CLEAN_CTE + r"""
SELECT CAST(purchased_at AS DATE) AS purchase_date, currency, count(*) AS late_rows,
       CAST(sum(amount) AS DECIMAL(24,2)) AS late_amount
FROM clean WHERE received_at >= CAST(CAST(purchased_at AS DATE) + 2 AS TIMESTAMP)
GROUP BY 1, 2
"""


def run_purchase_cohort_retention(spark, folder: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again in later months."""
    return cohort_retention(clean_purchases(_read(spark, folder, "purchases")))


PURCHASE_COHORT_RETENTION_SQL = "WITH " + CLEAN_CTE + r""",
b AS (SELECT customer_email, CAST(date_trunc('month', purchased_at) AS DATE) AS m,
             CAST(date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_email)) AS DATE) AS cohort_month
      FROM clean WHERE amount >= 0 AND customer_email IS NOT NULL),
s AS (SELECT cohort_month, count(DISTINCT customer_email) AS cohort_size FROM b GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS month_no, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_email) AS customers, count(*) AS purchases,
       CAST(count(DISTINCT customer_email) AS DOUBLE) / any_value(cohort_size) AS retention
FROM b JOIN s USING (cohort_month) GROUP BY 1, 2
"""


def run_k_anonymize_purchases(spark, folder: str) -> DataFrame:
    """Purchases released without identifiers, only in quasi-identifier groups of five or more."""
    return k_anonymous_release(clean_purchases(_read(spark, folder, "purchases")), k=5)


K_ANONYMIZE_PURCHASES_SQL = "WITH " + CLEAN_CTE + r""",
r AS (SELECT channel, currency, CAST(date_trunc('month', purchased_at) AS DATE) AS purchase_month,
             CASE WHEN amount >= 1000 THEN '1000+' WHEN amount >= 500 THEN '500-1000'
                  WHEN amount >= 250 THEN '250-500' WHEN amount >= 100 THEN '100-250'
                  WHEN amount >= 50 THEN '50-100' WHEN amount >= 25 THEN '25-50'
                  WHEN amount >= 10 THEN '10-25' WHEN amount >= 0 THEN '0-10' ELSE '<0' END AS amount_band,
             amount FROM clean)
SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY channel, currency, purchase_month, amount_band) >= 5
"""


DRIFT_BASELINE = ("2026-01-01 00:00:00", "2026-04-01 00:00:00")
DRIFT_CURRENT = ("2026-04-01 00:00:00", "2026-07-01 00:00:00")


def run_dq_drift_psi(spark, folder: str) -> DataFrame:
    """Population stability index and count and mean change of amounts per channel between quarters."""
    return drift_psi(typed_purchases(_read(spark, folder, "purchases")), DRIFT_BASELINE, DRIFT_CURRENT)


DQ_DRIFT_PSI_SQL = r"""
WITH p AS (SELECT channel, CAST(trim(amount, ' ') AS DECIMAL(14,2)) AS amount, purchased_at
           FROM (SELECT DISTINCT * FROM purchases)
           WHERE regexp_full_match(trim(amount, ' '), '-?[0-9]+([.][0-9]{1,2})?')),
q AS (SELECT channel, amount,
             CASE WHEN purchased_at >= TIMESTAMP '2026-01-01' AND purchased_at < TIMESTAMP '2026-04-01' THEN 'b'
                  WHEN purchased_at >= TIMESTAMP '2026-04-01' AND purchased_at < TIMESTAMP '2026-07-01' THEN 'c' END AS period,
             CASE WHEN amount >= 1000 THEN 8 WHEN amount >= 500 THEN 7 WHEN amount >= 250 THEN 6
                  WHEN amount >= 100 THEN 5 WHEN amount >= 50 THEN 4 WHEN amount >= 25 THEN 3
                  WHEN amount >= 10 THEN 2 WHEN amount >= 0 THEN 1 ELSE 0 END AS bin FROM p),
r AS (SELECT * FROM q WHERE period IS NOT NULL),
t AS (SELECT channel, count(*) FILTER (WHERE period = 'b') AS baseline_rows,
             count(*) FILTER (WHERE period = 'c') AS current_rows,
             avg(CAST(amount AS DOUBLE)) FILTER (WHERE period = 'b') AS baseline_mean,
             avg(CAST(amount AS DOUBLE)) FILTER (WHERE period = 'c') AS current_mean FROM r GROUP BY 1),
bins AS (SELECT t.channel, s.bin FROM t, range(9) s(bin)),
c AS (SELECT channel, bin, count(*) FILTER (WHERE period = 'b') AS bc, count(*) FILTER (WHERE period = 'c') AS cc
      FROM r GROUP BY 1, 2),
sh AS (SELECT bins.channel, (coalesce(bc, 0) + 1.0) / (baseline_rows + 9) AS bs,
              (coalesce(cc, 0) + 1.0) / (current_rows + 9) AS cs
       FROM bins JOIN t ON bins.channel = t.channel LEFT JOIN c ON c.channel = bins.channel AND c.bin = bins.bin)
SELECT t.channel, baseline_rows, current_rows, baseline_mean, current_mean, psi
FROM t JOIN (SELECT channel, sum((cs - bs) * ln(cs / bs)) AS psi FROM sh GROUP BY 1) x ON x.channel = t.channel
"""


GOLD_KEYS = ["purchase_date", "channel", "currency"]
# Purchases received after this time reach the curated table as late restatements.
FIRST_PUBLICATION = "2026-07-01 00:00:00"


def run_gold_customer_revenue_daily(spark, folder: str) -> DataFrame:
    """Publish daily revenue for purchases received by the first publication, behind
    the quality gate, then recompute only the days that later purchases touch."""
    from terrace.session import ensure_checkpoint_dir, run_folder
    from terrace.store import TableStore
    store = TableStore(spark, run_folder(spark, "gold_customer_revenue_daily"))
    clean = clean_purchases(_read(spark, folder, "purchases"))
    ensure_checkpoint_dir(spark)
    # Used by the first publication and by the late-day refresh: computed once.
    dimension = known_customers(_dimension(spark, folder)).checkpoint()
    cutoff = F.lit(FIRST_PUBLICATION).cast("timestamp_ntz")
    daily = revenue_daily(clean.where(F.col("received_at") <= cutoff), dimension)
    result = store.publish(daily, "gold_customer_revenue_daily", "1",
                           required=["purchase_date", "channel", "currency", "revenue"], keys=GOLD_KEYS)
    if not result.published:
        raise RuntimeError(f"revenue table refused by its quality gate: {result.report}")
    refreshed = refresh_late_days(store, "gold_customer_revenue_daily", clean, dimension, FIRST_PUBLICATION)
    if not refreshed.published:
        raise RuntimeError(f"late-day refresh refused: {refreshed.report}")
    return store.read("gold_customer_revenue_daily")


def refresh_late_days(store, table: str, clean: DataFrame, dimension: DataFrame, arrived_after):
    """Recompute only the days that received purchases after ``arrived_after``.

    The touched days (one row per day: small) are found with one aggregate; only
    their purchases are aggregated again, and a new version replaces those days.
    """
    import uuid
    touched = (clean.where(F.col("received_at") > F.lit(arrived_after).cast("timestamp_ntz"))
               .select(F.to_date("purchased_at").alias("purchase_date")).distinct())
    days = clean.withColumn("purchase_date", F.to_date("purchased_at")).join(touched, "purchase_date", "left_semi")
    fresh = revenue_daily(days.drop("purchase_date"), dimension)
    kept = store.read(table).join(touched, "purchase_date", "left_anti")
    return store.publish(kept.unionByName(fresh), table, uuid.uuid4().hex[:8],
                         required=["purchase_date", "channel", "currency", "revenue"], keys=GOLD_KEYS)


def run_purchase_facts(spark, folder: str) -> DataFrame:
    """The sales fact table: purchases with the customer's name as it stood when they bought."""
    from terrace.plans.customers import customer_name_history
    names = customer_name_history(_read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files"))
    return purchase_facts(clean_purchases(_read(spark, folder, "purchases")), names)


def run_customer_revenue_summary(spark, folder: str) -> DataFrame:
    """Purchases, revenue, first and last purchase per known customer and currency."""
    return customer_revenue_summary(clean_purchases(_read(spark, folder, "purchases")), _dimension(spark, folder))


def _known_cte():
    from terrace.plans.customers import DIMENSION_KEYS_CTE
    return ("WITH " + CLEAN_CTE + "," + DIMENSION_KEYS_CTE + r""",
known AS (SELECT trim(customer_email, ' ' || chr(9)) AS e, min(customer_key) AS customer_key FROM dim GROUP BY 1),
kp AS (SELECT c.*, k.customer_key FROM clean c JOIN known k ON c.customer_email = k.e)""")


GOLD_CUSTOMER_REVENUE_DAILY_SQL = _known_cte() + """
SELECT CAST(purchased_at AS DATE) AS purchase_date, channel, currency, count(*) AS purchases,
       count(DISTINCT customer_email) AS customers, CAST(sum(amount) AS DECIMAL(24,2)) AS revenue,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM kp GROUP BY 1, 2, 3
"""

CUSTOMER_REVENUE_SUMMARY_SQL = _known_cte() + """
SELECT customer_key, currency, count(*) AS purchases, CAST(sum(amount) AS DECIMAL(24,2)) AS revenue,
       min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at
FROM kp GROUP BY 1, 2
"""
