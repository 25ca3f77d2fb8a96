"""What became of every delivered row, from landing to the curated tables.

Rows are counted, never matched one by one: what a step removes is what went in less what came out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.dedup import first_per_key
from terrace.plans.customers import BATCH_ORDER, DIMENSION_KEYS_CTE, LINE_ORDER, derive_dimension, landed_lines
from terrace.plans.purchases import CLEAN_CTE, known_customers, typed_purchases

ARRIVAL = "arrival_date"


def _counted(df: DataFrame, outcome, sign: int = 1) -> DataFrame:
    """(arrival_date, outcome, n) with rows counted as sign each."""
    return df.groupBy(ARRIVAL, outcome.alias("outcome")).agg((F.count(F.lit(1)) * sign).alias("n"))


def _totals(feed: str, *counts: DataFrame) -> DataFrame:
    """The counts added up, without outcomes that didn't occur."""
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return (rows.groupBy(F.lit(feed).alias("feed"), ARRIVAL, "outcome").agg(F.sum("n").alias("row_count"))
            .where("row_count <> 0"))


def customer_rows(feed_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Lines per arrival day: no_file, repeated, rejected with their batch, added to the dimension, or known already."""
    lines = landed_lines(feed_rows, landed_files).withColumn(ARRIVAL, F.to_date("landed_at"))
    columns = ["batch_id", "batch_ts", ARRIVAL, "email", "name", *LINE_ORDER]
    kept = first_per_key(lines.select(*columns), ["batch_id", "email"], LINE_ORDER, keep_null_keys=True)
    failed = kept.where("email IS NULL OR name IS NULL").select("batch_id").distinct()
    passed = kept.join(failed, "batch_id", "left_anti")
    added = first_per_key(passed.select(ARRIVAL, F.lower("email").alias("email"), *BATCH_ORDER, *LINE_ORDER), ["email"], BATCH_ORDER + LINE_ORDER)
    lost = (feed_rows.join(landed_files.select("file_id"), "file_id", "left_anti")
            .select(F.lit(None).cast("date").alias(ARRIVAL)))
    repeated, known = F.lit("repeated"), F.lit("known")
    return _totals("customers", _counted(lost, F.lit("no_file")), _counted(lines, repeated), _counted(kept, repeated, -1),
                   _counted(kept.join(failed, "batch_id", "left_semi"), F.lit("rejected")),
                   _counted(passed, known), _counted(added, known, -1), _counted(added, F.lit("added")))


def purchase_rows(purchases: DataFrame, dimension: DataFrame) -> DataFrame:
    """Purchase deliveries per arrival day: repeated, quarantined, curated (known customer) or guest."""
    day = F.to_date("received_at").alias(ARRIVAL)
    typed = typed_purchases(purchases).select(day, "customer_email", "reason")
    # One row per customer and day first, so that a busy address weighs no more than others.
    buyers = typed.where("reason IS NULL").groupBy(ARRIVAL, "customer_email").agg(F.count(F.lit(1)).alias("n"))
    known = known_customers(dimension)
    sold = (buyers.join(known, "customer_email", "left")
            .groupBy(ARRIVAL, F.when(F.col("customer_key").isNull(), "guest").otherwise("curated").alias("outcome")).agg(F.sum("n").alias("n")))
    repeated = F.lit("repeated")
    return _totals("purchases", _counted(purchases.select(day), repeated), _counted(typed, repeated, -1),
                   _counted(typed.where("reason IS NOT NULL"), F.lit("quarantined")), sold)


def run_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered customer line and purchase by arrival day and outcome."""
    from terrace.sources.tables import read_table
    feed, files, purchases = (read_table(spark, folder, t) for t in ("feed_rows", "landed_files", "purchases"))
    return customer_rows(feed, files).unionByName(purchase_rows(purchases, derive_dimension(feed, files)))


ROW_ACCOUNTING_SQL = "WITH " + CLEAN_CTE + "," + DIMENSION_KEYS_CTE + r""",
known AS (SELECT DISTINCT trim(customer_email, ' ' || chr(9)) AS e FROM dim),
c AS (SELECT CAST(landed_at AS DATE) AS arrival_date,
             CASE WHEN email IS NOT NULL AND id NOT IN (SELECT id FROM firsts) THEN 'repeated'
                  WHEN batch_id IN (SELECT batch_id FROM bad) THEN 'rejected'
                  WHEN id IN (SELECT customer_id FROM dim) THEN 'added' ELSE 'known' END AS outcome FROM lines
      UNION ALL SELECT NULL, 'no_file' FROM feed_rows WHERE file_id NOT IN (SELECT file_id FROM landed_files)),
p AS (SELECT purchase_id, received_at, row_number() OVER (PARTITION BY purchase_id) AS copy FROM purchases),
o AS (SELECT CAST(p.received_at AS DATE) AS arrival_date,
             CASE WHEN copy > 1 THEN 'repeated' WHEN clean.purchase_id IS NULL THEN 'quarantined'
                  WHEN known.e IS NOT NULL THEN 'curated' ELSE 'guest' END AS outcome
      FROM p LEFT JOIN clean ON clean.purchase_id = p.purchase_id LEFT JOIN known ON known.e = clean.customer_email)
SELECT 'customers' AS feed, arrival_date, outcome, count(*) AS row_count FROM c GROUP BY 2, 3
UNION ALL SELECT 'purchases', arrival_date, outcome, count(*) FROM o GROUP BY 2, 3
"""
