"""Purchase and exact customer counts per day, week and month, added up from stored days.

Distinct customers can't be added up, but sets of them can be joined. So each customer has a
gapless number, and each day keeps its customers as bitmaps over these numbers. Counts of
any longer period follow from the bitmaps of its days, without reading purchases again, and
a late purchase changes its own day and the periods around it alone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.keys import gapless_keys
from terrace.plans.purchases import CLEAN_CTE, FIRST_PUBLICATION, clean_purchases
from terrace.session import ensure_checkpoint_dir, run_folder
from terrace.sources.tables import read_table
from terrace.store import TableStore

NUMBERS, DAYS, TOTALS = "customer_numbers", "purchase_days", "purchase_totals"
TOTAL_KEYS = ["period", "period_start", "channel"]
NUMBER_BUCKETS = 1 << 12


def number_customers(store: TableStore, clean: DataFrame) -> DataFrame:
    """Give each new customer_email the next number and return all numbers; known ones never change."""
    store.ensure(NUMBERS, "customer_email string, customer_no long", appended=True)
    known = store.read(NUMBERS)
    last = known.agg(F.max("customer_no")).first()[0] or 0
    new = (clean.select("customer_email").where(F.col("customer_email").isNotNull()).distinct()
           .join(known, "customer_email", "left_anti")
           .withColumn("bucket", F.pmod(F.xxhash64("customer_email"), F.lit(NUMBER_BUCKETS))))
    numbered = gapless_keys(new, ["bucket", "customer_email"], "customer_no", last, [F.col("bucket")])
    store.append(numbered.drop("bucket"), NUMBERS, uuid.uuid4().hex[:8])
    return store.read(NUMBERS)


def day_rows(clean: DataFrame, numbers: DataFrame) -> DataFrame:
    """(day, channel, bucket, purchases, customers): a bitmap of the customers of each run of numbers.

    Purchases without an address have the bucket NULL and an empty bitmap.
    """
    return (clean.join(numbers, "customer_email", "left")
            .groupBy(F.to_date("purchased_at").alias("day"), "channel", F.bitmap_bucket_number("customer_no").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.bitmap_construct_agg(F.bitmap_bit_position("customer_no")).alias("customers")))


def period_totals(days: DataFrame) -> DataFrame:
    """Purchases and customers of each day, week (from Monday) and month, per channel and (channel NULL) together."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")],
                      F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    joined = (days.select(F.inline(periods), F.col("channel").alias("one"), "bucket", "purchases", "customers")
              .withColumn("channel", F.explode(F.array("one", F.lit(None))))
              .groupBy(*TOTAL_KEYS, "bucket").agg(F.sum("purchases").alias("purchases"), F.bitmap_or_agg("customers").alias("customers")))
    return joined.groupBy(*TOTAL_KEYS).agg(F.sum("purchases").alias("purchases"), F.sum(F.bitmap_count("customers")).alias("customers"))


def periods_of(days: Iterable[dt.date]) -> set[tuple[str, dt.date]]:
    """The day, week and month around each day."""
    return {p for day in days for p in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1)))}


def refresh_totals(store: TableStore, clean: DataFrame, changed: DataFrame) -> DataFrame:
    """Recompute the days of ``changed`` purchases from ``clean`` (all purchases), and the periods that contain them.

    Other days and periods keep what is stored. Returns the totals.
    """
    day = F.to_date("purchased_at")
    days = changed.select(day.alias("day")).distinct()
    rows = clean.withColumn("day", day).join(days, "day", "left_semi").drop("day")
    store.write_parts(day_rows(rows, number_customers(store, rows)), DAYS, F.col("day"), "bucket")
    touched = periods_of(r.day for r in days.collect())  # as many as the calendar has, at most
    if touched:
        near = [name for name in store.parts(DAYS) if periods_of([dt.date.fromisoformat(name)]) & touched]
        names = store.spark.createDataFrame(sorted(touched), "period string, period_start date")
        fresh = period_totals(store.read_parts(DAYS, near)).join(names, TOTAL_KEYS[:2], "left_semi")
        old = store.read(TOTALS)
        totals = fresh if old is None else fresh.unionByName(old.join(names, TOTAL_KEYS[:2], "left_anti"))
        store.publish(totals, TOTALS, uuid.uuid4().hex[:8], keys=TOTAL_KEYS)
        store.delete_retired_parts(DAYS)
    return store.read(TOTALS, "period string, period_start date, channel string, purchases long, customers long")


def run_purchase_totals_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the purchases known at the first publication, then refreshed for those that came late."""
    store = TableStore(spark, run_folder(spark, "purchase_totals_by_period"))
    ensure_checkpoint_dir(spark)
    clean = clean_purchases(read_table(spark, folder, "purchases"))
    clean = clean.select("customer_email", "channel", "purchased_at", "received_at").checkpoint()
    late = F.col("received_at") > F.lit(FIRST_PUBLICATION).cast("timestamp_ntz")
    refresh_totals(store, clean.where(~late), clean.where(~late))
    return refresh_totals(store, clean, clean.where(late))


PURCHASE_TOTALS_BY_PERIOD_SQL = "WITH " + CLEAN_CTE + """,
p AS (SELECT unnest([{'p': 'day', 's': CAST(purchased_at AS DATE)}, {'p': 'week', 's': CAST(date_trunc('week', purchased_at) AS DATE)},
                     {'p': 'month', 's': CAST(date_trunc('month', purchased_at) AS DATE)}]) AS x, channel, customer_email FROM clean)
SELECT x.p AS period, x.s AS period_start, channel, count(*) AS purchases, count(DISTINCT customer_email) AS customers
FROM p GROUP BY GROUPING SETS ((1, 2, 3), (1, 2))
"""
