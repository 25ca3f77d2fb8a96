"""How far the distribution of purchase amounts moved between any two months, from stored summaries.

Each day and channel keeps a quantile sketch of its amounts. Sketches of days merge into those
of months, and two months are compared from their sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.amounts import parse_amount
from terrace.operators.dedup import one_per_key
from terrace.session import run_folder
from terrace.sources.tables import read_table

# Ranks read from a sketch of this size are off by less than 0.3% almost always.
SKETCH_SIZE = 1600
STEPS = 1000


def daily_amounts(purchases: DataFrame) -> DataFrame:
    """day, channel, rows and amounts (a sketch) of all purchases with a readable amount."""
    amounts = one_per_key(purchases, ["purchase_id"]).select(
        F.to_date("purchased_at").alias("day"), "channel", parse_amount("amount").cast("double").alias("amount"))
    return (amounts.where("amount IS NOT NULL").groupBy("day", "channel")
            .agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("amounts")))


def month_distances(days: DataFrame) -> DataFrame:
    """channel, earlier_month, later_month, their rows and the distance of their amounts, for every two months.

    The distance is the largest difference between the months' shares of amounts up to some x.
    Both months are read at a thousand quantiles, each of which adds a thousandth to the share, so
    the distance is off by the error of both sketches and a thousandth at most.
    """
    ranks = F.lit([i / STEPS for i in range(1, STEPS + 1)])
    months = (days.groupBy("channel", F.trunc("day", "month").alias("month"))
              .agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("amounts").alias("amounts"))
              .select("channel", "month", "rows", F.kll_sketch_get_quantile_double("amounts", ranks).alias("amounts")))
    earlier, later = (months.select("channel", *[F.col(c).alias(f"{side}_{c}") for c in ("month", "rows", "amounts")])
                      for side in ("earlier", "later"))
    pair = ["channel", "earlier_month", "later_month", "earlier_rows", "later_rows"]
    steps = F.concat(F.transform("earlier_amounts", lambda x: F.struct(x.alias("x"), F.lit(1).alias("step"))),
                     F.transform("later_amounts", lambda x: F.struct(x.alias("x"), F.lit(-1).alias("step"))))
    gap = F.abs(F.sum("step").over(Window.partitionBy(*pair).orderBy("x")))  # equal amounts are summed together
    return (earlier.join(later, "channel").where("earlier_month < later_month").select(*pair, F.inline(steps))
            .withColumn("gap", gap).groupBy(*pair).agg((F.max("gap") / STEPS).alias("distance")))


def run_amount_shift_between_months(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily summaries of all purchases and compare all months from them."""
    path = run_folder(spark, "amount_shift_between_months")
    daily_amounts(read_table(spark, folder, "purchases")).write.parquet(path)
    return month_distances(spark.read.parquet(path))


# Exact distances, which the job comes close to.
MONTH_DISTANCES_SQL = r"""
WITH p AS (SELECT channel, CAST(date_trunc('month', purchased_at) AS DATE) AS m, CAST(trim(amount, ' ') AS DECIMAL(14,2)) AS x
           FROM (SELECT DISTINCT * FROM purchases) WHERE regexp_full_match(trim(amount, ' '), '-?[0-9]+([.][0-9]{1,2})?')),
n AS (SELECT channel, m, count(*) AS n FROM p GROUP BY 1, 2),
q AS (SELECT a.channel, a.m AS am, b.m AS bm, a.n AS an, b.n AS bn FROM n a JOIN n b ON a.channel = b.channel AND a.m < b.m),
v AS (SELECT q.*, x, count(*) FILTER (WHERE m = am) AS ac, count(*) FILTER (WHERE m = bm) AS bc
      FROM q JOIN p ON p.channel = q.channel AND m IN (am, bm) GROUP BY ALL),
c AS (SELECT *, sum(ac) OVER w / an AS fa, sum(bc) OVER w / bn AS fb FROM v WINDOW w AS (PARTITION BY channel, am, bm ORDER BY x))
SELECT channel, am AS earlier_month, bm AS later_month, an AS earlier_rows, bn AS later_rows, max(abs(fa - fb)) AS distance
FROM c GROUP BY ALL
"""
