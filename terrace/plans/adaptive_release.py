"""Release purchases in anonymous groups whose day and amount ranges follow the data.

A group is cut at the median of a day or an amount for as long as both halves keep k rows.
Large groups are cut by Spark, all of them once a round; as soon as a group is small, one task
cuts it to the end, so the number of rounds grows with the logarithm of the largest group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.plans.purchases import clean_purchases
from terrace.session import ensure_checkpoint_dir
from terrace.sources.tables import read_table

SMALL_GROUP = 1 << 17
GROUP = ["channel", "currency", "cell"]


def cut_to_the_end(days: np.ndarray, amounts: np.ndarray, k: int) -> list[np.ndarray]:
    """Row numbers of each final group."""
    final, waiting = [], [np.arange(len(days))]
    while waiting:
        rows = waiting.pop()
        values = sorted((days[rows], amounts[rows]), key=lambda v: -len(np.unique(v)))  # days first, if equal
        for value in values:
            low = value <= np.sort(value)[(len(rows) + 1) // 2 - 1]
            if k <= low.sum() <= len(rows) - k:
                waiting += [rows[low], rows[~low]]
                break
        else:
            final.append(rows)
    return final


def cut_once(rows: DataFrame, k: int) -> DataFrame:
    """rows with each group (cell) cut in two, and final set where no cut is allowed."""
    middle = {c: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})") for c in ("day", "amount")}
    halves = rows.groupBy(*GROUP).agg(*[m.alias(f"{c}_middle") for c, m in middle.items()],
                                      *[F.count_distinct(c).alias(f"{c}_values") for c in middle])
    placed = rows.join(halves, GROUP)
    low = {c: F.col(c) <= F.col(f"{c}_middle") for c in middle}
    sizes = placed.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(low[c]).alias(f"{c}_low") for c in middle])
    allowed = {c: F.col(f"{c}_low").between(k, F.col("n") - k) for c in middle}
    by_amount = allowed["amount"] & (~allowed["day"] | (F.col("amount_values") > F.col("day_values")))
    above = F.when(by_amount, ~low["amount"]).otherwise(~low["day"]).cast("int")
    cut = allowed["amount"] | allowed["day"]
    return placed.join(sizes, GROUP).select(
        "channel", "currency", "day", "amount", (~cut).alias("final"),
        F.when(cut, F.concat("cell", above.cast("string"))).otherwise(F.col("cell")).alias("cell"))


def adaptive_release(clean: DataFrame, k: int = 5) -> DataFrame:
    """One row per final group: channel, currency, the ranges of its days and amounts, and its purchases.

    clean: channel, currency, purchased_at, amount. Groups of a channel and currency with fewer
    than k rows are left out. NULL channels or currencies are left out too.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    rows = clean.where("channel IS NOT NULL AND currency IS NOT NULL").select(
        "channel", "currency", F.unix_date(F.to_date("purchased_at")).cast("long").alias("day"),
        (F.col("amount") * 100).cast("long").alias("amount"), F.lit(False).alias("final"), F.lit("").alias("cell")).checkpoint()
    done = []
    while True:
        sizes = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
        large = (F.col("n") > max(SMALL_GROUP, k)) & ~F.col("final")
        sized = rows.join(sizes.where(F.col("n") >= k), GROUP)
        done.append(sized.where(~large).drop("n"))
        rest = sized.where(large).drop("n")
        if rest.isEmpty():
            break
        rows = cut_once(rest, k).checkpoint()

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        days, amounts = group["day"].to_numpy(), group["amount"].to_numpy()
        parts = cut_to_the_end(days, amounts, k)
        ranges = [(days[p].min(), days[p].max(), amounts[p].min(), amounts[p].max(), len(p)) for p in parts]
        found = pd.DataFrame(ranges, columns=["day_from", "day_to", "amount_from", "amount_to", "purchases"])
        return found.assign(channel=group["channel"].iloc[0], currency=group["currency"].iloc[0])

    small, final = [], []
    for part in done:
        small.append(part.where(~F.col("final")))
        final.append(part.where("final"))
    schema = "day_from long, day_to long, amount_from long, amount_to long, purchases long, channel string, currency string"
    cut = _union(small).groupBy(*GROUP).applyInPandas(finish, schema)
    whole = (_union(final).groupBy(*GROUP).agg(
        *[f(c).alias(f"{c}_{end}") for c in ("day", "amount") for f, end in ((F.min, "from"), (F.max, "to"))],
        F.count(F.lit(1)).alias("purchases")).drop("cell"))
    return cut.unionByName(whole).select(
        "channel", "currency", *[F.date_from_unix_date(F.col(c).cast("int")).alias(c) for c in ("day_from", "day_to")],
        *[(F.col(c).cast("decimal(18,0)") / 100).cast("decimal(14,2)").alias(c) for c in ("amount_from", "amount_to")], "purchases")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def run_purchase_release_adaptive(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymous groups of at least five purchases."""
    return adaptive_release(clean_purchases(read_table(spark, folder, "purchases")))
