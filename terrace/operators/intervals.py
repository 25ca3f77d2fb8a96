"""Many time intervals looked up in many rows, without joining each interval to all of its rows.

Time is cut into equal slices that hold a few rows of each group. Only the slices in which an
interval begins and ends are compared row by row. Those between are put together from blocks of
1, 8, 64, ... slices whose rows are sorted once, so the work grows with rows plus intervals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.times import elapsed_us

BLOCK = 8


def time_slices(df: DataFrame, group: str, time: str, rows: int) -> tuple[Callable[[str], Column], int]:
    """A function that gives the slice of a time column, and the number of slices.

    Slices hold about ``rows`` rows of each group. Times before the first row are in slice -1.
    """
    n, groups, first, last = df.agg(F.count(time), F.count_distinct(group), F.min(time), F.max(time)).first()
    if not n:
        return lambda at: F.lit(-1).cast("bigint"), 0
    span = (last - first) // dt.timedelta(microseconds=1)
    width = max(1, span * rows * max(1, groups) // n)
    slices = span // width + 1
    start = F.lit(first.isoformat(" ")).cast("timestamp_ntz")
    return lambda at: F.greatest(F.lit(-1), F.least(F.lit(slices), F.floor(elapsed_us(at, start) / width))).cast("bigint"), slices


def _level_blocks(level: int, first: Column, end: Column) -> Column:
    blocks = F.when(end > first, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(blocks, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """The fewest blocks (level, block) that make up the slices from first to before end."""
    found = []
    for level in range(levels):
        low, high = F.ceil(first / BLOCK**level), F.floor(end / BLOCK**level)
        left, right = high, high
        if level + 1 < levels:  # what lies between is left to larger blocks
            left = F.least(F.ceil(first / BLOCK**(level + 1)) * BLOCK, high)
            right = F.greatest(F.floor(end / BLOCK**(level + 1)) * BLOCK, left)
        found += [_level_blocks(level, low, left), _level_blocks(level, right, high)]
    return F.concat(*found)


def count_between(intervals: DataFrame, rows: DataFrame, group: str, time: str, before: str, counts: Sequence[str],
                  slice_rows: int = 128) -> DataFrame:
    """Each distinct interval (group, since, until) with the sums of ``counts`` over its rows.

    A row counts if its time lies in the interval, both ends included, and ``before`` is NULL or
    earlier than since. With the time at which the same user came last as ``before``, each user
    counts once. Intervals without such rows are left out.
    """
    slice_of, slices = time_slices(rows, group, time, slice_rows)
    levels = 1
    while BLOCK**levels < slices:
        levels += 1
    key = [group, "since", "until"]
    intervals = intervals.select(*key).distinct().withColumn("first", slice_of("since")).withColumn("last", slice_of("until"))
    rows = rows.select(group, time, before, *counts).withColumn("slice", slice_of(time))
    ends = intervals.select(*key, F.explode(F.array_distinct(F.array("first", "last"))).alias("slice"))
    at_ends = (ends.join(rows, [group, "slice"])
               .where(F.col(time).between(F.col("since"), F.col("until")) & (F.col(before).isNull() | (F.col(before) < F.col("since"))))
               .groupBy(*key).agg(*[F.sum(c).alias(c) for c in counts]))
    # In each block, rows and intervals stand in one line: an interval counts the rows before it.
    blocks = F.array(*[F.struct(F.lit(level).alias("level"), F.floor(F.col("slice") / BLOCK**level).alias("block")) for level in range(levels)])
    held = rows.select(group, F.inline(blocks), F.col(before).alias("at"), *counts, F.lit(True).alias("held"))
    asked = intervals.select(*key, F.inline(_blocks(F.col("first") + 1, F.col("last"), levels)), F.col("since").alias("at"), F.lit(False).alias("held"))
    line = Window.partitionBy(group, "level", "block").orderBy(F.asc_nulls_first("at"), "held").rowsBetween(Window.unboundedPreceding, 0)
    between = (held.unionByName(asked, allowMissingColumns=True).withColumns({c: F.sum(c).over(line) for c in counts})
               .where(~F.col("held")).select(*key, *counts))
    return at_ends.unionByName(between).groupBy(*key).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
