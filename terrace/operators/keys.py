"""Gapless surrogate keys without a single-partition window.

A plain ``row_number()`` over a global order moves every row into one task. Instead
the order is cut into deterministic buckets (a prefix of the order plus a coarse slice
of its last column), each bucket is counted, a running sum over the small bucket table
gives each bucket's first key, and ``row_number`` numbers rows within their bucket.
Only the bucket table (rows / bucket width) goes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_buckets(order: Sequence[str], width: int = DEFAULT_BUCKET_WIDTH) -> list[Column]:
    """Bucket columns for an order whose last column is integral (e.g. a line number)."""
    *prefix, last = order
    return [F.col(c) for c in prefix] + [F.floor(F.col(last) / F.lit(width))]


def gapless_keys(df: DataFrame, order: Sequence[str], key: str, start=0,
                 buckets: Sequence[Column] | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Add ``key`` = start + 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column). ``buckets`` must be
    non-decreasing along ``order``; by default the order's prefix plus the last column
    divided by 65,536. ``start`` is the stored high-water mark. With ``within``
    (leading bucket columns, e.g. a file path) numbering restarts in each group.
    """
    bucket_cols = list(buckets) if buckets is not None else default_buckets(order)
    names = [f"__kb{i}" for i in range(len(bucket_cols))]
    tagged = df.select("*", *[c.alias(n) for c, n in zip(bucket_cols, names)])
    counts = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("__kn"))
    # The bucket table is small (rows / width); one ordered pass gives each start.
    groups = names[:len(within)]
    running = (Window.partitionBy(*groups) if groups else Window).orderBy(
        *[F.col(n).asc_nulls_first() for n in names]).rowsBetween(Window.unboundedPreceding, -1)
    other = [f"__ko{i}" for i in range(len(names))]
    offsets = counts.select(
        *[F.col(n).alias(o) for n, o in zip(names, other)],
        F.coalesce(F.sum("__kn").over(running), F.lit(0)).alias("__koff"))
    # Bucket values may be NULL, so match them null-safely. The bucket table goes to the rows,
    # which then move only once, and a start tells buckets apart as each has a row.
    cond = [F.col(n).eqNullSafe(F.col(o)) for n, o in zip(names, other)]
    numbered = tagged.join(F.broadcast(offsets), cond, "inner")
    within = Window.partitionBy(*groups, "__koff").orderBy(*[_col(c).asc_nulls_first() for c in order])
    return numbered.select(
        *df.columns,
        (F.lit(start).cast("bigint") + F.col("__koff") + F.row_number().over(within)).alias(key),
    )
