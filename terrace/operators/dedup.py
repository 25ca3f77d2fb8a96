"""Deduplication operators.

Hot keys (a placeholder address on 2% of lines, a service account on a tenth of the
audit record) would put one group into one task under a window. These operators use
aggregates instead, which combine map-side before the shuffle, so a hot key costs one
row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where repeated deliveries of a key are identical copies.

    Copies are equal in every column, so ``distinct`` keeps exactly one row per key;
    it is a hash aggregate with map-side combine (``dropDuplicates`` on the key alone
    would keep ``first`` of each other column, a sort-based aggregate for strings).
    """
    return df.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, keep_null_keys: bool = True,
                  extra: Sequence[Column] = (), distinct_order: bool = False) -> DataFrame:
    """Keep, per key, the row that comes first in ``order`` (a total order).

    Rows whose key has a NULL are never in conflict: with ``keep_null_keys`` they are
    all kept, otherwise dropped. The winner is found with ``min(struct(order, row))``
    per key, so no row is shuffled twice and hot keys are pre-aggregated.
    ``extra`` adds aggregate columns over the whole group (e.g. a count). With
    ``distinct_order``, for rows that all differ in ``order``, rows with a NULL key are groups
    of their own, so that the input is read once.
    """
    keys = list(keys)
    order_names = [f"__o{i}" for i in range(len(order))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[_col(o).alias(n) for o, n in zip(order, order_names)],
                      *[F.col(c) for c in rest])
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    alone = keep_null_keys and distinct_order
    own = [F.when(has_null, _col(o)).alias(f"__n{i}") for i, o in enumerate(order)] if alone else []
    keyed = df if alone else df.where(~has_null)
    winners = keyed.groupBy(*keys, *own).agg(F.min(packed).alias("__w"), *extra).drop(*[f"__n{i}" for i in range(len(own))])
    extra_names = [c for c in winners.columns if c not in keys and c != "__w"]
    out = winners.select(*keys, *[F.col(f"__w.{c}") for c in rest], *extra_names)
    out = out.select(*df.columns, *extra_names)
    if alone or not keep_null_keys:
        return out
    nulls = df.where(has_null)
    for c in out.columns:
        if c not in df.columns:
            nulls = nulls.withColumn(c, F.lit(None).cast(out.schema[c].dataType))
    return out.unionByName(nulls)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep, per key, the row that comes last in ``order``; NULL keys form one group."""
    order_names = [f"__o{i}" for i in range(len(order))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[_col(o).alias(n) for o, n in zip(order, order_names)],
                      *[F.col(c) for c in rest])
    winners = df.groupBy(*keys).agg(F.max(packed).alias("__w"))
    return winners.select(*keys, "__w.*").select(*df.columns)
