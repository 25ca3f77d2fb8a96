"""Table constraints that Parquet tables do not enforce: required columns and keys.

Each check is one aggregate pass. ``violations`` returns a small report DataFrame
(one row per failed rule) so a publish step can store it; ``enforce_*`` raise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """Raised when a batch breaks a required-column or key rule."""

    def __init__(self, message: str, report: list[dict] | None = None):
        super().__init__(message)
        self.report = report or []


def null_counts(df: DataFrame, required: Sequence[str]) -> dict[str, int]:
    """NULLs per required column, in one aggregate."""
    if not required:
        return {}
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    return {c: int(row[c]) for c in required}


def key_surplus(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(duplicated key values, surplus rows) among rows whose key columns are all set.

    NULL keys never collide, as in a SQL unique constraint.
    """
    keyed = df.dropna(subset=list(keys))
    per_key = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(F.count_if(F.col("n") > 1).alias("dup"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("surplus")).first()
    return int(row["dup"]), int(row["surplus"])


def violations(df: DataFrame, required: Sequence[str] = (), keys: Sequence[str] = ()) -> list[dict]:
    """A list of failed rules: ``{"rule", "columns", "rows"}``; empty when clean."""
    report = []
    for column, n in null_counts(df, required).items():
        if n:
            report.append({"rule": "not_null", "columns": column, "rows": n})
    if keys:
        dup, surplus = key_surplus(df, keys)
        if surplus:
            report.append({"rule": "unique", "columns": ",".join(keys), "rows": surplus,
                           "keys": dup})
    return report


def check_table(df: DataFrame, required: Sequence[str] = (), keys: Sequence[str] = ()) -> tuple[int, list[dict]]:
    """(row count, failed rules) of a written table in one job.

    Rows are grouped by the key (or not at all), counting rows and NULLs of the
    required columns per group, and the groups are then summed; groups whose key
    has a NULL never count as repeats.
    """
    required, keys = list(required), list(keys)
    nulls = [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(required)]
    if keys:
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"), *nulls)
        keyed = F.lit(True)
        for k in keys:
            keyed = keyed & F.col(k).isNotNull()
        row = groups.agg(
            F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
            *[F.coalesce(F.sum(f"__n{i}"), F.lit(0)).alias(f"__n{i}") for i in range(len(required))],
            F.count_if(keyed & (F.col("__rows") > 1)).alias("dup"),
            F.coalesce(F.sum(F.when(keyed, F.col("__rows") - 1)), F.lit(0)).alias("surplus")).first()
    else:
        row = df.agg(F.count(F.lit(1)).alias("rows"), *nulls, F.lit(0).alias("dup"),
                     F.lit(0).alias("surplus")).first()
    report = [{"rule": "not_null", "columns": c, "rows": int(row[f"__n{i}"])}
              for i, c in enumerate(required) if row[f"__n{i}"]]
    if row["surplus"]:
        report.append({"rule": "unique", "columns": ",".join(keys), "rows": int(row["surplus"]),
                       "keys": int(row["dup"])})
    return int(row["rows"]), report


def enforce_not_null(df: DataFrame, required: Sequence[str]) -> None:
    bad = {c: n for c, n in null_counts(df, required).items() if n}
    if bad:
        raise ConstraintViolation(f"NULL in required columns: {bad}",
                                  [{"rule": "not_null", "columns": c, "rows": n} for c, n in bad.items()])


def enforce_unique(df: DataFrame, keys: Sequence[str]) -> None:
    dup, surplus = key_surplus(df, keys)
    if surplus:
        raise ConstraintViolation(f"{dup} key values of {list(keys)} repeat ({surplus} surplus rows)",
                                  [{"rule": "unique", "columns": ",".join(keys), "rows": surplus}])


def conform_columns(df: DataFrame, schema) -> DataFrame:
    """Pick columns by exact name; absent ones become typed NULLs, extra ones are dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
