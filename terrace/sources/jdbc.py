"""Parallel table transfer with a relational database over JDBC.

Reads are split on a numeric column into ``partitions`` ranges between its bounds, so
each task reads one range; writes go out one connection per partition, batched.
JDBC writes commit per partition, so a failed write can leave part of a table:
write to a staging table and switch names in the database to publish atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Lower and upper bound of a split column, from one aggregate."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    return int(lo or 0), int(hi or 0)


def read_table(spark: SparkSession, url: str, table: str, split_column: str, lower: int, upper: int,
               partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on ``split_column``."""
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", partitions: int | None = None,
                batch_size: int = 10000, properties: dict | None = None) -> None:
    """Write ``df`` with one connection per partition (at most ``partitions``)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out = df.repartition(partitions) if partitions else df
    out.write.jdbc(url, table, mode=mode, properties=props)
