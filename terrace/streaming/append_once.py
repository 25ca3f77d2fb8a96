"""Append a stream to a day-partitioned table, each record once, however late it comes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FILE_ROWS = 1 << 20  # a day with more new rows is written by several tasks


def make_table(rows: DataFrame, day: str, target: str) -> None:
    """Make the table at target readable before its first row; rows that it has stay."""
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("append").partitionBy(day).parquet(target)


def append_new(batch: DataFrame, keys: Sequence[str], day: str, target: str) -> None:
    """Append rows of batch whose keys the table at target lacks, looking only at the days in batch."""
    rows = dict(batch.groupBy(day).count().collect())
    days = list(rows)
    kept = (batch.sparkSession.read.schema(batch.schema).parquet(target)
            .where(F.col(day).isin(days) | F.col(day).isNull()))
    kept = kept.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [batch[k].eqNullSafe(kept[f"_{k}"]) for k in keys]
    new = batch.dropDuplicates(list(keys)).join(kept, same, "left_anti")
    # Rows of a day go to few tasks: otherwise each task writes a file for each day.
    share = F.pmod(F.xxhash64(*keys), F.lit(1 + max(rows.values(), default=0) // FILE_ROWS))
    new.repartition(day, share).write.mode("append").partitionBy(day).parquet(target)


def start_append_once(stream: DataFrame, keys: Sequence[str], day: str, checkpoint: str, target: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append rows of stream whose keys the Parquet table at target doesn't hold yet.

    day is the partition column; it must follow from the keys. Each micro-batch is compared
    with the days it touches alone, so no state is kept and nothing is ever too late. A
    micro-batch that is repeated after a stop finds its own rows and adds what is missing.
    """
    make_table(stream, day, target)
    return (stream.writeStream.foreachBatch(lambda batch, _: append_new(batch, keys, day, target))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
