"""Audit record from a stream: clean day-partitioned ingest and hourly counts.

A delivery may repeat exactly. The ingest and the complete hourly counts keep every event,
however late it arrives. Closed hours are emitted behind a watermark, as rows come in
arrival order and an on-time row has a limit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.times import elapsed_us
from terrace.plans.audit import AUDIT_COLUMNS
from terrace.store import TableStore
from terrace.streaming.append_once import append_new, make_table, start_append_once

ON_TIME_LIMIT_SECONDS = 2 * 3600  # a record later than this is late for hourly counts
# Watermark on the hour an on-time row belongs to: its two-hour limit plus the hour.
ON_TIME_HOUR_DELAY = "3 hours"


def start_audit_log_ingest(stream: DataFrame, checkpoint: str, target: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append each event once, however late, to a table partitioned by ``event_date``."""
    rows = stream.select(*AUDIT_COLUMNS, F.to_date("event_ts").alias("event_date"))
    return start_append_once(rows, ["event_id", "event_ts"], "event_date", checkpoint, target, trigger)


def _late(df: DataFrame):
    return elapsed_us("ingested_at", "event_ts") > ON_TIME_LIMIT_SECONDS * 1_000_000


def on_time_window_counts(stream: DataFrame) -> DataFrame:
    """Hourly on-time events and distinct users per dataset.

    Rows come in arrival order and an on-time row arrives within two hours of its
    event, so no on-time row falls behind a watermark of two hours plus the hour on
    the row's hour; a window is emitted once no on-time row can still arrive.
    """
    hour = F.date_trunc("hour", "event_ts").cast("timestamp")
    on_time = (stream.where(~_late(stream)).select("event_id", hour.alias("__h"), "user_id", "dataset")
               .withWatermark("__h", ON_TIME_HOUR_DELAY)
               .dropDuplicates(["event_id", "__h"]))
    return (on_time.groupBy("__h", "dataset")
            .agg(F.count(F.lit(1)).alias("events"), F.size(F.collect_set("user_id")).cast("bigint").alias("users"))
            .select(F.col("__h").cast("timestamp_ntz").alias("window_start"), "dataset", "events", "users"))


def window_counts(events: DataFrame) -> DataFrame:
    """Hourly on-time events, distinct on-time users and late rows per dataset; ``events`` has each event once."""
    late = _late(events)
    return (events.groupBy(F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("window_start"), "dataset")
            .agg(F.count_if(~late).alias("events"), F.count_distinct(F.when(~late, F.col("user_id"))).alias("users"),
                 F.count_if(late).alias("late_rows")))


class WindowTable:
    """The complete hourly counts, one part per day; a late row has its day counted again.

    Events are kept once each under ``events``, partitioned by day, so there is no delay
    after which a late row would be lost. A micro-batch that is repeated after a stop adds
    no event and counts its days again. One commit swaps all days that a micro-batch touches.
    """

    TABLE = "audit_window_counts"

    def __init__(self, store: TableStore, events: str):
        self.store = store
        self.events = events

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        append_new(batch, ["event_id", "event_ts"], "event_date", self.events)
        days = [r[0] for r in batch.select("event_date").distinct().collect()]
        if not days:
            return
        # A new session's batch may not share the store's: read with the store's own.
        kept = self.store.spark.read.schema(batch.schema).parquet(self.events).where(F.col("event_date").isin(days))
        run = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        part = F.concat(F.to_date("window_start").cast("string"), F.lit(f"-{run}"))
        new = {str(d): f"{d}-{run}" for d in days}
        self.store.stage_partitions(window_counts(kept).withColumn("part", part), self.TABLE, "part",
                                    list(new.values()), order="window_start")
        old = [c for c in self.store.committed_parts(self.TABLE) if c[:10] in new]
        self.store.commit_many([*[(self.TABLE, "part", name, {}) for name in new.values()],
                                *[(self.TABLE, "drop_part", name, {}) for name in old]])

    def read(self) -> DataFrame:
        return self.store.read(self.TABLE)


def start_window_counts(stream: DataFrame, checkpoint: str, target: str, store: TableStore,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Two checkpointed queries: closed on-time windows (append) and the complete table."""
    trig = trigger or {"availableNow": True}
    rows = stream.select("event_id", "event_ts", "user_id", "dataset", "ingested_at",
                         F.to_date("event_ts").alias("event_date"))
    make_table(rows, "event_date", target + "/events")
    table = WindowTable(store, target + "/events")
    return [
        on_time_window_counts(stream).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint + "/on_time").trigger(**trig).start(target + "/closed_on_time"),
        rows.writeStream.foreachBatch(table.upsert)
        .option("checkpointLocation", checkpoint + "/all").trigger(**trig).start(),
    ]


AUDIT_LOG_INGEST_SQL = """
SELECT DISTINCT *, CAST(event_ts AS DATE) AS event_date FROM audit_log
"""

AUDIT_WINDOW_COUNTS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT * FROM audit_log),
f AS (SELECT *, epoch_us(ingested_at) - epoch_us(event_ts) > 7200000000 AS late FROM e)
SELECT date_trunc('hour', event_ts) AS window_start, dataset, count(*) FILTER (WHERE NOT late) AS events,
       count(DISTINCT user_id) FILTER (WHERE NOT late) AS users, count(*) FILTER (WHERE late) AS late_rows
FROM f GROUP BY 1, 2
"""
