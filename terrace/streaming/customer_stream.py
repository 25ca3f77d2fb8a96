"""Customer files picked up as they land; each completed batch is loaded once.

The stream carries ``landed_files`` rows in arrival order, and the sender's manifests say how
many files each batch has. Each micro-batch appends its file records to a store table (a part
named by the micro-batch id, so a replayed micro-batch is not appended twice). A batch is
complete with the last of its announced files; files that land later, and files of batches
that never become complete, are held back. Complete batches go through ``CustomerLoader``,
whose load log records finished batches, so each is loaded exactly once across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.plans.customers import CustomerLoader, with_lines
from terrace.store import TableStore

LANDED = "landed_file_records"
HELD_BACK = "held_back_files"


class CustomerFeedStream:
    def __init__(self, spark: SparkSession, store: TableStore, feed_rows: DataFrame, manifests: DataFrame,
                 file_schema, secret: str | None = None):
        self.spark = spark
        self.store = store
        self.feed_rows = feed_rows
        self.manifests = manifests.select("batch_id", "file_count")
        self.file_schema = file_schema
        self.secret = secret

    def landed(self) -> DataFrame:
        """Every file seen so far, and whether it belongs to a complete batch (``accepted``)."""
        batch = Window.partitionBy("batch_id")
        files = self.store.read(LANDED, self.file_schema).join(self.manifests, "batch_id", "left")
        position = F.row_number().over(batch.orderBy("landed_at", "file_id"))
        full = F.count(F.lit(1)).over(batch) >= F.col("file_count")
        return files.withColumn("accepted", F.coalesce(full & (position <= F.col("file_count")), F.lit(False)))

    def complete(self, closed: bool = False) -> DataFrame:
        """Files of the batches to load by now.

        Batches are loaded in order of their last file, then of their id. So one that was
        completed by the newest arrival waits while a batch with a lower id may still be
        completed by a file of the same moment; the next arrival, or the feed's end, frees it.
        """
        accepted = self.landed().where("accepted").drop("accepted", "file_count")
        if closed:
            return accepted
        newest = self.store.read(LANDED, self.file_schema).agg(F.max("landed_at")).first()[0]
        lowest_open = (self.manifests.join(accepted.select("batch_id"), "batch_id", "left_anti")
                       .agg(F.min("batch_id")).first()[0])
        if newest is None or lowest_open is None:
            return accepted
        last = F.max("landed_at").over(Window.partitionBy("batch_id"))
        ready = (last < F.lit(newest)) | (F.col("batch_id") < lowest_open)
        return accepted.withColumn("ready", ready).where("ready").drop("ready")

    def load(self, closed: bool = False) -> DataFrame:
        files = with_lines(self.complete(closed), self.feed_rows)
        return CustomerLoader(self.spark, self.store, self.feed_rows, files, self.secret).run()

    def _on_batch(self, files: DataFrame, batch_id: int) -> None:
        self.store.append(files.select(*self.file_schema.names), LANDED, f"mb{batch_id:09d}")
        self.load()

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self._on_batch)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def finish(self) -> DataFrame:
        """Close the feed: load what is complete, record the files held back, return the dimension."""
        dimension = self.load(closed=True)
        held = self.landed().where("NOT accepted").select("file_id", "batch_id", "landed_at")
        self.store.publish(held, HELD_BACK, uuid.uuid4().hex)
        return dimension
