"""Raw purchase load from a stream, each purchase once.

A re-delivered purchase repeats the whole row, arrival time included, so copies share
``(purchase_id, received_at)`` and fall into the same arrival day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.streaming.append_once import start_append_once

PURCHASE_RAW_COLUMNS = ["purchase_id", "customer_email", "amount", "currency", "channel", "purchased_at",
                        "received_at"]


def start_purchase_raw_load(stream: DataFrame, checkpoint: str, target: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append new purchases to the raw table (Parquet, partitioned by ``received_date``)."""
    rows = stream.select(*PURCHASE_RAW_COLUMNS, F.to_date("received_at").alias("received_date"))
    return start_append_once(rows, ["purchase_id", "received_at"], "received_date", checkpoint, target, trigger)


PURCHASE_RAW_LOAD_SQL = """
SELECT DISTINCT purchase_id, customer_email, amount, currency, channel, purchased_at, received_at FROM purchases
"""
