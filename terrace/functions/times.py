"""Arithmetic on zone-less times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_us(end: Column | str, start: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end``, whatever the session's time zone.

    The times are subtracted as they are. A cast to a zoned time would read them in the
    session's zone and lose or gain an hour when its clocks change.
    """
    end, start = (F.col(c) if isinstance(c, str) else c for c in (end, start))
    return ((end - start).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")


def epoch_us(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time."""
    return elapsed_us(c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
