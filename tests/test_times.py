"""Elapsed times don't depend on the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrace.functions.times import elapsed_us, epoch_us


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_time_across_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(dt.datetime(2026, 3, 7, 12), dt.datetime(2026, 3, 9, 12, 0, 0, 5)),
                                      (dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 8)), (None, None)],
                                     "a timestamp_ntz, b timestamp_ntz")
        got = [r[0] for r in rows.select(elapsed_us("b", "a")).collect()]
        assert got == [48 * 3_600_000_000 + 5, -24 * 3_600_000_000, None]
        assert rows.select(epoch_us(F.lit("1970-01-02 00:00:00").cast("timestamp_ntz"))).first()[0] == 86_400_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
