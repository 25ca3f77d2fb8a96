"""Streaming jobs over small files landed by the test, with a stop and restart."""

import datetime as dt

from pyspark.sql import functions as F

from terrace.plans.audit import AUDIT_SCHEMA
from terrace.store import TableStore
from terrace.streaming.append_once import append_new, make_table
from terrace.streaming.audit_stream import WindowTable, start_audit_log_ingest, start_window_counts
from terrace.streaming.customer_stream import HELD_BACK, CustomerFeedStream
from terrace.streaming.purchase_stream import start_purchase_raw_load

T0 = dt.datetime(2026, 3, 1, 10, 0)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _audit_rows():
    # Made-up audit events: (event_id, event minute, arrival minute, user, dataset).
    spec = [(1, 0, 1, 7, "a"), (2, 5, 6, 8, "a"), (2, 5, 6, 8, "a"), (3, 10, 200, 7, "a"),
            (4, 70, 71, 9, None), (5, 75, 5000, 9, None), (6, 400, 401, 7, "b"), (6, 400, 401, 7, "b")]
    return [(i, _at(e), u, "consumer", d, "select", "allow", None, f"r{i}", None, _at(a)) for i, e, a, u, d in spec]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(AUDIT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_audit_ingest_survives_restart(spark, scratch):
    rows = sorted(_audit_rows(), key=lambda r: r[-1])
    six_days_late = (9, _at(-6 * 1440), *rows[0][2:])
    for chunk in (rows[:4], rows[4:], [six_days_late, rows[0]]):
        _land(spark, chunk, scratch + "/in")
        start_audit_log_ingest(_stream(spark, scratch + "/in"), scratch + "/cp", scratch + "/out").awaitTermination()
    out = spark.read.parquet(scratch + "/out")
    assert sorted(r.event_id for r in out.collect()) == [1, 2, 3, 4, 5, 6, 9]
    assert {r.event_date for r in out.collect()} == {T0.date(), _at(-6 * 1440).date()}


def test_window_counts_split_on_time_and_late(spark, scratch):
    rows = sorted(_audit_rows(), key=lambda r: r[-1])
    store = TableStore(spark, scratch + "/store")
    six_days_late = (9, _at(-6 * 1440), *rows[0][2:])
    for chunk in (rows[:3], rows[3:6], rows[6:], [six_days_late, rows[0]]):
        _land(spark, chunk, scratch + "/in")
        for q in start_window_counts(_stream(spark, scratch + "/in"), scratch + "/cp", scratch + "/out", store):
            q.awaitTermination()
    got = sorted((r.window_start, r.dataset or "", r.events, r.users, r.late_rows)
                 for r in WindowTable(store, scratch + "/out/events").read().collect())
    hour = T0.replace(minute=0)
    assert got == [(hour - dt.timedelta(days=6), "a", 0, 0, 1), (hour, "a", 2, 2, 1), (hour + dt.timedelta(hours=1), "", 1, 1, 1),
                   (hour + dt.timedelta(hours=6), "b", 1, 1, 0)]


def test_purchase_stream_keeps_each_purchase_once(spark, scratch):
    schema = ("purchase_id long, customer_email string, amount string, currency string, channel string, "
              "purchased_at timestamp_ntz, received_at timestamp_ntz")
    # Made-up purchases; purchase 2 is delivered twice, once in each landed file.
    one = [(1, "a@x.io", "1.00", "EUR", "web", _at(0), _at(1)), (2, " B@x.io", "n/a", None, "app", _at(2), _at(3))]
    two = [(2, " B@x.io", "n/a", None, "app", _at(2), _at(3)), (3, None, "5", "usd", "store", _at(4), _at(9))]
    # Comes two days behind the others.
    late = [(4, None, "5", "usd", "store", _at(-2880), _at(-2880)), two[0]]
    for chunk in (one, two, late):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(scratch + "/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(scratch + "/in")
        start_purchase_raw_load(stream, scratch + "/cp", scratch + "/raw").awaitTermination()
    got = sorted(tuple(r)[:-1] for r in spark.read.parquet(scratch + "/raw").collect())
    assert got == sorted({*one, *two, *late}, key=lambda r: r[0])


def test_customer_batches_load_when_their_announced_files_are_in(spark, scratch):
    # Made-up files (file, batch, arrival minute), each with one line. Batch 2 is announced with two
    # files and gets three, batch 3 never gets its second one, and nobody announced batch 4.
    files = [(1, 2, 1), (2, 1, 2), (3, 2, 3), (4, 2, 4), (5, 3, 5), (6, 4, 6)]
    file_type = "file_id long, batch_id long, landed_at timestamp_ntz"
    feed = spark.createDataFrame([(f, f, 1, f"N{f}", f"p{f}@x.example") for f, _, _ in files],
                                 "row_id long, file_id long, line_no int, name string, email string")
    manifests = spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "batch_id long, file_count long")
    schema = spark.createDataFrame([], file_type).schema
    results = []
    for step in (3, 6):
        base = f"{scratch}/{step}"
        stream = CustomerFeedStream(spark, TableStore(spark, base + "/store"), feed, manifests, schema)
        for i in range(0, 6, step):
            landed = [(f, b, _at(m)) for f, b, m in files[i:i + step]]
            spark.createDataFrame(landed, schema).coalesce(1).write.mode("append").parquet(base + "/in")
            stream.start(spark.readStream.schema(schema).parquet(base + "/in"), base + "/cp").awaitTermination()
        results.append([tuple(r) for r in stream.finish().orderBy("customer_key").collect()])
        assert {r.file_id for r in stream.store.read(HELD_BACK).collect()} == {4, 5, 6}
    assert results[0] == results[1] == [(1, 1, "n2", "p2@x.example", _at(2)), (2, 2, "n1", "p1@x.example", _at(3)),
                                        (3, 3, "n3", "p3@x.example", _at(3))]


def test_a_day_is_appended_in_few_files(spark, scratch):
    rows = spark.range(400).select("id", F.expr("date'2026-01-01' + cast(id % 4 as int)").alias("day"))
    make_table(rows, "day", scratch)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        append_new(rows, ["id", "day"], "day", scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    kept = spark.read.parquet(scratch)
    assert kept.count() == 400 and kept.select(F.input_file_name()).distinct().count() == 4
