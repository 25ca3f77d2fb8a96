import datetime as dt

from pyspark.sql import functions as F

from terrace.plans import audit as A
from terrace.sources.tables import read_table


def test_digest_is_order_and_partition_independent(spark, medium):
    log = read_table(spark, medium, "audit_log")
    one = {r.event_date: (r.row_count, r.digest) for r in A.daily_digest(log).collect()}
    shuffled = log.repartition(5, "user_id").orderBy(F.rand(7))
    two = {r.event_date: (r.row_count, r.digest) for r in A.daily_digest(shuffled).collect()}
    assert one == two
    assert sum(n for n, _ in one.values()) == log.count()


def test_digest_changes_only_the_touched_day(spark, medium):
    log = read_table(spark, medium, "audit_log")
    victim = log.orderBy("event_id").first()
    day = victim.event_ts.date()
    changed = log.withColumn("source_ip", F.when(F.col("event_id") == victim.event_id, F.lit(None))
                             .otherwise(F.col("source_ip")))
    if victim.source_ip is None:
        changed = log.withColumn("source_ip", F.when(F.col("event_id") == victim.event_id, F.lit("10.0.0.1"))
                                 .otherwise(F.col("source_ip")))
    diff = A.digest_differences(A.daily_digest(log), A.daily_digest(changed)).collect()
    assert [r.event_date for r in diff] == [day]
    added = log.unionByName(log.where(F.col("event_id") == victim.event_id))
    diff = A.digest_differences(A.daily_digest(log), A.daily_digest(added)).collect()
    assert [(r.event_date, r.copy_rows - r.original_rows) for r in diff] == [(day, 1)]


def test_approx_distinct_within_bounds(spark, medium):
    log = read_table(spark, medium, "audit_log")
    approx = {(r.event_date, r.dataset): r.users_approx for r in A.approx_distinct_users_daily(log).collect()}
    exact = {(r.d, r.dataset): r.n for r in log.groupBy(F.to_date("event_ts").alias("d"), "dataset")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_lag_quantiles_are_day_values_near_the_exact_rank(spark, medium):
    import math
    log = read_table(spark, medium, "audit_log").distinct()
    delays = {}
    for r in log.select(F.to_date("event_ts").alias("d"), "event_ts", "ingested_at").collect():
        delays.setdefault(r.d, []).append((r.ingested_at - r.event_ts).total_seconds())
    for r in A.ingest_lag_quantiles(read_table(spark, medium, "audit_log")).collect():
        values = sorted(delays[r.event_date])
        n = len(values)
        assert r.row_count == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_arrival_gaps_match_a_plain_scan(spark):
    t0 = dt.datetime(2026, 1, 1)
    times = [0, 1, 30, 31, 31, 80, 81.5]  # hours; made-up arrivals of one dataset
    rows = [(i, t0, 1, "r", "d", "select", "allow", None, "x", None, t0 + dt.timedelta(hours=h))
            for i, h in enumerate(times)]
    log = spark.createDataFrame(rows, A.AUDIT_SCHEMA)
    got = [(r.gap_start, r.gap_end, r.gap_seconds) for r in A.arrival_gaps(log).orderBy("gap_start").collect()]
    def h(x):
        return t0 + dt.timedelta(hours=x)
    assert got == [(h(1), h(30), 29 * 3600), (h(31), h(80), 49 * 3600)]
