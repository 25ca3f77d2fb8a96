import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.operators import check_table, first_per_key, gapless_keys, last_per_key
from terrace.operators.intervals import count_between


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 400)), min_size=0, max_size=300, unique=True),
       st.integers(1, 7), st.integers(0, 1000))
def test_gapless_keys_follow_order_for_any_partitioning(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "f long, line long").repartition(parts)
    keyed = gapless_keys(df, ["f", "line"], "k", start=start,
                         buckets=[F.col("f"), F.floor(F.col("line") / 16)]).collect()
    want = {r: start + i for i, r in enumerate(sorted(rows), 1)}
    assert {(r.f, r.line): r.k for r in keyed} == want


def test_gapless_keys_restart_within_groups(spark):
    rows = [("a", 0, i) for i in range(5)] + [("b", 0, i) for i in range(3)] + [("b", 100, i) for i in range(2)]
    df = spark.createDataFrame(rows, "p string, block long, i long")
    got = gapless_keys(df, ["p", "block", "i"], "n", buckets=[F.col("p"), F.col("block")], within=["p"]).collect()
    assert sorted((r.p, r.n) for r in got) == [("a", n) for n in range(1, 6)] + [("b", n) for n in range(1, 6)]


def test_first_per_key_keeps_nulls_and_first_row(spark):
    rows = [(1, "x", "A"), (2, "y", "A"), (3, None, "B"), (4, "z", None), (5, "w", None), (6, "v", "")]
    df = spark.createDataFrame(rows, "id long, name string, email string").repartition(3)
    got = sorted(tuple(r) for r in first_per_key(df, ["email"], ["id"]).collect())
    assert got == [(1, "x", "A"), (3, None, "B"), (4, "z", None), (5, "w", None), (6, "v", "")]


def test_last_per_key_groups_nulls(spark):
    rows = [(1, "A"), (2, "A"), (3, None), (4, None)]
    got = sorted(tuple(r) for r in last_per_key(spark.createDataFrame(rows, "id long, k string"), ["k"], ["id"])
                 .collect())
    assert got == [(2, "A"), (4, None)]


def test_check_table_counts_nulls_and_repeats(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (None, None), (2, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    n, report = check_table(df, ["v"], ["k"])
    assert n == 5
    assert {r["rule"]: r["rows"] for r in report} == {"not_null": 2, "unique": 1}
    assert check_table(df.where("k = 2"), [], ["k"]) == (1, [])


def test_gapless_keys_random_large_bucket(spark):
    random.seed(3)
    rows = [(0, i) for i in random.sample(range(100000), 3000)]
    df = spark.createDataFrame(rows, "f long, line long")
    keyed = gapless_keys(df, ["f", "line"], "k").select("k").collect()
    assert sorted(r.k for r in keyed) == list(range(1, 3001))


def test_users_in_many_intervals_are_counted_from_blocks_of_time(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 1, 1)
    visits = sorted({("ab"[rng.random() < 0.2], rng.randrange(9), rng.randrange(600)) for _ in range(500)})
    last, rows = {}, []
    for group, user, minute in visits:
        rows.append((group, start + dt.timedelta(minutes=minute), last.get((group, user)), 1))
        last[group, user] = rows[-1][1]
    asked = [(rng.choice("abc"), *sorted(start + dt.timedelta(minutes=rng.randrange(-50, 650)) for _ in range(2))) for _ in range(200)]
    want = {(g, a, b): len({u for h, u, m in visits if h == g and a <= start + dt.timedelta(minutes=m) <= b}) for g, a, b in asked}
    got = count_between(spark.createDataFrame(asked, "dataset string, since timestamp_ntz, until timestamp_ntz"),
                        spark.createDataFrame(rows, "dataset string, at timestamp_ntz, before timestamp_ntz, users long"),
                        "dataset", "at", "before", ["users"], slice_rows=2)
    assert {tuple(r)[:3]: r.users for r in got.collect() if r.users} == {k: n for k, n in want.items() if n}


def test_rows_without_a_key_are_kept_in_one_pass(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "id long, k string")
    kept = first_per_key(df, ["k"], ["id"], distinct_order=True)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4, 5]
