import datetime as dt

import pytest
from pyspark.sql import functions as F

from brute import replay
from terrace.plans import customers as C
from terrace.sources.tables import read_table
from terrace.store import TableStore
from test_store import jobs_of

FEED = "row_id long, file_id long, line_no int, name string, email string"
FILES = "file_id long, batch_id long, landed_at timestamp_ntz"


def _runs(spark):
    """Three made-up landed batches: conflicts, a rename, and NULL e-mails."""
    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    files = spark.createDataFrame([(1, 1, t[0]), (2, 2, t[1]), (3, 3, t[2])], FILES)
    lines = [
        (1, "Ann Lee", "ann@x.io"), (1, "Ann Again", "ann@x.io"), (1, "Bo Ray", "Bo@X.io"), (1, "Bo Two", "bo@x.io"),
        (1, "Cy", "not-an-email"), (1, "Di", ""), (1, "Ed", ""),
        (2, "Ann Renamed", "ann@x.io"), (2, "Flo", "flo@x.io"),
        (3, "Gus", None), (3, "Hal", None), (3, "Ivy", "ivy@x.io"),
    ]
    rows, per_file = [], {}
    for i, (f, name, email) in enumerate(lines, 1):
        per_file[f] = per_file.get(f, 0) + 1
        rows.append((i, f, per_file[f], name, email))
    return spark.createDataFrame(rows, FEED), files


def test_three_runs(spark, scratch):
    feed, files = _runs(spark)
    loader = C.CustomerLoader(spark, TableStore(spark, scratch), feed, files)
    plan = loader.plan()
    loader.run({plan[0]["batch_id"]})
    raw = sorted(r.id for r in loader.raw().collect())
    assert raw == [1, 3, 4, 5, 6]
    dim = sorted((r.customer_key, r.customer_id, r.customer_name, r.customer_email) for r in loader.dimension().collect())
    assert dim == [(1, 1, "ann lee", "ann@x.io"), (2, 3, "bo ray", "bo@x.io"), (3, 5, "cy", "not-an-email"),
                   (4, 6, "di", "")]
    loader.run({plan[0]["batch_id"], plan[1]["batch_id"]})
    assert sorted(r.id for r in loader.raw().collect()) == [8, 9]
    dim = sorted((r.customer_key, r.customer_id, r.customer_name) for r in loader.dimension().collect())
    assert dim[-1] == (5, 9, "flo") and dim[0] == (1, 1, "ann lee")
    loader.run()
    assert sorted(r.id for r in loader.raw().collect()) == [10, 11, 12]
    assert loader.dimension().count() == 5
    log = sorted(tuple(r) for r in loader.load_log().select("batch_id", "high_water", "dimension_status",
                                                              "dimension_rows").collect())
    assert log == [(1, 7, "ok", 4), (2, 9, "ok", 1), (3, 12, "failed", 0)]
    # A rerun loads nothing again.
    loader.run()
    assert loader.dimension().count() == 5


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_plain_sequential_replay(spark, data_folder, scratch, scale):
    folder = data_folder(scale)
    feed, files = read_table(spark, folder, "feed_rows"), read_table(spark, folder, "landed_files")
    want_dim, want_log = replay(_rows(feed), _rows(files))
    loader = C.CustomerLoader(spark, TableStore(spark, scratch), feed, files)
    got = sorted(tuple(r) for r in loader.run().collect())
    assert got == sorted(want_dim)
    log = sorted(tuple(r) for r in loader.load_log().collect())
    assert log == sorted(want_log)
    derived = sorted(tuple(r) for r in C.derive_dimension(feed, files).collect())
    assert derived == sorted(want_dim)


def test_replay_on_odd_rows(spark, data_folder, scratch):
    folder = data_folder("odd")
    feed, files = read_table(spark, folder, "feed_rows"), read_table(spark, folder, "landed_files")
    want_dim, _ = replay(_rows(feed), _rows(files))
    assert sorted(tuple(r) for r in C.derive_dimension(feed, files).collect()) == sorted(want_dim)


def test_first_batch_raw_load(spark, scratch, medium):
    feed, files = read_table(spark, medium, "feed_rows"), read_table(spark, medium, "landed_files")
    loader = C.CustomerLoader(spark, TableStore(spark, scratch), feed, files)
    first = loader.plan()[0]
    result = loader.load_raw(first)
    rows = loader.raw().collect()
    assert result.rows == len(rows)
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and max(ids) <= first["rows_read"]
    assert {r.ingestion_timestamp for r in rows} == {first["batch_ts"]}
    emails = [r.email for r in rows if r.email is not None]
    assert len(emails) == len(set(emails))


def test_first_batch_loads_match_plain_replay(spark, medium):
    feed, files = read_table(spark, medium, "feed_rows"), read_table(spark, medium, "landed_files")
    fr, fl = _rows(feed), _rows(files)
    first = min(fl, key=lambda f: (max(g["landed_at"] for g in fl if g["batch_id"] == f["batch_id"]), f["batch_id"]))
    one = [f for f in fl if f["batch_id"] == first["batch_id"]]
    want_dim, want_log = replay([r for r in fr if r["file_id"] in {f["file_id"] for f in one}], one)
    raw = C.run_bronze_customer_load(spark, medium).collect()
    assert len(raw) == want_log[0][3]
    assert sorted(tuple(r) for r in C.run_silver_customer_load(spark, medium).collect()) == sorted(want_dim)


def test_empty_batch_needs_fallback(spark, scratch):
    feed, files = _runs(spark)
    loader = C.CustomerLoader(spark, TableStore(spark, scratch), feed.where("false"), files)
    with pytest.raises(Exception):
        loader.load_raw(loader.plan()[0])
    fallback = spark.createDataFrame([(1, 1, 1, "Mira Quill", "mira@quill.test"),
                                      (2, 1, 2, "Tomas Reed", "tomas@reed.test")], FEED) \
        .withColumn("landed_at", F.lit(dt.datetime(2026, 1, 1)))
    result = loader.load_raw(loader.plan()[0], fallback=fallback)
    assert result.rows == 2


def test_surrogate_keys_and_first_seen(spark, medium):
    feed, files = read_table(spark, medium, "feed_rows"), read_table(spark, medium, "landed_files")
    keys = C.surrogate_keys(feed, files, 1000).collect()
    assert sorted(r.surrogate_key for r in keys) == list(range(1001, 1001 + feed.count()))
    first = C.first_seen_per_email(feed, files)
    emails = first.where("email is not null")
    assert emails.count() == feed.where("email is not null").select("email").distinct().count()
    assert first.where("email is null").count() == feed.where("email is null").count()


def test_ignored_name_changes_against_plain_python(spark, medium):
    feed, files = read_table(spark, medium, "feed_rows"), read_table(spark, medium, "landed_files")
    fr, fl = _rows(feed), {f["file_id"]: f for f in _rows(files)}
    dim, _ = replay(fr, list(fl.values()))
    by_email = {d[3]: d for d in dim}
    want = {}
    for r in sorted(fr, key=lambda r: (fl[r["file_id"]]["landed_at"], r["file_id"], r["line_no"], r["row_id"])):
        if r["email"] is None or r["name"] is None:
            continue
        d = by_email.get(r["email"].lower())
        if d and r["name"].lower() != d[2]:
            names, _ = want.get(d[0], (set(), None))
            names.add(r["name"].lower())
            want[d[0]] = (names, r["name"].lower())
    got = {r.customer_key: (r.other_names, r.latest_name)
           for r in C.ignored_name_changes(feed, files, C.derive_dimension(feed, files)).collect()}
    assert got == {k: (len(v[0]), v[1]) for k, v in want.items()}


def test_a_raw_load_leaves_its_batch_to_the_next_run(spark, scratch):
    feed, files = _runs(spark)
    loader = C.CustomerLoader(spark, TableStore(spark, scratch), feed, files)
    first = loader.plan()[0]
    loader.log_raw_only(first, loader.load_raw(first))
    assert [r.dimension_status for r in loader.load_log().collect()] == ["not_run"]
    assert loader.run().count() == 5
    assert [r.dimension_status for r in loader.load_log().orderBy("batch_id").collect()] == ["ok", "ok", "failed"]


def test_an_empty_batch_stops_only_itself_and_its_fallback_rows_use_up_ids(spark, scratch):
    feed, files = _runs(spark)
    loader = C.CustomerLoader(spark, TableStore(spark, scratch), feed.where("file_id <> 2"), files)
    with pytest.raises(C.ConstraintViolation, match="no fallback"):
        loader.run()
    assert loader.dimension().count() == 4
    # Made-up rows that stand in for the empty batch.
    fallback = spark.createDataFrame([(1, 2, 1, "Kim", "kim@x.io"), (2, 2, 2, "Lou", "lou@x.io")], FEED) \
        .withColumn("landed_at", F.lit(dt.datetime(2026, 1, 1)))
    loader.run(fallback=fallback)
    log = [tuple(r) for r in loader.load_log().orderBy("batch_id").select("rows_read", "high_water").collect()]
    assert log == [(7, 7), (2, 9), (3, 12)]
    assert sorted(r.id for r in loader.raw().collect()) == [10, 11, 12]


def test_customer_files_load_into_an_empty_platform_once(spark, scratch):
    # Made-up lines as scanned: file 2 lacks the column email, file 3 holds no lines.
    lines = spark.createDataFrame([(1, 1, "Ann", "A@x.example", "web"), (1, 2, "", "", "web"), (2, 1, "Bo", None, "app")],
                                  "file_id long, line_no int, name string, email string, source string")
    at = [dt.datetime(2026, 3, d) for d in (1, 2, 3)]
    files = spark.createDataFrame([(1, 1, at[0]), (2, 2, at[1]), (3, 3, at[2])],
                                  "file_id long, batch_id long, landed_at timestamp_ntz")
    store = TableStore(spark, scratch)
    first = sorted(tuple(r) for r in C.load_customer_files(spark, store, lines, files).collect())
    assert first == [(1, 1, "ann", "a@x.example", at[0]), (2, 2, "", "", at[0])]
    again = C.load_customer_files(spark, TableStore(spark, scratch), lines, files)
    assert sorted(tuple(r) for r in again.collect()) == first


def test_name_history_starts_a_version_when_a_name_returns(spark):
    # Made-up lines of one customer in four batches; the third batch repeats the second's name.
    names = ["Ann", "Anna", "ANNA", "ann"]
    feed = spark.createDataFrame([(i, i, 1, n, "A@x.example") for i, n in enumerate(names)]
                                 + [(9, 0, 2, "Later", "a@X.example"), (10, 0, 3, None, "b@x.example")],
                                 "row_id long, file_id long, line_no int, name string, email string")
    at = [dt.datetime(2026, 3, d) for d in (1, 2, 3, 4)]
    files = spark.createDataFrame([(i, i, t) for i, t in enumerate(at)],
                                  "file_id long, batch_id long, landed_at timestamp_ntz")
    got = sorted(tuple(r) for r in C.customer_name_history(feed, files).collect())
    assert got == [("a@x.example", 1, "ann", at[0], at[1]), ("a@x.example", 2, "anna", at[1], at[3]),
                   ("a@x.example", 3, "ann", at[3], None)]


def test_more_batches_take_no_more_jobs(spark, scratch):
    def load(batches):
        # Made-up customer lines, two in each batch.
        feed = spark.createDataFrame([(2 * b + i, b, i + 1, "N", f"p{b}-{i}@x.test") for b in range(batches) for i in range(2)], FEED)
        files = spark.createDataFrame([(b, b, dt.datetime(2026, 1, 1) + dt.timedelta(hours=b)) for b in range(batches)], FILES)
        loader = C.CustomerLoader(spark, TableStore(spark, f"{scratch}/{batches}"), feed, files)
        jobs = jobs_of(spark, f"load{batches}", loader.run)
        assert loader.dimension().count() == 2 * batches and loader.load_log().count() == batches
        return jobs

    assert load(22) < load(2) + 10


def test_a_stop_costs_only_the_group_being_loaded(spark, scratch, monkeypatch):
    # Made-up customer lines, two in each of five batches; the first address comes again in each.
    feed = spark.createDataFrame([(2 * b + i, b, i + 1, "N", f"p{b * i}@x.test") for b in range(5) for i in range(2)], FEED)
    files = spark.createDataFrame([(b, b, dt.datetime(2026, 1, 1 + b)) for b in range(5)], FILES)
    whole = C.CustomerLoader(spark, TableStore(spark, f"{scratch}/whole"), feed, files).run().collect()
    monkeypatch.setattr(C, "FIRST_GROUP_LINES", 2, raising=False)
    store = TableStore(spark, f"{scratch}/stopped")
    loader, writes, stage = C.CustomerLoader(spark, store, feed, files), [], store.stage_partitions

    def stopping(*args, **more):
        writes.append(args[1])
        if len(writes) == 3:
            raise InterruptedError
        stage(*args, **more)

    monkeypatch.setattr(store, "stage_partitions", stopping)
    with pytest.raises(InterruptedError):
        loader.run()
    assert loader.finished() == {0}
    assert sorted(loader.run().collect()) == sorted(whole)


@pytest.mark.parametrize("erased", [False, True])
def test_the_lines_of_a_batch_that_fits_one_task_move_once(spark, scratch, monkeypatch, erased):
    feed, files = _runs(spark)
    store, plans = TableStore(spark, scratch), []
    if erased:
        tokens = spark.createDataFrame([("no such token", dt.datetime(2026, 1, 1))], "token string, erased_at timestamp_ntz")
        store.append(tokens, C.CustomerLoader.ERASED, "1")
    stage = store.stage_partitions

    def seen(df, *args, **more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        stage(df, *args, **more)

    monkeypatch.setattr(store, "stage_partitions", seen)
    C.CustomerLoader(spark, store, feed, files, "made-up secret").run()
    assert plans[0].count("Exchange hashpartitioning") == 1


def test_batches_for_many_tasks_load_like_those_for_one(spark, scratch, monkeypatch):
    feed, files = _runs(spark)

    def load(name):
        loader = C.CustomerLoader(spark, TableStore(spark, f"{scratch}/{name}"), feed, files)
        loader.run()
        snapshots = spark.read.parquet(loader.store.table_path(loader.RAW)).drop("v")
        return [sorted(map(str, df.collect())) for df in (loader.dimension(), loader.load_log(), snapshots)]

    one = load("one")
    monkeypatch.setattr(C, "TASK_LINES", 2)
    assert load("many") == one
