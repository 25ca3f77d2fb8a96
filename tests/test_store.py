import pytest
from pyspark.sql import functions as F

from terrace.store import TableStore


def test_failed_publish_keeps_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert store.publish(good, "t", "1", required=["v"], keys=["k"]).published
    bad = spark.createDataFrame([(1, "a"), (1, None)], "k long, v string")
    result = store.publish(bad, "t", "2", required=["v"], keys=["k"])
    assert not result.published
    assert {r["rule"] for r in result.report} == {"not_null", "unique"}
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
    assert store.reports("t").count() == 2
    # A second store over the same folder (a restarted process) sees the same version.
    assert TableStore(spark, scratch).current_version("t") == "1"


def test_append_is_idempotent_and_ignores_uncommitted_parts(spark, scratch):
    store = TableStore(spark, scratch)
    part = spark.createDataFrame([(1,), (2,)], "k long")
    assert store.append(part, "log", "a") == 2
    assert store.append(part, "log", "a") == 0
    part.write.mode("overwrite").parquet(store.part_path("log", "b"))  # written, never committed
    assert store.read("log").count() == 2
    assert store.append(spark.createDataFrame([(3,)], "k long"), "log", "b") == 1
    assert sorted(r.k for r in store.read("log").collect()) == [1, 2, 3]


def test_append_refuses_repeated_keys(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(ValueError):
        store.append(spark.createDataFrame([(1,), (1,)], "k long"), "t", "x", keys=["k"])
    assert store.read("t") is None


def test_erase_version_empties_old_files(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish(spark.createDataFrame([(1,)], "k long"), "t", "1")
    store.publish(spark.createDataFrame([(2,)], "k long"), "t", "2")
    store.erase_version("t", "1")
    assert spark.read.parquet(store.version_path("t", "1")).count() == 0
    assert [r.k for r in store.read("t").collect()] == [2]


def test_erasure_empties_every_folder_that_readers_do_not_see(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish(spark.range(3), "t", "1")
    refused = store.publish(spark.range(3).union(spark.range(1)), "t", "2", keys=["id"])
    assert not refused.published
    store.publish(spark.range(1), "t", "3")
    assert store.erase_old("t") == []
    rows = [spark.read.parquet(store.version_path("t", v)).count() for v in "123"]
    assert rows == [0, 0, 1]
    # Another run's folders are named, not touched.
    other = TableStore(spark, scratch)
    other.publish(spark.range(2), "t", "4")
    assert store.version_path("t", "3") in other.erase_old("t")
    assert spark.read.parquet(store.version_path("t", "3")).count() == 1


def jobs_of(spark, name, run):
    """How many Spark jobs run() starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_commits_start_no_job_and_are_seen_by_the_next_process(spark, scratch):
    store = TableStore(spark, scratch)
    store.commit("t", "load", "0")
    assert jobs_of(spark, "commits", lambda: [store.commit("t", "load", str(i), {"n": i}) for i in range(1, 9)]) == 0
    seen = TableStore(spark, scratch).commits("t")
    assert [r["version"] for r in seen] == [str(i) for i in range(9)] and seen == store.commits("t")
    assert len({r["seq"] for r in seen}) == 9


def test_emptying_many_old_folders_takes_no_job_each(spark, scratch):
    store = TableStore(spark, scratch)
    for v in range(7):
        store.publish(spark.range(v + 1).withColumn("day", F.col("id") % 2), "t", str(v), folders_by=["day"])
    assert jobs_of(spark, "erase", lambda: store.erase_old("t")) < 6
    assert [spark.read.parquet(store.version_path("t", str(v))).count() for v in range(7)] == [0] * 6 + [7]


def test_staging_computes_each_row_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        seen.add(1)
        return n

    rows = spark.range(50).select(counted("id").alias("n"), "id", (F.col("id") % 3).cast("string").alias("part"))
    TableStore(spark, scratch).stage_partitions(rows, "t", "part", ["0", "1", "2"], order="id")
    assert seen.value == 50 and spark.read.parquet(f"{scratch}/t").count() == 50


def test_commits_in_turn_take_effect_one_by_one(spark, scratch, monkeypatch):
    store, shown = TableStore(spark, scratch), []
    show = store._show_file

    def stopping(*args):
        if len(shown) == 3:
            raise InterruptedError
        shown.append(args)
        show(*args)

    monkeypatch.setattr(store, "_show_file", stopping)
    with pytest.raises(InterruptedError):
        store.commit_in_turn([[("t", "load", str(i), {}), ("u", "load", str(i), {})] for i in range(20)])
    later = TableStore(spark, scratch)
    assert [[r["version"] for r in s.commits(t)] for s in (store, later) for t in "tu"] == [["0", "1", "2"]] * 4
