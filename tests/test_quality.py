from terrace.plans import quality as Q
from terrace.sources.tables import read_table


def test_schema_check_reports_every_column(spark, medium):
    got = {r.column_name: (r.status, r.uncastable)
           for r in Q.schema_check(read_table(spark, medium, "purchases"), Q.PURCHASE_SCHEMA).collect()}
    assert got["amount"][0] == "mistyped" and got["amount"][1] > 0
    assert got["refunded"] == ("missing", 0)
    assert got["purchase_id"] == ("ok", 0)


def test_schema_check_extra_and_casts(spark):
    df = spark.createDataFrame([("1", "x", "2.5")], "purchase_id string, extra string, amount string")
    got = {r.column_name: (r.expected_type, r.actual_type, r.status, r.uncastable)
           for r in Q.schema_check(df, Q.PURCHASE_SCHEMA).collect()}
    assert got["extra"] == (None, "STRING", "extra", 0)
    assert got["purchase_id"] == ("BIGINT", "STRING", "mistyped", 0)
    assert got["amount"] == ("DECIMAL(14,2)", "STRING", "mistyped", 0)


def test_completeness_thresholds(spark):
    rows = [(i, None if i < 5 else "x", None if i < 6 else "y") for i in range(100)]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    empty = spark.createDataFrame([], "k long")
    got = {(r.table_name, r.column_name): (r.null_rate, r.failed)
           for r in Q.completeness({"t": df, "e": empty}).collect()}
    assert got[("t", "a")] == (0.05, False)
    assert got[("t", "b")] == (0.06, True)
    assert got[("e", "k")] == (None, False)


def test_column_profile_within_bounds(spark, medium):
    tables = {n: read_table(spark, medium, n) for n in ("audit_log", "feed_rows")}
    for r in Q.column_profile(tables).collect():
        df = tables[r.table_name]
        exact = df.where(df[r.column_name].isNotNull()).select(r.column_name).distinct().count()
        assert r.row_count == df.count()
        assert abs(r.distinct_approx - exact) <= 0.05 * max(exact, 1)


def test_gate_statuses(spark, medium):
    gate = Q.batch_gate(read_table(spark, medium, "feed_rows"), read_table(spark, medium, "landed_files")).collect()
    for r in gate:
        ok = r.name_null_rate <= 0.05 and r.email_null_rate <= 0.05 and r.pass_rate >= 0.995
        assert r.status == ("passed" if ok else "failed")


def test_a_batch_without_lines_is_held_back(spark):
    files = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "file_id long, batch_id long")
    feed = spark.createDataFrame([(1, 1, "Ann", "a@x.io")], "row_id long, file_id long, name string, email string")
    rows = {r.batch_id: (r.row_count, r.pass_rate, r.status) for r in Q.batch_gate(feed, files).collect()}
    assert rows == {1: (1, 1.0, "passed"), 2: (0, None, "failed")}
