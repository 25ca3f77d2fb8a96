"""Physical plans: filters reach the scan, no Python in the hot path, no cross joins."""

import pytest

from terrace.plans import access, audit, customers, purchases, quality
from terrace.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_filters_reach_the_parquet_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = audit.audit_search(read_table(spark, small, "audit_log"), "2026-03-01", "2026-03-08", user_id=1,
                            action="select")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_ts), IsNotNull(user_id), IsNotNull(action)" in plan
    assert "EqualTo(user_id,1)" in plan and "EqualTo(action,select)" in plan
    assert "LessThan(event_ts,2026-03-08" in plan


def test_a_batch_load_finds_its_files_by_a_join(spark, small, scratch):
    from terrace.store import TableStore
    loader = customers.CustomerLoader(spark, TableStore(spark, scratch), read_table(spark, small, "feed_rows"),
                                      read_table(spark, small, "landed_files"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    batch = loader.plan()[0]
    plan = _plan(loader.batch_lines(batch))
    assert "Join" in plan and "In(file_id" not in plan and "EqualTo(file_id" not in plan


@pytest.mark.parametrize("build", [
    lambda s, f: customers.derive_dimension(read_table(s, f, "feed_rows"), read_table(s, f, "landed_files")),
    lambda s, f: access.access_without_grant(read_table(s, f, "audit_log"), read_table(s, f, "access_grants")),
    lambda s, f: access.exception_overruns(read_table(s, f, "access_grants"), read_table(s, f, "audit_log")),
    lambda s, f: purchases.k_anonymous_release(purchases.clean_purchases(read_table(s, f, "purchases"))),
    lambda s, f: quality.referential({n: read_table(s, f, n) for n in
                                      ("feed_rows", "landed_files", "audit_log", "access_grants", "gov_cases",
                                       "catalog_entries", "purchases")}),
    lambda s, f: audit.request_trace(read_table(s, f, "audit_log")),
])
def test_no_python_or_cross_joins(spark, small, build):
    plan = _plan(build(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_audit_dedup_is_a_hash_aggregate(spark, small):
    plan = _plan(audit.privileged_activity(read_table(spark, small, "audit_log")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_dimension_does_not_depend_on_partitioning(spark, small):
    feed, files = read_table(spark, small, "feed_rows"), read_table(spark, small, "landed_files")
    one = sorted(tuple(r) for r in customers.derive_dimension(feed, files).collect())
    two = sorted(tuple(r) for r in customers.derive_dimension(feed.repartition(7), files.repartition(3)).collect())
    assert one == two
