"""Access review, incident spread, row accounting and purchase facts against SQL and plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrace.operators.intervals import time_slices
from terrace.plans import access, access_review, accounting, customers, incidents, purchases
from terrace.sources.tables import read_table
from test_sql_equivalence import duck, same_rows

JOBS = {
    "review": (access_review.run_access_review_apply, access_review.ACCESS_REVIEW_APPLY_SQL),
    "spread": (incidents.run_incident_spread, incidents.INCIDENT_SPREAD_SQL),
    "accounting": (accounting.run_row_accounting, accounting.ROW_ACCOUNTING_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_its_sql(spark, data_folder, name, scale):
    run, sql = JOBS[name]
    folder = data_folder(scale)
    assert same_rows(run(spark, folder), duck(folder), sql)


def test_a_second_review_decides_nothing_and_each_decision_leaves_evidence(spark, small):
    grants, audit = read_table(spark, small, "access_grants"), read_table(spark, small, "audit_log")
    reviewed = access_review.reviewed_grants(grants, audit, access.REVIEW_DATE).persist()
    decided = reviewed.where("decision IS NOT NULL").count()
    evidence = access_review.review_evidence(reviewed, access.REVIEW_DATE, 100).collect()
    assert decided and sorted(r.event_id for r in evidence) == list(range(101, 101 + decided))
    again = access_review.reviewed_grants(reviewed.drop("decision"), audit, access.REVIEW_DATE)
    assert again.where("decision IS NOT NULL").isEmpty() and again.count() == grants.count()


def at(minute):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)


def test_bad_data_is_followed_in_time_through_chains_and_circles(spark, scratch):
    def event(minute, request, dataset, action, user=1, outcome="allow"):
        return minute * 100 + len(rows), at(minute), user, dataset, action, outcome, request

    rows = []
    for line in [(1, "early", "a", "select"), (12, "early", "z", "insert"),  # read before the incident
                 (11, "r1", "a", "select"), (11, "r1", "b", "insert"), (15, "r2", "b", "select"), (16, "r2", "c", "update"),
                 (17, "r3", "c", "select"), (18, "r3", "a", "insert"),  # back to where it began
                 (13, "r4", "b", "select", 1, "deny"), (14, "r4", "d", "insert"),
                 (40, "r5", "a", "select"), (60, "r5", "e", "insert"),  # written after the end
                 (20, "x", "c", "export", 7), (21, "x", "c", "export", 7), (22, "x", "c", "select", 8)]:
        rows.append(event(*line))
    audit = spark.createDataFrame(rows + rows[-1:], "event_id long, event_ts timestamp_ntz, user_id long, dataset string, action string, "
                                  "outcome string, request_id string")
    cases = spark.createDataFrame([(1, "incident", "a", at(10), at(50)), (2, "incident", "a", at(10), at(5)), (3, "incident", None, at(10), None),
                                   (4, "request", "a", at(10), None), (5, "incident", "quiet", at(10), None)],
                                  "case_id long, kind string, dataset string, opened_at timestamp_ntz, closed_at timestamp_ntz")
    found = {tuple(r) for r in incidents.incident_spread(cases, audit, "2026-07-01 00:00:00", scratch).collect()}
    assert found == {(1, "a", at(10), 1, 0), (1, "b", at(11), 1, 0), (1, "c", at(16), 3, 2), (5, "quiet", at(10), 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_purchases_keep_the_name_of_their_time(spark, data_folder, scale):
    folder = data_folder(scale)
    versions = {}
    for v in customers.run_customer_name_history(spark, folder).collect():
        versions.setdefault(v.customer_email, []).append(v)
    want = []
    for p in purchases.clean_purchases(read_table(spark, folder, "purchases")).collect():
        valid = [v for v in versions.get(p.customer_email, []) if v.valid_from <= p.purchased_at and (v.valid_to is None or v.valid_to > p.purchased_at)]
        assert len(valid) < 2
        version = (valid[0].version_no, valid[0].customer_name) if valid else (None, None)
        want.append((p.purchase_id, p.customer_email, *version, p.amount, p.currency, p.channel, p.purchased_at))
    got = [tuple(r) for r in purchases.run_purchase_facts(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(r[2] for r in got)


def test_an_incident_meets_few_of_a_busy_datasets_moves(spark):
    steps = spark.createDataFrame([("a", "b", at(2 * i + 1), at(2 * i)) for i in range(1000)],
                                  "dataset string, downstream string, written_at timestamp_ntz, read_at timestamp_ntz")
    slice_of, _ = time_slices(steps, "dataset", "read_at", 10)
    met = incidents.by_slice(steps, slice_of)
    assert max(r["count"] for r in met.groupBy("dataset", "slice").count().collect()) <= 12
    for minute in (-5, 0, 777, 1998, 1999):  # the first move read from then on
        first = met.where(f"read_at >= TIMESTAMP_NTZ'{at(minute)}'").where(slice_of(F.lit(at(minute)).cast("timestamp_ntz")) == F.col("slice"))
        assert first.agg(F.min("written_at")).first()[0] == (at(max(0, minute + minute % 2) + 1) if minute < 1999 else None)
