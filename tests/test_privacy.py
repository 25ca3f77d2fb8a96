import json
import os

import pytest
from pyspark.sql import functions as F

from terrace.functions.emails import normalize_email
from terrace.plans import privacy as P
from terrace.sources.tables import read_table
from terrace.store import TableStore


def test_export_records_are_the_source_rows(spark, medium):
    cases = read_table(spark, medium, "gov_cases")
    tables = {n: read_table(spark, medium, n) for n in P.SUBJECT_TABLES}
    got = P.dsar_export(cases, tables).collect()
    requests = {r.case_id: r.subject_key for r in P.subject_requests(cases, "export").collect() if r.subject_key}
    feed = {r.row_id: r.asDict() for r in tables["feed_rows"].collect()}
    for r in got:
        record = json.loads(r.record)
        if r.table_name == "feed_rows":
            src = feed[record["row_id"]]
            assert record == src
            assert src["email"].strip(" \t").lower() == requests[r.case_id]
        else:
            assert set(record) == set(tables["purchases"].columns)
            assert record["customer_email"].strip(" \t").lower() == requests[r.case_id]
    per_case = [(r.case_id, json.loads(r.record)["purchase_id"]) for r in got if r.table_name == "purchases"]
    assert len(per_case) == len(set(per_case))


def test_erasure_laws(spark, medium):
    cases = read_table(spark, medium, "gov_cases")
    subjects = P.subject_requests(cases, "erase").where("subject_key is not null")
    keys = {r.subject_key for r in subjects.collect()}
    for name, col in P.SUBJECT_TABLES.items():
        table = read_table(spark, medium, name)
        kept = P.erase_subjects(table, col, subjects)
        assert not {r.k for r in kept.select(normalize_email(col).alias("k")).collect()} & keys
        again = P.erase_subjects(kept, col, subjects)
        assert again.count() == kept.count()
        erased = table.count() - kept.count()
        assert erased == table.where(normalize_email(col).isin(*keys)).count() if keys else erased == 0


def test_tokens_exclude_erased_subjects_from_later_loads(spark):
    subjects = spark.createDataFrame([(1, "ann@x.io")], "case_id long, subject_key string")
    tokens = P.erased_tokens(subjects, "made-up-secret")
    later = spark.createDataFrame([(1, " ANN@x.io"), (2, "bo@x.io"), (3, None)], "row_id long, email string")
    kept = P.exclude_erased(later, "email", tokens, "made-up-secret")
    assert sorted(r.row_id for r in kept.collect()) == [2, 3]


def test_retention_split_is_by_whole_days(spark, medium):
    log = read_table(spark, medium, "audit_log")
    by_day = P.retention_by_day(log.distinct(), "event_ts", 365, P.AUDIT_RETENTION_DATE).collect()
    assert all(r.kept_rows == 0 or r.expired_rows == 0 for r in by_day)
    cutoff = F.lit(P.AUDIT_RETENTION_DATE).cast("timestamp_ntz") - F.make_interval(days=F.lit(365))
    kept = sum(r.kept_rows for r in by_day)
    assert kept == log.distinct().where(F.col("event_ts") >= cutoff).count()


def test_erasure_reaches_every_layer_and_later_loads(spark, scratch, small):
    import datetime as dt

    from terrace.plans.customers import CustomerLoader
    feed = read_table(spark, small, "feed_rows")
    files = read_table(spark, small, "landed_files")
    store = TableStore(spark, scratch)
    loader = CustomerLoader(spark, store, feed, files)
    dim = loader.run()
    victim = dim.orderBy("customer_key").first()
    subjects = spark.createDataFrame([(1, victim.customer_email.strip(" \t"))], "case_id long, subject_key string")
    top = loader.max_key()
    store.replace_parts(P.erase_subjects(dim, "customer_email", subjects), loader.DIMENSION, "erased",
                        {"max_key": top})
    assert loader.dimension().where(F.col("customer_email") == victim.customer_email).count() == 0
    assert loader.max_key() == top
    # A later batch carrying the erased subject again is loaded without that line.
    store.append(P.erased_tokens(subjects, "made-up-secret"), loader.ERASED, "1")
    late = spark.createDataFrame([(10**6, 10**6, 1, "Again", victim.customer_email),
                                  (10**6 + 1, 10**6, 2, "New Person", "new.person@x.example")],
                                 "row_id long, file_id long, line_no int, name string, email string")
    late_file = spark.createDataFrame([(10**6, 10**6, "p", dt.datetime(2027, 1, 1), "name,email", 2, 1)], files.schema)
    later = CustomerLoader(spark, store, feed.unionByName(late), files.unionByName(late_file))
    with pytest.raises(ValueError, match="secret"):
        later.run()
    later.secret = "made-up-secret"
    out = later.run()
    assert out.where(F.col("customer_email") == victim.customer_email).count() == 0
    new = out.where(F.col("customer_email") == "new.person@x.example").collect()
    assert [r.customer_key for r in new] == [top + 1]


def _files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
            for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_erasure_leaves_the_files_of_other_parts_alone(spark, scratch):
    rows = [(i, i % 5, f"p{i % 7}@x.io" if i % 4 else None) for i in range(60)] + [(90, 7, "only@x.io"), (91, 8, " ANN@x.io"), (92, 8, "bo@x.io")]
    feed = spark.createDataFrame(rows, "row_id long, file_id long, email string")
    store = TableStore(spark, scratch)
    store.write_parts(feed, "feed_rows", F.col("file_id"), "row_id")
    before, folders = _files(f"{scratch}/feed_rows"), store.parts("feed_rows")
    # Made up: one subject is all that file 7 has, one is unknown, one has no address.
    subjects = spark.createDataFrame([(1, "only@x.io"), (2, "ann@x.io"), (3, "ann@x.io"), (4, "none@x.io"), (5, None)], "case_id long, subject_key string")
    report = {r.part: (r.rows_before, r.rows_erased, r.rewritten) for r in P.erase_by_part(store, "feed_rows", subjects).collect()}
    assert report == {**{str(i): (12, 0, False) for i in range(5)}, "7": (1, 1, True), "8": (2, 1, True)}
    after = _files(f"{scratch}/feed_rows")
    for name, folder in folders.items():
        kept = {path: at for path, at in before.items() if f"part={folder}/" in path}
        assert kept and (kept.items() <= after.items() if name not in "78" else not kept.keys() & after.keys())
    left = TableStore(spark, scratch).read("feed_rows")
    assert left.columns == feed.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted((r for r in rows if r[0] not in (90, 91)), key=repr)
    again = P.erase_by_part(store, "feed_rows", subjects).collect()
    assert not any(r.rewritten for r in again) and len(again) == 6 and _files(f"{scratch}/feed_rows") == after
