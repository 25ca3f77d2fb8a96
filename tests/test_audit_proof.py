import pytest
from pyspark.sql import functions as F

from terrace.plans import audit, audit_proof
from terrace.sources.tables import read_table


def locate(spark, original, copy, scratch):
    audit_proof.write_tree(original, f"{scratch}/a")
    audit_proof.write_tree(copy, f"{scratch}/b")
    leaves = audit_proof.differing_leaves(spark, f"{scratch}/a", f"{scratch}/b")
    found = audit_proof.differing_events(original, copy, leaves)
    return leaves.count(), {r.event_id: r.change for r in found.collect()}


def test_every_kind_of_change_is_named_and_nothing_else(spark, scratch, small):
    log = read_table(spark, small, "audit_log").distinct()
    gap = F.when(F.col("event_id") != 700, F.col("source_ip"))
    copy = (log.where("event_id <> 70").withColumn("source_ip", gap).unionByName(log.where("event_id = 75"))
            .unionByName(log.where("event_id = 9").withColumn("event_id", F.lit(-10**12))).repartition(3))
    changes = {70: "removed", 75: "changed", -10**12: "added"}
    if log.where("event_id = 700 AND source_ip IS NOT NULL").count():
        changes[700] = "changed"
    assert locate(spark, log, copy, scratch) == (len(changes) - 1, changes)  # 70 and 75 share a leaf


def test_equal_records_in_another_order_have_equal_trees(spark, scratch, small):
    log = read_table(spark, small, "audit_log")
    assert locate(spark, log, log.repartition(5, "user_id"), scratch) == (0, {})


def test_a_stored_digest_is_never_replaced(spark, scratch, small):
    log = read_table(spark, small, "audit_log")
    digests, folder = audit.daily_digest(log), f"{scratch}/digests"
    first = digests.orderBy("event_date").first()
    part = digests.where(F.col("event_date") == F.lit(first.event_date))
    assert audit.store_digests(spark, part, folder).collect() == [first]
    assert sorted(audit.store_digests(spark, digests, folder).collect()) == sorted(digests.collect())
    changed = audit.daily_digest(log.withColumn("role", F.when(F.col("event_id") > 5, F.col("role"))))
    with pytest.raises(ValueError, match=str(first.event_date)):
        audit.store_digests(spark, changed, folder)
    assert sorted(spark.read.parquet(folder).select(*digests.columns).collect()) == sorted(digests.collect())
