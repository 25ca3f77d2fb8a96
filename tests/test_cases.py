from terrace.plans import cases as K


def test_notices_go_to_the_owner_once(spark):
    found = spark.createDataFrame([(1, "incident", "breached_open"), (2, "dsar", "breached_open"),
                                   (3, "incident", "invalid"), (4, "incident", "breached_closed")],
                                  "case_id long, kind string, status string")
    cases = spark.createDataFrame([(1, "a.t"), (2, None), (3, "a.t"), (4, "a.t")], "case_id long, dataset string")
    catalog = spark.createDataFrame([("a.t", "team-a")], "dataset string, owner string")
    sent = spark.createDataFrame([(4, "incident", "breached_open", "a.t", "team-a")], K.NOTICE_SCHEMA)
    first = K.new_notices(found, cases, catalog, sent)
    assert sorted((r.case_id, r.owner) for r in first.collect()) == [(1, "team-a"), (2, None), (4, "team-a")]
    assert K.new_notices(found, cases, catalog, sent.unionByName(first)).count() == 0
