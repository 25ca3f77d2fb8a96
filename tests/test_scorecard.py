from pyspark.sql import functions as F

from terrace.plans import scorecard
from terrace.sources.tables import read_table


def test_scorecard_covers_every_dataset_and_month(spark, medium):
    t = {n: read_table(spark, medium, n) for n in ("catalog_entries", "audit_log", "access_grants", "gov_cases",
                                                   "feed_rows", "landed_files", "purchases")}
    card = scorecard.run_governance_scorecard(spark, medium).collect()
    months = {r.m for name, c in (("audit_log", "event_ts"), ("gov_cases", "opened_at"), ("landed_files", "landed_at"))
              for r in t[name].select(F.trunc(c, "month").alias("m")).distinct().collect()}
    datasets = {r.dataset for r in t["catalog_entries"].select("dataset").collect()}
    assert {(r.month_start, r.dataset) for r in card} == {(m, d) for m in months for d in datasets}
    assert len(card) == len(months) * len(datasets)
    allowed = (t["audit_log"].distinct().where("outcome = 'allow' and dataset is not null")
               .join(t["catalog_entries"].select("dataset"), "dataset", "left_semi").count())
    assert sum(r.allowed_events for r in card) == allowed
    assert all(r.cases_breached <= r.cases_opened and r.reviews_overdue <= r.active_grants for r in card)
