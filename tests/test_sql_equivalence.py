"""Each query that has an SQL statement of its result beside its code is compared with DuckDB."""

import datetime
import decimal

import duckdb
import pytest

from terrace.plans import access, audit, cases, customers, lineage, privacy, purchase_totals, purchases, quality
from terrace.sources.tables import RAW_TABLES

QUERIES = {
    "processing_register": (access.run_processing_register, access.PROCESSING_REGISTER_SQL),
    "dataset_lineage": (lineage.run_dataset_lineage, lineage.DATASET_LINEAGE_SQL),
    "purchase_cohort_retention": (purchases.run_purchase_cohort_retention, purchases.PURCHASE_COHORT_RETENTION_SQL),
    "customer_erasure_followup": (privacy.run_customer_erasure_followup, privacy.CUSTOMER_ERASURE_FOLLOWUP_SQL),
    "grant_reconciliation": (access.run_grant_reconciliation, access.GRANT_RECONCILIATION_SQL),
    "review_due_notices": (access.run_review_due_notices, access.REVIEW_DUE_NOTICES_SQL),
    "exception_overruns": (access.run_exception_overruns, access.EXCEPTION_OVERRUNS_SQL),
    "access_without_grant": (access.run_access_without_grant, access.ACCESS_WITHOUT_GRANT_SQL),
    "dormant_grants": (access.run_dormant_grants, access.DORMANT_GRANTS_SQL),
    "deadline_breaches": (cases.run_deadline_breaches, cases.DEADLINE_BREACHES_SQL),
    "dsar_sla_monthly": (cases.run_dsar_sla_monthly, cases.DSAR_SLA_MONTHLY_SQL),
    "audit_search_export": (audit.run_audit_search_export, audit.AUDIT_SEARCH_EXPORT_SQL),
    "audit_anomalies": (audit.run_audit_anomalies, audit.AUDIT_ANOMALIES_SQL),
    "privileged_activity_report": (audit.run_privileged_activity_report, audit.PRIVILEGED_ACTIVITY_REPORT_SQL),
    "auth_failure_spikes": (audit.run_auth_failure_spikes, audit.AUTH_FAILURE_SPIKES_SQL),
    "ddl_change_history": (audit.run_ddl_change_history, audit.DDL_CHANGE_HISTORY_SQL),
    "pii_access_report": (audit.run_pii_access_report, audit.PII_ACCESS_REPORT_SQL),
    "audit_access_rollup_daily": (audit.run_audit_access_rollup_daily, audit.AUDIT_ACCESS_ROLLUP_DAILY_SQL),
    "top_export_datasets": (audit.run_top_export_datasets, audit.TOP_EXPORT_DATASETS_SQL),
    "latest_activity_per_user": (audit.run_latest_activity_per_user, audit.LATEST_ACTIVITY_PER_USER_SQL),
    "request_trace": (audit.run_request_trace, audit.REQUEST_TRACE_SQL),
    "dq_arrival_gaps": (audit.run_dq_arrival_gaps, audit.DQ_ARRIVAL_GAPS_SQL),
    "atomic_publish": (customers.run_atomic_publish, customers.ATOMIC_PUBLISH_SQL),
    "email_validity_flag": (customers.run_email_validity_flag, customers.EMAIL_VALIDITY_FLAG_SQL),
    "email_case_collisions": (customers.run_email_case_collisions, customers.EMAIL_CASE_COLLISIONS_SQL),
    "dimension_email_quality": (customers.run_dimension_email_quality, customers.DIMENSION_EMAIL_QUALITY_SQL),
    "first_seen_per_email": (customers.run_first_seen_per_email, customers.FIRST_SEEN_PER_EMAIL_SQL),
    "surrogate_key_assign": (customers.run_surrogate_key_assign, customers.SURROGATE_KEY_ASSIGN_SQL),
    "landed_file_reconciliation": (customers.run_landed_file_reconciliation,
                                   customers.LANDED_FILE_RECONCILIATION_SQL),
    "purchase_clean_load": (purchases.run_purchase_clean_load, purchases.PURCHASE_CLEAN_LOAD_SQL),
    "revenue_by_domain_monthly": (purchases.run_revenue_by_domain_monthly, purchases.REVENUE_BY_DOMAIN_MONTHLY_SQL),
    "purchase_late_restatements": (purchases.run_purchase_late_restatements,
                                   purchases.PURCHASE_LATE_RESTATEMENTS_SQL),
    "k_anonymize_purchases": (purchases.run_k_anonymize_purchases, purchases.K_ANONYMIZE_PURCHASES_SQL),
    "dq_drift_psi": (purchases.run_dq_drift_psi, purchases.DQ_DRIFT_PSI_SQL),
    "gold_customer_revenue_daily": (purchases.run_gold_customer_revenue_daily,
                                    purchases.GOLD_CUSTOMER_REVENUE_DAILY_SQL),
    "customer_revenue_summary": (purchases.run_customer_revenue_summary, purchases.CUSTOMER_REVENUE_SUMMARY_SQL),
    "pseudonymize_emails": (privacy.run_pseudonymize_emails, privacy.PSEUDONYMIZE_EMAILS_SQL),
    "dsar_locate": (privacy.run_dsar_locate, privacy.DSAR_LOCATE_SQL),
    "dsar_erase": (privacy.run_dsar_erase, privacy.DSAR_ERASE_SQL),
    "subject_erasure_by_part": (privacy.run_subject_erasure_by_part, privacy.SUBJECT_ERASURE_BY_PART_SQL),
    "purchase_totals_by_period": (purchase_totals.run_purchase_totals_by_period,
                                  purchase_totals.PURCHASE_TOTALS_BY_PERIOD_SQL),
    "retention_apply_audit": (privacy.run_retention_apply_audit, privacy.RETENTION_APPLY_AUDIT_SQL),
    "retention_apply_purchases": (privacy.run_retention_apply_purchases, privacy.RETENTION_APPLY_PURCHASES_SQL),
    "dq_uniqueness": (quality.run_dq_uniqueness, quality.DQ_UNIQUENESS_SQL),
    "dq_completeness": (quality.run_dq_completeness, quality.DQ_COMPLETENESS_SQL),
    "dq_referential": (quality.run_dq_referential, quality.DQ_REFERENTIAL_SQL),
    "dq_freshness": (quality.run_dq_freshness, quality.DQ_FRESHNESS_SQL),
    "dq_pass_rate": (quality.run_dq_pass_rate, quality.DQ_PASS_RATE_SQL),
    "dq_gate": (quality.run_dq_gate, quality.DQ_GATE_SQL),
    "catalog_governance_gaps": (quality.run_catalog_governance_gaps, quality.CATALOG_GOVERNANCE_GAPS_SQL),
}

def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def same_rows(df, con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    spark_rows = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    sql_rows = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    return spark_rows == sql_rows


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_its_sql(spark, small, name):
    run, sql = QUERIES[name]
    assert same_rows(run(spark, small), duck(small), sql)


@pytest.mark.parametrize("name", ["processing_register", "dataset_lineage", "purchase_cohort_retention",
                                  "customer_erasure_followup", "access_without_grant", "first_seen_per_email", "dq_gate", "dsar_locate",
                                  "dimension_email_quality", "gold_customer_revenue_daily",
                                  "exception_overruns", "purchase_clean_load", "request_trace"])
def test_query_matches_its_sql_on_odd_rows(spark, data_folder, name):
    odd = data_folder("odd")
    run, sql = QUERIES[name]
    assert same_rows(run(spark, odd), duck(odd), sql)
