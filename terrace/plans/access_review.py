"""The periodic access review: decide on every grant that is due and keep evidence of it.

A grant that its holder no longer uses is revoked, any other is authorised for another term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.keys import gapless_keys
from terrace.plans.access import REVIEW_DATE, dormant_grants, review_due_notices
from terrace.plans.audit import AUDIT_COLUMNS


def reviewed_grants(grants: DataFrame, audit: DataFrame, as_of: str) -> DataFrame:
    """All grants as they stand after the review, with the decision (NULL where none was due).

    Each grant is decided alone, also where its holder has others on the same dataset. After
    the review no grant is due, so running it again on the result decides nothing.
    """
    due = review_due_notices(grants, as_of).select("grant_id", F.lit(True).alias("due"))
    unused = dormant_grants(grants, audit, as_of).select("grant_id", F.lit(True).alias("unused"))
    at = F.lit(as_of).cast("timestamp_ntz")
    decision = F.when(F.col("due") & F.col("unused"), "revoke").when(F.col("due"), "reauthorise")
    return (grants.join(due, "grant_id", "left").join(unused, "grant_id", "left").withColumn("decision", decision)
            .withColumns({"last_review": F.when(F.col("due"), F.to_date(at)).otherwise(F.col("last_review")),
                          "revoked_at": F.when(F.col("decision") == "revoke", at).otherwise(F.col("revoked_at"))})
            .select(*grants.columns, "decision"))


def review_evidence(reviewed: DataFrame, as_of: str, last_event: int) -> DataFrame:
    """One audit event per decision, numbered after last_event: whose grant it was and what was decided."""
    at = F.lit(as_of).cast("timestamp_ntz")
    numbered = gapless_keys(reviewed.where("decision IS NOT NULL"), ["grant_id"], "event_id", start=last_event)
    return numbered.withColumns({
        "event_ts": at, "action": F.col("decision"), "outcome": F.lit("allow"), "source_ip": F.lit(None).cast("string"),
        "request_id": F.concat(F.lit("access-review-"), F.to_date(at).cast("string")),
        "detail": F.concat(F.lit("grant "), F.col("grant_id"), F.lit(" in "), F.col("source")), "ingested_at": at,
    }).select(*AUDIT_COLUMNS)


def run_access_review_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Review all due grants: publish the grants table anew and add the decisions to the audit record."""
    from terrace.session import run_folder
    from terrace.sources.tables import read_table
    from terrace.store import TableStore
    grants, audit = read_table(spark, folder, "access_grants"), read_table(spark, folder, "audit_log")
    store = TableStore(spark, run_folder(spark, "access_review_apply"))
    result = store.publish(reviewed_grants(grants, audit, REVIEW_DATE), "access_grants", "1",
                           required=["grant_id", "user_id", "dataset"], keys=["grant_id"])
    if not result.published:
        raise RuntimeError(f"reviewed grants refused: {result.report}")
    reviewed = store.read("access_grants")
    last_event = audit.agg(F.max("event_id")).first()[0] or 0
    store.append(review_evidence(reviewed, REVIEW_DATE, last_event), "audit_log", f"review-{REVIEW_DATE[:10]}", keys=["event_id"])
    return reviewed


ACCESS_REVIEW_APPLY_SQL = """
WITH active AS (SELECT * FROM access_grants WHERE granted_at <= TIMESTAMP '2026-07-01 00:00:00'
                  AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-07-01 00:00:00')
                  AND (expires_at IS NULL OR expires_at > TIMESTAMP '2026-07-01 00:00:00')),
due AS (SELECT grant_id FROM active
        WHERE CAST(coalesce(last_review, CAST(granted_at AS DATE))
                   + CASE WHEN coalesce(privileged, true) THEN INTERVAL 3 MONTH ELSE INTERVAL 12 MONTH END AS DATE)
              <= DATE '2026-07-08'),
used AS (SELECT DISTINCT grant_id FROM active a JOIN audit_log l ON l.user_id = a.user_id AND l.dataset = a.dataset
         WHERE l.event_ts < TIMESTAMP '2026-07-01 00:00:00'
           AND l.event_ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY),
d AS (SELECT grant_id, CASE WHEN grant_id IN (FROM used) THEN 'reauthorise' ELSE 'revoke' END AS decision FROM due)
SELECT g.grant_id, source, user_id, dataset, role, privileged, granted_at,
       CASE WHEN decision IS NULL THEN last_review ELSE DATE '2026-07-01' END AS last_review, expires_at,
       CASE WHEN decision = 'revoke' THEN TIMESTAMP '2026-07-01 00:00:00' ELSE revoked_at END AS revoked_at, decision
FROM access_grants g LEFT JOIN d ON d.grant_id = g.grant_id
"""
