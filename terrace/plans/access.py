"""Access governance: grant reconciliation, review notices, exceptions and usage.

Grants come from two systems, the identity provider (``source = 'iam'``) and the
database (``'db'``). A grant row is active at time t when ``granted_at <= t``,
``revoked_at`` is NULL or after t, and ``expires_at`` is NULL or after t.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.plans.audit import DATA_ACTIONS, events

EXCEPTION_MAX_DAYS = 90
DORMANT_DAYS = 90
NOTICE_DAYS = 7
PRIVILEGED_REVIEW_MONTHS = 3
STANDARD_REVIEW_MONTHS = 12


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def active_at(t, prefix: str = "") -> Column:
    """Whether a grant row is active at time ``t`` (a literal or a column)."""
    t = _ts(t)
    g, r, e = (F.col(prefix + c) for c in ("granted_at", "revoked_at", "expires_at"))
    return (g <= t) & (r.isNull() | (r > t)) & (e.isNull() | (e > t))


def grant_reconciliation(grants: DataFrame, as_of) -> DataFrame:
    """(user, dataset) pairs held in one system only, or with different roles."""
    active = grants.where(active_at(as_of))
    latest = (active.groupBy("source", "user_id", "dataset")
              .agg(F.max(F.struct("granted_at", "grant_id", "role")).alias("g"))
              .select("source", "user_id", "dataset", F.col("g.role").alias("role")))
    iam = latest.where(F.col("source") == "iam").select("user_id", "dataset", F.col("role").alias("iam_role"))
    db = latest.where(F.col("source") == "db").select("user_id", "dataset", F.col("role").alias("db_role"))
    pairs = iam.join(db, ["user_id", "dataset"], "full_outer")
    status = (F.when(F.col("db_role").isNull(), "iam_only")
              .when(F.col("iam_role").isNull(), "db_only")
              .when(F.col("iam_role") != F.col("db_role"), "role_mismatch"))
    return (pairs.select("user_id", "dataset", "iam_role", "db_role", status.alias("status"))
            .where(F.col("status").isNotNull()))


def processing_register(catalog: DataFrame, grants: DataFrame, audit: DataFrame, as_of) -> DataFrame:
    """Each personal-data dataset with its lawful basis, who holds access and what was done with it.

    Repeated deliveries of an event change none of the figures, so events aren't told apart.
    """
    personal = catalog.where(F.col("classification") == "pii")
    names = personal.select("dataset").distinct()
    holders = (grants.where(active_at(as_of)).join(names, "dataset", "left_semi").groupBy("dataset")
               .agg(F.array_sort(F.collect_set("role")).alias("recipient_roles"),
                    F.count_distinct("user_id").alias("holders")))
    # One row per user and action first, so that a busy account weighs no more than others.
    done = (audit.where((F.col("outcome") == "allow") & (F.col("event_ts") < _ts(as_of)))
            .join(names, "dataset", "left_semi").groupBy("dataset", "user_id", "action")
            .agg(F.max("event_ts").alias("last")).groupBy("dataset")
            .agg(F.array_sort(F.collect_set("action")).alias("activities"), F.count_distinct("user_id").alias("users"),
                 F.max("last").alias("last_activity_at")))
    none, zero = F.array().cast("array<string>"), F.lit(0).cast("bigint")
    return (personal.join(holders, "dataset", "left").join(done, "dataset", "left")
            .select("dataset_id", "dataset", "owner", "lawful_basis", "retention_days",
                    F.coalesce("recipient_roles", none).alias("recipient_roles"),
                    F.coalesce("holders", zero).alias("holders"), F.coalesce("activities", none).alias("activities"),
                    F.coalesce("users", zero).alias("users"), "last_activity_at"))


def review_due_notices(grants: DataFrame, as_of) -> DataFrame:
    """Active grants whose review is due within seven days of ``as_of``, or overdue."""
    today = F.to_date(_ts(as_of))
    months = F.when(F.coalesce(F.col("privileged"), F.lit(True)), PRIVILEGED_REVIEW_MONTHS).otherwise(
        STANDARD_REVIEW_MONTHS)
    base = F.coalesce(F.col("last_review"), F.to_date("granted_at"))
    due = F.add_months(base, months)
    return (grants.where(active_at(as_of))
            .select("grant_id", "source", "user_id", "dataset", "privileged", due.alias("due_date"))
            .where(F.col("due_date") <= F.date_add(today, NOTICE_DAYS))
            .withColumn("status", F.when(F.col("due_date") < today, "overdue").otherwise("due_soon")))


def exception_overruns(grants: DataFrame, audit: DataFrame) -> DataFrame:
    """Time-bound exceptions approved for too long, or still used after expiry."""
    exc = grants.where(F.col("expires_at").isNotNull()).select(
        "grant_id", "user_id", "dataset", "granted_at", "expires_at")
    allowed = events(audit.where(F.col("outcome") == "allow"), ["user_id", "dataset", "event_ts"])
    # Exceptions are few and events many. An inner join lets adaptive execution broadcast the
    # exceptions, or split a busy user's events; unused exceptions come back with the left join.
    uses = (allowed.alias("e").join(
        exc.alias("x"),
        (F.col("x.user_id") == F.col("e.user_id")) & (F.col("x.dataset") == F.col("e.dataset"))
        & (F.col("e.event_ts") > F.col("x.expires_at")))
        .groupBy("x.grant_id").agg(F.count("e.event_id").alias("uses")))
    too_long = F.col("expires_at") > F.col("granted_at") + F.make_interval(days=F.lit(EXCEPTION_MAX_DAYS))
    return (exc.join(uses, "grant_id", "left").withColumn("uses", F.coalesce("uses", F.lit(0).cast("bigint")))
            .select("grant_id", "user_id", "dataset", "granted_at", "expires_at", too_long.alias("too_long"),
                    F.col("uses").alias("uses_after_expiry"))
            .where(F.col("too_long") | (F.col("uses_after_expiry") > 0)))


def access_without_grant(audit: DataFrame, grants: DataFrame) -> DataFrame:
    """Allowed data accesses with no grant active at that moment in either system."""
    ev = events(audit.where((F.col("outcome") == "allow") & F.col("dataset").isNotNull()
                            & F.col("action").isin(*DATA_ACTIONS)),
                ["event_ts", "user_id", "role", "dataset", "action"])
    g = grants.select("user_id", "dataset", "granted_at", "revoked_at", "expires_at").alias("g")
    cond = ((F.col("e.user_id") == F.col("g.user_id")) & (F.col("e.dataset") == F.col("g.dataset"))
            & active_at(F.col("e.event_ts"), "g."))
    return (ev.alias("e").join(g, cond, "left_anti")
            .select("event_id", "event_ts", "user_id", "role", "dataset", "action"))


def dormant_grants(grants: DataFrame, audit: DataFrame, as_of, days: int = DORMANT_DAYS) -> DataFrame:
    """Active grants unused by their holder on that dataset in the ``days`` before ``as_of``."""
    t = _ts(as_of)
    last = (audit.where(F.col("event_ts") < t).groupBy("user_id", "dataset")
            .agg(F.max("event_ts").alias("last_used")))
    recent = F.col("last_used") >= t - F.make_interval(days=F.lit(days))
    return (grants.where(active_at(as_of)).join(last, ["user_id", "dataset"], "left")
            .where(F.col("last_used").isNull() | ~recent)
            .select("grant_id", "source", "user_id", "dataset", "role", "last_used"))


# ------------------------------------------------------------------------ jobs
REVIEW_DATE = "2026-07-01 00:00:00"


def _read(spark, folder, name):
    from terrace.sources.tables import read_table
    return read_table(spark, folder, name)


def run_grant_reconciliation(spark, folder: str) -> DataFrame:
    """Reconcile grants and send the report to reviewers with the review notices."""
    from terrace.session import run_folder
    grants = _read(spark, folder, "access_grants")
    report = grant_reconciliation(grants, REVIEW_DATE)
    outbox = run_folder(spark, "grant_reconciliation")
    report.write.mode("errorifexists").parquet(outbox + "/reconciliation")
    review_due_notices(grants, REVIEW_DATE).write.mode("errorifexists").parquet(outbox + "/review_notices")
    return spark.read.parquet(outbox + "/reconciliation")


GRANT_RECONCILIATION_SQL = """
WITH act AS (SELECT * FROM access_grants WHERE granted_at <= TIMESTAMP '2026-07-01 00:00:00'
               AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-07-01 00:00:00')
               AND (expires_at IS NULL OR expires_at > TIMESTAMP '2026-07-01 00:00:00')),
l AS (SELECT source, user_id, dataset, role FROM (
        SELECT *, row_number() OVER (PARTITION BY source, user_id, dataset
                                     ORDER BY granted_at DESC, grant_id DESC) AS rn FROM act) WHERE rn = 1),
i AS (SELECT user_id, dataset, role AS iam_role FROM l WHERE source = 'iam'),
d AS (SELECT user_id, dataset, role AS db_role FROM l WHERE source = 'db'),
j AS (SELECT coalesce(i.user_id, d.user_id) AS user_id, coalesce(i.dataset, d.dataset) AS dataset, iam_role, db_role
      FROM i FULL OUTER JOIN d ON i.user_id = d.user_id AND i.dataset = d.dataset)
SELECT *, CASE WHEN db_role IS NULL THEN 'iam_only' WHEN iam_role IS NULL THEN 'db_only' ELSE 'role_mismatch' END AS status
FROM j WHERE iam_role IS NULL OR db_role IS NULL OR iam_role <> db_role
"""


def run_processing_register(spark, folder: str) -> DataFrame:
    """The record of processing activities for every personal-data dataset."""
    return processing_register(*(_read(spark, folder, t) for t in ("catalog_entries", "access_grants", "audit_log")),
                               REVIEW_DATE)


PROCESSING_REGISTER_SQL = """
WITH g AS (SELECT dataset, list_sort(list(DISTINCT role)) AS roles, count(DISTINCT user_id) AS holders
           FROM access_grants WHERE granted_at <= TIMESTAMP '2026-07-01 00:00:00'
             AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-07-01 00:00:00')
             AND (expires_at IS NULL OR expires_at > TIMESTAMP '2026-07-01 00:00:00') GROUP BY 1),
a AS (SELECT dataset, list_sort(list(DISTINCT action)) AS actions, count(DISTINCT user_id) AS users,
             max(event_ts) AS last_at
      FROM audit_log WHERE outcome = 'allow' AND event_ts < TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1)
SELECT dataset_id, c.dataset, owner, lawful_basis, retention_days, coalesce(roles, []) AS recipient_roles,
       coalesce(holders, 0) AS holders, coalesce(actions, []) AS activities, coalesce(users, 0) AS users,
       last_at AS last_activity_at
FROM catalog_entries c LEFT JOIN g ON g.dataset = c.dataset LEFT JOIN a ON a.dataset = c.dataset
WHERE classification = 'pii'
"""


def run_review_due_notices(spark, folder: str) -> DataFrame:
    """Active grants whose access review falls due within seven days of the review date, or is overdue."""
    return review_due_notices(_read(spark, folder, "access_grants"), REVIEW_DATE)


REVIEW_DUE_NOTICES_SQL = """
WITH act AS (SELECT * FROM access_grants WHERE granted_at <= TIMESTAMP '2026-07-01 00:00:00'
               AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-07-01 00:00:00')
               AND (expires_at IS NULL OR expires_at > TIMESTAMP '2026-07-01 00:00:00')),
d AS (SELECT grant_id, source, user_id, dataset, privileged,
             CAST(coalesce(last_review, CAST(granted_at AS DATE))
                  + CASE WHEN coalesce(privileged, true) THEN INTERVAL 3 MONTH ELSE INTERVAL 12 MONTH END AS DATE)
               AS due_date
      FROM act)
SELECT *, CASE WHEN due_date < DATE '2026-07-01' THEN 'overdue' ELSE 'due_soon' END AS status
FROM d WHERE due_date <= DATE '2026-07-08'
"""


def run_exception_overruns(spark, folder: str) -> DataFrame:
    """Time-bound exceptions approved for over 90 days, or used after they expired."""
    return exception_overruns(_read(spark, folder, "access_grants"), _read(spark, folder, "audit_log"))


EXCEPTION_OVERRUNS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM audit_log WHERE outcome = 'allow'),
x AS (SELECT grant_id, user_id, dataset, granted_at, expires_at,
             expires_at > granted_at + INTERVAL 90 DAY AS too_long,
             (SELECT count(*) FROM ev WHERE ev.user_id = g.user_id AND ev.dataset = g.dataset
                AND ev.event_ts > g.expires_at) AS uses_after_expiry
      FROM access_grants g WHERE expires_at IS NOT NULL)
SELECT * FROM x WHERE too_long OR uses_after_expiry > 0
"""


def run_access_without_grant(spark, folder: str) -> DataFrame:
    """Allowed data accesses made without any grant active at that moment."""
    return access_without_grant(_read(spark, folder, "audit_log"), _read(spark, folder, "access_grants"))


ACCESS_WITHOUT_GRANT_SQL = """
SELECT event_id, event_ts, user_id, role, dataset, action
FROM (SELECT DISTINCT * FROM audit_log) e
WHERE outcome = 'allow' AND dataset IS NOT NULL AND action IN ('select', 'insert', 'update', 'delete', 'export')
  AND NOT EXISTS (SELECT 1 FROM access_grants g WHERE g.user_id = e.user_id AND g.dataset = e.dataset
                    AND g.granted_at <= e.event_ts AND (g.revoked_at IS NULL OR g.revoked_at > e.event_ts)
                    AND (g.expires_at IS NULL OR g.expires_at > e.event_ts))
"""


def run_dormant_grants(spark, folder: str) -> DataFrame:
    """Active grants unused on their dataset in the 90 days before the review date."""
    return dormant_grants(_read(spark, folder, "access_grants"), _read(spark, folder, "audit_log"), REVIEW_DATE)


DORMANT_GRANTS_SQL = """
WITH act AS (SELECT * FROM access_grants WHERE granted_at <= TIMESTAMP '2026-07-01 00:00:00'
               AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2026-07-01 00:00:00')
               AND (expires_at IS NULL OR expires_at > TIMESTAMP '2026-07-01 00:00:00')),
last AS (SELECT user_id, dataset, max(event_ts) AS last_used FROM audit_log
         WHERE event_ts < TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1, 2)
SELECT a.grant_id, a.source, a.user_id, a.dataset, a.role, l.last_used
FROM act a LEFT JOIN last l ON a.user_id = l.user_id AND a.dataset = l.dataset
WHERE l.last_used IS NULL OR l.last_used < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY
"""
