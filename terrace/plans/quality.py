"""Data-quality checks over the raw tables, each one aggregate pass per table.

Every check returns a small result table (one row per column, key, reference or
batch); callers store results and raise alerts from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions.amounts import AMOUNT_SHAPE
from terrace.functions.emails import normalize_email
from terrace.functions.times import elapsed_us

MAX_NULL_RATE = 0.05
PASS_RATE_TARGET = 0.995

# Expected schema of the purchase feed, in DDL type names.
PURCHASE_SCHEMA = [
    ("purchase_id", "BIGINT"),
    ("customer_email", "STRING"),
    ("amount", "DECIMAL(14,2)"),
    ("currency", "STRING"),
    ("channel", "STRING"),
    ("purchased_at", "TIMESTAMP_NTZ"),
    ("received_at", "TIMESTAMP_NTZ"),
    ("refunded", "BOOLEAN"),
]

# Declared keys of the raw tables, checked by ``uniqueness``.
DECLARED_KEYS = [
    ("feed_rows", ["email"]),
    ("purchases", ["purchase_id"]),
    ("audit_log", ["event_id"]),
    ("access_grants", ["source", "user_id", "dataset"]),
    ("gov_cases", ["case_id"]),
    ("catalog_entries", ["dataset"]),
]


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString().upper()


def _readable(c, ddl_type: str):
    if ddl_type.startswith("DECIMAL"):
        return F.trim(c).rlike(AMOUNT_SHAPE) & F.trim(c).try_cast(ddl_type).isNotNull()
    return c.try_cast(ddl_type).isNotNull()


def schema_check(df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """Missing, extra and mistyped columns, and non-NULL values that will not cast."""
    spark = df.sparkSession
    actual = {f.name: type_name(f.dataType) for f in df.schema.fields}
    wanted = dict(expected)
    names = [n for n, _ in expected] + [n for n in actual if n not in wanted]
    mistyped = [n for n in names if n in wanted and n in actual and wanted[n] != actual[n]]
    counts = {}
    if mistyped:
        row = df.agg(*[F.count_if(F.col(n).isNotNull() & ~_readable(F.col(n), wanted[n])).alias(n)
                       for n in mistyped]).first()
        counts = {n: int(row[n]) for n in mistyped}
    rows = []
    for n in names:
        e, a = wanted.get(n), actual.get(n)
        status = "missing" if a is None else "extra" if e is None else "ok" if e == a else "mistyped"
        rows.append((n, e, a, status, counts.get(n, 0)))
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string, uncastable bigint")


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count and rate of every column of every table; failed above 5%.

    Each table is reduced to one row of counts in a single pass; a table without rows
    gives a NULL rate and does not fail.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        stacked = agg.select(
            F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                                for i, c in enumerate(cols)])).alias("c"))
        parts.append(stacked.select("table_name", "c.column_name", "row_count", "c.null_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count"))
    return out.select("table_name", "column_name", "row_count", "null_count",
                      rate.cast("double").alias("null_rate"),
                      F.coalesce(rate > MAX_NULL_RATE, F.lit(False)).alias("failed"))


def uniqueness(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, list[str]]] = DECLARED_KEYS) -> DataFrame:
    """Duplicated keys and surplus rows per table's declared key (NULL keys ignored)."""
    parts = []
    for name, cols in keys:
        df = tables[name]
        per_key = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            F.count_if(F.col("n") > 1).alias("duplicated_keys"),
            (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("surplus_rows") == 0)


def orphans(child: DataFrame, child_col, parent: DataFrame, parent_col, name: str) -> DataFrame:
    """One result row: child rows whose non-NULL reference has no parent."""
    # Rows are counted per reference before the join, so a hot value meets its parent once.
    c = child.select(child_col.alias("ref")).where(F.col("ref").isNotNull()).groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
    p = parent.select(parent_col.alias("ref")).where(F.col("ref").isNotNull()).distinct()
    per_ref = c.join(p, "ref", "left_anti")
    return per_ref.agg(F.lit(name).alias("check_name"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys"))


def referential(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every reference between the raw tables, child to parent."""
    t = tables
    checks = [
        orphans(t["feed_rows"], F.col("file_id"), t["landed_files"], F.col("file_id"), "feed_rows.file_id"),
        orphans(t["audit_log"], F.col("dataset"), t["catalog_entries"], F.col("dataset"), "audit_log.dataset"),
        orphans(t["access_grants"], F.col("dataset"), t["catalog_entries"], F.col("dataset"),
                "access_grants.dataset"),
        orphans(t["gov_cases"], F.col("dataset"), t["catalog_entries"], F.col("dataset"), "gov_cases.dataset"),
        orphans(t["purchases"], normalize_email("customer_email"), t["feed_rows"], normalize_email("email"),
                "purchases.customer_email"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def freshness(spark: SparkSession, feeds: Sequence[tuple[str, DataFrame, str]], catalog: DataFrame,
              as_of) -> DataFrame:
    """Age of each feed's newest arrival at or before ``as_of`` against its catalog limit."""
    t = F.lit(as_of).cast("timestamp_ntz")
    parts = [df.where(F.col(col) <= t).agg(F.lit(name).alias("dataset"), F.max(col).alias("newest"))
             for name, df, col in feeds]
    newest = parts[0]
    for p in parts[1:]:
        newest = newest.unionByName(p)
    limits = catalog.select("dataset", (F.col("freshness_sla_min").cast("bigint") * 60).alias("limit_seconds"))
    age = F.floor(elapsed_us(t, "newest") / 1_000_000).cast("bigint")
    return (newest.join(limits, "dataset", "left")
            .select("dataset", "newest", age.alias("age_seconds"), "limit_seconds")
            .withColumn("fresh", F.coalesce(F.col("age_seconds") < F.col("limit_seconds"), F.lit(False))))


def pass_rate_per_file(feed_rows: DataFrame) -> DataFrame:
    """Share of feed rows with both name and e-mail set, per landed file."""
    ok = F.col("name").isNotNull() & F.col("email").isNotNull()
    return (feed_rows.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(ok).alias("passed"))
            .withColumn("pass_rate", (F.col("passed") / F.col("row_count")).cast("double"))
            .withColumn("meets_target", F.col("pass_rate") >= PASS_RATE_TARGET))


def batch_gate(feed_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per batch: NULL rates, surplus e-mails, pass rate and a passed/failed status.

    Duplicate e-mails are reported but do not fail a batch, because the raw load
    removes them. Surplus e-mails are counted per (batch, e-mail) first. A batch without
    lines has no rates and fails: there is nothing to publish.
    """
    rows = feed_rows.join(landed_files.select("file_id", "batch_id"), "file_id")
    per_email = (rows.where(F.col("email").isNotNull()).groupBy("batch_id", "email")
                 .agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("batch_id").agg((F.sum("n") - F.count(F.lit(1))).alias("surplus_emails")))
    stats = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("name").isNull()).alias("name_nulls"),
        F.count_if(F.col("email").isNull()).alias("email_nulls"),
        F.count_if(F.col("name").isNotNull() & F.col("email").isNotNull()).alias("passed"))
    batches = landed_files.select("batch_id").distinct()
    out = batches.join(stats, "batch_id", "left").join(per_email, "batch_id", "left").select(
        "batch_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        (F.col("name_nulls") / F.col("row_count")).cast("double").alias("name_null_rate"),
        (F.col("email_nulls") / F.col("row_count")).cast("double").alias("email_null_rate"),
        F.coalesce("surplus_emails", F.lit(0)).cast("bigint").alias("surplus_emails"),
        (F.col("passed") / F.col("row_count")).cast("double").alias("pass_rate"))
    ok = ((F.col("name_null_rate") <= MAX_NULL_RATE) & (F.col("email_null_rate") <= MAX_NULL_RATE)
          & (F.col("pass_rate") >= PASS_RATE_TARGET))
    return out.withColumn("status", F.when(ok, "passed").otherwise("failed"))


def catalog_gaps(catalog: DataFrame) -> DataFrame:
    """Catalog datasets missing an owner, a steward, a retention or a lawful basis."""
    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c), F.lit(" \t\n\r")) == "")
    issues = F.array(
        F.when(blank("owner"), F.lit("no_owner")),
        F.when(blank("steward"), F.lit("no_steward")),
        F.when(F.col("retention_days").isNull(), F.lit("no_retention")),
        F.when((F.col("classification") == "pii") & F.col("lawful_basis").isNull(), F.lit("no_lawful_basis")),
    )
    return (catalog.select("dataset", "layer", "critical", F.filter(issues, lambda x: x.isNotNull()).alias("issues"))
            .where(F.size("issues") > 0))


INCIDENT_HOURS = 72
# Raw tables and the catalog dataset that each belongs to; the others belong to none.
DATASET_OF_TABLE = {
    "feed_rows": "bronze.customers_raw",
    "landed_files": "bronze.customers_raw",
    "purchases": "bronze.purchases_raw",
    "audit_log": "bronze.audit_log_raw",
}


def incidents(failures: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """One incident per failure (check_type, subject, dataset): who must act, and by when."""
    people = catalog.groupBy("dataset").agg(F.min_by(F.struct("owner", "steward"), "dataset_id").alias("who"))
    due = F.lit(as_of).cast("timestamp_ntz") + F.make_interval(hours=F.lit(INCIDENT_HOURS))
    return failures.join(people, "dataset", "left").select(
        "check_type", "subject", "dataset", "who.owner", "who.steward",
        F.when(F.col("check_type") == "completeness", "P1").alias("priority"), due.alias("due_at"))


def failed_checks(tables: Mapping[str, DataFrame], as_of) -> DataFrame:
    """Every failed result of the checks over the raw tables: check_type, subject, dataset."""
    dataset = F.create_map(*[F.lit(x) for pair in DATASET_OF_TABLE.items() for x in pair])

    def of(kind, found, subject, table):
        return found.select(F.lit(kind).alias("check_type"), subject.alias("subject"), dataset[table].alias("dataset"))

    table, fresh = F.col("table_name"), freshness(tables["feed_rows"].sparkSession, feeds_of(tables),
                                                  tables["catalog_entries"], as_of)
    parts = [
        of("completeness", completeness(tables).where("failed"), F.concat_ws(".", table, "column_name"), table),
        of("uniqueness", uniqueness(tables).where("NOT passed"), table, table),
        of("referential", referential(tables).where("NOT passed"), F.col("check_name"),
           F.substring_index("check_name", ".", 1)),
        fresh.where("NOT fresh").select(F.lit("freshness").alias("check_type"), F.col("dataset").alias("subject"),
                                        "dataset"),
        of("schema", schema_check(tables["purchases"], PURCHASE_SCHEMA).where("status <> 'ok'"),
           F.concat(F.lit("purchases."), "column_name"), F.lit("purchases")),
        of("pass_rate", pass_rate_per_file(tables["feed_rows"]).where("NOT meets_target"),
           F.col("file_id").cast("string"), F.lit("feed_rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feeds_of(tables: Mapping[str, DataFrame]) -> list[tuple[str, DataFrame, str]]:
    """Raw feeds with their catalog dataset and arrival column."""
    return [(DATASET_OF_TABLE[t], tables[t], c)
            for t, c in (("landed_files", "landed_at"), ("purchases", "received_at"), ("audit_log", "ingested_at"))]


def column_profile(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Row and NULL counts (exact) and approximate distinct values of every column.

    Each table is unpivoted to (column, 64-bit hash of the typed value) and profiled
    with one grouped aggregate, so a single HyperLogLog++ sketch per column is kept
    (a sketch at 1% error is about 1,600 longs; one per column in a single row would
    not fit a generated projection). Hashing the typed value keeps strings exact
    (case and white space matter) and avoids casting every cell to text; 64-bit hash
    collisions are negligible next to the sketch's error.
    """
    cells = None
    for name, df in tables.items():
        exploded = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("value"))
            for c in df.columns])).alias("cell")
        part = df.select(F.lit(name).alias("table_name"), exploded).select("table_name", "cell.column_name",
                                                                         "cell.value")
        cells = part if cells is None else cells.unionByName(part)
    # One aggregate over all tables' cells: one sketch per (table, column).
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_approx"))


# ------------------------------------------------------------------------ jobs
CHECK_DATE = "2026-07-01 00:00:00"


def _tables(spark, folder, names=None):
    from terrace.sources.tables import RAW_TABLES, read_table
    return {n: read_table(spark, folder, n) for n in (names or RAW_TABLES)}


def run_dq_schema_check(spark, folder: str) -> DataFrame:
    """The purchase feed against its expected schema, with counts of values that will not cast."""
    return schema_check(_tables(spark, folder, ["purchases"])["purchases"], PURCHASE_SCHEMA)


def run_dq_completeness(spark, folder: str) -> DataFrame:
    """NULL rates of every raw column; an alert row is written per failed column."""
    from terrace.session import run_folder
    result = completeness(_tables(spark, folder))
    staged = run_folder(spark, "dq_completeness")
    result.write.mode("errorifexists").parquet(staged + "/results")
    result = spark.read.parquet(staged + "/results")
    (result.where("failed").select("table_name", "column_name", "null_rate",
                                   F.lit("null_rate_above_5pct").alias("alert"))
     .write.mode("errorifexists").parquet(staged + "/alerts"))
    return result


# Columns of the raw tables, in table order.
RAW_COLUMNS = {
    "catalog_entries": ["dataset_id", "dataset", "layer", "owner", "steward", "classification", "lawful_basis",
                        "retention_days", "freshness_sla_min", "critical", "updated_at"],
    "landed_files": ["file_id", "batch_id", "path", "landed_at", "header", "declared_rows", "size_bytes"],
    "feed_rows": ["row_id", "file_id", "line_no", "name", "email"],
    "purchases": ["purchase_id", "customer_email", "amount", "currency", "channel", "purchased_at", "received_at"],
    "audit_log": ["event_id", "event_ts", "user_id", "role", "dataset", "action", "outcome", "source_ip",
                  "request_id", "detail", "ingested_at"],
    "access_grants": ["grant_id", "source", "user_id", "dataset", "role", "privileged", "granted_at", "last_review",
                      "expires_at", "revoked_at"],
    "gov_cases": ["case_id", "kind", "dataset", "user_id", "subject_email", "request_type", "opened_at", "closed_at",
                  "delay_reason"],
}

DQ_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) END AS null_rate, "
    f"coalesce(CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) > 0.05, false) AS failed "
    f"FROM {t}"
    for t, cols in RAW_COLUMNS.items() for c in cols)


def run_dq_uniqueness(spark, folder: str) -> DataFrame:
    """Duplicated keys and surplus rows for each raw table's declared key."""
    return uniqueness(_tables(spark, folder))


DQ_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"count(*) FILTER (WHERE n > 1) AS duplicated_keys, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows, "
    f"coalesce(sum(n), 0) - count(*) = 0 AS passed "
    f"FROM (SELECT count(*) AS n FROM {t} WHERE {' AND '.join(c + ' IS NOT NULL' for c in k)} GROUP BY {', '.join(k)})"
    for t, k in DECLARED_KEYS)


def run_dq_referential(spark, folder: str) -> DataFrame:
    """Orphan rows and values for each reference between the raw tables."""
    return referential(_tables(spark, folder))


def _orphan_sql(name, child, ccol, parent, pcol):
    return (f"SELECT '{name}' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS orphan_rows, "
            f"count(*) AS orphan_keys, coalesce(sum(n), 0) = 0 AS passed FROM ("
            f"SELECT {ccol} AS ref, count(*) AS n FROM {child} WHERE {ccol} IS NOT NULL "
            f"AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY 1)")


_NORM = "lower(trim({}, ' ' || chr(9)))"
DQ_REFERENTIAL_SQL = "\nUNION ALL\n".join([
    _orphan_sql("feed_rows.file_id", "feed_rows", "file_id", "landed_files", "file_id"),
    _orphan_sql("audit_log.dataset", "audit_log", "dataset", "catalog_entries", "dataset"),
    _orphan_sql("access_grants.dataset", "access_grants", "dataset", "catalog_entries", "dataset"),
    _orphan_sql("gov_cases.dataset", "gov_cases", "dataset", "catalog_entries", "dataset"),
    _orphan_sql("purchases.customer_email", "purchases", _NORM.format("customer_email"), "feed_rows",
                _NORM.format("email")),
])


def run_dq_freshness(spark, folder: str) -> DataFrame:
    """Age of each raw feed's newest arrival against its catalog freshness limit."""
    t = _tables(spark, folder, ["landed_files", "purchases", "audit_log", "catalog_entries"])
    return freshness(spark, feeds_of(t), t["catalog_entries"], CHECK_DATE)


DQ_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'bronze.customers_raw' AS dataset, max(landed_at) AS newest FROM landed_files
    WHERE landed_at <= TIMESTAMP '2026-07-01 00:00:00'
  UNION ALL SELECT 'bronze.purchases_raw', max(received_at) FROM purchases
    WHERE received_at <= TIMESTAMP '2026-07-01 00:00:00'
  UNION ALL SELECT 'bronze.audit_log_raw', max(ingested_at) FROM audit_log
    WHERE ingested_at <= TIMESTAMP '2026-07-01 00:00:00'),
a AS (SELECT n.dataset, newest,
             CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(newest)) / 1000000) AS BIGINT) AS age_seconds,
             CAST(c.freshness_sla_min AS BIGINT) * 60 AS limit_seconds
      FROM n LEFT JOIN catalog_entries c ON c.dataset = n.dataset)
SELECT *, coalesce(age_seconds < limit_seconds, false) AS fresh FROM a
"""


def run_dq_pass_rate(spark, folder: str) -> DataFrame:
    """Share of feed lines with both name and e-mail per landed file, against the 99.5% target."""
    return pass_rate_per_file(_tables(spark, folder, ["feed_rows"])["feed_rows"])


DQ_PASS_RATE_SQL = """
SELECT file_id, count(*) AS row_count, count(*) FILTER (WHERE name IS NOT NULL AND email IS NOT NULL) AS passed,
       CAST(count(*) FILTER (WHERE name IS NOT NULL AND email IS NOT NULL) AS DOUBLE) / count(*) AS pass_rate,
       CAST(count(*) FILTER (WHERE name IS NOT NULL AND email IS NOT NULL) AS DOUBLE) / count(*) >= 0.995 AS meets_target
FROM feed_rows GROUP BY file_id
"""


def run_dq_incident_register(spark, folder: str) -> DataFrame:
    """Check the raw tables and record one incident per failure.

    Beside the register lie a notice for each owner and steward, and a tag for each dataset concerned.
    """
    from terrace.session import run_folder
    t = _tables(spark, folder)
    out = run_folder(spark, "dq_incident_register")
    (incidents(failed_checks(t, CHECK_DATE), t["catalog_entries"], CHECK_DATE)
     .write.mode("errorifexists").parquet(out + "/incidents"))
    register = spark.read.parquet(out + "/incidents")
    (register.select("check_type", "subject", "dataset", "due_at", F.explode(F.array("owner", "steward")).alias("to"))
     .where(F.col("to").isNotNull()).distinct().write.mode("errorifexists").parquet(out + "/notices"))
    (register.where(F.col("dataset").isNotNull()).select("dataset", F.lit("DQ-failed").alias("tag")).distinct()
     .write.mode("errorifexists").parquet(out + "/catalog_tags"))
    return register


def run_dq_gate(spark, folder: str) -> DataFrame:
    """Gate every batch: append status rows, tag failures, publish passing batches.

    All batches are handled in one pass each: one status append, one tag append and
    one write of the passing batches' lines partitioned by batch.
    """
    from terrace.session import run_folder
    from terrace.store import TableStore
    t = _tables(spark, folder, ["feed_rows", "landed_files"])
    store = TableStore(spark, run_folder(spark, "dq_gate"))
    gate = batch_gate(t["feed_rows"], t["landed_files"])
    checked_at = F.lit(CHECK_DATE).cast("timestamp_ntz")
    store.append(gate.withColumn("checked_at", checked_at), "dq_status", "1")
    status = store.read("dq_status")
    (status.where(F.col("status") == "failed")
     .select(F.lit("bronze.customers_raw").alias("dataset"), "batch_id", F.lit("DQ-failed").alias("tag"),
             "checked_at")
     .write.mode("append").parquet(store.root + "/catalog_tags"))
    passed = status.where(F.col("status") == "passed").select("batch_id")
    lines = t["feed_rows"].join(t["landed_files"].select("file_id", "batch_id"), "file_id")
    store.append(lines.join(passed, "batch_id", "left_semi"), "customer_batches_published", "1")
    return status.drop("checked_at")


DQ_GATE_SQL = """
WITH r AS (SELECT f.*, l.batch_id FROM landed_files l LEFT JOIN feed_rows f ON f.file_id = l.file_id),
s AS (SELECT batch_id, count(row_id) AS row_count,
             CAST(count(row_id) FILTER (WHERE name IS NULL) AS DOUBLE) / nullif(count(row_id), 0) AS name_null_rate,
             CAST(count(row_id) FILTER (WHERE email IS NULL) AS DOUBLE) / nullif(count(row_id), 0) AS email_null_rate,
             count(email) - count(DISTINCT email) AS surplus_emails,
             CAST(count(*) FILTER (WHERE name IS NOT NULL AND email IS NOT NULL) AS DOUBLE) / nullif(count(row_id), 0) AS pass_rate
      FROM r GROUP BY batch_id)
SELECT *, CASE WHEN name_null_rate <= 0.05 AND email_null_rate <= 0.05 AND pass_rate >= 0.995
               THEN 'passed' ELSE 'failed' END AS status FROM s
"""


def run_catalog_governance_gaps(spark, folder: str) -> DataFrame:
    """Catalog datasets missing an owner, steward, retention or (for personal data) a lawful basis."""
    return catalog_gaps(_tables(spark, folder, ["catalog_entries"])["catalog_entries"])


CATALOG_GOVERNANCE_GAPS_SQL = r"""
WITH c AS (SELECT dataset, layer, critical, list_filter([
    CASE WHEN owner IS NULL OR regexp_full_match(owner, '\s*') THEN 'no_owner' END,
    CASE WHEN steward IS NULL OR regexp_full_match(steward, '\s*') THEN 'no_steward' END,
    CASE WHEN retention_days IS NULL THEN 'no_retention' END,
    CASE WHEN classification = 'pii' AND lawful_basis IS NULL THEN 'no_lawful_basis' END], lambda x: x IS NOT NULL) AS issues
  FROM catalog_entries)
SELECT * FROM c WHERE len(issues) > 0
"""


def run_column_profile_approx(spark, folder: str) -> DataFrame:
    """Profile the raw tables and store the profile beside each dataset's catalog record."""
    from terrace.session import run_folder
    t = _tables(spark, folder)
    profile = column_profile(t)
    # Raw tables and the catalog datasets they feed.
    datasets = spark.createDataFrame(
        [("landed_files", "bronze.customers_raw"), ("feed_rows", "bronze.customers_raw"),
         ("purchases", "bronze.purchases_raw"), ("audit_log", "bronze.audit_log_raw"),
         ("access_grants", "silver.access_grants"), ("gov_cases", None), ("catalog_entries", None)],
        "table_name string, dataset string")
    out = run_folder(spark, "column_profile_approx")
    profile.write.mode("errorifexists").parquet(out + "/profile")
    stored = spark.read.parquet(out + "/profile")
    (stored.join(F.broadcast(datasets), "table_name", "left")
     .join(t["catalog_entries"].select("dataset", "dataset_id"), "dataset", "left")
     .write.mode("errorifexists").parquet(out + "/catalog_profile"))
    return stored
