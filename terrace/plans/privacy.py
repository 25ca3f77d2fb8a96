"""Privacy: keyed pseudonyms, data-subject requests (locate, export, erase), retention.

Subjects are matched on a normalised e-mail: trimmed of leading and trailing spaces
and tabs, then lower-cased. Tables holding customer e-mails are listed in
``SUBJECT_TABLES`` with the column that carries the address.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.emails import find_addresses, normalize_email
from terrace.functions.hashing import ROW_JSON_OPTIONS, keyed_token
from terrace.operators.dedup import one_per_key
from terrace.session import ensure_checkpoint_dir, run_folder
from terrace.store import TableStore

# Tables that hold customer e-mails, and the column carrying the address.
SUBJECT_TABLES = {"feed_rows": "email", "purchases": "customer_email"}
# Tables whose repeated deliveries are copies of one record, and their key.
COPY_KEYS = {"purchases": ["purchase_id"]}

ACCESS_LOG_RETENTION_DAYS = 365
PART_SUFFIX = "-[0-9a-f]{8}$"  # what a stored part's folder adds to its name


def pseudonymize(df: DataFrame, column: str, secret: str, key_col: str, out: str) -> DataFrame:
    """Replace an e-mail column by a keyed token of its normalised value."""
    spark = df.sparkSession
    return df.select(key_col, keyed_token(normalize_email(column), secret, spark).alias(out))


def subject_requests(cases: DataFrame, request_type: str | None = None) -> DataFrame:
    """Data-subject requests with their subject key (NULL e-mail matches nothing)."""
    dsar = cases.where(F.col("kind") == "dsar")
    if request_type:
        dsar = dsar.where(F.col("request_type") == request_type)
    return dsar.select("case_id", normalize_email("subject_email").alias("subject_key"))


def _tables_of(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    names = F.array(*[F.lit(n) for n in tables])
    return requests.select("*", F.explode(names).alias("table_name"))


def dsar_locate(cases: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Records per request and table, zero counts included.

    Each table is first reduced to a count per normalised address that some request
    asks about, so a table is scanned once however many requests there are.
    """
    requests = subject_requests(cases)
    keys = requests.select("subject_key").where(F.col("subject_key").isNotNull()).distinct()
    counts = None
    for name, df in tables.items():
        col = SUBJECT_TABLES[name]
        per_key = (df.select(normalize_email(col).alias("subject_key"))
                   .join(keys, "subject_key", "left_semi")
                   .groupBy("subject_key").agg(F.count(F.lit(1)).alias("records"))
                   .withColumn("table_name", F.lit(name)))
        counts = per_key if counts is None else counts.unionByName(per_key)
    return (_tables_of(requests, tables).join(counts, ["table_name", "subject_key"], "left")
            .select("case_id", "subject_key", "table_name",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def dsar_export(cases: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each export request's records as JSON objects, one per source row."""
    requests = subject_requests(cases, "export").where(F.col("subject_key").isNotNull())
    parts = []
    for name, df in tables.items():
        col = SUBJECT_TABLES[name]
        # Other people's rows go first: few are left to tell apart and to write as JSON.
        asked = requests.select(F.col("subject_key").alias("__asked"))
        df = df.join(asked, normalize_email(col) == F.col("__asked"), "left_semi")
        if name in COPY_KEYS:
            df = one_per_key(df, COPY_KEYS[name])
        record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), ROW_JSON_OPTIONS)
        rows = df.select(normalize_email(col).alias("subject_key"), record.alias("record"))
        parts.append(rows.join(requests, "subject_key").select("case_id", F.lit(name).alias("table_name"),
                                                                "record"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_exports(spark: SparkSession, exports: DataFrame, folder: str) -> DataFrame:
    """One export folder per case (``case_id=<id>``), JSON lines of table and record."""
    # Ranges of (case, record): a case has few files, and a busy address is written by several tasks.
    exports.repartitionByRange("case_id", "record").write.mode("errorifexists").partitionBy("case_id").json(folder)
    return spark.read.schema("table_name string, record string, case_id bigint").json(folder).select(
        "case_id", "table_name", "record")


def erase_subjects(df: DataFrame, column: str, subjects: DataFrame) -> DataFrame:
    """Rows of ``df`` whose normalised address is not an erased subject's key."""
    keyed = df.select("*", normalize_email(column).alias("__k"))
    kept = keyed.join(subjects.select(F.col("subject_key").alias("__k")), "__k", "left_anti")
    return kept.select(*df.columns)


def erased_tokens(subjects: DataFrame, secret: str) -> DataFrame:
    """Keyed tokens of erased subjects, kept so later loads can exclude them."""
    return subjects.select(keyed_token("subject_key", secret, subjects.sparkSession).alias("token")).distinct()


def exclude_erased(df: DataFrame, column: str, tokens: DataFrame, secret: str, run_ts=None) -> DataFrame:
    """Drop rows of a later load that belong to an erased subject.

    Where ``tokens`` say when each subject was erased (``erased_at``), loads that ran before
    (``run_ts``, a column of ``df`` or one time) keep the subject's rows.
    """
    keyed = df.select("*", keyed_token(normalize_email(column), secret).alias("__t"))
    same = keyed["__t"] == tokens["token"]
    if "erased_at" in tokens.columns:
        same = same & (tokens["erased_at"] <= run_ts)
    return keyed.join(tokens, same, "left_anti").select(*df.columns)


def erased_since(cases: DataFrame, secret: str) -> DataFrame:
    """Token of each subject whose erasure request is closed, and when it first was."""
    done = cases.where((F.col("kind") == "dsar") & (F.col("request_type") == "erase")
                       & F.col("closed_at").isNotNull() & F.col("subject_email").isNotNull())
    return (done.select(keyed_token(normalize_email("subject_email"), secret, cases.sparkSession).alias("token"),
                        "closed_at")
            .groupBy("token").agg(F.min("closed_at").alias("erased_at")))


def erasure_followup(feed_rows: DataFrame, landed_files: DataFrame, tokens: DataFrame, secret: str) -> DataFrame:
    """Per batch, the feed rows that its load drops as their subject was erased before it ran."""
    from terrace.plans.customers import batch_summary, landed_lines
    # One row per batch and address: a busy address is counted before it meets the list.
    lines = (landed_lines(feed_rows.where(F.col("email").isNotNull()), landed_files)
             .groupBy("batch_id", "batch_ts", normalize_email("email").alias("address"))
             .agg(F.count(F.lit(1)).alias("n")))
    keyed = lines.select("batch_id", "batch_ts", "n", keyed_token("address", secret, feed_rows.sparkSession).alias("token"))
    dropped = (keyed.join(tokens, "token").where(F.col("erased_at") <= F.col("batch_ts"))
               .groupBy("batch_id").agg(F.sum("n").alias("rows_dropped"), F.count(F.lit(1)).alias("subjects")))
    zero = F.lit(0).cast("bigint")
    return (batch_summary(feed_rows, landed_files).join(dropped, "batch_id", "left")
            .select("batch_id", F.col("batch_ts").alias("run_ts"), "rows_read",
                    F.coalesce("rows_dropped", zero).alias("rows_dropped"),
                    F.coalesce("subjects", zero).alias("subjects")))


def personal_data_scan(tables: Mapping[str, DataFrame]) -> DataFrame:
    """E-mail addresses in every text column: rows, rows with an address, distinct addresses.

    Only the addresses found leave the scan, one row for each and one for each value
    without any, and they are counted per address before they are counted per column.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, f.name) for t, df in tables.items() for f in df.schema.fields if f.dataType.typeName() == "string"]
    cells = None
    for name, df in tables.items():
        found = [F.struct(F.lit(c).alias("column_name"), find_addresses(F.col(f"`{c}`")).alias("found"))
                 for t, c in columns if t == name]
        if not found:
            continue
        part = (df.select(F.explode(F.array(*found)).alias("cell"))
                .select(F.lit(name).alias("table_name"), "cell.column_name", F.posexplode_outer("cell.found"))
                .groupBy("table_name", "column_name", F.col("col").alias("address"))
                .agg(F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("row_count"),
                     F.count_if(F.col("pos") == 0).alias("with_address")))
        cells = part if cells is None else cells.unionByName(part)
    counts = cells.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("with_address").alias("rows_with_address"),
        F.count("address").alias("addresses"))
    listed = spark.createDataFrame(columns, "table_name string, column_name string")
    return (listed.join(counts, ["table_name", "column_name"], "left")
            .fillna(0, ["row_count", "rows_with_address", "addresses"]))


def retention_split(df: DataFrame, ts: str, days: int | None, as_of) -> DataFrame:
    """Adds ``expired`` = ts < as_of - days (never when days is NULL)."""
    if days is None:
        return df.withColumn("expired", F.lit(False))
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_interval(days=F.lit(int(days)))
    return df.withColumn("expired", F.col(ts) < cutoff)


def retention_by_day(df: DataFrame, ts: str, days: int | None, as_of) -> DataFrame:
    split = retention_split(df, ts, days, as_of)
    return (split.groupBy(F.to_date(ts).alias("event_date"))
            .agg(F.count_if(~F.col("expired")).alias("kept_rows"), F.count_if("expired").alias("expired_rows")))


def retention_by_month(df: DataFrame, ts: str, days: int | None, as_of) -> DataFrame:
    split = retention_split(df, ts, days, as_of)
    return (split.groupBy(F.trunc(ts, "month").alias("purchase_month"))
            .agg(F.count_if(~F.col("expired")).alias("kept_rows"), F.count_if("expired").alias("expired_rows")))


def catalog_retention(catalog: DataFrame, dataset: str) -> int | None:
    """Retention days the catalog sets for one dataset (None when unset)."""
    row = catalog.where(F.col("dataset") == dataset).select("retention_days").first()
    return None if row is None or row[0] is None else int(row[0])


# ------------------------------------------------------------------------ jobs
DEMO_SECRET = "demo-secret"
AUDIT_RETENTION_DATE = "2027-03-01 00:00:00"
PURCHASE_RETENTION_DATE = "2027-04-01 00:00:00"


def _read(spark, folder, name):
    from terrace.sources.tables import read_table
    return read_table(spark, folder, name)


def _subject_tables(spark, folder):
    return {name: _read(spark, folder, name) for name in SUBJECT_TABLES}


def run_pseudonymize_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed tokens in place of feed e-mails (normalised first); NULL stays NULL."""
    return pseudonymize(_read(spark, folder, "feed_rows"), "email", DEMO_SECRET, "row_id", "email_token")


PSEUDONYMIZE_EMAILS_SQL = """
SELECT row_id, CASE WHEN email IS NOT NULL
                    THEN sha256(sha256('demo-secret') || lower(trim(email, ' ' || chr(9)))) END AS email_token
FROM feed_rows
"""


# Other tables with text in which addresses may stand.
TEXT_TABLES = ("documents", "conversations", "pages")


def run_personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where e-mail addresses stand, in every text column of every table."""
    from terrace.sources.tables import RAW_TABLES
    return personal_data_scan({name: _read(spark, folder, name) for name in (*RAW_TABLES, *TEXT_TABLES)})


_RUNS = ("list_distinct(list_filter(list_transform(regexp_extract_all({c}, '[A-Za-z0-9._%+@-]+'), "
         "lambda x: lower(trim(x, '.'))), lambda x: regexp_full_match(x, '[^@]+@[^@]+[.][^@]+')))")


def personal_data_scan_sql(columns: list[tuple[str, str]]) -> str:
    """The scan of the given (table, column) pairs as plain SQL."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE len(f) > 0) AS rows_with_address, "
        f"len(list_distinct(coalesce(flatten(list(f) FILTER (WHERE len(f) > 0)), []))) AS addresses "
        f"FROM (SELECT {_RUNS.format(c=c)} AS f FROM {t})" for t, c in columns)


def run_customer_erasure_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Load every batch without the subjects erased before it ran, and count what was left out.

    The list of erased subjects is stored as keyed tokens; the loader reads it from there.
    """
    from terrace.plans.customers import CustomerLoader
    feed, files = _read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files")
    store = TableStore(spark, run_folder(spark, "customer_erasure_followup"))
    store.append(erased_since(_read(spark, folder, "gov_cases"), DEMO_SECRET), CustomerLoader.ERASED, "1")
    CustomerLoader(spark, store, feed, files, DEMO_SECRET).run()
    return erasure_followup(feed, files, store.read(CustomerLoader.ERASED), DEMO_SECRET)


CUSTOMER_ERASURE_FOLLOWUP_SQL = """
WITH e AS (SELECT lower(trim(subject_email, ' ' || chr(9))) AS k, min(closed_at) AS since FROM gov_cases
           WHERE kind = 'dsar' AND request_type = 'erase' AND closed_at IS NOT NULL GROUP BY 1),
b AS (SELECT batch_id, max(landed_at) AS run_ts FROM landed_files GROUP BY 1),
r AS (SELECT l.batch_id, lower(trim(f.email, ' ' || chr(9))) AS k
      FROM feed_rows f JOIN landed_files l ON f.file_id = l.file_id)
SELECT b.batch_id, b.run_ts, count(r.batch_id) AS rows_read, count(e.k) AS rows_dropped, count(DISTINCT e.k) AS subjects
FROM b LEFT JOIN r ON r.batch_id = b.batch_id LEFT JOIN e ON e.k = r.k AND e.since <= b.run_ts GROUP BY 1, 2
"""


def run_dsar_locate(spark: SparkSession, folder: str) -> DataFrame:
    """Records per subject request in every table holding customer e-mails, zero counts included."""
    return dsar_locate(_read(spark, folder, "gov_cases"), _subject_tables(spark, folder))


DSAR_LOCATE_SQL = """
WITH r AS (SELECT case_id, lower(trim(subject_email, ' ' || chr(9))) AS subject_key FROM gov_cases WHERE kind = 'dsar'),
f AS (SELECT lower(trim(email, ' ' || chr(9))) AS k, count(*) AS n FROM feed_rows GROUP BY 1),
p AS (SELECT lower(trim(customer_email, ' ' || chr(9))) AS k, count(*) AS n FROM purchases GROUP BY 1)
SELECT case_id, subject_key, 'feed_rows' AS table_name, coalesce(f.n, 0) AS records
FROM r LEFT JOIN f ON f.k = r.subject_key
UNION ALL
SELECT case_id, subject_key, 'purchases', coalesce(p.n, 0) FROM r LEFT JOIN p ON p.k = r.subject_key
"""


def run_dsar_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each export request's records, one folder per case."""
    found = dsar_export(_read(spark, folder, "gov_cases"), _subject_tables(spark, folder))
    return write_exports(spark, found, run_folder(spark, "dsar_export"))


def erase_by_part(store: TableStore, table: str, subjects: DataFrame) -> DataFrame:
    """Erase subjects from a stored table by rewriting only the parts that hold their records.

    Returns table_name, part, rows_before, rows_erased and rewritten for every part. The
    parts concerned are found by the file each record stands in; the files of all others stay
    as they are, and those of rewritten parts are deleted once readers see the new ones.
    Subjects without an address match nothing.
    """
    ensure_checkpoint_dir(store.spark)
    column = SUBJECT_TABLES[table]
    keys = subjects.where(F.col("subject_key").isNotNull()).select("subject_key").distinct()
    folder = F.regexp_extract("_metadata.file_path", "/part=([^/]+)/", 1)
    held = (store.read(table).select(normalize_email(column).alias("subject_key"), folder.alias("folder"))
            .groupBy("folder", "subject_key").agg(F.count(F.lit(1)).alias("n"))
            .join(keys.withColumn("asked", F.lit(True)), "subject_key", "left"))
    report = (held.groupBy("folder").agg(F.sum("n").alias("rows_before"), F.sum(F.when(F.col("asked"), F.col("n")).otherwise(0)).alias("rows_erased"))
              .checkpoint())  # the files it was counted from will go
    names = {folder: name for name, folder in store.parts(table).items()}
    concerned = [names[r.folder] for r in report.where("rows_erased > 0").select("folder").collect()]
    if concerned:
        rows = store.read_parts(table, concerned).withColumn("part", F.regexp_replace(folder, PART_SUFFIX, ""))
        kept = erase_subjects(rows, column, subjects)
        store.write_parts(kept, table, F.col("part"), column, concerned)
        store.delete_retired_parts(table)
    return report.select(F.lit(table).alias("table_name"), F.regexp_replace("folder", PART_SUFFIX, "").alias("part"),
                         "rows_before", "rows_erased", (F.col("rows_erased") > 0).alias("rewritten"))


def run_subject_erasure_by_part(spark: SparkSession, folder: str) -> DataFrame:
    """Erase requested subjects from the feed, stored by file, and from purchases, stored by day."""
    store = TableStore(spark, run_folder(spark, "subject_erasure_by_part"))
    subjects = subject_requests(_read(spark, folder, "gov_cases"), "erase")
    parts = {"feed_rows": (F.col("file_id"), "row_id"), "purchases": (F.to_date("purchased_at"), "purchase_id")}
    reports = []
    for name, (part, order) in parts.items():
        store.write_parts(_read(spark, folder, name), name, part, order)
        reports.append(erase_by_part(store, name, subjects))
    return reports[0].unionByName(reports[1])


SUBJECT_ERASURE_BY_PART_SQL = """
WITH s AS (SELECT DISTINCT lower(trim(subject_email, ' ' || chr(9))) AS k FROM gov_cases
           WHERE kind = 'dsar' AND request_type = 'erase' AND subject_email IS NOT NULL),
r AS (SELECT 'feed_rows' AS table_name, CAST(file_id AS VARCHAR) AS part, email AS e FROM feed_rows
      UNION ALL SELECT 'purchases', CAST(CAST(purchased_at AS DATE) AS VARCHAR), customer_email FROM purchases)
SELECT table_name, part, count(*) AS rows_before, count(s.k) AS rows_erased, count(s.k) > 0 AS rewritten
FROM r LEFT JOIN s ON s.k = lower(trim(r.e, ' ' || chr(9))) GROUP BY 1, 2
"""


def run_dsar_erase(spark: SparkSession, folder: str) -> DataFrame:
    """Erase requested subjects from every customer table and layer.

    The platform state is built first: the feed and purchase tables as store
    versions, and the raw snapshot and customer dimension by the batch loader. Each
    is then rewritten without the subjects' rows and every other folder that held them
    is emptied; the subjects' keyed tokens are kept, so loaders leave their lines out of
    later loads; one log row per case records the erasure. Returns per source table the
    rows before, erased and after, counted in the written tables.
    """
    from terrace.plans.customers import CustomerLoader
    store = TableStore(spark, run_folder(spark, "dsar_erase"))
    cases = _read(spark, folder, "gov_cases")
    ensure_checkpoint_dir(spark)
    # The subject list is small and read several times: cut its lineage once.
    subjects = subject_requests(cases, "erase").where(F.col("subject_key").isNotNull()).checkpoint()
    raw = _subject_tables(spark, folder)
    counts = []
    for name, df in raw.items():
        before = store.publish(df, name, "0").rows
        after = store.publish(erase_subjects(store.read(name), SUBJECT_TABLES[name], subjects), name, "1").rows
        store.erase_old(name)
        counts.append((name, before, before - after, after))
    loader = CustomerLoader(spark, store, raw["feed_rows"], _read(spark, folder, "landed_files"))
    loader.run()
    store.publish(erase_subjects(loader.raw(), "email", subjects), loader.RAW, "erased")
    store.erase_old(loader.RAW)
    store.replace_parts(erase_subjects(loader.dimension(), "customer_email", subjects), loader.DIMENSION,
                        "erased", {"max_key": loader.max_key()})
    store.erase_old(loader.DIMENSION)
    store.append(erased_tokens(subjects, DEMO_SECRET), loader.ERASED, "1")
    erased_at = F.lit(F.current_timestamp()).cast("timestamp_ntz")
    store.append(subjects.select("case_id", keyed_token("subject_key", DEMO_SECRET, spark).alias("token"),
                                 erased_at.alias("erased_at")), "erasure_log", "1")
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long, rows_after long")


DSAR_ERASE_SQL = """
WITH s AS (SELECT DISTINCT lower(trim(subject_email, ' ' || chr(9))) AS k FROM gov_cases
           WHERE kind = 'dsar' AND request_type = 'erase' AND subject_email IS NOT NULL)
SELECT 'feed_rows' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE lower(trim(email, ' ' || chr(9))) IN (SELECT k FROM s)) AS rows_erased,
       count(*) - count(*) FILTER (WHERE lower(trim(email, ' ' || chr(9))) IN (SELECT k FROM s)) AS rows_after
FROM feed_rows
UNION ALL
SELECT 'purchases', count(*),
       count(*) FILTER (WHERE lower(trim(customer_email, ' ' || chr(9))) IN (SELECT k FROM s)),
       count(*) - count(*) FILTER (WHERE lower(trim(customer_email, ' ' || chr(9))) IN (SELECT k FROM s))
FROM purchases
"""


def run_retention_apply_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Split the audit record at the one-year cutoff; publish kept days as a new version."""
    from terrace.plans.audit import events
    audit = events(_read(spark, folder, "audit_log"))
    split = retention_split(audit, "event_ts", ACCESS_LOG_RETENTION_DAYS, AUDIT_RETENTION_DATE)
    store = TableStore(spark, run_folder(spark, "retention_apply_audit"))
    # Kept rows are written day-partitioned; expired days are simply absent from it.
    # Range partitioning on (day, event id) gives each task a contiguous span of days,
    # so the files per day stay few, while a large day is still split across tasks.
    kept = split.where(~F.col("expired")).drop("expired").withColumn("event_date", F.to_date("event_ts"))
    store.publish(kept.repartitionByRange("event_date", "event_id"), "audit_log", "1", folders_by=["event_date"])
    return retention_by_day(audit, "event_ts", ACCESS_LOG_RETENTION_DAYS, AUDIT_RETENTION_DATE)


RETENTION_APPLY_AUDIT_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date,
       count(*) FILTER (WHERE event_ts >= TIMESTAMP '2027-03-01 00:00:00' - INTERVAL 365 DAY) AS kept_rows,
       count(*) FILTER (WHERE event_ts < TIMESTAMP '2027-03-01 00:00:00' - INTERVAL 365 DAY) AS expired_rows
FROM (SELECT DISTINCT * FROM audit_log) GROUP BY 1
"""


def run_retention_apply_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw purchases past the catalog's retention; publish the rest as a version."""
    days = catalog_retention(_read(spark, folder, "catalog_entries"), "bronze.purchases_raw")
    purchases = _read(spark, folder, "purchases")
    split = retention_split(purchases, "purchased_at", days, PURCHASE_RETENTION_DATE)
    store = TableStore(spark, run_folder(spark, "retention_apply_purchases"))
    store.publish(split.where(~F.col("expired")).drop("expired"), "bronze_purchases_raw", "1")
    return retention_by_month(purchases, "purchased_at", days, PURCHASE_RETENTION_DATE)


RETENTION_APPLY_PURCHASES_SQL = """
WITH r AS (SELECT retention_days AS d FROM catalog_entries WHERE dataset = 'bronze.purchases_raw'),
p AS (SELECT purchased_at, CASE WHEN (SELECT d FROM r) IS NULL THEN false
             ELSE purchased_at < TIMESTAMP '2027-04-01 00:00:00' - to_days(CAST((SELECT d FROM r) AS INTEGER)) END AS expired
      FROM purchases)
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS purchase_month,
       count(*) FILTER (WHERE NOT expired) AS kept_rows, count(*) FILTER (WHERE expired) AS expired_rows
FROM p GROUP BY 1
"""
