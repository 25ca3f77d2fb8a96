"""Customer loads: landed feed lines to the raw snapshot and the insert-only dimension.

Rules (one batch at a time, batches in arrival order):

* Raw load. The batch's lines are ordered by file arrival, file id and line number;
  line p gets id = H + p, where H is the high-water mark (all lines of earlier
  batches), so skipped lines still use up ids. The first line per exact e-mail is
  kept; NULL e-mails never conflict. Every kept row is stamped with the run time T,
  the latest arrival among the batch's files.
* Dimension load. Per raw e-mail (NULL e-mails form one group) the lowest id is
  selected. A selected row with a NULL name or e-mail fails the run, which then adds
  nothing. Otherwise names and e-mails are lower-cased (no trimming), the lowest id
  per lower-cased e-mail wins, e-mails already in the dimension are skipped, and new
  rows get keys after the dimension's largest key in id order, stamped with T.

``CustomerLoader`` runs these loads batch by batch against a ``TableStore`` (one raw
publish, one dimension append and one load-log row per batch, resumable).

``derive_dimension`` computes the same final dimension in one plan. Because ids rise
with batch order, the dimension row of a lower-cased e-mail is the lowest-id raw row
carrying it among batches that pass, and keys follow id order; downstream reports
use this form so they need no sequential replay.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.functions.emails import is_valid_email
from terrace.operators.constraints import ConstraintViolation, check_table, conform_columns
from terrace.operators.dedup import first_per_key
from terrace.operators.keys import gapless_keys
from terrace.operators.tables import insert_if_absent, project_rename, stamp_load_time
from terrace.store import TableStore

LOG = logging.getLogger(__name__)

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
])

DIMENSION_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("high_water", T.LongType()),
    T.StructField("dimension_status", T.StringType()),
    T.StructField("dimension_rows", T.LongType()),
])

# Order of lines within a batch, and of batches in the replay.
LINE_ORDER = ["landed_at", "file_id", "line_no", "row_id"]
BATCH_ORDER = ["batch_ts", "batch_id"]
LINE_BUCKET_WIDTH = 1 << 16
# A batch with more lines is loaded by several tasks.
TASK_LINES = 1 << 20
# Batches are loaded together up to this many lines at first, and then up to GROUP_GROWTH times more each time.
FIRST_GROUP_LINES = 1 << 20
GROUP_GROWTH = 4


def landed_lines(feed_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Feed lines with their file's arrival, batch and batch run time.

    ``batch_ts`` is the latest arrival among the batch's files. The file table is
    small, so adaptive execution broadcasts it to the feed scan.
    """
    files = landed_files.select("file_id", "batch_id", "landed_at")
    batch_ts = files.groupBy("batch_id").agg(F.max("landed_at").alias("batch_ts"))
    files = files.join(batch_ts, "batch_id")
    return feed_rows.join(files, "file_id")


def batch_summary(feed_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One row per batch: batch_id, batch_ts, rows_read, and high_water_before (H)."""
    files = landed_files.select("file_id", "batch_id", "landed_at")
    per_file = feed_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    per_batch = (files.join(per_file, "file_id", "left")
                 .groupBy("batch_id")
                 .agg(F.max("landed_at").alias("batch_ts"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read")))
    # One row per batch: a handful per day of loads, so an unpartitioned window is fine.
    before = F.sum("rows_read").over(
        Window.orderBy("batch_ts", "batch_id").rowsBetween(Window.unboundedPreceding, -1))
    return per_batch.select("batch_id", "batch_ts", "rows_read",
                            F.coalesce(before, F.lit(0)).cast("bigint").alias("high_water_before"))


def _line_buckets():
    return [F.col("landed_at"), F.col("file_id"), F.floor(F.col("line_no") / LINE_BUCKET_WIDTH)]


def number_lines(lines: DataFrame, high_water: int = 0) -> DataFrame:
    """Give a batch's lines id = H + position in landed order, without gaps."""
    return gapless_keys(lines, LINE_ORDER, "id", start=high_water, buckets=_line_buckets())


def raw_snapshot(numbered: DataFrame, run_ts) -> DataFrame:
    """First line per exact e-mail (NULL e-mails all kept), stamped with the run time."""
    kept = first_per_key(numbered.select("id", "name", "email"), ["email"], ["id"], keep_null_keys=True)
    return stamp_load_time(kept, "ingestion_timestamp", run_ts)


@dataclass
class DimensionIncrement:
    failed: bool
    rows: DataFrame  # new dimension rows (empty when failed)


def dimension_increment(spark: SparkSession, snapshot: DataFrame, dimension: DataFrame,
                        run_ts, max_key: int) -> DimensionIncrement:
    """New dimension rows from one raw snapshot, or ``failed`` (adds nothing).

    One aggregate decides failure: a NULL-e-mail group exists (its selected row has
    a NULL e-mail), or the selected row of some e-mail has a NULL name.
    """
    selected = first_per_key(snapshot.select("id", "name", "email"), ["email"], ["id"], keep_null_keys=True)
    flags = selected.agg(F.count_if(F.col("email").isNull()).alias("null_emails"),
                         F.count_if(F.col("email").isNotNull() & F.col("name").isNull()).alias("null_names")).first()
    if flags["null_emails"] or flags["null_names"]:
        return DimensionIncrement(True, spark.createDataFrame([], DIMENSION_SCHEMA))
    lowered = project_rename(selected, {"customer_id": "id", "customer_name": F.lower("name"),
                                        "customer_email": F.lower("email")})
    # Lower-casing can make two raw e-mails equal: the lowest id wins, then e-mails
    # the dimension already holds are skipped (insert-only).
    new = insert_if_absent(lowered, dimension, ["customer_email"], ["customer_id"])
    keyed = gapless_keys(new, ["customer_id"], "customer_key", start=max_key,
                         buckets=[F.floor(F.col("customer_id") / LINE_BUCKET_WIDTH)])
    rows = keyed.select("customer_key", "customer_id", "customer_name", "customer_email",
                        F.lit(run_ts).cast("timestamp_ntz").alias("created_at"))
    return DimensionIncrement(False, rows)


# --------------------------------------------------------------------------- one plan
def derive_dimension(feed_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """The final customer dimension of the whole replay, as one distributed plan."""
    lines = landed_lines(feed_rows, landed_files)
    # id = H + position in the batch = position in (batch order, line order).
    numbered = gapless_keys(
        lines, BATCH_ORDER + LINE_ORDER, "id", start=0,
        buckets=[F.col("batch_ts"), F.col("batch_id")] + _line_buckets())
    # A batch fails when it has a NULL-email line, or the first line of some e-mail
    # has a NULL name (that line is the one its raw load keeps).
    firsts = first_per_key(lines.select("batch_id", "email", "name", *LINE_ORDER),
                           ["batch_id", "email"], LINE_ORDER, keep_null_keys=False)
    bad = (firsts.where(F.col("name").isNull()).select("batch_id")
           .unionByName(lines.where(F.col("email").isNull()).select("batch_id")))
    ok = numbered.join(bad, "batch_id", "left_anti").where(F.col("email").isNotNull())
    # The earliest line of a lower-cased e-mail is also the first of its exact e-mail,
    # so it is in its batch's raw snapshot; across passing batches the lowest id wins.
    lowered = ok.select(F.col("id").alias("customer_id"),
                        F.lower("name").alias("customer_name"),
                        F.lower("email").alias("customer_email"),
                        F.col("batch_ts").alias("created_at"))
    winners = first_per_key(lowered, ["customer_email"], ["customer_id"], keep_null_keys=False)
    keyed = gapless_keys(winners, ["customer_id"], "customer_key", start=0,
                         buckets=[F.floor(F.col("customer_id") / LINE_BUCKET_WIDTH)])
    return keyed.select("customer_key", "customer_id", "customer_name", "customer_email",
                        F.col("created_at").cast("timestamp_ntz"))


def _parse_ts(text):
    import datetime as dt
    return dt.datetime.fromisoformat(text)


def load_groups(batches: list[dict]) -> list[list[dict]]:
    """Consecutive batches to load together; the groups grow, so their number hardly does."""
    groups, room, most = [], 0, FIRST_GROUP_LINES
    for batch in batches:
        if not groups or batch["lines"] > room:
            most = most * GROUP_GROWTH if groups else most
            groups.append([])
            room = most
        groups[-1].append(batch)
        room -= batch["lines"]
    return groups


# ------------------------------------------------------------------- batch by batch
class CustomerLoader:
    """Runs the raw and dimension loads per batch against a ``TableStore``.

    Progress is the load log: a batch with a log row is finished and never loaded
    again. ``run`` loads all pending batches in one pass and commits each batch's
    raw publish, dimension append and log row together; the single-batch steps
    (``load_raw``, ``load_dimension``) commit each step on its own. A rerun after a
    stop publishes the snapshot again as a new version, skips a dimension append
    that committed, and writes fresh folders for one that did not.
    """

    RAW = "bronze_customers_raw"
    DIMENSION = "silver_customers_clean"
    LOG = "customer_load_log"
    ERASED = "erased_subject_tokens"

    def __init__(self, spark: SparkSession, store: TableStore, feed_rows: DataFrame,
                 landed_files: DataFrame, secret: str | None = None):
        self.spark = spark
        self.store = store
        self.feed_rows = feed_rows
        self.landed_files = landed_files
        self.secret = secret

    def _drop_erased(self, numbered: DataFrame, run_ts) -> DataFrame:
        """Leave out lines of subjects erased by ``run_ts`` (after numbering, so ids stay the same)."""
        tokens = self.store.read(self.ERASED)
        if tokens is None:
            return numbered
        if self.secret is None:
            raise ValueError("the store lists erased subjects: the load needs the secret of their tokens")
        from terrace.plans.privacy import exclude_erased
        return exclude_erased(numbered, "email", tokens, self.secret, run_ts)

    def plan(self) -> list[dict]:
        """Unfinished batches in load order: feed lines, rows read and high-water mark before.

        Only lines of their files are counted; the load log has the figures of the others.
        ``rows_read`` differs from ``lines`` where fallback rows were loaded for an empty batch.
        """
        logged, done = self._logged(), self.finished()
        feed, files = self.feed_rows, self.landed_files
        if done:
            files = files.join(self.spark.createDataFrame([(b,) for b in done], "batch_id long"), "batch_id", "left_anti")
            first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
            if first is None:
                return []
            feed = feed.where(F.col("file_id").between(first, last)).join(files.select("file_id"), "file_id", "left_semi")
        mark = max((logged[b]["high_water"] for b in done), default=0)
        out = []
        for r in batch_summary(feed, files).orderBy("batch_ts", "batch_id").collect():
            rows = logged.get(int(r["batch_id"]), r)["rows_read"]
            out.append({"batch_id": r["batch_id"], "batch_ts": r["batch_ts"], "lines": r["rows_read"],
                        "rows_read": rows, "high_water_before": mark})
            mark += rows
        return out

    def _lines_of(self, batches: DataFrame) -> DataFrame:
        """Feed lines of batches (batch_id and more columns) with their files' arrival."""
        files = self.landed_files.select("file_id", "batch_id", "landed_at").join(batches, "batch_id")
        # One row per file: sent to the feed, so that the lines needn't move to meet it.
        return self.feed_rows.join(F.broadcast(files), "file_id")

    def _logged(self) -> dict[int, dict]:
        """The last load-log entry of each batch."""
        return {int(r["version"]): json.loads(r["info"]) for r in self.store.commits(self.LOG, ["load"])}

    def finished(self) -> set[int]:
        """Batches whose dimension load ran; a raw load alone leaves its batch open."""
        return {b for b, r in self._logged().items() if r["dimension_status"] != "not_run"}

    def dimension(self) -> DataFrame:
        return self.store.read(self.DIMENSION, DIMENSION_SCHEMA)

    def load_log(self) -> DataFrame:
        """One row per loaded batch, read from the store's commit log."""
        rows = [tuple(r[c] for c in LOAD_LOG_SCHEMA.names) for r in self._logged().values()]
        for i, r in enumerate(rows):
            rows[i] = (r[0], _parse_ts(r[1]), *r[2:])
        return self.spark.createDataFrame(rows, LOAD_LOG_SCHEMA)

    @staticmethod
    def _log_row(batch, raw_rows, status, added) -> dict:
        return {"batch_id": int(batch["batch_id"]), "run_ts": batch["batch_ts"].isoformat(),
                "rows_read": int(batch["rows_read"]), "raw_rows": int(raw_rows or 0),
                "high_water": int(batch["high_water_before"]) + int(batch["rows_read"]),
                "dimension_status": status, "dimension_rows": int(added)}

    def _log(self, batch, raw, status, added) -> None:
        """Record the batch's loads in one commit-log entry, after they commit."""
        batch = {**batch, "rows_read": raw.info["rows_read"]}
        self.store.commit(self.LOG, "load", str(batch["batch_id"]), self._log_row(batch, raw.rows, status, added))

    def raw(self) -> DataFrame:
        return self.store.read(self.RAW, RAW_SCHEMA)

    def batch_lines(self, batch) -> DataFrame:
        """The batch's feed lines."""
        return self._lines_of(self.spark.createDataFrame([(int(batch["batch_id"]),)], "batch_id long")).drop("batch_id")

    def load_raw(self, batch, fallback: DataFrame | None = None):
        """Publish the batch's raw snapshot; ``fallback`` rows stand in for a batch without lines."""
        lines, rows_read = self.batch_lines(batch), batch["lines"]
        if not rows_read and fallback is not None:
            lines, rows_read = fallback, fallback.count()
        if not rows_read:
            raise ConstraintViolation(f"batch {batch['batch_id']} has no rows and no fallback")
        numbered = self._drop_erased(number_lines(lines, int(batch["high_water_before"])),
                                     F.lit(batch["batch_ts"]).cast("timestamp_ntz"))
        snapshot = raw_snapshot(numbered, batch["batch_ts"])
        version = f"b{batch['batch_id']}-{uuid.uuid4().hex[:8]}"
        result = self.store.publish(snapshot, self.RAW, version, required=["id"], keys=["id"],
                                    info={"batch_id": batch["batch_id"], "rows_read": rows_read})
        if not result.published:
            raise ConstraintViolation(f"raw snapshot of batch {batch['batch_id']} refused", result.report)
        LOG.info("batch %s: inserted %s row(s) into the raw snapshot", batch["batch_id"], result.rows)
        return result

    def committed_part_rows(self) -> dict[int, int]:
        """Rows of each batch's committed dimension part, by batch id."""
        out = {}
        for r in self.store.commits(self.DIMENSION, ["part"]):
            info = json.loads(r["info"])
            if info.get("batch_id") is not None:
                out[int(info["batch_id"])] = out.get(int(info["batch_id"]), 0) + int(info.get("rows", 0))
        return out

    def max_key(self) -> int:
        """Largest key ever given out: keys keep rising even after rows are erased."""
        return max([int(json.loads(r["info"]).get("max_key") or 0)
                    for r in self.store.commits(self.DIMENSION, ["part"])], default=0)

    def load_dimension(self, batch) -> tuple[str, int]:
        part = str(batch["batch_id"])
        done = self.committed_part_rows()
        if int(batch["batch_id"]) in done:
            return "ok", done[int(batch["batch_id"])]
        snapshot = self.raw()
        dimension = self.dimension()
        max_key = self.max_key()
        inc = dimension_increment(self.spark, snapshot, dimension, batch["batch_ts"], int(max_key))
        if inc.failed:
            return "failed", 0
        # New e-mails are anti-joined against the dimension, and the written part is
        # checked for repeats before it is committed, so e-mails stay unique.
        rows = self.store.append(inc.rows, self.DIMENSION, part, {"batch_id": int(batch["batch_id"])},
                                 required=["customer_key", "customer_id", "customer_name", "customer_email"],
                                 keys=["customer_email"], info_from_written={"max_key": F.max("customer_key")})
        return "ok", rows

    def log_raw_only(self, batch, raw) -> None:
        """Load-log row for a raw load run on its own; the next ``run`` loads the batch in full."""
        self._log(batch, raw, "not_run", 0)

    def run_batch(self, batch, stop_at: str | None = None, fallback: DataFrame | None = None) -> None:
        raw = self.load_raw(batch, fallback)
        if stop_at == "after_raw":
            raise InterruptedError("stopped after raw publish")
        status, added = self.load_dimension(batch)
        if stop_at == "after_dimension":
            raise InterruptedError("stopped after dimension append")
        self._log(batch, raw, status, added)

    def pending(self, batches: set[int] | None = None) -> list:
        """Unfinished batches in load order (stopping at the first one not in ``batches``)."""
        return list(takewhile(lambda b: batches is None or b["batch_id"] in batches, self.plan()))

    def run(self, batches: set[int] | None = None, stop_after: int | None = None,
            stage_only: bool = False, fallback: DataFrame | None = None) -> DataFrame:
        """Load every unfinished batch (or the leading ones in ``batches``); return the dimension.

        Batches with lines are loaded together up to the first without. That one takes the
        ``fallback`` rows, or stops the run after the earlier ones are committed. Many lines are
        loaded in a few groups of growing size, so that a stop costs only the work on one of them.
        """
        while todo := self.pending(batches):
            filled = list(takewhile(lambda b: b["lines"], todo))
            if filled:
                done = 0
                for group in load_groups(filled):
                    self._load_together(group, None if stop_after is None else stop_after - done, stage_only)
                    done += len(group)
            else:
                self.run_batch(todo[0], fallback=fallback)
            if len(filled) == len(todo):
                break
        return self.dimension()

    def _batch_table(self, batches: list[dict], versions: dict[int, str]) -> DataFrame:
        """One row per batch: its run time, version folder, lines and high-water mark before."""
        rows = [{**b, "v": versions[int(b["batch_id"])]} for b in batches]
        kinds = {"batch_id": pa.int64(), "batch_ts": pa.timestamp("us"), "v": pa.string(), "lines": pa.int64(),
                 "high_water_before": pa.int64()}
        return self.spark.createDataFrame(
            pa.table({c: pa.array([r[c] for r in rows], kind) for c, kind in kinds.items()}),
            "batch_id long, batch_ts timestamp_ntz, v string not null, lines long, high_water_before long")

    def _raw_rows(self, batches: DataFrame, large: bool) -> DataFrame:
        """The rows of the batches' raw snapshots, and the version ``v`` that each belongs to.

        A batch is numbered and freed of repeats by one task, so that its lines move once. The lines
        of ``large`` ones are numbered by many tasks, and then move to where equal addresses meet.
        """
        lines, before = self._lines_of(batches), F.col("high_water_before")
        if large:
            numbered = gapless_keys(lines, LINE_ORDER, "id", before, [F.col("v"), *_line_buckets()], within=["v"])
        else:
            numbered = lines.withColumn("id", before + F.row_number().over(Window.partitionBy("v").orderBy(*LINE_ORDER)))
        numbered = self._drop_erased(numbered, F.col("batch_ts"))
        same = ["v", "email"]
        if large:
            share = F.pmod(F.xxhash64("email", F.when(F.col("email").isNull(), F.col("id"))), 1 + F.floor(F.col("lines") / TASK_LINES))
            numbered = numbered.withColumn("share", share).repartition("v", "share")
            same = ["v", "share", "email"]
        nth = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
        return (numbered.withColumn("nth", nth).where((F.col("nth") == 1) | F.col("email").isNull())
                .select("id", "name", "email", F.col("batch_ts").alias("ingestion_timestamp"), "v"))

    def _load_together(self, todo: list[dict], stop_after: int | None, stage_only: bool) -> None:
        """Load consecutive batches that have lines.

        All are computed in one distributed pass: one job writes each
        batch's raw snapshot as its own version folder, one job checks them (and
        finds the batches whose dimension run fails), one job writes each batch's new
        dimension rows as its own part. Then, batch by batch in order, one atomic
        commit publishes the snapshot, appends the part and records the load-log row.
        Because ids rise with batch order, this equals loading the batches one after
        another. A stop before a commit leaves only unlisted folders, which the rerun
        replaces. ``stop_after`` and ``stage_only`` stop a run on purpose (drills).
        """
        run_id = uuid.uuid4().hex[:8]
        versions = {int(b["batch_id"]): f"b{b['batch_id']}-{run_id}" for b in todo}
        meta = self._batch_table(todo, versions)
        raw = [self._raw_rows(meta.where(F.col("lines") > TASK_LINES if large else F.col("lines") <= TASK_LINES), large)
               for large in sorted({b["lines"] > TASK_LINES for b in todo})]
        self.store.stage_partitions(reduce(DataFrame.unionByName, raw), self.RAW, "v", list(versions.values()))
        staged = (self.spark.read.schema(T.StructType([*RAW_SCHEMA, T.StructField("v", T.StringType())]))
                  .parquet(self.store.table_path(self.RAW))
                  .where(F.col("v").isin(*versions.values())))
        # Checks of the written snapshots, and the dimension run's failure rule.
        # Ids lie close together: each group of 64 marks those it has in the bits of one number.
        per_group = staged.groupBy("v", F.shiftright("id", 6).alias("ids")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("null_ids"),
            F.bit_count(F.expr("bit_or(shiftleft(1L, CAST(id & 63 AS INT)))")).alias("distinct_ids"),
            F.count_if(F.col("email").isNull()).alias("null_emails"),
            F.count_if(F.col("email").isNotNull() & F.col("name").isNull()).alias("null_names"))
        raw_stats = {r["v"]: r for r in per_group.groupBy("v").agg(
            F.sum("rows").alias("rows"), F.sum("null_ids").alias("null_ids"),
            (F.sum("rows") - F.sum("distinct_ids")).alias("dup_ids"),
            F.sum("null_emails").alias("null_emails"), F.sum("null_names").alias("null_names")).collect()}
        ok, failed = [], set()
        already = self.committed_part_rows()  # appended before a stop, not yet logged
        for b in todo:
            stats = raw_stats.get(versions[int(b["batch_id"])])
            if stats is None:  # all its lines are erased subjects': an empty snapshot
                self.spark.createDataFrame([], RAW_SCHEMA).write.parquet(
                    self.store.version_path(self.RAW, versions[int(b["batch_id"])]))
                continue
            if stats["null_ids"] or stats["dup_ids"]:
                raise ConstraintViolation(f"raw snapshot of batch {b['batch_id']} breaks its key")
            if stats["null_emails"] or stats["null_names"]:
                failed.add(int(b["batch_id"]))
            elif int(b["batch_id"]) not in already:
                ok.append(versions[int(b["batch_id"])])
        max_key = self.max_key()
        added, top = {}, {}
        if ok:
            candidates = staged.where(F.col("v").isin(*ok)).join(F.broadcast(meta), "v")
            # Part folders are named per run, so folders left by a stopped run are
            # never mistaken for this run's output.
            lowered = project_rename(candidates, {
                "customer_id": "id", "customer_name": F.lower("name"), "customer_email": F.lower("email"),
                "created_at": "batch_ts", "part": F.concat(F.lit("b"), F.col("batch_id").cast("string"),
                                                            F.lit(f"-{run_id}"))})
            # No address is frequent any more, so rows move before they are compared, not after.
            new = insert_if_absent(lowered.repartition("customer_email"), self.dimension(), ["customer_email"], ["customer_id"])
            keyed = gapless_keys(new, ["customer_id"], "customer_key", start=int(max_key),
                                 buckets=[F.floor(F.col("customer_id") / LINE_BUCKET_WIDTH)])
            parts = [f"b{v.split('-')[0][1:]}-{run_id}" for v in ok]
            # Keys were given by ranges of ids, which follow the batches: each range has few parts.
            self.store.stage_partitions(keyed.select(*DIMENSION_SCHEMA.names, "part"), self.DIMENSION, "part", parts)
            written = (self.spark.read.schema(T.StructType([*DIMENSION_SCHEMA, T.StructField("part", T.StringType())]))
                       .parquet(self.store.table_path(self.DIMENSION))
                       .where(F.col("part").isin(*parts)))
            _, report = check_table(written, ["customer_key", "customer_id", "customer_name", "customer_email"],
                                    ["customer_email"])
            if report:
                raise ConstraintViolation("new dimension rows break the dimension's rules", report)
            for r in written.groupBy("part").agg(F.count(F.lit(1)).alias("n"),
                                                 F.max("customer_key").alias("top")).collect():
                added[r["part"]], top[r["part"]] = r["n"], r["top"]
        if stage_only:
            raise InterruptedError("stopped after staging, before any commit")
        commits = []
        for b in todo[:stop_after]:
            version = versions[int(b["batch_id"])]
            n_raw = int(raw_stats[version]["rows"]) if version in raw_stats else 0
            status = "failed" if int(b["batch_id"]) in failed else "ok"
            part = f"b{b['batch_id']}-{run_id}"
            entries = [(self.RAW, "version", version, {"rows": n_raw, "batch_id": int(b["batch_id"])})]
            if status == "ok" and int(b["batch_id"]) in already:
                n_dim = already[int(b["batch_id"])]
            elif status == "ok":
                n_dim = int(added.get(part, 0))
                if n_dim:
                    entries.append((self.DIMENSION, "part", part, {"rows": n_dim, "batch_id": int(b["batch_id"]),
                                                                   "max_key": int(top[part])}))
            else:
                n_dim = 0
            entries.append((self.LOG, "load", str(b["batch_id"]), self._log_row(b, n_raw, status, n_dim)))
            commits.append(entries)
            LOG.info("batch %s: raw snapshot %s row(s), dimension %s, %s row(s) added", b["batch_id"], n_raw,
                     status, n_dim)
        self.store.commit_in_turn(commits)
        if len(commits) < len(todo):
            raise InterruptedError(f"stopped after {len(commits)} batch commits")


FEED_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])


def load_customer_files(spark: SparkSession, store: TableStore, lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Load scanned customer files (``file_id``, ``line_no`` and their own columns) into the dimension.

    Tables that the platform lacks are created first. Columns are bound by exact name: a missing
    one is NULL, others are dropped. Batches whose files hold no lines are left out. A second
    run over the same files finds every batch loaded and changes nothing.
    """
    store.ensure(CustomerLoader.RAW, RAW_SCHEMA)
    store.ensure(CustomerLoader.DIMENSION, DIMENSION_SCHEMA, appended=True)
    # The loads read the lines several times: scan and number the files once.
    feed = f"{store.root}/landed_lines/{uuid.uuid4().hex}"
    conform_columns(lines, FEED_SCHEMA).write.mode("errorifexists").parquet(feed)
    feed_rows = spark.read.parquet(feed)
    return CustomerLoader(spark, store, feed_rows, with_lines(landed_files, feed_rows)).run()


def with_lines(landed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """The files of batches that have at least one line."""
    filled = landed_files.join(feed_rows.select("file_id").distinct(), "file_id", "left_semi").select("batch_id")
    return landed_files.join(filled.distinct(), "batch_id", "left_semi")


# ------------------------------------------------------------------------ reports
def email_validity(feed_rows: DataFrame) -> DataFrame:
    """Every feed row with its e-mail and whether it has the loose address shape."""
    return feed_rows.select("row_id", "email", is_valid_email("email").alias("is_valid"))


def email_case_collisions(feed_rows: DataFrame) -> DataFrame:
    """Lower-cased e-mails carried in more than one raw spelling."""
    return (feed_rows.where(F.col("email").isNotNull())
            .groupBy(F.lower("email").alias("email_lower"))
            .agg(F.count_distinct("email").alias("spellings"), F.count(F.lit(1)).alias("row_count"))
            .where(F.col("spellings") >= 2))


def first_seen_per_email(feed_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """The earliest landed line per exact e-mail, plus every NULL-e-mail line."""
    lines = feed_rows.join(landed_files.select("file_id", "landed_at"), "file_id")
    cols = ["row_id", "file_id", "line_no", "name", "email"]
    kept = first_per_key(lines.select(*cols, "landed_at"), ["email"],
                         ["landed_at", "file_id", "line_no", "row_id"], keep_null_keys=True,
                         extra=[F.count(F.lit(1)).alias("lines_seen")])
    return kept.select(*cols, F.coalesce("lines_seen", F.lit(1)).cast("bigint").alias("lines_seen"))


def surrogate_keys(feed_rows: DataFrame, landed_files: DataFrame, high_water: int) -> DataFrame:
    """Gapless keys H+1..H+n for every feed row in landed order."""
    lines = feed_rows.select("row_id", "file_id", "line_no").join(
        landed_files.select("file_id", "landed_at"), "file_id")
    keyed = gapless_keys(lines, LINE_ORDER, "surrogate_key", start=high_water, buckets=_line_buckets())
    return keyed.select("row_id", "surrogate_key")


def ignored_name_changes(feed_rows: DataFrame, landed_files: DataFrame, dimension: DataFrame) -> DataFrame:
    """Customers whose later lines carry another (lower-cased) name than the one kept."""
    lines = (feed_rows.where(F.col("email").isNotNull() & F.col("name").isNotNull())
             .join(landed_files.select("file_id", "landed_at"), "file_id")
             .select(F.lower("email").alias("customer_email"), F.lower("name").alias("lname"),
                     F.struct("landed_at", "file_id", "line_no", "row_id").alias("pos")))
    # Pre-aggregate per (e-mail, name) so hot addresses shrink before the join.
    per_name = lines.groupBy("customer_email", "lname").agg(F.max("pos").alias("pos"))
    dim = dimension.select("customer_key", "customer_email", F.col("customer_name").alias("kept_name"))
    other = per_name.join(dim, "customer_email").where(F.col("lname") != F.col("kept_name"))
    return (other.groupBy("customer_key", "customer_email", "kept_name")
            .agg(F.count(F.lit(1)).alias("other_names"), F.max_by("lname", "pos").alias("latest_name"))
            .select("customer_key", "customer_email", "kept_name",
                    F.col("other_names").cast("bigint"), "latest_name"))


def customer_name_history(feed_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every name a customer has had, and from which load to which it was valid.

    Lines without a name or an e-mail are ignored. A batch states one name per customer, the
    one on its first line; a batch that states another than the one before begins a version.
    """
    lines = landed_lines(feed_rows.where(F.col("name").isNotNull() & F.col("email").isNotNull()), landed_files)
    stated = (lines.groupBy(F.lower("email").alias("customer_email"), "batch_ts", "batch_id")
              .agg(F.lower(F.min_by("name", F.struct(*LINE_ORDER))).alias("customer_name")))
    # A customer has at most one row per batch here, however often they are sent.
    by_batch = Window.partitionBy("customer_email").orderBy(*BATCH_ORDER)
    begins = stated.withColumn("before", F.lag("customer_name").over(by_batch)).where(
        F.col("before").isNull() | (F.col("before") != F.col("customer_name")))
    return begins.select("customer_email", F.row_number().over(by_batch).alias("version_no"), "customer_name",
                         F.col("batch_ts").alias("valid_from"), F.lead("batch_ts").over(by_batch).alias("valid_to"))


def dimension_email_quality(dimension: DataFrame) -> DataFrame:
    """Per dimension load (created_at): customers added, and how many carry an
    address without the loose e-mail shape, an empty one, or one padded with spaces
    or tabs. The dimension load lower-cases only, so such addresses get in."""
    padded = F.col("customer_email") != F.trim(F.col("customer_email"), F.lit(" \t"))
    return (dimension.groupBy("created_at")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(~is_valid_email("customer_email")).alias("invalid_shape"),
                 F.count_if(F.col("customer_email") == "").alias("empty_email"),
                 F.count_if(padded).alias("padded_email")))


def landed_file_reconciliation(landed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Declared versus arrived rows and header check per landed file."""
    arrived = feed_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("arrived"))
    actual = F.coalesce("arrived", F.lit(0)).cast("bigint")
    # One leading byte-order mark is not part of the header.
    header = F.regexp_replace("header", "^\ufeff", "")
    return (landed_files.join(arrived, "file_id", "left")
            .select("file_id", "batch_id", "declared_rows", actual.alias("actual_rows"),
                    header.isin("name,email", "email,name").alias("header_ok"),
                    F.coalesce(F.col("declared_rows") == actual, F.lit(False)).alias("count_ok")))


# ------------------------------------------------------------------------ jobs
def _read(spark, folder, name):
    from terrace.sources.tables import read_table
    return read_table(spark, folder, name)


def _loader(spark, folder, job):
    from terrace.session import run_folder
    store = TableStore(spark, run_folder(spark, job))
    return CustomerLoader(spark, store, _read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files"))


def run_bronze_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw load of the first batch (H = 0): publish, report the count, log the run."""
    loader = _loader(spark, folder, "bronze_customer_load")
    first = loader.plan()[0]
    result = loader.load_raw(first)
    loader.log_raw_only(first, result)
    return loader.raw()


def run_silver_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension load of the first batch's raw snapshot into an empty dimension."""
    loader = _loader(spark, folder, "silver_customer_load")
    first = loader.plan()[0]
    return loader.run({first["batch_id"]})


def run_customer_dimension_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed batch in arrival order; return the final customer dimension."""
    return _loader(spark, folder, "customer_dimension_replay").run()


def run_customer_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed batch in arrival order; return the load log (one row per batch)."""
    loader = _loader(spark, folder, "customer_load_log")
    loader.run()
    return loader.load_log()


def run_email_validity_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with its e-mail and whether the e-mail has the loose address shape."""
    return email_validity(_read(spark, folder, "feed_rows"))


EMAIL_VALIDITY_FLAG_SQL = r"""
SELECT row_id, email, coalesce(regexp_matches(email, '^[^@]+@[^@]+[.][^@]+'), false) AS is_valid FROM feed_rows
"""


def run_email_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails that reach the feed in several spellings differing only in case."""
    return email_case_collisions(_read(spark, folder, "feed_rows"))


EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(email) AS email_lower, count(DISTINCT email) AS spellings, count(*) AS row_count
FROM feed_rows WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2
"""

# Keys, ids and e-mails of the replayed dimension (names are left out: they need
# Unicode full lower-casing, which DuckDB's lower does not apply).
DIMENSION_KEYS_CTE = """
files AS (SELECT file_id, batch_id, landed_at, max(landed_at) OVER (PARTITION BY batch_id) AS batch_ts
          FROM landed_files),
lines AS (SELECT f.*, l.batch_id, l.batch_ts, l.landed_at,
                 row_number() OVER (ORDER BY l.batch_ts, l.batch_id, l.landed_at, f.file_id, f.line_no, f.row_id) AS id
          FROM feed_rows f JOIN files l ON f.file_id = l.file_id),
firsts AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY batch_id, email ORDER BY id) = 1),
bad AS (SELECT batch_id FROM firsts WHERE email IS NULL OR name IS NULL),
ok AS (SELECT * FROM lines WHERE email IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM bad)),
dim AS (SELECT row_number() OVER (ORDER BY min(id)) AS customer_key, min(id) AS customer_id,
               lower(email) AS customer_email, arg_min(batch_ts, id) AS created_at
        FROM ok GROUP BY lower(email))"""


def run_first_seen_per_email(spark: SparkSession, folder: str) -> DataFrame:
    """The first landed line of each exact e-mail, plus every line without an e-mail."""
    return first_seen_per_email(_read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files"))


FIRST_SEEN_PER_EMAIL_SQL = """
WITH o AS (SELECT f.*, l.landed_at FROM feed_rows f JOIN landed_files l ON f.file_id = l.file_id),
r AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY landed_at, file_id, line_no, row_id) AS rn,
             count(*) OVER (PARTITION BY email) AS lines_seen FROM o WHERE email IS NOT NULL)
SELECT row_id, file_id, line_no, name, email, lines_seen FROM r WHERE rn = 1
UNION ALL
SELECT row_id, file_id, line_no, name, email, 1 FROM feed_rows WHERE email IS NULL
"""

SURROGATE_HIGH_WATER = 1000


def run_surrogate_key_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless keys after the stored high-water mark for every feed line, in landed order."""
    return surrogate_keys(_read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files"),
                          SURROGATE_HIGH_WATER)


SURROGATE_KEY_ASSIGN_SQL = """
SELECT row_id, 1000 + row_number() OVER (ORDER BY l.landed_at, f.file_id, f.line_no, f.row_id) AS surrogate_key
FROM feed_rows f JOIN landed_files l ON f.file_id = l.file_id
"""


def run_ignored_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose later lines carry another name than the insert-only dimension kept."""
    feed, files = _read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files")
    return ignored_name_changes(feed, files, derive_dimension(feed, files))


def run_customer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name of each customer with the time it was valid."""
    return customer_name_history(_read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files"))


def run_dimension_email_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed, empty and padded addresses among each dimension load's new customers."""
    feed, files = _read(spark, folder, "feed_rows"), _read(spark, folder, "landed_files")
    return dimension_email_quality(derive_dimension(feed, files))


DIMENSION_EMAIL_QUALITY_SQL = "WITH " + DIMENSION_KEYS_CTE + r"""
SELECT created_at, count(*) AS customers,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(customer_email, '^[^@]+@[^@]+[.][^@]+'), false))
         AS invalid_shape,
       count(*) FILTER (WHERE customer_email = '') AS empty_email,
       count(*) FILTER (WHERE customer_email <> trim(customer_email, ' ' || chr(9))) AS padded_email
FROM dim GROUP BY created_at
"""


def run_landed_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against arrived rows, and the header check, per landed file."""
    return landed_file_reconciliation(_read(spark, folder, "landed_files"), _read(spark, folder, "feed_rows"))


LANDED_FILE_RECONCILIATION_SQL = """
SELECT l.file_id, l.batch_id, l.declared_rows, coalesce(a.n, 0) AS actual_rows,
       regexp_replace(l.header, '^﻿', '') IN ('name,email', 'email,name') AS header_ok,
       coalesce(l.declared_rows = coalesce(a.n, 0), false) AS count_ok
FROM landed_files l LEFT JOIN (SELECT file_id, count(*) AS n FROM feed_rows GROUP BY 1) a ON a.file_id = l.file_id
"""


def run_atomic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the feed as a checked version: all of it if clean, else the old version."""
    from terrace.session import run_folder
    store = TableStore(spark, run_folder(spark, "atomic_publish"))
    feed = _read(spark, folder, "feed_rows")
    store.publish(feed, "feed_rows_published", "1", required=["row_id", "file_id", "line_no"], keys=["row_id"])
    return store.read("feed_rows_published", feed.schema)


ATOMIC_PUBLISH_SQL = "SELECT row_id, file_id, line_no, name, email FROM feed_rows"
