"""Versioned Parquet tables with checked, all-or-nothing publication.

Parquet tables enforce no keys and an overwrite is not atomic, so every table here is
a set of immutable version (or part) folders plus a commit log. A reader resolves the
table through the log and so sees either the previous version or the new one, never
a partly written folder. The log is itself a Parquet table: each commit is one small file,
written under a hidden name and then renamed, so it takes effect at once and needs no Spark job.

Layout under the store root::

    <root>/_commits/                 commit log (table, kind, version, committed_at, info)
    <root>/<table>/v=<version>/      a snapshot version        (kind 'version')
    <root>/<table>/part=<part>-<id>/ an appended part          (kind 'part')

Folders are only ever created, never rewritten: a rerun after a stop writes fresh
folders and the uncommitted ones it leaves behind are simply not listed.
    <root>/_reports/<table>/...      violation reports of refused publications
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.operators.constraints import check_table

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("info", T.StringType()),
    T.StructField("seq", T.LongType()),
])
LOG_FILE_SCHEMA = pa.schema([("table_name", pa.string()), ("kind", pa.string()), ("version", pa.string()),
                             ("committed_at", pa.timestamp("us")), ("info", pa.string()), ("seq", pa.int64())])
COMMIT_WRITERS = 16  # commit files written at once


@dataclass
class PublishResult:
    table: str
    version: str
    published: bool
    rows: int | None = None
    report: list[dict] = field(default_factory=list)
    info: dict = field(default_factory=dict)


def no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty table that takes no job to read."""
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


class TableStore:
    """Versioned tables under ``root`` (a folder on the cluster's shared file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._cache: list | None = None  # this writer's view of the log (one writer)
        self._written: dict[str, set[str]] = {}  # folders this object wrote, by table
        self._files = None  # Hadoop's path class and the file system of root

    # ----------------------------------------------------------------- commit log
    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return no_rows(self.spark, LOG_SCHEMA)
            raise

    def commit(self, table: str, kind: str, version: str, info: dict | None = None) -> None:
        self.commit_many([(table, kind, version, info)])

    def commit_many(self, entries: Sequence[tuple[str, str, str, dict]]) -> None:
        """Several commit entries in one single-file write: all take effect or none.

        ``seq`` orders the commits, so a clock that steps back can't revive an old version.
        """
        self.commit_in_turn([entries])

    def commit_in_turn(self, commits: Sequence[Sequence[tuple[str, str, str, dict]]]) -> None:
        """Several commits one after another, each of which takes effect as a whole.

        Creating a file takes much longer than renaming it, so all are written at once under
        hidden names and then renamed in order.
        """
        seq = 1 + (self._entries()[-1]["seq"] or 0 if self._entries() else 0)  # entries are in this order
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [[dict(zip(LOG_SCHEMA.names, (t, k, str(v), now, json.dumps(i or {}, default=str, sort_keys=True), n)))
                 for t, k, v, i in entries] for n, entries in enumerate(commits, seq)]
        self._path(self.log_path)
        with ThreadPoolExecutor(COMMIT_WRITERS) as pool:
            names = list(pool.map(lambda r: self._hide_file(self.log_path, pa.Table.from_pylist(r, LOG_FILE_SCHEMA)), rows))
        for name, entries in zip(names, rows):
            self._show_file(self.log_path, name)
            self._cache.extend(T.Row(**e) for e in entries)

    def _put_file(self, folder: str, rows: pa.Table) -> str:
        """Add a few rows to the Parquet table at ``folder`` as one file that appears whole; return its name."""
        name = self._hide_file(folder, rows)
        self._show_file(folder, name)
        return name

    def _hide_file(self, folder: str, rows: pa.Table) -> str:
        """Write a file that readers don't see yet; return the name it will have."""
        data = pa.BufferOutputStream()
        pq.write_table(rows, data)
        name = f"part-{uuid.uuid4().hex}.parquet"
        hidden, files = self._path(f"{folder}/_{name}")
        out = files.create(hidden)
        try:
            out.write(data.getvalue().to_pybytes())
        finally:
            out.close()
        return name

    def _show_file(self, folder: str, name: str) -> None:
        hidden, files = self._path(f"{folder}/_{name}")
        if not files.rename(hidden, self._path(f"{folder}/{name}")[0]):
            raise OSError(f"{folder}/{name} could not be written")

    def _path(self, path: str):
        """The Hadoop path and its file system."""
        if self._files is None:
            path_class = self.spark._jvm.org.apache.hadoop.fs.Path
            self._files = path_class, path_class(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        return self._files[0](path), self._files[1]

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def stage_partitions(self, df: DataFrame, table: str, column: str, values: Sequence[str],
                         order: str | None = None) -> None:
        """Write ``df`` as folders ``<table>/<column>=<value>/`` in one job, for the given values.

        Values must be new (callers name them per run), so the dynamic overwrite only
        creates folders. They become versions (``column`` = 'v') or parts (``column`` =
        'part') when committed, and stay invisible to readers until then. Rows of a file
        are sorted by ``order``.
        """
        self._written.setdefault(table, set()).update(f"{self.table_path(table)}/{column}={v}" for v in values)
        if order:
            # Few files per folder, and adaptive execution still splits a large folder over
            # several tasks. Ranges would take a sample first, which computes the rows twice.
            df = df.hint("rebalance", column).sortWithinPartitions(column, order)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(self.table_path(table)))

    def _entries(self) -> list:
        if self._cache is None:
            self._cache = self._log().orderBy("seq", "committed_at", "version").collect()
        return self._cache

    def refresh(self) -> None:
        """Forget the cached log (after another writer, or a restart in this process)."""
        self._cache = None

    def commits(self, table: str, kinds: Sequence[str] | None = None) -> list:
        """Commit rows of one table in commit order (small: one row per commit)."""
        return [r for r in self._entries() if r["table_name"] == table and (not kinds or r["kind"] in kinds)]

    # ------------------------------------------------------------------ snapshots
    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def current_version(self, table: str) -> str | None:
        rows = self.commits(table, ["version"])
        return rows[-1]["version"] if rows else None

    def read(self, table: str, schema: T.StructType | str | None = None) -> DataFrame | None:
        """The published content of ``table`` (latest version, or all committed parts)."""
        rows = self.commits(table, ["version", "part", "drop_part"])
        versions = [r["version"] for r in rows if r["kind"] == "version"]
        dropped = {r["version"] for r in rows if r["kind"] == "drop_part"}
        parts = [r["version"] for r in rows if r["kind"] == "part" and r["version"] not in dropped]
        if versions and not parts:
            return self.spark.read.parquet(self.version_path(table, versions[-1]))
        if parts:
            paths = list(dict.fromkeys(self.part_path(table, p) for p in parts))
            return self.spark.read.parquet(*paths)
        if schema is not None:
            return no_rows(self.spark, schema)
        return None

    def ensure(self, table: str, schema: T.StructType | str, appended: bool = False) -> None:
        """Create ``table`` without rows if it doesn't exist; never alter one that does.

        ``appended`` tables grow by parts, the others are replaced by versions.
        """
        if self.commits(table, ["version", "part"]):
            return
        empty = self.spark.createDataFrame([], schema)
        if appended:
            self.append(empty, table, "new")
        else:
            self.publish(empty, table, f"new-{uuid.uuid4().hex[:8]}")

    def publish(self, df: DataFrame, table: str, version: str, required: Sequence[str] = (),
                keys: Sequence[str] = (), info: dict | None = None, folders_by: Sequence[str] = ()) -> PublishResult:
        """Write ``df`` as a new version, check the written copy, then switch readers.

        The checks run on what was written, not on the lazy input, so a source that
        changes between actions cannot slip past them. On failure the previous version
        stays current and a violation report is stored beside the table. ``folders_by``
        names columns that split the version into folders.
        """
        path = self.version_path(table, version)
        self._written.setdefault(table, set()).add(path)
        df.write.mode("errorifexists").partitionBy(*folders_by).parquet(path)  # versions are never rewritten
        written = self.spark.read.parquet(path)
        rows, report = check_table(written, required, keys)
        if report:
            self._store_report(table, version, report)
            return PublishResult(table, version, False, None, report, info or {})
        self.commit(table, "version", version, {"rows": rows, **(info or {})})
        return PublishResult(table, version, True, rows, [], info or {})

    def _store_report(self, table: str, version: str, report: list[dict]) -> None:
        rows = [(table, version, r["rule"], r["columns"], int(r["rows"])) for r in report]
        schema = "table_name string, version string, rule string, columns string, rows bigint"
        (self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
         .parquet(f"{self.root}/_reports/{table}"))

    def reports(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_reports/{table}")

    def erase_version(self, table: str, version: str) -> None:
        """Physically empty an old version folder that this object wrote."""
        self._empty(table, [self.version_path(table, version)])

    def erase_old(self, table: str) -> list[str]:
        """Empty the folders of ``table`` that readers don't see; return those left as they are.

        This covers old versions and parts, refused versions and folders that a stopped
        load never committed. Folders that another run wrote are left to their owner.
        """
        seen = {self.part_path(table, p) for p in self.committed_parts(table)}
        if self.current_version(table) is not None:
            seen.add(self.version_path(table, self.current_version(table)))
        listed = {self.version_path(table, r["version"]) for r in self.commits(table, ["version"])}
        listed |= {self.part_path(table, r["version"]) for r in self.commits(table, ["part"])}
        return self._empty(table, sorted((listed | self._written.get(table, set())) - seen))

    def _empty(self, table: str, paths: Sequence[str]) -> list[str]:
        """Replace the files of those ``paths`` that this object wrote; return the others."""
        own = [p for p in paths if p in self._written.get(table, set())]
        nothing = self.read(table).limit(0).toArrow() if own else None
        for path in own:
            empty = self._put_file(path, nothing)
            folder, files = self._path(path)
            for old in files.listStatus(folder):
                if old.getPath().getName() != empty:
                    files.delete(old.getPath(), True)
            self._written[table].remove(path)
        if own:
            self.commit_many([(table, "erase", path.rsplit("=", 1)[1], {}) for path in own])
        return [p for p in paths if p not in own]

    # --------------------------------------------------------------------- parts
    def part_path(self, table: str, part: str) -> str:
        return f"{self.root}/{table}/part={part}"

    def committed_parts(self, table: str) -> list[str]:
        """Folder names of the parts readers see."""
        rows = self.commits(table, ["part", "drop_part"])
        dropped = {r["version"] for r in rows if r["kind"] == "drop_part"}
        return [r["version"] for r in rows if r["kind"] == "part" and r["version"] not in dropped]

    def appended(self, table: str) -> set[str]:
        """Logical names of every part ever committed to ``table``."""
        return {json.loads(r["info"]).get("part", r["version"]) for r in self.commits(table, ["part"])}

    def parts(self, table: str) -> dict[str, str]:
        """Logical name and folder name of each part readers see."""
        seen = set(self.committed_parts(table))
        return {json.loads(r["info"]).get("part", r["version"]): r["version"]
                for r in self.commits(table, ["part"]) if r["version"] in seen}

    def read_parts(self, table: str, names: Sequence[str]) -> DataFrame:
        """The rows of the named parts alone; there must be one."""
        folders = self.parts(table)
        return self.spark.read.parquet(*[self.part_path(table, folders[n]) for n in names])

    def write_parts(self, df: DataFrame, table: str, part: Column, order: str, replaced: Sequence[str] = ()) -> None:
        """Write the rows of each value of ``part`` as a part of that name, in place of the old one if there is one.

        ``replaced`` names old parts that go even if no new row has their name. One commit
        switches readers; all other parts keep their files. ``order`` is the column by which the
        rows of a file are sorted.
        """
        name = F.coalesce(part.cast("string"), F.lit("none"))
        names = [r[0] for r in df.select(name.alias("part")).distinct().collect()]
        old, run = self.parts(table), uuid.uuid4().hex[:8]
        if names:
            self.stage_partitions(df.withColumn("part", F.concat(name, F.lit(f"-{run}"))), table, "part",
                                  [f"{n}-{run}" for n in names], order)
        gone = [old[n] for n in dict.fromkeys([*names, *replaced]) if n in old]
        if names or gone:
            self.commit_many([*[(table, "part", f"{n}-{run}", {"part": n}) for n in names],
                              *[(table, "drop_part", folder, {}) for folder in gone]])

    def delete_retired_parts(self, table: str) -> None:
        """Delete the folders of parts that readers no longer see, as far as this object wrote them."""
        seen = {self.part_path(table, p) for p in self.committed_parts(table)}
        retired = {self.part_path(table, r["version"]) for r in self.commits(table, ["drop_part"])} - seen
        for path in sorted(retired & self._written.get(table, set())):
            folder, files = self._path(path)
            files.delete(folder, True)
            self._written[table].remove(path)

    def replace_parts(self, df: DataFrame, table: str, part: str, info: dict | None = None) -> int:
        """Replace all committed parts of ``table`` by ``df`` (one new part) at once.

        The new part and the retirement of every old part are one commit. ``erase_old``
        then empties the retired folders.
        """
        old = self.committed_parts(table)
        folder = f"{part}-{uuid.uuid4().hex[:8]}"
        path = self.part_path(table, folder)
        self._written.setdefault(table, set()).add(path)
        df.write.mode("errorifexists").parquet(path)
        rows, _ = check_table(self.spark.read.parquet(path))
        self.commit_many([(table, "part", folder, {"rows": rows, "part": str(part), **(info or {})}),
                          *[(table, "drop_part", p, {}) for p in old]])
        return rows

    def append(self, df: DataFrame, table: str, part: str, info: dict | None = None,
               required: Sequence[str] = (), keys: Sequence[str] = (), info_from_written: dict | None = None) -> int:
        """Append ``df`` as logical part ``part``, once.

        The rows go to a new folder named after the part and a unique suffix, are
        checked (required columns, keys unique within the part), and then committed.
        A crash before the commit leaves an unlisted folder that readers ignore; the
        rerun writes a fresh folder, and a part already committed is skipped, so an
        append is never doubled and no earlier folder is rewritten.
        """
        if str(part) in self.appended(table):
            return 0
        folder = f"{part}-{uuid.uuid4().hex[:8]}"
        path = self.part_path(table, folder)
        self._written.setdefault(table, set()).add(path)
        df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        rows, report = check_table(written, required, keys)
        if report:
            self._store_report(table, str(part), report)
            raise ValueError(f"part {part} of {table} refused: {report}")
        extra = {}
        if info_from_written:
            got = written.agg(*[c.alias(k) for k, c in info_from_written.items()]).first()
            extra = {k: got[k] for k in info_from_written}
        self.commit(table, "part", folder, {"rows": rows, "part": str(part), **(info or {}), **extra})
        return rows
