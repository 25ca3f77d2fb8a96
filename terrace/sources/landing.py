"""Landed CSV files read by header name, keeping file and record order.

Files are read as text in several parts at once, wherever these divide them. A line break
belongs to a field if an odd number of quotes stands before it in the file, so the quotes of
each run of lines are counted first, a running sum over these counts tells how each run
begins, and then every line knows its record. Only the pieces of records that span lines are
brought together.

Each file's own header decides which field is which: a leading byte-order mark is dropped,
extra columns are ignored, a missing column gives NULL. Files that repeat a header name, or
whose quotes don't pair, are rejected. Fields are parsed with Spark's CSV parser (``from_csv``,
double quote as quote and escape); empty fields, quoted or not, read as ''. A quote may only
stand in a quoted field, doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir

# multiLine keeps line breaks inside quotes as they are.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true", "lineSep": "\n",
               "maxCharsPerColumn": "-1"}
RUN_LINES = 1 << 12
BOM = "﻿"


@dataclass
class LandedScan:
    rows: DataFrame      # path, line_no, name, email
    rejected: DataFrame  # path, header, reason


def numbered_records(spark: SparkSession, paths) -> DataFrame:
    """(path, pos, value, paired): each CSV record of the files, numbered from 1 in each file.

    paired is false throughout a file whose quotes don't pair: its records can't be told apart.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    run = ["path", "block", "run"]
    here = Window.partitionBy(*run).orderBy("line")
    # Large files take as many tasks after a shuffle as they are read by, so that no task's share grows with them.
    tasks = text.rdd.getNumPartitions()
    few = tasks <= int(spark.conf.get("spark.sql.shuffle.partitions"))

    def spread(df: DataFrame, *keys: str) -> DataFrame:
        return df if few else df.repartition(tasks, *keys)

    lines = (text.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("line"))
             .withColumn("run", F.floor(F.col("line") / RUN_LINES))
             .withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))))
    lines = spread(lines, *run)
    # Whether an odd number of quotes stands before the line in its run, and how many lines of either kind came so far.
    odd = F.pmod(F.sum("quotes").over(here) - F.col("quotes"), F.lit(2))
    lines = (lines.withColumn("odd", odd).withColumn("odd_lines", F.sum("odd").over(here))
             .withColumn("even_lines", F.row_number().over(here) - F.col("odd_lines")))
    before = Window.partitionBy("path").orderBy("block", "run").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.pmod(F.coalesce(F.sum("quotes").over(before), F.lit(0)), F.lit(2))
    starts = F.when(F.col("inside") == 1, F.col("odd_lines")).otherwise(F.col("even_lines"))
    runs = (lines.groupBy(*run).agg(F.sum("quotes").alias("quotes"), F.max("odd_lines").alias("odd_lines"), F.max("even_lines").alias("even_lines"))
            .withColumn("inside", inside).withColumn("first", F.coalesce(F.sum(starts).over(before), F.lit(0)))
            .withColumn("paired", F.pmod(F.sum("quotes").over(Window.partitionBy("path")), F.lit(2)) == 0)
            .select(*run, "inside", "first", "paired"))
    placed = lines.join(F.broadcast(runs), run).withColumn("pos", F.col("first") + starts)
    whole = (F.col("odd") == F.col("inside")) & (F.pmod("quotes", F.lit(2)) == 0)
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = (spread(placed.where(~whole), "path", "pos").groupBy("path", "pos", "paired")
              .agg(F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n").alias("value")))
    records = placed.where(whole).select("path", "pos", "value", "paired").unionByName(joined)
    # A line break of two characters leaves its first one behind, outside quotes.
    return records.withColumn("value", F.regexp_replace("value", "\r$", ""))


def scan_landed_csv(spark: SparkSession, paths, columns=("name", "email")) -> LandedScan:
    """Read CSV files binding ``columns`` by each file's header name; line_no numbers the records below it."""
    lines = numbered_records(spark, paths)
    headers = lines.where(F.col("pos") == 1).select(
        "path", F.regexp_replace("value", f"^{BOM}", "").alias("header"), "paired")
    ensure_checkpoint_dir(spark)
    headers = headers.checkpoint()  # one row per file, found by reading all lines
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} STRING" for i in range(width))

    def with_fields(df, record, name):
        # A step of its own: otherwise the record is parsed again for each of its fields.
        parsed = df.withColumn("parsed", F.from_csv(record, schema, CSV_OPTIONS))
        return parsed.withColumn(name, F.array(*[F.col(f"parsed.c{i}") for i in range(width)])).drop("parsed")

    headers = with_fields(headers, "header", "names")
    headers = headers.withColumn("names", F.filter("names", lambda x: x.isNotNull()))
    repeated = F.size(F.array_distinct("names")) != F.size("names")
    headers = headers.withColumn("reason", F.when(~F.col("paired"), "quotes that don't pair").when(repeated, "repeated header name"))
    rejected = headers.where(F.col("reason").isNotNull()).select("path", "header", "reason")
    accepted = headers.where(F.col("reason").isNull())
    body = lines.where((F.col("pos") > 1) & (F.col("value") != "")).join(F.broadcast(accepted.select("path", "names")), "path")
    body = with_fields(body, "value", "values")
    out = [F.col("path"), (F.col("pos") - 1).cast("int").alias("line_no")]
    for name in columns:
        at = F.array_position("names", name)
        out.append(F.when(at > 0, F.coalesce(F.element_at("values", at.cast("int")), F.lit(""))).alias(name))
    return LandedScan(body.select(*out), rejected)
