"""Find out what tables don't declare: references between them, and the keys of each."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.emails import normalize_email
from terrace.sources.tables import RAW_TABLES, read_table

NUMBERS, TEXTS = ("bigint", "int"), ("string",)
# Pairs of rows fetched for each set of columns that turns out to be no key.
WITNESSES = 20


def column_values(name: str, table: DataFrame) -> DataFrame | None:
    """kind, value, table_name, column_name and n: how often each value stands in each column, from one scan."""
    kinds = {c: "number" if t in NUMBERS else "text" for c, t in table.dtypes if t in (*NUMBERS, *TEXTS)}
    if not kinds:
        return None
    cells = [F.struct(F.lit(kind).alias("kind"), (F.col(c).cast("string") if kind == "number" else normalize_email(c)).alias("value"),
                      F.lit(name).alias("table_name"), F.lit(c).alias("column_name")) for c, kind in kinds.items()]
    return (table.select(F.inline(F.array(*cells))).where("value IS NOT NULL")
            .groupBy("kind", "value", "table_name", "column_name").agg(F.count(F.lit(1)).alias("n")))


def discover_references(tables: Mapping[str, DataFrame], least: float = 0.5) -> DataFrame:
    """Pairs of columns of different tables where at least half of the child's rows have a value of the parent.

    Whole numbers are compared as such, texts without padding and case. For each value the
    columns that hold it are brought together, at most as many as there are columns, and what
    each of them says about every other is summed up. child_share counts rows,
    parent_share distinct values; both are exact.
    """
    values = None
    for name, table in tables.items():
        found = column_values(name, table)
        values = values.unionByName(found) if values and found else found or values
    column = F.struct("table_name", "column_name")
    totals = values.groupBy(column.alias("side")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"))
    holders = values.groupBy("kind", "value").agg(F.collect_list(F.struct(column.alias("side"), "n")).alias("holders"))
    pairs = (holders.where(F.size("holders") > 1).select("holders", F.inline("holders")).select(F.col("side").alias("child"), "n", F.inline("holders"))
             .toDF("child", "n", "parent", "parent_n").where("child.table_name <> parent.table_name")
             .groupBy("child", "parent").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values")))
    of_child = totals.select(F.col("side").alias("child"), F.col("n").alias("child_rows"))
    of_parent = totals.select(F.col("side").alias("parent"), F.col("values").alias("parent_values"))
    return (pairs.join(of_child, "child").join(of_parent, "parent")
            .select(*[F.col(f"{side}.{part}_name").alias(f"{side}_{part}") for side in ("child", "parent") for part in ("table", "column")],
                    (F.col("n") / F.col("child_rows")).alias("child_share"), (F.col("values") / F.col("parent_values")).alias("parent_share"))
            .where(F.col("child_share") >= least))


def smallest_sets(columns: Iterable[str], not_keys: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """The smallest sets of columns that none of not_keys contains."""
    columns, found = frozenset(columns), {frozenset()}
    for shared in set(not_keys):
        longer = {s if s - shared else s | {c} for s in found for c in ([""] if s - shared else columns - shared)}
        found = {s for s in longer if not any(other < s for other in longer)}
    return found - {frozenset()} or ({frozenset([c]) for c in columns} if found else set())


def row_cells(table: DataFrame) -> Column:
    """A row in hashes of its values: it tells different rows apart, and in which columns."""
    return F.array(*[F.xxhash64(F.col(c).isNull(), c) for c in table.columns])


def rows_by_values(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """The lowest (a) and highest (b) row hash for each set of values in the named columns, all as numbers."""
    return (table.select(F.xxhash64(*names).alias("key"), F.hash(*names).alias("more"), F.xxhash64(row_cells(table)).alias("row"))
            .groupBy("key", "more").agg(F.min("row").alias("a"), F.max("row").alias("b")))


def candidate_keys(table: DataFrame) -> list[list[str]]:
    """All smallest sets of columns without NULLs by which no two different rows agree.

    Sets are tried that may be keys by what is known. Where one isn't, some pairs of rows show
    it, and the columns in which such a pair agrees rule out all sets within them. So few of
    the many sets of columns are ever tried, each with one aggregate; only pairs reach the driver.
    Rows move as hashes: 96 bits of the values tried and 64 of the row. What the rows of a pair
    have in common is looked up afterwards.
    """
    filled = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(table.columns)]).first()
    columns = [c for i, c in enumerate(table.columns) if filled["rows"] and filled[f"n{i}"] == filled["rows"]]
    cells = row_cells(table)
    row = F.xxhash64(cells)
    keys, not_keys = set(), set()
    while tried := [sorted(s) for s in smallest_sets(columns, not_keys) - keys]:
        failures = None
        for i, names in enumerate(tried):
            found = rows_by_values(table, names).where("a <> b").select(F.lit(i).alias("i"), "a", "b").limit(WITNESSES)
            failures = failures.unionByName(found) if failures else found
        pairs = failures.collect()
        asked = sorted({r for p in pairs for r in (p.a, p.b)})
        values = dict(table.select(row.alias("row"), cells.alias("cells")).where(F.col("row").isin(asked)).distinct().collect()) if asked else {}
        not_keys |= {frozenset(c for c, a, b in zip(table.columns, values[p.a], values[p.b]) if a == b and c in columns) for p in pairs}
        keys |= {frozenset(names) for i, names in enumerate(tried) if i not in {p.i for p in pairs}}
    return sorted(map(sorted, keys))


def run_reference_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """References between all raw tables."""
    return discover_references({name: read_table(spark, folder, name) for name in (*RAW_TABLES, "batch_manifests")})


def run_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """table_name and key_columns for every smallest key of every raw table."""
    keys = [(name, key) for name in (*RAW_TABLES, "batch_manifests") for key in candidate_keys(read_table(spark, folder, name))]
    return spark.createDataFrame(keys, "table_name string, key_columns array<string>")
