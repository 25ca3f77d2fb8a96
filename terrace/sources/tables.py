"""Readers for the platform's raw tables.

Each raw table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into the Parquet scan, so a job that needs
two columns of the audit record reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "catalog_entries",
    "landed_files",
    "feed_rows",
    "purchases",
    "audit_log",
    "access_grants",
    "gov_cases",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read every row and column of a catalog table or view."""
    return spark.table(name)


class RawTables:
    """Lazy accessors for the raw tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
