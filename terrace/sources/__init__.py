"""Sources: raw Parquet tables, landed CSV files and relational databases over JDBC."""

from terrace.sources.tables import RAW_TABLES, RawTables, read_table, table_path, table_scan

__all__ = ["RAW_TABLES", "RawTables", "read_table", "table_path", "table_scan"]
