"""Spark-native building blocks for a layered (raw, curated, reporting) data platform.

The package turns landed feeds into trusted tables and answers governance questions
over them, always with the DataFrame API so Catalyst plans the work:

* ``terrace.sources``   readers for the platform's raw tables, landed CSV files and JDBC.
* ``terrace.functions`` column expressions (e-mail shape, amount parsing, keyed tokens).
* ``terrace.operators`` reusable table operators (dedup, gapless keys, constraint checks).
* ``terrace.store``     versioned Parquet tables with checked, all-or-nothing publication.
* ``terrace.plans``     the platform's jobs: customer loads, purchases, audit, access,
  cases, data quality and privacy.
* ``terrace.streaming`` Structured Streaming versions of the raw loads.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
