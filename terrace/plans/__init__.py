"""The platform's jobs: each module holds operators over DataFrames and, at its end,
``run_<job>(spark, folder)`` functions that read the raw tables from ``folder``."""
