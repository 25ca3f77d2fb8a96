"""Reusable table operators: deduplication, gapless keys and constraint checks."""

from terrace.operators.constraints import (
    ConstraintViolation,
    check_table,
    conform_columns,
    enforce_not_null,
    enforce_unique,
    key_surplus,
    violations,
)
from terrace.operators.dedup import first_per_key, last_per_key, one_per_key
from terrace.operators.keys import gapless_keys

__all__ = [
    "ConstraintViolation",
    "check_table",
    "conform_columns",
    "enforce_not_null",
    "enforce_unique",
    "first_per_key",
    "gapless_keys",
    "key_surplus",
    "last_per_key",
    "one_per_key",
    "violations",
]
