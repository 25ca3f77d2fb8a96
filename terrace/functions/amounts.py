"""Parsing of delivered amount and currency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable amount, after removing leading and trailing spaces: an optional minus,
# one or more ASCII digits, optionally a point with one or two digits.
AMOUNT_SHAPE = r"^-?[0-9]+([.][0-9]{1,2})?\z"

# Currencies the platform accepts, after trimming and upper-casing.
CURRENCIES = ("EUR", "USD", "GBP")

AMOUNT_TYPE = "decimal(14,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c) -> Column:
    """Decimal amount, or NULL when the text is not a readable amount.

    Thousands separators, decimal commas, 'n/a', empty strings and values too large
    for DECIMAL(14,2) give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(AMOUNT_SHAPE), text.try_cast(AMOUNT_TYPE))


def normalize_currency(c) -> Column:
    """Trimmed, upper-cased currency code, or NULL when it is not an accepted one."""
    code = F.upper(F.trim(_col(c)))
    return F.when(code.isin(*CURRENCIES), code)


# Amount bands used by drift and release jobs: (label, lower bound inclusive).
AMOUNT_BANDS = (
    ("<0", None),
    ("0-10", 0),
    ("10-25", 10),
    ("25-50", 25),
    ("50-100", 50),
    ("100-250", 100),
    ("250-500", 250),
    ("500-1000", 500),
    ("1000+", 1000),
)


def amount_band(c) -> Column:
    """Band label of a parsed amount (lower bound inclusive); NULL for NULL."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for label, lower in reversed(AMOUNT_BANDS[1:]):
        expr = expr.when(c >= lower, F.lit(label))
    return expr.otherwise(F.lit(AMOUNT_BANDS[0][0]))


def amount_bin(c) -> Column:
    """0-based index of the amount's band, matching ``AMOUNT_BANDS`` order."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for index in range(len(AMOUNT_BANDS) - 1, 0, -1):
        expr = expr.when(c >= AMOUNT_BANDS[index][1], F.lit(index))
    return expr.otherwise(F.lit(0))
