"""E-mail column expressions.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform's loose address shape: from the first character, one or more non-@
# characters, an @, one or more non-@ characters, a point, one or more non-@
# characters; anything may follow. Anchored at the start only.
EMAIL_SHAPE = r"^[^@]+@[^@]+[.][^@]+"

# Characters removed from both ends before e-mail addresses are compared.
EMAIL_PAD = " \t"


# Characters an address in running text is made of, besides the @.
ADDRESS_CHARS = "A-Za-z0-9._%+-"
# A longest run of these with an @ in it. It starts where a run starts and never steps back,
# so a long text without addresses is read once.
RUN_WITH_AT = f"(?<![@{ADDRESS_CHARS}])[{ADDRESS_CHARS}]*+@[@{ADDRESS_CHARS}]*+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_email(c) -> Column:
    """True when the value has the loose shape of an address; false for NULL and ''."""
    return F.coalesce(_col(c).rlike(EMAIL_SHAPE), F.lit(False))


def trim_pad(c) -> Column:
    """Remove leading and trailing spaces and tabs (nothing else)."""
    return F.trim(_col(c), F.lit(EMAIL_PAD))


def normalize_email(c) -> Column:
    """Comparison key for an address: trimmed of spaces and tabs, then lower-cased.

    Spark's ``lower`` applies Unicode default full lower-casing, final sigma included.
    NULL stays NULL.
    """
    return F.lower(trim_pad(c))


def find_addresses(c) -> Column:
    """Distinct lower-case e-mail addresses anywhere in a text; an empty array for NULL.

    The text is cut into its longest runs of ``ADDRESS_CHARS``, less points at both ends. A
    run is an address when it holds one @ with something before it, and a point with
    something on both sides after it.
    """
    runs = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(RUN_WITH_AT), F.lit(0))
    runs = F.transform(runs, lambda r: F.lower(F.trim(r, F.lit("."))))
    return F.array_distinct(F.filter(runs, lambda r: r.rlike(r"^[^@]+@[^@]+[.][^@]+$")))


def email_domain(c) -> Column:
    """Text after the last '@'; NULL when the value is NULL or has no '@'."""
    c = _col(c)
    return F.when(F.instr(c, "@") > 0, F.substring_index(c, "@", -1))
