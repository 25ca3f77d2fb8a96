"""Column expressions shared by the platform's jobs."""

from terrace.functions.amounts import (
    AMOUNT_BANDS,
    CURRENCIES,
    amount_band,
    amount_bin,
    normalize_currency,
    parse_amount,
)
from terrace.functions.emails import (
    EMAIL_SHAPE,
    email_domain,
    is_valid_email,
    normalize_email,
    trim_pad,
)

__all__ = [
    "AMOUNT_BANDS",
    "CURRENCIES",
    "EMAIL_SHAPE",
    "amount_band",
    "amount_bin",
    "email_domain",
    "is_valid_email",
    "normalize_currency",
    "normalize_email",
    "parse_amount",
    "trim_pad",
]
