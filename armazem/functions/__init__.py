"""Column expressions shared by the jobs: text cleaning, keys and dates."""

from armazem.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    date_key_or_default,
    date_key_or_null,
    key_to_date,
    months_between_starts,
)
from armazem.functions.text import capitalize_first, composite_key, invoice_of_key, null_if_token, strip_edges, to_text

__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "capitalize_first",
    "composite_key",
    "date_key",
    "date_key_or_default",
    "date_key_or_null",
    "invoice_of_key",
    "key_to_date",
    "months_between_starts",
    "null_if_token",
    "strip_edges",
    "to_text",
]
