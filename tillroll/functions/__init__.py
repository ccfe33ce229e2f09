"""Column expressions shared by the analyses (all built-in, JVM-side)."""

from tillroll.functions.columns import (
    cleaned_text,
    digit_ids,
    first_int,
    first_number,
    format_hms,
    keyed_rating,
    ratio,
    timestamp_or_null,
)

__all__ = [
    "cleaned_text",
    "digit_ids",
    "first_int",
    "first_number",
    "format_hms",
    "keyed_rating",
    "ratio",
    "timestamp_or_null",
]
