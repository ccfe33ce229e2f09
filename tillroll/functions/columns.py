"""Column expressions for cleaning raw text and for exact arithmetic.

Everything here is a composition of ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a plain timestamp as the source systems write it.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def digit_ids(text: Column) -> Column:
    """Every maximal run of ASCII digits in ``text`` as ``array<int>``.

    Spacing and separators do not matter and any number of ids is accepted;
    text without a digit (``''``, ``' '``, ``'null'``) and SQL null give ``[]``.
    """
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[0-9]+"), 0)
    return F.transform(runs, lambda s: s.try_cast("int"))


def first_number(text: Column, dtype: str = "decimal(9,2)") -> Column:
    """First number (digits, optionally a point and digits) in ``text``, else null."""
    found = F.regexp_extract(F.coalesce(text, F.lit("")), r"[0-9]+(\.[0-9]+)?", 0)
    return F.when(found != "", found.try_cast(dtype))


def first_int(text: Column) -> Column:
    """First run of digits in ``text`` as an int, else null."""
    found = F.regexp_extract(F.coalesce(text, F.lit("")), "[0-9]+", 0)
    return F.when(found != "", found.try_cast("int"))


def timestamp_or_null(text: Column) -> Column:
    """Parse trimmed ``YYYY-MM-DD HH:MM:SS`` text as timestamp_ntz; anything else is null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIMESTAMP_TEXT), trimmed.try_cast("timestamp_ntz"))


def cleaned_text(text: Column) -> Column:
    """Trimmed text; null when empty or the word ``null`` in any case."""
    trimmed = F.trim(text)
    return F.when((trimmed != "") & (F.lower(trimmed) != "null"), trimmed)


def ratio(num: Column, den: Column, scale: int, factor: int = 1, num_scale: int = 0) -> Column:
    """``factor * num / den`` computed exactly and rounded half up to ``scale`` places.

    Operands are narrowed to 20 integer digits before dividing so that Spark
    keeps 18 fractional digits of the quotient (wider operands would leave it
    only 6, and a second rounding could then go the wrong way).  A zero or
    null denominator gives null.
    """
    n = num.cast(f"decimal({20 + num_scale},{num_scale})")
    if factor != 1:
        n = (n * F.lit(factor)).cast(f"decimal({20 + num_scale},{num_scale})")
    d = den.cast("decimal(20,0)")
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast(f"decimal({min(38, 20 + scale)},{scale})")


def format_hms(seconds: Column) -> Column:
    """Whole seconds as ``HH:MM:SS`` with two-digit fields and a ``-`` when negative.

    Hours are not wrapped at 24.
    """
    s = seconds.cast("bigint")
    a = F.abs(s)
    sign = F.when(s < 0, F.lit("-")).otherwise(F.lit(""))
    return F.format_string(
        "%s%02d:%02d:%02d", sign, F.floor(a / 3600), F.floor(a / 60) % 60, a % 60
    )


def keyed_rating(seed: Column, key: Column, levels: int = 5) -> Column:
    """A repeatable pseudo-random integer 1..levels from ``md5(seed:key)``.

    The first 8 hex digits of the digest are read as an unsigned integer, so
    the same seed and key always give the same value on any engine.
    """
    digest = F.md5(F.concat(seed.cast("string"), F.lit(":"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % levels + 1).cast("int")
