"""SQL fragments shared by the plain-SQL statements of the analyses.

The statements run on any engine with standard SQL and integer division
(``//``); they avoid floating point so that rounding is exact.
"""


def half_up(num: str, den: str, places: int, factor: int = 1) -> str:
    """``round(factor * num / den, places)`` half up, for non-negative integers."""
    scale = 10**places
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"((2 * CAST({num} AS HUGEINT) * {factor * scale} + ({den})) // (2 * CAST({den} AS HUGEINT)))"
        f" / {scale}.0 END)"
    )


def signed_half_up(num: str, den: str, places: int, factor: int = 1) -> str:
    """As :func:`half_up` for a numerator of any sign (halves round away from zero)."""
    scale = 10**places
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) * {factor * scale} + ({den})) // (2 * CAST({den} AS HUGEINT)))"
        f" / {scale}.0 END)"
    )
