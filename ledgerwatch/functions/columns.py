"""Reusable column expressions: rounding, safe ratios, text and time helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.settings import RATING_SCORES, RISK_BANDS, REVIEW_ROUTING

# Characters removed from the ends of text: Unicode white space (tab, line
# breaks, no-break and other space separators) plus the ASCII separator controls.
EDGE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode white space; case is kept."""
    return F.btrim(col(c), F.lit(EDGE_SPACE))


def clean_text(c) -> Column:
    """Null becomes '' and edge white space is removed."""
    return strip_text(F.coalesce(col(c), F.lit("")))


def exact_ratio(numerator, denominator, places: int) -> Column:
    """numerator / denominator rounded half away from zero, exactly; null at 0."""
    num = col(numerator).cast("decimal(20,0)")
    den = col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(num, F.nullif(den, F.lit(0))), places).cast("double")


def exact_mean(total, count, places: int) -> Column:
    """A decimal sum over a count, rounded half away from zero; null at count 0."""
    den = col(count).cast("decimal(20,0)")
    return F.round(F.try_divide(col(total), F.nullif(den, F.lit(0))), places).cast("double")


def safe_ratio(numerator, denominator) -> Column:
    """Unrounded double ratio; null when the denominator is 0 or null."""
    return F.try_divide(col(numerator).cast("double"),
                        F.nullif(col(denominator).cast("double"), F.lit(0.0)))


def decimal_mean(total, count) -> Column:
    """Mean as double from an exact decimal sum and a count; null at count 0."""
    return F.try_divide(col(total).cast("double"),
                        F.nullif(col(count).cast("double"), F.lit(0.0)))


def micros_between(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start, end, places: int = 2) -> Column:
    """Hours from start to end, rounded half away from zero."""
    micros = micros_between(start, end).cast("decimal(20,0)")
    return F.round(micros / F.lit(3_600_000_000), places).cast("double")


def minutes_between(start, end, places: int = 2) -> Column:
    micros = micros_between(start, end).cast("decimal(20,0)")
    return F.round(micros / F.lit(60_000_000), places).cast("double")


def rating_score(c) -> Column:
    """Low 1, Medium 2, High 3; anything else (including null) 1."""
    expr = F.lit(1)
    for label, score in RATING_SCORES.items():
        expr = F.when(col(c) == label, F.lit(score)).otherwise(expr)
    return expr.cast("int")


def risk_band(score) -> Column:
    """Band of a final score: Critical, High, Medium or Low."""
    expr = F.lit("Low")
    for label, lower in reversed(RISK_BANDS):
        expr = F.when(col(score) >= lower, F.lit(label)).otherwise(expr)
    return expr


def routing(band, which: int) -> Column:
    """Review priority (which=0) or recommended action (which=1) of a band."""
    expr = F.lit(REVIEW_ROUTING["Low"][which])
    for label in ("Medium", "High", "Critical"):
        expr = F.when(col(band) == label, F.lit(REVIEW_ROUTING[label][which])).otherwise(expr)
    return expr


def is_high_risk(band="risk_band") -> Column:
    return col(band).isin("Critical", "High")


def is_true(c) -> Column:
    """True only for a true value; null counts as false."""
    return col(c).eqNullSafe(F.lit(True))


def count_true(c) -> Column:
    return F.count_if(is_true(c))


def flag_sum(flags: Iterable[str]) -> Column:
    """Number of true flags among ``flags`` (nulls count as false)."""
    total = F.lit(0)
    for name in flags:
        total = total + is_true(name).cast("int")
    return total.cast("int")


def whole_match(c, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (no trailing-newline slack)."""
    return col(c).rlike(r"\A(?:" + pattern + r")\z")


def timestamp_text(c) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")
