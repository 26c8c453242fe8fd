"""Numeric helpers: decimal-comma parsing, NaN handling and safe rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal_comma(col: Column | str, lenient: bool = False) -> Column:
    """Read ``48,0`` as 48.0: every comma becomes a point, then cast to double.

    The value is cast to text first because a reader may already have typed the
    column. Strict mode raises on text that still is not a number (``1.234,5``);
    ``lenient=True`` gives null instead. Nulls pass through.
    """
    text = F.translate(_c(col).cast("string"), ",", ".")
    return text.try_cast("double") if lenient else text.cast("double")


def parse_whole(col: Column | str, lenient: bool = False) -> Column:
    """Read a whole number written as text."""
    text = _c(col).cast("string")
    return text.try_cast("bigint") if lenient else text.cast("bigint")


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as missing, the way the feed's consumers read it."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as doubles; null when either is null or the denominator is 0."""
    n = _c(numerator).cast("double")
    d = _c(denominator).cast("double")
    return F.when(d != 0, n / d)


def rate_per(count: Column | str, population: Column | str, scale: float = 100000.0) -> Column:
    """Count per ``scale`` inhabitants, e.g. cases per 100,000."""
    return ratio(count, population) * F.lit(float(scale))
