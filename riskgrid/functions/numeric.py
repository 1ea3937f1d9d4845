"""Numeric column helpers: exact half-even rounding, safe ratios and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, dp: int) -> Column:
    """Round to ``dp`` decimals, ties to even, on the scaled value.

    ``rint(x * 10^dp) / 10^dp`` matches NumPy's and DuckDB's half-even
    rounding of doubles; Spark's ``round``/``bround`` work on the decimal
    expansion and differ on values that are not exactly representable.
    """
    scale = float(10 ** dp)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def band_ge(c: Column | str, bands: Sequence[tuple[float, int]], default: int = 0) -> Column:
    """First band with ``value >= threshold`` wins; NULL falls to ``default``."""
    c = col_(c)
    expr = None
    for threshold, points in bands:
        cond = c >= F.lit(threshold)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(default))


def band_le(c: Column | str, bands: Sequence[tuple[float, int]], default: int = 0) -> Column:
    """First band with ``value <= threshold`` wins; NULL falls to ``default``."""
    c = col_(c)
    expr = None
    for threshold, points in bands:
        cond = c <= F.lit(threshold)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(default))


def fmt_fixed(c: Column | str, dp: int) -> Column:
    """Format a number with ``dp`` decimals after half-even rounding; NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{dp}f", round_half_even(c, dp)))
