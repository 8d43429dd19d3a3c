"""Exact arithmetic helpers: half-up ratios on decimals, zero-safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column, scale: int, precision: int = 10) -> Column:
    """``num / den`` rounded half up to ``scale`` places, NULL when ``den`` is 0.

    Both operands are taken as exact decimals, never doubles, so the result
    is the exact quotient rounded once.
    """
    # decimal(20,2) / decimal(20,2) keeps 18 places of scale, so the single
    # half-up rounding below acts on a quotient that is exact far past it.
    n = num.cast("decimal(20,2)")
    d = den.cast("decimal(20,2)")
    return F.round(F.try_divide(n, d), scale).cast(f"decimal({precision},{scale})")


def exact_mean(total: Column, count: Column, scale: int, precision: int) -> Column:
    """Mean from an exact integer sum and a count, rounded half up once."""
    n = total.cast("decimal(20,0)")
    d = count.cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast(f"decimal({precision},{scale})")


def zero_if_null(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def blank_to_null(c: Column) -> Column:
    """``''`` reads as NULL; any other text, white space included, is kept."""
    return F.nullif(c, F.lit(""))
