"""Small builders for the DuckDB reference SQL kept beside each query.

DuckDB divides decimals as doubles, so a half-up ratio is stated with
integer arithmetic instead: ``sign(a) * ((2|a|·10^s + b) div 2b)`` is
``a / b`` rounded half away from zero to ``s`` places, exactly, for b > 0.
"""

from __future__ import annotations


def half_up(num: str, den: str, scale: int, precision: int = 10) -> str:
    """``num / den`` rounded half up to ``scale`` places; NULL if ``den`` is 0 or NULL."""
    f = 10 ** scale
    a, b = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    q = f"(sign({a}) * ((2 * abs({a}) * {f} + {b}) // (2 * {b})))"
    unit = "1" if scale == 0 else f"0.{'0' * (scale - 1)}1"
    return (
        f"CAST(CASE WHEN {b} = 0 THEN NULL ELSE "
        f"CAST({q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({scale + 1},{scale})) END "
        f"AS DECIMAL({precision},{scale}))"
    )


def cents(expr: str) -> str:
    """A decimal amount with two places as an integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"
