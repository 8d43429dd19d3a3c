"""Picking winners per group without a window over the whole input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def leaders(df: DataFrame, group_cols: list[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` is the highest of their group; ties all kept.

    NULL measures never win and a group with only NULL measures gives no row.
    The maximum is a partial-aggregated group-by joined back on the group
    keys (NULL-safe), so no single task ever has to hold a whole group.
    """
    best = df.groupBy(*group_cols).agg(F.max(measure).alias("_best"))
    b = best.alias("_b")
    d = df.alias("_d")
    cond = reduce(
        lambda acc, c: acc & F.col(f"_d.{c}").eqNullSafe(F.col(f"_b.{c}")),
        group_cols,
        F.col(f"_d.{measure}") == F.col("_b._best"),
    )
    return d.join(b, cond, "left_semi")


def first_by_order(df: DataFrame, order: list, n: int = 1) -> DataFrame:
    """The ``n``-th row under a total order (``ORDER BY ... LIMIT 1 OFFSET n-1``).

    Spark plans this as a per-partition top-``n`` followed by a merge, so only
    ``n`` rows per partition ever travel.
    """
    return df.orderBy(*order).offset(n - 1).limit(1)
