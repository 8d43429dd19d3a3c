"""Integrity checks that a Parquet table does not enforce by itself.

Each check returns the violations as a DataFrame (empty when clean), so the
checks compose with ``unionByName`` across tables and run as ordinary
distributed jobs: group-bys with map-side partial aggregation and anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column) -> Column:
    return c.cast("string")


def check_primary_key(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values that are NULL in some column or occur in more than one row.

    Columns: table_name, key_values (the key columns as text, NULLs kept),
    problem ('null' or 'duplicate'), n_rows.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return g.where(any_null | (F.col("n_rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.array(*[_as_text(F.col(k)) for k in keys]).alias("key_values"),
        F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
        "n_rows",
    )


def check_foreign_key(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str
) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (one row per pair).

    The anti-join runs on the *distinct* referenced ids, so a parent that
    holds a large share of the children (a crawler session) collapses to one
    row per map task before the shuffle; only children of missing parents
    are then picked out by a semi-join.
    """
    child_id = child.columns[0]
    refs = child.where(F.col(child_col).isNotNull()).select(
        F.col(child_id).alias("child_id"), F.col(child_col).alias("parent_id")
    )
    parents = parent.select(F.col(parent_col).alias("parent_id"))
    missing = refs.select("parent_id").distinct().join(parents, "parent_id", "left_anti")
    return (
        refs.join(missing, "parent_id", "left_semi")
        .distinct()
        .select(F.lit(relation).alias("relation"), "child_id", "parent_id")
    )


def check_not_null(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and (for text columns) empty strings per column, in one pass."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
        if c in string_cols:
            aggs.append(F.count_if(F.col(c) == F.lit("")).alias(f"__b{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").alias("n_null"),
            (F.col(f"__b{i}") if c in string_cols else F.lit(None).cast("bigint")).alias("n_blank"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.col("__rows").alias("n_rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        "n_rows",
        "e.n_null",
        "e.n_blank",
    )


def check_domains(
    df: DataFrame,
    table_name: str,
    widths: dict[str, int],
    non_negative: list[str],
    at_least_one: list[str] = (),
) -> DataFrame:
    """Over-long strings, negative ids or amounts, and counts below one.

    Columns: table_name, column_name, row_id (the row's first column), value
    (as text) and rule.  NULL never violates; lengths count characters.
    """
    row_id = df.columns[0]
    checks = []
    for c, w in widths.items():
        checks.append((c, F.char_length(F.col(c)) > w, "too_long"))
    for c in non_negative:
        checks.append((c, F.col(c) < 0, "negative"))
    for c in at_least_one:
        checks.append((c, F.col(c) < 1, "below_one"))
    if not checks:
        raise ValueError("no domain rules given")
    found = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(c).alias("column_name"), _as_text(F.col(c)).alias("value"),
                              F.lit(rule).alias("rule")))
        for c, cond, rule in checks
    ]))
    return (
        df.select(F.col(row_id).alias("row_id"), F.explode(found).alias("v"))
        .select(F.lit(table_name).alias("table_name"), "v.column_name", "row_id", "v.value", "v.rule")
        .distinct()
    )


def basket_sizes(items: DataFrame) -> DataFrame:
    """Orders by number of item rows and of distinct products."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("product_id").alias("n_distinct_products"),
    )
    return per_order.groupBy("n_items", "n_distinct_products").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
