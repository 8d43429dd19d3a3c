"""Small helpers: display labels, catalog tables, appends, count reconciliation, broadcast guard."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from clickledger.operators.relational import project_labels, reconcile_counts
from clickledger.runtime import maybe_broadcast, row_count_at_most
from clickledger.sources.store import append_rows, create_table


def test_project_labels_keeps_order_and_display_names(spark):
    df = spark.createDataFrame([(1, 2.5)], "n_orders bigint, margin_usd double")
    out = project_labels(df, {"margin_usd": "Margin $", "n_orders": "Number of orders"})
    assert out.columns == ["Margin $", "Number of orders"]
    assert tuple(out.first()) == (2.5, 1)


def test_create_table_and_append(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    schema = T.StructType([T.StructField("message", T.StringType()), T.StructField("n", T.LongType())])
    t = create_table(spark, "made_up_log", schema, f"{root}/log")
    assert t.count() == 0 and t.schema.fieldNames() == ["message", "n"]
    for row in (("a", 1), ("b", 2)):
        spark.createDataFrame([row], schema).write.insertInto("made_up_log")
    assert sorted(r.message for r in spark.table("made_up_log").collect()) == ["a", "b"]
    again = create_table(spark, "made_up_log", T.StructType([T.StructField("other", T.DateType())]), f"{root}/log")
    assert again.count() == 0 and again.schema.fieldNames() == ["other"]
    append_rows(spark.createDataFrame([("a", 1)], schema), f"{root}/rows")
    append_rows(spark.createDataFrame([("b", 2)], schema), f"{root}/rows")
    assert spark.read.parquet(f"{root}/rows").count() == 2
    spark.sql("DROP TABLE made_up_log")


def test_reconcile_counts(spark):
    out = reconcile_counts(spark, {"a": 3}, {"a": 5, "b": 1}).collect()
    assert sorted(tuple(r) for r in out) == [("a", 3, 5, 2), ("b", 0, 1, 1)]


def test_broadcast_only_below_the_row_limit(spark):
    small = spark.range(5)
    assert row_count_at_most(small, 5) and not row_count_at_most(small, 4)
    plan = maybe_broadcast(small, limit=10).join(spark.range(100), "id")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Broadcast" in plan
    assert maybe_broadcast(small, limit=2) is small
