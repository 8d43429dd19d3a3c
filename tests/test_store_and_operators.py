"""Stored tables, renumbering, winners and the calendar conventions."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from clickledger.functions import calendar as cal
from clickledger.operators.numbering import assign_ids
from clickledger.operators.ranking import leaders
from clickledger.sources.store import Warehouse


def test_failed_replace_keeps_the_old_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="store-"))
    wh.replace(spark.range(3).withColumnRenamed("id", "x"), "t")
    boom = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("x")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        wh.replace(boom, "t")
    assert sorted(r.x for r in wh.read("t").collect()) == [0, 1, 2]
    wh.replace(spark.range(5).withColumnRenamed("id", "x"), "t")
    assert wh.read("t").count() == 5


def test_partitioned_table_keeps_column_order(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame([(1, "a", dt.date(2014, 1, 31))], "id int, s string, m date")
    wh.replace(df, "t", partition_by="m")
    assert wh.read("t").columns == ["id", "s", "m"]


def test_assign_ids_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("k"), (F.col("id") % 3).alias("j"))
    out = assign_ids(df, ["k", "j"], start=10, num_partitions=7).collect()
    ids = sorted(r.new_id for r in out)
    assert ids == list(range(10, 10 + 5000))
    by_id = sorted(out, key=lambda r: r.new_id)
    keys = [(r.k, r.j) for r in by_id]
    assert keys == sorted(keys)


def test_leaders_keep_ties_and_skip_nulls(spark):
    df = spark.createDataFrame(
        [("m1", "a", 3), ("m1", "b", 3), ("m1", "c", 1), ("m2", "a", None), ("m3", "z", 0)],
        "g string, name string, v int",
    )
    got = sorted((r.g, r.name) for r in leaders(df, ["g"], "v").collect())
    assert got == [("m1", "a"), ("m1", "b"), ("m3", "z")]


def test_week_numbers_follow_the_sunday_rule_for_forty_years(spark):
    import duckdb

    days = spark.range(0, 14975).select(F.date_add(F.lit(dt.date(1990, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r.d: (r.w, r.s) for r in days.select("d", cal.week_sunday(F.col("d")).alias("w"),
                                               cal.week_start(F.col("d")).alias("s")).collect()}
    want = dict(
        (d, (w, s)) for d, w, s in duckdb.sql(
            "SELECT d::DATE, CAST(strftime(d, '%U') AS INT), CAST(date_trunc('week', d) AS DATE) "
            "FROM range(DATE '1990-01-01', DATE '1990-01-01' + INTERVAL 14975 DAY, INTERVAL 1 DAY) t(d)"
        ).fetchall()
    )
    assert got == want


def test_warehouse_batch_run_is_rerunnable(spark, small_dir):
    from clickledger.plans import warehouse
    from clickledger.sources.tables import Tables
    from tests.compare import rows_of_spark

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="batch-"))
    t = Tables(spark, small_dir)
    first = {r.table_name: r.n_rows for r in warehouse.run_warehouse_batch(wh, t).collect()}
    kpi = rows_of_spark(wh.read("sales_kpi_monthly"))
    second = {r.table_name: r.n_rows for r in warehouse.run_warehouse_batch(wh, t).collect()}
    assert first == second
    assert rows_of_spark(wh.read("sales_kpi_monthly")) == kpi
    assert wh.read("sales_performance").count() == first["sales_performance"]
    assert wh.read_log().count() == 6


def test_scheduled_refresh_logs_every_run(spark, small_dir):
    from clickledger.plans import warehouse
    from clickledger.sources.tables import Tables
    from tests.compare import rows_of_spark

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="schedule-"))
    t = Tables(spark, small_dir)
    at = [dt.datetime(2015, 4, 1, 0, m) for m in range(3)]
    warehouse.scheduled_refresh(wh, t, [("cross_sell_yearly", at[0])])
    first = rows_of_spark(wh.read("cross_sell_yearly"))
    log = warehouse.scheduled_refresh(wh, t, [("cross_sell_yearly", at[1]), ("cross_sell_yearly", at[2])])
    assert rows_of_spark(wh.read("cross_sell_yearly")) == first
    assert sorted(r.processed_dttm for r in log.collect()) == at[1:]
    assert sorted(r.processed_dttm for r in wh.read_log().collect()) == at
    assert {r.message for r in log.collect()} == {
        "Scheduled event was executed for the cross_sell_yearly table."
    }


def test_a_lasting_view_follows_the_stored_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="lasting-"))
    view = "lasting_" + wh.root.rsplit("-", 1)[1]
    wh.replace(spark.range(2), "numbers")
    wh.lasting_view("numbers", view)
    other = spark.newSession()
    assert other.table(view).count() == 2
    wh.replace(spark.range(5), "numbers")
    wh.replace(spark.range(1), "others")
    assert other.table(view).count() == 5
    spark.sql(f"DROP VIEW {view}")
