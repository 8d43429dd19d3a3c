"""Upkeep jobs that start again after an interruption or with other settings."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from clickledger.plans.traffic import build_website_activity
from clickledger.sources.store import Warehouse
from clickledger.streaming import upkeep
from clickledger.streaming.buckets import BucketStore
from tests.builders import session_case
from tests.compare import rows_of_spark


def test_interrupted_seed_is_finished_at_the_next_start(spark, monkeypatch):
    sessions, views, orders = session_case(spark)
    root = tempfile.mkdtemp(prefix="seed-")

    def start():
        layout = upkeep.Layout(root)
        landing = upkeep.ItemLanding(spark, orders, layout, 2)
        upkeep.ActivityFromItems(spark, landing, sessions, views, layout, f"{root}/fact", 2).seed()

    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("made up for the test")

        broken.setattr(upkeep, "overwrite_partitions", fail)
        with pytest.raises(OSError):
            start()
    start()
    want = build_website_activity(sessions, views, orders.limit(0))
    assert rows_of_spark(upkeep.read_activity_fact(spark, f"{root}/fact")) == rows_of_spark(want)


def test_another_number_of_buckets_is_refused(spark):
    root = tempfile.mkdtemp(prefix="buckets-")
    upkeep.keep_buckets(spark, root, 4)
    upkeep.keep_buckets(spark, root, 4)
    with pytest.raises(ValueError):
        upkeep.keep_buckets(spark, root, 8)


def test_many_touched_partitions(spark):
    day = dt.date(2015, 1, 31)
    rows = spark.range(40_000).select("id", F.lit(day).alias(upkeep.MONTH), F.col("id").cast("int").alias(upkeep.BUCKET))
    assert upkeep.in_partitions(rows, upkeep.touched_partitions(rows.where("id % 2 = 0"))).count() == 20_000


def test_tables_committed_together_change_together(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="commit-"))
    old = {name: wh.stage(spark.range(1), name) for name in "ab"}
    wh.commit(old)
    new = {name: wh.stage(spark.range(2), name) for name in "ab"}
    assert {wh.current_version(n) for n in "ab"} == set(old.values())
    wh.commit(new)
    assert [wh.read(n).count() for n in "ab"] == [2, 2]
    wh.replace(spark.range(3), "a")
    assert [wh.read(n).count() for n in "ab"] == [3, 2]


def test_a_fact_begins_with_the_files_of_its_seed(spark):
    sessions, views, orders = session_case(spark)
    root = tempfile.mkdtemp(prefix="seed-files-")
    layout = upkeep.Layout(root)
    landing = upkeep.ItemLanding(spark, orders, layout, 2)
    upkeep.ActivityFromItems(spark, landing, sessions, views, layout, f"{root}/fact", 2).seed()
    want = build_website_activity(sessions, views, orders.limit(0))
    assert rows_of_spark(upkeep.read_activity_fact(spark, f"{root}/fact")) == rows_of_spark(want)
    assert not glob.glob(f"{root}/fact/**/*.parquet", recursive=True)


def test_rows_of_many_months_find_their_buckets_without_a_shuffle(spark):
    store = BucketStore(spark, tempfile.mkdtemp(prefix="months-"))
    days = spark.range(40).select(F.last_day(F.add_months(F.lit(dt.date(2012, 1, 1)), F.col("id").cast("int"))).alias(upkeep.MONTH),
                                  F.lit(0).alias(upkeep.BUCKET))
    joined = upkeep.in_partitions(days, store.cover(days))
    assert joined.count() == 40
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
