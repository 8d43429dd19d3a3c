"""Stream upkeep: any batch split, replays, restarts and late parents give the batch fact."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clickledger.plans.sales import build_sales_performance
from clickledger.plans.traffic import build_website_activity
from clickledger.sources.tables import SCHEMAS
from clickledger.streaming import daily, upkeep
from tests.builders import basket_case, session_case
from tests.compare import rows_of_spark


def list_markers(fact):
    """One marker for each time that buckets of the fact were replaced."""
    return [n for n in os.listdir(f"{fact}/_commits") if not n.startswith(".")]


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_items_fed_one_at_a_time_in_reverse(spark):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="upkeep-")
    ids = sorted(r.order_item_id for r in items.select("order_item_id").collect())
    for i in reversed(ids):
        items.where(F.col("order_item_id") == i).write.parquet(f"{root}/feed/item-{i:03d}")
    fact = upkeep.maintain_sales(
        spark, f"{root}/feed", orders, products, refunds, f"{root}/job", max_files_per_trigger=1)
    assert fact.count() == 12
    _same(fact, build_sales_performance(items, orders, products, refunds))


def test_replayed_batch_adds_nothing(spark):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="replay-")
    layout = upkeep.Layout(root)
    landing = upkeep.ItemLanding(spark, orders, layout, 2)
    sales = upkeep.SalesFromItems(landing, products, refunds, f"{root}/fact")
    first = items.where(F.col("order_id") <= 3)
    second = items.where(F.col("order_id") > 3)
    for batch_id, batch in [(0, first), (1, second), (1, second), (0, first)]:
        sales.rebuild(upkeep.touched_partitions(landing.land(batch, batch_id)))
    _same(upkeep.read_sales_fact(spark, f"{root}/fact"),
          build_sales_performance(items, orders, products, refunds))


def test_items_wait_for_their_order(spark):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="pending-")
    layout = upkeep.Layout(root)
    early = upkeep.ItemLanding(spark, orders.where(F.col("order_id") != 4), layout, 2)
    sales = upkeep.SalesFromItems(early, products, refunds, f"{root}/fact")
    sales.rebuild(upkeep.touched_partitions(early.land(items, 0)))
    assert upkeep.read_sales_fact(spark, f"{root}/fact").where("order_id = 4").count() == 0
    late = upkeep.ItemLanding(spark, orders, layout, 2)
    sales = upkeep.SalesFromItems(late, products, refunds, f"{root}/fact")
    nothing_new = items.where(F.lit(False))
    sales.rebuild(upkeep.touched_partitions(late.land(nothing_new, 1)))
    _same(upkeep.read_sales_fact(spark, f"{root}/fact"),
          build_sales_performance(items, orders, products, refunds))


def test_restart_resumes_from_checkpoint(spark):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="restart-")
    items.where("order_id % 2 = 0").write.parquet(f"{root}/feed/a")
    others = (orders, products, refunds, f"{root}/job")
    upkeep.maintain_sales(spark, f"{root}/feed", *others, max_files_per_trigger=1)
    items.where("order_id % 2 = 1").write.parquet(f"{root}/feed/b")
    fact = upkeep.maintain_sales(spark, f"{root}/feed", *others, max_files_per_trigger=1)
    _same(fact, build_sales_performance(items, orders, products, refunds))


def test_refund_feed_updates_refund_columns(spark):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="refunds-")
    refunds.write.parquet(f"{root}/feed/r")
    fact = upkeep.maintain_refunds(
        spark, f"{root}/feed", items, orders, products, f"{root}/job", max_files_per_trigger=1)
    _same(fact, build_sales_performance(items, orders, products, refunds))


def test_pageview_feed_with_late_and_copied_views(spark):
    sessions, views, orders = session_case(spark)
    root = tempfile.mkdtemp(prefix="views-")
    views.where("website_pageview_id >= 4").write.parquet(f"{root}/feed/1")
    views.write.parquet(f"{root}/feed/2")  # every view again, as re-delivered copies
    fact = upkeep.maintain_activity_from_pageviews(
        spark, f"{root}/feed", sessions, orders, f"{root}/job", max_files_per_trigger=1)
    _same(fact, build_website_activity(sessions, views, orders))


def test_all_files_that_have_arrived_are_one_batch(spark):
    sessions, views, orders = session_case(spark)
    root = tempfile.mkdtemp(prefix="files-")
    for i in range(3):
        views.where(F.col("website_pageview_id") % 3 == i).write.parquet(f"{root}/feed/{i}")
    fact = upkeep.maintain_activity_from_pageviews(spark, f"{root}/feed", sessions, orders, f"{root}/job")
    _same(fact, build_website_activity(sessions, views, orders))
    assert len(list_markers(f"{root}/job/fact")) == 1


def test_activity_gains_orders_as_items_arrive(spark):
    sessions, views, orders = session_case(spark)
    items = spark.createDataFrame(
        [(1, orders.first().created_at, 10, 1, None, None)], SCHEMAS["order_items"]
    )
    root = tempfile.mkdtemp(prefix="activity-")
    items.write.parquet(f"{root}/feed/1")
    fact = upkeep.maintain_activity(spark, f"{root}/feed", orders, sessions, views, f"{root}/job")
    _same(fact, build_website_activity(sessions, views, orders))


def test_daily_counts_survive_a_restart(spark):
    sessions, _, _ = session_case(spark)
    root = tempfile.mkdtemp(prefix="daily-")
    sessions.where("website_session_id <= 2").write.parquet(f"{root}/feed/1")
    daily.daily_traffic(spark, f"{root}/feed", f"{root}/job", max_files_per_trigger=1)
    sessions.where("website_session_id > 2").write.parquet(f"{root}/feed/2")
    got = daily.daily_traffic(spark, f"{root}/feed", f"{root}/job", max_files_per_trigger=1)
    _same(got, daily.daily_traffic_counts(sessions))


def test_daily_counts_take_all_files_in_one_batch(spark):
    sessions, _, _ = session_case(spark)
    root = tempfile.mkdtemp(prefix="daily-files-")
    for i in range(3):
        sessions.where(F.col("website_session_id") % 3 == i).write.parquet(f"{root}/feed/{i}")
    _same(daily.daily_traffic(spark, f"{root}/feed", f"{root}/job"), daily.daily_traffic_counts(sessions))
    assert len(list_markers(f"{root}/job/tables")) == 1


def test_warehouse_log_is_exactly_once_under_replay(spark):
    items, orders, products, refunds = basket_case(spark)
    sessions, views, _ = session_case(spark)
    root = tempfile.mkdtemp(prefix="warehouse-")
    job = upkeep.WarehouseUpkeep(spark, orders, products, refunds, sessions, views, root, 2)
    first = items.where("order_id <= 2")
    second = items.where("order_id > 2")
    for batch_id, batch in [(0, first), (1, second), (1, second)]:
        job.handle(batch, batch_id)
    log = upkeep.read_upkeep_log(spark, root)
    assert log.count() == 2 * items.count()
    assert log.where(F.col("message").endswith(": 4")).count() == 2 * 4
    _same(job.sales_fact(), build_sales_performance(items, orders, products, refunds))
