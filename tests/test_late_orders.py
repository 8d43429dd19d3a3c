"""Orders, items and refunds in any order; batches that run again; buckets that fill up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from clickledger.plans.sales import build_sales_performance
from clickledger.streaming import late_orders, upkeep
from clickledger.streaming.buckets import BUCKET, MONTH, BucketStore, bucket_of
from tests.builders import basket_case
from tests.compare import rows_of_spark


def test_any_mix_of_feeds_and_repeated_batches(spark):
    items, orders, products, refunds = basket_case(spark)
    job = late_orders.SalesFromFeeds(spark, products, tempfile.mkdtemp(prefix="mix-"), 8, most_rows=3)
    feeds = {"orders": (orders, "order_id"), "items": (items, "order_item_id"), "refunds": (refunds, "order_item_refund_id")}
    rng = random.Random(5)
    batch_of = {name: {r[0]: rng.randrange(4) for r in rows.select(key).collect()} for name, (rows, key) in feeds.items()}
    for batch_id in (0, 1, 1, 2, 0, 3):
        batch = None
        for name, (rows, key) in feeds.items():
            part = late_orders.one_feed(rows.where(F.col(key).isin([k for k, b in batch_of[name].items() if b == batch_id])), name)
            batch = part if batch is None else batch.unionByName(part)
        job.handle(batch, batch_id)
    want = build_sales_performance(items, orders, products, refunds)
    assert rows_of_spark(upkeep.read_sales_fact(spark, f"{job.root}/fact")) == rows_of_spark(want)


def test_items_and_refunds_wait_over_a_restart(spark):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="late-")
    feeds = {name: f"{root}/{name}" for name in late_orders.FEEDS}
    refunds.write.parquet(f"{feeds['refunds']}/1")
    items.write.parquet(f"{feeds['items']}/1")
    job = {"root": f"{root}/job", "max_files_per_trigger": 1}
    assert late_orders.maintain_sales_from_feeds(spark, feeds, products, **job).count() == 0
    orders.where("order_id != 4").write.parquet(f"{feeds['orders']}/1")
    got = late_orders.maintain_sales_from_feeds(spark, feeds, products, **job)
    assert rows_of_spark(got) == rows_of_spark(build_sales_performance(items, orders.where("order_id != 4"), products, refunds))


def test_all_files_of_the_three_feeds_are_one_batch(spark):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="one-batch-")
    feeds = {name: f"{root}/{name}" for name in late_orders.FEEDS}
    for i in range(2):
        items.where(F.col("order_item_id") % 2 == i).write.parquet(f"{feeds['items']}/{i}")
        orders.where(F.col("order_id") % 2 == i).write.parquet(f"{feeds['orders']}/{i}")
    refunds.write.parquet(f"{feeds['refunds']}/1")
    got = late_orders.maintain_sales_from_feeds(spark, feeds, products, f"{root}/job")
    assert rows_of_spark(got) == rows_of_spark(build_sales_performance(items, orders, products, refunds))
    assert upkeep.list_batches(spark, f"{root}/job/arrived/items") == [0]


def test_a_finished_batch_runs_again_under_its_number(spark):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="again-")
    items.where("order_item_id % 2 = 0").coalesce(1).write.parquet(f"{root}/feed/1")
    others = (orders, products, refunds, f"{root}/job")
    upkeep.maintain_sales(spark, f"{root}/feed", *others)
    items.where("order_item_id % 2 = 1").coalesce(1).write.parquet(f"{root}/feed/2")
    upkeep.maintain_sales(spark, f"{root}/feed", *others)
    want = rows_of_spark(build_sales_performance(items, orders, products, refunds))
    assert rows_of_spark(upkeep.repeat_sales_batch(spark, 0, *others)) == want


def test_full_buckets_split_and_others_stay(spark):
    store = BucketStore(spark, tempfile.mkdtemp(prefix="buckets-"), slots=64, most_rows=100)
    month = F.lit(dt.date(2015, 1, 31)).alias(MONTH)

    def put(last):
        """Put all rows up to ``last`` in the buckets that the newest of them touch."""
        rows = spark.range(last).select("id", month, bucket_of(F.col("id"), 64).alias(BUCKET))
        new = rows.where(F.col("id") >= last - 1)
        cover = store.cover(new.select(MONTH, BUCKET).distinct())
        store.replace(rows.join(cover.select(BUCKET), BUCKET, "left_semi").select("id", MONTH, BUCKET), cover)
        return store.directory()

    before = put(2000)
    assert len(before) == 1
    split = put(2001)
    assert 20 <= len(split) <= 64 and max(n for _, n, _ in split.values()) < 400
    after = put(2002)
    written = [key for key, bucket in after.items() if bucket[2] != split.get(key, ("",) * 3)[2]]
    assert len(after) >= len(split) and len(written) <= 4
    assert sorted(r.id for r in store.read(spark.range(0).schema).collect()) == list(range(2002))
