"""The sales fact from three feeds - orders, items and refunds - that arrive in any order.

Every row that arrives is kept by feed and batch.  A batch then brings together
what belongs together, if at least one side is new: its items with all orders so
far, its orders with all items so far, and refunds with items in the same way.  So
an item waits for its order, and a refund for its item, without being copied from
batch to batch.  Rows that have met are placed by the order's month and slot, and
the buckets of the fact they touch are built again.

Of the rows kept from earlier batches, only files whose keys overlap those of the
batch are read.  All steps add the same rows again if a batch is repeated, and
readers drop exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.functions import calendar as cal
from clickledger.plans.sales import build_sales_performance
from clickledger.sources.tables import SCHEMAS
from clickledger.streaming.buckets import BUCKET, MONTH, MOST_ROWS, SLOTS, BucketStore, bucket_of
from clickledger.streaming.upkeep import (
    BATCH, ORDER_TS, keep_buckets, land_rows, make_dir, path_exists, read_feed, read_parts, read_sales_fact,
    touched_partitions, with_place,
)

FEEDS = {"orders": "shop_orders", "items": "order_items", "refunds": "order_item_refunds"}
KEYS = {"orders": "order_id", "items": "order_item_id", "refunds": "order_item_id"}
PLACED = {
    "items": T.StructType([*SCHEMAS["order_items"].fields, T.StructField(ORDER_TS, T.TimestampNTZType())]),
    "refunds": SCHEMAS["order_item_refunds"],
}


def near(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """``rows`` whose key lies between the least and the greatest of ``others``; files outside are not read."""
    least, greatest = others.agg(F.min(key), F.max(key)).first()
    return rows.where(F.col(key).between(least, greatest) if least is not None else F.lit(False))


def meet(new: DataFrame, every: DataFrame, new_others: DataFrame, every_other: DataFrame, key: str) -> DataFrame:
    """Rows joined to the others of equal ``key``, where at least one of the two is new."""
    return new.join(near(every_other, new, key), key).unionByName(near(every, new_others, key).join(new_others, key))


class SalesFromFeeds:
    """Keeps ``<root>/fact`` equal to the sales fact over all that has arrived and met."""

    def __init__(self, spark: SparkSession, products: DataFrame, root: str, buckets: int = SLOTS, most_rows: int = MOST_ROWS):
        keep_buckets(spark, root, buckets)
        self.spark = spark
        self.products = products
        self.root = root
        self.buckets = buckets
        self.fact = BucketStore(spark, f"{root}/fact", buckets, most_rows)

    def _arrived(self, feed: str) -> DataFrame:
        """All rows of a feed, with the batch each came in."""
        path = f"{self.root}/arrived/{feed}"
        schema = T.StructType([*SCHEMAS[FEEDS[feed]].fields, T.StructField(BATCH, T.LongType())])
        return self._read(path, schema)

    def _placed(self, kind: str) -> DataFrame:
        return self._read(f"{self.root}/placed/{kind}", with_place(PLACED[kind], batch=True))

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch: rows with one of the columns ``orders``, ``items`` and ``refunds`` filled."""
        is_new = F.col(BATCH) == batch_id
        for feed, key in KEYS.items():
            rows = batch.where(F.col(feed).isNotNull()).select(f"{feed}.*").withColumn(BATCH, F.lit(batch_id).cast("long"))
            rows.sortWithinPartitions(key).write.mode("append").partitionBy(BATCH).parquet(f"{self.root}/arrived/{feed}")

        orders = self._arrived("orders").select(
            "order_id", F.col("created_at").alias(ORDER_TS), cal.month_end(F.col("created_at")).alias(MONTH),
            bucket_of(F.col("order_id"), self.buckets).alias(BUCKET), BATCH)
        self._place("items", orders, "order_id", batch_id)
        items = self._placed("items").select("order_item_id", MONTH, BUCKET, BATCH)
        self._place("refunds", items, "order_item_id", batch_id)

        touched = [self._placed(kind).where(is_new).select(MONTH, BUCKET) for kind in PLACED]
        parts = touched_partitions(touched[0].unionByName(touched[1]))
        if not parts.isEmpty():
            self._rebuild(self.fact.cover(parts))

    def _place(self, kind: str, others: DataFrame, key: str, batch_id: int) -> None:
        """Land the rows of a feed that meet what they waited for, at its place in the fact."""
        rows, is_new = self._arrived(kind), F.col(BATCH) == batch_id
        met = meet(rows.where(is_new).drop(BATCH), rows.drop(BATCH), others.where(is_new).drop(BATCH), others.drop(BATCH), key)
        land_rows(met.select(*PLACED[kind].names, MONTH, BUCKET).distinct(), f"{self.root}/placed/{kind}", batch_id)

    def _rebuild(self, parts: DataFrame) -> None:
        items, refunds = (
            read_parts(self.spark, f"{self.root}/placed/{kind}", PLACED[kind], parts, batch=True).drop(MONTH, BUCKET).distinct()
            if path_exists(self.spark, f"{self.root}/placed/{kind}") else self.spark.createDataFrame([], PLACED[kind])
            for kind in PLACED)
        orders = items.select("order_id", F.col(ORDER_TS).alias("created_at")).distinct()
        fact = build_sales_performance(items, orders, self.products, refunds)
        self.fact.replace(fact.withColumn(MONTH, F.col("order_created_at_mth_end_dt")).withColumn(
            BUCKET, bucket_of(F.col("order_id"), self.buckets)), parts)


def one_feed(rows: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed in the shape in which all feeds are read together."""
    return rows.select(*[
        (F.struct(*SCHEMAS[table].names) if name == feed else F.lit(None).cast(SCHEMAS[table])).alias(name)
        for name, table in FEEDS.items()])


def maintain_sales_from_feeds(
    spark: SparkSession, feed_dirs: dict[str, str], products: DataFrame, root: str, buckets: int = SLOTS,
    most_rows: int = MOST_ROWS, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every file now in the folders of ``orders``, ``items`` and ``refunds``, then return the fact.

    A later call goes on where this one ended; the fact doesn't depend on how the
    rows are split, ordered or mixed.  Items without an order and refunds without
    an item give no row until these arrive.
    """
    job, feeds = SalesFromFeeds(spark, products, root, buckets, most_rows), None
    for feed, table in FEEDS.items():
        make_dir(spark, feed_dirs[feed])
        rows = one_feed(read_feed(spark, feed_dirs[feed], SCHEMAS[table], max_files_per_trigger), feed)
        feeds = rows if feeds is None else feeds.unionByName(rows)
    feeds.writeStream.foreachBatch(job.handle).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return read_sales_fact(spark, f"{root}/fact")
