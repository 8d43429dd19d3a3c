"""Streaming daily counts: sessions per day and source, sales per day and product.

These are stateful Structured Streaming aggregations.  Their state lives in
the query's checkpoint, so a stop and restart neither loses nor recounts
rows.  There is no watermark: a late row still counts in its own day, which
the state can afford because a day-level key space grows by one day per day
(times sources or products), not with the data.  Each micro-batch writes the
complete, current result as a new version of a stored table, so readers
always see a consistent result and a replayed batch writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.numeric import blank_to_null
from clickledger.runtime import maybe_broadcast
from clickledger.sources.store import Warehouse
from clickledger.sources.tables import SCHEMAS
from clickledger.streaming.upkeep import read_feed

TRAFFIC_TABLE = "daily_traffic"
SALES_TABLE = "daily_sales"


def daily_traffic_counts(sessions: DataFrame) -> DataFrame:
    """Sessions and repeat sessions per day and traffic source ('' as NULL)."""
    return sessions.groupBy(
        F.to_date("created_at").alias("session_date"),
        blank_to_null(F.col("utm_source")).alias("utm_source"),
    ).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("is_repeat_session") == 1).alias("n_repeat_sessions"),
    )


def daily_sales_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, revenue, cost and margin per day and product (product must exist)."""
    catalogue = maybe_broadcast(products.select("product_id", "product_name"))
    g = items.join(catalogue, "product_id").groupBy(
        F.to_date("created_at").alias("sale_date"), "product_id", "product_name"
    ).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum("cogs_usd").alias("cogs_usd"),
    )
    return g.select(
        "sale_date", "product_id", "product_name", "n_items",
        F.col("revenue_usd").cast("decimal(16,2)").alias("revenue_usd"),
        F.col("cogs_usd").cast("decimal(16,2)").alias("cogs_usd"),
        (F.col("revenue_usd") - F.col("cogs_usd")).cast("decimal(17,2)").alias("margin_usd"),
    )


def _run_complete(spark: SparkSession, result: DataFrame, root: str, table: str) -> None:
    wh = Warehouse(spark, f"{root}/tables")

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(batch, table)

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_traffic(spark: SparkSession, feed_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the session feed; return the current daily traffic counts."""
    sessions = read_feed(spark, feed_dir, SCHEMAS["website_sessions"], max_files_per_trigger)
    _run_complete(spark, daily_traffic_counts(sessions), root, TRAFFIC_TABLE)
    return Warehouse(spark, f"{root}/tables").read(TRAFFIC_TABLE)


def daily_sales(spark: SparkSession, feed_dir: str, products: DataFrame, root: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the item feed; return the current daily sales totals."""
    items = read_feed(spark, feed_dir, SCHEMAS["order_items"], max_files_per_trigger)
    _run_complete(spark, daily_sales_totals(items, products), root, SALES_TABLE)
    return Warehouse(spark, f"{root}/tables").read(SALES_TABLE)
