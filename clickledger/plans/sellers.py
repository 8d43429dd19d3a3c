"""Marketplace sellers rated by sales, late deliveries and reviews.

Lines and reviews are summed per order before they meet, so every order counts
once for each of its sellers and a large seller is only ever added up in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.numeric import exact_mean, ratio
from clickledger.functions.sqltext import half_up
from clickledger.sources.tables import Tables


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per seller; rates are NULL for a seller without deliveries or reviews.

    An order shared by sellers counts for each.  Repeated copies of a review count once.
    """
    sold = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight")
    )
    arrived = F.col("order_delivered_customer_date")
    delivered = orders.where((F.col("order_status") == "delivered") & arrived.isNotNull()).select(
        "order_id", (F.to_date(arrived) > F.to_date("order_estimated_delivery_date")).alias("late")
    )
    scored = (
        reviews.where("review_score IS NOT NULL").dropDuplicates(["review_id", "order_id"])
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"))
    )
    total = (
        sold.join(delivered.withColumn("arrived", F.lit(1)), "order_id", "left").join(scored, "order_id", "left")
        .groupBy("seller_id").agg(
            F.sum("lines").alias("n_lines"), F.count(F.lit(1)).alias("n_orders"),
            F.sum("price").alias("price"), F.sum("freight").alias("freight"),
            F.count("arrived").alias("n_delivered"), F.count_if("late").alias("n_late"),
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("n_reviews"), F.sum("score").alias("score"),
        )
    )
    return total.select(
        "seller_id", "n_lines", "n_orders",
        F.coalesce("price", F.lit(0)).cast("decimal(19,2)").alias("revenue"),
        F.coalesce("freight", F.lit(0)).cast("decimal(19,2)").alias("freight"),
        "n_delivered", "n_late", ratio(F.col("n_late"), F.col("n_delivered"), 4).alias("late_rate"),
        "n_reviews", exact_mean(F.col("score"), F.col("n_reviews"), 4, 10).alias("avg_review_score"),
    )


def seller_scorecard_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, lateness and review score of every seller."""
    t = Tables(spark, tables_dir)
    return seller_scorecard(t.mp_order_items, t.mp_orders, t.mp_order_reviews)


# Reference SQL (DuckDB).
SELLER_SCORECARD_SQL = f"""
WITH lines AS (
  SELECT seller_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
    CAST(coalesce(sum(price), 0) AS DECIMAL(19,2)) AS revenue,
    CAST(coalesce(sum(freight_value), 0) AS DECIMAL(19,2)) AS freight
  FROM mp_order_items GROUP BY seller_id
),
sold AS (SELECT DISTINCT seller_id, order_id FROM mp_order_items),
arrived AS (
  SELECT s.seller_id, count(*) AS n_delivered,
    count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                           > CAST(o.order_estimated_delivery_date AS DATE)) AS n_late
  FROM sold s JOIN mp_orders o ON o.order_id = s.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  GROUP BY s.seller_id
),
scored AS (
  SELECT s.seller_id, count(*) AS n_reviews, sum(r.review_score) AS score
  FROM sold s JOIN (SELECT DISTINCT review_id, order_id, review_score FROM mp_order_reviews
                    WHERE review_score IS NOT NULL) r ON r.order_id = s.order_id
  GROUP BY s.seller_id
)
SELECT l.*, coalesce(a.n_delivered, 0) AS n_delivered, coalesce(a.n_late, 0) AS n_late,
  {half_up("a.n_late", "a.n_delivered", 4)} AS late_rate,
  coalesce(c.n_reviews, 0) AS n_reviews, {half_up("c.score", "c.n_reviews", 4)} AS avg_review_score
FROM lines l
LEFT JOIN arrived a ON a.seller_id IS NOT DISTINCT FROM l.seller_id
LEFT JOIN scored c ON c.seller_id IS NOT DISTINCT FROM l.seller_id"""
