"""Credit for orders, shared out among the paid campaigns that brought the visitor.

An order's path is every session of its visitor up to the one that ordered.  No session is
joined with the sessions before it: a paid session's credit is a running total over
the orders that follow.  Totals run within slices of a visitor's sessions first and across
the slices after, so a crawler's sessions need not fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.sources.tables import Tables

SLICE = 10_000  # paid sessions of one visitor whose credit is added up together
MONEY = "decimal(16,2)"


def _running_totals(rows: DataFrame, order: list[Column], slices: Column, **values: Column) -> DataFrame:
    """Add the total of each of ``values`` over a visitor's rows up to the current one.

    Rows count in the order of their ``slice``, by ``slices``, and by ``order`` within it.
    """
    within = Window.partitionBy("user_id", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy(slices).rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("user_id", "slice").agg(*(F.sum(v).alias(f"_{k}") for k, v in values.items()))
    earlier = earlier.select("user_id", "slice", *(F.sum(f"_{k}").over(before).alias(f"_{k}") for k in values))
    own = rows.withColumns({k: F.sum(v).over(within) for k, v in values.items()}).join(earlier, ["user_id", "slice"])
    return own.withColumns({k: F.col(k) + F.coalesce(F.col(f"_{k}"), F.lit(0)) for k in values}).drop(*(f"_{k}" for k in values))


def campaign_attribution(sessions: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue credited to the first, the last and in equal parts to all paid sessions of the path.

    Orders without a paid session before them are credited to the row with NULL source and
    campaign; so all three ways have the same totals.  A blank campaign reads as NULL.
    Orders whose session is unknown are left out.
    """
    values = items.groupBy("order_id").agg(F.sum("price_usd").alias("value"))
    bought = orders.select("order_id", "website_session_id").join(values, "order_id", "left").groupBy("website_session_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("revenue"))
    visits = sessions.select(
        "user_id", "website_session_id", "created_at", F.date_trunc("month", "created_at").alias("slice"),
        F.nullif("utm_source", F.lit("")).alias("utm_source"), F.nullif("utm_campaign", F.lit("")).alias("utm_campaign"))
    paid = F.col("utm_source").isNotNull()
    visits = _running_totals(visits, [F.col("created_at"), F.col("website_session_id")], F.col("slice"), place=paid.cast("long"))

    # One row for each paid session, with the orders made before the next one.
    steps = visits.join(bought, "website_session_id", "left").groupBy("user_id", "place").agg(
        F.max(F.when(paid, F.struct("utm_source", "utm_campaign"))).alias("campaign"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("last_orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("last_revenue"))
    place = F.col("place")
    reached = _running_totals(
        steps.where(place > 0).withColumn("slice", F.floor(place / SLICE)), [F.desc("place")], F.desc("slice"),
        orders=F.col("last_orders"), revenue=F.col("last_revenue"),
        shared_orders=F.col("last_orders") / place, shared_revenue=F.col("last_revenue").cast("double") / place)
    credit = reached.select(
        "campaign.*", F.when(place == 1, F.col("orders")).alias("first_orders"), "last_orders", "shared_orders",
        F.when(place == 1, F.col("revenue")).alias("first_revenue"), "last_revenue", "shared_revenue")
    unpaid = steps.where(place == 0).select(
        "campaign.*", F.col("last_orders").alias("first_orders"), "last_orders", F.col("last_orders").cast("double").alias("shared_orders"),
        F.col("last_revenue").alias("first_revenue"), "last_revenue", F.col("last_revenue").cast("double").alias("shared_revenue"))
    totals = credit.unionByName(unpaid).groupBy("utm_source", "utm_campaign").agg(
        *(F.coalesce(F.sum(f"{way}_orders"), F.lit(0)).alias(f"{way}_orders") for way in ("first", "last", "shared")),
        *(F.coalesce(F.sum(f"{way}_revenue"), F.lit(0)).cast("double" if way == "shared" else MONEY).alias(f"{way}_revenue_usd")
          for way in ("first", "last", "shared")))
    return totals.where("shared_orders > 0")


def campaign_attribution_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit of every campaign for all orders."""
    t = Tables(spark, tables_dir)
    return campaign_attribution(t.website_sessions, t.shop_orders, t.order_items)


# Reference SQL (DuckDB): every order beside its whole path.
CAMPAIGN_ATTRIBUTION_SQL = """
WITH bought AS (
  SELECT o.order_id, s.user_id, s.created_at, s.website_session_id,
    coalesce((SELECT sum(price_usd) FROM order_items i WHERE i.order_id = o.order_id), 0) AS value
  FROM shop_orders o JOIN website_sessions s USING (website_session_id)
),
paths AS (
  SELECT b.order_id, b.value, s.utm_source, nullif(s.utm_campaign, '') AS utm_campaign,
    row_number() OVER (PARTITION BY b.order_id ORDER BY s.created_at, s.website_session_id) AS place,
    count(*) OVER (PARTITION BY b.order_id) AS n
  FROM bought b JOIN website_sessions s ON s.user_id = b.user_id AND s.utm_source <> ''
    AND (s.created_at, s.website_session_id) <= (b.created_at, b.website_session_id)
),
credited AS (
  SELECT * FROM paths
  UNION ALL SELECT order_id, value, NULL, NULL, 1, 1 FROM bought WHERE order_id NOT IN (SELECT order_id FROM paths)
)
SELECT utm_source, utm_campaign,
  count(*) FILTER (WHERE place = 1) AS first_orders, count(*) FILTER (WHERE place = n) AS last_orders,
  sum(1.0::DOUBLE / n) AS shared_orders,
  CAST(coalesce(sum(value) FILTER (WHERE place = 1), 0) AS DECIMAL(16,2)) AS first_revenue_usd,
  CAST(coalesce(sum(value) FILTER (WHERE place = n), 0) AS DECIMAL(16,2)) AS last_revenue_usd,
  sum(value::DOUBLE / n) AS shared_revenue_usd
FROM credited GROUP BY utm_source, utm_campaign"""
