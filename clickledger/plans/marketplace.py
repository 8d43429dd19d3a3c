"""Marketplace jobs: order lines, delivery lateness and order-value quantiles.

Customer state is heavily skewed (one state holds a large share of all
customers), so per-state measures use aggregates that merge partial results
(sums, counts, mergeable quantile sketches) rather than collecting a state's
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.numeric import exact_mean, ratio
from clickledger.functions.sqltext import half_up
from clickledger.sources.tables import Tables

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def order_lines(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order line with its price, the customer's place and purchase time."""
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    c = customers.select("customer_id", "customer_city", "customer_state")
    return items.join(o, "order_id").join(c, "customer_id").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "customer_city", "customer_state", "order_purchase_timestamp",
    )


def delivery_lateness(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state and purchase month: delivered orders, late ones and mean days."""
    delivered = orders.where(
        (F.col("order_status") == F.lit("delivered"))
        & F.col("order_delivered_customer_date").isNotNull()
    )
    rows = delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp"))
    g = rows.groupBy(
        "customer_state", F.last_day(F.to_date("order_purchase_timestamp")).alias("purchase_month")
    ).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(late).alias("n_late"),
        F.sum(days).alias("_days"),
    )
    return g.select(
        "customer_state", "purchase_month", "n_delivered", "n_late",
        ratio(F.col("n_late"), F.col("n_delivered"), 4).alias("late_rate"),
        exact_mean(F.col("_days"), F.col("n_delivered"), 4, 14).alias("avg_delivery_days"),
    )


def order_value_quantiles(
    orders: DataFrame, items: DataFrame, customers: DataFrame,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per state."""
    values = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("value")
    )
    rows = (
        values.join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    g = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "customer_state", "n_orders",
        F.col("q")[0].cast("decimal(20,2)").alias("p50_value"),
        F.col("q")[1].cast("decimal(20,2)").alias("p90_value"),
        F.col("q")[2].cast("decimal(20,2)").alias("p99_value"),
    )


def city_demand(orders: DataFrame, items: DataFrame, customers: DataFrame, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Buyers, orders and revenue per state and city, with cities that ``collation`` takes for equal as one.

    By default case and accents don't matter.  A city is shown as most of its
    customers write it.  Sums are made per spelling and person first, so a large city
    is only ever added up in parts.
    """
    price = items.groupBy("order_id").agg(F.sum("price").alias("price"))
    place = ["customer_state", "customer_city"]
    bought = orders.select("order_id", "customer_id").join(customers, "customer_id").join(price, "order_id", "left")
    accounts = bought.groupBy(*place, "customer_unique_id", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("price"))
    people = accounts.groupBy(*place, "customer_unique_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("orders").alias("orders"), F.sum("price").alias("price"))
    same = F.collate("customer_city", collation).alias("same_city")
    cities = people.groupBy("customer_state", same, "customer_unique_id").agg(F.sum("orders").alias("orders"), F.sum("price").alias("price"))
    totals = cities.groupBy("customer_state", "same_city").agg(
        F.count(F.lit(1)).alias("n_people"), F.sum("orders").alias("n_orders"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(19,2)").alias("revenue"))
    spelled = people.groupBy(*place).agg(F.sum("accounts").alias("accounts")).groupBy("customer_state", same).agg(
        F.min(F.struct((-F.col("accounts")).alias("fewest"), "customer_city"))["customer_city"].alias("city"))
    matches = totals["customer_state"].eqNullSafe(spelled["customer_state"]) & totals["same_city"].eqNullSafe(spelled["same_city"])
    return totals.join(spelled, matches).select(totals["customer_state"], "city", "n_people", "n_orders", "revenue")


def marketplace_order_lines_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to their order and customer."""
    t = Tables(spark, tables_dir)
    return order_lines(t.mp_orders, t.mp_order_items, t.mp_customers)


def marketplace_delivery_lateness_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and late orders per state and purchase month."""
    t = Tables(spark, tables_dir)
    return delivery_lateness(t.mp_orders, t.mp_customers)


def approx_order_value_quantiles_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate order-value quantiles per customer state."""
    t = Tables(spark, tables_dir)
    return order_value_quantiles(t.mp_orders, t.mp_order_items, t.mp_customers)


def marketplace_city_demand_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, orders and revenue per city, however its name is spelled."""
    t = Tables(spark, tables_dir)
    return city_demand(t.mp_orders, t.mp_order_items, t.mp_customers)


# Reference SQL (DuckDB) for the exact marketplace queries.
MARKETPLACE_CITY_DEMAND_SQL = """
WITH bought AS (
  SELECT c.customer_state, c.customer_city, strip_accents(lower(c.customer_city)) AS same_city,
    c.customer_id, c.customer_unique_id, o.order_id,
    (SELECT sum(i.price) FROM mp_order_items i WHERE i.order_id = o.order_id) AS price
  FROM mp_orders o JOIN mp_customers c ON c.customer_id = o.customer_id
),
spelled AS (
  SELECT customer_state, same_city, customer_city, row_number() OVER (
    PARTITION BY customer_state, same_city ORDER BY count(DISTINCT customer_id) DESC, customer_city) AS place
  FROM bought GROUP BY customer_state, same_city, customer_city
)
SELECT b.customer_state, s.customer_city AS city, count(DISTINCT b.customer_unique_id) AS n_people,
  count(*) AS n_orders, CAST(coalesce(sum(b.price), 0) AS DECIMAL(19,2)) AS revenue
FROM bought b JOIN spelled s ON s.place = 1 AND s.customer_state IS NOT DISTINCT FROM b.customer_state
  AND s.same_city IS NOT DISTINCT FROM b.same_city
GROUP BY b.customer_state, b.same_city, s.customer_city"""
MARKETPLACE_ORDER_LINES_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
  c.customer_city, c.customer_state, o.order_purchase_timestamp
FROM mp_order_items i
JOIN mp_orders o ON o.order_id = i.order_id
JOIN mp_customers c ON c.customer_id = o.customer_id"""
MARKETPLACE_DELIVERY_LATENESS_SQL = f"""
SELECT c.customer_state, last_day(CAST(o.order_purchase_timestamp AS DATE)) AS purchase_month,
  count(*) AS n_delivered,
  count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                         > CAST(o.order_estimated_delivery_date AS DATE)) AS n_late,
  {half_up('''count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                         > CAST(o.order_estimated_delivery_date AS DATE))''', "count(*)", 4)} AS late_rate,
  {half_up('''sum(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                            CAST(o.order_delivered_customer_date AS DATE)))''', "count(*)", 4, 14)}
    AS avg_delivery_days
FROM mp_orders o JOIN mp_customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY ALL"""
