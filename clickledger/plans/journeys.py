"""How visitors move, come back and pay off.

Moves between pages, retention of monthly visitor cohorts, and what each paid
campaign earns.  Rows are aggregated by session, order or visitor and month
before they meet, so neither a crawler's session nor a large campaign has to fit
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions import calendar as cal
from clickledger.functions.numeric import ratio
from clickledger.functions.sqltext import cents, half_up
from clickledger.plans.sales import build_sales_performance, sales_performance_cte
from clickledger.plans.traffic import build_website_activity, website_activity_cte
from clickledger.sources.tables import Tables


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Moves from each page to the next view of the session, or to NULL where it ends.

    Views are put in order within an hour of a session, and the hours are then
    linked by their first views: a crawler's session is spread over its hours.
    Repeated deliveries of a view count once.
    """
    views = pageviews.select("website_session_id", "website_pageview_id", "created_at", "pageview_url").distinct()
    views = views.withColumn("hour", F.date_trunc("hour", "created_at"))
    in_hour = Window.partitionBy("website_session_id", "hour").orderBy("created_at", "website_pageview_id")
    moves = views.select(
        "website_session_id", "hour", F.col("pageview_url").alias("page_url"),
        F.lead("pageview_url").over(in_hour).alias("next_in_hour"),
        F.lead("website_pageview_id").over(in_hour).isNull().alias("ends_hour"),
    )
    hours = views.groupBy("website_session_id", "hour").agg(
        F.min_by("pageview_url", F.struct("created_at", "website_pageview_id")).alias("first_url")
    )
    later = hours.select(
        "website_session_id", "hour",
        F.lead("first_url").over(Window.partitionBy("website_session_id").orderBy("hour")).alias("next_hour_url"),
    )
    per_session = (
        moves.join(later, ["website_session_id", "hour"])
        .withColumn("next_page_url", F.when(F.col("ends_hour"), F.col("next_hour_url")).otherwise(F.col("next_in_hour")))
        .groupBy("page_url", "next_page_url", "website_session_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = per_session.groupBy("page_url", "next_page_url").agg(
        F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_sessions")
    )
    from_page = F.sum("n_moves").over(Window.partitionBy("page_url"))
    return pairs.withColumn("move_share", ratio(F.col("n_moves"), from_page, 4))


def visitor_cohort_retention(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visitors and buyers of each first-visit month in every later month."""
    ordered = orders.select("website_session_id").distinct().withColumn("ordered", F.lit(1))
    months = (
        sessions.select("website_session_id", "user_id", cal.month_end(F.col("created_at")).alias("month"))
        .join(ordered, "website_session_id", "left")
        .groupBy("user_id", "month").agg(F.count("ordered").alias("orders"))
    )
    # A visitor has one row a month here, so the window stays small.
    seen = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    number = F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month")
    cohorts = seen.groupBy("cohort_month", number.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_visitors"), F.count_if(F.col("orders") > 0).alias("n_buyers")
    )
    started = F.max(F.when(F.col("months_since") == 0, F.col("n_visitors"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention_rate", ratio(F.col("n_visitors"), started, 4))


def campaign_profitability(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """Sessions, orders, revenue, margin and refunds per month and paid campaign.

    An order counts in the month of its session.  Each item counts once, however
    many refunds it has, and so does each order of a session with several landing
    views.
    """
    items = sales.groupBy("order_id", "order_item_id").agg(
        F.max("price_usd").alias("price"), F.max("margin_usd").alias("margin"), F.sum("refund_amount_usd").alias("refund")
    )
    earned = items.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in ("price", "margin", "refund")])
    campaign = [F.col("session_created_at_mth_end").alias("month_end"), "utm_source", "utm_campaign"]
    placed = activity.where(F.col("utm_source").isNotNull()).select(*campaign, "website_session_id", "order_id").distinct()
    keys = ["month_end", "utm_source", "utm_campaign"]
    sums = [F.sum(c).alias(c) for c in ("price", "margin", "refund")]
    # Most sessions have no order; with NULL as their key they would all meet in one task of the join.
    spread = F.coalesce("order_id", "website_session_id") == F.col("_order")
    with_sales = placed.join(earned.withColumnRenamed("order_id", "_order"), spread & F.col("order_id").isNotNull(), "left")
    per_session = with_sales.groupBy(*keys, "website_session_id").agg(F.count("order_id").alias("orders"), *sums)
    total = per_session.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("orders").alias("n_orders"), *sums)

    def money(name: str, digits: int):
        return F.coalesce(F.col(name), F.lit(0)).cast(f"decimal({digits},2)")

    return total.select(
        *keys, "n_sessions", "n_orders", money("price", 16).alias("revenue_usd"), money("margin", 17).alias("margin_usd"),
        money("refund", 16).alias("refund_amount_usd"), ratio(money("margin", 17), F.col("n_sessions"), 4, 17).alias("margin_per_session"),
    )


def page_transitions_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors go from each page, and where they leave."""
    return page_transitions(Tables(spark, tables_dir).website_pageviews)


def visitor_cohort_retention_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of monthly visitor cohorts."""
    t = Tables(spark, tables_dir)
    return visitor_cohort_retention(t.website_sessions, t.shop_orders)


def campaign_profitability_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each paid campaign earns per month."""
    t = Tables(spark, tables_dir)
    activity = build_website_activity(t.website_sessions, t.website_pageviews, t.shop_orders)
    return campaign_profitability(activity, build_sales_performance(t.order_items, t.shop_orders, t.products, t.order_item_refunds))


# Reference SQL (DuckDB).
PAGE_TRANSITIONS_SQL = f"""
WITH views AS (SELECT DISTINCT * FROM website_pageviews),
moves AS (
  SELECT website_session_id, pageview_url AS page_url, lead(pageview_url) OVER (
    PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) AS next_page_url
  FROM views
),
pairs AS (
  SELECT page_url, next_page_url, count(*) AS n_moves, count(DISTINCT website_session_id) AS n_sessions
  FROM moves GROUP BY ALL
),
pages AS (SELECT page_url, count(*) AS n FROM moves GROUP BY page_url)
SELECT p.*, {half_up("p.n_moves", "g.n", 4)} AS move_share
FROM pairs p JOIN pages g ON g.page_url = p.page_url"""

VISITOR_COHORT_RETENTION_SQL = f"""
WITH firsts AS (
  SELECT user_id, last_day(CAST(min(created_at) AS DATE)) AS cohort_month FROM website_sessions GROUP BY user_id
),
seen AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, CAST(s.created_at AS DATE)) AS INT) AS months_since,
    s.user_id, s.website_session_id IN (SELECT website_session_id FROM shop_orders) AS ordered
  FROM website_sessions s JOIN firsts f ON f.user_id = s.user_id
),
cohorts AS (
  SELECT cohort_month, months_since, count(DISTINCT user_id) AS n_visitors,
    count(DISTINCT user_id) FILTER (WHERE ordered) AS n_buyers
  FROM seen GROUP BY ALL
)
SELECT c.*, {half_up("c.n_visitors", "z.n_visitors", 4)} AS retention_rate
FROM cohorts c JOIN cohorts z ON z.cohort_month = c.cohort_month AND z.months_since = 0"""

CAMPAIGN_PROFITABILITY_SQL = f"""
WITH {website_activity_cte()}, {sales_performance_cte()},
paid AS (
  SELECT DISTINCT session_created_at_mth_end AS month_end, utm_source, utm_campaign, website_session_id, order_id
  FROM website_activity WHERE utm_source IS NOT NULL
),
counted AS (
  SELECT month_end, utm_source, utm_campaign, count(DISTINCT website_session_id) AS n_sessions,
    count(DISTINCT order_id) AS n_orders
  FROM paid GROUP BY ALL
),
items AS (
  SELECT p.month_end, p.utm_source, p.utm_campaign, sum(i.price_usd) AS price, sum(i.margin_usd) AS margin
  FROM paid p JOIN (SELECT DISTINCT order_id, order_item_id, price_usd, margin_usd FROM sales_performance) i
    ON i.order_id = p.order_id
  GROUP BY ALL
),
refunds AS (
  SELECT p.month_end, p.utm_source, p.utm_campaign, sum(s.refund_amount_usd) AS refund
  FROM paid p JOIN sales_performance s ON s.order_id = p.order_id GROUP BY ALL
)
SELECT c.*, CAST(coalesce(i.price, 0) AS DECIMAL(16,2)) AS revenue_usd,
  CAST(coalesce(i.margin, 0) AS DECIMAL(17,2)) AS margin_usd,
  CAST(coalesce(r.refund, 0) AS DECIMAL(16,2)) AS refund_amount_usd,
  {half_up(cents("coalesce(i.margin, 0)"), "c.n_sessions * 100", 4, 17)} AS margin_per_session
FROM counted c
LEFT JOIN items i ON i.month_end = c.month_end AND i.utm_source = c.utm_source
  AND i.utm_campaign IS NOT DISTINCT FROM c.utm_campaign
LEFT JOIN refunds r ON r.month_end = c.month_end AND r.utm_source = c.utm_source
  AND r.utm_campaign IS NOT DISTINCT FROM c.utm_campaign"""
