"""Marts derived from the two facts.

* ``sales_kpi_monthly``: orders, margin and refund measures per month and
  product name.
* ``cross_sell_yearly``: orders and margin per year, primary product and the
  product sold alongside it.
* ``website_traffic_weekly``: paid sessions, orders, conversion and bounces
  per week and campaign, in total and by device.
* ``landing_pages_by_year``: distinct sessions per year and landing page.

Distinct counts are computed by aggregating in levels (item, then order or
session, then group) instead of several ``COUNT(DISTINCT)`` in one
aggregate: every level is a plain hash aggregate with a map-side partial
step, there is no ``Expand`` multiplying the rows, and a hot order or
session collapses before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numeric import exact_mean, ratio
from clickledger.functions.sqltext import cents, half_up
from clickledger.plans.sales import sales_performance_cte
from clickledger.plans.traffic import website_activity_cte

DEFAULT_KPI_AFTER = dt.date(2014, 2, 5)
DEFAULT_CROSS_SELL_SINCE = dt.date(2014, 2, 5)
DEFAULT_TRAFFIC_AFTER = dt.date(2014, 8, 17)
DEFAULT_EXCLUDED_SESSIONS = (1,)


def sales_kpi_monthly(sales: DataFrame, after: dt.date = DEFAULT_KPI_AFTER) -> DataFrame:
    """Monthly KPIs per product name over orders placed after ``after``."""
    keys = ["order_year", "order_month", "product_name"]
    # The month predicate is implied by the date one; it lets a fact stored by
    # month skip the earlier months' files.
    f = sales.where(
        (F.col("order_created_at_mth_end_dt") >= F.last_day(F.lit(after)))
        & (F.to_date("order_created_at_dttm") > F.lit(after))
    ).select(
        F.col("order_created_at_yr").alias("order_year"),
        F.col("order_created_at_mth_end_dt").alias("order_month"),
        "product_name", "order_id", "order_item_id", "margin_usd", "is_refunded",
        "refund_amount_usd", "price_usd",
        F.when(F.col("is_refunded") == 1, F.col("day_diff_order_refund")).alias("days"),
    )
    per_item = f.groupBy(*keys, "order_id", "order_item_id").agg(
        F.sum("margin_usd").alias("m"),
        F.sum("is_refunded").alias("r"),
        F.sum("refund_amount_usd").alias("ra"),
        F.sum("price_usd").alias("p"),
        F.sum("days").alias("d"),
        F.count("days").alias("nd"),
    )
    per_order = per_item.groupBy(*keys, "order_id").agg(
        *(F.sum(c).alias(c) for c in ("m", "r", "ra", "p", "d", "nd")),
        F.count(F.lit(1)).alias("ni"),
    )
    g = per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_orders"),
        *(F.sum(c).alias(c) for c in ("m", "r", "ra", "p", "d", "nd", "ni")),
    )
    return g.select(
        *keys,
        "n_orders",
        F.col("m").cast("decimal(17,2)").alias("margin_usd"),
        F.col("r").cast("bigint").alias("n_refunded_items"),
        F.col("ra").cast("decimal(16,2)").alias("refund_amount_usd"),
        ratio(F.col("r"), F.col("ni"), 4).alias("refund_rate"),
        ratio(F.col("ra"), F.col("p"), 6, precision=12).alias("refund_rate_usd"),
        exact_mean(F.col("d"), F.col("nd"), 4, 10).alias("avg_days_to_refund"),
    )


def cross_sell_yearly(
    sales: DataFrame, since: dt.date = DEFAULT_CROSS_SELL_SINCE
) -> DataFrame:
    """Orders and margin per year, primary product and tied product.

    An order's tied product is the lowest product id, other than the primary
    product, that occurs in exactly one fact row of the order.
    """
    f = sales.where(F.col("order_created_at_mth_end_dt") >= F.lit(since))
    per_product = f.groupBy("order_created_at_yr", "order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("product_name").alias("product_name"),
        F.min("primary_product_id").alias("primary_product_id"),
        F.min("primary_product_name").alias("primary_product_name"),
        F.sum("margin_usd").alias("margin"),
    )
    eligible = (F.col("n_rows") == 1) & (F.col("product_id") != F.col("primary_product_id"))
    per_order = per_product.groupBy("order_created_at_yr", "order_id").agg(
        F.min("primary_product_name").alias("primary_product"),
        F.min(F.when(eligible, F.struct("product_id", "product_name"))).alias("tied"),
        F.sum("margin").alias("margin"),
    )
    g = per_order.groupBy(
        F.col("order_created_at_yr").alias("year"),
        "primary_product",
        F.col("tied.product_name").alias("tied_product"),
    ).agg(F.count(F.lit(1)).alias("n_orders"), F.sum("margin").alias("margin"))
    return g.select(
        "year", "primary_product", "tied_product", "n_orders",
        F.col("margin").cast("decimal(27,2)").alias("margin_usd"),
    )


TRAFFIC_KEYS = ["year", "week_start", "utm_source", "utm_campaign"]


def _traffic_sessions(activity: DataFrame, after: dt.date) -> DataFrame:
    """Paid sessions after ``after``, one row per session with its measures."""
    a = activity.where(
        F.col("utm_source").isNotNull()
        & (F.col("session_created_at_mth_end") >= F.last_day(F.lit(after)))
        & (F.col("session_created_at_wk_start") > F.lit(after))
    )
    one_page = F.col("number_of_pages_visited") == 1
    per_order = a.groupBy(
        F.col("session_created_at_yr").alias("year"),
        F.col("session_created_at_wk_start").alias("week_start"),
        "utm_source", "utm_campaign", "website_session_id", "device_type", "order_id",
    ).agg(
        F.count_if(one_page).alias("one_page_rows"),
        F.count_if(one_page & F.col("order_id").isNull()).alias("bounced_rows"),
    )
    return per_order.groupBy(
        "year", "week_start", "utm_source", "utm_campaign", "website_session_id", "device_type",
    ).agg(
        F.count("order_id").alias("n_orders"),
        F.sum("one_page_rows").alias("one_page_rows"),
        F.sum("bounced_rows").alias("bounced_rows"),
    )


def _traffic_measures(per_session: DataFrame, keys: list[str], extra=()) -> DataFrame:
    desktop = F.col("device_type") == F.lit("desktop")
    mobile = F.col("device_type") == F.lit("mobile")
    g = per_session.groupBy(*keys).agg(
        *extra,
        F.count(F.lit(1)).alias("sessions_total"),
        F.sum("n_orders").alias("orders_total"),
        F.sum("bounced_rows").alias("n_bounced"),
        F.sum("one_page_rows").alias("one_page_rows"),
        F.count_if(desktop).alias("sessions_desktop"),
        F.sum(F.when(desktop, F.col("n_orders")).otherwise(0)).alias("orders_desktop"),
        F.count_if(mobile).alias("sessions_mobile"),
        F.sum(F.when(mobile, F.col("n_orders")).otherwise(0)).alias("orders_mobile"),
    )
    return g.select(
        *TRAFFIC_KEYS,
        "sessions_total",
        F.col("orders_total").cast("bigint").alias("orders_total"),
        ratio(F.col("orders_total"), F.col("sessions_total"), 4).alias("conversion_total"),
        F.col("n_bounced").cast("bigint").alias("n_bounced"),
        ratio(F.col("one_page_rows"), F.col("sessions_total"), 4).alias("bounce_rate"),
        "sessions_desktop",
        F.col("orders_desktop").cast("bigint").alias("orders_desktop"),
        ratio(F.col("orders_desktop"), F.col("sessions_desktop"), 4).alias("conversion_desktop"),
        "sessions_mobile",
        F.col("orders_mobile").cast("bigint").alias("orders_mobile"),
        ratio(F.col("orders_mobile"), F.col("sessions_mobile"), 4).alias("conversion_mobile"),
    )


def website_traffic_weekly(
    activity: DataFrame, after: dt.date = DEFAULT_TRAFFIC_AFTER
) -> DataFrame:
    """Weekly paid-traffic measures per source and campaign."""
    return _traffic_measures(_traffic_sessions(activity, after), TRAFFIC_KEYS)


def traffic_weekly_by_source(
    activity: DataFrame, after: dt.date = DEFAULT_TRAFFIC_AFTER
) -> DataFrame:
    """The same measures per source only, carrying the lowest campaign value."""
    keys = ["year", "week_start", "utm_source"]
    return _traffic_measures(
        _traffic_sessions(activity, after), keys,
        extra=(F.min("utm_campaign").alias("utm_campaign"),),
    )


def landing_pages_by_year(
    activity: DataFrame, exclude_ids=DEFAULT_EXCLUDED_SESSIONS
) -> DataFrame:
    """Distinct sessions per year and landing page; a NULL page is a group."""
    a = activity
    if exclude_ids:
        a = a.where(~F.col("website_session_id").isin(list(exclude_ids)))
    return a.groupBy(
        F.col("session_created_at_yr").alias("year"),
        F.col("lander_page_url").alias("lander_page"),
    ).agg(F.countDistinct("website_session_id").alias("n_sessions"))


# Reference SQL (DuckDB).  Each ``*_CTE`` defines one mart from the fact CTEs
# of :mod:`clickledger.plans.sales` and :mod:`clickledger.plans.traffic`,
# with plain COUNT(DISTINCT) as an independent formulation.

SALES_KPI_MONTHLY_CTE = f"""
sales_kpi_monthly AS (
  SELECT CAST(order_created_at_yr AS INT) AS order_year,
    order_created_at_mth_end_dt AS order_month, product_name,
    count(DISTINCT order_id) AS n_orders,
    CAST(sum(margin_usd) AS DECIMAL(17,2)) AS margin_usd,
    CAST(sum(is_refunded) AS BIGINT) AS n_refunded_items,
    CAST(sum(refund_amount_usd) AS DECIMAL(16,2)) AS refund_amount_usd,
    {half_up("sum(is_refunded)", "count(DISTINCT order_item_id)", 4)} AS refund_rate,
    {half_up(cents("sum(refund_amount_usd)"), cents("sum(price_usd)"), 6, 12)} AS refund_rate_usd,
    {half_up("sum(day_diff_order_refund) FILTER (WHERE is_refunded = 1)",
             "count(*) FILTER (WHERE is_refunded = 1)", 4)} AS avg_days_to_refund
  FROM sales_performance
  WHERE CAST(order_created_at_dttm AS DATE) > DATE '2014-02-05'
  GROUP BY ALL
)"""

CROSS_SELL_YEARLY_CTE = """
cs_rows AS (
  SELECT * FROM sales_performance WHERE order_created_at_mth_end_dt >= DATE '2014-02-05'
),
cs_orders AS (
  SELECT order_id, min(order_created_at_yr) AS yr, min(primary_product_name) AS primary_product,
    sum(margin_usd) AS margin
  FROM cs_rows GROUP BY order_id
),
cs_products AS (
  SELECT order_id, product_id, count(*) AS n_rows, min(primary_product_id) AS ppid
  FROM cs_rows GROUP BY order_id, product_id
),
cs_tied AS (
  SELECT order_id, min(product_id) FILTER (WHERE n_rows = 1 AND product_id <> ppid) AS tied_id
  FROM cs_products GROUP BY order_id
),
cross_sell_yearly AS (
  SELECT CAST(o.yr AS INT) AS year, o.primary_product, p.product_name AS tied_product,
    count(*) AS n_orders, CAST(sum(o.margin) AS DECIMAL(27,2)) AS margin_usd
  FROM cs_orders o JOIN cs_tied t ON t.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = t.tied_id
  GROUP BY ALL
)"""


def _device(n: str) -> str:
    return f"""
    count(DISTINCT website_session_id) FILTER (WHERE device_type = '{n}') AS sessions_{n},
    count(DISTINCT order_id) FILTER (WHERE device_type = '{n}') AS orders_{n},
    {half_up(f"count(DISTINCT order_id) FILTER (WHERE device_type = '{n}')",
             f"count(DISTINCT website_session_id) FILTER (WHERE device_type = '{n}')", 4)}
      AS conversion_{n}"""


def _traffic_select(campaign: str, group: str) -> str:
    return f"""
  SELECT CAST(session_created_at_yr AS INT) AS year, session_created_at_wk_start AS week_start,
    utm_source, {campaign} AS utm_campaign,
    count(DISTINCT website_session_id) AS sessions_total,
    count(DISTINCT order_id) AS orders_total,
    {half_up("count(DISTINCT order_id)", "count(DISTINCT website_session_id)", 4)} AS conversion_total,
    count(*) FILTER (WHERE number_of_pages_visited = 1 AND order_id IS NULL) AS n_bounced,
    {half_up("count(*) FILTER (WHERE number_of_pages_visited = 1)",
             "count(DISTINCT website_session_id)", 4)} AS bounce_rate,
    {_device("desktop")},
    {_device("mobile")}
  FROM website_activity
  WHERE utm_source IS NOT NULL AND session_created_at_wk_start > DATE '2014-08-17'
  GROUP BY {group}"""


WEBSITE_TRAFFIC_WEEKLY_CTE = (
    "\nwebsite_traffic_weekly AS (" + _traffic_select("utm_campaign", "ALL") + "\n)"
)

LANDING_PAGES_BY_YEAR_CTE = """
landing_pages_by_year AS (
  SELECT CAST(session_created_at_yr AS INT) AS year, lander_page_url AS lander_page,
    count(DISTINCT website_session_id) AS n_sessions
  FROM website_activity WHERE website_session_id NOT IN (1)
  GROUP BY ALL
)"""

SALES_WITH = "WITH " + sales_performance_cte() + ","
TRAFFIC_WITH = "WITH " + website_activity_cte() + ","

SALES_KPI_MONTHLY_SQL = SALES_WITH + SALES_KPI_MONTHLY_CTE + "\nSELECT * FROM sales_kpi_monthly"
CROSS_SELL_YEARLY_SQL = SALES_WITH + CROSS_SELL_YEARLY_CTE + "\nSELECT * FROM cross_sell_yearly"
WEBSITE_TRAFFIC_WEEKLY_SQL = (
    TRAFFIC_WITH + WEBSITE_TRAFFIC_WEEKLY_CTE + "\nSELECT * FROM website_traffic_weekly"
)
TRAFFIC_WEEKLY_BY_SOURCE_SQL = (
    "WITH " + website_activity_cte()
    + _traffic_select("min(utm_campaign)", "session_created_at_yr, session_created_at_wk_start, utm_source")
)
LANDING_PAGES_BY_YEAR_SQL = TRAFFIC_WITH + LANDING_PAGES_BY_YEAR_CTE + "\nSELECT * FROM landing_pages_by_year"
