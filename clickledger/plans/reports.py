"""Reports read off the stored marts and facts.

Each report is a small, filtered or ranked slice of a mart, so they are cheap
even when the facts are not.  "Winner" reports keep every tied row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numeric import exact_mean
from clickledger.functions.sqltext import half_up
from clickledger.operators.ranking import leaders
from clickledger.plans.marts import (
    CROSS_SELL_YEARLY_CTE, LANDING_PAGES_BY_YEAR_CTE, SALES_KPI_MONTHLY_CTE, SALES_WITH,
    TRAFFIC_WITH, WEBSITE_TRAFFIC_WEEKLY_CTE,
)

DEFAULT_SCORECARD_MONTH = dt.date(2015, 3, 31)
DEFAULT_MARGIN_YEAR = 2014
DEFAULT_RECENT_WEEK = dt.date(2015, 3, 2)
DEFAULT_BOUNCE_SOURCE = "chirpnet"
DEFAULT_LAG_FIRST_MONTH = dt.date(2015, 1, 1)
DEFAULT_LAG_LAST_MONTH = dt.date(2015, 3, 1)

CONVERSION_COLUMNS = [
    "year", "week_start", "utm_source", "utm_campaign",
    "sessions_total", "orders_total", "conversion_total",
    "sessions_desktop", "orders_desktop", "conversion_desktop",
    "sessions_mobile", "orders_mobile", "conversion_mobile",
]


def month_scorecard(kpi: DataFrame, month_end: dt.date = DEFAULT_SCORECARD_MONTH) -> DataFrame:
    """All product KPIs of one month."""
    return kpi.where(F.col("order_month") == F.lit(month_end))


def margin_by_month(kpi: DataFrame, year: int = DEFAULT_MARGIN_YEAR) -> DataFrame:
    """Months of one year by total margin, highest first."""
    return (
        kpi.where(F.col("order_year") == F.lit(year))
        .groupBy("order_month")
        .agg(F.sum("margin_usd").cast("decimal(27,2)").alias("margin_usd"))
        .orderBy(F.desc("margin_usd"), "order_month")
    )


def cross_sell_report(cross_sell: DataFrame) -> DataFrame:
    """The whole cross-sell mart, by year and then orders descending."""
    return cross_sell.orderBy("year", F.desc("n_orders"), "primary_product", "tied_product")


def campaign_conversion(traffic: DataFrame, since: dt.date = DEFAULT_RECENT_WEEK) -> DataFrame:
    """Sessions, orders and conversion for weeks starting on or after ``since``."""
    return (
        traffic.where(F.col("week_start") >= F.lit(since))
        .select(*CONVERSION_COLUMNS)
        .orderBy("week_start", F.desc("sessions_total"), "utm_source", "utm_campaign")
    )


def campaign_device_mix(traffic: DataFrame, since: dt.date = DEFAULT_RECENT_WEEK) -> DataFrame:
    """Session counts by device for weeks starting on or after ``since``."""
    return (
        traffic.where(F.col("week_start") >= F.lit(since))
        .select(
            "year", "week_start", "utm_source", "utm_campaign",
            "sessions_total", "sessions_desktop", "sessions_mobile",
        )
        .orderBy("week_start", F.desc("sessions_total"), "utm_source", "utm_campaign")
    )


def source_bounce(traffic: DataFrame, source: str = DEFAULT_BOUNCE_SOURCE) -> DataFrame:
    """Weekly orders, bounces and bounce rate of one traffic source."""
    return traffic.where(F.col("utm_source") == F.lit(source)).select(
        "year", "week_start", "utm_campaign", "orders_total", "n_bounced", "bounce_rate",
    )


def refund_lag_quarter(
    sales: DataFrame,
    first_month: dt.date = DEFAULT_LAG_FIRST_MONTH,
    last_month: dt.date = DEFAULT_LAG_LAST_MONTH,
) -> DataFrame:
    """Mean days to refund over refunded item rows of a range of months."""
    m = F.col("order_created_at_mth_end_dt")
    rows = sales.where(
        (F.col("is_refunded") == 1)
        & (m >= F.last_day(F.lit(first_month)))
        & (m <= F.last_day(F.lit(last_month)))
    )
    return rows.agg(
        F.count(F.lit(1)).alias("n_refunds"),
        F.sum("day_diff_order_refund").alias("_days"),
        F.count("day_diff_order_refund").alias("_n"),
    ).select("n_refunds", exact_mean(F.col("_days"), F.col("_n"), 4, 10).alias("avg_days_to_refund"))


def monthly_best_sellers(kpi: DataFrame) -> DataFrame:
    """Per month, the product names with the most orders."""
    return leaders(kpi, ["order_month"], "n_orders").select("order_month", "product_name", "n_orders")


def monthly_worst_refund_rate(kpi: DataFrame) -> DataFrame:
    """Per month, the product names with the highest refund rate."""
    return leaders(kpi, ["order_month"], "refund_rate").select(
        "order_month", "product_name", "refund_rate"
    )


def yearly_top_primary_product(cross_sell: DataFrame) -> DataFrame:
    """Per year, the product most often bought as an order's first item."""
    totals = cross_sell.groupBy("year", "primary_product").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders")
    )
    return leaders(totals, ["year"], "n_orders")


def yearly_top_cross_sell_pair(cross_sell: DataFrame) -> DataFrame:
    """Per year, the primary and tied product pair with the most orders."""
    pairs = cross_sell.where(F.col("tied_product").isNotNull())
    return leaders(pairs, ["year"], "n_orders")


def weekly_top_campaign(traffic: DataFrame) -> DataFrame:
    """Per week, the source and campaign with the highest conversion."""
    return leaders(traffic, ["year", "week_start"], "conversion_total").select(
        "year", "week_start", "utm_source", "utm_campaign",
        "sessions_total", "orders_total", "conversion_total",
    )


def yearly_top_landing_page(landing: DataFrame) -> DataFrame:
    """Per year, the landing page that started the most sessions."""
    return leaders(landing.where(F.col("lander_page").isNotNull()), ["year"], "n_sessions")


# Reference SQL (DuckDB) for the reports, over the mart CTEs.  Winners are
# stated with rank() = 1, the formulation the reports avoid.

_KPI = SALES_WITH + SALES_KPI_MONTHLY_CTE
_CROSS = SALES_WITH + CROSS_SELL_YEARLY_CTE
_TRAFFIC = TRAFFIC_WITH + WEBSITE_TRAFFIC_WEEKLY_CTE
_LANDING = TRAFFIC_WITH + LANDING_PAGES_BY_YEAR_CTE

MONTH_SCORECARD_SQL = _KPI + "\nSELECT * FROM sales_kpi_monthly WHERE order_month = DATE '2015-03-31'"
MARGIN_BY_MONTH_SQL = _KPI + """
SELECT order_month, CAST(sum(margin_usd) AS DECIMAL(27,2)) AS margin_usd
FROM sales_kpi_monthly WHERE order_year = 2014 GROUP BY order_month ORDER BY margin_usd DESC"""
CROSS_SELL_REPORT_SQL = _CROSS + "\nSELECT * FROM cross_sell_yearly ORDER BY year, n_orders DESC"
CAMPAIGN_CONVERSION_SQL = _TRAFFIC + """
SELECT year, week_start, utm_source, utm_campaign, sessions_total, orders_total, conversion_total,
  sessions_desktop, orders_desktop, conversion_desktop, sessions_mobile, orders_mobile, conversion_mobile
FROM website_traffic_weekly WHERE week_start >= DATE '2015-03-02' ORDER BY week_start, sessions_total DESC"""
CAMPAIGN_DEVICE_MIX_SQL = _TRAFFIC + """
SELECT year, week_start, utm_source, utm_campaign, sessions_total, sessions_desktop, sessions_mobile
FROM website_traffic_weekly WHERE week_start >= DATE '2015-03-02'"""
SOURCE_BOUNCE_SQL = _TRAFFIC + """
SELECT year, week_start, utm_campaign, orders_total, n_bounced, bounce_rate
FROM website_traffic_weekly WHERE utm_source = 'chirpnet'"""
REFUND_LAG_QUARTER_SQL = SALES_WITH.rstrip(",") + f"""
SELECT count(*) AS n_refunds,
  {half_up("sum(day_diff_order_refund)", "count(day_diff_order_refund)", 4)} AS avg_days_to_refund
FROM sales_performance
WHERE is_refunded = 1 AND order_created_at_mth_end_dt BETWEEN DATE '2015-01-31' AND DATE '2015-03-31'"""
MONTHLY_BEST_SELLERS_SQL = _KPI + """
SELECT order_month, product_name, n_orders FROM (
  SELECT *, rank() OVER (PARTITION BY order_month ORDER BY n_orders DESC) AS rk FROM sales_kpi_monthly
) WHERE rk = 1"""
MONTHLY_WORST_REFUND_RATE_SQL = _KPI + """
SELECT order_month, product_name, refund_rate FROM (
  SELECT *, rank() OVER (PARTITION BY order_month ORDER BY refund_rate DESC NULLS LAST) AS rk
  FROM sales_kpi_monthly
) WHERE rk = 1 AND refund_rate IS NOT NULL"""
YEARLY_TOP_PRIMARY_PRODUCT_SQL = _CROSS + """
SELECT year, primary_product, n_orders FROM (
  SELECT year, primary_product, CAST(sum(n_orders) AS BIGINT) AS n_orders,
    rank() OVER (PARTITION BY year ORDER BY sum(n_orders) DESC) AS rk
  FROM cross_sell_yearly GROUP BY year, primary_product
) WHERE rk = 1"""
YEARLY_TOP_CROSS_SELL_PAIR_SQL = _CROSS + """
SELECT year, primary_product, tied_product, n_orders, margin_usd FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY n_orders DESC) AS rk
  FROM cross_sell_yearly WHERE tied_product IS NOT NULL
) WHERE rk = 1"""
WEEKLY_TOP_CAMPAIGN_SQL = _TRAFFIC + """
SELECT year, week_start, utm_source, utm_campaign, sessions_total, orders_total, conversion_total FROM (
  SELECT *, rank() OVER (PARTITION BY year, week_start ORDER BY conversion_total DESC NULLS LAST) AS rk
  FROM website_traffic_weekly
) WHERE rk = 1 AND conversion_total IS NOT NULL"""
YEARLY_TOP_LANDING_PAGE_SQL = _LANDING + """
SELECT year, lander_page, n_sessions FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY n_sessions DESC) AS rk
  FROM landing_pages_by_year WHERE lander_page IS NOT NULL
) WHERE rk = 1"""
