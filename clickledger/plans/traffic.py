"""The session-level traffic fact (``website_activity``) and its parts.

One row per session that has at least one pageview, times each landing view
(a view stamped exactly at the session's start; NULL if none), times each
order of the session (NULL if none).  Pages visited counts distinct URL
strings, so a reload is still a bounce.

Plan shape: pageviews are the largest table and one crawler session can hold
a large share of them.  The per-session rollup is an aggregate whose
map-side partial step collapses every session to its distinct URLs before
the shuffle.  The landing-view join is keyed on (session id, timestamp), so
the crawler's views spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions import calendar as cal
from clickledger.functions.numeric import blank_to_null

CART_URL = "/cart"
OPTIONAL_SESSION_TEXT = ("utm_source", "utm_campaign", "utm_content", "device_type")

ACTIVITY_COLUMNS = [
    "website_session_id", "session_created_at", "session_created_at_yr",
    "session_created_at_mth", "session_created_at_wk", "session_created_at_mth_end",
    "session_created_at_wk_start", "user_id", "is_repeat_user_session", "utm_source",
    "utm_campaign", "utm_content", "device_type", "http_referer", "lander_page_url",
    "number_of_pages_visited", "is_cart_included", "order_id", "is_order_created",
]
ACTIVITY_PARTITION = "session_created_at_mth_end"


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Read ``''`` as NULL in the campaign and device columns."""
    cols = [
        blank_to_null(F.col(c)).alias(c) if c in OPTIONAL_SESSION_TEXT else F.col(c)
        for c in sessions.columns
    ]
    return sessions.select(*cols)


def session_rollup(pageviews: DataFrame, cart_url: str = CART_URL) -> DataFrame:
    """Per session: first view time, distinct URLs, and whether the cart was seen."""
    return pageviews.groupBy("website_session_id").agg(
        F.min("created_at").alias("first_view_at"),
        F.countDistinct("pageview_url").alias("number_of_pages_visited"),
        F.max((F.col("pageview_url") == F.lit(cart_url)).cast("int")).alias("is_cart_included"),
    )


def session_page_summary(pageviews: DataFrame, cart_url: str = CART_URL) -> DataFrame:
    """Per session: first view, distinct URLs, distinct views and the cart flag.

    Re-delivered copies share their pageview id, so views are first reduced
    to one row per (session, view id); that shuffle is keyed on the view id
    and spreads even the heaviest session.
    """
    views = pageviews.groupBy("website_session_id", "website_pageview_id").agg(
        F.min("created_at").alias("created_at"),
        F.min("pageview_url").alias("pageview_url"),
        F.max((F.col("pageview_url") == F.lit(cart_url)).cast("int")).alias("cart"),
    )
    return views.groupBy("website_session_id").agg(
        F.min("created_at").alias("first_view_at"),
        F.countDistinct("pageview_url").alias("number_of_pages_visited"),
        F.count(F.lit(1)).alias("n_views"),
        F.max("cart").alias("is_cart_included"),
    )


def landing_pages(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Views stamped exactly at the session's start; copies count once."""
    starts = sessions.select(
        "website_session_id", F.col("created_at").alias("_session_start")
    )
    views = pageviews.select(
        "website_session_id", "website_pageview_id",
        F.col("created_at").alias("_session_start"), "pageview_url",
    )
    return distinct_landers(views.join(starts, ["website_session_id", "_session_start"]))


def distinct_landers(views: DataFrame) -> DataFrame:
    """Session and URL of each of these landing views; copies count once."""
    return (
        views.select("website_session_id", "website_pageview_id", "pageview_url")
        .distinct()
        .select("website_session_id", F.col("pageview_url").alias("lander_page_url"))
    )


def build_website_activity(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, landers: DataFrame | None = None
) -> DataFrame:
    """Build the session-level traffic fact from sessions, pageviews and orders.

    ``landers`` are the sessions' :func:`landing_pages`, if they are known already.
    """
    s = clean_sessions(sessions)
    rollup = session_rollup(pageviews).drop("first_view_at")
    landers = landing_pages(s, pageviews) if landers is None else landers
    session_orders = orders.select("website_session_id", "order_id")

    rows = (
        s.join(rollup, "website_session_id")
        .join(landers, "website_session_id", "left")
        .join(session_orders, "website_session_id", "left")
    )
    ts = F.col("created_at")
    return rows.select(
        "website_session_id",
        ts.alias("session_created_at"),
        cal.year_of(ts).alias("session_created_at_yr"),
        cal.month_of(ts).alias("session_created_at_mth"),
        cal.week_sunday(ts).alias("session_created_at_wk"),
        cal.month_end(ts).alias("session_created_at_mth_end"),
        cal.week_start(ts).alias("session_created_at_wk_start"),
        "user_id",
        F.col("is_repeat_session").alias("is_repeat_user_session"),
        "utm_source",
        "utm_campaign",
        "utm_content",
        "device_type",
        "http_referer",
        "lander_page_url",
        "number_of_pages_visited",
        "is_cart_included",
        "order_id",
        F.col("order_id").isNotNull().cast("int").alias("is_order_created"),
    )


# Reference SQL (DuckDB) for the fact over the raw tables.  ``{orders}``
# names the order relation so partial loads can reuse it.
WEBSITE_ACTIVITY_CTE = """
pv_distinct AS (SELECT DISTINCT * FROM website_pageviews),
sessions_clean AS (
  SELECT website_session_id, created_at, user_id, is_repeat_session,
    nullif(utm_source, '') AS utm_source, nullif(utm_campaign, '') AS utm_campaign,
    nullif(utm_content, '') AS utm_content, nullif(device_type, '') AS device_type, http_referer
  FROM website_sessions
),
pages AS (
  SELECT website_session_id, count(DISTINCT pageview_url) AS n_pages,
    max(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart
  FROM pv_distinct GROUP BY website_session_id
),
website_activity AS (
  SELECT s.website_session_id,
    s.created_at AS session_created_at,
    CAST(year(s.created_at) AS INT) AS session_created_at_yr,
    CAST(month(s.created_at) AS INT) AS session_created_at_mth,
    CAST(strftime(s.created_at, '%U') AS INT) AS session_created_at_wk,
    last_day(CAST(s.created_at AS DATE)) AS session_created_at_mth_end,
    CAST(date_trunc('week', s.created_at) AS DATE) AS session_created_at_wk_start,
    s.user_id, s.is_repeat_session AS is_repeat_user_session,
    s.utm_source, s.utm_campaign, s.utm_content, s.device_type, s.http_referer,
    l.pageview_url AS lander_page_url,
    CAST(g.n_pages AS BIGINT) AS number_of_pages_visited,
    CAST(g.cart AS INT) AS is_cart_included,
    o.order_id,
    CAST(o.order_id IS NOT NULL AS INT) AS is_order_created
  FROM sessions_clean s
  JOIN pages g ON g.website_session_id = s.website_session_id
  LEFT JOIN pv_distinct l ON l.website_session_id = s.website_session_id AND l.created_at = s.created_at
  LEFT JOIN {orders} o ON o.website_session_id = s.website_session_id
)"""


def website_activity_cte(orders: str = "shop_orders") -> str:
    return WEBSITE_ACTIVITY_CTE.format(orders=orders)


BUILD_WEBSITE_ACTIVITY_SQL = "WITH " + website_activity_cte() + "\nSELECT * FROM website_activity"

SESSION_PAGE_SUMMARY_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews)
SELECT website_session_id, min(created_at) AS first_view_at,
  count(DISTINCT pageview_url) AS number_of_pages_visited,
  count(DISTINCT website_pageview_id) AS n_views,
  CAST(max(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS INT) AS is_cart_included
FROM pv GROUP BY website_session_id
"""
