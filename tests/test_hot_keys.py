"""One order or one session holding most of the rows still gives exact results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickledger.operators.quality import check_foreign_key
from clickledger.plans import marts
from clickledger.plans.journeys import campaign_profitability
from clickledger.plans.sales import build_sales_performance
from clickledger.plans.traffic import build_website_activity, session_page_summary
from tests.builders import D, frame, ts

N = 60_000


def test_a_huge_order(spark):
    products = frame(spark, "products", [(p, ts("2013-01-01 00:00:00"), f"P{p}") for p in range(1, 5)])
    orders = frame(spark, "shop_orders", [(1, ts("2014-03-01 10:00:00"), 1, 1, N),
                                          (2, ts("2014-03-02 10:00:00"), 2, 2, 1)])
    items = spark.range(N).select(
        (F.col("id") + 10).alias("order_item_id"), F.lit(ts("2014-03-01 10:00:00")).alias("created_at"),
        F.lit(1).cast("long").alias("order_id"), (F.col("id") % 4 + 1).alias("product_id"),
        F.lit(10).cast("decimal(6,2)").alias("price_usd"), F.lit(4).cast("decimal(6,2)").alias("cogs_usd"),
    ).unionByName(frame(spark, "order_items", [
        (5, ts("2014-03-02 10:00:00"), 2, 3, D("10.00"), D("4.00")),
    ]))
    refunds = frame(spark, "order_item_refunds", [])
    fact = build_sales_performance(items, orders, products, refunds)
    primary = fact.where("order_id = 1").agg(
        F.sum("is_primary_product"), F.countDistinct("primary_product_id"), F.min("primary_product_id")
    ).first()
    assert tuple(primary) == (1, 1, 1)  # item 10 is the lowest id and has product 1
    kpi = {r.product_name: r.n_orders for r in marts.sales_kpi_monthly(fact).collect()}
    assert kpi == {"P1": 1, "P2": 1, "P3": 2, "P4": 1}


def test_sessions_without_an_order_are_spread(spark):
    activity = spark.range(N).select(
        F.lit(dt.date(2014, 1, 31)).alias("session_created_at_mth_end"), F.lit("ads").alias("utm_source"),
        F.lit("brand").alias("utm_campaign"), F.col("id").alias("website_session_id"),
        F.when(F.col("id") == 7, F.lit(3).cast("long")).alias("order_id"))
    sales = spark.createDataFrame(
        [(3, 1, D("10.00"), D("6.00"), D("0.00"))],
        "order_id long, order_item_id long, price_usd decimal(6,2), margin_usd decimal(7,2), refund_amount_usd decimal(6,2)")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = campaign_profitability(activity, sales)
        plan = result._jdf.queryExecution().executedPlan().toString()
        row = result.first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert (row.n_sessions, row.n_orders, row.revenue_usd, row.margin_usd) == (N, 1, D("10.00"), D("6.00"))
    assert "hashpartitioning(coalesce(order_id" in plan


def test_a_crawler_session(spark):
    sessions = frame(spark, "website_sessions", [
        (1, ts("2014-01-01 00:00:00"), 1, 0, None, None, None, "desktop", None),
        (2, ts("2014-01-01 01:00:00"), 2, 0, "ads", "brand", "c", "mobile", None),
    ])
    views = spark.range(N).select(
        (F.col("id") + 1).alias("website_pageview_id"),
        (F.lit(ts("2014-01-01 00:00:00")) + F.make_interval(secs=F.col("id").cast("int"))).alias("created_at"),
        F.lit(1).cast("long").alias("website_session_id"),
        F.concat(F.lit("/p"), (F.col("id") % 7).cast("string")).alias("pageview_url"),
    ).unionByName(frame(spark, "website_pageviews", [(N + 1, ts("2014-01-01 01:00:00"), 2, "/home")]))
    copies = views.where("website_pageview_id % 10 = 0")
    views = views.unionByName(copies)
    orders = frame(spark, "shop_orders", [])
    fact = {r.website_session_id: r for r in build_website_activity(sessions, views, orders).collect()}
    assert (fact[1].lander_page_url, fact[1].number_of_pages_visited) == ("/p0", 7)
    summary = {r.website_session_id: r for r in session_page_summary(views).collect()}
    assert summary[1].n_views == N and summary[1].number_of_pages_visited == 7
    assert check_foreign_key(views, "website_session_id", sessions, "website_session_id", "v").count() == 0
