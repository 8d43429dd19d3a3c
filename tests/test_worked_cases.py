"""Hand-worked cases: baskets, refunds and cross-sell; sessions, bounces and landing pages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from clickledger.plans import marts
from clickledger.plans.sales import build_sales_performance
from clickledger.plans.traffic import build_website_activity
from tests.builders import basket_case, frame, session_case, ts


def test_monthly_kpis_of_the_baskets(spark):
    items, orders, products, refunds = basket_case(spark)
    fact = build_sales_performance(items, orders, products, refunds)
    kpi = {r.product_name: r for r in marts.sales_kpi_monthly(fact).collect()}
    assert {k: (r.n_orders, r.margin_usd) for k, r in kpi.items()} == {
        "A": (3, D("30.00")), "B": (2, D("12.00")), "C": (2, D("12.00")), "D": (2, D("12.00")),
    }
    d = kpi["D"]
    assert (d.refund_rate, d.refund_rate_usd, d.avg_days_to_refund) == (
        D("0.5000"), D("0.500000"), D("1.0000"),
    )
    assert all(kpi[k].avg_days_to_refund is None for k in "ABC")


def test_primary_items_and_refund_lag(spark):
    items, orders, products, refunds = basket_case(spark)
    rows = build_sales_performance(items, orders, products, refunds).collect()
    assert len(rows) == 12
    assert sum(r.is_primary_product for r in rows) == 5
    by_order = {}
    for r in rows:
        by_order.setdefault(r.order_id, set()).add(r.primary_product_name)
    assert by_order == {1: {"A"}, 2: {"A"}, 3: {"A"}, 4: {"B"}, 5: {"D"}}
    refunded = [r for r in rows if r.is_refunded]
    assert [(r.product_name, r.day_diff_order_refund) for r in refunded] == [("D", 1)]


def test_cross_sell_of_the_baskets(spark):
    items, orders, products, refunds = basket_case(spark)
    fact = build_sales_performance(items, orders, products, refunds)
    got = {
        (r.primary_product, r.tied_product): (r.n_orders, r.margin_usd)
        for r in marts.cross_sell_yearly(fact).collect()
    }
    assert got == {
        ("A", None): (2, D("18.00")), ("A", "D"): (1, D("12.00")),
        ("B", "C"): (1, D("24.00")), ("D", "B"): (1, D("18.00")),
    }


def test_session_fact_rows(spark):
    sessions, views, orders = session_case(spark)
    rows = build_website_activity(sessions, views, orders).collect()
    got = sorted(
        (r.website_session_id, r.lander_page_url or "", r.number_of_pages_visited, r.order_id or 0)
        for r in rows
    )
    assert got == [(1, "/home", 1, 0), (2, "/home", 1, 10), (3, "/cart", 2, 0), (3, "/home", 2, 0),
                   (4, "", 1, 0)]
    week = {r.website_session_id: (r.session_created_at_wk, r.session_created_at_wk_start) for r in rows}
    assert week[2] == (0, dt.date(2014, 12, 29))


def test_weekly_traffic_and_landing_pages(spark):
    sessions, views, orders = session_case(spark)
    activity = build_website_activity(sessions, views, orders)
    got = {
        (r.year, r.utm_campaign): (r.week_start, r.sessions_total, r.orders_total, r.n_bounced,
                                   r.bounce_rate, r.conversion_desktop, r.conversion_mobile)
        for r in marts.website_traffic_weekly(activity).collect()
    }
    wk = dt.date(2014, 12, 29)
    assert got == {
        (2014, "brand"): (wk, 1, 0, 1, D("1.0000"), D("0.0000"), None),
        (2015, "brand"): (wk, 1, 1, 0, D("1.0000"), D("1.0000"), None),
        (2015, "nonbrand"): (wk, 1, 0, 0, D("0.0000"), None, D("0.0000")),
    }
    pages = {(r.year, r.lander_page): r.n_sessions
             for r in marts.landing_pages_by_year(activity, exclude_ids=()).collect()}
    assert pages == {(2014, "/home"): 1, (2015, "/home"): 2, (2015, "/cart"): 1, (2015, None): 1}


def test_second_visit_with_a_gift_sent_back(spark):
    """A visitor looks twice, buys a desk, a chair and another chair, and returns one chair for half its price."""
    products = frame(spark, "products", [
        (3, ts("2014-02-10 00:00:00"), "Desk"), (8, ts("2014-06-01 00:00:00"), "Chair"),
    ])
    sessions = frame(spark, "website_sessions", [
        (70, ts("2014-08-29 21:10:00"), 5, 0, None, None, None, "tablet", None),
        (71, ts("2014-09-01 00:30:00"), 5, 1, "letter", "autumn", None, "desktop", None),
    ])
    views = frame(spark, "website_pageviews", [
        (1, ts("2014-08-29 21:10:00"), 70, "/chair"),
        (2, ts("2014-09-01 00:30:00"), 71, "/offers"), (3, ts("2014-09-01 00:31:00"), 71, "/desk"),
        (4, ts("2014-09-01 00:33:00"), 71, "/offers"), (5, ts("2014-09-01 00:40:00"), 71, "/cart"),
    ])
    orders = frame(spark, "shop_orders", [(12, ts("2014-09-01 00:52:00"), 71, 5, 3)])
    items = frame(spark, "order_items", [
        (n, ts("2014-09-01 00:52:00"), 12, p, D(price), D(cost))
        for n, p, price, cost in [(33, 8, "80.00", "50.00"), (31, 3, "240.50", "200.25"), (32, 8, "80.00", "50.00")]
    ])
    refunds = frame(spark, "order_item_refunds", [(6, ts("2014-09-30 09:00:00"), 33, 12, D("40.00"))])

    rows = {r.order_item_id: r for r in build_sales_performance(items, orders, products, refunds).collect()}
    assert {i: (r.margin_usd, r.is_primary_product, r.primary_product_name) for i, r in rows.items()} == {
        31: (D("40.25"), 1, "Desk"), 32: (D("30.00"), 0, "Desk"), 33: (D("30.00"), 0, "Desk"),
    }
    assert {i: (r.refund_amount_usd, r.day_diff_order_refund) for i, r in rows.items()} == {
        31: (D("0.00"), None), 32: (D("0.00"), None), 33: (D("40.00"), 29),
    }
    # 1 September 2014 is a Monday, in the week that follows the 35th Sunday of the year.
    assert (rows[31].order_created_at_wk, rows[31].order_created_at_wk_start_dt) == (35, dt.date(2014, 9, 1))

    visits = {r.website_session_id: r for r in build_website_activity(sessions, views, orders).collect()}
    assert {i: (r.lander_page_url, r.number_of_pages_visited, r.is_cart_included, r.order_id) for i, r in visits.items()} == {
        70: ("/chair", 1, 0, None), 71: ("/offers", 3, 1, 12),
    }
