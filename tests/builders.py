"""Small hand-built shop tables for the worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clickledger.sources.tables import SCHEMAS

D = Decimal


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[table])


def basket_case(spark):
    """Five February orders over products A-D (ids 1-4), price 10.00, cost 4.00."""
    products = frame(spark, "products", [
        (1, ts("2013-01-01 00:00:00"), "A"), (2, ts("2013-01-01 00:00:00"), "B"),
        (3, ts("2013-01-01 00:00:00"), "C"), (4, ts("2013-01-01 00:00:00"), "D"),
    ])
    placed = {
        1: "2014-02-05 10:00:00", 2: "2014-02-06 23:59:00", 3: "2014-02-10 10:00:00",
        4: "2014-02-11 10:00:00", 5: "2014-02-12 10:00:00",
    }
    orders = frame(spark, "shop_orders", [
        (o, ts(t), 100 + o, 7, 1) for o, t in placed.items()
    ])
    baskets = {1: [1], 2: [1, 4], 3: [1, 1], 4: [2, 1, 1, 3], 5: [4, 3, 2]}
    items, next_id = [], 1
    for o, prods in baskets.items():
        for p in prods:
            items.append((next_id, ts(placed[o]), o, p, D("10.00"), D("4.00")))
            next_id += 1
    items_df = frame(spark, "order_items", items)
    d_item = [i for i in items if i[2] == 2 and i[3] == 4][0][0]
    refunds = frame(spark, "order_item_refunds", [
        (1, ts("2014-02-07 00:01:00"), d_item, 2, D("10.00")),
    ])
    return items_df, orders, products, refunds


def session_case(spark):
    """Five sessions around New Year 2015 with hand-placed views and one order."""
    sessions = frame(spark, "website_sessions", [
        (1, ts("2014-12-31 10:00:00"), 1, 0, "ads", "brand", "c1", "desktop", None),
        (2, ts("2015-01-01 10:00:00"), 2, 0, "ads", "brand", "c1", "desktop", None),
        (3, ts("2015-01-01 11:00:00"), 3, 0, "ads", "nonbrand", "c2", "mobile", None),
        (4, ts("2015-01-02 10:00:00"), 4, 0, None, None, None, "desktop", None),
        (5, ts("2015-01-02 12:00:00"), 5, 0, "ads", "brand", "c1", "desktop", None),
    ])
    views = frame(spark, "website_pageviews", [
        (1, ts("2014-12-31 10:00:00"), 1, "/home"),
        (2, ts("2014-12-31 10:00:05"), 1, "/home"),
        (3, ts("2015-01-01 10:00:00"), 2, "/home"),
        (4, ts("2015-01-01 11:00:00"), 3, "/home"),
        (5, ts("2015-01-01 11:00:00"), 3, "/cart"),
        (6, ts("2015-01-02 10:00:01"), 4, "/home"),
    ])
    orders = frame(spark, "shop_orders", [(10, ts("2015-01-01 10:05:00"), 2, 2, 1)])
    return sessions, views, orders
