"""Credit for orders worked out by hand, and the same result whatever the slices."""

import datetime as dt
from decimal import Decimal

from clickledger.plans import attribution

SESSIONS = "website_session_id long, created_at timestamp_ntz, user_id long, utm_source string, utm_campaign string"


def test_credit_by_hand(spark, monkeypatch):
    def at(month: int, day: int) -> dt.datetime:
        return dt.datetime(2021, month, day)

    sessions = spark.createDataFrame([
        (1, at(1, 5), 7, "mail", "spring"), (2, at(1, 5), 7, None, None), (3, at(3, 1), 7, "ads", ""), (4, at(4, 1), 7, "mail", "late"),
        (5, at(2, 1), 8, "", "unused"),
    ], SESSIONS)
    orders = spark.createDataFrame([(10, 2), (11, 3), (12, 5), (13, 99)], "order_id long, website_session_id long")
    items = spark.createDataFrame([(10, Decimal("8.00")), (11, Decimal("2.50")), (11, Decimal("2.50")), (13, Decimal("9.00"))], "order_id long, price_usd decimal(8,2)")
    for size in (10_000, 1):
        monkeypatch.setattr(attribution, "SLICE", size)
        got = {tuple(r)[:2]: tuple(map(float, tuple(r)[2:])) for r in attribution.campaign_attribution(sessions, orders, items).collect()}
        assert got == {
            ("mail", "spring"): (2, 1, 1.5, 13, 8, 10.5),
            ("ads", None): (0, 1, 0.5, 0, 5, 2.5),
            (None, None): (1, 1, 1, 0, 0, 0),
        }
    assert attribution.campaign_attribution(sessions.limit(0), orders, items).count() == 0
