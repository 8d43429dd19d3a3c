"""Approximate measures against exact ones, and the conversion model on held-out sessions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickledger.plans import conversion_model, marketplace
from clickledger.plans.traffic import build_website_activity
from clickledger.sources.tables import Tables


@pytest.fixture(scope="module")
def mid(spark):
    import os

    return Tables(spark, f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01")


def _rank_ok(values: list, picked, q: float) -> bool:
    n = len(values)
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == picked]
    return any(abs(r - q * n) <= max(0.01 * n, 1) for r in ranks)


def test_order_value_quantiles_are_true_ranks(mid):
    got = {r.customer_state: r for r in
           marketplace.order_value_quantiles(mid.mp_orders, mid.mp_order_items, mid.mp_customers).collect()}
    values = marketplace.order_lines(mid.mp_orders, mid.mp_order_items, mid.mp_customers).groupBy(
        "order_id", "customer_state"
    ).agg(F.sum(F.col("price") + F.col("freight_value")).alias("v")).collect()
    per_state = {}
    for r in values:
        per_state.setdefault(r.customer_state, []).append(r.v)
    for state, vs in per_state.items():
        g = got[state]
        assert g.n_orders == len(vs)
        for picked, q in [(g.p50_value, 0.5), (g.p90_value, 0.9), (g.p99_value, 0.99)]:
            assert _rank_ok(vs, picked, q)


def test_conversion_model_beats_the_base_rate_on_held_out_sessions(mid):
    activity = build_website_activity(mid.website_sessions, mid.website_pageviews, mid.shop_orders)
    features = conversion_model.session_features(activity)
    scored, auc = conversion_model.train_and_score(features)
    assert auc > 0.75
    assert scored.count() == features.count()
    held = scored.where("is_holdout")
    base = held.agg(F.avg("ordered")).first()[0]
    loss = held.select(
        F.avg(-(F.col("ordered") * F.log(F.col("p_order") + 1e-9)
                + (1 - F.col("ordered")) * F.log(1 - F.col("p_order") + 1e-9)))
    ).first()[0]
    base_loss = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert loss < base_loss


def test_conversion_features_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def ordered(session_id):
        computed.add(1)
        return float(session_id % 3 == 0)

    source = F.when(F.col("id") % 2 == 0, "search").otherwise("(none)")
    features = spark.range(200).select(
        F.col("id").alias("website_session_id"),
        *[source.alias(c) for c in conversion_model.CATEGORICAL],
        (F.col("id") % 2).cast("double").alias("is_repeat_session"),
        F.log1p((F.col("id") % 7).cast("double")).alias("log_pages"),
        ordered("id").alias("label"),
        (F.col("id") % 5 == 0).alias("is_holdout"),
    )
    scored, _ = conversion_model.train_and_score(features)
    assert scored.where("ordered = int(website_session_id % 3 = 0)").count() == 200
    assert computed.value == 200
