"""Property: any batch split, arrival order and replay of the item feed gives the rebuild."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickledger.plans.sales import build_sales_performance
from clickledger.streaming import upkeep
from tests.builders import basket_case
from tests.compare import rows_of_spark

N_ITEMS = 12


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    batch_of=st.lists(st.integers(min_value=0, max_value=3), min_size=N_ITEMS, max_size=N_ITEMS),
    order=st.permutations(range(4)),
    replay=st.integers(min_value=0, max_value=3),
)
def test_any_split_order_and_replay_gives_the_rebuild(spark, batch_of, order, replay):
    items, orders, products, refunds = basket_case(spark)
    root = tempfile.mkdtemp(prefix="prop-")
    layout = upkeep.Layout(root)
    landing = upkeep.ItemLanding(spark, orders, layout, 2)
    sales = upkeep.SalesFromItems(landing, products, refunds, f"{root}/fact")
    assignment = spark.createDataFrame(
        [(i + 1, b) for i, b in enumerate(batch_of)], "order_item_id bigint, b int"
    )
    tagged = items.join(assignment, "order_item_id")
    schedule = [b for b in order if b in set(batch_of)]
    schedule.insert(len(schedule) // 2, schedule[replay % len(schedule)])
    seen: dict[int, int] = {}
    for b in schedule:
        batch_id = seen.setdefault(b, len(seen))
        batch = tagged.where(F.col("b") == b).drop("b")
        sales.rebuild(upkeep.touched_partitions(landing.land(batch, batch_id)))
    assert rows_of_spark(upkeep.read_sales_fact(spark, f"{root}/fact")) == rows_of_spark(
        build_sales_performance(items, orders, products, refunds)
    )
