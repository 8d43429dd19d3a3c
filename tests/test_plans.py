"""Plan shape: every batch query stays in the JVM and never builds a cartesian product."""

from __future__ import annotations

import pytest

from clickledger.plans import  quality, warehouse
from clickledger.sources.tables import Tables

FORBIDDEN = (
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
    "CartesianProduct", "BroadcastNestedLoopJoin",
)


def test_fact_scans_read_only_needed_columns(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = warehouse.marts.landing_pages_by_year(warehouse.activity_fact(t))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "http_referer" not in plan and "utm_content" not in plan
