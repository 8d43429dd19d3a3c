"""Every query that SQL can state is compared with its DuckDB reference SQL,
on the small tables and on the copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import pytest

from clickledger.plans import marts, reports, sales, traffic, warehouse
from tests.compare import assert_same, duck_connection

CASES = {
    "build_sales_performance": (warehouse.build_sales_performance_run, sales.BUILD_SALES_PERFORMANCE_SQL),
    "build_website_activity": (warehouse.build_website_activity_run, traffic.BUILD_WEBSITE_ACTIVITY_SQL),
    "refresh_sales_kpi_monthly": (warehouse.refresh_sales_kpi_monthly_run, marts.SALES_KPI_MONTHLY_SQL),
    "refresh_cross_sell_yearly": (warehouse.refresh_cross_sell_yearly_run, marts.CROSS_SELL_YEARLY_SQL),
    "refresh_website_traffic_weekly": (
        warehouse.refresh_website_traffic_weekly_run, marts.WEBSITE_TRAFFIC_WEEKLY_SQL,
    ),
    "traffic_weekly_by_source": (warehouse.traffic_weekly_by_source_run, marts.TRAFFIC_WEEKLY_BY_SOURCE_SQL),
    "landing_pages_by_year": (warehouse.landing_pages_by_year_run, marts.LANDING_PAGES_BY_YEAR_SQL),
    "warehouse_batch_run": (warehouse.warehouse_batch_run, warehouse.WAREHOUSE_BATCH_RUN_SQL),
    "scheduled_mart_refresh": (warehouse.scheduled_mart_refresh_run, warehouse.SCHEDULED_MART_REFRESH_SQL),
    "activity_lookup": (warehouse.activity_lookup_run, warehouse.ACTIVITY_LOOKUP_SQL),
    "month_scorecard": (warehouse.month_scorecard_run, reports.MONTH_SCORECARD_SQL),
    "margin_by_month": (warehouse.margin_by_month_run, reports.MARGIN_BY_MONTH_SQL),
    "cross_sell_report": (warehouse.cross_sell_report_run, reports.CROSS_SELL_REPORT_SQL),
    "campaign_conversion": (warehouse.campaign_conversion_run, reports.CAMPAIGN_CONVERSION_SQL),
    "campaign_device_mix": (warehouse.campaign_device_mix_run, reports.CAMPAIGN_DEVICE_MIX_SQL),
    "source_bounce": (warehouse.source_bounce_run, reports.SOURCE_BOUNCE_SQL),
    "refund_lag_quarter": (warehouse.refund_lag_quarter_run, reports.REFUND_LAG_QUARTER_SQL),
    "monthly_best_sellers": (warehouse.monthly_best_sellers_run, reports.MONTHLY_BEST_SELLERS_SQL),
    "monthly_worst_refund_rate": (
        warehouse.monthly_worst_refund_rate_run, reports.MONTHLY_WORST_REFUND_RATE_SQL,
    ),
    "yearly_top_primary_product": (
        warehouse.yearly_top_primary_product_run, reports.YEARLY_TOP_PRIMARY_PRODUCT_SQL,
    ),
    "yearly_top_cross_sell_pair": (
        warehouse.yearly_top_cross_sell_pair_run, reports.YEARLY_TOP_CROSS_SELL_PAIR_SQL,
    ),
    "weekly_top_campaign": (warehouse.weekly_top_campaign_run, reports.WEEKLY_TOP_CAMPAIGN_SQL),
    "yearly_top_landing_page": (warehouse.yearly_top_landing_page_run, reports.YEARLY_TOP_LANDING_PAGE_SQL),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def tables_dir(request, small_dir):
    if request.param == "small":
        return small_dir
    return request.getfixturevalue("odd_dir")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, name):
    run, sql = CASES[name]
    con = duck_connection(tables_dir)
    assert_same(run(spark, tables_dir), con, sql)
