"""Reports keep the figures of their month, whatever is refunded later."""

import datetime as dt
import tempfile
from decimal import Decimal as D

from clickledger.plans.kpi_history import sales_kpi_history_run, store_reports
from clickledger.plans.marts import SALES_KPI_MONTHLY_SQL
from tests.builders import basket_case, frame, ts
from tests.compare import duck_connection, rows_of_duck, rows_of_spark


def test_a_later_refund_shows_in_later_reports_only(spark):
    items, orders, products, refunds = basket_case(spark)
    path = tempfile.mkdtemp(prefix="history-")
    assert {r.report_month for r in store_reports(items, orders, products, refunds, path).collect()} == {dt.date(2014, 2, 28)}
    late = refunds.union(frame(spark, "order_item_refunds", [(2, ts("2014-04-30 23:59:59"), 4, 3, D("5.00"))]))
    for _ in range(2):
        got = store_reports(items, orders, products, late, path).where("product_name = 'A'").collect()
        assert sorted((r.report_month, r.n_orders, r.n_refunded_items, r.refund_amount_usd) for r in got) == [
            (dt.date(2014, 2, 28), 3, 0, D("0.00")), (dt.date(2014, 4, 30), 3, 1, D("5.00"))]


def test_the_last_report_is_the_mart(spark, small_dir):
    history = sales_kpi_history_run(spark, small_dir)
    last = history.agg({"report_month": "max"}).first()[0]
    got = rows_of_spark(history.where(history.report_month == last).drop("report_month"))
    assert got == rows_of_duck(duck_connection(small_dir), SALES_KPI_MONTHLY_SQL)
