"""Monthly sales KPIs as they stood when each month closed, kept beside each other.

A report is made from the rows created up to the last day of its month, so later refunds
show in later reports only.  Reports that are stored already are not made again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.plans.marts import sales_kpi_monthly
from clickledger.plans.sales import build_sales_performance
from clickledger.runtime import fresh_dir
from clickledger.sources.store import Commits
from clickledger.sources.tables import Tables


def kpis_at_close(items: DataFrame, orders: DataFrame, products: DataFrame, refunds: DataFrame, day: dt.date) -> DataFrame:
    """The monthly KPIs over orders, items and refunds created on or before ``day``."""
    known = [rows.where(F.col("created_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")) for rows in (items, orders, refunds)]
    kpis = sales_kpi_monthly(build_sales_performance(known[0], known[1], products, known[2]))
    return kpis.select(F.lit(day).alias("report_month"), "*")


def store_reports(items: DataFrame, orders: DataFrame, products: DataFrame, refunds: DataFrame, path: str) -> DataFrame:
    """Add a report below ``path`` for every month with a new order, item or refund, and return all reports."""
    spark, stored = items.sparkSession, Commits(items.sparkSession, path)
    closes = None
    for rows in (items, orders, refunds):
        own = rows.select(F.last_day(F.to_date("created_at")).alias("day")).distinct()
        closes = own if closes is None else closes.union(own)
    schema = None
    for (day,) in closes.where("day IS NOT NULL").distinct().orderBy("day").collect():  # the calendar bounds their number
        report = kpis_at_close(items, orders, products, refunds, day)
        schema = report.schema
        if day.isoformat() not in stored.latest()[1]:
            folder = fresh_dir(spark, f"kpis-{day.isoformat()}")
            report.write.parquet(folder)
            stored.publish(lambda reports, day=day, folder=folder: reports | {day.isoformat(): folder})
    folders = stored.latest()[1].values()
    if not folders:
        return kpis_at_close(items, orders, products, refunds, dt.date(1970, 1, 1))
    return spark.read.schema(schema).parquet(*folders) if schema else spark.read.parquet(*folders)


def sales_kpi_history_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report of the monthly KPIs for each month, as of its last day."""
    t = Tables(spark, tables_dir)
    return store_reports(t.order_items, t.shop_orders, t.products, t.order_item_refunds, fresh_dir(spark, "kpi-history"))
