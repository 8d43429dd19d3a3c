"""Warehouse runs: build and store the facts, refresh the marts, log each refresh.

Every run takes the folder of raw tables and works in a fresh warehouse
folder below the cluster's shared working folder (``spark.checkpoint.dir``)
unless a :class:`Warehouse` is passed in.  Stored tables are replaced
all-or-nothing, and a refresh appends its log row only after its mart is in
place.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.plans import marts, reports
from clickledger.plans.marts import (
    CROSS_SELL_YEARLY_CTE, SALES_KPI_MONTHLY_CTE, WEBSITE_TRAFFIC_WEEKLY_CTE,
)
from clickledger.plans.sales import SALES_PARTITION, build_sales_performance, sales_performance_cte
from clickledger.plans.traffic import (
    ACTIVITY_PARTITION, build_website_activity, website_activity_cte,
)
from clickledger.runtime import fresh_dir, maybe_broadcast
from clickledger.sources.csv_load import load_shop
from clickledger.sources.store import LOG_SCHEMA, Warehouse, now_wallclock
from clickledger.sources.tables import LoadedTables, Tables

SALES_FACT = "sales_performance"
ACTIVITY_FACT = "website_activity"
KPI_MART = "sales_kpi_monthly"
CROSS_SELL_MART = "cross_sell_yearly"
TRAFFIC_MART = "website_traffic_weekly"
MARTS = (KPI_MART, CROSS_SELL_MART, TRAFFIC_MART)
LANDING_VIEW = "landing_pages_by_year"


def refresh_message(mart: str) -> str:
    return f"Scheduled event was executed for the {mart} table."


def sales_fact(t: Tables) -> DataFrame:
    return build_sales_performance(t.order_items, t.shop_orders, t.products, t.order_item_refunds)


def activity_fact(t: Tables) -> DataFrame:
    return build_website_activity(t.website_sessions, t.website_pageviews, t.shop_orders)


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, name))


# -- building blocks ------------------------------------------------------------

def store_sales_fact(wh: Warehouse, t: Tables) -> None:
    wh.replace(sales_fact(t), SALES_FACT, SALES_PARTITION)


def store_activity_fact(wh: Warehouse, t: Tables) -> None:
    wh.replace(activity_fact(t), ACTIVITY_FACT, ACTIVITY_PARTITION)


def mart_from_facts(wh: Warehouse, mart: str) -> DataFrame:
    """The mart as its refresh defines it, computed from the stored facts."""
    if mart == KPI_MART:
        return marts.sales_kpi_monthly(wh.read(SALES_FACT))
    if mart == CROSS_SELL_MART:
        return marts.cross_sell_yearly(wh.read(SALES_FACT))
    if mart == TRAFFIC_MART:
        return marts.website_traffic_weekly(wh.read(ACTIVITY_FACT))
    raise ValueError(f"unknown mart {mart!r}")


def refresh_mart(wh: Warehouse, mart: str, at: dt.datetime | None = None) -> None:
    """Replace one mart from the stored facts, then log the refresh."""
    wh.replace(mart_from_facts(wh, mart), mart)
    wh.append_log([refresh_message(mart)], at or now_wallclock())


def ensure_facts(wh: Warehouse, t: Tables, mart: str) -> None:
    if mart in (KPI_MART, CROSS_SELL_MART) and not wh.exists(SALES_FACT):
        store_sales_fact(wh, t)
    if mart == TRAFFIC_MART and not wh.exists(ACTIVITY_FACT):
        store_activity_fact(wh, t)


def run_warehouse_batch(wh: Warehouse, t: Tables, at: dt.datetime | None = None) -> DataFrame:
    """Build both facts and the three marts; swap them in together at the end.

    The five new versions are written first and made current only once all
    of them exist, so a failure anywhere leaves every stored table as it was.
    Counts are read from the written versions.
    """
    staged: dict[str, str] = {}
    # Independent writes are submitted as concurrent Spark jobs; each thread
    # only plans and waits, the work runs on the executors.
    with ThreadPoolExecutor(max_workers=3) as pool:
        facts = {
            SALES_FACT: pool.submit(wh.stage, sales_fact(t), SALES_FACT, SALES_PARTITION),
            ACTIVITY_FACT: pool.submit(wh.stage, activity_fact(t), ACTIVITY_FACT, ACTIVITY_PARTITION),
        }
        staged.update({name: f.result() for name, f in facts.items()})
        sales = wh.spark.read.parquet(wh.path_of(SALES_FACT, staged[SALES_FACT]))
        activity = wh.spark.read.parquet(wh.path_of(ACTIVITY_FACT, staged[ACTIVITY_FACT]))
        mart_jobs = {
            KPI_MART: pool.submit(wh.stage, marts.sales_kpi_monthly(sales), KPI_MART),
            CROSS_SELL_MART: pool.submit(wh.stage, marts.cross_sell_yearly(sales), CROSS_SELL_MART),
            TRAFFIC_MART: pool.submit(wh.stage, marts.website_traffic_weekly(activity), TRAFFIC_MART),
        }
        staged.update({name: f.result() for name, f in mart_jobs.items()})
    wh.commit(staged)
    wh.append_log([refresh_message(m) for m in MARTS], at or now_wallclock())
    counts = [
        (name, wh.spark.read.parquet(wh.path_of(name, staged[name])).count())
        for name in (SALES_FACT, ACTIVITY_FACT, *MARTS)
    ]
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
    ])
    return wh.spark.createDataFrame(counts, schema)


def exports_to_marts(spark: SparkSession, csv_dir: str, out_dir: str, backslash: bool = False) -> Warehouse:
    """From the six CSV exports to facts and marts: only rows that the load accepts reach them.

    ``out_dir`` is a new folder; it gets the loaded tables, the quarantine and, below
    ``warehouse``, the facts, marts and their log.
    """
    load_shop(spark, csv_dir, out_dir, backslash)
    wh = Warehouse(spark, f"{out_dir}/warehouse")
    run_warehouse_batch(wh, LoadedTables(spark, out_dir))
    return wh


def scheduled_refresh(
    wh: Warehouse, t: Tables, runs: list[tuple[str, dt.datetime]]
) -> DataFrame:
    """Run mart refreshes at the given times, in order; return the log rows of these runs only."""
    for mart, at in runs:
        ensure_facts(wh, t, mart)
        refresh_mart(wh, mart, at)
    return wh.spark.createDataFrame([(refresh_message(mart), at) for mart, at in runs], LOG_SCHEMA)


# -- runs over a folder of raw tables --------------------------------------------

def build_sales_performance_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sales fact, store it by order month, and read it back."""
    wh = new_warehouse(spark)
    store_sales_fact(wh, Tables(spark, tables_dir))
    return wh.read(SALES_FACT)


def build_website_activity_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the session fact, store it by session month, and read it back."""
    wh = new_warehouse(spark)
    store_activity_fact(wh, Tables(spark, tables_dir))
    return wh.read(ACTIVITY_FACT)


def _refreshed(spark: SparkSession, tables_dir: str, mart: str) -> DataFrame:
    wh = new_warehouse(spark)
    t = Tables(spark, tables_dir)
    ensure_facts(wh, t, mart)
    refresh_mart(wh, mart)
    return wh.read(mart)


def refresh_sales_kpi_monthly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sales fact, rebuild the monthly KPI mart, log it, read it back."""
    return _refreshed(spark, tables_dir, KPI_MART)


def refresh_cross_sell_yearly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sales fact, rebuild the yearly cross-sell mart, log it, read it back."""
    return _refreshed(spark, tables_dir, CROSS_SELL_MART)


def refresh_website_traffic_weekly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the session fact, rebuild the weekly traffic mart, log it, read it back."""
    return _refreshed(spark, tables_dir, TRAFFIC_MART)


def landing_pages_by_year_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions per year and landing page, exposed as a named view."""
    df = marts.landing_pages_by_year(activity_fact(Tables(spark, tables_dir)))
    df.createOrReplaceTempView(LANDING_VIEW)
    return spark.table(LANDING_VIEW)


def warehouse_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both facts and the three marts in one re-runnable run."""
    return run_warehouse_batch(new_warehouse(spark), Tables(spark, tables_dir))


def scheduled_mart_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each mart refresh once, at fixed times, and return the refresh log."""
    runs = [
        (KPI_MART, dt.datetime(2015, 4, 1, 0, 0)),
        (CROSS_SELL_MART, dt.datetime(2015, 4, 1, 0, 1)),
        (TRAFFIC_MART, dt.datetime(2015, 4, 1, 0, 2)),
    ]
    return scheduled_refresh(new_warehouse(spark), Tables(spark, tables_dir), runs)


def month_scorecard_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs of every product for March 2015, from the stored monthly mart."""
    return reports.month_scorecard(_refreshed(spark, tables_dir, KPI_MART))


def margin_by_month_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of 2014 by total margin, from the stored monthly mart."""
    return reports.margin_by_month(_refreshed(spark, tables_dir, KPI_MART))


def cross_sell_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored cross-sell mart."""
    return reports.cross_sell_report(_refreshed(spark, tables_dir, CROSS_SELL_MART))


def campaign_conversion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per campaign and device for recent weeks."""
    return reports.campaign_conversion(_refreshed(spark, tables_dir, TRAFFIC_MART))


def campaign_device_mix_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session counts per campaign and device for recent weeks."""
    return reports.campaign_device_mix(_refreshed(spark, tables_dir, TRAFFIC_MART))


def source_bounce_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bounces of one traffic source."""
    return reports.source_bounce(_refreshed(spark, tables_dir, TRAFFIC_MART))


def refund_lag_quarter_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days to refund over the first quarter of 2015, from item rows."""
    return reports.refund_lag_quarter(sales_fact(Tables(spark, tables_dir)))


def monthly_best_sellers_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_best_sellers(marts.sales_kpi_monthly(sales_fact(Tables(spark, tables_dir))))


def monthly_worst_refund_rate_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_worst_refund_rate(
        marts.sales_kpi_monthly(sales_fact(Tables(spark, tables_dir)))
    )


def yearly_top_primary_product_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_top_primary_product(
        marts.cross_sell_yearly(sales_fact(Tables(spark, tables_dir)))
    )


def yearly_top_cross_sell_pair_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_top_cross_sell_pair(
        marts.cross_sell_yearly(sales_fact(Tables(spark, tables_dir)))
    )


def weekly_top_campaign_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_top_campaign(
        marts.website_traffic_weekly(activity_fact(Tables(spark, tables_dir)))
    )


def yearly_top_landing_page_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_top_landing_page(
        marts.landing_pages_by_year(activity_fact(Tables(spark, tables_dir)))
    )


def traffic_weekly_by_source_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly paid traffic per source, one campaign value carried along."""
    return marts.traffic_weekly_by_source(activity_fact(Tables(spark, tables_dir)))


def activity_lookup(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, session_id: int, order_id: int
) -> DataFrame:
    """Session-fact rows of one session id or one order id.

    The fact is built only for the sessions that can match: the given one and
    the session(s) of the given order.  That id set is tiny (its size is
    checked before it is broadcast) and semi-joins cut every input down first.
    """
    wanted = orders.where(F.col("order_id") == F.lit(order_id)).select("website_session_id").union(
        sessions.sparkSession.createDataFrame([(session_id,)], "website_session_id bigint")
    ).distinct()
    ids = maybe_broadcast(wanted)
    a = build_website_activity(
        sessions.join(ids, "website_session_id", "left_semi"),
        pageviews.join(ids, "website_session_id", "left_semi"),
        orders.join(ids, "website_session_id", "left_semi"),
    )
    return a.where(
        (F.col("website_session_id") == F.lit(session_id)) | (F.col("order_id") == F.lit(order_id))
    )


def activity_lookup_run(
    spark: SparkSession, tables_dir: str, session_id: int = 1, order_id: int = 1
) -> DataFrame:
    """Session-fact rows of session 1 or order 1."""
    t = Tables(spark, tables_dir)
    return activity_lookup(t.website_sessions, t.website_pageviews, t.shop_orders, session_id, order_id)


# Reference SQL (DuckDB) for the runs whose result is stated over the facts.

WAREHOUSE_BATCH_RUN_SQL = (
    "WITH " + sales_performance_cte() + "," + website_activity_cte() + ","
    + SALES_KPI_MONTHLY_CTE + "," + CROSS_SELL_YEARLY_CTE + "," + WEBSITE_TRAFFIC_WEEKLY_CTE
    + """
SELECT 'sales_performance' AS table_name, count(*) AS n_rows FROM sales_performance
UNION ALL SELECT 'website_activity', count(*) FROM website_activity
UNION ALL SELECT 'sales_kpi_monthly', count(*) FROM sales_kpi_monthly
UNION ALL SELECT 'cross_sell_yearly', count(*) FROM cross_sell_yearly
UNION ALL SELECT 'website_traffic_weekly', count(*) FROM website_traffic_weekly"""
)

SCHEDULED_MART_REFRESH_SQL = """
SELECT * FROM (VALUES
  ('Scheduled event was executed for the sales_kpi_monthly table.', TIMESTAMP '2015-04-01 00:00:00'),
  ('Scheduled event was executed for the cross_sell_yearly table.', TIMESTAMP '2015-04-01 00:01:00'),
  ('Scheduled event was executed for the website_traffic_weekly table.', TIMESTAMP '2015-04-01 00:02:00')
) AS log(message, processed_dttm)"""

ACTIVITY_LOOKUP_SQL = (
    "WITH " + website_activity_cte()
    + "\nSELECT * FROM website_activity WHERE website_session_id = 1 OR order_id = 1"
)
