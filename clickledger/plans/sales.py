"""The item-level sales fact (``sales_performance``).

One row per order item whose order and product exist, times each refund of
that item.  Calendar columns come from the *order's* timestamp.  The primary
item of an order is its lowest ``order_item_id``; its product is copied to
every item of the order.

Plan shape: the primary item is an aggregate per order (map-side partial,
so even an order holding a large share of all items collapses before the
shuffle) joined back on ``order_id``, the key on which items and orders
also meet, so those joins share one shuffle of the items.  Refunds attach
by item id, which costs a second shuffle of the item rows; refunds are a
small side.  The product catalogue (a handful of rows) is broadcast behind
a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions import calendar as cal
from clickledger.functions.numeric import zero_if_null
from clickledger.runtime import maybe_broadcast

SALES_COLUMNS = [
    "order_id", "order_item_id", "order_created_at_dttm", "order_created_at_yr",
    "order_created_at_mth", "order_created_at_wk", "order_created_at_mth_end_dt",
    "order_created_at_wk_start_dt", "product_id", "primary_product_id",
    "is_primary_product", "product_name", "primary_product_name", "product_release_dt",
    "price_usd", "cogs_usd", "margin_usd", "refund_id", "refund_created_at_dttm",
    "is_refunded", "day_diff_order_refund", "refund_amount_usd",
]
SALES_PARTITION = "order_created_at_mth_end_dt"


def primary_items(items: DataFrame) -> DataFrame:
    """Per order: the lowest item id and that item's product."""
    return items.groupBy("order_id").agg(
        F.min("order_item_id").alias("primary_item_id"),
        F.min_by("product_id", "order_item_id").alias("primary_product_id"),
    )


def attach_refunds(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Left join of refunds by item id; several refunds multiply the item."""
    r = refunds.select(
        F.col("order_item_id"),
        F.col("order_item_refund_id").alias("refund_id"),
        F.col("created_at").alias("refund_created_at_dttm"),
        F.col("refund_amount_usd").alias("_refund_amount"),
    )
    return lines.join(r, "order_item_id", "left")


def build_sales_performance(
    items: DataFrame, orders: DataFrame, products: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Build the item-level sales fact from the four shop tables."""
    items = items.select("order_item_id", "order_id", "product_id", "price_usd", "cogs_usd")
    order_ts = orders.select("order_id", F.col("created_at").alias("order_created_at_dttm"))
    per_order = order_ts.join(primary_items(items), "order_id")

    catalogue = maybe_broadcast(
        products.select(
            "product_id", "product_name",
            F.to_date("created_at").alias("product_release_dt"),
        )
    )
    primary_names = catalogue.select(
        F.col("product_id").alias("primary_product_id"),
        F.col("product_name").alias("primary_product_name"),
    )

    lines = (
        items.join(per_order, "order_id")
        .join(catalogue, "product_id")
        .join(primary_names, "primary_product_id", "left")
    )
    lines = attach_refunds(lines, refunds)

    ts = F.col("order_created_at_dttm")
    price = zero_if_null(F.col("price_usd"), "decimal(6,2)")
    cogs = zero_if_null(F.col("cogs_usd"), "decimal(6,2)")
    return lines.select(
        "order_id",
        "order_item_id",
        ts.alias("order_created_at_dttm"),
        cal.year_of(ts).alias("order_created_at_yr"),
        cal.month_of(ts).alias("order_created_at_mth"),
        cal.week_sunday(ts).alias("order_created_at_wk"),
        cal.month_end(ts).alias("order_created_at_mth_end_dt"),
        cal.week_start(ts).alias("order_created_at_wk_start_dt"),
        "product_id",
        "primary_product_id",
        (F.col("order_item_id") == F.col("primary_item_id")).cast("int").alias("is_primary_product"),
        "product_name",
        "primary_product_name",
        "product_release_dt",
        price.alias("price_usd"),
        cogs.alias("cogs_usd"),
        (price - cogs).cast("decimal(7,2)").alias("margin_usd"),
        *refund_columns(),
    )


REFUND_COLUMNS = [
    "refund_id", "refund_created_at_dttm", "is_refunded", "day_diff_order_refund",
    "refund_amount_usd",
]


def refund_columns() -> list:
    """The fact's refund columns from an attached refund (see :func:`attach_refunds`)."""
    refunded = F.col("refund_id").isNotNull()
    return [
        F.col("refund_id"),
        F.col("refund_created_at_dttm"),
        refunded.cast("int").alias("is_refunded"),
        F.when(
            refunded,
            cal.days_between(F.col("refund_created_at_dttm"), F.col("order_created_at_dttm")),
        ).alias("day_diff_order_refund"),
        F.coalesce(F.col("_refund_amount"), F.lit(0).cast("decimal(6,2)"))
        .cast("decimal(6,2)")
        .alias("refund_amount_usd"),
    ]


def apply_refunds(fact: DataFrame, refunds: DataFrame) -> DataFrame:
    """Recompute the refund columns of fact rows from a set of refunds.

    Rows of one item collapse to one before the refunds are attached, so
    applying the full refund table to a fact built without refunds gives
    the fact built with them.
    """
    keep = [c for c in fact.columns if c not in REFUND_COLUMNS]
    items = fact.select(*keep).dropDuplicates(["order_item_id"])
    out = attach_refunds(items, refunds)
    return out.select(*keep, *refund_columns()).select(*fact.columns)


# Reference SQL (DuckDB) for the fact, over the raw tables registered under
# their own names.  It states the primary item with a window rather than an
# aggregate, as an independent formulation.  ``{items}`` names the item
# relation so partial loads can reuse it.
SALES_PERFORMANCE_CTE = """
sales_performance AS (
  SELECT i.order_id, i.order_item_id,
    o.created_at AS order_created_at_dttm,
    CAST(year(o.created_at) AS INT) AS order_created_at_yr,
    CAST(month(o.created_at) AS INT) AS order_created_at_mth,
    CAST(strftime(o.created_at, '%U') AS INT) AS order_created_at_wk,
    last_day(CAST(o.created_at AS DATE)) AS order_created_at_mth_end_dt,
    CAST(date_trunc('week', o.created_at) AS DATE) AS order_created_at_wk_start_dt,
    i.product_id, i.primary_product_id,
    CAST(i.order_item_id = i.primary_item_id AS INT) AS is_primary_product,
    p.product_name, pp.product_name AS primary_product_name,
    CAST(p.created_at AS DATE) AS product_release_dt,
    coalesce(i.price_usd, 0)::DECIMAL(6,2) AS price_usd,
    coalesce(i.cogs_usd, 0)::DECIMAL(6,2) AS cogs_usd,
    CAST(coalesce(i.price_usd, 0) - coalesce(i.cogs_usd, 0) AS DECIMAL(7,2)) AS margin_usd,
    r.order_item_refund_id AS refund_id,
    r.created_at AS refund_created_at_dttm,
    CAST(r.order_item_refund_id IS NOT NULL AS INT) AS is_refunded,
    CASE WHEN r.order_item_refund_id IS NOT NULL THEN
      CAST(date_diff('day', CAST(o.created_at AS DATE), CAST(r.created_at AS DATE)) AS INT) END
      AS day_diff_order_refund,
    CAST(coalesce(r.refund_amount_usd, 0) AS DECIMAL(6,2)) AS refund_amount_usd
  FROM (
    SELECT *,
      min(order_item_id) OVER (PARTITION BY order_id) AS primary_item_id,
      first_value(product_id) OVER (PARTITION BY order_id ORDER BY order_item_id) AS primary_product_id
    FROM {items}
  ) i
  JOIN shop_orders o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN products pp ON pp.product_id = i.primary_product_id
  LEFT JOIN order_item_refunds r ON r.order_item_id = i.order_item_id
)"""


def sales_performance_cte(items: str = "order_items") -> str:
    return SALES_PERFORMANCE_CTE.format(items=items)


BUILD_SALES_PERFORMANCE_SQL = "WITH " + sales_performance_cte() + "\nSELECT * FROM sales_performance"
