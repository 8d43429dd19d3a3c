"""Integrity reports over the shop, marketplace, incident and document tables.

The declared keys, relationships and domains of the warehouse live here as
plain data; the checks themselves are generic (:mod:`clickledger.operators.quality`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.numbering import assign_ids
from clickledger.operators.relational import union_all
from clickledger.operators.quality import (
    basket_sizes, check_domains, check_foreign_key, check_not_null, check_primary_key,
)
from clickledger.sources.tables import MARKETPLACE_TABLES, SCHEMAS, SHOP_TABLES, Tables

# Declared keys of every keyed input table, in key-column order.
PRIMARY_KEYS: dict[str, list[str]] = {
    "website_sessions": ["website_session_id"],
    "website_pageviews": ["website_pageview_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_item_id"],
    "order_item_refunds": ["order_item_refund_id"],
    "mp_customers": ["customer_id"],
    "mp_orders": ["order_id", "customer_id"],
    "mp_order_items": ["order_id", "order_item_id", "product_id", "seller_id"],
    "mp_order_reviews": ["review_id", "order_id"],
    "birdstrikes": ["id"],
    "catalog_documents": ["doc_id"],
}

# The six shop relationships: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("website_pageviews", "website_session_id", "website_sessions", "website_session_id"),
    ("shop_orders", "website_session_id", "website_sessions", "website_session_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_item_refunds", "order_item_id", "order_items", "order_item_id"),
    ("order_item_refunds", "order_id", "shop_orders", "order_id"),
]

# Declared text widths (characters) of the shop tables.
SHOP_WIDTHS: dict[str, dict[str, int]] = {
    "website_sessions": {
        "utm_source": 12, "utm_campaign": 20, "utm_content": 15,
        "device_type": 15, "http_referer": 30,
    },
    "website_pageviews": {"pageview_url": 50},
    "products": {"product_name": 50},
}
# Id and money columns that must not be negative.
SHOP_NON_NEGATIVE: dict[str, list[str]] = {
    "website_sessions": ["website_session_id", "user_id"],
    "website_pageviews": ["website_pageview_id", "website_session_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id", "website_session_id", "user_id"],
    "order_items": ["order_item_id", "order_id", "product_id", "price_usd", "cogs_usd"],
    "order_item_refunds": [
        "order_item_refund_id", "order_item_id", "order_id", "refund_amount_usd",
    ],
}
SHOP_AT_LEAST_ONE: dict[str, list[str]] = {"shop_orders": ["items_purchased"]}

CHECKED_TABLES = SHOP_TABLES + MARKETPLACE_TABLES + ("birdstrikes", "catalog_documents")


def primary_key_violations(t: Tables) -> DataFrame:
    return union_all([check_primary_key(getattr(t, n), n, k) for n, k in PRIMARY_KEYS.items()])


def orphan_rows(t: Tables) -> DataFrame:
    return union_all([
        check_foreign_key(getattr(t, c), cc, getattr(t, p), pc, f"{c}.{cc}")
        for c, cc, p, pc in FOREIGN_KEYS
    ])


def null_counts(t: Tables) -> DataFrame:
    return union_all([check_not_null(getattr(t, n), n) for n in CHECKED_TABLES])


def domain_violations(t: Tables) -> DataFrame:
    return union_all([
        check_domains(
            getattr(t, n), n, SHOP_WIDTHS.get(n, {}), SHOP_NON_NEGATIVE.get(n, []),
            SHOP_AT_LEAST_ONE.get(n, []),
        )
        for n in SHOP_TABLES
    ])


def dedupe_pageviews(pageviews: DataFrame) -> DataFrame:
    """Collapse re-delivered copies (rows equal in every column); keep late rows."""
    return pageviews.dropDuplicates()


def renumber_pageviews(pageviews: DataFrame, start: int = 1) -> DataFrame:
    """New increasing ids by time, session and URL, as an auto-increment would."""
    rows = pageviews.drop("website_pageview_id")
    numbered = assign_ids(rows, ["created_at", "website_session_id", "pageview_url"], start)
    return numbered.select("new_id", "created_at", "website_session_id", "pageview_url")


def primary_key_violations_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated keys in every keyed input table."""
    return primary_key_violations(Tables(spark, tables_dir))


def orphan_rows_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows without a parent in the six shop relationships."""
    return orphan_rows(Tables(spark, tables_dir))


def null_counts_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and empty counts per column of every input table."""
    return null_counts(Tables(spark, tables_dir))


def domain_violations_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-long strings and negative ids or amounts in the shop tables."""
    return domain_violations(Tables(spark, tables_dir))


def basket_size_distribution_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders by number of items and distinct products."""
    return basket_sizes(Tables(spark, tables_dir).order_items)


def dedupe_pageviews_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pageview feed without re-delivered copies."""
    return dedupe_pageviews(Tables(spark, tables_dir).website_pageviews)


def renumber_pageviews_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pageviews with new ids from 1 in time order."""
    return renumber_pageviews(Tables(spark, tables_dir).website_pageviews)


# Reference SQL (DuckDB), generated from the same declarations.
def _pk_sql(table: str, keys: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, [{', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}] AS key_values, "
        f"CASE WHEN {any_null} THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS n_rows "
        f"FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR {any_null}"
    )


def _fk_sql(child: str, col: str, parent: str, pcol: str) -> str:
    first = SCHEMAS[child].fieldNames()[0]
    return (
        f"SELECT DISTINCT '{child}.{col}' AS relation, c.{first} AS child_id, c.{col} AS parent_id "
        f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    )


def _nulls_sql(table: str) -> str:
    parts = []
    for f in SCHEMAS[table].fields:
        blank = (
            f"count(*) FILTER (WHERE \"{f.name}\" = '')" if f.dataType.typeName() == "string"
            else "CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count(\"{f.name}\") AS n_null, {blank} AS n_blank FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _domain_sql(table: str) -> list[str]:
    first = SCHEMAS[table].fieldNames()[0]
    out = []

    def rule(col: str, cond: str, name: str) -> str:
        return (
            f"SELECT DISTINCT '{table}' AS table_name, '{col}' AS column_name, {first} AS row_id, "
            f"CAST({col} AS VARCHAR) AS value, '{name}' AS rule FROM {table} WHERE {cond}"
        )

    for c, w in SHOP_WIDTHS.get(table, {}).items():
        out.append(rule(c, f"length({c}) > {w}", "too_long"))
    for c in SHOP_NON_NEGATIVE.get(table, []):
        out.append(rule(c, f"{c} < 0", "negative"))
    for c in SHOP_AT_LEAST_ONE.get(table, []):
        out.append(rule(c, f"{c} < 1", "below_one"))
    return out


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL ".join(_pk_sql(t, k) for t, k in PRIMARY_KEYS.items())
ORPHAN_ROWS_SQL = "\nUNION ALL ".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)
NULL_COUNTS_SQL = "\nUNION ALL ".join(_nulls_sql(t) for t in CHECKED_TABLES)
DOMAIN_VIOLATIONS_SQL = "\nUNION ".join(q for t in SHOP_TABLES for q in _domain_sql(t))
BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT n_items, n_distinct_products, count(*) AS n_orders FROM (
  SELECT order_id, count(*) AS n_items, count(DISTINCT product_id) AS n_distinct_products
  FROM order_items GROUP BY order_id
) GROUP BY n_items, n_distinct_products"""
DEDUPE_PAGEVIEWS_SQL = "SELECT DISTINCT * FROM website_pageviews"
RENUMBER_PAGEVIEWS_SQL = """
SELECT row_number() OVER (ORDER BY created_at, website_session_id, pageview_url) AS new_id,
  created_at, website_session_id, pageview_url
FROM website_pageviews"""
