"""Order detail lines: one row per order line with product, place and order date.

A four-way inner join of order lines, orders, products and customers, with
the customer's nation as the city and its region as the country.  Lines,
orders and customers grow with the data and meet in sort-merge joins on
their keys; only the nation and region lists, whose sizes are checked, are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.runtime import maybe_broadcast


def order_detail_lines(
    lines: DataFrame, orders: DataFrame, parts: DataFrame, customers: DataFrame,
    nations: DataFrame, regions: DataFrame,
) -> DataFrame:
    place = maybe_broadcast(
        nations.select("n_nationkey", "n_name", "n_regionkey").join(
            regions.select(F.col("r_regionkey").alias("n_regionkey"), "r_name"), "n_regionkey"
        )
    )
    cust = customers.select(F.col("c_custkey"), F.col("c_nationkey").alias("n_nationkey")).join(
        place, "n_nationkey"
    )
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderdate")
    p = parts.select(F.col("p_partkey").alias("l_partkey"), "p_name", "p_type")
    rows = (
        lines.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice")
        .join(o, "l_orderkey")
        .join(p, "l_partkey")
        .join(cust, F.col("o_custkey") == F.col("c_custkey"))
    )
    return rows.select(
        F.col("l_orderkey").alias("order_number"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"),
        F.try_divide(F.col("l_extendedprice"), F.col("l_quantity")).alias("unit_price"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("product_line"),
        F.col("n_name").alias("city"),
        F.col("r_name").alias("country"),
        F.col("o_orderdate").alias("order_date"),
    )


def order_detail_lines_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its product, customer place and order date."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

    return order_detail_lines(
        read("lineitem"), read("orders"), read("part"), read("customer"), read("nation"), read("region")
    )


# Reference SQL (DuckDB) over the same tables.
ORDER_DETAIL_LINES_SQL = """
SELECT l.l_orderkey AS order_number, l.l_linenumber AS line_number, l.l_quantity AS quantity,
  l.l_extendedprice / nullif(l.l_quantity, 0) AS unit_price, p.p_name AS product_name,
  p.p_type AS product_line, n.n_name AS city, r.r_name AS country, o.o_orderdate AS order_date
FROM lineitem l
JOIN orders o ON o.o_orderkey = l.l_orderkey
JOIN part p ON p.p_partkey = l.l_partkey
JOIN customer c ON c.c_custkey = o.o_custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN region r ON r.r_regionkey = n.n_regionkey"""
