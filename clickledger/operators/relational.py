"""Small relational helpers shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select columns under display names (spaces and symbols allowed), in order."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


RECONCILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_before", T.LongType(), False),
    T.StructField("rows_after", T.LongType(), False),
    T.StructField("rows_added", T.LongType(), False),
])


def count_tables(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of named tables, one count job per table."""
    return {name: df.count() for name, df in tables.items()}


def reconcile_counts(spark: SparkSession, before: dict[str, int], after: dict[str, int]) -> DataFrame:
    """Row counts per table before and after a load, and the difference."""
    rows = [(n, before.get(n, 0), after[n], after[n] - before.get(n, 0)) for n in after]
    return spark.createDataFrame(rows, RECONCILE_SCHEMA)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
