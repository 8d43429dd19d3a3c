"""Dense, increasing ids over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here rows are range-partitioned and sorted within partitions, each partition
numbers its rows locally, and a per-partition offset (one small row per
partition, so its size is bounded by the partition count, not the data) is
broadcast back.  The sorted, locally numbered rows are checkpointed first, so
recomputation after a lost executor cannot renumber them differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.runtime import ensure_checkpoint_dir


def assign_ids(
    df: DataFrame, order: list[Column | str], start: int = 1, id_col: str = "new_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + position - 1 under ``order`` (positions 1..n)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id() is (partition << 33) + position in partition.
    numbered = numbered.withColumn(
        "__local", F.col("__local") - F.shiftleft(F.col("__part").cast("long"), 33)
    )
    sizes = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, subset=["__offset"])
    out = numbered.join(F.broadcast(offsets), "__part").withColumn(
        id_col, F.lit(start).cast("long") + F.col("__offset") + F.col("__local")
    )
    return out.drop("__part", "__local", "__offset")
