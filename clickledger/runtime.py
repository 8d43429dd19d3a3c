"""Session-level helpers: where to put working tables and how big a side is."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables below this many rows are broadcast; anything larger is
# left to the planner (sort-merge join, AQE skew handling).
BROADCAST_ROW_LIMIT = 100_000


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared working folder.

    The folder is the one the cluster names in ``spark.checkpoint.dir``.  When
    the setting is absent and Spark runs in local mode (tests, a laptop), a
    fresh local folder is made and registered as the checkpoint folder; on a
    cluster an absent setting is an error, since executors cannot share a
    machine-local folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="clickledger-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared working folder."""
    return f"{shared_dir(spark)}/clickledger/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Only ``limit + 1`` rows are ever counted, so the check is cheap even on a
    large input.  Used to guard broadcasts of tables that could grow.
    """
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if its size is checked to be small."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df
