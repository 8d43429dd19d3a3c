"""A stored fact in buckets that split as they fill.

A bucket holds the rows of one month whose keys hash into a range of slots.  A
directory, kept as numbered markers, lists for each bucket its range, its rows and
the folder with its files.  Replacing buckets writes new folders and then the next
marker, so readers see all of a batch or nothing of it, and no file ever changes.

A bucket found too full when it is next replaced is written as several, each with
an equal part of its slots.  So the work of a batch depends on the buckets it
touches and not on how large their month has become.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.runtime import BROADCAST_ROW_LIMIT
from clickledger.sources.store import Commits

MONTH, BUCKET, START = "_month", "_bucket", "_start"
SLOTS = 1 << 12
MOST_ROWS = 2_000_000  # rows that a bucket may hold before it is split
BROADCAST_SLOTS = 1_000_000  # 20 years of months with all their slots; a slot takes few bytes

RANGES = "_month date, _start int, _end int"


def bucket_of(c: Column, n: int) -> Column:
    """The slot of a key, from 0 to ``n - 1``."""
    return F.pmod(F.xxhash64(c), F.lit(n)).cast("int")


class BucketStore:
    """The fact below ``path``, with ``slots`` slots a month."""

    def __init__(self, spark: SparkSession, path: str, slots: int = SLOTS, most_rows: int = MOST_ROWS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.slots = slots
        self.most_rows = most_rows
        self.commits = Commits(spark, path)

    def directory(self) -> dict[tuple[dt.date, int], tuple[int, int, str]]:
        """By month and first slot: the slot behind the last one, the number of rows and the folder."""
        return {(dt.date.fromisoformat(m), start): (end, n, folder)
                for m, buckets in self.commits.latest()[1].items() for start, end, n, folder in buckets}

    def cover(self, parts: DataFrame) -> DataFrame:
        """All slots of the buckets that hold any of ``parts`` (month, slot), with the bucket they shall go to."""
        known = self.directory()
        buckets = self.spark.createDataFrame([(m, s, e) for (m, s), (e, _, _) in known.items()], RANGES)
        slot = F.col(BUCKET)
        touched = parts.join(F.broadcast(buckets) if len(known) <= BROADCAST_ROW_LIMIT else buckets, MONTH, "left").where(
            F.col(START).isNull() | (slot >= F.col(START)) & (slot < F.col("_end")))
        ranges = []
        for month, start in touched.select(MONTH, START).distinct().collect():
            end, n, _ = known.get((month, start), (self.slots, 0, ""))
            start = start or 0
            pieces = min(end - start, 1 << max(0, -(-n // self.most_rows) - 1).bit_length())
            bounds = [start + (end - start) * i // pieces for i in range(pieces + 1)]
            ranges += [(month, a, b) for a, b in zip(bounds, bounds[1:])]
        rows = self.spark.createDataFrame(ranges, RANGES)
        slots = rows.select(MONTH, START, "_end", F.explode(F.sequence(START, F.col("_end") - 1)).alias(BUCKET))
        return F.broadcast(slots) if sum(b - a for _, a, b in ranges) <= BROADCAST_SLOTS else slots

    def replace(self, rows: DataFrame, cover: DataFrame) -> None:
        """Put ``rows``, which carry month and slot, in place of all that the buckets in ``cover`` held."""
        folder = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/{folder}"
        rows.join(cover.drop("_end"), [MONTH, BUCKET]).drop(BUCKET).hint("rebalance", MONTH, START).write.partitionBy(
            MONTH, START).parquet(target)
        place = T.StructType([T.StructField(MONTH, T.DateType()), T.StructField(START, T.IntegerType())])
        counts = {(m, s): n for m, s, n in
                  self.spark.read.schema(place).parquet(target).groupBy(MONTH, START).count().collect()}
        ranges = cover.select(MONTH, START, "_end").distinct().collect()

        def change(state: dict) -> dict:
            state = dict(state)
            for month in {m for m, _, _ in ranges}:
                mine = [(s, e) for m, s, e in ranges if m == month]
                kept = [b for b in state.get(month.isoformat(), []) if not any(s < b[1] and b[0] < e for s, e in mine)]
                new = [[s, e, counts[month, s], folder] for s, e in mine if (month, s) in counts]
                # A bucket without rows keeps its range, so that the ranges of a month have no gaps.
                state[month.isoformat()] = sorted(kept + new + [[s, e, 0, ""] for s, e in mine if (month, s) not in counts])
            return state

        self.commits.publish(change)

    def is_empty(self) -> bool:
        """Whether nothing has been put here yet."""
        return self.commits.latest()[0] == 0

    def start_from(self, other: BucketStore) -> None:
        """Hold what ``other`` holds now.  Its files are not copied, so they have to stay."""
        state = {month: [[s, e, n, folder and other._folder(folder)] for s, e, n, folder in buckets]
                 for month, buckets in other.commits.latest()[1].items()}
        self.commits.publish(lambda _: state)

    def _folder(self, name: str) -> str:
        return name if "/" in name else f"{self.path}/{name}"

    def read(self, schema: T.StructType, cover: DataFrame | None = None) -> DataFrame:
        """All rows, with the columns of ``schema``; with ``cover``, only the buckets that share slots with it."""
        ranges = None if cover is None else cover.select(MONTH, START, "_end").distinct().collect()
        paths = [f"{self._folder(folder)}/{MONTH}={month.isoformat()}/{START}={start}"
                 for (month, start), (end, _, folder) in self.directory().items()
                 if folder and (ranges is None or any(m == month and s < end and start < e for m, s, e in ranges))]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
