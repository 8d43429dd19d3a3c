"""Keeping the sales and session facts current from streams of new rows.

Each job reads a feed folder as a Structured Streaming source with an
explicit schema and does its work in ``foreachBatch``:

1. **Land** the batch's rows with the place in the fact they affect (month,
   hash slot of the order or session id), in folders per month and
   ``batch_id``.  Landing only appends; readers drop exact copies, so a
   replayed batch changes nothing.
2. **Rebuild** every touched bucket of the fact (see
   :mod:`clickledger.streaming.buckets`) from immutable inputs only: the landed rows, the static tables and, where the
   job starts from a seeded fact, the seed.  The stored fact is never read
   to compute itself, so a batch that failed half way is repaired by its
   replay.
3. **Replace** just those buckets, all at once.

The stream's checkpoint records which files formed which batch, so a stop
and a restart resume where they left off.  Partition pruning keeps step 2
proportional to the touched buckets rather than to the history.  Items
whose order is missing are kept as a pending snapshot per batch and retried
by every later batch.

Idempotency assumes one writer per target, as one streaming query is.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.functions import calendar as cal
from clickledger.plans.sales import SALES_COLUMNS, apply_refunds, build_sales_performance
from clickledger.plans.traffic import ACTIVITY_COLUMNS, build_website_activity, distinct_landers
from clickledger.runtime import maybe_broadcast
from clickledger.sources.store import LOG_SCHEMA, now_wallclock
from clickledger.sources.tables import SCHEMAS
from clickledger.streaming.buckets import BUCKET, MONTH, SLOTS, BucketStore, bucket_of

BATCH = "batch_id"
ORDER_TS, ORDER_SESSION = "_order_ts", "_order_session"
IS_LANDING = "_is_landing"
DEFAULT_BUCKETS = SLOTS

SALES_MESSAGE = "Trigger was executed. New order id was inserted into the sales_performance table: "
ACTIVITY_MESSAGE = "Trigger was executed. New order id was inserted into the website_activity table: "

Parts = DataFrame  # distinct (month, bucket) pairs


# -- plumbing ------------------------------------------------------------------

def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (none if it is missing)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def list_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the ``batch_id=N`` folders directly below ``path``."""
    return [int(n.split("=", 1)[1]) for n in list_dirs(spark, path) if n.startswith(f"{BATCH}=")]


def new_attempt() -> str:
    """A folder name for one attempt at a batch; later attempts sort later."""
    return f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest complete attempt folder below ``path``, if any."""
    done = [n for n in list_dirs(spark, path)
            if n.startswith("attempt-") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    return f"{path}/{max(done)}" if done else None


def overwrite_partitions(df: DataFrame, store: BucketStore, parts: Parts) -> None:
    """Replace all that the buckets of ``parts`` hold by ``df``; leave the others."""
    store.replace(df, parts)


def touched_partitions(df: DataFrame) -> Parts:
    """The distinct (month, bucket) pairs of ``df``; they stay on the cluster."""
    return df.select(MONTH, BUCKET).distinct()


def in_partitions(df: DataFrame, parts: Parts) -> DataFrame:
    """The rows of ``df`` in any of ``parts``.

    The months, of which the calendar bounds the number, prune the scan when it
    is planned; the pairs are joined, however many there are.
    """
    months = [r[0] for r in parts.select(MONTH).distinct().collect()]
    return df.where(F.col(MONTH).isin(months)).join(parts.where(F.col(BUCKET) >= 0), [MONTH, BUCKET], "left_semi")


def keep_buckets(spark: SparkSession, root: str, buckets: int) -> None:
    """Record the number of hash slots at a job's first start and refuse another one later.

    Rows already placed would be looked for in the wrong slot.
    """
    found = [n for n in list_dirs(spark, root) if n.startswith("buckets=")]
    if not found:
        make_dir(spark, f"{root}/buckets={buckets}")
    elif found != [f"buckets={buckets}"]:
        raise ValueError(f"{root} was started with {found[0]}, not buckets={buckets}")


def make_dir(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def with_place(schema: T.StructType, batch: bool = False) -> T.StructType:
    extra = [T.StructField(MONTH, T.DateType()), T.StructField(BUCKET, T.IntegerType())]
    if batch:
        extra.append(T.StructField(BATCH, T.LongType()))
    return T.StructType(list(schema.fields) + extra)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Parts,
               batch: bool = False) -> DataFrame:
    """Rows of the given (month, slot) pairs of a partitioned folder.

    Months are folder partitions and are pruned by the listing.
    """
    df = spark.read.schema(with_place(schema, batch)).option("basePath", path).parquet(path)
    df = in_partitions(df, parts).select(*df.columns)
    return df.drop(BATCH) if batch else df


def land_rows(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch's placed rows to its own (month, batch) partitions.

    Landing only ever adds files.  A replayed batch adds the same rows
    again, and every reader of landed rows drops exact copies.
    """
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .hint("rebalance", MONTH)
        .sortWithinPartitions(BUCKET)
        .write.mode("append")
        .partitionBy(MONTH, BATCH)
        .parquet(path)
    )


def empty_schema_of(spark: SparkSession, build, *tables: str) -> T.StructType:
    return build(*[spark.createDataFrame([], SCHEMAS[t]) for t in tables]).schema


def sales_schema(spark: SparkSession) -> T.StructType:
    return empty_schema_of(
        spark, build_sales_performance, "order_items", "shop_orders", "products", "order_item_refunds"
    )


def activity_schema(spark: SparkSession) -> T.StructType:
    return empty_schema_of(
        spark, build_website_activity, "website_sessions", "website_pageviews", "shop_orders"
    )


def read_sales_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored sales fact, in the fact's column order."""
    return BucketStore(spark, path).read(sales_schema(spark)).select(*SALES_COLUMNS)


def read_activity_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored session fact, in the fact's column order."""
    return BucketStore(spark, path).read(activity_schema(spark)).select(*ACTIVITY_COLUMNS)


@dataclass(frozen=True)
class Layout:
    """The folders of one upkeep job."""

    root: str

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def pending(self) -> str:
        return f"{self.root}/pending"

    @property
    def base(self) -> str:
        """The seed, in buckets as the fact."""
        return f"{self.root}/base"

    @property
    def log(self) -> str:
        return f"{self.root}/log"


def seed_fact(seed: DataFrame, times: DataFrame, base: BucketStore, target: BucketStore) -> None:
    """Write the seed unless an earlier start did, and let the fact begin with the seed's own files.

    ``times`` has the times that place the seed's rows, so that the seed is computed only once.
    """
    if base.is_empty():
        months = times.select(cal.month_end(F.col("created_at")).alias(MONTH), F.lit(0).alias(BUCKET)).distinct()
        overwrite_partitions(seed, base, base.cover(months))
    if target.is_empty():
        target.start_from(base)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a batch's intermediate rows once, in a fresh attempt folder, and read them back.

    Later steps read the staged copy, so the source files are scanned once
    and a recomputation after a lost executor sees the same rows.
    """
    target = f"{path}/{new_attempt()}"
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


# -- items ----------------------------------------------------------------------

class ItemLanding:
    """Lands order items by their order's (month, bucket); keeps orphans pending.

    Each landed item carries its order's time and session, taken from the
    orders table when it lands, so later rebuilds need not read that table
    again and a replay sees the same values.
    """

    def __init__(self, spark: SparkSession, orders: DataFrame, layout: Layout, buckets: int):
        self.spark = spark
        self.orders = orders
        self.layout = layout
        self.buckets = buckets
        self.schema = SCHEMAS["order_items"]
        self.landed_schema = T.StructType(list(self.schema.fields) + [
            T.StructField(ORDER_TS, T.TimestampNTZType()), T.StructField(ORDER_SESSION, T.LongType()),
        ])

    def order_place(self, orders: DataFrame | None = None, details: bool = False) -> DataFrame:
        o = self.orders if orders is None else orders
        extra = [F.col("created_at").alias(ORDER_TS), F.col("website_session_id").alias(ORDER_SESSION)]
        return o.select(
            "order_id",
            *(extra if details else []),
            cal.month_end(F.col("created_at")).alias(MONTH),
            bucket_of(F.col("order_id"), self.buckets).alias(BUCKET),
        )

    def _previous_pending(self, batch_id: int) -> DataFrame | None:
        """The pending snapshot written by the latest earlier batch, if any.

        Snapshots are found by folder name, so an empty snapshot (every
        pending item resolved) still counts as the latest one.
        """
        for b in sorted((b for b in list_batches(self.spark, self.layout.pending) if b < batch_id),
                        reverse=True):
            path = latest_attempt(self.spark, f"{self.layout.pending}/{BATCH}={b}")
            if path is not None:
                return self.spark.read.schema(self.schema).parquet(path)
        return None

    def land(self, items: DataFrame, batch_id: int) -> DataFrame:
        """Land the batch's items and any pending ones whose order now exists.

        Returns the rows landed by this batch, with their (month, bucket).
        """
        cols = self.schema.fieldNames()
        candidates = items.select(*cols)
        prev = self._previous_pending(batch_id)
        if prev is not None:
            candidates = candidates.unionByName(prev.select(*cols))
        placed = stage(
            candidates.join(self.order_place(details=True), "order_id", "left").select(
                *cols, ORDER_TS, ORDER_SESSION, MONTH, BUCKET
            ),
            f"{self.layout.staging}/items/{BATCH}={batch_id}",
        )
        landed = placed.where(F.col(MONTH).isNotNull())
        land_rows(landed, self.layout.landed, batch_id)
        placed.where(F.col(MONTH).isNull()).select(*cols).write.mode("errorifexists").parquet(
            f"{self.layout.pending}/{BATCH}={batch_id}/{new_attempt()}"
        )
        return landed

    def read(self, parts: Parts) -> DataFrame:
        """All items landed so far in the given partitions, copies collapsed."""
        return read_parts(
            self.spark, self.layout.landed, self.landed_schema, parts, batch=True
        ).dropDuplicates()

    def order_ids(self, parts: Parts) -> DataFrame:
        """The orders in the given partitions that have items so far."""
        return read_parts(
            self.spark, self.layout.landed, self.landed_schema, parts, batch=True
        ).select("order_id").distinct()


class SalesFromItems:
    """Rebuilds touched partitions of the sales fact from landed items."""

    def __init__(self, landing: ItemLanding, products: DataFrame, refunds: DataFrame, target: str):
        self.landing = landing
        self.products = products
        self.refunds = refunds
        self.target = BucketStore(landing.spark, target, landing.buckets)

    def rebuild(self, parts: Parts) -> None:
        parts = self.target.cover(parts)
        if parts.isEmpty():
            return
        items = self.landing.read(parts)
        orders = items.select("order_id", F.col(ORDER_TS).alias("created_at")).distinct()
        refunds = self.refunds.join(items.select("order_item_id"), "order_item_id", "left_semi")
        fact = build_sales_performance(
            items.select(*self.landing.schema.fieldNames()), orders, self.products, refunds
        )
        fact = fact.withColumn(MONTH, F.col("order_created_at_mth_end_dt")).withColumn(
            BUCKET, bucket_of(F.col("order_id"), self.landing.buckets)
        )
        overwrite_partitions(fact, self.target, parts)


class ActivityFromItems:
    """Rebuilds touched sessions of the session fact as their orders get items.

    The fact is seeded once with the sessions as if no order existed; that
    seed is kept as an immutable base.  A touched session's rows are its
    base rows joined to those of its orders that have at least one landed
    item, so pageviews are never rescanned.
    """

    def __init__(self, spark: SparkSession, landing: ItemLanding, sessions: DataFrame,
                 pageviews: DataFrame, layout: Layout, target: str, buckets: int):
        self.spark = spark
        self.landing = landing
        self.sessions = sessions
        self.pageviews = pageviews
        self.base = BucketStore(spark, layout.base, buckets)
        self.target = BucketStore(spark, target, buckets)
        self.buckets = buckets

    def _place(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH, F.col("session_created_at_mth_end")).withColumn(
            BUCKET, bucket_of(F.col("website_session_id"), self.buckets)
        )

    def seed(self) -> None:
        """Write the order-free fact as base and as the starting target (once)."""
        no_orders = self.spark.createDataFrame([], SCHEMAS["shop_orders"])
        seed = self._place(build_website_activity(self.sessions, self.pageviews, no_orders))
        seed_fact(seed, self.sessions, self.base, self.target)

    def rebuild_for_items(self, landed: DataFrame) -> None:
        """Rebuild the sessions whose orders gained items in ``landed``."""
        orders = self.landing.orders
        touched_sessions = landed.select(F.col(ORDER_SESSION).alias("website_session_id")).distinct()
        placed = self._place(
            self.sessions.join(touched_sessions, "website_session_id", "left_semi").select(
                "website_session_id",
                cal.month_end(F.col("created_at")).alias("session_created_at_mth_end"),
            )
        )
        parts = self.target.cover(touched_partitions(placed))
        if parts.isEmpty():
            return
        # The slot of a session follows from its id, so its orders are found without reading the sessions.
        slots = F.broadcast(parts.select(F.col(BUCKET).alias("_slot")).distinct())
        session_orders = orders.join(
            slots, bucket_of(F.col("website_session_id"), self.buckets) == F.col("_slot"), "left_semi"
        )
        order_parts = touched_partitions(self.landing.order_place(session_orders))
        with_items = self.landing.order_ids(order_parts)
        live = maybe_broadcast(session_orders.join(with_items, "order_id", "left_semi").select(
            "website_session_id", F.col("order_id").alias("_order_id")
        ))
        base = self.base.read(activity_schema(self.spark), parts)
        rows = base.join(live, "website_session_id", "left").withColumn(
            "order_id", F.col("_order_id")
        ).withColumn("is_order_created", F.col("order_id").isNotNull().cast("int"))
        overwrite_partitions(self._place(rows.select(*ACTIVITY_COLUMNS)), self.target, parts)


class SalesFromRefunds:
    """Rebuilds touched order partitions of the sales fact as refunds arrive."""

    def __init__(self, spark: SparkSession, items: DataFrame, orders: DataFrame, products: DataFrame,
                 layout: Layout, target: str, buckets: int):
        self.spark = spark
        self.items = items
        self.orders = orders
        self.products = products
        self.layout = layout
        self.base = BucketStore(spark, layout.base, buckets)
        self.target = BucketStore(spark, target, buckets)
        self.buckets = buckets

    def seed(self) -> None:
        """Write the refund-free fact as base and as the starting target (once)."""
        no_refunds = self.spark.createDataFrame([], SCHEMAS["order_item_refunds"])
        seed = self._place(build_sales_performance(self.items, self.orders, self.products, no_refunds))
        seed_fact(seed, self.orders, self.base, self.target)

    def _place(self, fact: DataFrame) -> DataFrame:
        return fact.withColumn(MONTH, F.col("order_created_at_mth_end_dt")).withColumn(
            BUCKET, bucket_of(F.col("order_id"), self.buckets)
        )

    def land(self, refunds: DataFrame, batch_id: int) -> Parts:
        cols = SCHEMAS["order_item_refunds"].fieldNames()
        item_orders = self.items.select("order_item_id", F.col("order_id").alias("_item_order"))
        place = self.orders.select(
            F.col("order_id").alias("_item_order"),
            cal.month_end(F.col("created_at")).alias(MONTH),
            bucket_of(F.col("order_id"), self.buckets).alias(BUCKET),
        )
        placed = stage(
            refunds.select(*cols).join(item_orders, "order_item_id").join(place, "_item_order")
            .select(*cols, MONTH, BUCKET),
            f"{self.layout.staging}/refunds/{BATCH}={batch_id}",
        )
        land_rows(placed, self.layout.landed, batch_id)
        return touched_partitions(placed)

    def rebuild(self, parts: Parts) -> None:
        parts = self.target.cover(parts)
        if parts.isEmpty():
            return
        schema = SCHEMAS["order_item_refunds"]
        refunds = read_parts(self.spark, self.layout.landed, schema, parts, batch=True)
        refunds = refunds.drop(MONTH, BUCKET).dropDuplicates()
        base = in_partitions(self._place(self.base.read(sales_schema(self.spark), parts)), parts)
        overwrite_partitions(apply_refunds(base, refunds), self.target, parts)


class ActivityFromPageviews:
    """Rebuilds touched sessions of the session fact from landed pageviews.

    A landed view carries whether it is stamped exactly at its session's start, so
    a rebuild need not look for landing views among all views again.
    """

    landed_schema = T.StructType([*SCHEMAS["website_pageviews"].fields, T.StructField(IS_LANDING, T.BooleanType())])

    def __init__(self, spark: SparkSession, sessions: DataFrame, orders: DataFrame,
                 layout: Layout, target: str, buckets: int):
        self.spark = spark
        self.sessions = sessions
        self.orders = orders
        self.layout = layout
        self.target = BucketStore(spark, target, buckets)
        self.buckets = buckets

    def _place(self, sessions: DataFrame) -> DataFrame:
        return sessions.withColumn(MONTH, cal.month_end(F.col("created_at"))).withColumn(
            BUCKET, bucket_of(F.col("website_session_id"), self.buckets)
        )

    def land(self, views: DataFrame, batch_id: int) -> Parts:
        place = self._place(self.sessions).select(
            "website_session_id", F.col("created_at").alias("_session_start"), MONTH, BUCKET
        )
        placed = views.join(place, "website_session_id").withColumn(
            IS_LANDING, F.col("created_at") == F.col("_session_start")
        )
        land_rows(placed.select(*self.landed_schema.names, MONTH, BUCKET), self.layout.landed, batch_id)
        landed = self.spark.read.schema(with_place(self.landed_schema, batch=True)).parquet(self.layout.landed)
        return touched_partitions(landed.where(F.col(BATCH) == batch_id))

    def rebuild(self, parts: Parts) -> None:
        """Build the buckets of ``parts`` from all their views; copies of a view change nothing in the fact."""
        parts = self.target.cover(parts)
        if parts.isEmpty():
            return
        views = read_parts(self.spark, self.layout.landed, self.landed_schema, parts, batch=True)
        sessions = in_partitions(self._place(self.sessions), parts).select(*self.sessions.columns)
        landers = distinct_landers(views.where(IS_LANDING))
        fact = build_website_activity(sessions, views, self.orders, landers)
        fact = fact.withColumn(MONTH, F.col("session_created_at_mth_end")).withColumn(
            BUCKET, bucket_of(F.col("website_session_id"), self.buckets)
        )
        overwrite_partitions(fact, self.target, parts)


# -- running a feed ---------------------------------------------------------------

def read_feed(spark: SparkSession, feed_dir: str, schema: T.StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a feed folder as a stream.

    A batch takes all files that have arrived.  Each batch builds again what it
    touches, so its cost depends little on how many files it takes, and many
    small batches would do the same work many times.  ``max_files_per_trigger``
    bounds a batch where that is wanted.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def run_feed(spark: SparkSession, feed_dir: str, schema: T.StructType, checkpoint: str,
             handle_batch, max_files_per_trigger: int | None = None) -> None:
    """Consume every file now in ``feed_dir``, then stop.

    The checkpoint makes a later call pick up only files it has not seen.  See
    :func:`read_feed` for the batches.
    """
    query = (
        read_feed(spark, feed_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def maintain_sales(spark, feed_dir, orders, products, refunds, root, buckets=DEFAULT_BUCKETS,
                   max_files_per_trigger=None):
    """Keep ``<root>/fact`` equal to the sales fact over all items fed so far."""
    handle = _sales_batches(spark, orders, products, refunds, root, buckets)
    run_feed(spark, feed_dir, SCHEMAS["order_items"], f"{root}/checkpoint", handle, max_files_per_trigger)
    return read_sales_fact(spark, f"{root}/fact")


def repeat_sales_batch(spark, batch_id, orders, products, refunds, root, buckets=DEFAULT_BUCKETS):
    """Run a finished batch of :func:`maintain_sales` again under its own number.

    Spark does the same after a crash between a batch's end and the note of its
    progress.  The items come from the batch's own staged copy.
    """
    items = latest_attempt(spark, f"{Layout(root).staging}/items/{BATCH}={batch_id}")
    if items is None:
        raise ValueError(f"{root} has finished no batch {batch_id}")
    handle = _sales_batches(spark, orders, products, refunds, root, buckets)
    handle(spark.read.schema(SCHEMAS["order_items"]).parquet(items), batch_id)
    return read_sales_fact(spark, f"{root}/fact")


def _sales_batches(spark, orders, products, refunds, root, buckets):
    """What :func:`maintain_sales` does with a batch."""
    keep_buckets(spark, root, buckets)
    landing = ItemLanding(spark, orders, Layout(root), buckets)
    sales = SalesFromItems(landing, products, refunds, f"{root}/fact")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sales.rebuild(touched_partitions(landing.land(batch, batch_id)))

    return handle


def maintain_activity(spark, feed_dir, orders, sessions, pageviews, root, buckets=DEFAULT_BUCKETS,
                      max_files_per_trigger=None):
    """Keep ``<root>/fact`` equal to the session fact over orders that have items."""
    keep_buckets(spark, root, buckets)
    layout = Layout(root)
    landing = ItemLanding(spark, orders, layout, buckets)
    activity = ActivityFromItems(spark, landing, sessions, pageviews, layout, f"{root}/fact", buckets)
    activity.seed()

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = landing.land(batch, batch_id)
        activity.rebuild_for_items(landed)

    run_feed(spark, feed_dir, SCHEMAS["order_items"], f"{root}/checkpoint", handle, max_files_per_trigger)
    return read_activity_fact(spark, f"{root}/fact")


class WarehouseUpkeep:
    """One item stream: update the sales fact, then the session fact, then log.

    The log holds one message per landed item and fact, written per batch
    after both facts are written.  Each try of a batch writes its own
    attempt folder and readers take the newest complete one, so a replay
    never doubles a batch's messages.
    """

    def __init__(self, spark, orders, products, refunds, sessions, pageviews, root,
                 buckets=DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        keep_buckets(spark, root, buckets)
        self.layout = Layout(root)
        self.landing = ItemLanding(spark, orders, self.layout, buckets)
        self.sales = SalesFromItems(self.landing, products, refunds, f"{root}/sales_fact")
        self.activity = ActivityFromItems(
            spark, self.landing, sessions, pageviews, self.layout, f"{root}/activity_fact", buckets
        )
        self.activity.seed()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        landed = self.landing.land(batch, batch_id)
        self.sales.rebuild(touched_partitions(landed))
        self.activity.rebuild_for_items(landed)
        at = now_wallclock()
        ids = F.col("order_id").cast("string")
        log = landed.select(F.explode(F.array(
            F.concat(F.lit(SALES_MESSAGE), ids), F.concat(F.lit(ACTIVITY_MESSAGE), ids)
        )).alias("message")).withColumn("processed_dttm", F.lit(at).cast("timestamp_ntz"))
        log.write.mode("errorifexists").parquet(f"{self.layout.log}/{BATCH}={batch_id}/{new_attempt()}")

    def sales_fact(self) -> DataFrame:
        return read_sales_fact(self.spark, f"{self.root}/sales_fact")

    def activity_fact(self) -> DataFrame:
        return read_activity_fact(self.spark, f"{self.root}/activity_fact")


def maintain_warehouse(spark, feed_dir, orders, products, refunds, sessions, pageviews, root,
                       buckets=DEFAULT_BUCKETS, max_files_per_trigger=None) -> WarehouseUpkeep:
    """Run :class:`WarehouseUpkeep` over every file now in ``feed_dir``."""
    job = WarehouseUpkeep(spark, orders, products, refunds, sessions, pageviews, root, buckets)
    run_feed(spark, feed_dir, SCHEMAS["order_items"], f"{root}/checkpoint", job.handle, max_files_per_trigger)
    return job


def read_upkeep_log(spark: SparkSession, root: str) -> DataFrame:
    """The upkeep log: for every batch, the rows of its newest complete attempt."""
    path = Layout(root).log
    attempts = [latest_attempt(spark, f"{path}/{BATCH}={b}") for b in sorted(list_batches(spark, path))]
    attempts = [a for a in attempts if a is not None]
    if not attempts:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*attempts)


def maintain_refunds(spark, feed_dir, items, orders, products, root, buckets=DEFAULT_BUCKETS,
                     max_files_per_trigger=None):
    """Keep the sales fact's refund columns current from a refund feed."""
    keep_buckets(spark, root, buckets)
    layout = Layout(root)
    job = SalesFromRefunds(spark, items, orders, products, layout, f"{root}/fact", buckets)
    job.seed()

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.rebuild(job.land(batch, batch_id))

    run_feed(spark, feed_dir, SCHEMAS["order_item_refunds"], f"{root}/checkpoint", handle, max_files_per_trigger)
    return read_sales_fact(spark, f"{root}/fact")


def maintain_activity_from_pageviews(spark, feed_dir, sessions, orders, root, buckets=DEFAULT_BUCKETS,
                                     max_files_per_trigger=None):
    """Keep the session fact current from the raw pageview feed."""
    keep_buckets(spark, root, buckets)
    layout = Layout(root)
    job = ActivityFromPageviews(spark, sessions, orders, layout, f"{root}/fact", buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.rebuild(job.land(batch, batch_id))

    run_feed(spark, feed_dir, SCHEMAS["website_pageviews"], f"{root}/checkpoint", handle, max_files_per_trigger)
    return read_activity_fact(spark, f"{root}/fact")
