"""A folder of stored tables with all-or-nothing replacement.

Each stored table is a set of immutable version folders.  Replacing tables
writes new version folders in full and only then adds one numbered marker that
names the current version of every table; readers follow the highest number.  A
write that fails half way leaves all tables as they were, and tables committed
together change together.  A marker is written under another name and then
renamed, so no reader sees half of it.  Nothing is ever deleted: old versions
stay readable until an operator clears them.

The refresh log is an append-only Parquet table next to the others.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("message", T.StringType(), False),
    T.StructField("processed_dttm", T.TimestampNTZType(), False),
])


class Commits:
    """Numbered markers below a folder; the highest one holds the current state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def latest(self) -> tuple[int, dict]:
        """The newest marker's number and the state it holds."""
        fs, p = self.fs_path(f"{self.root}/_commits")
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        if not names:
            return 0, {}
        stream = fs.open(self.fs_path(f"{self.root}/_commits/{max(names)}")[1])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(max(names)), json.loads(text)

    def publish(self, change: Callable[[dict], dict]) -> None:
        """Make ``change(state)`` the current state.

        If another writer publishes first, the change is made to what it left.
        """
        fs, draft = self.fs_path(f"{self.root}/_drafts/{uuid.uuid4().hex}")
        while True:
            number, state = self.latest()
            out = fs.create(draft, True)
            out.write(bytearray(json.dumps(change(state)).encode("utf-8")))
            out.close()
            _, marker = self.fs_path(f"{self.root}/_commits/{number + 1:012d}")
            fs.mkdirs(marker.getParent())
            if not fs.exists(marker) and fs.rename(draft, marker):
                return


class Warehouse:
    """Stored facts, marts and the refresh log below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = Commits(spark, root)
        self.views = Commits(spark, f"{self.root}/_views")
        self._columns: dict[tuple[str, str], list[str]] = {}

    # -- tables ---------------------------------------------------------------
    def stage(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` as a new, not yet visible, version of ``name``.

        The version id carries the column order, which a partitioned layout
        would otherwise lose (partition columns read back last).
        """
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        if partition_by:
            # Group rows by partition before writing, so each task writes few
            # partitions; adaptive execution sizes the tasks and splits a
            # partition that is too large for one.
            df = df.hint("rebalance", partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        self._columns[(name, version)] = list(df.columns)
        return version

    def commit(self, versions: dict[str, str]) -> None:
        """Make staged versions the current ones, all at once.

        If another writer commits first, its tables are kept and the next number is tried.
        """
        changed = {name: [v, self._columns.get((name, v), [])] for name, v in versions.items()}
        self.commits.publish(lambda tables: tables | changed)
        for view, name in self.views.latest()[1].items():
            if name in versions:
                self._show(name, view)

    def replace(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Write ``df`` in place of the stored table ``name``."""
        self.commit({name: self.stage(df, name, partition_by)})

    def current_version(self, name: str) -> str | None:
        return self.commits.latest()[1].get(name, [None])[0]

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def path_of(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def read(self, name: str) -> DataFrame:
        """The current version of a stored table, columns in their written order."""
        version, cols = self.commits.latest()[1].get(name, (None, []))
        if version is None:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        df = self.spark.read.parquet(self.path_of(name, version))
        return df.select(*cols) if cols else df

    def view(self, name: str, view_name: str | None = None) -> DataFrame:
        """Register the current version of a stored table as a temporary view."""
        df = self.read(name)
        df.createOrReplaceTempView(view_name or name)
        return df

    def lasting_view(self, name: str, view: str) -> None:
        """Keep ``view`` in the catalog, for every session, on the current version of a stored table.

        It follows the table: each later commit of ``name`` below this root defines it anew.
        """
        self.views.publish(lambda views: views | {view: name})
        self._show(name, view)

    def _show(self, name: str, view: str) -> None:
        version, columns = self.commits.latest()[1][name]
        listed = ", ".join(f"`{c}`" for c in columns) or "*"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {listed} FROM parquet.`{self.path_of(name, version)}`")

    # -- refresh log ----------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.root}/messages"

    def append_log(self, messages: list[str], at: _dt.datetime) -> None:
        """Append one log row per message, stamped ``at``."""
        rows = [(m, at) for m in messages]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_path
        )

    def read_log(self) -> DataFrame:
        fs, p = self.commits.fs_path(self.log_path)
        if not fs.exists(p):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)


def now_wallclock() -> _dt.datetime:
    """The current wall-clock time, without zone, to microseconds."""
    return _dt.datetime.now().replace(tzinfo=None)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing its rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def append_rows(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, path: str, database: str | None = None
) -> DataFrame:
    """Register an empty, typed Parquet table in the catalog (in ``database`` if given).

    A table of that name is dropped from the catalog first.  The new one lives in
    a fresh folder below ``path``, so it is empty whatever the old one held.
    """
    full = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(full, path=f"{path}/{uuid.uuid4().hex}", source="parquet", schema=schema)
    return spark.table(full)


RELOAD_COUNTS = "table_name string, rows_before bigint, rows_recreated bigint, rows_after bigint, column_names array<string>"


def reload_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str, database: str) -> DataFrame:
    """Drop each table of the catalog, create it anew with the columns of its DataFrame, and fill it.

    Nothing of an earlier table is kept, neither rows nor columns.  Returns one row per
    table: rows before, right after it was created and at the end, and its columns.
    """
    report = []
    for name, df in tables.items():
        full = f"{database}.{name}"
        before = spark.table(full).count() if spark.catalog.tableExists(full) else 0
        created = create_table(spark, name, df.schema, path, database).count()
        df.write.insertInto(full)
        table = spark.table(full)
        report.append((name, before, created, table.count(), table.columns))
    return spark.createDataFrame(report, RELOAD_COUNTS)
