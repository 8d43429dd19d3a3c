"""From uploaded JSON files to stored tables of books and university entities.

Each call takes the files that no earlier one has seen.  A batch's tables are written
in full before one marker makes them visible together, under the batch's number, so a
batch that runs again replaces its own rows instead of adding them twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources.documents import books_of_parsed, entities_of_parsed, parse_documents, validate_parsed
from clickledger.sources.store import Commits

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TABLES = ("books", "entities", "invalid")
NO_KIND = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a NULL


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files below ``path`` as ``doc_id, doc_kind, body``.

    Kind and id stand in a file's path as ``doc_kind=…/doc_id=…``.  The id may be a folder or begin
    the file's name (``doc_id=7.json``); many files are listed much faster without a folder for each.
    """
    return _documents(_whole_files(spark.read, path))


def _whole_files(reader, path: str) -> DataFrame:
    # Spark would list the folder of each file once more to find partition columns.
    return reader.schema("value string").option("recursiveFileLookup", "true").text(path, wholetext=True)


def _documents(files: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    # The path is encoded as a URL, in which the folder's name may have escapes of its own.
    kind = _decoded(_decoded(F.regexp_extract(path, ".*/doc_kind=([^/]*)/", 1)))
    return files.select(
        F.regexp_extract(path, r".*/doc_id=(-?\d+)", 1).try_cast("long").alias("doc_id"),
        F.when(~kind.isin("", NO_KIND), kind).alias("doc_kind"), F.col("value").alias("body"))


def _decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


class DocumentTables:
    """The tables ``books``, ``entities`` and ``invalid`` below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = Commits(spark, self.root)

    def load(self, docs: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch of documents (``doc_id, doc_kind, body``)."""
        parsed = parse_documents(docs)
        bad = validate_parsed(parsed).where(~F.col("is_valid")).select("doc_id")
        folder = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        rows = {
            "books": books_of_parsed(parsed), "entities": entities_of_parsed(parsed),
            "invalid": parsed.select("doc_id", "doc_kind", "body").join(bad, "doc_id", "left_semi"),
        }
        for name, df in rows.items():
            df.write.parquet(f"{self.root}/{name}/{folder}")
        self.commits.publish(lambda batches: batches | {str(batch_id): folder})

    def read(self, name: str) -> DataFrame:
        """One of the tables, with the rows of all batches."""
        folders = self.commits.latest()[1].values()
        if not folders:
            raise FileNotFoundError(f"no documents have been loaded into {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/{name}/{f}" for f in folders])


def load_document_files(spark: SparkSession, upload_dir: str, root: str) -> DocumentTables:
    """Load all files below ``upload_dir`` (see :func:`read_json_files`) that earlier calls have not loaded."""
    tables = DocumentTables(spark, root)
    files = _whole_files(spark.readStream, upload_dir)
    stream = _documents(files).writeStream.foreachBatch(tables.load).option("checkpointLocation", f"{root}/checkpoint")
    # Spark looks at a batch's files again in up to 10,000 tasks, which take far longer to start than to run.
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
    return tables
