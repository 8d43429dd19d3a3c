"""Exact search for the largest inner products by length buckets.

Vectors are grouped by length.  The longest ones give every query a first
threshold: its k-th best product so far.  A bucket can only hold a better one if
its longest vector is long enough, so most buckets are never compared with most
queries.  In the others the threshold becomes a least cosine, which rules out
vectors by their length or by one coordinate; what is left is verified by its
exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.llm.common import read, staged

SCALE = 256
BAND = 1.05  # longest to shortest length in a bucket
BLOCK = 8192  # vectors of a bucket compared by one task
QUERIES = 512  # queries compared together
STEEP = 0.8  # least cosine from which one coordinate rules out more than the length does
BLOCK_TYPE = "block string, longest double, ids binary, width long, numbers binary"


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block of vectors, longest first; shorter vectors are filled up with zeros."""
    rows = rows.sort_values(["length", "vec_id"], ascending=[False, True])
    width = int(rows["numbers"].map(len).max())
    table = np.zeros((len(rows), width), np.int64)
    for i, numbers in enumerate(rows["numbers"]):
        table[i, :len(numbers)] = numbers
    return pd.DataFrame([(rows["block"].iloc[0], rows["length"].iloc[0], rows["vec_id"].to_numpy(np.int64).tobytes(), width, table.tobytes())],
                        columns=["block", "longest", "ids", "width", "numbers"])


def _blocks(items: DataFrame, size: int) -> DataFrame:
    """Pack vectors into blocks of about ``size`` within one band of lengths."""
    band = F.floor(F.log(F.greatest("length", F.lit(1.0))) / F.lit(np.log(BAND)))
    rows = items.withColumn("band", band)
    bands = rows.groupBy("band").agg(F.ceil(F.count("*") / size).alias("parts"))  # a number's range bounds the bands: under 15,000
    dealt = rows.join(F.broadcast(bands), "band").withColumn(
        "block", F.concat_ws("/", "band", F.pmod(F.xxhash64("vec_id"), "parts")))
    return staged(dealt.select("block", "vec_id", "length", "numbers").groupBy("block").applyInPandas(_pack, BLOCK_TYPE), "vector-blocks")


def _unpack(ids: bytes, width: int, numbers: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(numbers, np.int64).reshape(len(ids), width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is used where it is exact, as it is much faster."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def best(queries: tuple, vectors: tuple, floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the vectors (and products) among its ``k`` best that reach its floor."""
    (query_ids, q), (ids, v) = queries, vectors
    width = min(q.shape[1], v.shape[1])
    lengths, reach = np.linalg.norm(v.astype(float), axis=1), np.linalg.norm(q.astype(float), axis=1)
    q, v = q[:, :width], v[:, :width]
    with np.errstate(divide="ignore", invalid="ignore"):
        least = np.where(floors > 0, floors / reach * (1 - 1e-9), -np.inf)  # shortest vector that can reach the floor
        cosine = least / lengths[0]
    long_enough = np.searchsorted(-lengths, -least, side="right")
    steep = cosine >= STEEP
    dense = np.flatnonzero(~steep)
    table = _products(q[dense], v[:long_enough[dense].max(initial=0)])
    place = dict(zip(dense.tolist(), range(len(dense))))
    for i in range(len(query_ids)):
        if steep[i]:
            # A unit vector with this cosine lies within a range at each coordinate; the query's largest narrows it most.
            c, unit = min(cosine[i], 1.0), q[i] / reach[i]
            at = int(np.argmax(np.abs(unit)))
            slack = np.sqrt(max(0.0, 1 - c * c) * max(0.0, 1 - unit[at] ** 2)) + 1e-9
            share = v[:long_enough[i], at] / np.maximum(lengths[:long_enough[i]], 1e-300)
            left = np.flatnonzero(share * np.sign(unit[at]) >= abs(unit[at]) * c - slack)
            products = _products(q[i:i + 1], v[left])[0]
        else:
            left, products = np.arange(long_enough[i]), table[place[i], :long_enough[i]]
        fine = (products >= floors[i]) & (ids[left] != query_ids[i])
        left, products = left[fine], products[fine]
        if len(left) > k:
            cut = -np.partition(-products, k - 1)[k - 1]
            left, products = left[products >= cut], products[products >= cut]
        order = np.lexsort((ids[left], -products))[:k]
        yield ids[left[order]], products[order]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id, embedding``; other columns are ignored.
    Components become ``floor(256 * x)``.  A query is never its own result, ties
    go to the smaller id, and a query with fewer than ``k`` others gets them all.
    Vectors that are null, or hold a null or a number that is not finite, take
    no part; nor do rows without an id.  Repeated rows count once.
    Returns ``query_id, rank, vec_id, score``.
    """

    def numbers(table: DataFrame) -> DataFrame:
        double = F.transform("embedding", lambda x: x.cast("double"))
        finite = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.transform(double, lambda x: F.floor(x * SCALE)).alias("numbers")).distinct()
        return whole.withColumn("length", F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))

    blocks = _blocks(numbers(vectors), BLOCK)
    asked = _blocks(numbers(queries), QUERIES)
    longest = blocks.orderBy(F.desc("longest"), "block").first()  # one block, of bounded size
    if longest is None:
        return _ranked(vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long"), k)
    first = vectors.sparkSession.sparkContext.broadcast((longest["ids"], longest["width"], longest["numbers"]))

    def set_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, q = _unpack(row["ids"], row["width"], row["numbers"])
                none = np.full(len(ids), np.iinfo(np.int64).min)
                floors = np.array([p[-1] if len(p) == k else none[0] for _, p in best((ids, q), _unpack(*first.value), none, k)])
                lengths = np.linalg.norm(q.astype(float), axis=1)
                reach = np.where(floors > 0, floors / np.maximum(lengths, 1e-300) * (1 - 1e-9), 0.0).min()
                yield pa.RecordBatch.from_pylist([row | {"floors": floors.tobytes(), "reach": float(reach)}])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query = _unpack(row["ids"], row["width"], row["numbers"])
                found = list(best(query, _unpack(row["v_ids"], row["v_width"], row["v_numbers"]), np.frombuffer(row["floors"], np.int64), k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query[0], [len(i) for i, _ in found])),
                    pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([p for _, p in found])),
                ], ["query_id", "vec_id", "score"])

    asked = staged(asked.mapInArrow(set_floors, BLOCK_TYPE + ", floors binary, reach double"), "query-blocks")
    # Which blocks a block of queries has to see is decided on their headers alone.
    headers = blocks.select(F.col("block").alias("v_block"), F.col("longest").alias("v_longest"))
    meets = asked.select("block", "reach").join(headers, F.col("v_longest") >= F.col("reach")).select("block", "v_block")
    data = blocks.select(F.col("block").alias("v_block"), *(F.col(c).alias(f"v_{c}") for c in ("ids", "width", "numbers")))
    pairs = meets.join(data, "v_block").join(asked, "block")
    return _ranked(pairs.mapInArrow(search, "query_id long, vec_id long, score long"), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth embedding, against all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
