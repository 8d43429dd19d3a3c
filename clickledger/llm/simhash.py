"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints that differ in few bits agree on at least one of a few blocks of
bits, so they are first dealt out by the values of those blocks.  Within a part
they are sorted by Gray rank, where neighbours share long bit patterns.  Groups
of neighbours become the leaves of a tree; a node holds the bits that all below
it share and that its parent does not.  A search adds up the differences on its
way down and drops a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickledger.llm.common import read, staged
from clickledger.llm.components import components

SHINGLE, DISTANCE, SEED = 4, 4, 42
BLOCK = 1 << 15  # shingles counted at once
FANOUT = 8  # entries below a node of the index
CROWDED = 4096  # fingerprints in a part beyond which it is divided again
DEPTH = 6  # divisions after which at most 17 bits are free: 131,072 fingerprints
ROW = "_simhash_row"  # numbers the rows of a table
STEP = 1 << 20  # pairs of a fingerprint and a node looked at together


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the lower-cased word shingles of a whole text, 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    n = max(1, len(words) - shingle + 1)
    ends = (ends[shingle - 1:] - 1).tolist() if len(words) >= shingle else [len(joined)]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, print`` for every row of ``docs``; the print is the fingerprint as a signed number."""

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(read_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each number in the sequence in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order, one root for each part.

    ``parts`` numbers the part of each fingerprint, in ascending order.
    """

    def __init__(self, prints: np.ndarray, parts: np.ndarray):
        self.prints = prints
        self.levels: list[tuple[np.ndarray, ...]] = []  # from the leaves up: first entry below, end, shared bits, their values
        low = high = prints  # bits set in all and in any fingerprint below
        owner = parts
        while True:
            change = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            place = np.arange(len(owner)) - np.repeat(change, np.diff(np.r_[change, len(owner)]))
            first = np.flatnonzero(place % FANOUT == 0)
            low, high = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first)
            self.levels.append((first, np.r_[first[1:], len(owner)], ~(low ^ high), low))
            owner = owner[first]
            if len(np.unique(owner)) == len(owner):
                self.root = np.searchsorted(owner, parts)
                return

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of places ``a < b`` within one part whose fingerprints differ in at most ``distance`` bits."""
        for at in range(0, len(self.prints), STEP // 64):
            mine = np.arange(at, min(at + STEP // 64, len(self.prints)))
            yield from self._descend(len(self.levels) - 1, mine, self.root[mine], np.zeros(len(mine), np.uint8), np.zeros(len(mine), np.uint64), distance)

    def _descend(self, level, mine, node, apart, known, distance):
        if len(mine) > STEP:
            for part in np.array_split(np.arange(len(mine)), -(-len(mine) // STEP)):
                yield from self._descend(level, mine[part], node[part], apart[part], known[part], distance)
            return
        first, end, shared, values = self.levels[level]
        fresh = shared[node] & ~known
        apart = apart + np.bitwise_count((self.prints[mine] ^ values[node]) & fresh)
        near = apart <= distance
        mine, node, apart, known = mine[near], node[near], apart[near], shared[node[near]]
        if not len(mine):
            return
        width = end[node] - first[node]
        row = np.repeat(np.arange(len(mine)), width)
        below = np.arange(len(row)) - np.repeat(np.cumsum(width) - width, width) + first[node][row]
        if level:
            yield from self._descend(level - 1, mine[row], below, apart[row], known[row], distance)
            return
        pair = below > mine[row]
        mine, below, row = mine[row][pair], below[pair], row[pair]
        near = apart[row] + np.bitwise_count((self.prints[mine] ^ self.prints[below]) & ~known[row]) <= distance
        if near.any():
            yield mine[near], below[near]


def spanning(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest place that each of ``n`` places is tied to."""
    root = np.arange(n)
    for a, b in links:
        while True:
            a, b = root[a], root[b]
            open_ = a != b
            if not open_.any():
                break
            a, b = a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def _divisions(fixed: int, distance: int) -> list[int]:
    """Masks that split the bits outside ``fixed`` in blocks, one more than may differ, each with ``fixed``."""
    free = [b for b in range(64) if not fixed >> b & 1]
    return [fixed | sum(1 << int(b) for b in part) for part in np.array_split(free, distance + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_prints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``prints.print`` within ``distance`` bits.

    Of a group of prints that reach each other only a tree is returned, not
    every pair.  A crowded part is divided again by blocks of its other bits,
    which loses no link, as the prints in it agree on the bits fixed so far.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            mask, value = (table.column(c).to_numpy() for c in ("mask", "value"))
            last = np.flatnonzero((mask != mask[-1]) | (value != value[-1]))
            whole = int(last[-1]) + 1 if len(last) else 0  # the last part may go on in the next batch
            if whole:
                yield _links(table.slice(0, whole), distance)
            kept = table.slice(whole)
        if kept is not None and len(kept):
            yield _links(kept, distance)

    waiting = prints.select("print").distinct().withColumn("mask", F.lit(0).cast("long"))
    masks, found = [0], []
    for depth in range(DEPTH):
        finer = {m: _divisions(m, distance) for m in masks}
        choices = F.create_map(*(x for m, parts in finer.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(p)) for p in parts)))))
        dealt = waiting.select("print", F.explode(choices[F.col("mask")]).alias("mask")).withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
        dealt = staged(dealt.distinct() if depth else dealt, "simhash-parts")
        crowded = dealt.groupBy("mask", "value").count().where(F.col("count") > CROWDED).drop("count")
        last = depth == DEPTH - 1 or not crowded.limit(1).count()
        small = dealt if last else dealt.join(crowded, ["mask", "value"], "left_anti")
        found.append(small.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(search, "a long, b long"))
        if last:
            break
        waiting, masks = dealt.join(crowded, ["mask", "value"], "left_semi").select("print", "mask"), [p for parts in finer.values() for p in parts]
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _links(table: pa.Table, distance: int) -> pa.RecordBatch:
    """Links within each part of a table whose parts lie together."""
    mask, value, prints = (table.column(c).to_numpy() for c in ("mask", "value", "print"))
    parts = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])])
    prints = prints.view(np.uint64)
    order = np.lexsort((gray_rank(prints), parts))
    prints, parts = prints[order], parts[order]
    root = spanning(len(prints), GrayIndex(prints, parts).links(distance))
    tied = np.flatnonzero(root != np.arange(len(root)))
    signed = prints.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signed[root[tied]]), pa.array(signed[tied])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group near-duplicate documents.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``:
    the smallest ``doc_id`` that the document reaches over fingerprints that
    differ in at most ``distance`` bits.  Null, empty and blank texts have the
    fingerprint zero and are linked like any other.  Repeated rows are repeated
    in the result; a null ``doc_id`` is never the smallest of a group with others.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(near_prints(first, distance))
    placed = first.join(roots, first["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(smallest, "root").select("print", "component_id")
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with all its columns.

    Every row counts by itself: different texts that share an id all stay, and of
    rows with the same id or none, near duplicates are dropped like any others.  A
    row without an id stays only if no row of its group has one.
    """
    # Written once, so that a row keeps its number.
    rows = staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    keys = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(ROW).alias("row")).alias("doc_id"), "text")
    others = near_duplicates(keys).where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias(ROW))
    return rows.join(others, ROW, "left_anti").select(*docs.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"))
