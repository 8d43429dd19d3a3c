"""Training sequences with as little padding as possible, whatever the order of the documents.

Only the lengths matter, and a window bounds how many different ones there are, so
one plan for all documents is made from the count of pieces of each length:

1. Long pieces are sorted by length and dealt into groups of equal size. Within a
   group all count as long as its longest.
2. With so few sizes left, a linear program finds which combinations of them fill
   the fewest sequences.
3. Actual pieces take the places of the rounded ones, which leaves some room.
4. What is left, short pieces above all, goes where it fits best, longest first.

Where long pieces prevail, many should be combined; where there are short ones to
fill every gap, few.  So the plan is made for several bounds between long and short,
and the one with the fewest sequences counts.

Sequences with equal contents are planned as one block, so the plan doesn't grow
with the documents.  A piece finds its place by its length and its rank among the
pieces of that length, without moving to another task.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.llm.common import read, staged
from clickledger.llm.packing import default_vocabulary, loaded_words

WINDOW, END = 2048, 0
GROUPS = 64  # sizes that are combined
LONG = (2, 4, 8)  # pieces longer than the window divided by this are long ones
RANKS = 43  # bits for the rank of a piece among those of its length


def combinations(sizes: np.ndarray, demand: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of ``sizes`` (one a column) and how often to use each, to meet ``demand`` with the fewest windows.

    Starts with windows of one size and brings in, one by one, the combination
    that is worth most at the current prices of the sizes, until none saves anything.
    """
    used = np.diag(window // sizes).astype(float)
    for _ in range(40 * len(sizes)):  # every state is a valid answer; hardly ever are so many steps needed
        price = np.linalg.solve(used.T, np.ones(len(sizes)))
        new = _worthiest(sizes, price, window)
        if new @ price <= 1 + 1e-7:
            break
        times, change = np.linalg.solve(used, demand), np.linalg.solve(used, new)
        used[:, np.where(change > 1e-9, np.maximum(times, 0) / np.maximum(change, 1e-9), np.inf).argmin()] = new
    return used.astype(int), np.maximum(np.linalg.solve(used, demand), 0)


def _worthiest(sizes: np.ndarray, price: np.ndarray, window: int) -> np.ndarray:
    """How many of each size to put in a window so that the sum of prices is highest."""
    room = np.arange(window + 1)[:, None] - sizes
    worth, last = np.zeros(window + 1), []
    for _ in range(window // int(sizes.min())):
        with_one = np.where(room >= 0, worth[room] + price, 0.0)
        last.append(with_one.argmax(axis=1))
        worth = with_one.max(axis=1)
        last[-1][worth <= 0] = -1
    amounts, left = np.zeros(len(sizes)), window
    for choice in reversed(last):
        if choice[left] >= 0:
            amounts[choice[left]] += 1
            left -= sizes[choice[left]]
    return amounts


class Plan:
    """Places for pieces of known lengths in windows, block by block."""

    def __init__(self, counts: dict[int, int], window: int, long: int):
        self.window, self.left, self.sequences = window, Counter({n: c for n, c in counts.items() if c}), 0
        self.rank: Counter = Counter()  # pieces of each length that have a place
        self.places: list[tuple] = []  # length, first rank, pieces in a window, first sequence, offset
        self.blocks: dict[int, list] = defaultdict(list)  # by free room: first sequence and number of windows
        self.rooms: list[int] = []  # rooms with a block, in order
        self._combine(window / long)
        for length in sorted(self.left, reverse=True):
            self._fit(length, self.left[length])

    def _put(self, length: int, each: int, first: int, windows: int, room: int) -> None:
        self.places.append((length, self.rank[length], each, first, self.window - room))
        self.rank[length] += each * windows

    def _keep(self, room: int, first: int, windows: int) -> None:
        if room and windows:
            if not self.blocks[room]:
                insort(self.rooms, room)
            self.blocks[room].append((first, windows))

    def _combine(self, bound: float) -> None:
        """Place pieces longer than ``bound`` by the best combinations of a few sizes."""
        long = sorted((n for n in self.left if n > bound), reverse=True)
        if not long:
            return
        amount = np.array([self.left[n] for n in long])
        ends = np.cumsum(amount)
        bounds = np.unique(np.linspace(0, ends[-1], min(GROUPS, int(ends[-1])) + 1).astype(int))
        sizes = np.array(long)[np.searchsorted(ends, bounds[:-1], "right")]
        sizes, first = np.unique(-sizes, return_index=True)  # groups of the same size are one
        sizes, bounds = -sizes, np.r_[bounds[:-1][first], bounds[-1]]
        used, times = combinations(sizes, np.diff(bounds).astype(float), self.window)
        taken = bounds[:-1].copy()  # pieces of each group that have a place, as ranks among all long ones
        for column, windows in zip(used.T, np.floor(times + 1e-6).astype(int)):
            groups = np.repeat(np.arange(len(sizes)), column)
            windows = min([int(windows), *((bounds[g + 1] - taken[g]) // column[g] for g in set(groups.tolist()))])
            if windows <= 0:
                continue
            starts = []
            for g in groups:
                starts.append(int(taken[g]))
                taken[g] += windows
            # Windows change where the length in any of their places does.
            cuts = {0, windows}
            for s in starts:
                inside = ends[np.searchsorted(ends, s, "right"):np.searchsorted(ends, s + windows, "left")] - s
                cuts.update(inside.tolist())
            cuts = sorted(cuts)
            for a, b in zip(cuts, cuts[1:]):
                room = self.window
                for s in starts:
                    length = long[int(np.searchsorted(ends, s + a, "right"))]
                    self._put(length, 1, self.sequences + a, b - a, room)
                    self.left[length] -= b - a
                    room -= length
                self._keep(room, self.sequences + a, b - a)
            self.sequences += windows

    def _fit(self, length: int, count: int) -> None:
        """Place pieces of one length where the least room stays free, in new windows if there is none."""
        while count:
            at = bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                first, windows = self.blocks[room].pop()
                if not self.blocks[room]:
                    self.rooms.pop(at)
            else:
                room, first, windows = self.window, self.sequences, -(-count // (self.window // length))
                self.sequences += windows
            each = min(room // length, count)
            full = min(windows, count // each)
            self._put(length, each, first, full, room)
            self._keep(room - each * length, first, full)
            self._keep(room, first + full, windows - full)
            count -= each * full

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, by their length and their rank among those of that length."""
        if not hasattr(self, "table"):
            self.table = np.array(sorted(self.places), np.int64).reshape(-1, 5)
            self.keys = self.table[:, 0] << RANKS | self.table[:, 1]
        length, rank = length.astype(np.int64), rank.astype(np.int64)
        _, start, each, first, offset = self.table[np.searchsorted(self.keys, length << RANKS | rank, "right") - 1].T
        return first + (rank - start) // each, offset + (rank - start) % each * length


def best_plan(counts: dict[int, int], window: int) -> Plan:
    """The plan with the fewest windows for ``counts`` pieces of each length."""
    least = -(-sum(length * n for length, n in counts.items()) // window)
    plans = []
    for long in LONG:
        plans.append(Plan(counts, window, long))
        if plans[-1].sequences == least:
            break
    return min(plans, key=lambda plan: plan.sequences)


def pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """The tokens of ``docs`` (``doc_id, text``), each text followed by the ``end`` id, in pieces of at most ``window``.

    Only longer documents are cut; their last piece may be shorter.  ``ids`` are
    little-endian unsigned 32-bit integers.  ``task`` and ``nth`` number the pieces
    of each length.
    """
    with open(vocabulary, encoding="utf-8") as file:
        contents = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = loaded_words(contents.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = words.encode(text or "") + last
                for piece, at in enumerate(range(0, len(ids), 4 * window)):
                    part = ids[at:at + 4 * window]
                    length = len(part) // 4
                    owner.append(i)
                    rows.append((piece, at // 4, length, part, task, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        code, f"doc_id {kind}, piece int, start long, length long, ids binary, task long, nth long")


def place(parts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every row of ``parts`` (``length, task, nth`` and any others) a ``sequence_id`` and an ``offset`` there."""
    parts = staged(parts, "pieces")
    counts = staged(parts.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # The window bounds the number of lengths, and with it what the driver gets.
    plan = parts.sparkSession.sparkContext.broadcast(
        best_plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, window))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = parts.join(staged(counts.select("length", "task", before.alias("before")), "piece-ranks"), ["length", "task"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = plan.value.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            batch = batch.drop_columns(["rank"])
            for name, values in zip(("sequence_id", "offset"), found):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch

    kept = [c for c in parts.columns if c not in ("task", "nth")]
    shape = ", ".join(f"`{c}` {parts.schema[c].dataType.simpleString()}" for c in kept)
    return ranked.select(*kept, (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        find, f"{shape}, sequence_id long, offset long")


def pack_tightly(docs: DataFrame, vocabulary: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """Pack all of ``docs`` (``doc_id, text``) into few sequences of at most ``window`` tokens.

    A row of the result is a piece: ``doc_id, piece, start, length, ids,
    sequence_id, offset``.  Pieces lie in a sequence without gaps.

    A null or empty text is the end token alone.  Repeated rows and null ids are
    packed like any other; other columns play no part.  Pieces of equal length may
    swap places from run to run.
    """
    return place(pieces(docs, vocabulary, window, end), window)


def document_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in tightly packed sequences, with a checksum in place of its ids."""
    parts = pieces(read(spark, tables_dir, "documents"), default_vocabulary())
    return place(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
