"""Spelling variants of words: which words differ by one character, and which form of each is the usual one.

Of the pairs of characters (grams) in a word, the rarest are its prefix.  Two of
these that don't overlap are its pivots.  One change to a word leaves at least one
pivot whole, and all characters on one side of it.  So if two words are near, a
pivot of one of them is found in the prefix of the other, at the same distance from
the start or from the end.  Looked up by this alone, a common gram would bring
together a large share of all words.  So the characters around the pivot are
part of what is looked up, with the changed one left out.  How many words can meet
there depends on the alphabet, not on the number of words.  Those that meet are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.common import read, staged

SHORTEST, LEAST_COUNT = 5, 3
DAMAGED = 97  # one in so many words of a document loses a character
COUNTED = 400_000  # distinct words a task counts before it passes them on
PART = 1 << 18  # characters that are indexed at once
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it can be divided by
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

# A-Z, a-z and the letters from U+00C0 to U+00FF stay; everything else parts words.
LETTERS = bytes(b if 65 <= b <= 90 or 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def damage(doc_id: str, word: str) -> str:
    """``word`` as it stands in a document: one in ``DAMAGED`` lacks a character, for good in that document."""
    chance = crc32(f"{doc_id}:{word}".encode())
    at = chance % len(word)
    return word if chance % DAMAGED else word[:at] + word[at + 1:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            # One byte a character: those outside the alphabet become other signs.
            words = [w for w in (text or "").encode("latin-1", "replace").translate(LETTERS).lower().split() if len(w) >= SHORTEST]
            seen.update(words)
            start = crc32(f"{doc_id}:".encode())
            for word in set(words):
                if crc32(word if word.isascii() else word.decode("latin-1").encode(), start) % DAMAGED == 0:
                    times = words.count(word)
                    seen[word] -= times
                    seen[damage(doc_id, word.decode("latin-1")).encode("latin-1")] += times
            if len(seen) > COUNTED:
                yield _counted(seen)
                seen.clear()
    yield _counted(seen)


def _counted(seen: Counter) -> pa.RecordBatch:
    kept = {w.decode("latin-1"): n for w, n in seen.items() if n and len(w) >= SHORTEST}
    return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for the words of ``docs`` (``doc_id, text``) that have the least length and count."""
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text").mapInArrow(_count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class Letters:
    """The characters of many words in a row, with their grams and checksums of parts of them."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words])
        self.first = np.cumsum(self.length) - self.length
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        self.place = np.arange(len(self.codes)) - np.repeat(self.first, self.length)
        starts = self.place + 1 < np.repeat(self.length, self.length)  # where a gram begins
        self.at = np.flatnonzero(starts)
        self.gram = (self.codes[self.at] << np.uint64(32) | self.codes[self.at + 1]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(words)), self.length - 1)
        power = np.cumprod(np.r_[np.uint64(1), np.full(max(self.length, default=1), BASE)])
        mixed = (self.codes + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
        self.sums = np.r_[np.uint64(0), np.cumsum((mixed ^ mixed >> np.uint64(29)) * power[self.place])]

    def checksums(self, word: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Checksums of each ``word`` as it is and with any one of its characters from ``a`` to ``b`` left out.

        Returns the row of ``word`` they belong to, and the checksums.
        """
        count = b - a + 1
        row = np.repeat(np.arange(len(word)), count)
        left_out = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + a[row] - 1
        first, whole = self.first[word][row], left_out < a[row]
        end = first + self.length[word][row]
        cut = np.where(whole, end - 1, first + left_out)
        before = self.sums[np.where(whole, end, cut)] - self.sums[first]
        return row, before + (self.sums[end] - self.sums[cut + 1]) * INVERSE


def _pivots(rank: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of two rare grams that don't overlap, for rows of three grams: where one first and one last occurs.

    Goes over the grams that may be the right one, and keeps the rarest on its left.
    """
    rows, never = np.arange(len(rank)), np.iinfo(np.int64).max // 4
    least, pivots = np.full(len(rank), never), np.zeros((2, len(rank)), np.int64)
    for right in range(rank.shape[1]):
        ranks = np.where(first + 2 <= last[:, right:right + 1], rank, never)
        left = ranks.argmin(axis=1)
        total = ranks[rows, left] + rank[:, right]
        better = total < least
        least = np.where(better, total, least)
        pivots = np.where(better, (first[rows, left], last[:, right]), pivots)
    return pivots[0], pivots[1]


def index_keys(words: list[str], grams: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Under which keys each word looks for others (pivots), and under which it is found (prefix).

    ``grams`` are all grams, rarest first.  Both results are rows of ``words`` and keys.
    """
    letters = Letters(words)
    order = np.argsort(grams)
    rank = order[np.searchsorted(grams, letters.gram, sorter=order)]
    place = letters.place[letters.at]
    by_rank = np.lexsort((place, rank, letters.owner))
    rank, place = rank[by_rank], place[by_rank]
    # Of a gram that occurs more than once, the first place counts before a change and the last one after it.
    new = np.r_[True, (rank[1:] != rank[:-1]) | (letters.owner[1:] != letters.owner[:-1])]
    kind = np.cumsum(new) - 1
    first = place[np.flatnonzero(new)]
    last = place[np.r_[np.flatnonzero(new)[1:], len(place)] - 1]
    three = (letters.first - np.arange(len(words)))[:, None] + np.arange(3)  # a word has one gram less than characters
    left, right = _pivots(rank[three], first[kind[three]], last[kind[three]])
    prefix = three[new[three] | (np.arange(3) == 0)]

    def keys(owner, after, before):
        """A change after the gram at ``after`` leaves what precedes it; one before the gram at ``before``, what follows."""
        n = letters.length[owner]
        row, one = letters.checksums(owner, after + 2, n)
        again, two = letters.checksums(owner, np.zeros_like(before), before)
        one ^= (after[row] * 2 + 1).astype(np.uint64) * BASE
        two ^= ((n - before)[again] * 2).astype(np.uint64) * BASE
        return np.r_[owner[row], owner[again]], np.r_[one, two].astype(np.int64)

    return keys(np.arange(len(words)), left, right), keys(letters.owner[prefix], first[kind[prefix]], last[kind[prefix]])


def _parts(words: list[str]) -> Iterator[slice]:
    """Slices of ``words`` with a bounded number of characters, or one word."""
    size = np.cumsum([len(w) for w in words]) // PART
    ends = np.flatnonzero(np.r_[size[1:] != size[:-1], True]) + 1
    return map(slice, np.r_[0, ends[:-1]].tolist(), ends.tolist())


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word, n``) that differ by one inserted, deleted or replaced character.

    Returns ``word, n, near, near_n`` in both directions.  Words are distinct and have four characters or more.
    """
    words = staged(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2)))
    # The alphabet bounds the number of grams.
    counted = words.select(gram.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    shared = words.sparkSession.sparkContext.broadcast(np.array([ord(r.gram[0]) << 32 | ord(r.gram[1]) for r in counted], np.int64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for part in _parts(texts) if texts else ():
                for seeks, (owner, keys) in zip((True, False), index_keys(texts[part], shared.value)):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part][owner]), pa.array(keys), pa.array(np.full(len(keys), seeks))], ["id", "key", "seeks"])

    entries = staged(words.select("id", "word").mapInArrow(index, "id long, key long, seeks boolean"), "gram-index")
    seeking = entries.where("seeks").select(F.col("id").alias("a"), "key")
    found = entries.where("not seeks").select(F.col("id").alias("b"), "key")
    met = seeking.join(found, "key").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one = words.select(F.col("id").alias("a"), "word", "n")
    other = words.select(F.col("id").alias("b"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = met.join(one, "a").join(other, "b").where(F.levenshtein("word", "near", 1) == 1)
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def variants(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (``doc_id, text``) with the usual form of each.

    A word's ``form`` is its most frequent near word if that is at least twice as
    frequent (``form_n``), ``root`` the form that forms lead to in the end.
    ``n_near`` counts the near words.  Equally frequent near words go by code points.

    A null text has no words; repeated rows count each; a null id is an empty one.
    """
    words = staged(count_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    forms = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= 2 * F.col("n")
    named = staged(words.join(forms, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = follow(named.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(links: DataFrame) -> DataFrame:
    """Replace each ``root`` of ``links`` (``word, root``) by the last one its chain leads to.

    Every round doubles the steps taken, so the rounds grow with the logarithm of the longest chain.
    """
    links = staged(links, "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = staged(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        links = after.select("word", "root")
        if after.where("moved").isEmpty():
            return links


def document_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of the words in all documents."""
    return variants(read(spark, tables_dir, "documents"))
