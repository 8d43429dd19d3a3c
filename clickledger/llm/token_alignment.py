"""How the tokens of two tokenizers lie over each other, and which pairs of them go together.

Texts are shuffled whole, so each distinct one is tokenized and aligned once,
however many documents hold it.  Both tokenizers cut the same bytes: the ends of
all tokens part a text into stretches, and each stretch links one token of either
side.  Where both sides end a token, a group of tokens ends.

How many documents hold a pair is counted over the distinct texts, weighted by
their copies.  The measures of a text then go to all its documents; those of the
few texts that very many documents share are sent to every task instead.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickledger.llm.byte_pairs import VOCABULARY, WORDS, printable_bytes
from clickledger.llm.common import read, staged

PIECES = "piece_bpe_32k.model"
PART = 1 << 20  # characters that are aligned at once
PAIRS = 2_000_000  # counts of pairs that go to every task at once
SHARED = 1000  # a text with more than this fraction of all rows is shared by very many
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligner:
    """Tokens of texts by a byte-level vocabulary (A) and by pieces (B), as links between them."""

    def __init__(self, vocabulary: str, pieces: bytes):
        byte = printable_bytes()
        special = {t["content"] for t in json.loads(vocabulary)["added_tokens"]}
        ranks = {bytes(byte[c] for c in s): i for s, i in json.loads(vocabulary)["model"]["vocab"].items() if s not in special}
        self.bytes = tiktoken.Encoding("bytes", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        self.size_a, self.size_b = max(ranks.values()) + 1, self.pieces.get_piece_size()
        self.length_a = np.zeros(self.size_a, np.int64)
        self.length_a[list(ranks.values())] = list(map(len, ranks))
        names = map(self.pieces.id_to_piece, range(self.size_b))
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.length_b = np.array(list(map(len, self.piece_bytes)))
        # An id with the sign behind it: further tokens of the same side, or the end of its side of the group.
        self.names = [b"%d%c" % (i, s) for size, signs in ((self.size_a, b",|"), (self.size_b, b",;")) for i in range(size) for s in signs]

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Measures of every text, and its distinct pairs with how often it links each."""
        a, b, sizes = [], [], []
        for text in texts:
            raw = b" " + text.encode()
            cut = self.pieces.encode(text)
            whole = text and b"".join(map(self.piece_bytes.__getitem__, cut)) == raw
            a.append(self.bytes.encode_ordinary(" " + text) if whole else [])
            b.append(cut if whole else [])
            sizes.append(len(raw) if whole else 0)
        n_a, n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in (a, b))
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # By byte: does a token end here, and how many have ended so far.
        ends = np.zeros((2, sum(sizes) + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        ended = np.cumsum(ends, axis=1)
        stretch, group = np.flatnonzero(ends.any(axis=0)), np.flatnonzero(ends.all(axis=0))
        text_end = np.cumsum(sizes)
        n_groups = np.diff(np.searchsorted(group, np.r_[0, text_end], "right"))
        n_links = np.diff(np.searchsorted(stretch, np.r_[0, text_end], "right"))
        linked = [side[(ended[i] - ends[i])[stretch]] for i, side in enumerate((a, b))]
        owner = np.repeat(np.arange(len(texts)), n_links)
        keys, times = np.unique((owner * self.size_a + linked[0]) * self.size_b + linked[1], return_counts=True)
        owner, pair = np.divmod(keys, self.size_a * self.size_b)
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
            "groups_sha256": self._digests(a, b, end_a, end_b, ended[:, group], group, n_a + n_b),
            "starts": np.searchsorted(owner, np.arange(len(texts) + 1)), "pairs": pair, "times": times}

    def _digests(self, a, b, end_a, end_b, ended, group, sizes) -> list[str]:
        """A digest of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        of_a, of_b = np.searchsorted(group, end_a), np.searchsorted(group, end_b)
        written = np.empty(len(a) + len(b), np.int64)
        i, j = np.arange(len(a)), np.arange(len(b))
        written[i + np.r_[0, ended[1]][of_a]] = a * 2 + (i + 1 == ended[0][of_a])
        written[j + ended[0][of_b]] = (self.size_a + b) * 2 + (j + 1 == ended[1][of_b])
        names, out, at = list(map(self.names.__getitem__, written.tolist())), [], 0
        for size in sizes.tolist():
            out.append(sha256(b"".join(names[at:at + size])[:-1]).hexdigest() if size else "")
            at += size
        return out


@lru_cache(maxsize=2)
def _loaded(vocabulary: str, pieces: bytes) -> Aligner:
    return Aligner(vocabulary, pieces)


def _aligned(texts: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """Measures and pairs of distinct ``texts`` (``key, copies, text``)."""
    with open(vocabulary, encoding="utf-8") as first, open(pieces, "rb") as second:
        contents = texts.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(*contents.value)
        for batch in batches:
            size = np.cumsum(batch.column("text").to_pandas().str.len().to_numpy(np.int64)) // PART
            bounds = np.r_[0, np.flatnonzero(size[1:] != size[:-1]) + 1, len(size)]
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                part = batch.slice(start, end - start)
                found = aligner.align(part.column("text").to_pylist())
                starts = pa.array(found.pop("starts"), pa.int32())
                lists = {n: pa.ListArray.from_arrays(starts, pa.array(found.pop(n), pa.int64())) for n in ("pairs", "times")}
                columns = {n: pa.array(v) for n, v in found.items()} | lists
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("copies"), *columns.values()], ["key", "copies", *columns])

    return texts.select("key", "copies", "text").mapInArrow(
        align, "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by pair, added up within the task as far as memory allows."""
    pairs, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add_up():
        distinct, row = np.unique(np.concatenate(pairs), return_inverse=True)
        return [distinct], [np.bincount(row, np.concatenate(counts), len(distinct)).astype(np.int64)]

    for batch in batches:
        held = batch.column("pairs")
        pairs.append(held.flatten().to_numpy())
        counts.append(np.repeat(batch.column("copies").to_numpy(), np.diff(held.offsets.to_numpy())))
        if sum(map(len, pairs)) > 2 * PAIRS:
            pairs, counts = add_up()
            if len(pairs[0]) > PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(counts[0])], ["pair", "n"])
                pairs, counts = [pairs[0][:0]], [counts[0][:0]]
    pairs, counts = add_up()
    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(counts[0])], ["pair", "n"])


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair, n, best``: how many documents link each pair, and whether no pair with the same A id has more."""
    counts = staged(aligned.select("copies", "pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    first = F.floor(F.col("pair") / size_b)
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("highest"))
    return staged(counts.withColumn("a", first).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-ranks")


def _with_counts(aligned: DataFrame, counts: DataFrame, at_once: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to every text, by blocks of pairs small enough for every task."""
    blocks, sums = max(1, -(-counts.count() // at_once)), None
    for block in range(blocks):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        shared = aligned.sparkSession.sparkContext.broadcast([rows.column(c).to_numpy() for c in ("pair", "n", "best")])

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pair, n, best = shared.value
            for batch in batches:
                held = batch.column("pairs")
                wanted, times = held.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
                at = np.minimum(np.searchsorted(pair, wanted), max(len(pair) - 1, 0))
                times = times * (pair[at] == wanted) if len(pair) else times[:0]
                ends = held.offsets.to_numpy() - held.offsets[0].as_py()
                columns = [np.diff(np.r_[0, np.cumsum(times * x[at])][ends]) for x in (best, n)]
                batch = batch.drop_columns(["pairs", "times"])
                yield batch.append_column("n_best", pa.array(columns[0], pa.int64())).append_column("count_sum", pa.array(columns[1], pa.int64()))

        kept = "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
        found = aligned.mapInArrow(look_up, f"{kept}, n_best long, count_sum long")
        sums = found if sums is None else sums.unionByName(found)
    if blocks == 1:
        return sums
    once = [c for c in sums.columns if c not in ("n_best", "count_sum")]
    return sums.groupBy(*once).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignments(docs: DataFrame, vocabulary: str, pieces: str, pairs_at_once: int = PAIRS) -> DataFrame:
    """Align the tokens of each text of ``docs`` (``doc_id, text``) with a space before it.

    ``vocabulary`` is the path of a byte-level vocabulary (A), ``pieces`` that of a
    piece model (B).  Per row: tokens of either side, groups, linked token pairs
    (``n_links``), links that no other pair with the same A id exceeds in
    documents (``n_best``), documents summed over the links (``count_sum``) and a
    digest of the groups.

    A null or empty text, or one that the pieces don't rebuild exactly, has no
    tokens: zeros and an empty digest.  Repeated rows and null ids count as
    documents of their own; other columns play no part.
    """
    key = F.unhex(F.sha2("text", 256))
    texts = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("key", key)
    aligned = staged(_aligned(texts, vocabulary, pieces), "aligned-texts")
    size_b = SentencePieceProcessor(model_file=pieces).get_piece_size()
    measured = staged(_with_counts(aligned, pair_counts(aligned, size_b), pairs_at_once), "text-measures").drop("copies")
    rows = staged(docs.select("doc_id", F.when(F.col("text") != "", key).alias("key")), "text-keys")
    # At most SHARED texts can have so many copies.
    many = aligned.where(F.col("copies") > rows.count() / SHARED).select("key")
    shared = F.broadcast(staged(measured.join(F.broadcast(many), "key", "left_semi"), "shared-texts"))
    few = rows.where(F.col("key").isNotNull()).join(shared.select("key"), "key", "left_anti").join(measured, "key")
    often = rows.join(shared, "key", "left").where(F.col("key").isNull() | F.col("n_a").isNotNull())
    return few.unionByName(often).select(
        "doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document between the two vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignments(read(spark, tables_dir, "documents"), os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))
