"""Training sequences of related documents, filled by lexical retrieval.

Documents are tokenized once.  All of them are then sorted by terms drawn
from them by weight, so that related ones come to lie together wherever they were before.  Each
task packs shards of the sorted documents: an inverted index
over a shard's tokens, with BM25 weights whose frequencies come from all
documents, finds for a seed document the unused ones nearest to it, and these
fill the rest of the seed's window in that order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.byte_pairs import Remembered, printable_bytes
from clickledger.llm.common import read, staged

VOCABULARY = "word_bpe_49k.json"
WINDOW, END = 2048, 1
SHARD_TOKENS, SHARD_DOCUMENTS = 1_500_000, 1024  # size of an index; a longer document is a shard of its own
PLACE_TERMS = 8  # terms drawn from a document that decide its place among all
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # the usual BM25 parameters
LAST = b"\xff"  # no text in UTF-8 holds this byte
SIGNS = ".,;:!?)%"  # signs that often follow a word


class WordIds:
    """Ids of texts; each task asks for the ids of a word once.

    Holds for tokenizers whose words never reach over ASCII white space.  Where
    the tokenizer also parts letters from the signs after them, as a trial at the
    start shows, its merges are applied to a word's letters without normalizing
    and splitting the word first.
    """

    def __init__(self, contents: str):
        self.tokenizer = Tokenizer.from_str(contents)
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.merges, self.ids = self._merge_table(json.loads(contents)["model"])
        trial = "bücher...?"
        self.parts_signs = self._merged("bücher".encode()) + self._merged(b"...?") == self._asked(trial)
        self.known = Remembered(self._ids)

    @staticmethod
    def _merge_table(model: dict) -> tuple[tiktoken.Encoding, list[bytes]]:
        """The merges of the tokenizer in the order they apply, and the id of each result.

        ``LAST`` stands behind a word's last byte, and joins it before all merges.
        """
        byte, suffix = printable_bytes(), model.get("end_of_word_suffix") or ""

        def raw(token: str) -> bytes:
            last = bool(suffix) and token.endswith(suffix)
            return bytes(byte[c] for c in (token[:-len(suffix)] if last else token)) + LAST * last

        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        single = [t for t in model["vocab"] if len(t.removesuffix(suffix)) == 1 and t.removesuffix(suffix) in byte]
        order = sorted(single, key=lambda t: not t.endswith(suffix)) + [a + b for a, b in pairs]
        ranks = {raw(token): i for i, token in enumerate(order)}
        ids = [model["vocab"][token].to_bytes(4, "little") for token in order]
        return tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={}), ids

    def _asked(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, part: bytes) -> bytes:
        """Ids of a part that the tokenizer would neither change nor split."""
        return b"".join(map(self.ids.__getitem__, self.merges._encode_single_piece(part + LAST)))

    def _ids(self, raw: bytes) -> bytes:
        if self.parts_signs and raw.isalpha() and raw.islower():
            return self._merged(raw)
        word = raw.decode("utf-8", "replace")
        letters = word.rstrip(SIGNS)
        # Latin letters in lower case stay as they are, whatever normal form is asked for.
        if self.parts_signs and letters.isalpha() and max(letters) < "\u0250" and letters == letters.lower():
            return self._merged(letters.encode()) + (self.known[word[len(letters):].encode()] if len(letters) < len(word) else b"")
        return self._asked(word)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        raw = text.encode("utf-8", "replace")
        if self.ignores_case and b"<|" not in raw:  # the names of special tokens keep their case
            raw = raw.lower()
        return b"".join(map(self.known.__getitem__, raw.split()))


@lru_cache(maxsize=2)
def loaded_words(contents: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own
    return WordIds(contents)


class Shard:
    """An inverted index over the tokens of a few documents."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float):
        counted = [np.unique(t, return_counts=True) for t in texts]
        term = np.concatenate([t for t, _ in counted]).astype(np.int64)
        count = np.concatenate([c for _, c in counted]).astype(float)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t, _ in counted])
        length = np.array([len(t) for t in texts])[owner] / mean_length
        weight = idf[term] * count * (SATURATION + 1) / (count + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length))
        order = np.argsort(term, kind="stable")
        self.owner, self.weight, self.size = owner[order], weight[order], len(texts)
        self.start = np.r_[0, np.cumsum(np.bincount(term, minlength=len(idf)))]

    def neighbours(self, seed: np.ndarray) -> np.ndarray:
        """Documents of the shard that share a term with ``seed``, nearest first."""
        spans = [slice(self.start[t], self.start[t + 1]) for t in np.unique(seed).tolist()]
        scores = np.bincount(np.concatenate([self.owner[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), self.size)
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


class Packer:
    """Fills windows shard by shard; a window left open by one shard is filled from the next."""

    def __init__(self, window: int, idf: np.ndarray, mean_length: float, first_sequence: int):
        self.window, self.idf, self.mean_length, self.sequence = window, idf, mean_length, first_sequence
        self.filled, self.seed, self.rows = 0, None, []

    def _take(self, doc_id, text: np.ndarray, start: int) -> int:
        """Put as much of ``text`` from ``start`` into the window as fits; returns where it ended."""
        end = min(len(text), start + self.window - self.filled)
        if self.seed is None:
            self.seed = text
        self.rows.append((doc_id, start, text[start:end], len(text), self.sequence, self.filled))
        self.filled += end - start
        if self.filled == self.window:
            self.sequence, self.filled, self.seed = self.sequence + 1, 0, None
        return end

    def pack(self, doc_ids: list, texts: list[np.ndarray]) -> None:
        """Place all of ``texts``."""
        shard, done = Shard(texts, self.idf, self.mean_length), [0] * len(texts)
        cut = None  # the document that the last window could not take whole; it seeds the next one
        for first in range(len(texts)):
            while done[first] < len(texts[first]):
                if self.seed is None:
                    i = first if cut is None else cut
                    done[i] = self._take(doc_ids[i], texts[i], done[i])
                    cut = i if done[i] < len(texts[i]) else None
                    continue
                for i in shard.neighbours(self.seed).tolist():
                    if done[i] < len(texts[i]):
                        done[i] = self._take(doc_ids[i], texts[i], done[i])
                        if self.seed is None:
                            cut = i if done[i] < len(texts[i]) else None
                            break
                else:
                    # Nothing related is left: go on with the next unused document.
                    if done[first] < len(texts[first]):
                        done[first] = self._take(doc_ids[first], texts[first], done[first])
                        cut = first if done[first] < len(texts[first]) else None

    def close(self) -> None:
        """Cut the open window into sequences whose lengths are powers of two, which need no padding."""
        rest = [r for r in self.rows if r[4] == self.sequence]
        self.rows = [r for r in self.rows if r[4] != self.sequence]
        size, filled = 1 << max(0, self.filled.bit_length() - 1), 0
        left = self.filled
        for doc_id, start, ids, total, _, _ in rest:
            while len(ids):
                part = ids[:size - filled]
                self.rows.append((doc_id, start, part, total, self.sequence, filled))
                start, ids, filled, left = start + len(part), ids[len(part):], filled + len(part), left - len(part)
                if filled == size:
                    self.sequence, filled, size = self.sequence + 1, 0, 1 << max(0, left.bit_length() - 1)
        self.filled, self.seed = 0, None

    def finished(self) -> list[tuple]:
        """Pieces of complete sequences; those of the open one stay."""
        out = [r for r in self.rows if r[4] != self.sequence]
        self.rows = [r for r in self.rows if r[4] == self.sequence]
        return out


def tokenized(docs: DataFrame, vocabulary: str, end: int = END) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``, each text followed by the ``end`` id."""
    with open(vocabulary, encoding="utf-8") as file:
        contents = docs.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = loaded_words(contents.value), np.array([end], "<u4").tobytes()
        for batch in batches:
            ids = [_narrow(words.encode(t or "") + last) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def _narrow(ids: bytes) -> bytes:
    """Two bytes an id where all fit, marked by the first byte."""
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\4" + ids


def _wide(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, f"<u{ids[0]}", offset=1)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, documents, tokens = np.zeros(0, np.int64), 0, 0
    for batch in batches:
        for ids in map(_wide, batch.column(0).to_pylist()):
            terms = np.unique(ids)
            seen = np.pad(seen, (0, max(0, int(terms[-1]) + 1 - len(seen))))
            seen[terms] += 1
            documents, tokens = documents + 1, tokens + len(ids)
    terms = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, terms]), pa.array(np.r_[documents, tokens, seen[terms]])], ["term", "n"])


def _place(text: np.ndarray, draw: np.ndarray) -> bytes:
    """Sorts a document among all: terms drawn from all of its own, weighty ones more often.

    ``draw`` has one number a term for all documents, so two of them draw the same
    term first as often as the weight of their terms is shared.
    """
    terms = np.unique(text)
    return terms[np.argsort(draw[terms], kind="stable")[:PLACE_TERMS]].astype(">u4").tobytes()


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """Pack all of ``docs`` (``doc_id, text``) into sequences of ``window`` tokens.

    A row of the result is one piece of a document: ``doc_id``, ``start`` (its
    place in the document's tokens), ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every token lies in exactly one piece.  All sequences are full, but for a few
    at the end of each task's input whose lengths are smaller powers of two.

    A null or empty text is the end token alone; repeated rows are packed each.
    """
    tokens = staged(tokenized(docs, vocabulary, end), "tokens")
    # The vocabulary bounds what the driver gets.
    counts = {r.term: r.n for r in tokens.select("ids").mapInArrow(_document_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, total = counts.pop(-2, 0), counts.pop(-1, 0)
    having = np.zeros(max(counts, default=0) + 1)
    having[list(counts)] = list(counts.values())
    idf = docs.sparkSession.sparkContext.broadcast(np.log1p((documents - having + 0.5) / (having + 0.5)))
    # Terms that no other document has come last.
    lots = np.random.default_rng(0).exponential(size=len(having)) / np.maximum(idf.value, 1e-9) ** 2
    draw = docs.sparkSession.sparkContext.broadcast(np.where(having > 1, lots, np.inf))
    mean_length = total / max(1, documents)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [_place(_wide(ids), draw.value) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("place", pa.array(places, pa.binary()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, idf.value, mean_length, TaskContext.get().partitionId() << 40)
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(_wide(ids))
                size += len(texts[-1])
                if size >= SHARD_TOKENS or len(texts) >= SHARD_DOCUMENTS:
                    packer.pack(doc_ids, texts)
                    yield _pieces(packer.finished(), batch.schema.field("doc_id").type)
                    doc_ids, texts, size = [], [], 0
        if texts:
            packer.pack(doc_ids, texts)
        packer.close()
        if packer.rows:
            yield _pieces(packer.rows, batch.schema.field("doc_id").type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The row number lets many documents with the same terms spread over several tasks.
    placed = tokens.withColumn("row", F.monotonically_increasing_id()).mapInArrow(place, f"doc_id {id_type}, ids binary, row long, place binary")
    related = placed.repartitionByRange("place", "row").sortWithinPartitions("place", "row").select("doc_id", "ids")
    return related.mapInArrow(fill, f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def _pieces(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    columns[2] = [ids.astype("<u4").tobytes() for ids in columns[2]]
    types = [id_type, pa.int64(), pa.binary(), *[pa.int64()] * 3]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def packed_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum in place of its ids."""
    return pack(docs, vocabulary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return packed_pieces(read(spark, tables_dir, "documents"), default_vocabulary())
