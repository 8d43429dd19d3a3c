"""Byte-pair encoding of whole texts with a given vocabulary, and decoding.

A word's bytes form a doubly linked list of symbols.  A priority queue holds the
possible merges by rank; a merge that no longer fits the list is stale and
skipped.  Each task keeps the ids of words it has met, as words repeat.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from clickledger.llm.common import read

VOCABULARY = "byte_bpe_50k.json"
REMEMBERED = 100_000_000  # bytes that a task may remember words with before it starts afresh
ENTRY = 200  # bytes that an entry takes besides its contents

# Words of a byte-level vocabulary: endings such as 's, then runs of letters, digits or other signs with a space before.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# No word goes on past white space that follows a sign, so texts may be cut there.
CHUNKS = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for the contents of a vocabulary file."""

    def __init__(self, contents: str):
        described = json.loads(contents)
        byte, ids = printable_bytes(), described["model"]["vocab"]
        self.strings = {i: bytes(byte[c] for c in s) for s, i in ids.items()}
        self.single = [ids[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in self.added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.words, self.chunks = Remembered(self._merged), Remembered(self._chunk)

    def _merged(self, word: str) -> bytes:
        """Ids of one word."""
        merges, symbols = self.merges, [self.single[b] for b in word.encode("utf-8", "replace")]
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        queue = [(merges[pair][0], i, pair, merges[pair][1]) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(queue)
        while queue:
            _, left, pair, new = heappop(queue)
            right = after[left]
            if right >= len(symbols) or (symbols[left], symbols[right]) != pair:
                continue  # stale
            symbols[left], symbols[right] = new, -1
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < len(symbols) and (fits := merges.get((symbols[a], symbols[b]))):
                    heappush(queue, (fits[0], a, (symbols[a], symbols[b]), fits[1]))
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        return b"".join([self.words[w] for w in WORDS.findall(chunk)])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.split_added.split(text) if self.split_added and any(s in text for s in self.added) else (text,):
            if part in self.added:
                out.append(np.array([self.added[part]], "<u4").tobytes())
            else:
                out.extend(map(self.chunks.__getitem__, CHUNKS.findall(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The text of ``ids`` in UTF-8; a cut character becomes the replacement character."""
        joined = b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode("utf-8", "replace").encode()


class Remembered(dict):
    """A dictionary of texts that makes the values it lacks, and forgets all when it holds ``REMEMBERED`` bytes."""

    def __init__(self, make):
        self.make, self.size = make, 0

    def __missing__(self, key):
        value = self.make(key)
        self.size += 2 * len(key) + len(value) + ENTRY
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        self[key] = value
        return value


@lru_cache(maxsize=2)
def _loaded(contents: str) -> BytePairs:
    return BytePairs(contents)


def with_ids(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``docs.text`` and decode it again.

    ``vocabulary`` is the path of a byte-level vocabulary file, read once by the
    caller's process.  Returns ``doc_id, ids, decoded`` for every row: the ids as
    little-endian unsigned 32-bit integers and the decoded text in UTF-8.  A null
    text is an empty one and has no ids.
    """
    return _coded(docs, vocabulary, "ids binary, decoded binary", lambda ids, text: (ids, text))


def digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Like :func:`with_ids`, with the count of ids and SHA-256 digests in place of long values."""
    return _coded(docs, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                  lambda ids, text: (len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest()))


def _coded(docs: DataFrame, vocabulary: str, columns: str, made) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as file:
        contents = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [c.split()[0] for c in columns.split(", ")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(contents.value)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids = pairs.encode(text or "")
                rows.append(made(ids, pairs.decode(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows]) for i in range(len(names)))], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return digests(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
