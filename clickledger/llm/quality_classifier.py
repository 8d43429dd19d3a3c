"""A text classifier trained on weak labels.

Overlapping heuristics label every document or abstain; people who reviewed some
documents are one more labeller.  Expectation-maximisation estimates all their
accuracies from all documents, and the posterior labels of a bounded sample
train a linear scorer on hashed words and word beginnings.  The scorer finds what
no heuristic knows, such as insults in other languages, and judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import label_model
from clickledger.llm.common import read, staged

# Documents that train the scorer: reviewed ones first, then those with the smallest hash of text.  All are scored.
TRAIN_ROWS = 12_000
FEATURES = 1 << 18
BEGINNINGS = (4, 5, 6, 7)  # bytes of a word that are features too
EPOCHS, BATCH, RATE, DECAY = 20, 64, 0.2, 1e-5
UNREVIEWED = 0.05  # weight of a document that only heuristics labelled, beside a reviewed one
REVIEWED_SHARE = 0.75  # of the sample at most; the rest is labelled by the heuristics alone
MIN_SCORE = 0.5

# Words that insult a person or a group.
INSULTS = frozenset(
    b"asshole bastard bitch clown creep cretin degenerate disgusting dumb filth filthy freak idiot idiotic imbecile "
    b"jerk loser losers moron moronic pathetic pig retard scum scumbag slut stupid trash ugly vermin whore worthless".split()
)
SYMBOLS, CAPITALS = b"#*$%&|<>!=~^{}", bytes(range(65, 91))
# Letters in lower case, and a space for ASCII characters that are neither letters nor digits.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

# Measure of a text, its largest value that counts as good and the smallest that counts as bad.
HEURISTICS = {
    "symbols": (0.15, 0.4),  # odd characters per word
    "capitals": (0.2, 0.5),  # share of capitals among bytes
    "repeats": (0.15, 0.35),  # share of three-word windows seen before
    "lines": (0.1, 0.35),  # share of lines seen before
    "word_length": (4.0, 7.0),  # distance of the mean word's bytes from 5
    "insults": (0.0, 0.002),  # insulting words per word
}
STEPS = 8  # ranges of a measure that the scorer tells apart


def measures(text: str) -> tuple[dict[str, float | None], set[bytes]]:
    """The heuristics' measures of ``text``, None where it is too short to tell, and its distinct words."""
    raw = text.encode("utf-8", "replace")
    words, lines = raw.translate(PLAIN).split(), [line for line in raw.split(b"\n") if line.strip()]
    n, distinct = len(words), set(words)
    if not n:
        return dict.fromkeys(HEURISTICS), distinct
    found = distinct & INSULTS
    windows = len(set(zip(words, words[1:], words[2:])))
    return {
        "symbols": (len(raw) - len(raw.translate(None, SYMBOLS))) / n,
        "capitals": (len(raw) - len(raw.translate(None, CAPITALS))) / len(raw),
        "repeats": 1 - windows / (n - 2) if n > 20 else None,
        "lines": 1 - len(set(lines)) / len(lines) if len(lines) > 4 else None,
        "word_length": abs(sum(map(len, words)) / n - 5) if n > 5 else None,
        "insults": sum(w in found for w in words) / n if found else 0.0,
    }, distinct


def features(text: str) -> np.ndarray:
    """Hashed features of a text: its distinct words, their beginnings, and the ranges its measures fall in."""
    seen, words = measures(text)
    named = [b"\0%s %d" % (k.encode(), min(STEPS, int(v / HEURISTICS[k][1] * STEPS / 2))) for k, v in seen.items() if v is not None]
    starts = {w[:n] + b"\0" for n in BEGINNINGS for w in words if len(w) > n}
    return np.unique(np.fromiter((crc32(w) & (FEATURES - 1) for w in (*words, *starts, *named)), np.int32))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = [measures(text or "")[0] for text in batch.column(0).to_pylist()]
        votes = {k: [0 if m[k] is None else 1 if m[k] <= good else -1 if m[k] >= bad else 0 for m in seen] for k, (good, bad) in HEURISTICS.items()}
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(v, pa.int32()) for v in votes.values())], ["id", "place", *votes])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One set of weights from the rows of a bounded sample: logistic regression with adaptive steps."""
    rows, labels, trust = [], [], []
    for batch in batches:
        rows += map(features, batch.column(0).to_pylist())
        labels += batch.column(1).to_pylist()
        trust += batch.column(2).to_pylist()
    weights, seen, order = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8), np.random.default_rng(0)
    target, trust = np.array(labels), np.array(trust)
    for _ in range(EPOCHS if rows else 0):
        for part in np.array_split(order.permutation(len(rows)), -(-len(rows) // BATCH)):
            hashed = [np.append(rows[i], FEATURES) for i in part]  # the last weight is the bias
            which, row = np.concatenate(hashed), np.repeat(np.arange(len(part)), [len(x) for x in hashed])
            error = _sigmoid(np.bincount(row, weights[which], len(part))) - target[part]
            error *= trust[part]
            slope = np.bincount(which, error[row], FEATURES + 1) / len(part) + DECAY * weights
            seen += slope**2
            weights -= RATE * slope / np.sqrt(seen)
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()])], ["weights"])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(docs: DataFrame, reviews: DataFrame | None = None) -> np.ndarray:
    """Learn the scorer's weights from ``docs`` (``doc_id, text``).

    ``reviews`` has ``doc_id, good`` for the documents that people judged;
    where they disagree, the document counts as bad.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("text", F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("place"))
    votes = staged(rows.mapInArrow(_vote, f"id {id_type}, place long, " + ", ".join(f"{k} int" for k in HEURISTICS)), "heuristic-votes")
    if reviews is None:
        votes = votes.withColumn("reviewed", F.lit(0))
    else:
        judged = reviews.where("good IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.when(F.min("good"), 1).otherwise(-1).alias("reviewed"))
        votes = votes.join(judged, "id", "left").fillna(0, "reviewed")
    model = label_model.fit(votes, [*HEURISTICS, "reviewed"])
    # Copies count as one text, judged by its worst review; reviewed texts leave room for others.
    texts = votes.groupBy("place").agg(F.min("reviewed").alias("worst"), F.max("reviewed").alias("best"), F.avg(model.quality()).alias("quality"))
    reviewed = (F.col("worst") != 0) | (F.col("best") != 0)
    texts = texts.select("place", F.col("quality").alias("label"), F.when(reviewed, 1.0).otherwise(UNREVIEWED).alias("trust"), reviewed.alias("reviewed"))
    judged_texts = texts.where("reviewed").orderBy("place").limit(int(TRAIN_ROWS * REVIEWED_SHARE))
    others = texts.where("not reviewed").orderBy("place").limit(TRAIN_ROWS - int(TRAIN_ROWS * REVIEWED_SHARE))
    chosen = judged_texts.unionByName(others).drop("reviewed")
    sample = rows.join(F.broadcast(chosen), "place").groupBy("place").agg(
        F.any_value(F.coalesce("text", F.lit(""))).alias("text"), F.any_value("label").alias("label"), F.any_value("trust").alias("trust"),
    ).drop("place").repartition(1)
    learned = sample.mapInArrow(_learn, "weights binary").first()
    return np.frombuffer(learned[0], np.float32) if learned else np.zeros(FEATURES + 1, np.float32)


def score(weights: np.ndarray, text: Column) -> Column:
    """Probability that ``text`` is good, by the weights of a scorer; a null text counts as an empty one."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([_sigmoid(float(weights[features(t or "")].sum() + weights[-1])) for t in texts], dtype=float)

    return scored(text)


def keep_good(docs: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns.

    Repeated rows share one verdict.  A null or empty text is judged by what
    short texts are like; an empty table gives an empty one.
    """
    return docs.where(score(train(docs, reviews), F.col("text")) >= MIN_SCORE)


def reviewed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people said of documents: good means of quality and not toxic."""
    return read(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict for every document."""
    docs = read(spark, tables_dir, "documents")
    scored = docs.select("doc_id", score(train(docs, reviewed_documents(spark, tables_dir)), F.col("text")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= MIN_SCORE).alias("kept"))
