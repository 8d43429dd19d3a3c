"""A hashed maximum-entropy language model that scores whole texts.

The probability of a word is that of its class given the words before, times
that of the word within its class.  Classes come from the company words keep and
from how frequent they are.  Both are predicted by softmaxes over hashed features:
the word before, the two before as a pair, and the words two and three places
back.  The words of a class form a tree: each choice is between its most frequent
words left and groups of the others, so that few choices lead to a word.

The weights start from how often each option followed each feature, added up over
all texts.  Then every task improves them on its texts by gradient steps; the changes
are averaged by how often each task saw a feature.

Words are counted over all training texts.  The most frequent ones are known to
every task; the others are joined with the full counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.common import read, staged

FREQUENT = 1 << 17  # words that every task knows
COMPANY = 64  # most frequent words, by which texts and the words in them are grouped
GROUPS, BANDS = 6, 3  # groups of texts, and bands of frequency within each
CLASSES = GROUPS * BANDS + 2  # and one for rare words, one for the end
RARE_CLASS, END_CLASS = CLASSES - 2, CLASSES - 1
SINGLE = CLASSES // 2  # choices within a class that are one word; the others are groups of words
FEATURES = 1 << 18  # shared out among the choices by how often each is made
TEXTS, BATCH = 256, 2048  # texts and words handled at once
RATE, CAUTION = 0.5, 30.0
TRUST, DOUBT = 0.5, 30.0  # how far the counts of one feature are followed at the start
LEAST_MISS = 0.5  # smaller ones are rounded to this or to 0 at random, which is right on average
COUNTED = 400_000  # distinct words a task counts before it passes them on
PART = 1 << 16  # numbers in one part of an array that tasks add up
RARE, END, START = 0, -1, -2  # word ids besides those of frequent words, which start at 1


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen.update(words_of(text))
            if len(seen) > COUNTED:
                yield _counted(seen)
                seen.clear()
    yield _counted(seen)


def _counted(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])


class _Known(dict):
    """Ids of frequent words; any other word is rare."""

    def __missing__(self, word: bytes) -> int:
        return RARE


def _sum_over_tasks(texts: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], kind: type = np.float32) -> np.ndarray:
    """Add up the array of fixed size that ``task`` makes of each partition, part by part and spread over the cluster.

    The arrays travel as numbers of the type ``kind``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = task(batches).astype(kind)
        for i in range(0, len(whole), PART):
            yield pa.RecordBatch.from_arrays([pa.array([i // PART]), pa.array([whole[i:i + PART].tobytes()])], ["part", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        for part, numbers in chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches):
            if part != at and at is not None:
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([total.tobytes()])], ["part", "numbers"])
            numbers = np.frombuffer(numbers, kind).astype(float)
            at, total = part, total + numbers if part == at else numbers
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([total.tobytes()])], ["part", "numbers"])

    shape = "part long, numbers binary"
    sums = texts.mapInArrow(cut, shape).repartition("part").sortWithinPartitions("part").mapInArrow(add, shape)
    return np.concatenate([np.frombuffer(r.numbers) for r in sorted(sums.collect(), key=lambda r: r.part)] or [np.zeros(0)])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word ids of some texts in one row, and where each text ends."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            ids = [np.frombuffer(b, np.int32) for b in batch.column("ids")[at:at + TEXTS].to_pylist()]
            yield np.concatenate(ids), np.cumsum([len(i) for i in ids])


def _group_texts(ids: np.ndarray, ends: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The group most of a text's frequent words belong to, for each text."""
    text = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
    common = (ids >= 1) & (ids <= len(group))
    return np.bincount(text[common] * GROUPS + group[ids[common] - 1], minlength=len(ends) * GROUPS).reshape(-1, GROUPS).argmax(axis=1)


def _group_company(together: np.ndarray) -> np.ndarray:
    """Group words by which others occur in the same texts, by repeated means from far-apart starts."""
    alone = np.sqrt(np.maximum(np.diag(together), 1))
    rows = together / alone[:, None] / alone
    rows /= np.linalg.norm(rows, axis=1, keepdims=True) + 1e-12
    centres = rows[:1]
    while len(centres) < min(GROUPS, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(20):
        group = (rows @ centres.T).argmax(axis=1)
        centres = np.array([rows[group == g].mean(axis=0) if (group == g).any() else c for g, c in enumerate(centres)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    return group


class Choices(NamedTuple):
    """The choices that lead to each word: its class first, then those within the class."""

    first: np.ndarray  # by word id: place of its first choice in the next two
    count: np.ndarray
    node: np.ndarray  # which choice it is; 0 is that of the class
    taken: np.ndarray  # the option that leads to the word
    start: np.ndarray  # logarithm of every option's share, for each node
    slots: np.ndarray  # how many features each node has, and the number of its first
    slot: np.ndarray

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices for the words ``ids``: the place of the word, the node and the option taken."""
        count = self.count[ids]
        word = np.repeat(np.arange(len(ids)), count)
        at = np.arange(len(word)) + np.repeat(self.first[ids] - np.cumsum(count) + count, count)
        return word, self.node[at], self.taken[at]


def _choices(classes: np.ndarray, mass: np.ndarray) -> Choices:
    """Arrange the words of each class, whose ids follow their frequency, in a tree."""
    size = len(classes)
    order = np.argsort(classes, kind="stable")
    sizes = np.bincount(classes, minlength=CLASSES)
    rank = np.empty(size, np.int64)  # among the words that are still below the same node
    rank[order] = np.arange(size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    steps = [(np.arange(size), np.zeros(size, np.int64), classes)]
    words, above, nodes = np.flatnonzero(sizes[classes] > 1), classes[sizes[classes] > 1], 1
    while len(words):
        _, node = np.unique(above, return_inverse=True)
        node, left = node + nodes, rank[words] - SINGLE
        taken = np.where(left < 0, left + SINGLE, SINGLE + left % (CLASSES - SINGLE))
        steps.append((words, node, taken))
        nodes = int(node.max()) + 1
        rank[words] = left // (CLASSES - SINGLE)
        above = node * CLASSES + taken
        more = np.bincount(above)[above] > 1  # a word alone in its group needs no further choice
        words, above = words[more], above[more]
    word, node, taken = (np.concatenate(x) for x in zip(*steps))
    shares = np.bincount(node * CLASSES + taken, mass[word], nodes * CLASSES).reshape(nodes, CLASSES)
    start = np.log(np.maximum(shares, 1e-9) / shares.sum(axis=1, keepdims=True)).astype(np.float32)
    order, count = np.argsort(word, kind="stable"), np.bincount(word, minlength=size)
    slots = 1 + (shares.sum(axis=1) / shares.sum() * FEATURES).astype(np.int64)
    return Choices(np.cumsum(count) - count, count, node[order], taken[order], start, slots, np.cumsum(slots) - slots)


def _contexts(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The words before each place as four rows of numbers, one for each kind of feature."""
    place = np.arange(len(ids)) - np.repeat(np.r_[0, ends[:-1]], np.diff(np.r_[0, ends]))
    back = [np.where(place >= k, np.r_[np.zeros(k, ids.dtype), ids[:-k]][:len(ids)], START).astype(np.uint64) for k in (1, 2, 3)]
    named = [back[0], back[1], back[2], back[0] * np.uint64(0x9E3779B97F4A7C15) ^ back[1]]
    return np.array([(x * np.uint64(4) + np.uint64(i)) * np.uint64(0xFF51AFD7ED558CCD) for i, x in enumerate(named)])


def _hashed(contexts: np.ndarray, node: np.ndarray, choices: Choices) -> np.ndarray:
    """Features of choices: four rows of numbers, each among those of its node."""
    x = (contexts ^ contexts >> np.uint64(29)) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(32)
    return choices.slot[node] + (x * choices.slots[node].astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _chances(weights: np.ndarray, start: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Probability of every option of each choice."""
    scores = start + weights[hashed[0]]
    for row in hashed[1:]:
        scores += weights[row]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(CLASSES, np.float32))[:, None]
    return scores


def _steps(batches: Iterator[pa.RecordBatch], choices: Choices) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The choices of all texts in small groups: features, node and option taken."""
    for ids, ends in _texts(batches):
        contexts = _contexts(ids, ends)
        for at in range(0, len(ids), BATCH):
            word, node, taken = choices.of(ids[at:at + BATCH])
            yield _hashed(contexts[:, at + word], node, choices), node, taken


def _followed(choices: Choices, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How often each option followed each feature."""
    total = np.zeros(int(choices.slots.sum()) * CLASSES, np.float32)
    for hashed, _, taken in _steps(batches, choices):
        np.add.at(total, (hashed * CLASSES + taken).ravel(), np.float32(1))
    return total


def _first_weights(choices: Choices, followed: np.ndarray) -> np.ndarray:
    """Weights by how much more often than usual an option follows a feature."""
    usual = np.repeat(np.exp(choices.start), choices.slots, axis=0)
    seen = followed.sum(axis=1, keepdims=True)
    return (TRUST * np.log((followed + DOUBT * usual) / ((seen + DOUBT) * usual))).astype(np.float32)


def _improve(weights: np.ndarray, seen: np.ndarray, choices: Choices, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Changes of the weights by gradient steps over a task's texts, times the task's share of the times each feature was ``seen``."""
    better, own, count = weights.copy(), np.zeros(len(weights), np.float32), np.zeros(len(weights), np.float32)
    cells, chance = better.reshape(-1), np.random.default_rng(0)
    for hashed, node, taken in _steps(batches, choices):
        miss = -_chances(better, choices.start[node], hashed)
        miss[np.arange(len(taken)), taken] += 1
        felt = np.flatnonzero(np.abs(miss) > chance.random(miss.shape, np.float32) * np.float32(LEAST_MISS))
        row, option = np.divmod(felt, CLASSES)
        step = miss.ravel()[felt]
        step = np.copysign(np.maximum(np.abs(step), np.float32(LEAST_MISS)), step)
        for features in hashed:
            np.add.at(own, features, np.float32(1))
            np.add.at(count, features, np.float32(1))
            rate = np.float32(RATE) / (count[features] + np.float32(CAUTION))
            count[features] = 0
            np.add.at(cells, features[row] * CLASSES + option, step * rate[row])
    return ((better - weights) * (own / np.maximum(seen, 1))[:, None]).ravel()


class LanguageModel:
    """Counts and weights learned from ``texts`` (``text``)."""

    def __init__(self, texts: DataFrame):
        spark = texts.sparkSession
        counts = texts.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
        self.counts = staged(counts, "word-counts")
        self.texts = texts.count()
        distinct, total = self.counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        self.tokens, self.distinct = total + self.texts, distinct + (self.texts > 0)
        self.whole = self.tokens + 0.5 * (self.distinct + 1)
        frequent = self.counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
        self.known = spark.sparkContext.broadcast(_Known((bytes(r.word), i + 1) for i, r in enumerate(frequent)))
        # Counts by word id; the rare words' is that of all of them and of any unknown one, the end's comes last.
        ns = np.array([r.n for r in frequent], float) + 0.5
        rare = self.whole - ns.sum() - (self.texts + 0.5) * (self.texts > 0)
        self.mass = np.r_[rare, ns, self.texts + 0.5]

    def encoded(self, docs: DataFrame, columns: list[str]) -> DataFrame:
        """Word ids of ``docs.text`` with the end added, and the rare words with their counts."""
        known = self.known

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rare = [], []
                for text in batch.column("text").to_pylist():
                    words = words_of(text)
                    own = np.fromiter(chain(map(known.value.__getitem__, words), (END,)), np.int32, len(words) + 1)
                    ids.append(own.tobytes())
                    rare.append(list(Counter([words[i] for i in np.flatnonzero(own == RARE)]).items()))
                rest = batch.drop_columns(["text"])
                yield rest.append_column("ids", pa.array(ids, pa.binary())).append_column("rare", pa.array(rare, pa.map_(pa.binary(), pa.int64())))

        shape = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in columns)
        return staged(docs.select(*columns, "text").mapInArrow(code, f"{shape}, ids binary, rare map<binary, bigint>"), "word-ids")

    def train(self, encoded: DataFrame) -> None:
        """Form the classes and learn the weights from encoded training texts."""
        encoded, size = encoded.select("ids"), len(self.mass)
        company = min(COMPANY, size - 2)
        mass = self.mass

        def together(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros((company, company))
            for ids, ends in _texts(batches):
                text, common = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends])), (ids >= 1) & (ids <= company)
                there = np.zeros((len(ends), company), np.float32)
                there[text[common], ids[common] - 1] = 1
                total += there.T @ there
            return total.ravel()

        sums = _sum_over_tasks(encoded, together) if company else np.zeros(0)
        group = _group_company(sums.reshape(company, company)) if len(sums) else np.zeros(company, int)

        def by_group(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(GROUPS * size)
            for ids, ends in _texts(batches):
                text = np.repeat(_group_texts(ids, ends, group), np.diff(np.r_[0, ends]))
                total += np.bincount(text * size + ids % size, minlength=GROUPS * size)
            return total

        sums = _sum_over_tasks(encoded, by_group)
        sums = sums.reshape(GROUPS, size) if len(sums) else np.zeros((GROUPS, size))
        own = (sums / np.maximum(sums.sum(axis=1, keepdims=True), 1)).argmax(axis=0)
        band = np.zeros(size, int)
        for g in range(GROUPS):
            mine = np.flatnonzero(own[1:-1] == g) + 1  # in order of frequency
            below = np.cumsum(mass[mine]) - mass[mine]
            band[mine] = np.minimum(below / max(mass[mine].sum(), 1) * BANDS, BANDS - 1)
        self.classes = own * BANDS + band
        self.classes[[0, -1]] = RARE_CLASS, END_CLASS
        self.choices = _choices(self.classes, mass)
        shape = int(self.choices.slots.sum()), CLASSES
        spread = encoded.sparkSession.sparkContext.broadcast
        choices = spread(self.choices)
        followed = _sum_over_tasks(encoded, lambda batches: _followed(choices.value, batches))
        followed = followed.reshape(shape) if len(followed) else np.zeros(shape)
        self.weights = _first_weights(self.choices, followed)
        first = spread((self.weights, followed.sum(axis=1).astype(np.float32)))
        change = _sum_over_tasks(encoded, lambda batches: _improve(*first.value, choices.value, batches), np.float16)
        if len(change):
            self.weights = self.weights + change.reshape(shape).astype(np.float32)

    def scored(self, encoded: DataFrame, columns: list[str]) -> DataFrame:
        """``n_tokens, n_known, base_score, score`` of every encoded text; rare words are looked up in the full counts."""
        fixed = encoded.sparkSession.sparkContext.broadcast((self.weights, self.choices, np.log10(self.mass / self.whole)))
        known_end = int(self.texts > 0)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, choices, base = fixed.value
            for batch in batches:
                sums, rare_share = [], base[RARE]
                for ids, ends in _texts([batch]):
                    contexts, p = _contexts(ids, ends), np.empty(len(ids))
                    for at in range(0, len(ids), BATCH):
                        part = ids[at:at + BATCH]
                        word, node, taken = choices.of(part)
                        chances = _chances(weights, choices.start[node], _hashed(contexts[:, at + word], node, choices))
                        p[at:at + BATCH] = np.bincount(word, np.log10(chances[np.arange(len(taken)), taken] + 1e-30), len(part))
                    rare, first = ids == RARE, np.r_[0, ends[:-1]]
                    p -= np.where(rare, rare_share, 0.0)  # a rare word's own share is added below, as part of its base score
                    known = ~rare & ((ids != END) | bool(known_end))
                    sums.append([np.diff(np.r_[0, ends]), *(np.add.reduceat(x, first) for x in (known.astype(np.int64), np.where(rare, 0.0, base[ids]), p))])
                kept = batch.drop_columns(["ids"])
                for name, values in zip(("n_tokens", "frequent", "base", "model"), map(np.concatenate, zip(*sums)) if sums else [[]] * 4):
                    kept = kept.append_column(name, pa.array(values, pa.int64() if name in ("n_tokens", "frequent") else pa.float64()))
                yield kept

        shape = ", ".join(f"{c} {encoded.schema[c].dataType.simpleString()}" for c in columns)
        seen = encoded.select(*columns, "row", "ids").mapInArrow(score, f"{shape}, row long, n_tokens long, frequent long, base double, model double")
        rare = encoded.select("row", F.explode("rare").alias("word", "times")).join(self.counts, "word", "left")
        rare = rare.groupBy("row").agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(self.whole))).alias("rare_base"))
        both = seen.join(rare, "row", "left").fillna(0, ["rare_known", "rare_base"])
        return both.select(
            *columns, "n_tokens", (F.col("frequent") + F.col("rare_known")).alias("n_known"), F.lit(self.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.col("rare_base")).alias("base_score"), (F.col("model") + F.col("rare_base")).alias("score"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text``) by a model learned from four fifths of them.

    Held out are the documents whose ``crc32`` of the id as text leaves 1 when
    divided by 5.  Scores are log10 probabilities of the whole text and its end:
    ``base_score`` by counts of single words, ``score`` by the model.

    A null or empty text consists of its end.  Repeated rows are learned from and
    scored each; a null id is not held out.  Without training texts both scores
    are those of unknown words.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = LanguageModel(rows.where(~F.col("held_out")))
    encoded = model.encoded(rows.withColumn("row", F.monotonically_increasing_id()), ["row", "doc_id", "held_out"])
    model.train(encoded.where(~F.col("held_out")))
    return model.scored(encoded, ["doc_id", "held_out"])


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document."""
    return score_documents(read(spark, tables_dir, "documents"))
