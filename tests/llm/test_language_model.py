"""Base scores against a plain count, and the model on texts it has not seen."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from clickledger.llm import language_model
from clickledger.llm.language_model import score_documents, words_of

SCHEMA = "doc_id long, text string, n long"


def test_base_scores_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["The", "a", "é", f"w{rng.randrange(40)}"]) for _ in range(rng.randrange(30))), 0) for i in range(150)]
    rows += [(200, None, 0), (201, "", 0), (202, "unseen words only", 0), (202, "unseen words only", 0)]
    got = score_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    held = {i: crc32(str(i).encode()) % 5 == 1 for i, _, _ in rows}
    counts = Counter()
    for i, text, _ in rows:
        if not held[i]:
            counts.update([*words_of(text), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = {i: [*words_of(t), None] for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        tokens = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0


def test_no_training_texts(spark):
    held = next(i for i in range(99) if crc32(str(i).encode()) % 5 == 1)
    row = score_documents(spark.createDataFrame([(held, "a b", 1)], SCHEMA)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_model_predicts_unseen_documents_better(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir[:-5]}0.01/documents.parquet")
    tokens, base, score = score_documents(docs).where("held_out").agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    print("log10 per token", base / tokens, score / tokens)
    assert score / tokens > base / tokens + 0.1


def test_choices_lead_to_one_word_each():
    classes = np.r_[language_model.RARE_CLASS, np.arange(3000) % 7 % 3, language_model.END_CLASS]
    mass = np.r_[5.0, 9000.0 / np.arange(1, 3001), 40.0]
    choices = language_model._choices(classes, mass)
    word, node, taken = choices.of(np.arange(len(classes)))
    paths = {tuple(zip(node[word == w], taken[word == w])) for w in range(len(classes))}
    assert len(paths) == len(classes)
    # Without context, the choices multiply to the word's share of all.
    share = np.exp(np.bincount(word, choices.start[node, taken]))
    assert np.allclose(share, mass / mass.sum(), rtol=1e-3)


def test_context_tells_words_of_a_class_apart(spark):
    rng = random.Random(5)
    held = [i for i in range(4000) if crc32(str(i).encode()) % 5 == 1]
    pairs = {i: [rng.randrange(60) for _ in range(20)] for i in range(4000)}
    right, wrong = held[0], held[1]
    pairs[wrong] = pairs[right]
    rows = [(i, " ".join(f"x{k} y{(k + 7 * (i == wrong)) % 60}" for k in ks), 0) for i, ks in pairs.items()]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, SCHEMA)).where(F.col("doc_id").isin(right, wrong)).collect()}
    # The second word of each of the 20 pairs follows from the first.
    assert got[right].score > got[wrong].score + 20
    assert got[right].score > got[right].base_score + 15
