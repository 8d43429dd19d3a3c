"""Measures against plain Python, and the learned verdict on rows with known quality."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from clickledger.llm import label_model
from clickledger.llm.quality_rules import MEASURES, document_quality, judged, keep_good

SCHEMA = "doc_id long, text string, n_words string"
ODD = [None, "", " \n\t", "one", "a b c a b c", "a a a a", "x\n\nx\n x\nx", "é|ß *&", "a\x0bb\x1cc d", "w " * 30000]


def by_hand(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = Counter(windows)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice("ab" if i % 2 else "abcdefgh") + "\n" * (rng.random() < 0.2) for _ in range(rng.randrange(90))) for i in range(80)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [(5, texts[5], "clash"), (None, "no id", None)]
    got = judged(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r[f"_rules_{m}"] for m in MEASURES) == by_hand(r.text), r.text
        assert r._rules_kept is False or not r._rules_base_failed


def test_trust_is_learned_from_votes_alone(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(4000):
        good = rng.random() < 0.8
        rows.append((int(good), *(0 if rng.random() < 0.3 else 1 if rng.random() < (0.999 if good else 0.45) else -1 for _ in range(5))))
    votes = spark.createDataFrame(rows, "good int, a int, b int, c int, d int, e int")
    model = label_model.fit(votes, list("abcde"))
    assert abs(model.bad_share - 0.2) < 0.05 and all(abs(x - 0.55) < 0.1 for x in model.bad_right.values())
    right = votes.agg(F.avg(((model.quality() > 0.5) == (F.col("good") == 1)).cast("int"))).first()[0]
    assert right > 0.94


def test_verdict_on_labelled_documents(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir[:-5]}0.01/labels.parquet").withColumnRenamed("quality", "label")
    seen = document_quality(spark, f"{small_dir[:-5]}0.01").join(labels, "doc_id").where("NOT base_failed").groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.label: r.kept for r in seen.collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_filter_keeps_columns_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here " * 3, "x"), (2, None, "y")], SCHEMA)
    assert keep_good(docs).columns == docs.columns and keep_good(docs.limit(0)).count() == 0
