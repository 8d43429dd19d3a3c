"""Near words and their forms against a comparison of all words."""

import random
import re
from collections import Counter
from zlib import crc32

from clickledger.llm.spelling import document_variants, near_words, variants


def one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(a) + 1 == len(b) and a[same:] == b[same + 1:])


def expected(rows):
    """Variants by comparing every word with every other one."""
    count = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{doc_id}:{run}".encode())
            count[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in words if abs(len(v) - len(w)) < 2 and one_change(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 2 * n else None for w, n in words.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_are_those_of_a_full_comparison(spark):
    # The texts are made up: many similar words, with letters doubled, lost and swapped.
    rng = random.Random(2)
    texts = [None, "", "Été ÉTÉ× straße÷ 'naïve' naïve naïve", "aaaaa " * 9 + "aaaaaa " * 4 + "aaaa " * 9, "x" * 40_000 + " " + "x" * 39_999, "日本語abcdeΔfghij\x00klmno"]
    for _ in range(400):
        texts.append(" ".join("".join(rng.choice(["an", "na", "a", "ß", "Th", "e", "é"]) for _ in range(rng.randrange(2, 6))) for _ in range(40)))
    rows = [(i, t) for i, t in enumerate(texts)] * 2 + [(2, texts[2]), (4, texts[4])] * 2
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(5)
    got = [tuple(r) for r in variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)
    assert any(len(w[0]) > 30_000 and w[1] is None and w[4] == 1 for w in got)
    assert variants(docs.limit(0)).count() == 0


def test_near_words_of_any_length(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abz") for _ in range(rng.randrange(4, 9))) for _ in range(900)})
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    got = [(r.word, r.near) for r in near_words(table).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in words for b in words if one_change(a, b)}


def test_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert {tuple(r) for r in document_variants(spark, small_dir).collect()} == expected(rows)
