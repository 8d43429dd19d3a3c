"""Fingerprints and groups against brute force."""

import random

import numpy as np
import xxhash

from clickledger.llm import simhash
from clickledger.llm.simhash import fingerprint, keep_first, near_duplicates, near_prints


def by_hand(text: str | None) -> int:
    table = {c: c + 32 for c in range(65, 91)}
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in (text or "").translate(table)).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> dict[int, int]:
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 4:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {p: top(p) for p in prints}


def test_fingerprints():
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "a b c", "A b\tc\x0bd é", "x\x1cy z q w e"]
    texts += [" ".join(rng.choice(["ab", "Cd", "e", "ünd"]) for _ in range(rng.randrange(60))) for _ in range(40)]
    assert [fingerprint(t) for t in texts] == [by_hand(t) for t in texts]


def test_links_connect_the_same_prints(spark, monkeypatch):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(60)})
    want = groups(prints)
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "print long")
    for crowded in (4096, 8):  # the second divides most parts again
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        root = {p: p for p in prints}

        def top(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in near_prints(table).collect():
            a, b = a % 2**64, b % 2**64
            assert (want[a] == want[b])
            root[max(top(a), top(b))] = min(top(a), top(b))
        assert {p: top(p) for p in prints} == want


def test_groups_of_documents(spark):
    rng = random.Random(9)
    base = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(120)) for _ in range(6)]
    texts = [t if i < 6 else " ".join(w if rng.random() > 0.004 else "zz" for w in t.split()) for i, t in enumerate(base * 8)] + [None, "", " "]
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)] + [(10, texts[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    prints = {i: by_hand(t) for i, t, _ in rows}
    root = groups(sorted(set(prints.values())))
    smallest = {}
    for i, p in sorted(prints.items()):
        smallest.setdefault(root[p], i)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", smallest[root[prints[r.doc_id]]]) for r in got)
    kept = keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())
    assert keep_first(docs.limit(0)).count() == 0


def test_rows_count_by_themselves_whatever_their_ids(spark):
    texts = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "abcd"]
    rows = [(1, texts[0], 0), (1, texts[1], 1), (2, texts[1], 2), (2, texts[2], 3), (None, texts[2], 4), (None, texts[3], 5), (None, texts[3], 5)]
    kept = keep_first(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert sorted(r.n for r in kept.collect()) == [0, 1, 3, 5]
