"""Results against all products, computed one by one."""

import math
import random

from clickledger.llm import top_products
from clickledger.llm.top_products import largest_products

SCHEMA = "vec_id long, embedding array<float>, length string"


def by_hand(rows, queries, k=5):
    fine = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries & fine.keys():
        scores = sorted((-sum(a * b for a, b in zip(fine[q], v)), i) for i, v in fine.items() if i != q)
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


def test_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK", 40)
    monkeypatch.setattr(top_products, "QUERIES", 8)
    rng = random.Random(2)
    rows = []
    for i in range(600):
        size = rng.choice([0.1, 1, 1, 5]) if i % 3 else 1
        v = [round(rng.gauss(0, size) * 8) / 8 for _ in range(6)]
        rows.append((i, rows[-1][1] if i % 11 == 1 else v, "clash"))
    rows += [(600, None, ""), (601, [1.0, None], ""), (602, [float("nan")] * 6, ""), (603, [float("inf")] * 6, ""), (604, [], ""), (605, [0.0] * 6, ""), (606, [9.0, 9.0], ""), (None, [1.0] * 6, "")]
    rows.append(rows[3])
    queries = {i for i in range(0, 607) if i % 7 == 0} | {604, 605, 606, 600}
    table = spark.createDataFrame(rows, SCHEMA)
    got = largest_products(table, table.where(table.vec_id.isin(*queries))).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == by_hand(rows, queries)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [1.0, 0.5], ""), (2, [-1.0, 0.0], "")], SCHEMA)
    assert {tuple(r) for r in largest_products(table, table).collect()} == by_hand(table.collect(), {0, 1, 2})
    assert largest_products(table.limit(0), table.limit(0)).count() == 0
