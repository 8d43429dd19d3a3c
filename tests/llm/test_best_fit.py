"""Every token is packed once, into hardly more sequences than their number needs."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from clickledger.llm.best_fit import best_plan, combinations, document_places, pack_tightly

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fitted_one_by_one(counts, window):
    """Windows that best fit needs when it places one piece after another, longest first."""
    rooms, used = np.zeros(window + 1, int), 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            free = np.flatnonzero(rooms[length:])
            room = length + free[0] if len(free) else window
            rooms[room] -= room < window
            used += room == window
            rooms[room - length] += 1
    return used


def check_places(counts, window):
    plan = best_plan(counts, window)
    length = np.repeat(list(counts), list(counts.values()))
    sequence, offset = plan.find(length, np.concatenate([np.arange(n) for n in counts.values()]))
    order = np.lexsort((offset, sequence))
    ends = defaultdict(int)
    for s, o, n in zip(sequence[order].tolist(), offset[order].tolist(), length[order].tolist()):
        assert ends[s] == o
        ends[s] = o + n
    assert max(ends.values()) <= window and sorted(ends) == list(range(plan.sequences))
    return plan.sequences


def test_places_have_no_gaps_and_beat_plain_best_fit():
    rng = np.random.default_rng(3)
    for _ in range(25):
        lengths = np.clip(rng.lognormal(rng.uniform(1, 6), rng.uniform(0.1, 1.5), rng.integers(1, 900)), 1, 400).astype(int)
        counts = Counter(lengths.tolist())
        assert check_places(counts, 400) <= fitted_one_by_one(counts, 400)
    for counts in ({5: 1}, {400: 3}, {140: 1000}, {1: 100_000}, {201: 7, 199: 7}):
        assert check_places(counts, 400) == fitted_one_by_one(counts, 400)


def test_combinations_save_windows_where_long_pieces_prevail():
    counts = Counter(np.random.default_rng(5).integers(60, 200, 20_000).tolist())
    assert check_places(counts, 400) < 0.99 * fitted_one_by_one(counts, 400)


def test_combinations_meet_the_demand_with_the_fewest_windows():
    used, times = combinations(np.array([6, 4, 3]), np.array([10.0, 10.0, 20.0]), 10)
    assert np.allclose(used @ times, [10, 10, 20]) and (np.array([6, 4, 3]) @ used <= 10).all()
    # Ten windows of 6 and 4, and the others with three pieces of 3 each.
    assert abs(times.sum() - (10 + 20 / 3)) < 1e-6


def test_pieces_rebuild_all_documents(spark):
    rng = random.Random(6)
    texts = [None, "", "x " * 9000, "x " * 2047, "x " * 2048, "語" * 5000] + [" ".join(rng.choice("abcdefgh") * 2 for _ in range(rng.randrange(900))) for _ in range(150)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "y", 1), (1, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    library, parts, sequences = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in pack_tightly(docs, PATH).collect():
        assert r.length == len(r.ids) // 4
        parts[r.doc_id].append((r.piece, r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(parts[1]) == 2 and len(parts[None]) == 1
    parts[1].pop()
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert sorted(parts[i]) == [(n, s, want[s:s + 2048]) for n, s in enumerate(range(0, len(want), 2048))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack_tightly(docs.limit(0), PATH).count() == 0


def test_documents(spark, small_dir):
    rows = document_places(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    library = Tokenizer.from_file(PATH)
    for r in rows[:50]:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert r.ids_crc32 == crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    assert {r.doc_id for r in rows} == set(texts)
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(r.length for r in rows) / 2048 + 1
