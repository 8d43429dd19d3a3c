"""Every token is packed once, related texts meet, and ids are the library's."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from clickledger.llm.packing import Packer, Shard, WordIds, default_vocabulary, pack, packed_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_are_the_library_s():
    library, own = Tokenizer.from_file(PATH), WordIds(open(PATH, encoding="utf-8").read())
    rng = random.Random(8)
    texts = ["", " ", "It's ΑΣ Σ\x1cb\xa0c", "<|endoftext|> X<|startoftext|>", "a ̈b é", "日本語 12345!!"]
    texts += ["".join(rng.choice(["The", " ", "\n", "ing", "É", "'S", "9", ".", "\t", "Qu"]) for _ in range(60)) for _ in range(200)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_rebuild_all_documents(spark):
    rng = random.Random(6)
    texts = [None, "", "x " * 9000] + [" ".join(rng.choice("abcdefgh") * 2 for _ in range(rng.randrange(900))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    rows, digests = pack(docs, PATH).collect(), packed_pieces(docs, default_vocabulary()).collect()
    library = Tokenizer.from_file(PATH)
    parts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        parts[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert sum((parts[i][s] for s in sorted(parts[i])), []) == want
        assert all(parts[i][s] == want[s:s + len(parts[i][s])] for s in parts[i])
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert {(r.doc_id, r.start, r.length, r.ids_crc32) for r in digests} == {(r.doc_id, r.start, len(r.ids) // 4, crc32(bytes(r.ids))) for r in rows}
    assert pack(docs.limit(0), PATH).count() == 0


def test_related_texts_share_a_window():
    rng = np.random.default_rng(1)
    topics = [rng.integers(t * 100, t * 100 + 100, 50) for t in range(8) for _ in range(4)]
    mixed = [int(i) for i in rng.permutation(len(topics))]
    packer = Packer(200, np.ones(800), 50.0, 0)
    packer.pack(mixed, [topics[i] for i in mixed])
    together = defaultdict(set)
    for doc, _, _, _, sequence, _ in packer.finished():
        together[sequence].add(doc // 4)
    assert len(together) == 8 and all(len(t) == 1 for t in together.values())


def test_related_texts_meet_from_anywhere_in_the_input(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7))
    topics = [[word() for _ in range(12)] for _ in range(250)]
    texts = [" ".join(rng.sample(topic, 12) + [word()]) for _ in range(12) for topic in topics]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").coalesce(1)
    sequences = defaultdict(set)
    for r in pack(docs, PATH, window=512).select("doc_id", "sequence_id").collect():
        sequences[r.sequence_id].add(r.doc_id)
    # A window holds about as many documents as a topic has; a thousand that follow each other hold four of it.
    related = [sum(a != b and a % 250 == b % 250 for b in docs) for docs in sequences.values() for a in docs]
    print("related documents in a window", sum(related) / len(related))
    assert sum(related) / len(related) > 5


def test_every_shared_term_finds_a_neighbour():
    seed, other = np.arange(40), np.array([39, 50, 51])
    idf = np.r_[np.full(39, 5.0), 0.5, np.ones(20)]
    assert Shard([seed, other, np.array([55])], idf, 20.0).neighbours(seed).tolist() == [0, 1]
