"""Ids and texts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickledger.llm.byte_pairs import BytePairs, digests, with_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a", "it's  we'll   go\n\n x\t\t y \n", "x\x1c.\x85 y\xa0\xa0z", "<|endoftext|> a<|endoftext|>", "日本語 ünï ١٢٣ 👍🏽!!", "a" * 3000, " 　 .", "é \u0000"]


@pytest.fixture(scope="module")
def coders():
    return BytePairs(open(PATH, encoding="utf-8").read()), Tokenizer.from_file(PATH)


def test_same_ids_as_the_library(coders):
    own, library = coders
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice(["the", " ", "  ", "\n", "ing", "é", "'s", "9", ".", "\t", "Qu"]) for _ in range(rng.randrange(80))) for _ in range(400)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)).decode() == library.decode(ids, skip_special_tokens=False) == text


def test_cut_characters_decode_alike(coders):
    own, library = coders
    ids = library.encode("👍🏽 語", add_special_tokens=False).ids
    for k in range(len(ids)):
        assert own.decode(np.array(ids[k:], "<u4").tobytes()).decode() == library.decode(ids[k:], skip_special_tokens=False)


def test_documents(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "two words", 4), (2, "two words", 4), (None, "x", None)], "doc_id long, text string, ids int")
    rows = with_ids(docs, PATH).collect()
    assert sorted(bytes(r.decoded) for r in rows) == [b"", b"two words", b"two words", b"x"]
    assert {r.doc_id: r.n_tokens for r in digests(docs, PATH).collect()} == {1: 0, 2: 2, None: 1}
    assert digests(docs.limit(0), PATH).count() == 0
