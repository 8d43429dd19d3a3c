"""Links and counts against a comparison of all tokens with each other."""

import os
import random
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickledger.llm.byte_pairs import printable_bytes
from clickledger.llm.token_alignment import alignments, document_alignments

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(tokens):
    """Ids with the bytes they cover, and all bytes."""
    out, at = [], 0
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out, b"".join(raw for _, raw in tokens)


def expected(rows):
    library, model, byte = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), printable_bytes()
    library.encode_special_tokens = True
    piece = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    all_links, facts = [], []
    for _, text in rows:
        a, b, links, groups = [], [], [], []
        if text:
            a, raw_a = spans([(i, bytes(byte[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids])
            b, raw_b = spans([(i, piece(model.id_to_piece(i))) for i in model.encode(text)])
            if not raw_a == raw_b == b" " + text.encode():
                a, b = [], []
            links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
            start = 0
            for end in sorted({e for *_, e in a} & {e for *_, e in b}):
                groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
                start = end
        all_links.append(links)
        facts.append((len(a), len(b), len(groups), len(links), sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    count = Counter(pair for links in all_links for pair in set(links))
    best = Counter()
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return Counter((doc_id, *fact[:4], sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), fact[4])
                   for (doc_id, _), fact, links in zip(rows, facts, all_links))


def test_links_are_those_of_a_full_comparison(spark):
    # Made-up texts, with signs that one of the tokenizers treats in its own way.
    rng = random.Random(1)
    odd = [None, "", " ", "a▁b", "<|endoftext|> </s> <0x0A>", "x \r\n\r\n;\r y", "日本語 👍🏽\x00é", "  two  spaces ", "\n", "ﬁ½ Å", "ab" * 2000]
    texts = odd + [" ".join(rng.choice(["The", "thandle", "it's", "ionhe,", "12345", "é", "\n", "Straße."]) for _ in range(rng.randrange(60))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts * 2)] + [(None, "it's"), (3, texts[20]), (3, texts[20])] + [(900 + i, "copied a lot") for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(4)
    want = expected(rows)
    for at_once in (2_000_000, 40):
        assert Counter(tuple(r) for r in alignments(docs, A, B, at_once).collect()) == want
    assert alignments(docs.limit(0), A, B).count() == 0


def test_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect() if len(r.text or "") < 3000]
    kept = {i for i, _ in rows}
    got = [tuple(r) for r in document_alignments(spark, small_dir).collect() if r.doc_id in kept]
    assert sorted((r[:5], r[7]) for r in got) == sorted((r[:5], r[7]) for r in expected(rows))
