"""Languages of pages built for the test, and of the test tables' pages."""

import random
import re
import time

from pyspark.sql import functions as F

from clickledger.llm.language_id import identify, page_languages, page_text

PAGES = "page_id long, url string, html string, lang int"
TEXTS = [("en", "the cat and the dog went to the house " * 20), ("de", "der hund und die katze gehen nach hause " * 20), (None, "x"), ("fr", None)]


def test_page_text_leaves_out_markup():
    assert page_text("<p>a &amp; b<!-- x --><script>no</script><nav>no</nav></p>").split() == ["a", "&", "b"]
    assert page_text(None) == ""


def test_page_text_is_what_no_aside_covers():
    rng = random.Random(7)
    parts = ["<nav>", "</nav >", "<!--", "-->", "<Script x>", "</script>", "<p>", "a ", "b ", "<navy>", ">", "<"]
    aside = re.compile(r"(?is)<!--.*?-->|<(script|nav)\b.*?</\1\s*>")
    for _ in range(3000):
        html = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert page_text(html) == re.sub("<[^>]*>", " ", aside.sub(" ", html)), html


def test_long_pages_without_ends():
    start = time.monotonic()
    for part in ("<nav>", "<nav", "<!--", "<script></nav>", "<"):
        page_text(part * 200_000)
    assert time.monotonic() - start < 10


def test_evidence_is_fused(spark):
    english = "<html lang='en'><p>the house and the cat"
    german = "<html lang=de><p>die katze und der hund gehen"
    pages = [(i, f"http://a.test/{i}", english, 0) for i in range(30)] + [(i, f"http://b.test/{i}", german, 0) for i in range(30, 60)]
    pages += [(60, "http://b.test/x", None, 0), (61, None, german, 0), (62, "odd", "", 0), (63, "http://a.test/y", "<html lang=en><p>", 0), (63, "http://a.test/y", "<html lang=en><p>", 0)]
    labelled = spark.createDataFrame(TEXTS, "lang string, text string")
    got = identify(spark.createDataFrame(pages, PAGES), labelled).collect()
    assert len(got) == len(pages)
    lang = {r.page_id: r.lang for r in got}
    assert all(lang[i] == ("en" if i < 30 else "de") for i in range(60))
    assert (lang[60], lang[61], lang[63]) == ("de", "de", "en") and lang[62] in ("en", "de")
    assert all(0.5 <= r.probability <= 1 for r in got)
    assert identify(spark.createDataFrame([], PAGES), labelled).count() == 0
    assert identify(spark.createDataFrame(pages, PAGES), labelled.limit(0)).where("lang IS NULL").count() == len(pages)


def test_pages_of_the_tables(spark, small_dir):
    got = page_languages(spark, small_dir)
    right = got.agg(F.avg((F.col("lang") == F.col("declared")).cast("int")), F.avg((F.col("text_lang") == F.col("declared")).cast("int"))).first()
    assert right[0] >= right[1] - 0.01 and right[0] > 0.95


def test_every_language_is_learned(spark):
    rng = random.Random(2)
    words = [["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(30)] for _ in range(300)]
    labelled = spark.createDataFrame([(f"x{i}", " ".join(w * (3 if i < 270 else 2))) for i, w in enumerate(words)], "lang string, text string")
    pages = [(i, None, f"<p>{' '.join(words[i] * 3)}", 0) for i in (0, 150, 280, 299)]
    got = identify(spark.createDataFrame(pages, PAGES), labelled).collect()
    assert {r.page_id: (r.lang, r.text_lang) for r in got} == {i: (f"x{i}", f"x{i}") for i in (0, 150, 280, 299)}
