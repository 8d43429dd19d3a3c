"""Language of web pages by Bayesian fusion of four kinds of evidence.

The words of a page give a likelihood for each language.  The language its
markup declares, the suffix of its address and the other pages of its host add
to that; how far each can be trusted is counted on the pages themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.common import read, staged

BUCKETS = 1 << 14  # hashed letter sequences a language model tells apart
SPAN = 3  # bytes in a letter sequence
TEMPER = 0.05  # weight of one sequence: neighbours overlap, so they are not independent evidence
PRIOR_PAGES = 5.0  # pages of a host that outweigh what is known of its suffix
BLOCK = 256  # languages whose letter sequences a task holds at once

# Parts of a page that are not its text: comments, and all from one of these tags to its end.
NAMES = ("script", "style", "nav", "aside", "footer", "header", "template", "noscript")
ASIDE = re.compile(rf"(?i)<!--|<({'|'.join(NAMES)})\b")
ENDS = {"": re.compile("-->")} | {name: re.compile(rf"(?i)</{name}\s*>") for name in NAMES}
TAG = re.compile(r"<[^>]*>")


def page_text(html: str | None) -> str:
    """The text of a page without markup, scripts, navigation and footers."""
    text = _without_asides(html or "")
    closed = text.rfind(">") + 1  # no tag ends behind this, so none is looked for
    return unescape(TAG.sub(" ", text[:closed]) + text[closed:])


def _without_asides(html: str) -> str:
    """``html`` without comments, scripts and the like; a part that never ends is text.

    Goes over the page once: the next end of each kind is looked for only when the last one found is passed.
    """
    ends: dict[str, tuple[int, int] | None] = dict.fromkeys(ENDS, (-1, -1))
    kept, done, at = [], 0, 0
    while start := ASIDE.search(html, at):
        kind, at = (start[1] or "").lower(), start.end()
        if ends[kind] and ends[kind][0] < at:
            found = ENDS[kind].search(html, at)
            ends[kind] = found.span() if found else None
        if ends[kind]:
            kept.append(html[done:start.start()])
            done = at = ends[kind][1]
    return " ".join([*kept, html[done:]])


def sequence_counts(text: str) -> np.ndarray:
    """How often each hashed sequence of letters occurs in ``text``."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(raw) < SPAN:
        return np.zeros(BUCKETS, np.int64)
    hashed = reduce(lambda h, i: h * np.uint32(0x01000193) ^ raw[i:len(raw) - SPAN + 1 + i], range(SPAN), np.uint32(0x811C9DC5))
    return np.bincount((hashed ^ hashed >> np.uint32(15)) & np.uint32(BUCKETS - 1), minlength=BUCKETS)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[lang] = totals.get(lang, 0) + sequence_counts(text)
        if len(totals) >= BLOCK:
            yield _sparse(totals)
            totals = {}
    yield _sparse(totals)


def _sparse(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
    parts = [(lang, b, n[b]) for lang, n in totals.items() for b in [np.flatnonzero(n)]]
    return pa.RecordBatch.from_arrays([
        pa.array([lang for lang, b, _ in parts for _ in range(len(b))], pa.string()),
        pa.array(np.concatenate([b for _, b, _ in parts] or [np.zeros(0)]).astype(np.int32)),
        pa.array(np.concatenate([n for _, _, n in parts] or [np.zeros(0)]).astype(np.int64)),
    ], ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """Learn letter sequences per language from all rows of ``lang, text``.

    Returns all languages, those with most text first, and how often each has
    the sequences of each bucket (``lang, bucket, n``).
    """
    named = labelled.select(F.lower(F.trim("lang")).alias("lang"), "text").where("lang != '' AND text IS NOT NULL")
    counts = named.mapInArrow(_count_by_language, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = staged(counts, "language-counts")
    return [r.lang for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").collect()], counts


def _sequence_chances(counts: DataFrame, languages: list[str]) -> np.ndarray:
    """Log-probability of each bucket in each of ``languages``, at most ``BLOCK`` of them."""
    table = np.full((BUCKETS, len(languages)), 0.5)
    got = counts.where(F.col("lang").isin(languages)).toPandas()
    table[got["bucket"], got["lang"].map({x: i for i, x in enumerate(languages)})] += got["n"]
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def _scored(pages: DataFrame, chances: np.ndarray, last: bool) -> DataFrame:
    """Add the scores of a block of languages to ``text_p``; with the last block they become probabilities."""
    shared = pages.sparkSession.sparkContext.broadcast(chances)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.r_[before, TEMPER * (sequence_counts(page_text(html)) @ shared.value)]
                      for html, before in zip(batch.column("html").to_pylist(), batch.column("text_p").to_pylist())]
            kept = batch.drop_columns(["html", "text_p"] if last else ["text_p"])
            yield kept.append_column("text_p", pa.array([_softmax(s) if last else s for s in scores], pa.list_(pa.float64())))

    shape = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name not in ("text_p", "html"))
    return staged(pages.mapInArrow(add, f"{shape}{'' if last else ', html string'}, text_p array<double>"), "page-evidence")


def _softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max())
    return p / p.sum()


def identify(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The most probable language of every page.

    ``pages`` has ``page_id, url, html``, ``labelled`` has ``lang, text``; other
    columns are ignored.  Each row of ``pages`` gives one of the result, with the
    language, its probability, what the text alone says, and the evidence used.

    Missing evidence counts for nothing: a null or empty page is judged by its
    host, and a page with no address by its text.  With no labelled rows the
    language is null.  Ties go to the language with more labelled text.
    """
    languages, counts = train(labelled)
    if not languages:
        return pages.select("page_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared", "string"), ("host", "string"))))

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    root = F.regexp_extract("html", r"(?i)<html\b([^>]*+)", 1)
    declared = F.lower(F.regexp_extract(root, r"""(?i)\slang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    evidence = pages.select(
        "page_id", F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"), "html",
    ).withColumn("suffix", F.regexp_extract("host", r"\.([a-z]+)$", 1))
    seen = evidence.select("page_id", "declared", "host", "suffix", "html", F.array().cast("array<double>").alias("text_p"))
    for at in range(0, len(languages), BLOCK):
        seen = _scored(seen, _sequence_chances(counts, languages[at:at + BLOCK]), at + BLOCK >= len(languages))

    overall = {r.pos: r.p for r in seen.select(F.posexplode("text_p").alias("pos", "p")).groupBy("pos").agg(F.sum("p").alias("p")).collect()}
    share = np.array([overall.get(i, 0.0) for i in range(len(languages))])
    share = (share + 1) / ((share.sum() or 1.0) + len(languages))
    hosts = _totals(seen, ["host", "suffix"], "text_p")
    hosts = hosts.join(_totals(hosts, ["suffix"], "host_p"), "suffix").drop("suffix")
    declared_totals = _totals(seen, ["declared"], "text_p")
    if len(languages) <= BLOCK:  # at most 26^2 + 26^3 declared values of two or three letters exist
        declared_totals = F.broadcast(declared_totals)
    joined = seen.drop("suffix").join(hosts, "host", "left").join(declared_totals, "declared", "left")

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(languages, object)
        for batch in batches:
            p = _matrix(batch.column("text_p"), len(share))

            def smoothed(key: str, base: np.ndarray) -> np.ndarray:
                """Share of each language among other pages with this page's value, without the page itself."""
                others = np.maximum(_matrix(batch.column(f"{key}_p"), len(share)) - p, 0)
                return (others + PRIOR_PAGES * base) / (others.sum(axis=1, keepdims=True) + PRIOR_PAGES)

            fused = p * smoothed("host", smoothed("suffix", share)) * smoothed("declared", share) / share
            yield pa.RecordBatch.from_arrays([
                batch.column("page_id"), pa.array(names[fused.argmax(axis=1)], pa.string()), pa.array(fused.max(axis=1) / fused.sum(axis=1)),
                pa.array(names[p.argmax(axis=1)], pa.string()), batch.column("declared"), batch.column("host"),
            ], ["page_id", "lang", "probability", "text_lang", "declared", "host"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(fuse, f"page_id {id_type}, lang string, probability double, text_lang string, declared string, host string")


def _totals(rows: DataFrame, keys: list[str], values: str) -> DataFrame:
    """Sum the arrays ``values`` place by place for each value of ``keys``, as ``<first key>_p``."""
    parts = rows.where(F.col(keys[0]).isNotNull()).select(*keys, F.posexplode(values).alias("pos", "p")).groupBy(*keys, "pos").agg(F.sum("p").alias("p"))
    whole = parts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pos", "p"))).alias("parts"))
    return whole.select(*keys, F.col("parts.p").alias(f"{keys[0]}_p"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as rows; a null one gives zeros."""
    rows = np.zeros((len(lists), width))
    rows[np.asarray(lists.is_valid())] = np.asarray(lists.flatten()).reshape(-1, width)
    return rows


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, with models learned from all documents."""
    return identify(read(spark, tables_dir, "pages"), read(spark, tables_dir, "documents"))
