"""Quality rules that vote, and a learned verdict instead of all-must-pass filtering.

Everything is a Spark SQL expression over the text; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import label_model
from clickledger.llm.common import read, staged

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS, CAPITALS = r"[#*$%&|<>]+", r"\p{Lu}+"
NEITHER_SYMBOL_NOR_CAPITAL = r"[^#*$%&|<>\p{Lu}]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3  # words in a window that may repeat
FEW_LINES = 2  # repeated lines that any text may have
MIN_QUALITY = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _prefixed(name: str) -> str:
    return f"_rules_{name}"


def _col(name: str) -> Column:
    return F.col(_prefixed(name))


def measured(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add the measures of ``docs[column]`` under names that start with ``_rules_``.

    ``n_words`` words between ASCII white space, ``word_chars`` characters in
    them, ``n_symbols`` characters seldom used in prose, ``n_dup_lines`` lines
    with a word that equal an earlier line, ``n_repeat_words`` words inside a
    run of three words that the text holds twice or more, and ``n_capitals``
    capital letters.  All are 0 for a null text.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")

    def put(frame: DataFrame, **columns: Column) -> DataFrame:
        return frame.withColumns({_prefixed(k): v for k, v in columns.items()})

    # One hash for each window of words; texts in which all differ need no more.
    out = put(docs, words=F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)), lines=lines,
              marks=F.regexp_replace(text, NEITHER_SYMBOL_NOR_CAPITAL, ""))
    words, last, none = _col("words"), F.size(_col("words")) - WINDOW, F.array().cast("array<bigint>")
    out = put(out, windows=F.when(last < 0, none).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.shiftright(F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))), 1))))
    # Put each window's position in the low part of its hash, so that one sort of plain numbers brings equal windows together.
    n = F.size(_col("windows")).cast("long")
    out = put(out, sorted=F.when(F.size(F.array_distinct(_col("windows"))) == n, none).otherwise(
        F.sort_array(F.transform(_col("windows"), lambda h, i: h - F.pmod(h, n) + i))))
    order = _col("sorted")

    def equal(key: Column, other: Column) -> Column:
        return (F.abs(key - other) < n) & (F.pmod(key, n) - F.pmod(other, n) == key - other)

    repeated = F.filter(order, lambda key, i: F.coalesce(equal(key, F.get(order, i + 1)), F.lit(False)) | F.coalesce(equal(key, F.get(order, i - 1)), F.lit(False)))
    out = put(out, starts=F.sort_array(F.transform(repeated, lambda key: F.pmod(key, n))))
    starts = _col("starts")
    covered = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(p - F.get(starts, i - 1), F.lit(WINDOW).cast("long"))))
    return put(
        out,
        n_words=F.size(words).cast("long"), word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_symbols=F.length(F.regexp_replace(_col("marks"), CAPITALS, "")).cast("long"),
        n_dup_lines=(F.size(_col("lines")) - F.size(F.array_distinct(_col("lines")))).cast("long"),
        n_lines=F.size(_col("lines")).cast("long"),
        n_repeat_words=F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x),
        n_capitals=F.length(F.regexp_replace(_col("marks"), SYMBOLS, "")).cast("long"),
    ).drop(*map(_prefixed, ("words", "lines", "marks", "windows", "sorted", "starts")))


def _vote(share: Column, good_to: float, bad_from: float) -> Column:
    """1 up to ``good_to``, -1 from ``bad_from``, and no vote in between or without a share."""
    return F.when(share <= good_to, 1).when(share >= bad_from, -1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, over the measures of a text."""
    words = F.nullif(_col("n_words"), F.lit(0))
    return {
        "length": F.when(_col("n_words") >= 2 * MIN_WORDS, 1).when(_col("n_words") < MIN_WORDS, -1).otherwise(0),
        "word_length": _vote(F.abs(_col("word_chars") / words - 6), 3.5, 6.0),
        "symbols": _vote(_col("n_symbols") / words, 0.1, 0.3),
        "lines": F.when(_col("n_dup_lines") <= FEW_LINES, 1).otherwise(_vote(_col("n_dup_lines") / _col("n_lines"), 0.1, 0.3)),
        "repeats": _vote(_col("n_repeat_words") / words, 0.15, 0.4),
        "capitals": _vote(_col("n_capitals") / F.nullif(_col("word_chars"), F.lit(0)), 0.15, 0.4),
    }


def judged(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``_rules_`` measures, votes, ``quality``, ``base_failed`` and ``kept`` to every row of ``docs``.

    ``keep`` names the columns of ``docs`` to retain, all by default.  The
    measured rows are written once; the trust in the rules is estimated from all
    of them.  A null or empty text has no words and fails.
    """
    seen = measured(docs)
    seen = seen.drop(*(c for c in docs.columns if c not in (keep or docs.columns)))
    seen = staged(seen.withColumns({_prefixed(k): v for k, v in votes().items()}), "quality-rules")
    model = label_model.fit(seen, [_prefixed(k) for k in votes()])
    failed = (_col("n_words") < MIN_WORDS) | (100 * _col("n_repeat_words") > MAX_REPEATED_PERCENT * _col("n_words"))
    scored = seen.withColumns({_prefixed("quality"): model.quality(), _prefixed("base_failed"): failed})
    return scored.withColumn(_prefixed("kept"), ~_col("base_failed") & (_col("quality") >= MIN_QUALITY))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules together judge good, with their own columns only."""
    return judged(docs).where(_col("kept")).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    shown = [*MEASURES, "base_failed", "kept", "quality"]
    return judged(read(spark, tables_dir, "documents").select("doc_id", "text"), keep=["doc_id"]).select(
        "doc_id", *(_col(c).alias(c) for c in shown))
