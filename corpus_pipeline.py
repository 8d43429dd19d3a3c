"""Turns raw documents into training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.llm import packing, pseudonyms, quality_classifier, quality_rules, simhash
from clickledger.llm.common import read, staged


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects, toxic ones among them."""
    return quality_classifier.keep_good(docs, quality_classifier.reviewed_documents(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules together reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonyms.with_pseudonyms(docs, pseudonyms.session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of related texts; returns the pieces with their token ids."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("classify quality", classify_quality),
    ("apply quality rules", apply_quality_rules),
    ("drop near duplicates", drop_near_duplicates),
    ("pseudonymize", pseudonymize),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; each one's result is written before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
