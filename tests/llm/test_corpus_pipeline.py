"""The stages one after another on labelled documents."""

from pyspark.sql import functions as F

from clickledger.llm.common import staged
from corpus_pipeline import STAGES


def test_stages_filter_and_pack(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    kept = {}
    for name, stage in STAGES[:-1]:
        after = staged(stage(spark, docs, small_dir), "test-stage")
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        kept[name], docs = after, after
    bad = kept["classify quality"].join(labels, "doc_id").where("quality = 0 OR toxic = 1").count()
    assert bad <= 0.2 * labels.where("quality = 0 OR toxic = 1").count()
    pieces = STAGES[-1][1](spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == docs.count()
    ends = pieces.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"))
    assert ends.where("n > 2048").count() == 0
