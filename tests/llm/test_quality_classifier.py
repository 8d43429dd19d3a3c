"""The classifier against labels it has not seen, and on odd rows."""

from pyspark.sql import functions as F

from clickledger.llm.quality_classifier import keep_good, measures, reviewed_documents, score, train


def test_measures_of_odd_texts():
    assert set(measures("")[0].values()) == {None} and measures("...")[1] == set()
    assert measures("You idiot, you.")[0]["insults"] == 1 / 3


def test_held_out_labels(spark, small_dir):
    folder = f"{small_dir[:-5]}0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    reviews = reviewed_documents(spark, folder)
    weights = train(docs, reviews.where("doc_id % 2 = 0"))
    held_out = docs.join(reviews.where("doc_id % 2 = 1"), "doc_id").select("good", (score(weights, F.col("text")) >= 0.5).alias("kept"))
    right = {r.good: r.right for r in held_out.groupBy("good").agg(F.avg((F.col("good") == F.col("kept")).cast("int")).alias("right")).collect()}
    assert right[True] > 0.97 and right[False] > 0.75


def test_odd_rows_and_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "word " * 50000, None)] + [(i, f"some fine words about {i} things", "c") for i in range(3, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    kept = keep_good(docs)
    assert kept.columns == docs.columns and kept.count() >= 30
    assert keep_good(docs.limit(0)).count() == 0
