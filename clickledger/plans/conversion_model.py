"""A session conversion model: the chance that a session places an order.

Features come from the session fact: traffic source, campaign, device,
repeat-visitor flag, landing page and distinct pages visited.  The model is
a Spark ML logistic regression trained on a deterministic hash split of the
sessions (so a rerun trains on the same rows) and applied to every session.
The features are written once, as each stage of the training reads them again.
Training and scoring are distributed Spark ML stages; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.plans.traffic import build_website_activity
from clickledger.runtime import fresh_dir
from clickledger.sources.tables import Tables

CATEGORICAL = ["utm_source", "utm_campaign", "device_type", "lander_page_url"]
HOLDOUT_BUCKETS = 2  # of 10 hash buckets held out from training


def session_features(activity: DataFrame) -> DataFrame:
    """One row per session: the features and whether it ordered."""
    per_session = activity.groupBy("website_session_id").agg(
        F.min("utm_source").alias("utm_source"),
        F.min("utm_campaign").alias("utm_campaign"),
        F.min("device_type").alias("device_type"),
        F.min("lander_page_url").alias("lander_page_url"),
        F.max("is_repeat_user_session").alias("is_repeat_session"),
        F.max("number_of_pages_visited").alias("number_of_pages_visited"),
        F.max("is_order_created").alias("ordered"),
    )
    return per_session.select(
        "website_session_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.col("is_repeat_session").cast("double").alias("is_repeat_session"),
        F.log1p(F.col("number_of_pages_visited").cast("double")).alias("log_pages"),
        F.col("ordered").cast("double").alias("label"),
        (F.pmod(F.xxhash64("website_session_id"), F.lit(10)) < HOLDOUT_BUCKETS).alias("is_holdout"),
    )


def conversion_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assemble = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["is_repeat_session", "log_pages"],
        outputCol="features",
    )
    lr = LogisticRegression(maxIter=50, regParam=0.001, featuresCol="features", labelCol="label")
    return Pipeline(stages=[*idx, ohe, assemble, lr])


def train_and_score(features: DataFrame):
    """Fit on the training buckets; return (scored sessions, held-out AUC)."""
    path = fresh_dir(features.sparkSession, "conversion-features")
    features.write.parquet(path)
    features = features.sparkSession.read.schema(features.schema).parquet(path)
    model = conversion_pipeline().fit(features.where(~F.col("is_holdout")))
    scored = model.transform(features)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        scored.where(F.col("is_holdout"))
    )
    out = scored.select(
        "website_session_id", *CATEGORICAL, "is_repeat_session", "log_pages",
        F.col("label").cast("int").alias("ordered"),
        vector_to_array("probability")[1].alias("p_order"),
        "is_holdout",
    )
    return out, auc


def session_conversion_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the conversion model and score every session that has pageviews."""
    t = Tables(spark, tables_dir)
    activity = build_website_activity(t.website_sessions, t.website_pageviews, t.shop_orders)
    scored, _ = train_and_score(session_features(activity))
    return scored
