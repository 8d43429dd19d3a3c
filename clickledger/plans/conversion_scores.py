"""Every session's chance of ordering, learned from some visitors and judged on the others.

What is known of a session becomes a list of short texts, such as its campaign or a page it saw.
They are hashed, so values never seen in learning and any number of pages need no table of their own.
The features are written once; learning and scoring read them from there.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.runtime import fresh_dir
from clickledger.sources.tables import Tables

HELD_OUT_SHARE = 5  # one visitor in so many is kept for judging
SLOTS = 1 << 12  # hashed features
MOST_PAGES = 30  # beyond this, the number of pages makes no difference
AFTER_ORDER = "/thank-you"


def session_facts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: what is known of it, whether it ordered and whether it is held out.

    Views of the page that follows an order are left out.  A session without views is
    described by its source alone.
    """
    url = F.when(F.length("pageview_url") > 1, F.rtrim("pageview_url", F.lit("/"))).otherwise(F.col("pageview_url"))
    views = pageviews.select("website_session_id", "created_at", "website_pageview_id", url.alias("url")).where(F.col("url") != AFTER_ORDER)
    # Distinct pages first, so that a crawler's views are added up in parts.
    pages = views.groupBy("website_session_id", "url").agg(F.min(F.struct("created_at", "website_pageview_id")).alias("first"))
    seen = pages.groupBy("website_session_id").agg(F.collect_set("url").alias("pages"), F.min_by("url", "first").alias("landing"))
    ordered = orders.select("website_session_id").distinct().withColumn("ordered", F.lit(1))
    named = {"source": "utm_source", "campaign": "utm_campaign", "device": "device_type", "repeat": "is_repeat_session", "landing": "landing"}
    facts = F.concat(
        F.array(*[F.concat(F.lit(f"{name}="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for name, c in named.items()],
                F.concat(F.lit("pages="), F.least(F.coalesce(F.size("pages"), F.lit(0)), F.lit(MOST_PAGES)).cast("string"))),
        F.transform(F.coalesce("pages", F.array().cast("array<string>")), lambda p: F.concat(F.lit("page="), p)))
    return sessions.join(seen, "website_session_id", "left").join(ordered, "website_session_id", "left").select(
        "website_session_id", F.coalesce((F.pmod("user_id", F.lit(HELD_OUT_SHARE)) == 0).cast("int"), F.lit(0)).alias("is_held_out"),
        F.coalesce("ordered", F.lit(0)).alias("is_order_created"), facts.alias("facts"))


def score_sessions(facts: DataFrame) -> DataFrame:
    """Score all of ``facts`` by a model that learns from the rows not held out.

    If these all had the same outcome, every session gets its share of orders: 0 or 1,
    or one half if there are none.
    """
    spark, path = facts.sparkSession, fresh_dir(facts.sparkSession, "session-facts")
    HashingTF(inputCol="facts", outputCol="features", numFeatures=SLOTS, binary=True).transform(facts).drop("facts").write.parquet(path)
    rows = spark.read.parquet(path)
    learning = rows.where("is_held_out = 0")
    least, most = learning.agg(F.min("is_order_created"), F.max("is_order_created")).first()
    if least == most:
        return rows.drop("features").withColumn("score", F.lit(0.5 if least is None else float(least)))
    model = LogisticRegression(labelCol="is_order_created", maxIter=50, regParam=1e-4).fit(learning)
    return model.transform(rows).select(
        "website_session_id", "is_held_out", "is_order_created", vector_to_array("probability")[1].alias("score"))


def session_conversion_scores_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of ordering of every session."""
    t = Tables(spark, tables_dir)
    return score_sessions(session_facts(t.website_sessions, t.website_pageviews, t.shop_orders))
