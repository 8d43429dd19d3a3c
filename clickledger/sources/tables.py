"""Typed schemas of the raw tables and a reader for a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
TS, D = T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(6, 2)
MP_MONEY = T.DecimalType(9, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "website_sessions": _schema(
        ("website_session_id", L), ("created_at", TS), ("user_id", L),
        ("is_repeat_session", I), ("utm_source", S), ("utm_campaign", S),
        ("utm_content", S), ("device_type", S), ("http_referer", S),
    ),
    "website_pageviews": _schema(
        ("website_pageview_id", L), ("created_at", TS),
        ("website_session_id", L), ("pageview_url", S),
    ),
    "products": _schema(("product_id", L), ("created_at", TS), ("product_name", S)),
    "shop_orders": _schema(
        ("order_id", L), ("created_at", TS), ("website_session_id", L),
        ("user_id", L), ("items_purchased", I),
    ),
    "order_items": _schema(
        ("order_item_id", L), ("created_at", TS), ("order_id", L),
        ("product_id", L), ("price_usd", MONEY), ("cogs_usd", MONEY),
    ),
    "order_item_refunds": _schema(
        ("order_item_refund_id", L), ("created_at", TS), ("order_item_id", L),
        ("order_id", L), ("refund_amount_usd", MONEY),
    ),
    "birdstrikes": _schema(
        ("id", L), ("aircraft", S), ("flight_date", D), ("damage", S),
        ("airline", S), ("state", S), ("phase_of_flight", S),
        ("reported_date", D), ("bird_size", S), ("cost", L), ("speed", I),
    ),
    "catalog_documents": _schema(
        ("doc_id", L), ("doc_kind", S), ("received_at", TS), ("body", S),
    ),
    "mp_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S),
        ("customer_zip_code_prefix", I), ("customer_city", S), ("customer_state", S),
    ),
    "mp_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "mp_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MP_MONEY), ("freight_value", MP_MONEY),
    ),
    "mp_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    # Marketplace exports with no test table of their own; the loaders accept them.
    "mp_geolocation": _schema(
        ("geolocation_zip_code_prefix", T.DecimalType(10, 0)),
        ("geolocation_lat", T.DecimalType(20, 14)), ("geolocation_lng", T.DecimalType(20, 14)),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "mp_order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MP_MONEY),
    ),
    "mp_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    "mp_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "mp_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

SHOP_TABLES = (
    "website_sessions", "website_pageviews", "products",
    "shop_orders", "order_items", "order_item_refunds",
)
MARKETPLACE_TABLES = ("mp_customers", "mp_orders", "mp_order_items", "mp_order_reviews")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<base_dir>/<name>.parquet``.

    The declared schema is applied, so a column the file lacks reads as NULL
    rather than failing deep inside a plan, and only the projected columns are
    scanned.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).shop_orders``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


class LoadedTables(Tables):
    """Tables as the CSV loaders leave them, at ``<base_dir>/<name>``."""

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.base_dir}/{name}")
