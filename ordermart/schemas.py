"""Declared schemas of the nine raw marketplace feeds.

Reading by a declared schema keeps zip prefixes as text (inference would turn ``01037``
into ``1037``), money as exact decimals and times as local wall-clock timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
    ]),
    "order_customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.TimestampNTZType()),
        T.StructField("price", MONEY),
        T.StructField("freight_value", MONEY),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.LongType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.LongType()),
        T.StructField("payment_value", MONEY),
    ]),
    "order_reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.LongType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.TimestampNTZType()),
        T.StructField("review_answer_timestamp", T.TimestampNTZType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_length", T.LongType()),
        T.StructField("product_description_length", T.LongType()),
        T.StructField("product_photos_qty", T.LongType()),
        T.StructField("product_weight_g", T.DoubleType()),
        T.StructField("product_length_cm", T.DoubleType()),
        T.StructField("product_height_cm", T.DoubleType()),
        T.StructField("product_width_cm", T.DoubleType()),
    ]),
    "sellers": T.StructType([
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_zip_code_prefix", T.StringType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType()),
    ]),
    "geolocation": T.StructType([
        T.StructField("geolocation_zip_code_prefix", T.StringType()),
        T.StructField("geolocation_lat", T.DoubleType()),
        T.StructField("geolocation_lng", T.DoubleType()),
        T.StructField("geolocation_city", T.StringType()),
        T.StructField("geolocation_state", T.StringType()),
    ]),
    "category_names": T.StructType([
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_category_name_english", T.StringType()),
    ]),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
