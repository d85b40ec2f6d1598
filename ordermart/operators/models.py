"""Learned models over the order fact, with Spark ML pipelines.

Features are built with DataFrame aggregations (one shuffle per feed on ``order_id``), then
encoded and fitted by Spark ML.  The models are linear: logistic regression (L-BFGS, one
distributed gradient pass per iteration) and least squares solved from the normal
equations (one aggregation pass), so training cost grows linearly with the orders and
needs no per-tree jobs.  K-means likewise aggregates centroid statistics per pass.  Training frames are checkpointed to the
shared checkpoint folder before fitting, so the iterative fit neither recomputes the
feature plan every pass nor depends on a lineage that a lost executor would replay.

Every model trains on orders purchased before a cut-off date and scores the orders from
that date on, using only what is known when the order is placed (for the review model,
also the delivery outcome, which precedes the review).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import wall_clock
from ordermart.functions.geo import haversine_km
from ordermart.operators.delivery_reports import zip_points

CUTOFF = dt.datetime(2018, 5, 1)
SEED = 7


def line_features(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order: line count, value, freight, weight, volume and seller spread."""
    sizes = products.select(
        "product_id", "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
        .alias("volume"))
    lines = (items.select("order_id", "product_id", "seller_id", "price", "freight_value")
             .join(sizes, "product_id", "left")
             .join(sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"),
                   "seller_id", "left"))
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("f_lines"),
        F.sum(F.col("price").cast("double")).alias("f_price"),
        F.sum(F.col("freight_value").cast("double")).alias("f_freight"),
        F.sum("product_weight_g").alias("f_weight"),
        F.max("product_weight_g").alias("f_max_weight"),
        F.sum("volume").alias("f_volume"),
        F.count_distinct("seller_id").alias("f_sellers"),
        F.min("seller_state").alias("seller_state"),
        F.min("seller_zip_code_prefix").alias("seller_zip"))


def purchase_features(fact: DataFrame, orders: DataFrame, customers: DataFrame,
                      items: DataFrame, products: DataFrame, sellers: DataFrame,
                      geo: DataFrame | None = None) -> DataFrame:
    """Order rows of the fact with features known at purchase time.

    With ``geo``, adds the great-circle distance between the customer's zip point and the
    (first) seller's zip point.
    """
    zips = (orders.select("order_id", "customer_id")
            .join(customers.select("customer_id", "customer_zip_code_prefix"), "customer_id", "left")
            .select("order_id", "customer_zip_code_prefix"))
    ts = F.col("order_purchase_timestamp")
    base = (fact.join(zips, "order_id", "left")
            .join(line_features(items, products, sellers), "order_id", "left")
            .withColumn("f_month", F.month(ts).cast("double"))
            .withColumn("f_weekday", F.dayofweek(ts).cast("double"))
            .withColumn("f_hour", F.hour(ts).cast("double"))
            .withColumn("f_promised", F.col("days_promised").cast("double"))
            .withColumn("f_same_state", (F.col("seller_state") == F.col("customer_state"))
                        .cast("double"))
            .withColumn("f_zip_region", F.substring("customer_zip_code_prefix", 1, 1)))
    if geo is not None:
        pts = zip_points(geo)
        cust = pts.select(F.col("zip").alias("customer_zip_code_prefix"),
                          F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
        sell = pts.select(F.col("zip").alias("seller_zip"), F.col("lat").alias("s_lat"),
                          F.col("lng").alias("s_lng"))
        base = (base.join(cust, "customer_zip_code_prefix", "left").join(sell, "seller_zip", "left")
                .withColumn("f_distance", haversine_km("s_lat", "s_lng", "c_lat", "c_lng"))
                .withColumn("f_c_lat", F.col("c_lat")).withColumn("f_c_lng", F.col("c_lng")))
    return base


NUMERIC = ("f_lines", "f_price", "f_freight", "f_weight", "f_max_weight", "f_volume",
           "f_sellers", "f_month", "f_weekday", "f_hour", "f_promised", "f_same_state")
CATEGORICAL = ("customer_state", "seller_state", "f_zip_region")


def _assembled(numeric: tuple[str, ...], categorical: tuple[str, ...]) -> list:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
        encoded.append(f"{c}_oh")
    stages.append(VectorAssembler(inputCols=list(numeric) + encoded, outputCol="raw_features",
                                  handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features"))
    return stages


def _classifier() -> LogisticRegression:
    return LogisticRegression(regParam=0.01, maxIter=50)


def _prepare(df: DataFrame, numeric: tuple[str, ...], categorical: tuple[str, ...]) -> DataFrame:
    filled = df.fillna(0.0, subset=list(numeric))
    return filled.fillna("none", subset=list(categorical))


def _split(df: DataFrame, features: tuple[str, ...], cutoff: dt.datetime,
           ) -> tuple[DataFrame, DataFrame]:
    """Training rows (before ``cutoff``) and rows to score, from one materialized frame.

    Only what the model needs is stored, so rollups that feed no feature are never computed.
    """
    early = F.col("order_purchase_timestamp") < wall_clock(cutoff)
    labelled = df.select("order_id", "order_purchase_timestamp", "label",
                         *features).checkpoint(eager=True)
    return labelled.where(early), labelled.where(~early)


def late_delivery_model(features: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Probability that a delivered order arrives after its estimated date."""
    labelled = (features.where((F.col("order_status") == "delivered")
                               & F.col("order_delivered_customer_date").isNotNull()
                               & F.col("order_estimated_delivery_date").isNotNull()
                               & F.col("order_purchase_timestamp").isNotNull())
                .withColumn("label", F.col("is_late").cast("double")))
    numeric = NUMERIC + (("f_distance", "f_c_lat", "f_c_lng")
                         if "f_distance" in features.columns else ())
    train, score = _split(_prepare(labelled, numeric, CATEGORICAL), numeric + CATEGORICAL, cutoff)
    model = Pipeline(stages=_assembled(numeric, CATEGORICAL) + [_classifier()]).fit(train)
    return model.transform(score).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability"))


# Delivery days are skewed with a long tail of very late orders.  The model fits the log
# of (days + DAYS_SHIFT) by least squares; the back-transformed prediction follows the
# typical (median-like) delivery time, which is what an absolute-error target rewards.
DAYS_SHIFT = 2.0
DELIVERY_NUMERIC = ("f_promised", "f_same_state", "f_distance", "f_c_lat", "f_c_lng")


def delivery_days_model(features: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Predicted actual delivery days for orders placed from ``cutoff`` on."""
    labelled = (features.where(F.col("days_to_deliver_actual").isNotNull()
                               & F.col("order_purchase_timestamp").isNotNull())
                .withColumn("label", F.log(F.greatest(
                    F.col("days_to_deliver_actual").cast("double") + DAYS_SHIFT, F.lit(1.0)))))
    # Where the parcel goes and how far it travels carry the signal; a small ridge penalty
    # keeps the fit stable when few months of history are available.
    numeric = DELIVERY_NUMERIC if "f_distance" in features.columns else ("f_promised",
                                                                         "f_same_state")
    categorical = ("customer_state", "seller_state")
    train, score = _split(_prepare(labelled, numeric, categorical), numeric + categorical, cutoff)
    regression = LinearRegression(solver="normal", regParam=0.01)
    model = Pipeline(stages=_assembled(numeric, categorical) + [regression]).fit(train)
    days = F.exp(F.col("prediction")) - DAYS_SHIFT
    return model.transform(score).select(
        "order_id", F.greatest(days, F.lit(0.0)).alias("predicted_days"))


REVIEW_NUMERIC = ("days_to_deliver_actual", "days_promised", "delay_days", "is_late",
                  "approve_stage_hours", "carrier_handoff_stage_hours", "shipping_stage_hours",
                  "total_delivery_hours", "total_payment_value", "payment_count",
                  "max_installments", "item_count", "unique_product_count",
                  "unique_seller_count", "total_items_price", "total_freight",
                  "total_order_value", "f_delivered", "f_missing_delivery")
REVIEW_CATEGORICAL = ("order_status", "delay_bucket", "customer_state", "payment_types")


def low_review_model(fact: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Probability that an order's mean review score is two or less.

    Features are the fact's delivery outcome and order facts; review columns and review
    text are never used.
    """
    labelled = (fact.where(F.col("order_purchase_timestamp").isNotNull()
                           & F.col("avg_review_score").isNotNull())
                .withColumn("label", (F.col("avg_review_score") <= 2).cast("double"))
                .withColumn("f_delivered", F.col("order_delivered_customer_date").isNotNull()
                            .cast("double"))
                .withColumn("f_missing_delivery",
                            F.col("days_to_deliver_actual").isNull().cast("double")))
    for c in REVIEW_NUMERIC:
        labelled = labelled.withColumn(c, F.col(c).cast("double"))
    train, score = _split(_prepare(labelled, REVIEW_NUMERIC, REVIEW_CATEGORICAL),
                          REVIEW_NUMERIC + REVIEW_CATEGORICAL, cutoff)
    model = Pipeline(stages=_assembled(REVIEW_NUMERIC, REVIEW_CATEGORICAL) + [_classifier()]).fit(train)
    return model.transform(score).select(
        "order_id", vector_to_array("probability")[1].alias("low_score_probability"))


def customer_segments_kmeans(customer_dim: DataFrame, k: int = 5,
                             as_of: dt.date = dt.date(2018, 10, 17)) -> DataFrame:
    """Persons grouped into ``k`` segments by recency, frequency and monetary value.

    The three measures are log-scaled and standardized before k-means, so no single
    measure dominates the distances.
    """
    rfm = (customer_dim.where((F.col("total_orders") >= 1) & F.col("last_order_date").isNotNull())
           .select("customer_unique_id",
                   F.datediff(F.lit(as_of), "last_order_date").cast("int").alias("recency_days"),
                   F.col("total_orders").alias("frequency"),
                   F.coalesce("lifetime_value", F.lit(0.0)).alias("monetary"))
           .withColumn("r", F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))))
           .withColumn("f", F.log1p(F.col("frequency").cast("double")))
           .withColumn("m", F.log1p(F.col("monetary"))))
    data = rfm.checkpoint(eager=True)
    stages = [VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")]
    model = Pipeline(stages=stages).fit(data)
    return model.transform(data).select("customer_unique_id", F.col("segment").cast("int"),
                                        "recency_days", "frequency", "monetary")
