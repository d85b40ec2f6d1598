"""Learned models evaluated on held-out orders (purchased from the cut-off date on)."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from frames import data_dir
from ordermart import jobs
from ordermart.operators.models import CUTOFF


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def fact(spark, src):
    return jobs._fact(spark, src).cache()


def _auc(scored, score_col, labels):
    joined = scored.join(labels, "order_id")
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label").evaluate(joined)


def test_late_delivery_model_ranks_late_orders(spark, src, fact):
    scored = jobs.late_delivery_model_job(spark, src)
    rows = scored.collect()
    assert rows and all(0.0 <= r["late_probability"] <= 1.0 for r in rows)
    held_out = fact.where((F.col("order_status") == "delivered")
                          & F.col("order_delivered_customer_date").isNotNull()
                          & F.col("order_estimated_delivery_date").isNotNull()
                          & (F.col("order_purchase_timestamp") >= F.lit(CUTOFF)))
    assert scored.count() == held_out.count()
    labels = held_out.select("order_id", F.col("is_late").cast("double").alias("label"))
    assert _auc(scored, "late_probability", labels) >= 0.58


def test_low_review_model_ranks_low_scores(spark, src, fact):
    scored = jobs.low_review_model_job(spark, src)
    assert scored.where(F.col("low_score_probability").isNull()).count() == 0
    labels = fact.select("order_id", (F.col("avg_review_score") <= 2).cast("double").alias("label"))
    assert _auc(scored, "low_score_probability", labels) >= 0.60


def test_delivery_days_model_beats_training_median(spark, src, fact):
    predicted = jobs.delivery_days_model_job(spark, src)
    joined = predicted.join(fact.select("order_id", "days_to_deliver_actual"), "order_id")
    assert joined.where(F.col("predicted_days").isNull()).count() == 0
    train = fact.where(F.col("days_to_deliver_actual").isNotNull()
                       & (F.col("order_purchase_timestamp") < F.lit(CUTOFF)))
    median = train.approxQuantile("days_to_deliver_actual", [0.5], 0.0)[0]
    err = joined.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days_to_deliver_actual")))).first()[0]
    base = joined.agg(F.avg(F.abs(F.lit(median) - F.col("days_to_deliver_actual")))).first()[0]
    assert err <= 0.92 * base


def test_kmeans_segments_cover_every_buyer_once(spark, src):
    seg = jobs.customer_segments_kmeans_job(spark, src)
    assert seg.count() == seg.select("customer_unique_id").distinct().count()
    assert seg.select("segment").distinct().count() == 5
