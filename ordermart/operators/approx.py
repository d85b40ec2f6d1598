"""Approximate reports for dashboards over very large order volumes, and audit sampling.

* Distinct persons use mergeable HLL sketches (``hll_sketch_agg``): each task keeps a
  fixed-size sketch per group, so nothing proportional to the persons is shuffled.  Small
  groups stay in the sketch's exact list mode.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary) with a rank error
  far below what the report allows.
* Heavy hitters are counted exactly; tasks add up their own rows before the shuffle.
* Sampling hashes the order id with the seed, so the sample does not depend on how rows
  are partitioned or in which order a retried task reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import month_start

HLL_LG_K = 14  # 16384 buckets: about 0.8% relative standard error


def approx_distinct_customers(orders: DataFrame, customers: DataFrame,
                              lg_k: int = HLL_LG_K) -> DataFrame:
    """Per customer state and purchase month: estimated distinct persons, exact orders."""
    rows = (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .select("order_id", "customer_id",
                    month_start("order_purchase_timestamp").alias("month_start"))
            .join(customers.select("customer_id", "customer_unique_id", "customer_state"),
                  "customer_id", "inner"))
    return rows.groupBy("customer_state", "month_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k))
        .cast("double").alias("approx_persons"),
        F.count(F.lit(1)).alias("orders"))


def approx_delivery_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per customer state: count and approximate 50th, 90th and 99th percentile delivery days."""
    days = fact.where(F.col("days_to_deliver_actual").isNotNull())
    q = F.percentile_approx("days_to_deliver_actual", [0.5, 0.9, 0.99], accuracy)
    agg = days.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("customer_state", "n",
                      F.col("_q")[0].cast("long").alias("p50_days"),
                      F.col("_q")[1].cast("long").alias("p90_days"),
                      F.col("_q")[2].cast("long").alias("p99_days"))


def approx_top_products(items: DataFrame, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their line counts.

    Tasks count their own lines first, so one row per product and task is shuffled and the
    counts are exact.  Lines without a product count in the total only.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return (counts.where(F.col("product_id").isNotNull()
                         & (F.col("lines") >= F.lit(str(share)).cast("decimal(12,10)") * total))
            .select("product_id", F.col("lines").cast("double").alias("approx_lines"),
                    (F.col("lines") * 100.0 / total).alias("share_pct")))


def stratified_order_sample(orders: DataFrame, fraction: float = 0.1, seed: int = 42,
                            status: str = "delivered") -> DataFrame:
    """Reproducible audit sample: ``fraction`` of ``status`` orders, every other order.

    Each order is kept by a uniform number derived from hashing its id with the seed,
    which is independent of partitioning and stable under task retries.
    """
    u = (F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    target = F.col("order_status") == status
    keep = F.coalesce(~target, F.lit(True)) | (u < fraction)
    return orders.where(keep).select("order_id", "customer_id", "order_status",
                                     "order_purchase_timestamp")
