"""Products bought together: support, confidence and lift of product pairs.

Pairs are formed by joining the distinct products of an order with themselves, after products
and orders that can form no frequent pair have been left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs_within(rows: DataFrame, group: list[str]) -> DataFrame:
    """Distinct-product pairs a < b sharing ``group`` values, one row per group and pair."""
    a = rows.select(*group, F.col("product_id").alias("product_a"))
    b = rows.select(*group, F.col("product_id").alias("product_b"))
    return a.join(b, group).where(F.col("product_a") < F.col("product_b"))


def product_pairs_in_orders(items: DataFrame, min_support: int = 2) -> DataFrame:
    """Pairs a < b of products in the same orders, with support, confidence and lift."""
    baskets = items.select("order_id", "product_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    n_baskets = baskets.select("order_id").distinct().count()
    frequent = per_product.where(F.col("orders") >= min_support)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")

    # Orders of one product have no pair; leaving them out keeps most rows from the join.
    several = (kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("order_id"))
    kept = kept.join(several, "order_id", "left_semi")
    support = (_pairs_within(kept, ["order_id"]).groupBy("product_a", "product_b")
               .agg(F.count(F.lit(1)).alias("pair_orders"))
               .where(F.col("pair_orders") >= min_support))

    oa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    ob = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    out = support.join(oa, "product_a").join(ob, "product_b")
    return out.select(
        "product_a", "product_b", F.col("pair_orders").cast("long").alias("pair_orders"),
        "orders_a", "orders_b",
        (F.col("pair_orders") / F.col("orders_a")).alias("confidence_a_to_b"),
        (F.col("pair_orders").cast("double") * n_baskets
         / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
