"""Child feeds rolled up to one row per order.

Each rollup is a ``groupBy("order_id")``.  Reviews and payments are combined inside each task
before anything is shuffled; lines are shuffled once, as they are.  The
output is hash-partitioned by ``order_id``; joining several rollups to an order table
that is partitioned the same way needs no further exchange.  Repeated child rows count
each time, as the feeds deliver them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_sum


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean non-NULL score and the number of review rows (NULL scores count)."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: exact total, row count, largest installment count, sorted distinct types.

    The type list is a set of distinct payment types, so its size is bounded by the
    handful of payment methods, not by the number of payment rows.
    """
    types = F.array_sort(F.collect_set("payment_type"))
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
        types.alias("_types"),
    ).select(
        "order_id", "total_payment_value", "payment_count", "max_installments",
        F.when(F.size("_types") > 0, F.array_join("_types", ",")).alias("payment_types"),
    )


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: lines, distinct products and sellers, and exact price/freight sums.

    ``total_order_value`` sums price + freight over lines that have both, so a line with
    one of them missing adds to only one of the separate sums.  Lines are dealt out by order
    once, unless they are already; sorting there marks the first line of each product and seller, so
    counting both needs neither a further shuffle nor a set of an order's products in memory.
    """
    lines = items.select("order_id", "product_id", "seller_id", "price", "freight_value")
    first = lambda c: F.col(c).isNotNull() & ~F.col(c).eqNullSafe(
        F.lag(c).over(Window.partitionBy("order_id").orderBy(c)))
    return (lines.withColumn("_new_product", first("product_id"))
            .withColumn("_new_seller", first("seller_id")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if("_new_product").alias("unique_product_count"),
        F.count_if("_new_seller").alias("unique_seller_count"),
        money_sum("price").alias("total_items_price"),
        money_sum("freight_value").alias("total_freight"),
        money_sum(F.col("price") + F.col("freight_value")).alias("total_order_value"),
    ))


def line_value_per_order(items: DataFrame) -> DataFrame:
    """Per order: exact sum of price + freight over lines having both (NULL if none)."""
    return items.groupBy("order_id").agg(
        money_sum(F.col("price") + F.col("freight_value")).alias("line_value"))
