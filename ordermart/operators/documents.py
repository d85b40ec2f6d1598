"""Orders as nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _children(rows: DataFrame, by: str, fields: tuple[str, ...], name: str) -> DataFrame:
    """Per order a list of its rows in the order of ``by``; copies with the same key appear once."""
    one = rows.groupBy("order_id", by).agg(F.min(F.struct(*fields)).alias("row"))
    return one.groupBy("order_id").agg(F.array_sort(F.collect_list("row")).alias(name))


def order_documents(orders: DataFrame, customers: DataFrame, lines: DataFrame, payments: DataFrame,
                    reviews: DataFrame) -> DataFrame:
    """Every order with its customer, lines, payments and reviews in one row.

    ``lines`` are those of the line fact.  Lists are empty where an order has no such rows, and the
    customer is NULL where unknown.  An order's lists hold its own few rows only.
    """
    person = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    people = customers.select("customer_id", F.struct(*person).alias("customer"))
    lists = {
        "items": (lines, "order_item_id", ("order_item_id", "product_id", "product_category", "seller_id",
                                           "seller_state", "price", "freight_value")),
        "payments": (payments, "payment_sequential", ("payment_sequential", "payment_type",
                                                      "payment_installments", "payment_value")),
        "reviews": (reviews, "review_id", ("review_id", "review_score", "review_comment_title",
                                           "review_comment_message")),
    }
    documents = orders.join(people, "customer_id", "left")
    for name, (rows, by, fields) in lists.items():
        documents = documents.join(_children(rows, by, fields, name), "order_id", "left").withColumn(
            name, F.coalesce(name, F.array()))
    return documents.select("order_id", "order_status", "order_purchase_timestamp",
                            "order_delivered_customer_date", "order_estimated_delivery_date",
                            "customer", *lists)
