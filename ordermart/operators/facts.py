"""Order and line-item facts, and the rows they leave out.

Plan shape of ``fact_orders`` at scale: orders are joined to the order-scoped customers on
``customer_id`` first (both grow with orders, so this is a shuffle join that adaptive
execution may turn into a broadcast when the customer side is measured small).  The
result is then exchanged once on ``order_id``; the three rollups are aggregated on
``order_id`` too, so the three left joins run as co-partitioned sort-merge joins with no
further shuffle of the order side.  Measures of the order row are derived after the joins, so
they are not shuffled.  Money stays decimal until the final projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import delivery as D
from ordermart.functions.dates import days_between
from ordermart.functions.numbers import to_double
from ordermart.operators.rollups import item_rollup, payment_rollup, review_rollup

FACT_ORDER_COLUMNS = (
    "order_id", "customer_unique_id", "customer_state", "customer_city", "order_status",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date", "purchase_date",
    "days_to_deliver_actual", "days_promised", "delay_days", "is_late", "delay_bucket",
    "approve_stage_hours", "carrier_handoff_stage_hours", "shipping_stage_hours",
    "total_delivery_hours", "avg_review_score", "review_count", "total_payment_value",
    "payment_count", "max_installments", "payment_types", "item_count",
    "unique_product_count", "unique_seller_count", "total_items_price", "total_freight",
    "total_order_value",
)


def kept_orders(orders: DataFrame) -> DataFrame:
    """Orders the fact keeps: everything but the contradictory ones."""
    return orders.where(~D.is_contradictory())


def contradictory_orders(orders: DataFrame) -> DataFrame:
    """Quarantine list: orders marked delivered, or without status, lacking a delivery time."""
    return orders.where(D.is_contradictory()).select(
        "order_id", "order_status", "order_purchase_timestamp",
        D.contradiction_reason().alias("reason"))


def order_measures(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-order delivery measures derived from the order row alone; ``keep`` names columns to pass."""
    delivered_date = F.to_date(D.DELIVERED)
    return orders.select(
        "order_id", "customer_id", "order_status",
        F.col(D.PURCHASED).alias("order_purchase_timestamp"),
        F.col(D.APPROVED).alias("order_approved_at"),
        F.col(D.CARRIER).alias("order_delivered_carrier_date"),
        F.col(D.DELIVERED).alias("order_delivered_customer_date"),
        F.to_date(D.ESTIMATE).alias("order_estimated_delivery_date"),
        F.to_date(D.PURCHASED).alias("purchase_date"),
        D.delivered_only(days_between(delivered_date, D.PURCHASED)).alias("days_to_deliver_actual"),
        days_between(D.ESTIMATE, D.PURCHASED).alias("days_promised"),
        D.delivered_only(days_between(delivered_date, D.ESTIMATE)).alias("delay_days"),
        D.is_late().alias("is_late"),
        D.delay_bucket().alias("delay_bucket"),
        D.stage_hours(D.PURCHASED, D.APPROVED).alias("approve_stage_hours"),
        D.stage_hours(D.APPROVED, D.CARRIER).alias("carrier_handoff_stage_hours"),
        D.stage_hours(D.CARRIER, D.DELIVERED).alias("shipping_stage_hours"),
        F.timestamp_diff("HOUR", F.col(D.PURCHASED), F.col(D.DELIVERED)).alias("total_delivery_hours"),
        *keep,
    )


def fact_orders(orders: DataFrame, customers: DataFrame | None, reviews: DataFrame,
                payments: DataFrame, items: DataFrame, persons_last: bool = False) -> DataFrame:
    """Order fact: one row per kept order with person, delivery metrics and child rollups.

    Children are rolled up to order grain before joining, so extra payment or review rows
    never multiply item values.  An order without children has NULL counts and sums.  Reports that use
    no column of the person pass no ``customers`` and save that join; the columns are NULL then.
    ``persons_last`` suits feeds that are dealt out by order already: they are rolled up and joined where
    they are, and only then do orders move to their customers.
    """
    base = kept_orders(orders)
    person = ("customer_unique_id", "customer_state", "customer_city")
    with_person = lambda rows: (
        rows.withColumns({c: F.lit(None).cast("string") for c in person}) if customers is None
        else rows.join(customers.select("customer_id", *person), "customer_id", "left"))
    joined = ((base if persons_last else with_person(base))
              .join(review_rollup(reviews), "order_id", "left")
              .join(payment_rollup(payments), "order_id", "left")
              .join(item_rollup(items), "order_id", "left"))
    joined = with_person(joined) if persons_last else joined
    joined = order_measures(joined, keep=tuple(c for c in joined.columns if c not in orders.columns))
    money = {"total_payment_value", "total_items_price", "total_freight", "total_order_value"}
    return joined.select([to_double(c).alias(c) if c in money else F.col(c)
                          for c in FACT_ORDER_COLUMNS])


def product_categories(products: DataFrame, category_names: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Per product: English category, else original name, else 'unknown'.

    A NULL category name matches nothing; a name listed twice would repeat the product.
    The name list is a small lookup: the planner broadcasts it from its file size, and
    adaptive execution falls back to a shuffle join if it ever grows large.
    """
    names = category_names.select("product_category_name", "product_category_name_english")
    return (products.join(names, "product_category_name", "left")
            .select("product_id", "product_category_name",
                    F.coalesce("product_category_name_english", "product_category_name",
                               F.lit("unknown")).alias("product_category"), *keep))


def fact_order_items(items: DataFrame, products: DataFrame, category_names: DataFrame,
                     sellers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Line fact: every order line with its value, category and seller location.

    ``keep`` names further columns of ``items`` to pass through.

    Nothing is dropped: repeated lines repeat and lines of unknown or dropped orders stay.
    Lines of a product missing from ``products`` get the category 'unknown'.
    """
    cats = product_categories(products, category_names).select("product_id", "product_category")
    places = sellers.select("seller_id", "seller_state", "seller_city")
    return (items.join(cats, "product_id", "left")
            .join(places, "seller_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value",
                    (F.col("price") + F.col("freight_value")).alias("total_item_value"),
                    F.coalesce("product_category", F.lit("unknown")).alias("product_category"),
                    "seller_state", "seller_city", *keep))


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order has no row in the order fact, with the reason.

    One left join against the order ids tells both cases apart: no match is an unknown
    order, a match on a contradictory order is one the fact dropped.
    """
    status = orders.select("order_id", D.is_contradictory().alias("_dropped"))
    return (items.join(status, "order_id", "left")
            .where(F.col("_dropped").isNull() | F.col("_dropped"))
            .select("order_id", "order_item_id", "price", "freight_value",
                    (F.col("price") + F.col("freight_value")).alias("total_item_value"),
                    F.when(F.col("_dropped"), F.lit("order_dropped"))
                    .otherwise(F.lit("order_unknown")).alias("reason")))
