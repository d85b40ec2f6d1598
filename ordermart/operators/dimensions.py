"""Calendar, customer, product, seller and place dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import sunday_week_of_year
from ordermart.functions.numbers import to_double
from ordermart.operators.facts import product_categories
from ordermart.operators.rollups import line_value_per_order

# Default calendar range: the order window with a buffer on both sides.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when start > end.

    The rows are generated from a single-row frame, so the size is bounded by the two
    parameters alone and the result is safe to broadcast.
    """
    days = (end - start).days
    seed = spark.range(1).select(
        F.sequence(F.lit(start), F.lit(max(end, start)), F.expr("INTERVAL 1 DAY")).alias("d"))
    spine = seed.select(F.explode("d").alias("date"))
    return spine.where(F.lit(days >= 0))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar with year, quarter, month names, Sunday-based week, weekday and weekend flag.

    ``day_of_week`` runs 1 = Sunday to 7 = Saturday.
    """
    d = F.col("date")
    return date_spine(spark, start, end).select(
        d.alias("date"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        sunday_week_of_year(d).alias("week_of_year"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def representative(*cols: str) -> F.Column:
    """A deterministic pick of one real row's values from a group.

    Leading per-field NULL flags make a row with more filled fields win, then the values
    themselves break ties, so reruns and retried tasks choose the same row.
    """
    key = [F.col(c).isNull().alias(f"_null_{c}") for c in cols]
    return F.min(F.struct(*key, *[F.col(c).alias(c) for c in cols]))


def person_sums(customers: DataFrame, orders: DataFrame, items: DataFrame,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Orders, first and last purchase date and line value per person, and per column of ``orders``
    named in ``by``.

    All orders count whatever their status.  Lines are summed to one value per order before
    joining, so the aggregation sees one row per order.
    """
    per_order = (orders.select("order_id", "customer_id", *by,
                               F.to_date("order_purchase_timestamp").alias("purchase_date"))
                 .join(line_value_per_order(items), "order_id", "left"))
    rows = per_order.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return rows.groupBy("customer_unique_id", *by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.min("purchase_date").alias("first_order_date"),
        F.max("purchase_date").alias("last_order_date"),
        F.sum("line_value").alias("lifetime_value"),
    )


def add_person_sums(sums: DataFrame) -> DataFrame:
    """Sums of several parts of the orders, added up per person."""
    return sums.groupBy("customer_unique_id").agg(
        F.sum("total_orders").alias("total_orders"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("lifetime_value").alias("lifetime_value"),
    )


def customers_with_sums(customers: DataFrame, sums: DataFrame) -> DataFrame:
    """One row per person (customer_unique_id) with an address and the person's sums.

    The representative address is an aggregation over the customer rows alone (its struct minimum
    needs a sort-based aggregate).  Both sides come out partitioned by person, so joining them adds
    no exchange.
    """
    address = (customers.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id")
               .agg(representative("customer_zip_code_prefix", "customer_city",
                                   "customer_state").alias("a")))
    orders = F.coalesce("total_orders", F.lit(0)).cast("long")
    return address.join(sums, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.col("a.customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("a.customer_city").alias("customer_city"),
        F.col("a.customer_state").alias("customer_state"),
        orders.alias("total_orders"), "first_order_date", "last_order_date",
        to_double("lifetime_value").alias("lifetime_value"),
        F.when(orders > 1, 1).otherwise(0).cast("long").alias("is_repeat_customer"),
    )


def dim_customers(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per person with address, number of orders, first and last date and value."""
    return customers_with_sums(customers, person_sums(customers, orders, items))


def dim_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """One row per product: category with fallbacks, original name, weight, sizes, volume."""
    sizes = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
    cats = product_categories(products, category_names, keep=sizes)
    l, h, w = (F.col("product_length_cm"), F.col("product_height_cm"), F.col("product_width_cm"))
    return (cats
            .select("product_id", "product_category",
                    F.col("product_category_name").alias("product_category_pt"),
                    "product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm", (l * h * w).alias("product_volume_cm3")))


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Seller dimension: the four seller columns as given, without deduplication."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_geolocation(geo: DataFrame) -> DataFrame:
    """One point per zip prefix: plain mean of all raw coordinates, plus a city and state.

    A hot prefix is combined map-side by the partial aggregation before the shuffle.
    """
    agg = geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        representative("geolocation_city", "geolocation_state").alias("a"),
    )
    return agg.select("zip_code_prefix", "lat", "lng",
                      F.col("a.geolocation_city").alias("city"),
                      F.col("a.geolocation_state").alias("state"))
