"""Building and storing the marts, and the growth report on top of them.

``build_marts`` is plain function composition: each table is one DataFrame plan written
once.  The monthly aggregate is computed from the *stored* order fact, so the expensive
fact plan runs once and later reports read compact Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import dimensions as dims
from ordermart.operators.facts import fact_order_items, fact_orders
from ordermart.operators.monthly import DEFAULT_MIN_ORDERS, agg_order_monthly, mom_revenue_growth
from ordermart.sources.store import read_table, replace_table, rows_report

MART_TABLES = ("dim_date", "dim_customers", "dim_products", "dim_sellers", "dim_geolocation",
               "fact_orders", "fact_order_items", "agg_order_monthly")


def order_fact(src: dict[str, DataFrame]) -> DataFrame:
    """The order fact of the given feeds; without ``order_customers`` it names no persons."""
    return fact_orders(src["shop_orders"], src.get("order_customers"), src["order_reviews"],
                       src["order_payments"], src["order_items"])


def line_fact(src: dict[str, DataFrame]) -> DataFrame:
    return fact_order_items(src["order_items"], src["products"], src["category_names"],
                            src["sellers"])


def gmv_growth_report(src: dict[str, DataFrame],
                      min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    """Raw feeds -> order fact -> monthly aggregate -> guarded month-over-month growth."""
    return mom_revenue_growth(agg_order_monthly(order_fact(src)), min_orders)


def build_marts(spark: SparkSession, src: dict[str, DataFrame], target: str,
                calendar_start: dt.date = dims.CALENDAR_START,
                calendar_end: dt.date = dims.CALENDAR_END) -> DataFrame:
    """Store every dimension, both facts and the monthly aggregate below ``target``.

    Each table is wholly replaced, so a rerun -- also after a stop part way -- leaves the
    same contents.  ``src`` must not read from ``target``.  Returns (table, rows).
    """
    counts: dict[str, int] = {}
    counts["dim_date"] = replace_table(dims.dim_date(spark, calendar_start, calendar_end),
                                       target, "dim_date")
    counts["dim_customers"] = replace_table(
        dims.dim_customers(src["order_customers"], src["shop_orders"], src["order_items"]),
        target, "dim_customers")
    counts["dim_products"] = replace_table(
        dims.dim_products(src["products"], src["category_names"]), target, "dim_products")
    counts["dim_sellers"] = replace_table(dims.dim_sellers(src["sellers"]), target, "dim_sellers")
    counts["dim_geolocation"] = replace_table(dims.dim_geolocation(src["geolocation"]),
                                              target, "dim_geolocation")
    counts["fact_orders"] = replace_table(order_fact(src), target, "fact_orders")
    counts["fact_order_items"] = replace_table(line_fact(src), target, "fact_order_items")
    stored_fact = read_table(spark, target, "fact_orders")
    counts["agg_order_monthly"] = replace_table(agg_order_monthly(stored_fact), target,
                                                "agg_order_monthly")
    return rows_report(spark, counts)
