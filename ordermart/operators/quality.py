"""Data-quality reports over the raw feeds.

Every check is an aggregation or an anti-join; rows are never collected.  "Repeated
rows" group by every column, with NULLs equal, exactly as ``GROUP BY`` treats them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import delivery as D
from ordermart.functions.dates import month_start
from ordermart.functions.text import normalized_place

KEYED = {"shop_orders": "order_id", "order_customers": "customer_id",
         "products": "product_id", "sellers": "seller_id",
         "category_names": "product_category_name"}
CHILD_FEEDS = ("order_items", "order_payments", "order_reviews")


def repeated_row_groups(df: DataFrame) -> DataFrame:
    """Groups of identical rows (all columns, NULLs equal) with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def repeated_feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per child feed, each group of exactly repeated rows: table, order_id, copies."""
    parts = [repeated_row_groups(feeds[t]).select(F.lit(t).alias("table_name"), "order_id", "copies")
             for t in CHILD_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def _checks(table: str, failing: DataFrame) -> DataFrame:
    """Report rows (table, check, failing rows) from a one-row frame of named counts."""
    names = failing.columns
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return failing.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, failing_rows)").select(
        F.lit(table).alias("table_name"), "check_name",
        F.coalesce(F.col("failing_rows"), F.lit(0)).cast("long").alias("failing_rows"))


def _unknown(rows: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Number of rows whose ``key`` is missing from ``ref``; NULL keys included.

    Rows are counted per key first, so a hot key is one row in the join.
    """
    keys = ref.select(F.col(ref_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(keys, key, "left_anti").agg(F.sum("rows"))


#: Foreign keys: table -> (check, column, the table and column that it refers to).
REFERENCES = {
    **{feed: [("unknown_order", "order_id", "shop_orders", "order_id")] for feed in CHILD_FEEDS},
    "order_items": [("unknown_order", "order_id", "shop_orders", "order_id"),
                    ("unknown_product", "product_id", "products", "product_id"),
                    ("unknown_seller", "seller_id", "sellers", "seller_id")],
    "shop_orders": [("unknown_customer", "customer_id", "order_customers", "customer_id")],
}


def source_quality_report(src: dict[str, DataFrame]) -> DataFrame:
    """For every raw table and named check, the number of failing rows (0 included).

    Whole rows are grouped only to find repeated ones; every other check reads the one or two
    columns that it needs.
    """
    parts: list[DataFrame] = []
    for table, rows in src.items():
        copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(_checks(table, copies.agg(F.sum(F.col("copies") - 1).alias("repeated_row"))))
        measures, key = [], KEYED.get(table)
        if key:
            measures += [(F.count(key) - F.count_distinct(key)).alias("repeated_key"),
                         F.count_if(F.col(key).isNull()).alias("null_key")]
        if table == "shop_orders":
            measures += [F.count_if(D.is_contradictory()).alias("contradictory_delivery"),
                         F.count_if(F.col("order_purchase_timestamp").isNull()).alias("null_purchase_time")]
        if measures:
            parts.append(_checks(table, rows.agg(*measures)))
        for name, column, ref, ref_column in REFERENCES.get(table, []):
            parts.append(_checks(table, _unknown(rows, column, src[ref], ref_column).toDF(name)))
    return reduce(DataFrame.unionByName, parts)


def reused_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids found on two or more orders, and whether their scores agree."""
    agg = reviews.groupBy("review_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows"),
        (F.min("review_score").eqNullSafe(F.max("review_score"))).alias("same_score"))
    return agg.where(F.col("orders") >= 2)


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, answered ones, mean and lower-median hours."""
    r = (reviews.where(F.col("review_creation_date").isNotNull())
         .select(month_start("review_creation_date").alias("month_start"),
                 F.timestamp_diff("SECOND", F.col("review_creation_date"),
                                  F.col("review_answer_timestamp")).alias("secs")))
    agg = r.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("secs").alias("answered"),
        F.avg(F.col("secs") / 3600.0).alias("avg_hours"))
    # Lower median: the value at position ceil(answered / 2), found over distinct
    # (month, seconds) counts so the running window spans distinct values, not rows.
    counts = (r.where(F.col("secs").isNotNull()).groupBy("month_start", "secs")
              .agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy("month_start").orderBy("secs").rowsBetween(
        Window.unboundedPreceding, 0)
    cum = counts.select("month_start", "secs", F.sum("_c").over(running).alias("_cum"),
                        F.sum("_c").over(Window.partitionBy("month_start")).alias("_n"))
    median = (cum.where(F.col("_cum") * 2 >= F.col("_n"))
              .groupBy("month_start").agg((F.min("secs") / 3600.0).alias("median_hours")))
    return agg.join(median, "month_start", "left").select(
        "month_start", "reviews", "answered", "avg_hours", "median_hours")


def geolocation_city_variants(geo: DataFrame) -> DataFrame:
    """Per zip prefix and normalized city: raw rows, distinct spellings and the top spelling.

    Rows are first counted per (prefix, raw spelling); only those distinct spellings
    pass through the Python normal form.
    """
    spellings = (geo.where(F.col("geolocation_zip_code_prefix").isNotNull()
                           & F.col("geolocation_city").isNotNull())
                 .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                          F.col("geolocation_city").alias("city"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    normal = spellings.withColumn("city_normalized", normalized_place("city"))
    agg = normal.groupBy("zip_code_prefix", "city_normalized").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("city"))).alias("_top"))
    return agg.select("zip_code_prefix", "city_normalized", F.col("rows").cast("long"),
                      "spellings", F.col("_top.city").alias("top_spelling"))
