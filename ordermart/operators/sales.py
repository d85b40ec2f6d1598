"""Category, seller and regional sales reports over order lines.

Lines carry the hot keys of this data (one seller holds about a tenth of all lines, a few
products over one percent).  Reports that need both line measures and one-per-order
measures aggregate twice: first per (group, order), which spreads a hot seller over many
tasks and collapses its lines, then per group, where each order is one row.  That keeps
"each order once" exact without several distinct aggregations.  Top-k reports filter a
rank window; Spark plans a partial per-task limit before the shuffle (``WindowGroupLimit``),
so a hot group sends at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_start
from ordermart.functions.numbers import exact_money, money_sum, pct, to_double
from ordermart.operators.facts import product_categories


def categorized_lines(items: DataFrame, products: DataFrame, category_names: DataFrame,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with the product category of the line fact ('unknown' when missing)."""
    cats = product_categories(products, category_names, keep=keep).drop("product_category_name")
    return (items.join(cats, "product_id", "left")
            .withColumn("product_category", F.coalesce("product_category", F.lit("unknown"))))


def dated_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of known orders with a purchase time, with the purchase time attached."""
    times = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "order_purchase_timestamp")
    return lines.join(times, "order_id", "inner")


def top_categories_by_gmv(lines: DataFrame, orders: DataFrame, top: int = 10) -> DataFrame:
    """Per purchase year, the categories ranked in the top ``top`` by line revenue (ties share)."""
    rev = (dated_lines(lines, orders)
           .groupBy(F.year("order_purchase_timestamp").alias("year"), "product_category")
           .agg(money_sum("price").alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    r = F.rank().over(Window.partitionBy("year").orderBy(F.desc("revenue")))
    return (rev.withColumn("rank", r).where(F.col("rank") <= top)
            .select("year", "product_category", to_double("revenue").alias("revenue"),
                    F.col("rank").cast("int").alias("rank")))


def top_sellers_per_state(items: DataFrame, sellers: DataFrame, top: int = 5) -> DataFrame:
    """Within each seller state, the ``top`` sellers by distinct orders, then revenue, then id."""
    per_seller = items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"), money_sum("price").alias("revenue"))
    ranked = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    w = Window.partitionBy("seller_state").orderBy(
        F.desc("orders"), F.desc_nulls_last("revenue"), F.asc("seller_id"))
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("seller_state", "seller_id", "orders", to_double("revenue").alias("revenue"),
                    F.col("rank").cast("int").alias("rank")))


def category_year_pivot(lines: DataFrame, orders: DataFrame,
                        years: tuple[int, ...] = (2016, 2017, 2018)) -> DataFrame:
    """Line revenue per category with one column per purchase year and their total.

    The years are known, so the pivot is one aggregation of conditional sums: no job to
    discover pivot values and no second pass for the total.
    """
    dated = (dated_lines(lines, orders)
             .withColumn("year", F.year("order_purchase_timestamp"))
             .where(F.col("year").isin(*years)))
    sums = [to_double(money_sum(F.when(F.col("year") == y, F.col("price")))).alias(f"revenue_{y}")
            for y in years]
    return dated.groupBy("product_category").agg(
        *sums, to_double(money_sum("price")).alias("total_revenue"))


def category_monthly_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category and purchase month: lines, orders, revenue, freight and mean price."""
    dated = dated_lines(lines, orders).withColumn(
        "month_start", month_start("order_purchase_timestamp"))
    per_order = dated.groupBy("product_category", "month_start", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"), F.count("price").alias("priced"))
    agg = per_order.groupBy("product_category", "month_start").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"),
        F.sum("priced").alias("priced"))
    return agg.select("product_category", "month_start", "lines", "orders",
                      to_double("revenue").alias("revenue"), to_double("freight").alias("freight"),
                      (to_double("revenue") / F.col("priced")).alias("avg_price"))


def seller_monthly_performance(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, orders, revenue, freight, late share, review."""
    orders = (fact.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", month_start("order_purchase_timestamp").alias("month_start"),
                      "order_status", "is_late", "avg_review_score"))
    # The order's attributes are determined by order_id; grouping by them keeps them
    # without a first() aggregate, which would force a sort-based aggregation.
    per_order = (items.join(orders, "order_id", "inner")
                 .groupBy("seller_id", "month_start", "order_id", "order_status", "is_late",
                          "avg_review_score").agg(
                     F.count(F.lit(1)).alias("lines"), money_sum("price").alias("revenue"),
                     money_sum("freight_value").alias("freight")))
    delivered = F.col("order_status") == "delivered"
    agg = per_order.groupBy("seller_id", "month_start").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(delivered & (F.col("is_late") == 1)).alias("late_orders"),
        F.avg("avg_review_score").alias("avg_review"))
    return agg.select("seller_id", "month_start", "lines", "orders",
                      to_double("revenue").alias("revenue"), to_double("freight").alias("freight"),
                      "delivered_orders", "late_orders",
                      pct("late_orders", "delivered_orders").alias("late_pct"), "avg_review")


def seller_scorecard(items: DataFrame, sellers: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per seller: lifetime orders, revenue, on-time rate, mean review, persons."""
    orders = fact.select("order_id", "order_status", "is_late", "avg_review_score",
                         "customer_unique_id")
    per_order = (items.join(orders, "order_id", "inner")
                 .groupBy("seller_id", "order_id", "order_status", "is_late", "avg_review_score",
                          "customer_unique_id").agg(money_sum("price").alias("revenue")))
    delivered = F.col("order_status") == "delivered"
    agg = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (F.col("is_late") == 0)).alias("_on_time"),
        F.avg("avg_review_score").alias("avg_review"),
        F.count_distinct("customer_unique_id").alias("customers"))
    out = sellers.select("seller_id", "seller_state").join(agg, "seller_id", "left")
    return out.select(
        "seller_id", "seller_state",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        to_double("revenue").alias("revenue"),
        F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
        pct("_on_time", "delivered").alias("on_time_pct"), "avg_review",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


def state_to_state_flows(items: DataFrame, sellers: DataFrame, orders: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Seller state x customer state: lines, distinct orders, revenue and mean freight."""
    buyer_state = (orders.select("order_id", "customer_id")
                   .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
                   .select("order_id", "customer_state"))
    lines = (items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .join(buyer_state, "order_id", "left"))
    per_order = lines.groupBy("seller_state", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"), F.count("freight_value").alias("freighted"))
    agg = per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"),
        F.sum("freighted").alias("freighted"))
    return agg.select("seller_state", "customer_state", "lines", "orders",
                      to_double("revenue").alias("revenue"),
                      (to_double("freight") / F.col("freighted")).alias("avg_freight"))


def freight_share_by_category(lines: DataFrame) -> DataFrame:
    """Per category: freight as a share of price, and mean freight per kilogram.

    ``lines`` are categorized lines carrying ``product_weight_g``.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    weighed = F.col("freight_value").isNotNull() & (F.col("product_weight_g") > 0)
    agg = lines.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.when(both, F.col("freight_value"))).alias("_freight"),
        money_sum(F.when(both, F.col("price"))).alias("_price"),
        F.avg(F.when(weighed, F.col("freight_value").cast("double")
                     / (F.col("product_weight_g") / 1000.0))).alias("freight_per_kg"))
    return agg.select("product_category", "lines",
                      pct("_freight", "_price").alias("freight_share_pct"), "freight_per_kg")


def orders_for_category(lines: DataFrame, fact: DataFrame,
                        category: str | None = None) -> DataFrame:
    """Order measures for orders holding a line of ``category`` (every category if None).

    Lines are counted per (category, order) before joining the fact, so each order
    appears once per category however many such lines it has.
    """
    if category is not None:
        lines = lines.where(F.col("product_category") == category)
    per_order = lines.groupBy(F.col("product_category").alias("category"), "order_id").agg(
        F.count(F.lit(1)).alias("category_lines"))
    measures = fact.select("order_id", "purchase_date", "order_status", "total_order_value",
                           "avg_review_score")
    return per_order.join(measures, "order_id", "inner").select(
        "category", "order_id", "purchase_date", "order_status", "total_order_value",
        "avg_review_score", "category_lines")


def orders_for_slices(items: DataFrame, fact: DataFrame, slice_name: str | None = None,
                      slice_id: str | None = None) -> DataFrame:
    """Order measures for orders holding a line of a seller or product, each order once.

    ``slice_name`` is ``seller`` or ``product``; without it and ``slice_id`` every one that
    occurs is reported.  Lines are counted per slice and order before the fact is joined.
    """
    names = [slice_name] if slice_name else ["seller", "product"]
    slices = F.explode(F.array(*[F.struct(F.lit(n).alias("slice"), F.col(f"{n}_id").alias(
        "slice_id")) for n in names]))
    lines = items.select("order_id", slices.alias("s")).select("s.*", "order_id")
    if slice_id is not None:
        lines = lines.where(F.col("slice_id") == slice_id)
    per_order = lines.groupBy("slice", "slice_id", "order_id").agg(
        F.count(F.lit(1)).alias("slice_lines"))
    measures = fact.select("order_id", "purchase_date", "order_status", "is_late",
                           "total_order_value", "avg_review_score")
    return per_order.join(measures, "order_id").select(
        "slice", "slice_id", "order_id", "purchase_date", "order_status",
        F.col("is_late").cast("long"), "total_order_value", "avg_review_score", "slice_lines")


VALUE_BANDS = ((50, "0-50"), (100, "50-100"), (200, "100-200"), (500, "200-500"),
               (1000, "500-1000"))


def order_value_histogram(fact: DataFrame) -> DataFrame:
    """Orders by bands of order value, with count, GMV and share of all fact rows."""
    v = F.col("total_order_value")
    band = F.when(v.isNull(), F.lit("no_items"))
    for upper, label in VALUE_BANDS:
        band = band.when(v < upper, F.lit(label))
    band = band.otherwise(F.lit("1000+"))
    counts = fact.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(exact_money(v)).alias("gmv"))
    everything = Window.partitionBy()
    return counts.select("band", "orders", to_double("gmv").alias("gmv"),
                         pct("orders", F.sum("orders").over(everything)).alias("share_pct"))


def revenue_change_drivers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each month's change in line revenue, split into volume, category mix and prices.

    The three effects add up to the change.  Volume: more lines at last month's mean price.  Mix: lines
    moving to dearer or cheaper categories.  Price: other mean prices within a category.  Lines are
    summed per month and category first; a month whose previous calendar month has no lines is
    left out.
    """
    month = month_start("order_purchase_timestamp")
    sums = (lines.where(F.col("price").isNotNull())
            .join(orders.where(F.col("order_purchase_timestamp").isNotNull())
                  .select("order_id", month.alias("month_start")), "order_id")
            .groupBy("month_start", "product_category")
            .agg(F.count(F.lit(1)).alias("n"), to_double(money_sum("price")).alias("r")))
    earlier = sums.select(F.add_months("month_start", 1).alias("month_start"), "product_category",
                          F.col("n").alias("n0"), F.col("r").alias("r0"))
    totals = lambda df, n, r: df.groupBy("month_start").agg(F.sum(n).alias(f"all_{n}"), F.sum(r).alias(f"all_{r}"))
    both = (sums.join(earlier, ["month_start", "product_category"], "full")
            .join(totals(sums, "n", "r"), "month_start").join(totals(earlier, "n0", "r0"), "month_start")
            .na.fill(0, ["n", "n0", "r", "r0"]))
    price = F.col("r") / F.when(F.col("n") > 0, F.col("n"))
    price0 = F.coalesce(F.col("r0") / F.when(F.col("n0") > 0, F.col("n0")), price)
    growth = F.col("all_n") / F.col("all_n0")
    return both.groupBy("month_start", F.col("all_r").alias("revenue"), F.col("all_r0").alias("prev_revenue"),
                        "all_n", "all_n0").agg(
        F.sum((F.col("n") - F.col("n0") * growth) * price0).alias("mix_effect"),
        F.sum(F.when(F.col("n") > 0, F.col("r") - F.col("n") * price0).otherwise(0.0)).alias("price_effect"),
    ).select("month_start", "revenue", "prev_revenue",
             ((F.col("all_n") - F.col("all_n0")) * F.col("prev_revenue") / F.col("all_n0")).alias("volume_effect"),
             "mix_effect", "price_effect")
