"""Monthly and calendar reports over the order fact.

Every report here first aggregates the fact down to one row per month (or per day,
weekday-hour, ...) with partial aggregation, so the later windows and sorts run over a
series whose length is bounded by the calendar span, not by the data volume.  Those
windows have no partition key; that is safe only because of that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_start, whole_months_between
from ordermart.functions.numbers import exact_money, money_sum, pct, pct_round2, to_double

DEFAULT_MIN_ORDERS = 100


def dated_fact(fact: DataFrame) -> DataFrame:
    """Fact rows with a purchase time, plus their month."""
    return (fact.where(F.col("order_purchase_timestamp").isNotNull())
            .withColumn("month_start", month_start("order_purchase_timestamp")))


def agg_order_monthly(fact: DataFrame) -> DataFrame:
    """Per purchase month: counts, GMV, mean order value, on-time %, mean review, persons.

    ``avg_order_value`` is the mean of non-NULL order values, not GMV / orders, since an
    order without lines has a NULL value.  ``avg_review`` is a mean of order means.
    """
    delivered = F.col("order_status") == "delivered"
    value = exact_money("total_order_value")
    agg = dated_fact(fact).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
        F.sum(value).alias("_gmv"),
        F.count(value).alias("_valued"),
        F.count_if(delivered & (F.col("is_late") == 0)).alias("_on_time"),
        F.avg("avg_review_score").alias("avg_review"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
    )
    return agg.select(
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        "month_start", "total_orders", "delivered_orders", "canceled_orders",
        to_double("_gmv").alias("gmv"),
        (to_double("_gmv") / F.col("_valued")).alias("avg_order_value"),
        pct_round2("_on_time", "delivered_orders").alias("on_time_pct"),
        "avg_review", "unique_customers",
    ).orderBy("year_month")


def growth_status_label(min_orders: int) -> str:
    return f"below_{min_orders}_order_floor"


def mom_revenue_growth(monthly: DataFrame, min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    """Month-over-month change in GMV and orders, guarded against gaps and low volume.

    The previous row may be more than one month back, since months without orders have no
    row; growth is computed only when it is exactly one calendar month back and both
    months reach ``min_orders``.  A previous value of 0 gives NULL growth.
    """
    w = Window.orderBy("month_start")
    m = monthly.select("year_month", "month_start", "total_orders", "gmv")
    prev = m.select(
        "*",
        F.lag("month_start").over(w).alias("prev_month_start"),
        F.lag("total_orders").over(w).alias("prev_total_orders"),
        F.lag("gmv").over(w).alias("prev_gmv"),
    )
    consecutive = whole_months_between("month_start", "prev_month_start") == 1
    volume = (F.col("total_orders") >= min_orders) & (F.col("prev_total_orders") >= min_orders)
    ok = consecutive & volume
    gmv, prev_gmv = exact_money("gmv"), exact_money("prev_gmv")
    status = (F.when(F.col("prev_month_start").isNull(), F.lit("no_prior_month"))
              .when(~consecutive, F.lit("gap_in_months"))
              .when(~volume, F.lit(growth_status_label(min_orders)))
              .otherwise(F.lit("calculated")))
    return prev.select(
        "year_month", "month_start", "total_orders", "gmv", "prev_month_start",
        "prev_total_orders", "prev_gmv",
        status.alias("growth_status"),
        F.when(ok, pct_round2(gmv - prev_gmv, prev_gmv)).alias("gmv_mom_growth_pct"),
        F.when(ok, pct_round2(F.col("total_orders") - F.col("prev_total_orders"),
                              "prev_total_orders")).alias("orders_mom_growth_pct"),
        F.when(ok, to_double(gmv - prev_gmv)).alias("gmv_mom_change"),
    ).orderBy("month_start")


def monthly_with_calendar(monthly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly rows with year, quarter and month name of their first day.

    The calendar is generated from two dates, so its size is bounded and it is broadcast.
    """
    cal = F.broadcast(calendar.select(F.col("date").alias("month_start"), "year", "quarter",
                                      "month_name"))
    return monthly.join(cal, "month_start", "left").select(
        *[c for c in monthly.columns], "year", "quarter", "month_name").orderBy("month_start")


def cumulative_gmv(monthly: DataFrame) -> DataFrame:
    """Running GMV (NULL counted as 0) overall and within each year, and running orders."""
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    ytd = (Window.partitionBy(F.year("month_start")).orderBy("month_start")
           .rowsBetween(Window.unboundedPreceding, 0))
    g = F.coalesce(exact_money("gmv"), F.lit(0).cast("decimal(38,2)"))
    return monthly.select(
        "month_start", "gmv", "total_orders",
        to_double(F.sum(g).over(upto)).alias("cum_gmv"),
        to_double(F.sum(g).over(ytd)).alias("ytd_gmv"),
        F.sum("total_orders").over(upto).cast("long").alias("cum_orders"),
    ).orderBy("month_start")


def delay_bucket_monthly(fact: DataFrame) -> DataFrame:
    """Orders per purchase month and delay bucket, with the bucket's share of the month."""
    counts = dated_fact(fact).groupBy("month_start", "delay_bucket").agg(
        F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("month_start")
    return counts.select("month_start", "delay_bucket", "orders",
                         pct("orders", F.sum("orders").over(month)).alias("share_pct"))


def review_weighted_monthly(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Monthly review mean weighted by review rows, beside the mean of order means."""
    dated = dated_fact(fact)
    per_review = (reviews.select("order_id", "review_score")
                  .join(dated.select("order_id", "month_start"), "order_id", "inner")
                  .groupBy("month_start").agg(
                      F.count(F.lit(1)).alias("review_rows"),
                      F.count("review_score").alias("scored_reviews"),
                      F.avg(F.col("review_score").cast("double")).alias("review_weighted_avg")))
    order_means = dated.groupBy("month_start").agg(
        F.avg("avg_review_score").alias("order_mean_avg"))
    return per_review.join(order_means, "month_start", "left").select(
        "month_start", "review_rows", "scored_reviews", "review_weighted_avg", "order_mean_avg")


def order_funnel_monthly(orders: DataFrame) -> DataFrame:
    """Per purchase month: placed, approved, handed over, delivered, canceled, and rates."""
    agg = (orders.where(F.col("order_purchase_timestamp").isNotNull())
           .groupBy(month_start("order_purchase_timestamp").alias("month_start")).agg(
               F.count(F.lit(1)).alias("placed"),
               F.count("order_approved_at").alias("approved"),
               F.count("order_delivered_carrier_date").alias("carrier"),
               F.count("order_delivered_customer_date").alias("delivered"),
               F.count_if(F.col("order_status").isin("canceled", "unavailable")).alias("canceled")))
    return agg.select("*", pct("approved", "placed").alias("approved_pct"),
                      pct("carrier", "placed").alias("carrier_pct"),
                      pct("delivered", "placed").alias("delivered_pct"))


def weekday_hour_orders(fact: DataFrame) -> DataFrame:
    """Orders and GMV by weekday (1 = Sunday) and hour of purchase, for a heat map."""
    ts = F.col("order_purchase_timestamp")
    return (fact.where(ts.isNotNull())
            .groupBy(F.dayofweek(ts).alias("day_of_week"), F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 to_double(F.sum(exact_money("total_order_value"))).alias("gmv")))


def gmv_rollup_year_quarter_month(fact: DataFrame) -> DataFrame:
    """GMV and orders by year-quarter-month with subtotals per quarter, year and overall.

    Orders are summed by month first; only those few rows are expanded into four levels.
    """
    ts = F.col("order_purchase_timestamp")
    levels = F.create_map(F.lit(0), F.lit("month"), F.lit(1), F.lit("quarter"),
                          F.lit(3), F.lit("year"), F.lit(7), F.lit("total"))
    agg = (fact.where(ts.isNotNull())
           .select(F.year(ts).alias("year"), F.quarter(ts).alias("quarter"),
                   F.month(ts).alias("month"), exact_money("total_order_value").alias("v"))
           .groupBy("year", "quarter", "month")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"))
           .rollup("year", "quarter", "month")
           .agg(F.sum("n").alias("orders"), F.sum("v").alias("gmv"),
                F.grouping_id().alias("_gid")))
    return agg.select(levels[F.col("_gid")].alias("level"), "year", "quarter", "month",
                      "orders", to_double("gmv").alias("gmv"))


def daily_gmv_anomalies(fact: DataFrame, window_days: int = 28,
                        threshold_sd: float = 3.0) -> DataFrame:
    """Days whose GMV departs from the trailing mean by more than ``threshold_sd`` SDs.

    Daily GMV is filled with 0 for days without value between the first and the last
    purchase date; the window is the ``window_days`` days before each day.
    """
    daily = (fact.where(F.col("purchase_date").isNotNull())
             .groupBy("purchase_date").agg(F.sum(exact_money("total_order_value")).alias("g")))
    bounds = daily.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("purchase_date"))
    series = spine.join(daily, "purchase_date", "left").select(
        "purchase_date", to_double(F.coalesce("g", F.lit(0))).alias("gmv"))
    order = Window.orderBy("purchase_date")
    trailing = order.rowsBetween(-window_days, -1)
    stats = series.select(
        "purchase_date", "gmv",
        F.row_number().over(order).alias("_n"),
        F.avg("gmv").over(trailing).alias("window_mean"),
        F.stddev_pop("gmv").over(trailing).alias("window_sd"))
    return (stats.where((F.col("_n") > window_days) & (F.col("window_sd") > 0)
                        & (F.abs(F.col("gmv") - F.col("window_mean"))
                           > threshold_sd * F.col("window_sd")))
            .select("purchase_date", "gmv", "window_mean", "window_sd",
                    ((F.col("gmv") - F.col("window_mean")) / F.col("window_sd")).alias("z")))
