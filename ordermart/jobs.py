"""Runnable jobs: each reads the raw feeds of a folder and returns one report.

Every function here has the signature ``(spark, source_dir) -> DataFrame``.  Jobs whose
result is a stored table write it below a fresh folder under ``spark.checkpoint.dir``
and return the table as read back, so callers see exactly what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import approx, baskets, customers, delivery_reports, facts, forecast, models
from ordermart.operators import dimensions as dims
from ordermart.operators import documents
from ordermart.operators import geometry, monthly, payments, quality, reviews, sales, sellers
from ordermart.plans import export, incremental, marts
from ordermart.session import checkpoint_root, configure, new_work_folder
from ordermart.sources.store import read_table, replace_table
from ordermart.sources.tables import read_source, read_sources
from ordermart.streaming import order_streams as streams


def _src(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    configure(spark)
    checkpoint_root(spark)
    return read_sources(spark, source_dir, names or None)


# Reports on orders alone leave out the persons, which saves a join of two large tables.
PERSONLESS_FEEDS = ("shop_orders", "order_reviews", "order_payments", "order_items")
ORDER_FEEDS = ("order_customers", *PERSONLESS_FEEDS)
LINE_FEEDS = ("order_items", "products", "category_names", "sellers")


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_fact(_src(spark, source_dir, *ORDER_FEEDS))


def _personless_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_fact(_src(spark, source_dir, *PERSONLESS_FEEDS))


def _monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.agg_order_monthly(_fact(spark, source_dir))


# --- star schema -------------------------------------------------------------------------

def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return dims.dim_date(spark)


def dim_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_customers", "shop_orders", "order_items")
    return dims.dim_customers(s["order_customers"], s["shop_orders"], s["order_items"])


def dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "products", "category_names")
    return dims.dim_products(s["products"], s["category_names"])


def dim_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_sellers(_src(spark, source_dir, "sellers")["sellers"])


def dim_geolocation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_geolocation(_src(spark, source_dir, "geolocation")["geolocation"])


def fact_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order fact, store it as table ``fact_orders`` and return the stored rows."""
    root = new_work_folder(spark, "fact_orders")
    replace_table(_fact(spark, source_dir), root, "fact_orders")
    return read_table(spark, root, "fact_orders")


def fact_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the line fact, store it as table ``fact_order_items`` and return it."""
    root = new_work_folder(spark, "fact_order_items")
    replace_table(marts.line_fact(_src(spark, source_dir, *LINE_FEEDS)), root, "fact_order_items")
    return read_table(spark, root, "fact_order_items")


def contradictory_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order fact and, beside it, the quarantined orders it drops."""
    s = _src(spark, source_dir, *ORDER_FEEDS)
    root = new_work_folder(spark, "order_fact_with_quarantine")
    replace_table(marts.order_fact(s), root, "fact_orders")
    replace_table(facts.contradictory_orders(s["shop_orders"]), root, "contradictory_orders")
    return read_table(spark, root, "contradictory_orders")


def orphan_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "shop_orders")
    return facts.orphan_items(s["order_items"], s["shop_orders"])


# --- monthly reports -----------------------------------------------------------------------

def agg_order_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order fact, aggregate the stored fact by month, store and return that."""
    root = new_work_folder(spark, "monthly")
    replace_table(_fact(spark, source_dir), root, "fact_orders")
    agg = monthly.agg_order_monthly(read_table(spark, root, "fact_orders"))
    replace_table(agg, root, "agg_order_monthly")
    return read_table(spark, root, "agg_order_monthly").orderBy("year_month")


def mom_revenue_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.mom_revenue_growth(_monthly(spark, source_dir))


def gmv_growth_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.gmv_growth_report(_src(spark, source_dir, *ORDER_FEEDS))


def monthly_with_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.monthly_with_calendar(_monthly(spark, source_dir), dims.dim_date(spark))


def cumulative_gmv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.cumulative_gmv(_monthly(spark, source_dir))


def delay_bucket_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.delay_bucket_monthly(_personless_fact(spark, source_dir))


def review_weighted_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, *PERSONLESS_FEEDS)
    return monthly.review_weighted_monthly(marts.order_fact(s), s["order_reviews"])


def order_funnel_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.order_funnel_monthly(read_source(spark, source_dir, "shop_orders"))


def weekday_hour_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.weekday_hour_orders(_personless_fact(spark, source_dir))


def gmv_rollup_year_quarter_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.gmv_rollup_year_quarter_month(_personless_fact(spark, source_dir))


def daily_gmv_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.daily_gmv_anomalies(_personless_fact(spark, source_dir))


# --- pipelines ---------------------------------------------------------------------------

def build_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store all marts below a fresh folder; report rows per stored table."""
    s = _src(spark, source_dir)
    return marts.build_marts(spark, s, new_work_folder(spark, "marts"))


# --- sales ---------------------------------------------------------------------------------

def _lines(s: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    return sales.categorized_lines(s["order_items"], s["products"], s["category_names"], keep)


def top_categories_by_gmv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "products", "category_names", "shop_orders")
    return sales.top_categories_by_gmv(_lines(s), s["shop_orders"])


def top_sellers_per_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "sellers")
    return sales.top_sellers_per_state(s["order_items"], s["sellers"])


def category_year_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "products", "category_names", "shop_orders")
    return sales.category_year_pivot(_lines(s), s["shop_orders"])


def category_monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "products", "category_names", "shop_orders")
    return sales.category_monthly_sales(_lines(s), s["shop_orders"])


def seller_monthly_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, *PERSONLESS_FEEDS)
    return sales.seller_monthly_performance(s["order_items"], marts.order_fact(s))


def seller_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, *ORDER_FEEDS, "sellers")
    return sales.seller_scorecard(s["order_items"], s["sellers"], marts.order_fact(s))


def state_to_state_flows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "sellers", "shop_orders", "order_customers")
    return sales.state_to_state_flows(s["order_items"], s["sellers"], s["shop_orders"],
                                      s["order_customers"])


def freight_share_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "products", "category_names")
    return sales.freight_share_by_category(_lines(s, keep=("product_weight_g",)))


def orders_for_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, *PERSONLESS_FEEDS, "products", "category_names")
    return sales.orders_for_category(_lines(s), marts.order_fact(s))


def orders_for_seller_or_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, *PERSONLESS_FEEDS)
    return sales.orders_for_slices(s["order_items"], marts.order_fact(s))


def revenue_change_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "products", "category_names", "shop_orders")
    return sales.revenue_change_drivers(_lines(s), s["shop_orders"])


def order_value_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_value_histogram(_personless_fact(spark, source_dir))


def product_pairs_in_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_pairs_in_orders(_src(spark, source_dir, "order_items")["order_items"])


# --- delivery ------------------------------------------------------------------------------

def state_delivery_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_reports.state_delivery_performance(_fact(spark, source_dir))


def delivery_stage_breakdown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_reports.delivery_stage_breakdown(_personless_fact(spark, source_dir))


def review_score_by_delay_bucket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, *PERSONLESS_FEEDS)
    return delivery_reports.review_score_by_delay_bucket(marts.order_fact(s), s["order_reviews"])


def overdue_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_reports.overdue_backlog(_src(spark, source_dir, "shop_orders")["shop_orders"])


def seller_handoff_compliance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "shop_orders")
    return delivery_reports.seller_handoff_compliance(s["order_items"], s["shop_orders"])


def seller_customer_distance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "shop_orders", "order_customers", "sellers",
             "geolocation")
    return delivery_reports.seller_customer_distance(
        s["order_items"], s["shop_orders"], s["order_customers"], s["sellers"], s["geolocation"])


def delivery_time_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery times as they stood on 2018-09-01, near the end of the data."""
    s = _src(spark, source_dir, "shop_orders", "order_customers")
    return delivery_reports.delivery_time_survival(s["shop_orders"], s["order_customers"],
                                                   as_of=dt.date(2018, 9, 1))


def weekly_order_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per state for the 13 weeks from 2018-05-01, learned from the orders before."""
    s = _src(spark, source_dir, "shop_orders", "order_customers")
    return forecast.weekly_order_forecast(s["shop_orders"], s["order_customers"],
                                          start=dt.date(2018, 5, 1), weeks=13)


# --- sellers -------------------------------------------------------------------------------

def seller_on_time_at_purchase_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "shop_orders")
    return sellers.seller_on_time_at_purchase(s["order_items"], s["shop_orders"])


def seller_delivery_stage_breakdown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_items", "sellers")
    lines = s["order_items"].select("order_id", "seller_id").join(s["sellers"], "seller_id", "left")
    return sellers.seller_delivery_stage_breakdown(
        facts.order_measures(facts.kept_orders(s["shop_orders"])), lines)


def nearest_sellers_by_zip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_customers", "sellers", "geolocation")
    return sellers.nearest_sellers_by_zip(s["order_customers"], s["sellers"],
                                          dims.dim_geolocation(s["geolocation"]))


# --- reviews -------------------------------------------------------------------------------

def review_complaint_terms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.review_complaint_terms(_src(spark, source_dir, "order_reviews")["order_reviews"])


def category_review_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_items", "products", "category_names",
             "order_reviews")
    return reviews.category_review_scores(facts.kept_orders(s["shop_orders"]), _lines(s),
                                          s["order_reviews"])


# --- payments ------------------------------------------------------------------------------

def payment_type_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_payments", "shop_orders")
    return payments.payment_type_monthly(s["order_payments"], s["shop_orders"])


def installment_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.installment_profile(_src(spark, source_dir, "order_payments")["order_payments"])


def payment_item_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_item_reconciliation(_personless_fact(spark, source_dir))


# --- customers -----------------------------------------------------------------------------

def _customer_dim(s: dict[str, DataFrame]) -> DataFrame:
    return dims.dim_customers(s["order_customers"], s["shop_orders"], s["order_items"])


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_customers")
    return customers.customer_cohort_retention(s["shop_orders"], s["order_customers"])


def repeat_purchase_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_customers")
    return customers.repeat_purchase_gap(s["shop_orders"], s["order_customers"])


def rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_customers", "shop_orders", "order_items")
    return customers.rfm_scores(_customer_dim(s))


def lifetime_value_deciles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_customers", "shop_orders", "order_items")
    return customers.lifetime_value_deciles(_customer_dim(s))


def customer_address_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_address_conflicts(
        _src(spark, source_dir, "order_customers")["order_customers"])


def customer_address_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_customers")
    return customers.customer_address_history(s["shop_orders"], s["order_customers"])


def unique_customers_by_span_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each month's persons as a set, then count every span from the stored sets."""
    s = _src(spark, source_dir, "shop_orders", "order_customers")
    root = new_work_folder(spark, "person_sets")
    replace_table(customers.monthly_person_sets(facts.kept_orders(s["shop_orders"]), s["order_customers"]),
                  root, "monthly_person_sets")
    return customers.unique_customers_by_span(read_table(spark, root, "monthly_person_sets"))


# --- data quality --------------------------------------------------------------------------

def source_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_quality_report(_src(spark, source_dir))


def repeated_feed_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_feed_rows(_src(spark, source_dir, *quality.CHILD_FEEDS))


def reused_review_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.reused_review_ids(_src(spark, source_dir, "order_reviews")["order_reviews"])


def review_response_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.review_response_time(_src(spark, source_dir, "order_reviews")["order_reviews"])


def geolocation_city_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.geolocation_city_variants(_src(spark, source_dir, "geolocation")["geolocation"])


# --- approximate and sampled ---------------------------------------------------------------

def approx_distinct_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_customers")
    return approx.approx_distinct_customers(s["shop_orders"], s["order_customers"])


def approx_delivery_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_delivery_quantiles(_fact(spark, source_dir))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(_src(spark, source_dir, "order_items")["order_items"])


def stratified_order_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.stratified_order_sample(_src(spark, source_dir, "shop_orders")["shop_orders"])


# --- exports -------------------------------------------------------------------------------

def partitioned_fact_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the order fact by purchase month to a fresh folder; rows per partition."""
    folder = new_work_folder(spark, "fact_orders_by_month")
    export.export_by_month(_fact(spark, source_dir), folder)
    return export.rows_per_partition(spark, folder)


def order_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every order as one JSON document to a fresh folder; return the documents."""
    s = _src(spark, source_dir, *ORDER_FEEDS, "products", "category_names", "sellers")
    root = new_work_folder(spark, "order_documents")
    replace_table(documents.order_documents(s["shop_orders"], s["order_customers"], marts.line_fact(s),
                                            s["order_payments"], s["order_reviews"]), root, "documents")
    stored = read_table(spark, root, "documents")
    stored.write.option("ignoreNullFields", False).json(f"{root}/json")
    return stored


# --- streams -------------------------------------------------------------------------------
# Each job streams the feeds of ``source_dir`` to completion (availableNow) into a fresh
# folder and returns what the sink holds afterwards.

UPSERT_COLUMNS = ("order_id", "customer_unique_id", "order_status", "delay_bucket",
                  "review_count", "payment_count", "item_count", "total_order_value",
                  "total_payment_value")


def stream_monthly_status_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    folder = new_work_folder(spark, "stream_status_counts")
    streams.start_monthly_status_counts(spark, source_dir, f"{folder}/checkpoint",
                                        f"{folder}/sink").awaitTermination()
    return streams.monthly_status_counts_view(spark, f"{folder}/sink")


def stream_late_delivery_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    folder = new_work_folder(spark, "stream_late_alerts")
    streams.start_late_delivery_alerts(spark, source_dir, f"{folder}/checkpoint",
                                       f"{folder}/sink").awaitTermination()
    return spark.read.schema("order_id string, customer_id string, days_late int").parquet(
        f"{folder}/sink")


def stream_payment_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    folder = new_work_folder(spark, "stream_payment_dedup")
    streams.start_payment_dedup(spark, source_dir, f"{folder}/checkpoint",
                                f"{folder}/sink").awaitTermination()
    schema = read_source(spark, source_dir, "order_payments").select(*streams.PAYMENT_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{folder}/sink")


def stream_hourly_orders_watermarked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    folder = new_work_folder(spark, "stream_hourly_orders")
    streams.start_hourly_orders_watermarked(spark, source_dir, f"{folder}/checkpoint",
                                            f"{folder}/sink").awaitTermination()
    return spark.read.schema("hour_start timestamp_ntz, hour_end timestamp_ntz, orders long").parquet(
        f"{folder}/sink")


def stream_fact_orders_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    folder = new_work_folder(spark, "stream_fact_upsert")
    customers = read_source(spark, source_dir, "order_customers")
    streams.start_fact_orders_upsert(spark, source_dir, customers, f"{folder}/checkpoint",
                                     f"{folder}/store").awaitTermination()
    return incremental.current_fact(spark, f"{folder}/store").select(*UPSERT_COLUMNS)


def stream_unreviewed_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that by 2018-09-01 had gone 30 days without a review."""
    configure(spark)
    folder = new_work_folder(spark, "stream_reminders")
    streams.start_review_reminders(spark, source_dir, f"{folder}/checkpoint",
                                   f"{folder}/sink").awaitTermination()
    return streams.unreviewed_orders(spark, f"{folder}/sink", dt.datetime(2018, 9, 1))


# --- learned models ------------------------------------------------------------------------

MODEL_FEEDS = ORDER_FEEDS + ("products", "sellers", "geolocation")


def _model_features(spark: SparkSession, source_dir: str, with_geo: bool) -> DataFrame:
    s = _src(spark, source_dir, *MODEL_FEEDS)
    return models.purchase_features(marts.order_fact(s), s["shop_orders"], s["order_customers"],
                                    s["order_items"], s["products"], s["sellers"],
                                    s["geolocation"] if with_geo else None)


def late_delivery_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.late_delivery_model(_model_features(spark, source_dir, with_geo=False))


def delivery_days_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.delivery_days_model(_model_features(spark, source_dir, with_geo=True))


def low_review_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.low_review_model(_fact(spark, source_dir))


def customer_segments_kmeans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_customers", "shop_orders", "order_items")
    return models.customer_segments_kmeans(_customer_dim(s))


def zip_geometric_median_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return geometry.zip_geometric_median(_src(spark, source_dir, "geolocation")["geolocation"])
