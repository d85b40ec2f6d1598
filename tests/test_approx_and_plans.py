"""Approximate reports against exact answers, sampling bounds, and stored-table plans."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from ordermart import jobs
from ordermart.functions.text import normalize_place
from ordermart.plans import export, marts
from ordermart.sources.store import read_table
from ordermart.sources.tables import read_sources


@pytest.fixture(scope="module")
def src_dir():
    return data_dir("sf0.01")


def test_approx_distinct_customers_within_bounds(spark, src_dir):
    got = jobs.approx_distinct_customers_job(spark, src_dir).toPandas()
    orders = spark.read.parquet(f"{src_dir}/shop_orders.parquet")
    cust = spark.read.parquet(f"{src_dir}/order_customers.parquet")
    exact = (orders.where("order_purchase_timestamp is not null").join(cust, "customer_id")
             .groupBy("customer_state", F.trunc(F.to_date("order_purchase_timestamp"), "month")
                      .alias("month_start"))
             .agg(F.count_distinct("customer_unique_id").alias("exact"),
                  F.count_distinct("order_id").alias("orders_exact"))).toPandas()
    m = got.merge(exact, on=["customer_state", "month_start"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert (m.orders == m.orders_exact).all()
    small = m[m.exact <= 100]
    assert (small.approx_persons == small.exact).all()
    assert (abs(m.approx_persons - m.exact) <= 0.05 * m.exact).all()


def test_approx_quantiles_rank_within_tolerance(spark, src_dir):
    got = jobs.approx_delivery_quantiles_job(spark, src_dir).toPandas()
    fact = jobs._fact(spark, src_dir).where("days_to_deliver_actual is not null").select(
        "customer_state", "days_to_deliver_actual").toPandas()
    for _, row in got.iterrows():
        state = row.customer_state
        vals = np.sort(fact[fact.customer_state.isna() if state is None
                            else fact.customer_state == state].days_to_deliver_actual.to_numpy())
        n = len(vals)
        assert row.n == n
        for p, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            target = math.ceil(p * n)
            ranks = np.nonzero(vals == row[col])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_approx_top_products_contains_heavy_hitters(spark, src_dir):
    got = jobs.approx_top_products_job(spark, src_dir).toPandas().set_index("product_id")
    items = pd.read_parquet(f"{src_dir}/order_items.parquet")
    counts = items.product_id.value_counts()
    n = len(items)
    heavy = set(counts[counts >= 0.005 * n].index)
    light = set(counts[counts < 0.004 * n].index)
    assert heavy <= set(got.index)
    assert not (light & set(got.index))
    for pid, row in got.iterrows():
        assert abs(row.approx_lines - counts[pid]) <= 0.01 * counts[pid]
        assert row.share_pct == pytest.approx(100 * row.approx_lines / n)


def test_stratified_sample_is_reproducible_and_within_bounds(spark, src_dir):
    a = jobs.stratified_order_sample_job(spark, src_dir).toPandas()
    b = jobs.stratified_order_sample_job(spark, src_dir).toPandas()
    assert_same_rows(a, b)
    orders = pd.read_parquet(f"{src_dir}/shop_orders.parquet")
    delivered = (orders.order_status == "delivered").sum()
    kept = (a.order_status == "delivered").sum()
    assert abs(kept - 0.1 * delivered) <= 4 * math.sqrt(delivered * 0.1 * 0.9)
    others = orders[orders.order_status != "delivered"]
    assert set(others.order_id) <= set(a.order_id)
    assert a.order_id.is_unique


def test_city_variants_against_python(spark, src_dir):
    got = jobs.geolocation_city_variants_job(spark, src_dir).toPandas()
    geo = pd.read_parquet(f"{src_dir}/geolocation.parquet").dropna(
        subset=["geolocation_zip_code_prefix", "geolocation_city"])
    geo["norm"] = geo.geolocation_city.map(normalize_place)
    rows = []
    for (z, norm), grp in geo.groupby(["geolocation_zip_code_prefix", "norm"]):
        vc = grp.geolocation_city.value_counts()
        top = sorted(vc.index, key=lambda s: (-vc[s], s))[0]
        rows.append((z, norm, len(grp), len(vc), top))
    want = pd.DataFrame(rows, columns=list(got.columns))
    assert_same_rows(got, want)


def test_normal_form_examples():
    # Made-up spellings of one place: mis-decoded UTF-8, accents, case and spacing.
    for spelling in ("sÃ£o paulo", "São Paulo", "  sao   paulo ", "SAO PAULO"):
        assert normalize_place(spelling) == "sao paulo"


def test_build_marts_rerun_replaces_every_table(spark, src_dir):
    target = tempfile.mkdtemp(prefix="marts-")
    src = read_sources(spark, src_dir)
    first = {r["table"]: r["rows"] for r in marts.build_marts(spark, src, target).collect()}
    snapshot = read_table(spark, target, "fact_orders").toPandas()
    second = {r["table"]: r["rows"] for r in marts.build_marts(spark, src, target).collect()}
    assert first == second
    assert first["dim_date"] == 1096
    assert first["fact_order_items"] == src["order_items"].count()
    assert first["dim_products"] == src["products"].count()
    assert_same_rows(read_table(spark, target, "fact_orders").toPandas(), snapshot)


def test_partitioned_export_replaces_only_written_months(spark, src_dir):
    folder = tempfile.mkdtemp(prefix="export-")
    fact = jobs._fact(spark, src_dir)
    export.export_by_month(fact, folder)
    month = F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit("unknown"))
    want = fact.withColumn("year_month", month).toPandas()
    exported = lambda: (spark.read.option("basePath", folder).parquet(folder)
                        .withColumn("year_month", month).select(*want.columns).toPandas())
    assert_same_rows(exported(), want)
    counts = export.rows_per_partition(spark, folder).toPandas()
    assert dict(zip(counts.year_month, counts["rows"])) == want.year_month.value_counts().to_dict()

    january = want[want.year_month == "2017-01"].order_id.sort_values().head(3)
    export.export_by_month(fact.where(F.col("order_id").isin(*january)), folder)
    assert_same_rows(exported(), want[(want.year_month != "2017-01") | want.order_id.isin(january)])
