"""Nested order documents against plain pandas."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from frames import data_dir
from ordermart import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_hold_exactly_their_own_rows(spark, folder):
    src = data_dir(folder)
    read = lambda name: pd.read_parquet(f"{src}/{name}.parquet", dtype_backend="pyarrow")
    documents = jobs.order_documents_job(spark, src)
    got = {r.order_id: r for r in documents.collect()}
    orders = read("shop_orders")
    assert len(got) == documents.count() == orders.order_id.nunique()
    people = read("order_customers").drop_duplicates("customer_id").set_index("customer_id")
    for row in orders.itertuples():
        person = got[row.order_id].customer
        known = row.customer_id in people.index
        assert (person.customer_unique_id if person else None) == (
            people.loc[row.customer_id].customer_unique_id if known else None)
    for name, by, value in (("items", "order_item_id", "price"), ("payments", "payment_sequential", "payment_value"),
                            ("reviews", "review_id", "review_comment_message")):
        rows = read(f"order_{name}").drop_duplicates(["order_id", by]).sort_values(["order_id", by])
        rows = rows[rows.order_id.isin(set(orders.order_id))]
        want = {i: [(k, None if pd.isna(v) else v) for k, v in zip(g[by], g[value])]
                for i, g in rows.groupby("order_id")}
        assert {i: [(c[by], c[value]) for c in r[name]] for i, r in got.items()} == {
            i: want.get(i, []) for i in got}


def test_one_json_document_per_order(spark):
    documents = jobs.order_documents_job(spark, data_dir("sf0.001"))
    folder = documents.inputFiles()[0].rsplit("/documents/", 1)[0]
    lines = [json.loads(r.value) for r in spark.read.text(f"{folder}/json").collect()]
    assert len(lines) == documents.count()
    assert {"order_id", "customer", "items", "payments", "reviews"} <= set(lines[0])
