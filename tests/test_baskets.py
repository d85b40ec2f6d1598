"""Product pairs against a brute-force count."""

from __future__ import annotations

import itertools
import random

import pandas as pd

from frames import assert_same_rows, data_dir
from ordermart.operators.baskets import product_pairs_in_orders
from ordermart.schemas import SOURCE_SCHEMAS


def brute_force(items: pd.DataFrame, min_support: int = 2) -> pd.DataFrame:
    baskets = items.groupby("order_id").product_id.apply(lambda s: sorted(set(s)))
    n = len(baskets)
    per = items.drop_duplicates(["order_id", "product_id"]).product_id.value_counts()
    pairs: dict = {}
    for products in baskets:
        for a, b in itertools.combinations(products, 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    rows = [(a, b, c, per[a], per[b], c / per[a], c * n / (per[a] * per[b]))
            for (a, b), c in pairs.items() if c >= min_support]
    return pd.DataFrame(rows, columns=["product_a", "product_b", "pair_orders", "orders_a",
                                       "orders_b", "confidence_a_to_b", "lift"])


def made_up_items() -> pd.DataFrame:
    # Made-up order lines: many small baskets, two large overlapping baskets, repeated lines.
    rng = random.Random(3)
    rows = []
    for o in range(300):
        for _ in range(rng.randint(1, 4)):
            rows.append((f"o{o:03d}", f"p{rng.randint(0, 30):02d}"))
    for big in ("big1", "big2"):
        for p in range(0, 60, 1 if big == "big1" else 2):
            rows.append((big, f"p{p:02d}"))
            rows.append((big, f"p{p:02d}"))
    return pd.DataFrame(rows, columns=["order_id", "product_id"])


def test_pairs_match_brute_force(spark):
    pdf = made_up_items()
    schema = SOURCE_SCHEMAS["order_items"]
    full = pdf.assign(order_item_id=range(len(pdf)), seller_id="s", shipping_limit_date=None,
                      price=None, freight_value=None)[[f.name for f in schema.fields]]
    items = spark.createDataFrame(full, schema)
    got = product_pairs_in_orders(items).toPandas()
    assert_same_rows(got, brute_force(pdf))


def test_pairs_on_table_data(spark):
    folder = data_dir("sf0.1")
    items = spark.read.parquet(f"{folder}/order_items.parquet")
    got = product_pairs_in_orders(items).toPandas()
    want = brute_force(items.select("order_id", "product_id").toPandas())
    assert_same_rows(got, want)
