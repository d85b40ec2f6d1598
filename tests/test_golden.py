"""A small hand-built order history with known answers for the facts, dimensions and reports.

All rows are made up for the test: six orders in 2017 that exercise sub-hour and
out-of-order stages, a canceled order without lines, a contradictory order, an unknown
customer, a delivery on the due day and a canceled order that still has a delivery time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordermart.operators import dimensions as dims
from ordermart.operators.facts import contradictory_orders, fact_order_items, fact_orders, orphan_items
from ordermart.operators.monthly import agg_order_monthly, mom_revenue_growth
from ordermart.operators.sales import orders_for_slices
from ordermart.schemas import SOURCE_SCHEMAS


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.strptime(f"2017-{s}", "%Y-%m-%d %H:%M")


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def src(spark):
    def frame(name, rows):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[name])

    orders = frame("shop_orders", [
        ("o1", "c1", "delivered", ts("01-10 10:30"), ts("01-10 11:10"), ts("01-12 11:40"),
         ts("01-15 09:00"), ts("01-22 00:00")),
        ("o2", "c2", "delivered", ts("01-20 08:00"), ts("01-21 10:00"), ts("01-21 07:00"),
         ts("02-03 20:00"), ts("01-30 00:00")),
        ("o3", "c3", "canceled", ts("01-25 12:00"), None, None, None, ts("02-10 00:00")),
        ("o4", "c4", "delivered", ts("02-01 09:00"), ts("02-01 12:00"), ts("02-02 12:00"),
         None, ts("02-15 00:00")),
        ("o5", "c9", "delivered", ts("03-01 00:00"), ts("03-01 01:00"), ts("03-02 01:00"),
         ts("03-10 23:59"), ts("03-10 00:00")),
        ("o6", "c6", "canceled", ts("03-05 00:00"), ts("03-05 02:00"), ts("03-06 02:00"),
         ts("03-08 02:00"), ts("03-07 00:00")),
    ])
    customers = frame("order_customers", [
        ("c1", "u1", "01001", "alpha", "AA"), ("c2", "u1", "01002", "beta", "BB"),
        ("c3", "u2", "02001", "gamma", "CC"), ("c4", "u3", "03001", "delta", "DD"),
        ("c5", "u4", "04001", "epsilon", "EE"), ("c6", "u2", "02001", "gamma", "CC"),
    ])
    lim = ts("01-01 00:00")
    items = frame("order_items", [
        ("o1", 1, "p1", "s1", lim, money(100), money(10)),
        ("o1", 2, "p1", "s1", lim, money(100), money(10)),
        ("o1", 3, "p2", "s2", lim, money(50), money(5)),
        ("o2", 1, "p3", "s1", lim, money(20), money(4)),
        ("o4", 1, "p1", "s2", lim, money(30), money(3)),
        ("o5", 1, "p9", "s9", lim, money(40), None),
        ("o5", 2, "p2", "s2", lim, money(10), money(1)),
        ("o6", 1, "p2", "s1", lim, money(60), money(6)),
    ])
    payments = frame("order_payments", [
        ("o1", 1, "voucher", 1, money(25)), ("o1", 2, "credit_card", 3, money(200)),
        ("o1", 3, "voucher", 1, money(50)), ("o2", 1, "bank_slip", 1, money(24)),
        ("o3", 1, None, 1, money(15)),
    ])
    reviews = frame("order_reviews", [
        ("r1", "o1", 5, None, None, None, None), ("r2", "o1", 4, None, None, None, None),
        ("r3", "o2", 1, None, None, None, None), ("r4", "o5", None, None, None, None, None),
    ])
    products = frame("products", [
        ("p1", "livros", None, None, None, 500.0, 20.0, 10.0, 5.0),
        ("p2", "jogos", None, None, None, 300.0, 10.0, None, 5.0),
        ("p3", None, None, None, None, None, 2.0, 3.0, 4.0),
    ])
    names = frame("category_names", [("livros", "books")])
    sellers = frame("sellers", [("s1", "05001", "zeta", "AA"), ("s2", "05002", "eta", "BB")])
    geo = frame("geolocation", [
        ("01001", -10.0, -40.0, "alpha", "AA"), ("01001", -10.0, -40.0, "alpha", "AA"),
        ("01001", -13.0, -43.0, "alfa", "AA"), ("02001", -20.0, -50.0, "gamma", "CC"),
    ])
    return dict(shop_orders=orders, order_customers=customers, order_items=items,
                order_payments=payments, order_reviews=reviews, products=products,
                category_names=names, sellers=sellers, geolocation=geo)


@pytest.fixture(scope="module")
def fact(src):
    return fact_orders(src["shop_orders"], src["order_customers"], src["order_reviews"],
                       src["order_payments"], src["order_items"])


def by_id(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_fact_delivery_measures(fact):
    rows = by_id(fact, "order_id")
    assert set(rows) == {"o1", "o2", "o3", "o5", "o6"}
    want = {  # actual days, promised, delay, is_late, bucket, stage hours, total hours
        "o1": (5, 12, -7, 0, "1_early_7plus_days", None, 48, 69, 118),
        "o2": (14, 10, 4, 1, "5_late_4to14_days", 26, None, 325, 348),
        "o3": (None, 16, None, 0, "not_delivered", None, None, None, None),
        "o5": (9, 9, 0, 0, "3_on_time", 1, 24, 214, 239),
        "o6": (None, 2, None, 0, "not_delivered", 2, 24, 48, 74),
    }
    cols = ("days_to_deliver_actual", "days_promised", "delay_days", "is_late", "delay_bucket",
            "approve_stage_hours", "carrier_handoff_stage_hours", "shipping_stage_hours",
            "total_delivery_hours")
    for oid, values in want.items():
        assert tuple(rows[oid][c] for c in cols) == values, oid
    assert rows["o5"]["customer_unique_id"] is None


def test_fact_child_rollups(fact):
    rows = by_id(fact, "order_id")
    want = {
        "o1": (4.5, 2, 275.0, 3, 3, "credit_card,voucher", 3, 2, 2, 250.0, 25.0, 275.0),
        "o2": (1.0, 1, 24.0, 1, 1, "bank_slip", 1, 1, 1, 20.0, 4.0, 24.0),
        "o3": (None, None, 15.0, 1, 1, None, None, None, None, None, None, None),
        "o5": (None, 1, None, None, None, None, 2, 2, 2, 50.0, 1.0, 11.0),
        "o6": (None, None, None, None, None, None, 1, 1, 1, 60.0, 6.0, 66.0),
    }
    cols = ("avg_review_score", "review_count", "total_payment_value", "payment_count",
            "max_installments", "payment_types", "item_count", "unique_product_count",
            "unique_seller_count", "total_items_price", "total_freight", "total_order_value")
    for oid, values in want.items():
        assert tuple(rows[oid][c] for c in cols) == values, oid


def test_quarantine_and_orphans(src, fact):
    q = contradictory_orders(src["shop_orders"]).collect()
    assert [(r["order_id"], r["reason"]) for r in q] == [("o4", "delivered_without_time")]
    orphans = orphan_items(src["order_items"], src["shop_orders"]).collect()
    assert [(r["order_id"], r["order_item_id"], r["reason"]) for r in orphans] == [
        ("o4", 1, "order_dropped")]
    lines = fact_order_items(src["order_items"], src["products"], src["category_names"],
                             src["sellers"])
    total_lines = sum(r["total_item_value"] or 0 for r in lines.collect())
    total_orders = sum(r["total_order_value"] or 0 for r in fact.collect())
    total_orphans = sum(r["total_item_value"] or 0 for r in orphans)
    assert float(total_lines) == pytest.approx(total_orders + float(total_orphans))


def test_dim_customers(src):
    d = by_id(dims.dim_customers(src["order_customers"], src["shop_orders"], src["order_items"]),
              "customer_unique_id")
    assert (d["u1"]["total_orders"], d["u1"]["lifetime_value"], d["u1"]["is_repeat_customer"]) == (2, 299.0, 1)
    assert d["u1"]["customer_zip_code_prefix"] in ("01001", "01002")
    assert (d["u2"]["total_orders"], d["u2"]["lifetime_value"]) == (2, 66.0)
    assert (d["u3"]["total_orders"], d["u3"]["lifetime_value"], d["u3"]["is_repeat_customer"]) == (1, 33.0, 0)
    assert (d["u4"]["total_orders"], d["u4"]["lifetime_value"], d["u4"]["first_order_date"]) == (0, None, None)
    assert d["u2"]["first_order_date"] == dt.date(2017, 1, 25)
    assert d["u2"]["last_order_date"] == dt.date(2017, 3, 5)


def test_dim_products_and_geolocation(src):
    p = by_id(dims.dim_products(src["products"], src["category_names"]), "product_id")
    assert (p["p1"]["product_category"], p["p1"]["product_volume_cm3"]) == ("books", 1000.0)
    assert (p["p2"]["product_category"], p["p2"]["product_volume_cm3"]) == ("jogos", None)
    assert (p["p3"]["product_category"], p["p3"]["product_volume_cm3"]) == ("unknown", 24.0)
    g = by_id(dims.dim_geolocation(src["geolocation"]), "zip_code_prefix")
    assert (g["01001"]["lat"], g["01001"]["lng"]) == (-11.0, -41.0)
    assert g["01001"]["city"] in ("alpha", "alfa")
    cal = dims.dim_date(src["shop_orders"].sparkSession)
    assert cal.count() == 1096
    assert cal.where("is_weekend").count() == 314


def test_calendar_edge_days(spark):
    cal = by_id(dims.dim_date(spark), "date")
    want = {dt.date(2016, 1, 1): (0, 6, "Friday", False), dt.date(2016, 1, 3): (1, 1, "Sunday", True),
            dt.date(2016, 2, 29): (9, 2, "Monday", False), dt.date(2017, 12, 31): (53, 1, "Sunday", True),
            dt.date(2018, 12, 31): (52, 2, "Monday", False)}
    for day, values in want.items():
        r = cal[day]
        assert (r["week_of_year"], r["day_of_week"], r["day_name"], r["is_weekend"]) == values
    assert dims.dim_date(spark, dt.date(2018, 1, 2), dt.date(2018, 1, 1)).count() == 0


def test_monthly_and_growth(fact, spark):
    monthly = agg_order_monthly(fact).collect()
    jan, mar = monthly
    assert (jan["year_month"], jan["total_orders"], jan["delivered_orders"], jan["canceled_orders"],
            jan["gmv"], jan["avg_order_value"], jan["on_time_pct"], jan["avg_review"],
            jan["unique_customers"]) == ("2017-01", 3, 2, 1, 299.0, 149.5, 50.0, 2.75, 2)
    assert (mar["total_orders"], mar["gmv"], mar["avg_order_value"], mar["on_time_pct"],
            mar["avg_review"], mar["unique_customers"]) == (2, 77.0, 38.5, 100.0, None, 1)
    growth = mom_revenue_growth(spark.createDataFrame(monthly)).collect()
    assert [r["growth_status"] for r in growth] == ["no_prior_month", "gap_in_months"]


def test_growth_guards(spark):
    rows = [("2020-09", dt.date(2020, 9, 1), 5, 400.0), ("2020-10", dt.date(2020, 10, 1), 300, 30000.0),
            ("2020-12", dt.date(2020, 12, 1), 1, 20.0), ("2021-01", dt.date(2021, 1, 1), 100, 10000.0),
            ("2021-02", dt.date(2021, 2, 1), 150, 12345.67), ("2021-03", dt.date(2021, 3, 1), 120, 0.0),
            ("2021-04", dt.date(2021, 4, 1), 100, 500.0), ("2021-05", dt.date(2021, 5, 1), 99, 600.0)]
    monthly = spark.createDataFrame(rows, "year_month string, month_start date, total_orders bigint, gmv double")
    got = [(r["growth_status"], r["gmv_mom_growth_pct"], r["orders_mom_growth_pct"], r["gmv_mom_change"])
           for r in mom_revenue_growth(monthly).collect()]
    assert got == [("no_prior_month", None, None, None),
                   ("below_100_order_floor", None, None, None),
                   ("gap_in_months", None, None, None),
                   ("below_100_order_floor", None, None, None),
                   ("calculated", 23.46, 50.0, 2345.67),
                   ("calculated", -100.0, -20.0, -12345.67),
                   ("calculated", None, -16.67, 500.0),
                   ("below_100_order_floor", None, None, None)]
    label = mom_revenue_growth(monthly, min_orders=10).collect()[3]["growth_status"]
    assert label == "below_10_order_floor"


def test_an_order_with_several_lines_of_a_seller_counts_once(spark, src):
    order = fact_orders(src["shop_orders"], None, src["order_reviews"], src["order_payments"],
                        src["order_items"])
    third = src["order_items"].where("order_id = 'o1' and order_item_id = 2").replace(2, 9, ["order_item_id"])
    items = src["order_items"].unionByName(third)  # now three lines of s1 in o1
    of_seller = orders_for_slices(items, order, "seller", "s1").collect()
    assert {(r.order_id, r.slice_lines) for r in of_seller} == {("o1", 3), ("o2", 1), ("o6", 1)}
    assert len(of_seller) == 3
    of_product = orders_for_slices(items, order, "product", "p2").collect()
    assert {(r.order_id, r.slice_lines) for r in of_product} == {("o1", 1), ("o5", 1), ("o6", 1)}
