"""Weekly forecasts: held-out error on the given orders, and made-up series with a known course."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from frames import data_dir
from ordermart import jobs
from ordermart.operators.forecast import forecast, seasonal_factors, weekly_order_forecast

START, WEEKS = dt.date(2018, 5, 1), 13


@pytest.mark.parametrize("folder, share", [("sf0.01", 0.95), ("sf0.1", 0.6)])
def test_beats_the_mean_of_all_weeks(spark, folder, share):
    src = data_dir(folder)
    got = jobs.weekly_order_forecast_job(spark, src).toPandas()
    orders = pd.read_parquet(f"{src}/shop_orders.parquet").dropna(subset="order_purchase_timestamp")
    orders = orders.merge(pd.read_parquet(f"{src}/order_customers.parquet"), "left", "customer_id")
    days = (orders.order_purchase_timestamp.dt.normalize() - pd.Timestamp(START)).dt.days
    past = orders[days < 0].customer_state.value_counts()
    weeks = -days.min() / 7
    truth = orders.assign(week=days // 7)[days >= 0].groupby(["customer_state", "week"]).size()

    assert len(got) == len(past) * WEEKS and not got.duplicated(["customer_state", "week_start"]).any()
    assert (got.predicted_orders >= 0).all()
    error = simple = 0.0
    for row in got.itertuples():
        true = truth.get((row.customer_state, (row.week_start - START).days // 7), 0)
        error += abs(row.predicted_orders - true)
        simple += abs(past[row.customer_state] / weeks - true)
    assert error <= share * simple


def test_season_and_trend_of_a_known_series():
    week = np.arange(52 * 3 + 13)
    series = 200 * (1 + 0.4 * np.sin(2 * np.pi * week / 52))
    past, future = series[:-13], series[-13:]
    assert np.abs(forecast(past, seasonal_factors(past), 13) / future - 1).max() < 0.1
    assert (seasonal_factors(past[:100]) == 1).all()  # under two years
    assert forecast(np.zeros(5), np.ones(52), 3).tolist() == [0, 0, 0]


def test_orders_of_unknown_customers_form_a_group_and_no_orders_give_no_rows(spark):
    orders = spark.createDataFrame([("c1", dt.datetime(2018, 4, 20)), ("nobody", dt.datetime(2018, 4, 30)),
                                    ("c1", None), ("c1", dt.datetime(2018, 5, 1))],
                                   "customer_id string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([("c1", "SP")], "customer_id string, customer_state string")
    got = weekly_order_forecast(orders, customers, START, 2).collect()
    assert sorted((str(r.customer_state), r.week_start) for r in got) == [
        (s, START + dt.timedelta(weeks=w)) for s in ("None", "SP") for w in (0, 1)]
    assert weekly_order_forecast(orders.limit(0), customers, START).count() == 0
