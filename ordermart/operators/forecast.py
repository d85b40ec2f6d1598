"""Weekly order forecasts per customer state, by exponential smoothing.

Spark counts orders per state and week; each state's series is then at most as long as the calendar
and is smoothed in one small numpy loop.  Level and trend follow the recent weeks, and the trend
fades out with the horizon.  From two full years of history on, each week of the year also gets a
seasonal factor, found over all states together because single states have few orders a week.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import wall_clock

WEEKS_A_YEAR = 52
#: How strongly level and trend follow each new week, and how the trend fades from week to week.
LEVEL_RATES = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4)
TREND_RATES = (0.0, 0.05, 0.1)
FADE = 0.9


def seasonal_factors(counts: np.ndarray) -> np.ndarray:
    """A factor for each of the 52 weeks up to the last one and again; ones for under two years.

    Each week is compared with the mean of the year around it, so growth isn't taken for a season.
    """
    factors = np.ones(WEEKS_A_YEAR)
    if len(counts) < 2 * WEEKS_A_YEAR:
        return factors
    sums = np.concatenate([[0.0], np.cumsum(counts)])
    middle = np.arange(WEEKS_A_YEAR // 2, len(counts) - WEEKS_A_YEAR // 2 + 1)
    year = (sums[middle + WEEKS_A_YEAR // 2] - sums[middle - WEEKS_A_YEAR // 2]) / WEEKS_A_YEAR
    middle, year = middle[middle < len(counts)], year[middle < len(counts)]
    place = (middle - len(counts)) % WEEKS_A_YEAR
    ratio = np.where(year > 0, counts[middle] / np.where(year > 0, year, 1), 1.0)
    factors = np.bincount(place, ratio, WEEKS_A_YEAR) / np.bincount(place, minlength=WEEKS_A_YEAR)
    return np.maximum(factors / factors.mean(), 0.05)


def smooth(counts: np.ndarray, level_rate: float, trend_rate: float) -> tuple[float, float, float]:
    """Level and trend after the last week, and the squared error of the week-ahead forecasts."""
    level, trend, error = float(counts[:4].mean()), 0.0, 0.0
    for value in counts:
        expected = level + FADE * trend
        error += (value - expected) ** 2
        new = expected + level_rate * (value - expected)
        trend = FADE * trend + trend_rate * (new - level - FADE * trend)
        level = new
    return level, trend, error


def forecast(counts: np.ndarray, factors: np.ndarray, weeks: int) -> np.ndarray:
    """The next ``weeks`` values of a weekly series, never negative."""
    place = np.arange(-len(counts), weeks) % WEEKS_A_YEAR
    plain = counts / factors[place[:len(counts)]]
    level, trend, _ = min((smooth(plain, a, b) for a, b in product(LEVEL_RATES, TREND_RATES)),
                          key=lambda found: found[2])
    ahead = level + trend * np.cumsum(FADE ** np.arange(1, weeks + 1))
    return np.maximum(ahead, 0.0) * factors[place[len(counts):]]


def weekly_order_forecast(orders: DataFrame, customers: DataFrame, start: dt.date,
                          weeks: int = 13) -> DataFrame:
    """Expected orders per customer state for the ``weeks`` seven-day weeks from ``start`` on.

    Learns from all orders purchased before ``start``, whatever their status.  Orders of unknown
    customers form the group of the NULL state.
    """
    back = F.datediff(F.lit(start), F.to_date("order_purchase_timestamp")) - 1
    counts = (orders.where(F.col("order_purchase_timestamp") < wall_clock(
                  dt.datetime.combine(start, dt.time())))
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
              .groupBy("customer_state", F.floor(back / 7).cast("int").alias("weeks_back"))
              .agg(F.count(F.lit(1)).alias("orders")))
    national = counts.groupBy("weeks_back").agg(F.sum("orders").alias("orders")).toPandas()  # by week
    length = int(national.weeks_back.max()) + 1 if len(national) else 0

    def series(rows: pd.DataFrame) -> np.ndarray:
        values = np.zeros(length)
        values[length - 1 - rows.weeks_back.to_numpy()] = rows.orders
        return values

    factors = seasonal_factors(series(national)) if length else None
    dates = [start + dt.timedelta(weeks=i) for i in range(weeks)]

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"customer_state": rows.customer_state.iloc[0], "week_start": dates,
                             "predicted_orders": forecast(series(rows), factors, weeks)})

    return counts.groupBy("customer_state").applyInPandas(
        predict, "customer_state string, week_start date, predicted_orders double")
