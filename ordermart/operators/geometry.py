"""Outlier-robust zip points: the geometric median of each prefix's raw coordinates.

Raw rows are first collapsed to distinct (prefix, lat, lng) points with a multiplicity, so repeated
rows cost nothing extra and a hot prefix is reduced map-side.  All prefixes are then solved together,
large or small, in a few passes over these points.  A pass only adds up sums per prefix, with
partial aggregation, and a small table of estimates moves on.

The sum of distances is smooth except at the data points, and a median often lies at one or very near
to it.  So an estimate is kept as an offset from a data point, its anchor.  The distance to the anchor
enters each step exactly and that to all other points by slope and curvature; the minimum of both
together is the next estimate.  It ends when the sum is proven close enough to the smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.geo import haversine_km

#: Share by which a result's sum of distances may exceed the smallest one.
CLOSE_ENOUGH = 5e-10
#: Steps are tried with the true curvature, with one that it can't exceed, and with mixtures: few points
#: almost on a line bend so little that the first step goes too far and the last one hardly moves.
CAUTION = (0.0, 0.003, 0.03, 0.2, 1.0)
ROUNDING = 4 * np.finfo(float).eps
ESTIMATE = "zip string, ax double, ay double, ox double, oy double, before double"


def weighted_points(geo: DataFrame) -> DataFrame:
    """Distinct (prefix, x=lat, y=lng) points with multiplicity ``c``.

    Rows without a prefix or with a coordinate that is NULL, NaN or infinite are left out.
    """
    finite = [F.abs(F.col(c)) < float("inf") for c in ("geolocation_lat", "geolocation_lng")]
    return (geo.where(F.col("geolocation_zip_code_prefix").isNotNull() & finite[0] & finite[1])
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip"),
                     F.col("geolocation_lat").alias("x"), F.col("geolocation_lng").alias("y"))
            .agg(F.count(F.lit(1)).alias("c")))


def sums_at(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Slope, curvature and sum of distances at each estimate: anchor (ax, ay) plus offset (ox, oy).

    The anchor itself is left out of slope and curvature; ``weight`` is its multiplicity.  (nx, ny) is
    the nearest other point, at distance ``near``.
    """
    dx, dy = F.col("ax") - F.col("x") + F.col("ox"), F.col("ay") - F.col("y") + F.col("oy")
    anchored = (F.col("x") == F.col("ax")) & (F.col("y") == F.col("ay"))
    other = (points.join(estimates, "zip").withColumns({"dx": dx, "dy": dy, "anchored": anchored})
             .withColumn("d", F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")))
             .withColumn("w", F.when(~F.col("anchored") & (F.col("d") > 0), F.col("c") / F.col("d")))
             .withColumn("away", F.when(~F.col("anchored"), F.col("d"))))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    ux, uy, w = F.try_divide("dx", "d"), F.try_divide("dy", "d"), F.col("w")
    return other.groupBy("zip", "ax", "ay", "ox", "oy", "before").agg(
        total(F.when(F.col("anchored"), F.col("c").cast("double"))).alias("weight"),
        total(w * F.col("dx")).alias("gx"), total(w * F.col("dy")).alias("gy"), total(w).alias("pull"),
        total(w * uy * uy).alias("hxx"), total(-w * ux * uy).alias("hxy"), total(w * ux * ux).alias("hyy"),
        total(F.col("c") * F.col("d")).alias("total"), F.max("d").alias("far"),
        F.min("away").alias("near"), F.min_by("x", "away").alias("nx"), F.min_by("y", "away").alias("ny"))


def step_from(offset: np.ndarray, slope: np.ndarray, curvature: np.ndarray,
              weight: np.ndarray) -> np.ndarray:
    """The offset s with the smallest slope.(s - offset) + curvature/2 (s - offset)^2 + weight |s|.

    One row per prefix.  Along the axes of the curvature the length of s is the root of a falling
    function, found by halving.
    """
    bend, axes = np.linalg.eigh(curvature)
    bend = np.maximum(bend, 1e-9 * np.maximum(bend[:, 1:], 1e-300))
    turned = lambda v: np.einsum("nij,ni->nj", axes, v)
    b = bend * turned(offset) - turned(slope)
    excess = np.maximum(np.linalg.norm(b, axis=1) - weight, 0)
    low, high = excess / bend[:, 1], excess / bend[:, 0]
    for _ in range(100):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            longer = ((b / (bend * middle[:, None] + weight[:, None])) ** 2).sum(1) > 1
        low, high = np.where(longer, middle, low), np.where(longer, high, middle)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(high[:, None] > 0, b / (bend + (weight / high)[:, None]), 0.0)
    return np.einsum("nij,nj->ni", axes, s)


def best_estimates(sums: DataFrame) -> DataFrame:
    """One row of ``sums_at`` per prefix: a finished estimate if there is one, else the smallest sum.

    ``done`` says that its sum of distances is proven close enough to the smallest one, or no longer
    falls.  ``rival`` says that another point than the anchor is nearest.
    """
    size = lambda x, y: F.sqrt(x * x + y * y)
    length = size(F.col("ox"), F.col("oy"))
    # At the anchor its weight holds the estimate back; elsewhere it pulls like any other point.
    pulled = [F.col(g) + F.try_divide(F.col("weight") * F.col(o), length)
              for g, o in (("gx", "ox"), ("gy", "oy"))]
    drift = (F.when(length > 0, size(*pulled))
             .otherwise(F.greatest(size(F.col("gx"), F.col("gy")) - F.col("weight"), F.lit(0.0))))
    # The median lies among the points, so the sum can't fall by more than drift times distance.
    open_ = drift * F.col("far") > CLOSE_ENOUGH * F.col("total")
    first = [open_.alias("open"), F.col("total"), length.alias("length")]
    rest = [F.col(c) for c in sums.columns if c not in ("zip", "total")]
    best = sums.groupBy("zip").agg(F.min(F.struct(*first, *rest)).alias("b")).select("zip", "b.*")
    rival = F.coalesce(F.col("near") < F.col("length"), F.lit(False))
    stuck = ~rival & (F.col("total") >= F.col("before") * (1 - ROUNDING))
    return best.withColumns({"rival": rival, "done": ~F.col("open") | stuck})


def next_estimates(best: pd.DataFrame) -> pd.DataFrame:
    """Where to look next: the nearest point, and where slope and curvature lead.

    If the anchor isn't the nearest point, the same estimate is looked at again from that one.
    """
    at = lambda rows, ax, ay, ox, oy, before: pd.DataFrame(
        {"zip": rows.zip, "ax": ax, "ay": ay, "ox": ox, "oy": oy, "before": before})
    again, moved = best[best.rival], best[~best.rival]
    new = [at(best, best.nx, best.ny, 0.0, 0.0, best.total),
           at(again, again.nx, again.ny, again.ax - again.nx + again.ox,
              again.ay - again.ny + again.oy, np.inf)]
    offset, slope = moved[["ox", "oy"]].to_numpy(), moved[["gx", "gy"]].to_numpy()
    bend = moved[["hxx", "hxy", "hxy", "hyy"]].to_numpy().reshape(-1, 2, 2)
    safe = moved.pull.to_numpy()[:, None, None] * np.eye(2)  # the true sum never bends more
    for caution in CAUTION:
        s = step_from(offset, slope, (1 - caution) * bend + caution * safe, moved.weight.to_numpy())
        new.append(at(moved, moved.ax, moved.ay, s[:, 0], s[:, 1], moved.total))
    return pd.concat(new).dropna()


def geometric_median(points: DataFrame, start: DataFrame) -> tuple[DataFrame, int]:
    """Per prefix (zip, median_x, median_y) of the weighted points (zip, x, y, c), and the passes taken.

    ``start`` holds first estimates (zip, mx, my).
    """
    zero, endless = F.lit(0.0), F.lit(float("inf"))
    estimates = start.select("zip", F.col("mx").alias("ax"), F.col("my").alias("ay"),
                             zero.alias("ox"), zero.alias("oy"), endless.alias("before"))

    def advance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(next_estimates, frames)

    finished, passes = None, 0
    while finished is None or not best.where("not done").isEmpty():
        best = best_estimates(sums_at(points, estimates)).checkpoint()
        ready = best.where("done").select("zip", (F.col("ax") + F.col("ox")).alias("median_x"),
                                          (F.col("ay") + F.col("oy")).alias("median_y"))
        finished = ready if finished is None else finished.unionByName(ready)
        estimates, passes = best.where("not done").mapInPandas(advance, ESTIMATE), passes + 1
    return finished, passes


def zip_geometric_median(geo: DataFrame) -> DataFrame:
    """Per zip prefix: row count, plain mean point, geometric median and their distance."""
    points = weighted_points(geo).checkpoint()
    means = points.groupBy("zip").agg(
        F.sum("c").alias("rows"),
        (F.sum(F.col("x") * F.col("c")) / F.sum("c")).alias("mean_lat"),
        (F.sum(F.col("y") * F.col("c")) / F.sum("c")).alias("mean_lng"))
    start = means.select("zip", F.col("mean_lat").alias("mx"), F.col("mean_lng").alias("my"))
    median, _ = geometric_median(points, start)
    return means.join(median, "zip").select(
        F.col("zip").alias("zip_code_prefix"), F.col("rows").cast("long"), "mean_lat", "mean_lng",
        F.col("median_x").alias("median_lat"), F.col("median_y").alias("median_lng"),
        haversine_km("mean_lat", "mean_lng", "median_x", "median_y").alias("shift_km"))
