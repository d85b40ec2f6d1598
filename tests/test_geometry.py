"""Geometric median per zip prefix, checked against an independent brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from frames import data_dir
from ordermart.operators.geometry import geometric_median, weighted_points, zip_geometric_median


def objective(points, m):
    return float(np.sqrt(((points - m) ** 2).sum(1)).sum())


def brute_force_minimum(points):
    """Coarse-to-fine grid search around the data, plus every data point."""
    best = min(objective(points, p) for p in points)
    lo, hi = points.min(0), points.max(0)
    for _ in range(40):
        xs = np.linspace(lo[0], hi[0], 21)
        ys = np.linspace(lo[1], hi[1], 21)
        grid = np.array([(x, y) for x in xs for y in ys])
        vals = [objective(points, g) for g in grid]
        k = int(np.argmin(vals))
        best = min(best, vals[k])
        span = (hi - lo) / 10
        lo, hi = grid[k] - span, grid[k] + span
    return best


def medians(spark, sets):
    """Medians of made-up weighted point sets by name, and the passes they took together."""
    frame = pd.DataFrame([(name, x, y, int(c)) for name, (pts, w) in sets.items()
                          for (x, y), c in zip(pts, w)], columns=["zip", "x", "y", "c"])
    points = spark.createDataFrame(frame, "zip string, x double, y double, c long").checkpoint()
    start = points.groupBy("zip").agg((F.sum(F.col("x") * F.col("c")) / F.sum("c")).alias("mx"),
                                      (F.sum(F.col("y") * F.col("c")) / F.sum("c")).alias("my"))
    found, passes = geometric_median(points, start)
    return {r.zip: np.array([r.median_x, r.median_y]) for r in found.collect()}, passes


def test_made_up_shapes(spark):
    # A vertex that is the median, triangles with corners just under and over 120 degrees, repeated
    # points, a single point, points on a line (with an even and an odd number), far outliers.
    rng = np.random.default_rng(4)
    sets = {
        "vertex": (np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]), np.ones(4)),
        "under": (np.array([[0.0, 0.0], [1.0, 0.0], [0.5, 0.2887]]), np.ones(3)),
        "over": (np.array([[0.0, 0.0], [1.0, 0.0], [0.5, 0.288]]), np.ones(3)),
        "repeated": (np.array([[2.0, 2.0], [3.0, 5.0], [9.0, 1.0]]), np.array([5.0, 1.0, 1.0])),
        "single": (np.array([[0.1, 4.7]]), np.array([3.0])),
        "even line": (np.array([[float(i), 2.0 * i] for i in range(8)]), np.ones(8)),
        "odd line": (np.array([[i * 0.1, 1.0] for i in range(31)]), np.ones(31)),
        "outlier": (np.vstack([rng.normal(size=(40, 2)), [[500.0, -900.0]]]), np.ones(41)),
    }
    got, _ = medians(spark, sets)
    assert set(got) == set(sets)
    for name, (pts, w) in sets.items():
        expanded = np.repeat(pts, w.astype(int), axis=0)
        assert objective(expanded, got[name]) <= (1 + 1e-9) * brute_force_minimum(expanded) + 1e-9, name
    assert tuple(got["single"]) == (0.1, 4.7)
    assert tuple(got["over"]) == (0.5, 0.288)


def test_large_sets_with_a_median_very_near_a_point_end_soon(spark):
    # Made-up: the pull of all other points exceeds what one more point can hold by very little, so
    # the median lies between 1e-3 and 1e-9 from that point.
    rng = np.random.default_rng(5)
    sets, near = {}, {}
    for excess in (1e-1, 1e-4, 1e-7):
        pts = rng.normal(size=(20_000, 2))
        centre = pts.mean(0)
        for _ in range(60):  # a place where the others pull with a force of 1 + excess
            diff = pts - centre
            d = np.sqrt((diff ** 2).sum(1))
            pull = (diff / d[:, None]).sum(0)
            wanted = pull / np.linalg.norm(pull) * (1 + excess)
            bend = np.eye(2) * (1 / d).sum() - np.einsum("ni,nj,n->ij", diff, diff, d ** -3)
            centre = centre + np.linalg.solve(bend, pull - wanted)
        name = f"{excess}"
        sets[name], near[name] = (np.vstack([pts, centre]), np.ones(20_001)), centre
    got, passes = medians(spark, sets)
    assert passes <= 20
    for name, (pts, _) in sets.items():
        # Descend from the answer itself: no nearby place is better by more than allowed.
        step = np.linalg.norm(got[name] - near[name]) + 1e-9
        ring = [got[name] + step * f * np.array([np.cos(t), np.sin(t)])
                for f in (0.1, 0.5, 1, 2, 10) for t in np.linspace(0, 2 * np.pi, 24)]
        best = min(objective(pts, m) for m in [near[name], *ring])
        assert objective(pts, got[name]) <= (1 + 1e-9) * best


def test_zip_medians_meet_tolerance(spark):
    geo = spark.read.parquet(f"{data_dir('sf0.001')}/geolocation.parquet")
    got = zip_geometric_median(geo).toPandas()
    raw = geo.toPandas().dropna(subset=["geolocation_zip_code_prefix", "geolocation_lat",
                                        "geolocation_lng"])
    assert sorted(got.zip_code_prefix) == sorted(set(raw.geolocation_zip_code_prefix))
    for zip_code, grp in raw.groupby("geolocation_zip_code_prefix"):
        pts = grp[["geolocation_lat", "geolocation_lng"]].to_numpy()
        row = got[got.zip_code_prefix == zip_code].iloc[0]
        assert row["rows"] == len(pts)
        assert row["mean_lat"] == pytest.approx(pts[:, 0].mean())
        value = objective(pts, np.array([row["median_lat"], row["median_lng"]]))
        assert value <= (1 + 1e-9) * brute_force_minimum(pts) + 1e-9
        if len(np.unique(pts, axis=0)) == 1:
            assert (row["median_lat"], row["median_lng"]) == tuple(pts[0])


def test_points_without_finite_coordinates_are_left_out(spark):
    rows = [("a", 1.0, 2.0), ("a", 1.0, 2.0), ("a", float("nan"), 2.0), ("a", 1.0, float("-inf")),
            ("a", None, 2.0), (None, 1.0, 2.0)]
    geo = spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat double, "
                                      "geolocation_lng double")
    assert [tuple(r) for r in weighted_points(geo).collect()] == [("a", 1.0, 2.0, 2)]
