"""Whitening against plain numpy on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ordermart.llm import whitening

SCHEMA = "vec_id long, x array<bigint>, component string"


def made_up_rows(length: int = 5) -> list[tuple]:
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(length, length)) * 20
    rows = [(i, [int(v) + 1000 for v in rng.normal(size=length) @ spread]) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(90)] + [(7, rows[7][1])]  # one very common vector
    return rows + [(200, None), (201, []), (202, [1, None, 3, 4, 5]), (203, [1, 2])]


@pytest.mark.parametrize("weighted", [True, False])
def test_matches_plain_numpy(spark, weighted):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = whitening.whiten(df, "vec_id", "x", 3, weighted).collect()

    kept = [(i, x) for i, x in rows if x and len(x) == 5 and None not in x]
    fit = [x for _, x in kept] if weighted else [list(x) for x in {tuple(x) for _, x in kept}]
    fit_array, n = np.asarray(fit, float), len(fit)
    mean = fit_array.mean(0)
    variance, axes = np.linalg.eigh((fit_array - mean).T @ (fit_array - mean) / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    sums = [sum(c) for c in zip(*fit)]

    expected = sorted((i, k + 1) for i, _ in kept for k in range(3))
    assert sorted((r.vec_id, r.component) for r in got) == expected
    vectors = dict(kept)
    signs = {}
    for r in got:
        x, k = vectors[r.vec_id], r.component - 1
        value = (np.asarray(x, float) - mean) @ axes[:, k] / np.sqrt(variance[k])
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-9)
        if abs(value) > 1e-6:
            assert signs.setdefault(k, np.sign(r.whitened * value)) == np.sign(r.whitened * value)
        assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        assert r.n == n
        assert r.explained == pytest.approx(variance[k] / variance.sum())
        assert r.identity_error < 1e-9


def test_nothing_to_whiten(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitening.whiten(empty, "vec_id", "x", 3).collect() == []
    equal = spark.createDataFrame([(i, [4, 5], "") for i in range(3)], SCHEMA)
    assert whitening.whiten(equal, "vec_id", "x", 3).collect() == []


def test_components_without_variance_are_left_out(spark):
    flat = spark.createDataFrame([(i, [i, 2 * i, 9], "") for i in range(10)], SCHEMA)
    assert {r.component for r in whitening.whiten(flat, "vec_id", "x", 3).collect()} == {1}


def test_deviation_beyond_a_long_is_null(spark):
    far = spark.createDataFrame([(0, [0, 1], ""), (1, [1 << 40, 2], "")], SCHEMA)
    assert {r.deviation for r in whitening.whiten(far, "vec_id", "x", 1).collect()} == {None}


def test_vectors_with_missing_or_infinite_entries_are_not_finite(spark):
    rows = spark.createDataFrame(
        [([1.5, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf"), 1.0],)],
        "e array<float>")
    assert [r[0] for r in rows.select(whitening.finite_vector("e")).collect()] == [
        [1.5, 2.0], None, None, None, None]
