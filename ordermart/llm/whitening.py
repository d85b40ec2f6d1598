"""Whitening of whole-number vectors: uncorrelated components of unit variance.

Equal vectors are grouped first, with their number, and all later work is done once for each
distinct vector.  Spark sums the columns, then blocks of centred vectors are multiplied with numpy
inside the tasks and only their small product matrices are added up, so Spark's driver sees one
matrix of the vectors' length, whatever the number of rows.  Rows get the result back by a join on
the vector.  Vectors that many rows share, a bounded number, are joined by a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import stored

#: A vector that holds more than this share of all rows is joined by a broadcast.
FREQUENT_SHARE = 1 / 1000
#: Variance below this share of the largest is rounding, not a component.
LEAST_VARIANCE = 1e-12
#: Vectors that are multiplied at a time.
BLOCK = 4096


def finite_vector(vector: str) -> Column:
    """The vector with entries as DOUBLE, or NULL if it or an entry is NULL, NaN or infinite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    return F.when(F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), entries)


def _column_sums(distinct: DataFrame, weight: Column) -> tuple[list[int], int]:
    """Exact sums of each dimension, and the sum of weights."""
    entries = distinct.select(weight.alias("w"), F.posexplode("x").alias("at", "value"))
    sums = (entries.groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(38,0)") * F.col("w")).alias("s")).orderBy("at").collect())
    total = distinct.agg(F.sum(weight)).first()[0]  # both results have one row per dimension at most
    return [int(r.s) for r in sums], int(total or 0)


def _blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray]]:
    """First row and matrix of each block of vectors."""
    for low in range(0, len(batch), BLOCK):
        rows = batch.column(column).slice(low, BLOCK)
        yield low, rows.flatten().to_numpy().reshape(len(rows), -1)


def covariance(distinct: DataFrame, vector: str, weight: Column, centre: np.ndarray,
               total: int) -> np.ndarray:
    """Weighted covariance of ``vector`` around ``centre``, with divisor ``total``.

    Vectors are centred before they are multiplied.  Each task returns one matrix, and Spark adds
    the matrices up entry by entry.
    """
    size = len(centre)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((size, size))
        for batch in batches:
            weights = batch.column(1).to_numpy()
            for low, x in _blocks(batch, 0):
                centred = x - centre
                product += (centred * weights[low:low + len(x), None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(product.ravel())],
                                         ["at", "value"])

    sums = (distinct.select(vector, weight.cast("double"))
            .mapInArrow(multiply, "at long, value double").groupBy("at").agg(F.sum("value").alias("v")))
    matrix = np.zeros(size * size)
    for row in sums.collect():  # size x size numbers
        matrix[row["at"]] = row["v"]
    return matrix.reshape(size, size) / total


def whiten(vectors: DataFrame, key: str, vector: str, components: int,
           weighted: bool = True) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` per row and component.

    ``vector`` holds whole numbers (arrays of BIGINT).  A distinct vector counts as often as it
    occurs, or once if not ``weighted``; ``n`` is the sum of these weights and S that of the weighted
    vectors.  ``deviation`` is the exact sum of (n x - S)^2 over the dimensions, NULL if it exceeds a
    BIGINT.  ``whitened`` is x - S/n projected on a unit eigenvector of the covariance, over its
    standard deviation; components are numbered from 1 by falling variance.  ``explained`` is the
    component's share of all variance, ``identity_error`` the largest entry by which the covariance
    of the results differs from the identity.

    NULL and empty vectors and those with a NULL entry are left out.  If lengths differ, the vectors
    of the most common length are taken, the longest of these on a tie.  Components without variance
    don't exist, so an empty table, or one where all vectors are equal, gives no rows.  Repeated rows
    give repeated results.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("x")).where(
        F.forall("x", lambda c: c.isNotNull()) & (F.size("x") > 0))
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    lengths = (distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
               .orderBy(F.desc("rows"), F.desc("length")).limit(1).collect())
    kind = dict(vectors.dtypes)[key]
    schema = (f"key {kind}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    length, total_rows = (lengths[0].length, lengths[0]["rows"]) if lengths else (0, 0)
    distinct = distinct.where(F.size("x") == length)
    weight = F.col("copies") if weighted else F.lit(1)
    sums, n = _column_sums(distinct, weight)
    mean = np.asarray([s // n for s in sums], np.float64) + [s % n / n for s in sums] if n else np.zeros(0)
    variance, axes = np.linalg.eigh(covariance(distinct, "x", weight, mean, n)) if n else (mean, mean)
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > LEAST_VARIANCE * max(variance.max(initial=0), 0)]
    if not len(order):
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    projection = axes[:, order] / np.sqrt(variance[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, x in _blocks(batch, 0):
                result = (x - mean) @ projection
                offsets = np.arange(len(x) + 1, dtype=np.int32) * result.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*[column.slice(low, len(x)) for column in batch.columns],
                     pa.array(_deviations(x, sums, n), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(result.ravel()))],
                    ["x", "copies", "deviation", "whitened"])

    results = stored(distinct.select("x", "copies").mapInArrow(
        project, "x array<bigint>, copies long, deviation long, whitened array<double>"), "whitened")
    identity = covariance(results, "whitened", weight, np.zeros(len(order)), n)
    error = float(np.abs(identity - np.eye(len(order))).max())
    shares = F.array(*[F.lit(float(v)) for v in variance[order] / variance.sum()])

    many = F.col("copies") > FREQUENT_SHARE * total_rows  # so 1 / FREQUENT_SHARE vectors at most
    frequent, rest = results.where(many).drop("copies"), results.where(~many).drop("copies")
    joined = rows.join(F.broadcast(frequent), "x").unionByName(
        rows.join(F.broadcast(frequent.select("x")), "x", "left_anti").join(rest, "x"))
    return joined.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", F.element_at(shares, F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))


def _deviations(x: np.ndarray, sums: list[int], n: int) -> np.ndarray | list[int | None]:
    """Sums of (n x - S)^2 in whole numbers; NULL where they don't fit."""
    low, high = x.min(0).tolist(), x.max(0).tolist()
    furthest = [max(abs(n * a - s), abs(n * b - s)) for a, b, s in zip(low, high, sums)]
    if sum(d * d for d in furthest) < 1 << 63 and n * max(map(abs, low + high)) < 1 << 63:
        apart = x * n - np.asarray(sums)
        return (apart * apart).sum(1)
    exact = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x.tolist()]
    return [d if d < 1 << 63 else None for d in exact]
