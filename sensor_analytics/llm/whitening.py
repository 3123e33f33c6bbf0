"""Whiten embeddings: project them on their leading components, each scaled to
unit variance, so that no direction dominates a similarity.

Eigenvalues are found by spectrum slicing. The signs of the pivots of a
shifted matrix's LDL' factors count the eigenvalues above the shift, so
bisection isolates the k-th one in an interval of its own; Rayleigh quotient
iteration then converges to it cubically, and the counts on both sides of the
result certify that it is the k-th. Counting runs on the tridiagonal form of the
covariance, where it is stable for every shift.

Entries become fixed-point numbers first, so that sums over any number of
vectors are exact. Repeated vectors count once in the statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_analytics.session import stored
from sensor_analytics.sources.tables import table_path

COMPONENTS = 4
SCALE = 256
# Tasks that add up the partial sums of all others.
ADDING_TASKS = 16
LONG_LIMIT = 9.2e18


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, by
    Householder reflections."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
        a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float, tiny: float) -> int:
    """Eigenvalues above the shift: the positive pivots of LDL'."""
    above, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *off.tolist()]):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def rayleigh_iteration(matrix: np.ndarray, shift: float, known: list[np.ndarray], tiny: float) -> tuple[float, np.ndarray]:
    """An eigenpair near the shift, orthogonal to the known vectors."""
    basis = np.array(known).reshape(-1, len(matrix))
    vector = np.random.default_rng(len(known)).standard_normal(len(matrix))
    value = shift
    for step in range(50):
        vector -= basis.T @ (basis @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep the shift, to settle on its nearest eigenvalue
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= tiny:
                break
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(shifted + tiny * np.eye(len(matrix)), vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit
    vectors as rows. Directions without variance are left out."""
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = bound * len(matrix) * np.finfo(float).eps
    diagonal, off = tridiagonal(matrix)

    def above(shift: float) -> int:
        return count_above(diagonal, off, shift, tiny * 1e-3)

    values, vectors = [], []
    while len(values) < min(count, len(matrix)) and above(4 * tiny) > len(values):
        number = len(values) + 1
        low, high = 0.0, 2 * bound
        while True:
            middle = (low + high) / 2
            alone = above(low) - above(high) == 1
            if alone or high - low <= tiny:
                value, vector = rayleigh_iteration(matrix, middle, vectors, tiny)
                if above(value + 4 * tiny) < number <= above(value - 4 * tiny) or high - low <= tiny:
                    break
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(matrix))


def added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over blocks of the vectors. Each task adds up its own
    blocks and a few tasks add up those sums, so the driver receives a few
    arrays however large the table is."""
    def add(arrays: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pd.DataFrame({"total": [total.ravel()]})

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return add(part(np.stack(batch["x"])) for batch in batches if len(batch))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return add(total for batch in batches for total in batch["total"])

    schema = f"total array<{kind}>"
    totals = vectors.select("x").mapInPandas(blocks, schema).repartition(ADDING_TASKS).mapInPandas(sums, schema)
    return np.sum([row.total for row in totals.collect()], axis=0)


def whiten(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """The rows' ``vec_id`` with ``n`` (distinct vectors), ``deviation`` (exact
    squared distance from the mean, times ``n`` squared and ``scale`` squared),
    the array ``whitened``, the array ``explained`` (each component's share of
    all variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity, at worst).

    Rows are left out if their vector is null, empty or holds null or non-finite
    entries, or if its length is not the most frequent one. Directions without
    variance give no component, so equal vectors give empty arrays. A deviation
    beyond the range of a long is null. Repeated rows get equal results; an
    empty table gives no rows.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    fixed = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite).select(
        "vec_id", F.transform(column, lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    distinct = stored(fixed.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, n = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    fixed, distinct = fixed.where(F.size("x") == length), distinct.where(F.size("x") == length)

    schema = ("vec_id long, n long, deviation long, whitened array<double>, explained array<double>, "
              "identity_error double")
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    sums = added_up(distinct, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = added_up(distinct, scatter, "double").reshape(length, length) / n
    values, vectors = leading_eigenpairs(covariance, components)
    projection = vectors.T / np.sqrt(values)

    def whitened_scatter(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ projection
        return white.T @ white

    explained = (values / np.trace(covariance)).tolist() if len(values) else []
    error = 0.0
    if len(values):
        found = added_up(distinct, whitened_scatter, "double").reshape(len(values), -1) / n
        error = float(np.abs(found - np.eye(len(values))).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                about = ((n * x.astype(float) - sums) ** 2).sum(axis=1)
                deviation = pd.Series(((n * x - sums) ** 2).sum(axis=1), dtype="Int64").mask(about > LONG_LIMIT)
                yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "n": n, "deviation": deviation,
                                    "whitened": list((x - mean) @ projection),
                                    "explained": [explained] * len(batch), "identity_error": error})

    return fixed.select(F.col("vec_id").cast("long"), "x").mapInPandas(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored embedding and leading component."""
    white = whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    each = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "found"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
                       F.col("found.whitened").alias("whitened"), F.col("found.explained").alias("explained"),
                       "identity_error")
