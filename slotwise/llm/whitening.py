"""Whitening of embeddings by their leading principal components.

The covariance is summed over the cluster.  It is small enough for the driver,
which reduces it to a tridiagonal matrix by Householder reflections, finds the
leading eigenvalues by bisection on Sturm counts and their vectors by inverse
iteration; vectors of eigenvalues that lie close together are kept orthogonal.
The components go back to all tasks, which project the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables
from slotwise.session import run_folder

COMPONENTS = 16
#: Entries become whole numbers by this factor and shift, so that sums over any number of vectors are exact.
SCALE, SHIFT = 64, 1_000_000
#: Vectors that differ less than this part of the largest eigenvalue are orthogonalised against each other.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``q.T @ matrix @ q`` for a symmetric matrix, and ``q``."""
    a, n = matrix.astype(float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :, :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling.

    The signs of a Sturm sequence tell how many eigenvalues lie below a
    point; each eigenvalue's interval is halved until it holds no further number.
    """
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    least = np.finfo(float).tiny / np.finfo(float).eps
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to and including each one
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, ratio = np.zeros(count, int), np.ones(count)
        for k, own in enumerate(diagonal):
            ratio = own - middle - (beside[k - 1] ** 2 / ratio if k else 0)
            ratio = np.where(np.abs(ratio) < least, -least, ratio)
            below += ratio < 0
        high, low = np.where(below >= wanted, middle, high), np.where(below >= wanted, low, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one column for each of its falling eigenvalues ``values``."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = np.abs(matrix).sum(0).max()
    draw, found = np.random.default_rng(13), np.zeros((len(diagonal), len(values)))
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * size:
            cluster = k
        # Off the eigenvalue by a rounding error, and by another one for each equal value before it.
        shifted = matrix - (value + (k - cluster + 1) * 2 * np.finfo(float).eps * size) * np.eye(len(diagonal))
        near, vector = found[:, cluster:k], draw.normal(size=len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):  # once more, as the first pass leaves rounding errors
                vector /= np.linalg.norm(vector)
                vector -= near @ (near.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def principal_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues, falling, and unit eigenvectors as columns; directions without variance are left out."""
    diagonal, beside, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(count, len(covariance)))
    values = values[values > np.trace(covariance) * len(covariance) * np.finfo(float).eps]
    return values, q @ eigenvectors(diagonal, beside, values)


def whole_numbers(vector: Column) -> Column:
    """Entries as whole numbers; NULL where the vector or an entry is missing or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors ``x`` of each batch as rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def column_sums(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all ``vectors`` of the matrix that ``values`` gives for a part of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in matrices(batches):
            own = values(part)
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "entries": list(total)})

    entries = vectors.select("x").mapInArrow(add, f"row long, entries array<{kind}>").select(
        "row", F.posexplode("entries").alias("column", "entry"))
    summed = entries.groupBy("row", "column").agg(F.sum("entry").alias("entry")).orderBy("row", "column").toArrow()
    return summed["entry"].to_numpy().reshape(summed["row"].to_numpy().max(initial=-1) + 1, -1) if len(summed) else np.zeros((0, 0))


def whitened(embeddings: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector along the leading components, each scaled to unit variance.

    Components come from the distinct vectors, which are stored in the new
    ``folder``, so copies do not weigh more.  Vectors that are NULL or hold a
    missing or infinite entry give no row, nor do those whose length differs
    from that of most vectors.  All others give one row for each component
    with variance, repeated rows and keys included; other columns are ignored.

    Returns ``key``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (sum of squares of n times the distance from the mean, NULL
    beyond 64 bits), ``whitened``, ``explained`` (the component's part of all
    variance) and ``identity_error``, the largest entry of the whitened distinct
    vectors' covariance minus the identity.
    """
    spark = embeddings.sparkSession
    numbers = embeddings.select(F.col(key), whole_numbers(F.col(vector)).alias("x")).filter("x is not null")
    numbers.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, n = lengths or (0, 0)
    fit = distinct.filter(F.size("x") == length)
    result = f"{key} {numbers.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    values = error = np.zeros(0)
    if n and length:
        sums = column_sums(fit, lambda x: x.sum(0)[None, :], "long")[0]
        centred = lambda x: (n * x - sums) / n
        covariance = column_sums(fit, lambda x: centred(x).T @ centred(x), "double") / n
        values, vectors = principal_components(covariance, components)
        scaled = lambda x: centred(x) @ (vectors / np.sqrt(values))
    if not len(values):
        return numbers.limit(0).select(key, *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"),
            ("identity_error", "double"))])
    error = np.abs(column_sums(fit, lambda x: scaled(x).T @ scaled(x), "double") / n - np.eye(len(values))).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in matrices([batch]):
                away = n * x - sums
                fits = (away.astype(float) ** 2).sum(1) < 2**63 * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch[key], pa.array((away**2).sum(1), mask=~fits), pa.array(list(scaled(x)))],
                    [key, "deviation", "whitened"])

    parts = F.lit((values / np.trace(covariance)).tolist())
    return numbers.filter(F.size("x") == length).mapInArrow(project, result).select(
        key, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        key, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(parts, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All usable embeddings along their 16 leading components."""
    return whitened(tables.read(spark, sf_dir, "embeddings", "vec_id", "embedding"), run_folder(spark, "vectors"))
