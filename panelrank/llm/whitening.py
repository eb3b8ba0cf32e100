"""Whiten embeddings with components found by divide and conquer on their covariance.

The covariance is as small as the vectors are long, so it is split on the driver.
The polar decomposition of a shifted symmetric matrix is its matrix sign: +1 on
every eigenvector above the shift and -1 on those below.  Half of its sum with the
identity therefore projects on the upper invariant subspace.  The two subspaces are
split again until each holds a single direction.  The polar factors come from
dynamically weighted Halley steps, each one a QR factorisation, which need about
six steps whatever the matrix.

Everything that grows with the table runs on Spark: distinct vectors, their sums,
the sums of centred products, and the projection of all rows on the broadcast
components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.intermediate import saved

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
LARGEST = 2.0**52  # grid values are cut off there, far beyond any embedding
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, which is its sign."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS / n
    for _ in range(30):
        square = low * low
        root = np.cbrt(4 * (1 - square) / (square * square))
        weight = np.sqrt(1 + root)
        p = weight + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * weight)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        wide, _ = np.linalg.qr(np.vstack((np.sqrt(r) * x, np.eye(n))))
        after = q / r * x + (p - q / r) / np.sqrt(r) * wide[:n] @ wide[n:].T
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, low = after, min(1.0, low * (p + q * square) / (1 + r * square))
        if moved < 1e-8 and 1 - low < 1e-8:
            break
    return x


def split_spectrum(a: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns, by recursive splitting."""
    largest = np.linalg.norm(a) or 1.0
    rng = np.random.default_rng(0)

    def split(block: np.ndarray) -> np.ndarray:
        n = len(block)
        middle = np.trace(block) / n
        spread = np.linalg.norm(block - middle * np.eye(n))
        if n == 1 or spread <= 4 * n * EPS * largest:
            return np.eye(n)  # equal eigenvalues: every basis will do
        for nudge in (0.0, 1e-3, -1e-3, 1e-2, -1e-2):
            # The shift lies between the extreme eigenvalues; one too near an eigenvalue is moved a little.
            shifted = block - (middle + nudge * spread / n) * np.eye(n)
            upper = (polar_factor(shifted) + np.eye(n)) / 2
            rank = round(float(np.trace(upper)))
            if 0 < rank < n and np.linalg.norm(upper @ upper - upper) < 1e-10 * n:
                break
        else:
            return np.eye(n)
        start = rng.standard_normal((n, n))
        basis, _ = np.linalg.qr(np.hstack((upper @ start[:, :rank], start[:, rank:] - upper @ start[:, rank:])))
        turned = basis.T @ block @ basis
        turned = (turned + turned.T) / 2
        return basis @ np.block([
            [split(turned[:rank, :rank]), np.zeros((rank, n - rank))],
            [np.zeros((n - rank, rank)), split(turned[rank:, rank:])],
        ])

    return split(a)


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` eigenvalues from the largest down, and their unit eigenvectors as columns.

    Directions without variance have no place in a whitening and are left out.
    """
    if not len(covariance) or not covariance.any():
        return np.empty(0), np.empty((len(covariance), 0))
    vectors = split_spectrum(covariance)
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")[:count]
    order = order[values[order] > len(values) * EPS * values.max()]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs


def _grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers on a grid; rows with a missing or non-finite entry go."""
    for batch in batches:
        ids, grid, sizes = [], [], []
        for key, vector in zip(batch.column(0), batch.column(1), strict=True):
            values = vector.values
            if values is None or values.null_count:
                continue
            x = values.to_numpy().astype(float)
            if np.isfinite(x).all():
                ids.append(key)
                grid.append((np.clip(np.floor(SCALE * x), -LARGEST, LARGEST).astype(np.int64) + OFFSET).tobytes())
                sizes.append(len(x))
        yield pa.RecordBatch.from_arrays(
            [pa.array([i.as_py() for i in ids], batch.column(0).type), pa.array(grid, pa.binary()), pa.array(sizes, pa.int32())],
            names=["id", "x", "size"],
        )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("x").to_pylist()), np.int64).reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            total = _matrix(batch).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["i", "total"])


def _products(mean: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch) - mean
                total += centred.T @ centred
        i, j = (k.astype(np.int32) for k in np.triu_indices(len(mean)))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    return rows


def _whitened(n: int, sums: np.ndarray, projection: np.ndarray):
    count = projection.shape[1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _matrix(batch)
            # Whole numbers of 64 bits wrap around, so the sum is exact whenever it fits.
            apart = ((n * x - sums) ** 2).sum(axis=1)
            white = (x - sums / n) @ projection
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(batch.num_rows), count)))
            components = np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(components), pa.array(np.repeat(apart, count)), pa.array(white.ravel())],
                names=["id", "component", "deviation", "whitened"],
            )

    return rows


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading components, each scaled to variance 1 over the distinct vectors.

    Entries are placed on a grid of 1/64 first.  Rows whose vector is null, or has a null
    or non-finite entry, are left out, and so are vectors of another length than most.
    Repeated vectors weigh once in the covariance and keep their rows.  Without variance
    there are no components and no rows.  Returns ``id_column``, ``component``, ``n``
    (distinct vectors), ``deviation`` (squared distance of ``n`` times the vector from the
    sum of all), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    grid = saved(given.mapInArrow(_grid, f"id {kind}, x binary, size int"), "vector-grid")
    distinct = saved(grid.groupBy("x").agg(F.first("size").alias("size")), "distinct-vectors")
    sizes = distinct.groupBy("size").agg(F.count(F.lit(1)).alias("n")).where("size > 0").orderBy(F.desc("n"), F.desc("size")).first()
    size, n = (sizes["size"], sizes["n"]) if sizes else (0, 0)
    fitted = distinct.where(F.col("size") == size).select("x")
    found = fitted.mapInArrow(_sums, "i int, total long").groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()
    sums = np.array([r["total"] for r in found], dtype=np.int64)
    covariance = np.zeros((size, size))
    if n:
        products = fitted.mapInArrow(_products(sums / n), "i int, j int, total double")
        for i, j, total in products.groupBy("i", "j").agg(F.sum("total")).collect():
            covariance[i, j] = covariance[j, i] = total / n
    values, directions = principal_components(covariance, components)
    projection = directions / np.sqrt(values)
    error = float(np.abs(projection.T @ covariance @ projection - np.eye(len(values))).max()) if len(values) else 0.0
    rows = grid.where(F.col("size") == size) if len(values) else grid.limit(0)
    schema = f"id {kind}, component int, deviation long, whitened double"
    white = rows.select("id", "x").mapInArrow(_whitened(n, sums, projection), schema)
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)]).cast("array<double>")
    return white.select(
        F.col("id").alias(id_column), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the whole ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
