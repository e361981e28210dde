"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become whole numbers first. Sums and products of whole numbers have no rounding
errors, so the covariance is the same whatever the order in which tasks finish. The driver
receives sums only, whose size follows the vectors' length and not their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import map_batches, staged
from edgepulse.llm.spectrum import leading_eigenpairs

COMPONENTS = 8
# Whole number of an entry c: floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
# Larger entries have no exact whole number.
LARGEST = 2.0**40

# Doubles hold whole numbers up to this exactly.
EXACT = 2**53
LONGEST = 2**63 - 1


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the vectors as whole numbers, without unusable ones.

    Null and empty vectors, those with null or non-finite entries or entries beyond
    ``LARGEST``, and those of another than the most frequent length (the longest of these)
    are left out.
    """
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    whole = F.transform(wide, lambda c: F.floor(c * SCALE).cast("long") + OFFSET)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(finite & (F.size(wide) > 0), whole).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return rows.where(F.size("x") == F.lit(usual))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact ``rowsᵀ rows`` of whole numbers, as Python integers."""
    largest = int(np.abs(rows).max(initial=0))
    if largest**2 >= EXACT:
        rows = rows.astype(object)
        return rows.T @ rows
    total = 0
    size = max(EXACT // max(largest**2, 1), 1)
    for at in range(0, len(rows), size):
        part = rows[at : at + size].astype(float)
        total = total + (part.T @ part).astype(np.int64).astype(object)
    return total


def covariance(rows: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, exact sums per dimension, and the covariance (divisor n)."""
    sums = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    n, total = sums[0]["n"], [int(r["s"]) for r in sums]
    # Centred at the nearest whole number, products stay small; the fraction is corrected at the end.
    centre = np.array([(2 * s + n) // (2 * n) for s in total])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = 0
        for batch in batches:
            products = products + _products(_matrix(batch.column(0)) - centre)
        if isinstance(products, np.ndarray):
            i, j = np.triu_indices(len(centre))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(p) for p in products[i, j]])], ["i", "j", "p"])

    parts = rows.select("x").mapInArrow(partial, "i int, j int, p string").groupBy("i", "j").agg(F.sum(F.col("p").cast("decimal(38,0)")).alias("p"))
    matrix = np.zeros((len(centre), len(centre)))
    off = [s - n * int(c) for s, c in zip(total, centre, strict=True)]
    for i, j, p in parts.collect():
        matrix[i, j] = matrix[j, i] = (n * int(p) - off[i] * off[j]) / n**2
    return n, total, matrix


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, components numbered by falling variance from 1.

    ``whitened`` is the centred vector's coordinate on the component over the component's
    standard deviation, ``explained`` the component's share of all variance, ``deviation`` the
    exact squared distance from the mean times n² (NULL beyond a long), and
    ``identity_error`` how far the whitened vectors' covariance is from the identity.

    There are fewer components where the vectors vary in fewer directions, and no rows if they
    don't vary at all or none is usable. Repeated rows count each time.
    """
    rows = staged(usable_vectors(vectors), "vectors-whole")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)
    n, total, matrix = covariance(rows)
    variances, directions = leading_eigenpairs(matrix, components)
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(scaled.T @ matrix @ scaled - np.eye(len(variances))).max(initial=0.0))
    explained = variances / np.trace(matrix) if len(variances) else variances

    def project(batch: pa.RecordBatch) -> dict | None:
        x = _matrix(batch.column("x"))
        if n * int(np.abs(x).max()) >= LONGEST // 2:
            x = x.astype(object)
        apart = x * n - np.array(total, dtype=x.dtype)
        if len(total) * int(np.abs(apart).max()) ** 2 > LONGEST:
            apart = apart.astype(object)
        deviation = [d if d <= LONGEST else None for d in (apart**2).sum(axis=1).tolist()]
        k = len(variances)
        repeated = lambda values: [v for v in values for _ in range(k)]
        return {
            "vec_id": repeated(batch.column("vec_id").to_pylist()),
            "component": np.tile(np.arange(1, k + 1), len(x)),
            "n": np.full(len(x) * k, n),
            "deviation": repeated(deviation),
            "whitened": (apart.astype(float) / n @ scaled).ravel(),
            "explained": np.tile(explained, len(x)),
            "identity_error": np.full(len(x) * k, error),
        }

    return map_batches(rows, project, schema)
