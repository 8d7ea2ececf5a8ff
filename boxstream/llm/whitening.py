"""Whitening of embeddings with an exact covariance.

Components are turned into whole numbers, whose products are summed without
rounding, so the covariance does not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.llm.bit_planes import cross_products
from boxstream.llm.vectors import finite_vectors, vector_lists

# A component c becomes floor(SCALE * c) + OFFSET; beyond LIMIT it counts as that.
SCALE, OFFSET, LIMIT = 1024, 100_000, 2.0**52


@dataclass(frozen=True)
class Whitening:
    """Directions of largest variance, as columns, with their variances and that of all directions."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def explained(self) -> list[float]:
        """Each direction's share of the whole variance; 0 if there is none."""
        return [float(v / self.total) if self.total else 0.0 for v in self.variances]

    def __call__(self, table: np.ndarray) -> np.ndarray:
        """Whitened values of whole-number vectors; 0 in directions without variance."""
        if not self.n:
            return np.zeros((len(table), 0))
        means = np.array([s / self.n for s in self.sums])
        there = self.variances > 1e-12 * self.total
        scale = np.where(there, 1 / np.sqrt(np.where(there, self.variances, 1)), 0)
        return (table - means) @ self.directions * scale


def _whole_numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows and their vectors in whole numbers, each of `size` components."""
    rows, vectors = finite_vectors(column)
    vectors = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    return rows, np.clip(np.floor(SCALE * vectors), -LIMIT, LIMIT).astype(np.int64) + OFFSET


def _sum_products(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            _, table = _whole_numbers(batch.column("embedding"), size)
            # Products with a column of ones are the sums and the number of rows.
            total = total + cross_products(np.column_stack([table, np.ones(len(table), np.int64)]))
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([int(v) for v in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "product"])

    return run


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Learn the directions of largest variance from every usable vector in `embedding`.

    Null vectors and those with null or non-finite components are left out;
    shorter ones end in zeros. Only sums per pair of dimensions reach the
    driver. Without vectors the result has no directions.
    """
    size = vectors.agg(F.max(F.size("embedding"))).first()[0]
    size = max(0, size or 0)
    products = vectors.select("embedding").mapInArrow(_sum_products(size), "i int, j int, product decimal(38,0)")
    sums = np.zeros((size + 1, size + 1), object)
    for i, j, value in products.groupBy("i", "j").agg(F.sum("product")).collect():
        sums[i, j] = sums[j, i] = int(value)
    n = sums[size, size]
    if not n:
        return Whitening(0, [0] * size, np.zeros((size, 0)), np.zeros(0), 0.0)
    # Centred in whole numbers; only the last division rounds.
    centred = n * sums[:size, :size] - np.outer(sums[:size, size], sums[:size, size])
    covariance = (centred / n**2).astype(np.float64).reshape(size, size)
    values, directions = np.linalg.eigh(covariance)
    best = np.arange(size)[::-1][:components]
    directions = directions[:, best]
    signs = np.sign(np.take_along_axis(directions, np.abs(directions).argmax(0)[None], 0)) if size else 1.0
    return Whitening(n, [int(s) for s in sums[:size, size]], directions * signs, np.maximum(values[best], 0), float(np.trace(covariance)))


def _deviations(table: np.ndarray, model: Whitening) -> list[int | None]:
    """Squared distances from the mean times n * n, exactly; None beyond 64 bits."""
    farthest = max((abs(model.n * int(v) - s) for extreme in (table.min(0), table.max(0)) for v, s in zip(extreme, model.sums)), default=0) if len(table) else 0
    kind = np.int64 if farthest**2 * table.shape[1] < 1 << 63 and farthest < 1 << 62 else object
    gaps = model.n * table.astype(kind) - np.array(model.sums, kind)
    return [int(v) if v < 1 << 63 else None for v in (gaps * gaps).sum(1)]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Vectors along the model's directions, each with mean 0 and variance 1 over the fitted vectors.

    Result: vec_id, whitened (an array with one number for each direction) and
    deviation, the squared distance of the whole-number vector from the mean,
    times the squared number of fitted vectors, which is a whole number (null
    beyond 64 bits). Rows that fit_whitening() leaves out have no result;
    repeated rows and rows without a vec_id each have theirs.
    """
    size = len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, table = _whole_numbers(batch.column("embedding"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), vector_lists(model(table), pa.float64()), pa.array(_deviations(table, model), pa.int64())],
                names=["vec_id", "whitened", "deviation"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation long")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry; 0 without vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, table = finite_vectors(batch.column("whitened"))
            products = table.T @ table
            i, j = np.triu_indices(len(products))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(products[i, j]), pa.array(np.full(len(i), len(table)))], names=["i", "j", "product", "n"])

    sums = whitened.select("whitened").mapInArrow(run, "i long, j long, product double, n long").groupBy("i", "j").agg(F.sum("product"), F.sum("n")).collect()
    return max((abs(total / n - (i == j)) for i, j, total, n in sums if n), default=0.0)


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened vectors, one row per vector and direction, with the quality of the fit.

    Result: vec_id, component (from 1, by falling variance), n (fitted vectors),
    deviation, whitened, explained (the direction's share of the variance) and
    identity_error. An empty table gives an empty result.
    """
    model = fit_whitening(vectors, components)
    rows = whiten(vectors, model)
    shares = F.array(*[F.lit(v) for v in model.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", F.col("value").alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(rows)).alias("identity_error"),
    )
