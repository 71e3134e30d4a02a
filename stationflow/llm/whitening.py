"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks sum up the distinct vectors, then their centred products; both sums are
as small as the vectors are long. Divide and conquer over the resulting
covariance gives its largest components, which reach all tasks with the mean
and are applied to every vector there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.spectral import largest_components
from stationflow.llm.storage import Workspace
from stationflow.session import ship_package, table_path

SCALE, COMPONENTS = 256, 4
_LONG = 2**63


class Whitening(NamedTuple):
    """What whitens the vectors of one length. ``axes`` has a column for each component."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - sum)**2 over the dimensions; None where it exceeds a long."""
        most = self.n * _largest(x) + max(map(abs, self.sums))
        exact = np.int64 if x.shape[1] * most**2 < _LONG else object
        apart = self.n * x.astype(exact) - np.array(self.sums, exact)
        return [int(v) if v < _LONG else None for v in (apart * apart).sum(axis=1)]


def _largest(x: np.ndarray) -> int:
    return max(int(x.max()), -int(x.min())) if x.size else 0


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and matrix of the vectors of each length above 0."""
    sizes, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for dims in np.unique(sizes[sizes > 0]).tolist():
        own = np.flatnonzero(sizes == dims)
        yield dims, own, flat[starts[own][:, None] + np.arange(dims)]


def _total(fit: DataFrame, part: Callable[[int, np.ndarray], np.ndarray], kind: pa.DataType, sql_type: str) -> dict[int, tuple[int, np.ndarray]]:
    """For each length, the number of vectors and the sum of the matrices that ``part`` makes of them."""
    ship_package(fit.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for dims, _, x in _by_length(batch.column(0)):
                n, total = held.get(dims, (0, 0))
                held[dims] = n + len(x), total + part(dims, x)
        for dims, (n, total) in held.items():
            for row, values in enumerate(total):
                columns = [[dims], [row], [n], [[Decimal(int(v)) if pa.types.is_decimal(kind) else v for v in values]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.list_(kind)), strict=True)], ["dims", "row", "n", "cells"])

    parts = fit.mapInArrow(run, f"dims int, row int, n long, cells array<{sql_type}>")
    cells = parts.select("dims", "row", "n", F.posexplode("cells").alias("column", "value"))
    found: dict[int, dict[tuple[int, int], object]] = {}
    counts: dict[int, int] = {}
    for r in cells.groupBy("dims", "row", "column").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).collect():
        found.setdefault(r.dims, {})[r.row, r.column] = r.value
        counts[r.dims] = r.n
    shape = lambda cells: tuple(k + 1 for k in max(cells))
    return {dims: (counts[dims], np.array([cells[k] for k in sorted(cells)]).reshape(shape(cells))) for dims, cells in found.items()}


def _fitted(fit: DataFrame, components: int) -> tuple[dict[int, Whitening], float]:
    """The whitening of each vector length, and how far the covariance of the whitened vectors is from the identity."""
    # Python's whole numbers take over where 64 bits might not hold the sum.
    add = lambda _, x: (x if _largest(x) * len(x) < _LONG // 2 else x.astype(object)).sum(axis=0, keepdims=True).astype(object)
    sums = _total(fit, add, pa.decimal128(38, 0), "decimal(38,0)")
    models = {dims: Whitening(n, [int(v) for v in s[0]], np.empty((dims, 0)), np.empty(0)) for dims, (n, s) in sums.items()}

    def products(dims: int, x: np.ndarray) -> np.ndarray:
        c = models[dims].centred(x)
        return c.T @ c

    for dims, (n, total) in _total(fit, products, pa.float64(), "double").items():
        covariance = (total + total.T) / (2 * n)
        values, axes = largest_components(covariance, components)
        spread = np.trace(covariance)
        # Rounding alone leaves variances of this size.
        real = values > 8 * dims * np.finfo(float).eps * spread
        models[dims] = models[dims]._replace(axes=axes[:, real] / np.sqrt(values[real]), explained=values[real] / (spread or 1.0))

    def whitened_products(dims: int, x: np.ndarray) -> np.ndarray:
        c = models[dims].centred(x) @ models[dims].axes
        return c.T @ c

    found = _total(fit, whitened_products, pa.float64(), "double")
    return models, max((float(np.abs(total / n - np.eye(len(total))).max()) for n, total in found.values()), default=0.0)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE, components: int = COMPONENTS) -> DataFrame:
    """Project vectors of whole numbers floor(scale * component) on their largest principal components, scaled to unit variance.

    Mean and covariance weigh each distinct vector once. Returns a row for each
    vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (exact sum of
    (n * x - sum of all x)**2 over the dimensions; null if it exceeds a long),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (largest entry of the whitened vectors' covariance minus the identity).

    Rows whose vector is null or holds null or non-finite entries are left
    out. Repeated rows all stay. Vectors of different lengths are whitened
    apart from each other. Components without variance are left out, so equal
    vectors, a single one or empty ones give no rows.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    finite = F.forall(F.col(vector_col), lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    x = F.transform(vector_col, lambda v: F.floor(scale * v.cast("double")).cast("long"))
    usable = vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"))
    models, error = _fitted(work.keep(usable.select("x").distinct(), "distinct"), components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, own, x in _by_length(batch.column(1)):
                model, k = models[dims], models[dims].axes.shape[1]
                each = np.repeat(np.arange(len(own)), k)
                columns = {
                    "vec_id": batch.column(0).take(pa.array(own)).take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))),
                    "n": pa.array(np.full(len(each), model.n)),
                    "deviation": pa.array(model.deviation(x), pa.int64()).take(pa.array(each)),
                    "whitened": pa.array((model.centred(x) @ model.axes).ravel()),
                    "explained": pa.array(np.tile(model.explained, len(own))),
                    "identity_error": pa.array(np.full(len(each), error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return usable.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The four largest whitened components of every embedding."""
    return whiten(spark.read.parquet(table_path(tables, "embeddings")))
