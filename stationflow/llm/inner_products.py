"""Exact search for the vectors with the largest inner products.

Vectors are sorted by descending length and packed into blocks; queries are
packed likewise, and every block of queries meets every block of vectors. Few
queries are broadcast. Many are dealt into slices, as the vectors are, and each
pair of slices is a group of its own. In each pair of blocks, inner products over the leading axes of an SVD rotation plus the
Cauchy-Schwarz bound of the rest rule out most vectors, given what the longest
vectors have scored already. Only the others are multiplied out. Components
are whole numbers, so scores are exact as long as they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.ordering import top_k_per_group
from stationflow.llm.storage import Workspace, map_batches
from stationflow.session import ship_package, table_path

VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 1024
#: Blocks of either side in a slice; up to as many query blocks are broadcast.
SLICE_BLOCKS = 16
#: Queries multiplied at once, and the share of axes in the partial sums.
_ROWS, LEADING = 64, 0.25
_FOUND = "query_id long, vec_id long, score long"


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``x`` (floor(scale * component) as doubles) and ``length`` of the usable vectors.

    Rows whose id or vector is null, or that hold a null or non-finite
    component, take no part.
    """
    finite = F.forall(F.col(vector_col), lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    x = F.transform(vector_col, lambda v: F.floor(scale * v.cast("double")).cast("double"))
    usable = table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"), x.alias("x"))
    return usable.withColumn("length", F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v)))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors packed in their order: ids, components and lengths of up to ``rows`` of one dimension per block."""
    ship_package(vectors.sparkSession)

    def packed(ids: np.ndarray, flat: np.ndarray, lengths: np.ndarray, dims: int) -> pa.RecordBatch:
        row = {"dims": dims, "longest": float(lengths.max()), "ids": ids.tobytes(), "x": flat.tobytes(), "lengths": lengths.tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([("dims", pa.int32()), ("longest", pa.float64()), *((n, pa.binary()) for n in ("ids", "x", "lengths"))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            ids, lengths = (batch.column(i).to_numpy() for i in (0, 2))
            sizes = batch.column(1).value_lengths().to_numpy()
            flat, starts = batch.column(1).flatten().to_numpy(), np.cumsum(sizes) - sizes
            for dims in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == dims)
                x = flat[starts[own][:, None] + np.arange(dims)]
                parts = held.setdefault(dims, [])
                parts.append((ids[own], x, lengths[own]))
                while sum(len(p[0]) for p in parts) >= rows:
                    a, b, c = (np.concatenate(p) for p in zip(*parts, strict=True))
                    yield packed(a[:rows], b[:rows], c[:rows], dims)
                    parts[:] = [(a[rows:], b[rows:], c[rows:])]
        for dims, parts in held.items():
            a, b, c = (np.concatenate(p) for p in zip(*parts, strict=True))
            if len(a):
                yield packed(a, b, c, dims)

    return vectors.select("id", "x", "length").mapInArrow(run, "dims int, longest double, ids binary, x binary, lengths binary")


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each dimension, the right singular vectors of all vectors, strongest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products: dict[int, np.ndarray] = {}
        for batch in batches:
            for dims, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                x = np.frombuffer(x).reshape(-1, dims)
                products[dims] = products.get(dims, 0) + x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(list(products), pa.int32()), pa.array([p.ravel() for p in products.values()], pa.list_(pa.float64()))], ["dims", "products"])

    sums = vectors.where("dims > 0").select("dims", "x").mapInArrow(run, "dims int, products array<double>")
    sums = sums.select("dims", F.posexplode("products")).groupBy("dims", "pos").agg(F.sum("col").alias("total"))
    found: dict[int, np.ndarray] = {}
    for r in sums.collect():
        found.setdefault(r.dims, np.zeros(r.dims**2))[r.pos] = r.total
    return {d: np.linalg.eigh(products.reshape(d, d))[1][:, ::-1] for d, products in found.items()}


def _pairs(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of vectors beside every block of queries of the same dimension."""
    sides = [(vectors, "ids", "vector_slice"), (queries, "q_ids", "query_slice")]
    slices = {name: -(-side.count() // SLICE_BLOCKS) for side, _, name in sides}
    if slices["query_slice"] <= 1:
        return vectors.join(F.broadcast(queries), "dims")
    # A block lies in one slice of its own side and meets all slices of the other.
    dealt = []
    for side, ids, own in sides:
        (other,) = set(slices) - {own}
        side = side.withColumn(own, F.pmod(F.xxhash64(ids), F.lit(slices[own])))
        dealt.append(side.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices[other] - 1).cast("long")))))
    return dealt[0].hint("merge").join(dealt[1], ["dims", *slices]).drop(*slices)


def _best(query: np.ndarray, vectors: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` best of each row of ``scores``, ties to the smaller id; -inf marks what is ruled out."""
    for q, row in zip(query.tolist(), scores, strict=True):
        row = np.where(vectors == q, -np.inf, row)
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row >= least) & (row > -np.inf))
        for j in near[np.lexsort((vectors[near], -row[near]))[:k]].tolist():
            yield q, int(vectors[j]), int(row[j])


def top_inner_products(
    table: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest integer inner products for each row of ``queries``.

    Components x count as floor(scale * x). Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller id, and a query's own id
    is no answer. Vectors of another dimension than the query's are none
    either. If queries repeat an id, one of them counts; if rows of ``table``
    do, each counts. Other columns are not read.
    """
    work = Workspace(table.sparkSession, "inner-products")
    vectors = whole_vectors(table, id_col, vector_col, scale)
    longest_first = vectors.repartitionByRange(F.desc("length"), F.col("id")).sortWithinPartitions(F.desc("length"), "id")
    blocks = work.keep(_blocks(longest_first, VECTORS_PER_BLOCK), "vectors")
    asked = whole_vectors(queries, id_col, vector_col, scale).dropDuplicates(["id"])
    asked = work.keep(_blocks(asked, QUERIES_PER_BLOCK), "queries")
    axes = _axes(blocks)
    # One block of the longest vectors of each dimension sets the mark to beat.
    first = {r.dims: (np.frombuffer(r.ids, np.int64), np.frombuffer(r.x).reshape(-1, r.dims)) for r in top_k_per_group(blocks, ["dims"], [F.desc("longest"), "ids"], 1, "place").collect() if r.dims}

    def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = []
        for dims, ids, x in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
            if dims not in first:
                marks.append(np.full(len(ids) // 8, -np.inf).tobytes())
                continue
            scores = np.frombuffer(x).reshape(-1, dims) @ first[dims][1].T
            scores[np.frombuffer(ids, np.int64)[:, None] == first[dims][0]] = -np.inf
            marks.append((np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)).tobytes())
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.binary())], [*batch.schema.names, "marks"])

    asked = map_batches(asked, mark, "dims int, longest double, ids binary, x binary, lengths binary, marks binary")
    asked = work.keep(asked.select("dims", *(F.col(c).alias(f"q_{c}") for c in ("ids", "x", "lengths", "marks"))), "marked")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for row in batch.to_pylist():
            dims, lead = row["dims"], max(1, int(row["dims"] * LEADING))
            ids, q_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "q_ids"))
            x, q = (np.frombuffer(row[c]).reshape(-1, dims) for c in ("x", "q_x"))
            lengths, q_lengths, marks = (np.frombuffer(row[c]) for c in ("lengths", "q_lengths", "q_marks"))
            turned, q_turned = x @ axes[dims][:, :lead], q @ axes[dims][:, :lead]
            rest, q_rest = (np.sqrt(np.maximum(n**2 - (t * t).sum(axis=1), 0)) for n, t in ((lengths, turned), (q_lengths, q_turned)))
            for i in range(0, len(q), _ROWS):
                s = slice(i, i + _ROWS)
                # Vectors are sorted by length: behind this place, none is long enough for any of these queries.
                reach = (marks[s] - 0.5) / np.maximum(q_lengths[s], 1e-9)
                end = int(np.searchsorted(-lengths, -reach.min(), side="right"))
                bound = q_turned[s] @ turned[:end].T + q_rest[s][:, None] * rest[:end]
                open_ = np.flatnonzero((bound >= marks[s][:, None] - 0.5).any(axis=0))
                if len(open_):
                    scores = q[s] @ x[open_].T
                    found += _best(q_ids[s], ids[open_], np.where(scores >= marks[s][:, None], scores, -np.inf), k)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    pairs = map_batches(_pairs(blocks.where("dims > 0"), asked), compare, _FOUND)
    ranked = top_k_per_group(pairs, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five largest inner products with any other embedding, for every fiftieth id."""
    table = spark.read.parquet(table_path(tables, "embeddings"))
    return top_inner_products(table, table.where("vec_id % 50 = 0"))
