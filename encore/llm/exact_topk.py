"""Exact nearest neighbours by inner product, selected with global score histograms.

All candidates are scored against a block of queries, again and again. Each
pass counts scores in finer buckets around every query's k-th best score, until
that score is known; a last pass returns the rows that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries whose vectors are broadcast at a time.
QUERY_BLOCK = 8192
BUCKETS = 256
_TILE = 1 << 22  # scores held at once
_LOWEST = -(1 << 62)


def _matrix(vectors: pa.Array, scale: float) -> np.ndarray:
    """Vectors of one length as rows of whole numbers, exact in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


def _usable(vector: Column, dim: int) -> Column:
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == dim) & ~wrong


def _tiles(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, scale: float):
    """Scores of some candidates (columns) for some queries (rows); a query's own row gets the lowest."""
    for batch in batches:
        keys, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), scale)
        for c in range(0, len(keys), 4096):
            there, block = keys[c : c + 4096], vectors[c : c + 4096].T
            step = max(1, _TILE // len(there))
            for q in range(0, len(ids), step):
                scores = (queries[q : q + step] @ block).astype(np.int64)
                scores[ids[q : q + step, None] == there] = _LOWEST
                yield slice(q, q + step), there, scores


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 1024.0,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Components are turned into ``floor(scale * x)``, so scores are whole
    numbers (exact below 2**53). Returns ``query_id``, ``rank`` from 1,
    the row's id and ``score``; equal scores rank by smaller id. A query never
    finds its own id. With fewer than ``k`` candidates, all are returned.

    Vectors that are NULL, hold NULL or non-finite components, or differ in
    length from the most common one take no part. Queries go through in blocks
    of fixed size, so what is broadcast does not grow with the tables.
    """
    spark = vectors.sparkSession
    dim = vectors.agg(F.mode(F.size(vector_col), True)).first()[0] or 0
    usable = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    rows = vectors.select(*usable).where(_usable(F.col("vector"), dim) & F.col("id").isNotNull())
    asked = queries.select(*usable).where(_usable(F.col("vector"), dim) & F.col("id").isNotNull()).dropDuplicates(["id"])
    n_blocks = -(-asked.count() // QUERY_BLOCK)
    found = None
    for block in range(n_blocks):
        mine = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow()
        part = _of_block(rows, mine.column(0).to_numpy(), _matrix(mine.column(1).combine_chunks(), scale), k, scale)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, id long, score long")
    ranked = found.selectExpr(
        "query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank", "id", "score"
    ).where(F.col("rank") <= k)
    return ranked.withColumnRenamed("id", id_col)


def _of_block(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, scale: float) -> DataFrame:
    """Candidates that reach the k-th best score of each query; at most k ties from each task."""
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((ids, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), 2))
    longest = (rows.agg(F.max(square)).first()[0] or 0.0) ** 0.5
    reach = int(np.ceil(np.linalg.norm(queries, axis=1).max(initial=0) * longest)) + 1  # no score lies beyond it
    low, need = np.full(len(ids), -reach), np.full(len(ids), k)
    width = 1
    while width * BUCKETS < 2 * reach + 1:
        width *= BUCKETS
    while True:
        counted = rows.mapInArrow(_histogram(shared, context.broadcast((low, need)), width, scale), "query int, bucket int, n long")
        table = counted.groupBy("query", "bucket").agg(F.sum("n").alias("n")).toArrow()  # a few buckets for each query
        counts = np.zeros((len(ids), BUCKETS), dtype=np.int64)
        counts[table["query"].to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]  # scores in this bucket or a higher one
        bucket = (above >= need[:, None]).sum(axis=1) - 1
        enough = bucket >= 0
        bucket = np.maximum(bucket, 0)
        need = np.where(enough, need - (above - counts)[np.arange(len(ids)), bucket], need)
        low = np.where(enough, low + bucket * width, low)
        if width == 1:
            break
        width //= BUCKETS
    return rows.mapInArrow(_reaching(shared, context.broadcast((low, need)), scale), "query_id long, id long, score long")


def _histogram(shared, state, width: int, scale: float):
    """Counts of scores by bucket of ``width`` from each query's lower bound.

    Only the highest buckets matter, down to the one that completes what the
    query still needs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, queries), (low, need) = shared.value, state.value
        counts = np.zeros((len(ids), BUCKETS), dtype=np.int64)
        for part, _, scores in _tiles(batches, ids, queries, scale):
            bucket = (scores - low[part, None]) // width
            inside = (bucket >= 0) & (bucket < BUCKETS) & (scores > _LOWEST)
            row, _ = np.nonzero(inside)
            found = np.bincount(row * BUCKETS + bucket[inside], minlength=len(scores) * BUCKETS)
            counts[part] += found.reshape(-1, BUCKETS)
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bucket = np.nonzero((counts > 0) & (higher < need[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(bucket, pa.int32()), pa.array(counts[query, bucket])], names=["query", "bucket", "n"]
        )

    return count


def _reaching(shared, state, scale: float):
    """Rows above each query's k-th score, and the smallest ids among those that equal it."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, queries), (low, need) = shared.value, state.value
        ties = np.full((len(ids), int(need.max(initial=1))), np.iinfo(np.int64).max)
        tied = np.zeros(len(ids), dtype=bool)
        for part, there, scores in _tiles(batches, ids, queries, scale):
            row, column = np.nonzero(scores > low[part, None])
            yield _found(ids[part][row], there[column], scores[row, column])
            for row in np.flatnonzero((scores == low[part, None]).any(axis=1)).tolist():
                query = part.start + row
                equal = np.concatenate([ties[query], there[scores[row] == low[query]]])
                ties[query] = np.sort(equal)[: ties.shape[1]]
                tied[query] = True
        for query in np.flatnonzero(tied).tolist():
            found = ties[query][ties[query] < np.iinfo(np.int64).max][: need[query]]
            yield _found(np.repeat(ids[query], len(found)), found, np.repeat(low[query], len(found)))

    return select


def _found(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (query, row, score)], names=["query_id", "id", "score"])
