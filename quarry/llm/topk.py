"""Exact top-k inner products by the threshold algorithm.

Vectors are dealt into blocks, and each block keeps its rows in a sorted list
for each dimension.  A query walks all lists from their best end at once and
scores every row it meets.  A row not met yet can't score more than the query's
product with the values the walk has reached; once that bound can't beat the
k-th best score, the block is done.  The best of all blocks are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a block, and queries that visit a block together: it is sent and sorted once for all of them.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 16_384
FIRST_STEP = 8


def scaled(vector: Column, factor: int = 1024) -> Column:
    """A vector's components times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(whole, F.lit(False))


def _best(scores: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        able = scores >= np.partition(scores, -k)[-k]
        scores, rows = scores[able], rows[able]
    order = np.lexsort((ids[rows], -scores))[:k]
    return scores[order], rows[order]


def threshold_search(
    vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and row numbers of the ``k`` best rows but those with id ``own``; ties go to smaller ids.

    ``lists`` has the rows by each dimension, ascending down the columns.
    """
    n = len(vectors)
    used = np.flatnonzero(query)
    best_first, rising = lists[::-1], query > 0
    met = ids == own
    scores, rows = np.empty(0, np.int64), np.empty(0, np.int64)
    depth, step = 0, FIRST_STEP
    while depth < n:
        reach = min(n, depth + step)
        walked = np.where(rising, best_first[depth:reach], lists[depth:reach])[:, used]
        reached = met.copy()
        reached[walked if len(used) else slice(None)] = True
        new = np.flatnonzero(reached & ~met)
        met = reached
        scores, rows = _best(np.concatenate((scores, vectors[new] @ query)), np.concatenate((rows, new)), ids, k)
        bound = (query[used] * vectors[walked[-1], used]).sum() if len(used) else 0
        if met.all() or len(scores) == k and scores[-1] > bound:
            break  # with an equal score, a row not met could still have a smaller id
        depth, step = reach, 2 * step
    return scores, rows


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        values = v.values.to_numpy(zero_copy_only=False)
        out[i, : len(values)] = values
    return out


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best ``vectors`` of each query, all if there are fewer.

    Both tables hold ``(vec_id, vector)`` with integer components.  A vector is
    no result of the query with its own id.  Ties go to the smaller id.  Rows
    with a null id or vector take no part; components that one of two vectors
    lacks count as zero.  A repeated query is asked once, by its least vector if
    these differ; a repeated row is listed as often as it occurs.
    """
    there = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries, vectors = queries.where(there).groupBy("vec_id").agg(F.min("vector").alias("vector")), vectors.where(there)
    query_blocks = max(1, ceil(queries.count() / BLOCK_QUERIES))
    row_blocks = max(1, ceil(vectors.count() / BLOCK_ROWS))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in one block of its own side, for every block of the other."""
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return df.select("vec_id", "vector", block.alias(own), every.alias(other))

    asked = dealt(queries, "q", query_blocks, "v", row_blocks).groupBy("q", "v")
    held = dealt(vectors, "v", row_blocks, "q", query_blocks).groupBy("q", "v")

    def search(asking: pa.Table, holding: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(holding):
            width = max(len(v) for t in (asking, holding) for v in t.column("vector"))
            ids, rows = holding.column("vec_id").to_numpy(), _matrix(holding.column("vector"), width)
            lists = rows.argsort(axis=0, kind="stable")
            for own, query in zip(asking.column("vec_id").to_pylist(), _matrix(asking.column("vector"), width), strict=True):
                scores, best = threshold_search(rows, ids, lists, query, own, k)
                found.append((np.full(len(best), own), ids[best], scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = asked.cogroup(held).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
