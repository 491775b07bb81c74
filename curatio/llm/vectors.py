"""Exact nearest vectors by reading sorted lists, without looking single vectors up.

Each dimension has a list of the candidates in order of their component. A query reads every list
from the end that suits the sign of its own component, all lists to the same depth, and keeps for
each candidate a lower and an upper bound of the inner product: what has been read, plus the least
or the most that the unread components can add. Reading stops when no candidate outside the best
``k`` can still reach them; what is left gets its final score.

The lists are read in blocks, for many queries at once, so that the bounds are matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 1024
CANDIDATES_PER_BLOCK = 4096
# Shares of the lists that have been read when the bounds are compared.
DEPTHS = (0.25, 0.5, 0.75)

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Components as floor(scale * x); null if the vector or a component is null or not finite."""
    usable = F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False)
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_of_block(queries: np.ndarray, candidates: np.ndarray, same: np.ndarray, k: int) -> np.ndarray:
    """Which (query, candidate) pairs can be among a query's ``k`` best, from sorted lists.

    ``same`` marks pairs of a vector with itself, which don't count. Returns a boolean matrix that
    holds at least every pair whose score is among its query's ``k`` highest, ties included.
    """
    n = len(candidates)
    alive = ~same
    if n <= k:
        return alive
    # rank[x, d]: place of candidate x in the list of dimension d, from the low end.
    order = np.argsort(candidates, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.broadcast_to(np.arange(n)[:, None], order.shape), axis=0)
    up, down = np.maximum(queries, 0.0), np.minimum(queries, 0.0)
    low, high = np.take_along_axis(candidates, order[:1], 0)[0], np.take_along_axis(candidates, order[-1:], 0)[0]
    for depth in DEPTHS:
        read = int(depth * n)
        # Positive query components read from the high end, negative ones from the low end.
        top, bottom = rank >= n - read, rank < read
        known = up @ (candidates * top).T + down @ (candidates * bottom).T
        next_high, next_low = candidates[order[n - read - 1], np.arange(order.shape[1])], candidates[
            order[read], np.arange(order.shape[1])]
        most = known + (up * next_high) @ (~top).T + (down * next_low) @ (~bottom).T
        least = known + (up * low) @ (~top).T + (down * high) @ (~bottom).T
        least[~alive] = -np.inf
        bar = np.partition(least, n - k, axis=1)[:, n - k]
        alive &= most >= bar[:, None]
        if alive.sum() <= 2 * k * len(queries):
            break
    return alive


def _best(key, queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of this block for each query of this block."""
    if not queries.num_rows or not candidates.num_rows:
        return FOUND.empty_table()

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy().astype("float64").reshape(table.num_rows, -1)

    ids, others = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    wanted, vectors = matrix(queries), matrix(candidates)
    alive = top_of_block(wanted, vectors, ids[:, None] == others[None, :], k)
    rows = []
    for q in range(len(ids)):
        left = np.flatnonzero(alive[q])
        scores = (vectors[left].astype("int64") * wanted[q].astype("int64")).sum(axis=1)
        best = left[(first := np.lexsort((others[left], -scores))[:k])]
        rows.append((np.full(len(best), ids[q]), others[best], scores[first]))
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], schema=FOUND)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                scale: int = 256) -> DataFrame:
    """Each query row's ``k`` candidates with the highest inner product, every other row being one.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Vectors that
    are null, empty or hold null or non-finite components take no part; vectors of unequal length
    only meet their like. Rows that repeat an id and its vector count once. No queries or no
    candidates give no rows.
    """
    whole = (
        vectors.where(F.size(vector) > 0)
        .select(F.col(key).cast("long").alias("vec_id"), whole_components(F.col(vector), scale).alias("vector"), is_query.alias("_query"))
        .where(F.col("vector").isNotNull())
        .withColumn("width", F.size("vector"))
        .dropDuplicates(["vec_id", "vector"])
    )
    counted = whole.agg(F.count(F.lit(1)).alias("n"), F.count_if("_query").alias("queries")).first()
    n_candidates = -(-counted.n // CANDIDATES_PER_BLOCK) or 1
    n_queries = -(-counted.queries // QUERIES_PER_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every block of queries meets every block of candidates, in a group of bounded size.
    cell = ["width", "queries", "candidates"]
    queries = whole.where("_query").select("vec_id", "vector", "width", block(n_queries).alias("queries"), every(n_candidates).alias("candidates"))
    candidates = whole.select("vec_id", "vector", "width", block(n_candidates).alias("candidates"), every(n_queries).alias("queries"))
    found = (
        queries.groupBy(*cell)
        .cogroup(candidates.groupBy(*cell))
        .applyInArrow(lambda key, left, right: _best(key, left, right, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
