"""Exact search for the vectors with the largest inner products, with blocks pruned by bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import materialize

_BLOCK = 256


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows padded with zeros; Python integers where doubles might not hold every product exactly."""
    rows = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        values = vector.values.to_numpy()
        rows[i, : len(values)] = values
    return rows


def best_products(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[list[tuple[int, int]]]:
    """Per query, the ``k`` largest inner products as (-product, id), ties to the smaller id; its own id is left out.

    The vectors stand in blocks of consecutive rows. A block's largest and
    smallest value of each component bound what any of its vectors can score.
    Each query visits the blocks by falling bound and leaves once the bound is
    below its k-th score.
    """
    largest = max(int(abs(queries).max(initial=0)), 1) * max(int(abs(vectors).max(initial=0)), 1) * max(queries.shape[1], 1)
    exact = np.float64 if largest < 2**53 else object
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    if not len(query_ids) or not len(ids):
        return [[] for _ in query_ids]
    starts = range(0, len(ids), _BLOCK)
    high = np.array([vectors[s : s + _BLOCK].max(0) for s in starts], exact)
    low = np.array([vectors[s : s + _BLOCK].min(0) for s in starts], exact)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    kth = np.full(len(query_ids), -math.inf, exact)
    active = np.arange(len(query_ids))
    for turn in range(len(starts)):
        blocks = visits[active, turn]
        open_still = bounds[active, blocks] >= kth[active]
        active, blocks = active[open_still], blocks[open_still]
        for block in np.unique(blocks):
            asking, rows = active[blocks == block], slice(block * _BLOCK, (block + 1) * _BLOCK)
            products = queries[asking] @ vectors[rows].T
            found = defaultdict(list)
            hits = (products >= kth[asking, None]) & (ids[rows] != query_ids[asking, None])
            for q, v in zip(*np.nonzero(hits)):
                found[q].append((-int(products[q, v]), int(ids[rows][v])))
            for q, more in found.items():
                query = asking[q]
                best[query] = sorted(best[query] + more)[:k]
                if len(best[query]) == k:
                    kth[query] = -best[query][-1][0]
    return best


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    rows_per_tile: int = 16384,
) -> DataFrame:
    """For each vector that ``is_query`` selects, the ``k`` others with the largest inner products.

    Returns ``query_id``, ``rank`` (from 1), the id found (``vec_id``) and
    ``score``; ties go to the smaller id. Vectors are integer arrays; a shorter
    one counts as ending in zeros. Null vectors, those that hold a null, and
    rows without an id take no part. An id that repeats stands for one vector,
    the smallest of its rows. A query without other vectors has no rows.

    All queries meet all vectors, in tiles of at most about ``rows_per_tile``
    of each, so neither side must fit in one place; per tile and query only
    ``k`` rows remain.
    """
    clean = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull()))
    selected = clean.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), is_query.alias("asks")
    )
    rows = materialize(selected.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_tiles, query_tiles = -(-total // rows_per_tile) or 1, -(-asking // rows_per_tile) or 1
    tile = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = rows.select(tile(row_tiles).alias("r"), each(query_tiles).alias("q"), "id", "vector")
    queries = rows.where("asks").select(tile(query_tiles).alias("q"), each(row_tiles).alias("r"), "id", "vector")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("id")
        width = max((len(v) for t in (asked, held) for v in t["vector"]), default=0)
        query_ids = asked["id"].to_numpy()
        best = best_products(query_ids, _matrix(asked["vector"], width), held["id"].to_numpy(), _matrix(held["vector"], width), k)
        found = [(int(q), i, -s) for q, own in zip(query_ids, best) for s, i in own]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = queries.groupBy("r", "q").cogroup(searched.groupBy("r", "q")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
