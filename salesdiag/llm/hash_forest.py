"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree sorts all vectors by a long string of hash bits, one per random
hyperplane, so near vectors tend to share a long prefix. A query goes down to its
longest match in every tree and then up in all trees at once, one bit at a time,
until it has seen enough entries. What it has seen is scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm.vectors import best, search_blocks, usable
from salesdiag.sources.schema import read_table

BITS = 32


def forest_search(k: int, trees: int, share: float, seed: int):
    """Search function for one block of queries and one of candidates. A query ascends
    until it has seen ``share`` times as many entries as the block has vectors, over all
    trees, repeats included, and one tree alone has shown ``k`` entries besides its own."""

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        if not len(queries) or not len(points):
            return [(ids[:0], np.empty(0))] * len(queries)
        # One more component makes all candidates equally long without changing any
        # product with a query, so the largest product is the smallest angle.
        squares = (points**2).sum(1)
        level = np.c_[points, np.sqrt(np.maximum(squares.max() - squares, 0))]
        planes = np.random.default_rng(seed).standard_normal((trees, level.shape[1], BITS))
        powers = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        codes = [(level @ p > 0) @ powers for p in planes]
        asked = np.array([(np.c_[queries, np.zeros(len(queries))] @ p > 0) @ powers for p in planes])
        orders = [np.argsort(c, kind="stable") for c in codes]
        arrays = [c[o] for c, o in zip(codes, orders, strict=True)]
        # Ranges of entries that share at least ``depth`` bits, for all queries at once.
        wanted, low, high = share * len(points), np.zeros(asked.shape, np.int64), np.full(asked.shape, len(points))
        climbing, sorted_ids = np.ones(len(queries), bool), np.sort(ids)
        own = np.searchsorted(sorted_ids, query_ids, "right") - np.searchsorted(sorted_ids, query_ids, "left")
        for depth in range(BITS, 0, -1):
            rows = np.flatnonzero(climbing)
            if not len(rows):
                break
            floor = asked[:, rows] >> (BITS - depth) << (BITS - depth)
            a = np.array([np.searchsorted(x, f, "left") for x, f in zip(arrays, floor, strict=True)])
            b = np.array([np.searchsorted(x, f + (1 << (BITS - depth)), "left") for x, f in zip(arrays, floor, strict=True)])
            enough = ((b - a).sum(0) >= wanted) & ((b - a).max(0) >= k + own[rows])
            low[:, rows[enough]], high[:, rows[enough]] = a[:, enough], b[:, enough]
            climbing[rows[enough]] = False
        found = []
        for q in range(len(queries)):
            seen = np.zeros(len(points), bool)
            for order, a, b in zip(orders, low[:, q], high[:, q], strict=True):
                seen[order[a:b]] = True
            seen &= ids != query_ids[q]
            near = np.flatnonzero(seen)
            found.append(best(ids[near], points[near] @ queries[q], k))
        return found

    return search


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20, trees: int = 24, share: float = 1.5, seed: int = 0) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows whose id is divisible by
    ``every``. One row per query and rank: ``query_id``, ``rank``, ``vec_id``, ``score`` (the exact
    product in double precision). Ties go to the smaller id. Vectors that are NULL, zero or
    hold a NULL or non-finite component, and rows without id, take no part. More ``trees``
    and a larger ``share`` find more of the true neighbours and cost more; the defaults suit
    vectors without any structure. Other columns are ignored.
    """
    doubles = F.col("embedding").cast("array<double>")
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).filter(F.exists("embedding", lambda x: x != 0))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), doubles.alias("vector"))
    return search_blocks(rows, every, k, forest_search(k, trees, share, seed), "double")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"))
