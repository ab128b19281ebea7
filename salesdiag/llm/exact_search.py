"""Exact top-k by inner product with two cover trees.

Candidates and queries are both indexed. A tree node has a centre, one of its
points, and the radius that covers all its points; radii at least halve from level
to level. Groups of queries walk down both trees together. A candidate node is
dropped for a whole group once even the best product its radius and the group's
allow is below the worst k-th score in the group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm.vectors import best, search_blocks, usable
from salesdiag.sources.schema import read_table

LEAF = 16


class CoverTree:
    """``order`` lists the points so that each node owns a slice. Per node: ``centre`` (a
    point), ``radius``, ``begin`` and ``end`` of its slice, and ``children``."""

    def __init__(self, points: np.ndarray):
        self.points, self.order = points, np.arange(len(points))
        self.centre, self.radius, self.begin, self.end, self.children = [], [], [], [], []
        if len(points):
            self.root = self.node(0, len(points), 0)
        self.centre, self.begin, self.end = map(np.array, (self.centre, self.begin, self.end))
        self.radius = np.array(self.radius)

    def node(self, begin: int, end: int, centre: int) -> int:
        number, todo = len(self.centre), [(begin, end, centre, -1)]
        while todo:
            begin, end, centre, parent = todo.pop()
            own = self.order[begin:end].copy()
            far = np.linalg.norm(self.points[own] - self.points[centre], axis=1)
            if parent >= 0:
                self.children[parent].append(len(self.centre))
            me = len(self.centre)
            self.centre.append(centre)
            self.radius.append(far.max() * (1 + 1e-12))
            self.begin.append(begin)
            self.end.append(end)
            self.children.append([])
            if end - begin <= LEAF or far.max() == 0:
                continue
            # Cover the slice by points that lie over half the radius apart.
            half, left, at = far.max() / 2, own, begin
            while len(left):
                near = far <= half
                count = int(near.sum())
                self.order[at : at + count] = left[near]
                todo.append((at, at + count, centre, me))
                left, at = left[~near], at + count
                if len(left):
                    centre = left[0]
                    far = np.linalg.norm(self.points[left] - self.points[centre], axis=1)
        return number


def dual_search(k: int):
    """Search function for one block of queries and one of candidates."""

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        found = [(ids[:0], np.empty(0))] * len(queries)
        if not len(queries) or not len(points):
            return found
        asked, tree = CoverTree(queries), CoverTree(points)
        lengths = np.linalg.norm(points, axis=1)
        exact = np.abs(queries).max() * np.abs(points).max() * points.shape[1] < 2**53
        whole = (queries, points) if exact else (queries.astype(np.int64), points.astype(np.int64))

        def products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
            scores = (whole[0][rows] @ whole[1][others].T).astype(float if exact else object)
            return np.where(query_ids[rows][:, None] == ids[others][None, :], -np.inf, scores)

        def worst_kth(rows: np.ndarray, others: np.ndarray) -> float:
            if len(others) <= k:
                return -np.inf
            scores = np.asarray(products(rows, others), float)
            return np.partition(scores, len(others) - k, axis=1)[:, len(others) - k].min()

        todo = [(asked.root, np.array([tree.root]))]
        while todo:
            group, nodes = todo.pop()
            rows = asked.order[asked.begin[group] : asked.end[group]]
            middle, reach = queries[asked.centre[group]], asked.radius[group]
            last = not asked.children[group]
            while True:
                # Centres are candidates themselves, so they bound the k-th score from below.
                centres = np.unique(tree.centre[nodes])
                floor = worst_kth(rows, centres)
                most = points[tree.centre[nodes]] @ middle + reach * lengths[tree.centre[nodes]]
                most += tree.radius[nodes] * (np.linalg.norm(middle) + reach)
                nodes = nodes[most * (1 + 1e-9 * np.sign(most)) + 1e-6 >= floor]
                inner = [bool(tree.children[n]) for n in nodes]
                if not any(inner):
                    break
                nodes = np.concatenate([tree.children[n] if more else [n] for n, more in zip(nodes, inner, strict=True)]).astype(int)
                if not last:
                    break
            if not last:
                todo += [(child, nodes) for child in asked.children[group]]
                continue
            others = np.concatenate([tree.order[tree.begin[n] : tree.end[n]] for n in nodes])
            for row, scores in zip(rows, products(rows, others), strict=True):
                real = ids[others] != query_ids[row]
                found[row] = best(ids[others][real], scores[real], k)
        return found

    return search


def exact_top_k(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, over vectors of whole
    numbers: each component is ``floor(256 * x)``.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows whose id is divisible by
    ``every``. One row per query and rank: ``query_id``, ``rank``, ``vec_id``, ``score``. Ties go
    to the smaller id; a query with fewer candidates gets all. Vectors that are NULL or hold
    a NULL or non-finite component, and rows without id, take no part. Vectors of unequal
    length count as filled up with zeros. Other columns are ignored.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    return search_blocks(rows, every, k, dual_search(k), "long")


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact five best matches for every fiftieth embedding."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"))
