"""Nearest vectors for a stated set of queries, block by block.

Vectors are dealt evenly into blocks. Each block of queries meets each block of
candidates in a task of its own that returns the best of that block, and the best
of all blocks are merged. So memory per task is bounded, and what is shuffled back
grows with queries times blocks, not with pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# (query ids, query vectors, ids, vectors) -> for each query its best ids and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def usable(vector: Column) -> Column:
    """Neither NULL nor holding a component that is NULL or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & fine, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), sizes.max(initial=0)))
    out[np.arange(out.shape[1])[None, :] < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to smaller ids."""
    if len(ids) > k:
        keep = scores >= np.partition(scores, len(ids) - k)[len(ids) - k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_blocks(vectors: DataFrame, every: int, k: int, search: Search, score_type: str, block_rows: int = 4096) -> DataFrame:
    """Run ``search`` for the rows of ``vectors`` (``id``, ``vector``) whose id is divisible by
    ``every``, against all rows. One row per query and rank: ``query_id``, ``rank`` (from
    1), ``vec_id``, ``score``. A row is never found for its own id."""
    asks = F.col("id") % every == 0
    total, queries = vectors.agg(F.count("id"), F.count(F.when(asks, 1))).first()
    blocks, query_blocks = -(-total // block_rows) or 1, -(-queries // block_rows) or 1
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = vectors.select("id", "vector", F.lit(False).alias("asks"), own(blocks).alias("block"), all_of(query_blocks).alias("query_block"))
    asked = vectors.filter(asks).select("id", "vector", F.lit(True).alias("asks"), all_of(blocks).alias("block"), own(query_blocks).alias("query_block"))
    kind = pa.int64() if score_type == "long" else pa.float64()

    def run(table: pa.Table) -> pa.Table:
        ids, rows = table.column("id").to_numpy(), matrix(table.column("vector"))
        asking = table.column("asks").to_numpy()
        found = search(ids[asking], rows[asking], ids[~asking], rows[~asking])
        return pa.table(
            {
                "query_id": pa.array(np.repeat(ids[asking], [len(i) for i, _ in found]), pa.int64()),
                "vec_id": pa.array(np.concatenate([i for i, _ in found] or [ids[:0]]), pa.int64()),
                "score": pa.array(np.concatenate([s for _, s in found] or [rows[:0, 0]]).astype(kind.to_pandas_dtype()), kind),
            }
        )

    partial = candidates.unionByName(asked).groupBy("block", "query_block").applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
