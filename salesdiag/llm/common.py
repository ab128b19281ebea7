"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_training_part(key: str, folds: int, held_out: int) -> Column:
    """Whether a row is not held out: crc32 of the key as text, modulo ``folds``,
    differs from ``held_out``. Rows without a key count as held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds != held_out, F.lit(False))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of anything but ASCII white space, A-Z lower-cased."""
    return text.lower().split() if text else []


def small_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``
    (one very long value may exceed it), which bounds what a task holds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(batch.schema.get_field_index(column))
        sizes = np.nan_to_num(pa.compute.binary_length(values).to_numpy(zero_copy_only=False)).astype(np.int64)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the session's checkpoint folder, so
    that several later steps share them and a lost executor costs no recomputation."""
    return df.checkpoint(eager=True)


def saved_with_size(df: DataFrame) -> DataFrame:
    """Like ``saved``, with the real size of the rows as Spark's estimate. Otherwise a
    checkpoint keeps the estimate of its plan, which multiplies the sizes that a join reads.
    In a loop of joins its number of digits doubles each round and fills the driver's memory."""
    kept = df.persist(StorageLevel.DISK_ONLY)
    kept.count()
    out = saved(kept)
    kept.unpersist()
    return out
