"""Near-duplicate documents by SimHash with bit-sliced comparison.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints
that differ in at most ``radius`` of 64 bits agree on at least two of
``radius + 2`` bit groups, so only fingerprints that share such a pair of
groups are compared. A comparison stores the fingerprints of a block
vertically: plane ``b`` holds bit ``b`` of 64 fingerprints in one word. Bitwise
carry-save counters then update 64 distances at once, and a word is abandoned
as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm.common import saved, saved_with_size, small_slices, words_of
from salesdiag.sources.schema import read_table

SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Fingerprints compared with each other in one go, and the size of the parts
# into which larger buckets are split.
BLOCK = 1024


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, repeats included; of the whole
    word sequence when it is shorter; nothing for a text without words."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    runs = zip(*(words[i:] for i in range(width)), strict=False)
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED))
    return np.fromiter(hashes, np.uint64, len(words) - width + 1)


def fingerprints(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array of hashes: a bit is 1 if set in over half of them."""
    counts = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(hashes), np.uint64)
    if not counts.sum():
        return out
    full = np.flatnonzero(counts)
    flat, sizes = np.concatenate([hashes[i] for i in full]), counts[full]
    first = np.cumsum(sizes) - sizes
    # Eight one-byte counters share a word, so sums stop after 255 hashes.
    parts = -(-sizes // 255)
    part_of = np.repeat(np.arange(len(full)), parts)
    part_no = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, part_first = first[part_of] + 255 * part_no, np.cumsum(parts) - parts
    every_eighth = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat((flat >> np.uint64(bit)) & every_eighth, starts)
        per_doc = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), part_first)
        for byte in range(8):
            most = per_doc[:, byte] * 2 > sizes
            out[full] |= most.astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def close_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i < j) of the fingerprints that differ in at most ``radius`` bits."""
    n = len(values)
    words = -(-n // 64)
    bits = np.zeros((64, words * 64), np.uint8)
    bits[:, :n] = (values[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    # One line per (fingerprint, word of 64 others) that can hold a pair i < j.
    row, word = np.nonzero(np.arange(words)[None, :] * 64 + 63 > np.arange(n)[:, None])
    levels = (radius + 1).bit_length()
    count = [np.zeros(len(row), np.uint64) for _ in range(levels)]
    # Counters start so that passing the radius overflows the highest level.
    for level in range(levels):
        if (2**levels - 1 - radius) >> level & 1:
            count[level][:] = ALL
    over = np.zeros(len(row), np.uint64)
    flip = np.where(bits[:, :n] > 0, ALL, np.uint64(0))
    for bit in range(64):
        carry = planes[bit, word] ^ flip[bit, row]
        for level in range(levels):
            count[level], carry = count[level] ^ carry, count[level] & carry
        over |= carry
        if bit % 8 == 7:
            alive = np.flatnonzero(over != ALL)
            if len(alive) < 0.7 * len(over):
                row, word, over = row[alive], word[alive], over[alive]
                count = [c[alive] for c in count]
    near = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
    line, bit = np.nonzero(near)
    i, j = row[line], word[line] * 64 + bit
    real = (j > i) & (j < n)
    return i[real], j[real]


def forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links (i, j) connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_blocks(radius: int):
    """Task function: rows (bucket, fingerprint), sorted by bucket, to the links
    of a spanning forest. Whole buckets are compared together in blocks; links
    across the buckets of a block are as real as the others."""

    def linked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = np.unique(values)
        root = forest(len(values), *close_pairs(values, radius))
        child = np.flatnonzero(root != np.arange(len(values)))
        return values[child], values[root[child]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``held``: buckets that are complete, then the bucket still being read.
        keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)

        def flush(end: bool) -> Iterator[pa.RecordBatch]:
            nonlocal keys, held
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
            ends = np.r_[starts[1:], len(keys)] if end else starts[1:]
            at = 0
            while at < (ends[-1] if len(ends) else 0):
                reach = np.searchsorted(ends, at + BLOCK, "right") - 1
                stop = ends[reach] if reach >= 0 and ends[reach] > at else ends[np.searchsorted(ends, at, "right")]
                a, b = linked(held[at:stop])
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                at = stop
            keys, held = keys[at:], held[at:]

        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            held = np.r_[held, batch.column(1).to_numpy().view(np.uint64)]
            yield from flush(False)
        yield from flush(True)

    return run


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) whose closure joins all fingerprints within ``radius`` bits.
    ``prints`` has distinct values in its long column ``fp``."""
    groups = radius + 2
    edges = [64 * g // groups for g in range(groups + 1)]
    masks = [sum(((1 << edges[g + 1]) - (1 << edges[g])) for g in pair) for pair in combinations(range(groups), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select(
        "fp",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])).alias("bucket"),
    )
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # A large bucket is cut into parts, and each pair of parts is compared on its own.
    half = BLOCK // 2
    parts = F.ceil(F.col("n") / half).cast("int")
    part = F.pmod(F.xxhash64("fp", F.lit(7)), parts).cast("int")
    placed = (
        keyed.join(sizes, "bucket")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.when(F.col("parts") == 1, F.col("bucket"))
            .otherwise(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
            .alias("bucket"),
            "fp",
        )
    )
    return (
        placed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(link_blocks(radius), "a long, b long")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row per linked node with the
    smallest node it reaches. Labels spread along links, are handed on to the node that
    gave the old label, and jump to their own label's label, so rounds grow with the
    logarithm of a chain's length."""
    both = saved_with_size(edges.select("a", "b").union(edges.select("b", "a")))
    labels = saved(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("label")))
    while True:
        seen = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        spread = saved(
            labels.join(seen, labels.node == seen.a, "left").select(
                "node", F.col("label").alias("was"), F.least("label", "near").alias("label")
            )
        )
        known = spread.select(F.explode(F.array("node", "was")).alias("label"), F.col("label").alias("top"))
        up = known.groupBy("label").agg(F.min("top").alias("top"))
        labels = saved_with_size(spread.join(up, "label", "left").select("node", "was", F.least("label", "top").alias("label")))
        if labels.filter("label <> was").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly
    or through other documents.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group. NULL, empty and blank texts have
    fingerprint zero and are linked like any other. Repeated rows stay repeated. A
    row without id is grouped too but never names a group (``component_id`` is NULL
    if no member has an id). Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            texts = batch.column(1)
            found = fingerprints([shingle_hashes(t.as_py(), shingle) for t in texts])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    prints = saved(rows.mapInArrow(run, "doc_id long, fp long"))
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = components(links(distinct.select("fp"), radius))
    labelled = distinct.join(linked, distinct.fp == linked.node, "left").select(
        "fp", "first_id", F.coalesce("label", "fp").alias("label")
    )
    labelled = saved(labelled)
    lowest = saved(labelled.groupBy("label").agg(F.min("first_id").alias("component_id")))
    named = saved(labelled.join(lowest, "label").select("fp", "component_id"))
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)
