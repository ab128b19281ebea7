"""Pack documents into training sequences by conflict-constrained best fit.

A bin is one sequence of ``capacity`` words. Documents go largest first into the
fullest bin that still has room and holds nothing they conflict with. Open bins are
kept by the room they have left. Each carries bitmaps of its sources and of its
duplicate clusters, so a conflict is one bitwise test; the search moves on to the
next larger room until a compatible bin is found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm.common import saved
from salesdiag.llm.near_duplicates import near_duplicates
from salesdiag.sources.schema import read_table

WORD = r"[^\x20\x09-\x0D]+"


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """Bin and first word of each item. Items must come largest first, with small
    non-negative numbers for sources and clusters. No bin holds two items of one
    cluster or more than ``per_source`` of one source."""
    bins, starts = [0] * len(sizes), [0] * len(sizes)
    # By room left: the open bins, each [number, clusters, bitmap of sources held once,
    # of those held twice, ...]. ``rooms`` has a bit for every room that has bins.
    open_bins: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0
    for k, size in enumerate(sizes):
        source, cluster = 1 << sources[k], 1 << clusters[k]
        chosen, left = None, rooms >> size << size
        while left and chosen is None:
            room = (left & -left).bit_length() - 1
            for i, held in enumerate(open_bins[room]):
                if not held[1] & cluster and not held[-1] & source:
                    chosen = held
                    open_bins[room][i] = open_bins[room][-1]
                    open_bins[room].pop()
                    if not open_bins[room]:
                        rooms ^= 1 << room
                    break
            left &= left - 1
        if chosen is None:
            chosen, room, count = [count, 0, *[0] * per_source], capacity, count + 1
        bins[k], starts[k] = chosen[0], capacity - room
        chosen[1] |= cluster
        carry = source
        for level in range(2, 2 + per_source):
            chosen[level], carry = chosen[level] | carry, chosen[level] & carry
        if room > size:
            open_bins[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, starts


def pack(items: DataFrame, capacity: int = 2048, per_source: int | None = None, group_items: int = 4096) -> DataFrame:
    """Pack ``items`` (``doc_id``, ``source``, ``cluster``, ``size`` in words) into bins.

    One row per piece: ``bin_id``, ``first_slot`` (its place in the bin), ``doc_id``,
    ``first_word``, ``words``. A document longer than a bin is cut; its full pieces fill
    bins of their own. Documents of size 0 take no room and get no row. NULL sources
    count as one source; a NULL cluster conflicts with nothing. Repeated rows are packed
    each. A bin holds at most ``per_source`` documents of one source; by default twice a
    source's even share of a full bin, and at least two, so that bins fill up however few
    sources there are. Items are dealt evenly into groups of about ``group_items`` that are packed
    on their own, so no task holds a whole source or cluster. The same items give the same
    bins, however they are partitioned. Other columns are ignored.
    """
    size = F.col("size").cast("long").alias("size")
    alike = items.filter("size > 0").groupBy("doc_id", F.col("source").cast("string").alias("source"), "cluster", size).count()
    copy = F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy")
    rows = saved(alike.select("doc_id", "source", "cluster", "size", copy).withColumn("row", F.xxhash64("doc_id", "source", "cluster", "size", "copy")))
    count, words, sources = rows.agg(F.count("row"), F.sum(F.col("size") % capacity), F.count_distinct(F.coalesce("source", F.lit("")))).first()
    if per_source is None:
        per_source = max(2, -(-2 * capacity * count // max(1, words * sources))) if words else 2
    groups = max(1, count // group_items)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    full = rows.filter(F.col("size") >= capacity).select(
        "row", "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("size") / capacity) - 1)).alias("part")
    )
    whole = full.select(
        F.concat_ws("-", F.lit("full"), "row", "part").alias("bin_id"),
        F.lit(0).alias("first_slot"),
        "doc_id",
        (F.col("part") * capacity).alias("first_word"),
        F.lit(capacity).cast("long").alias("words"),
    )

    def run(table: pa.Table) -> pa.Table:
        # The order must not depend on how the rows arrive.
        table = table.sort_by([("rest", "descending"), ("row", "ascending")])
        sources = table.column("source").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        cluster = table.column("cluster").combine_chunks().dictionary_encode()
        own = np.arange(len(table)) + len(cluster.dictionary)
        clusters = np.where(cluster.is_null(), own, cluster.indices.fill_null(0).to_numpy())
        bins, starts = best_fit(table.column("rest").to_pylist(), sources.tolist(), clusters.tolist(), capacity, per_source)
        group = table.column("group")[0].as_py() if len(table) else 0
        return pa.table(
            {
                "bin_id": pa.array([f"{group}-{b}" for b in bins], pa.string()),
                "first_slot": pa.array(starts, pa.int32()),
                "doc_id": table.column("doc_id"),
                "first_word": table.column("first_word"),
                "words": table.column("rest"),
            }
        )

    rest = rows.filter(F.col("size") % capacity > 0).select(
        "group",
        "row",
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.col("cluster").cast("long").alias("cluster"),
        (F.col("size") % capacity).alias("rest"),
        (F.col("size") - F.col("size") % capacity).alias("first_word"),
    )
    packed = rest.groupBy("group").applyInArrow(run, "bin_id string, first_slot int, doc_id long, first_word long, words long")
    return whole.unionByName(packed)


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int | None = None) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``, ``source``) with the near-duplicate
    groups as clusters, so that no sequence repeats a text. See ``pack``."""
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    sized = docs.select("doc_id", "source", size.alias("size"))
    return pack(sized.join(groups, "doc_id", "left"), capacity, per_source)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
