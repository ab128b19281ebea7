"""Jaccard join of documents by their word n-grams, with vertical partitioning.

The global order of all n-grams is cut into fragments. Each document is cut along with it,
so a fragment holds a small part of every document and can be counted by itself:

1. Every fragment counts, per document, the n-grams that some other text has too. The sums
   over all fragments leave only documents that share enough of themselves to have a
   partner. Passages that many otherwise different documents quote end here.
2. Documents that are left and have one of their rarest n-grams in common form families. Every
   fragment counts the partial overlap of each pair within a family, and the sums decide.

Each document is first paired with the leader of its family only. Those linked to it are in one
group already and are not compared with each other again, only with the rest. Large families
are compared in blocks that return the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdiag.llm.common import saved, small_slices
from salesdiag.llm.near_duplicates import components, forest, shingle_hashes
from salesdiag.sources.schema import read_table

# Bytes of text whose n-grams one fragment of the first step holds.
FRAGMENT_BYTES = 1 << 26
# Texts compared with each other in one go.
BLOCK = 1024
# Bits of the filter that keeps texts without partners from being shuffled.
FILTER_BITS = 24


def cut_texts(width: int, fragments: int):
    """Task function: rows (key, text) to one row per fragment and slice of the input, with the
    keys of its texts, how many n-grams each has there, and these n-grams (shortened to 32 bits
    within the fragment). Rows of negative fragments hold the sizes of whole texts."""
    step = np.uint64(-(-(1 << 64) // fragments) if fragments > 1 else (1 << 64) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            keys, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            sets = [np.unique(shingle_hashes(batch.column(1)[i].as_py(), width)) for i in first.tolist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            part = (grams // step).astype(np.int64)
            short = ((grams % step) // np.uint64(max(1, int(step) >> 32))).astype(np.uint32)
            order = np.argsort(part * len(sets) + owner, kind="stable")
            part, owner, short = part[order], owner[order], short[order]
            cuts = np.searchsorted(part, np.arange(fragments + 1))
            rows = [(-1 - int(keys[0]) % fragments, keys, sizes, short[:0])]
            for number in np.flatnonzero(np.diff(cuts)).tolist():
                own = owner[cuts[number] : cuts[number + 1]]
                starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                rows.append((number, keys[own[starts]], np.diff(np.r_[starts, len(own)]), short[cuts[number] : cuts[number + 1]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[i].astype(t).tobytes() for r in rows], pa.binary()) for i, t in ((1, "<i8"), (2, "<i4"), (3, "<u4")))],
                ["fragment", "keys", "sizes", "grams"],
            )

    return run


def count_shared(buckets: int):
    """Group function: per text of one fragment, how many of its n-grams there other texts have
    too. One row per bucket of keys."""

    def run(table: pa.Table) -> pa.Table:
        keys, sizes, grams = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", "<i8"), ("sizes", "<i4"), ("grams", "<u4")))
        if table.column("fragment")[0].as_py() < 0:
            return bucketed(keys, sizes, np.zeros(len(keys), np.int64), buckets)
        # Copies of a text count once.
        real = np.zeros(len(keys), bool)
        real[np.unique(keys, return_index=True)[1]] = True
        grams, owner = grams[np.repeat(real, sizes)], np.repeat(np.arange(len(keys)), sizes * real)
        order = np.argsort(grams, kind="stable")
        same = grams[order][1:] == grams[order][:-1]
        shared = np.bincount(owner[order[np.r_[False, same] | np.r_[same, False]]], minlength=len(keys))
        found = np.flatnonzero(shared)
        return bucketed(keys[found], np.zeros(len(found), np.int64), shared[found], buckets)

    return run


def bucketed(keys: np.ndarray, sizes: np.ndarray, shared: np.ndarray, buckets: int) -> pa.Table:
    bucket = keys % buckets
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    parts = [np.split(x[order].astype(t), starts[1:]) if len(keys) else [] for x, t in ((keys, "<i8"), (sizes, "<i4"), (shared, "<i4"))]
    columns = [pa.array([x.tobytes() for x in part], pa.binary()) for part in parts]
    return pa.table([pa.array(numbers, pa.int64()), *columns], ["bucket", "keys", "sizes", "shared"])


def sum_shared(table: pa.Table) -> pa.Table:
    """Size and number of shared n-grams of each text of one bucket."""
    keys, sizes, shared = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", "<i8"), ("sizes", "<i4"), ("shared", "<i4")))
    names, at = np.unique(keys, return_inverse=True)
    size = np.zeros(len(names), np.int64)
    np.maximum.at(size, at, sizes)
    return pa.table({"key": names, "size": size, "shared": np.bincount(at, shared, len(names)).astype(np.int64)})


def segments_of(width: int, fragments: int):
    """Task function: rows (key, text) to rows (key, size, fragment, n-grams there)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                grams = np.unique(shingle_hashes(text.as_py(), width))
                cuts = np.searchsorted(grams, np.arange(1, fragments, dtype=np.uint64) * np.uint64((1 << 64) // fragments))
                parts = np.r_[0, cuts, len(grams)]
                full = np.flatnonzero(np.diff(parts))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(full), key, np.int64)),
                        pa.array(np.full(len(full), len(grams), np.int64)),
                        pa.array(full.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.r_[parts[full], len(grams)].astype(np.int32)), pa.array(grams.view(np.int64))),
                    ],
                    ["key", "size", "fragment", "grams"],
                )

    return run


def maybe_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in ``keys``, and few others. A bitmap of fixed size decides, so
    it can be broadcast whatever the number of keys."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    word, bit = F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63).cast("long")).cast("int").alias("bit")
    single = F.expr("shiftleft(1L, bit)")
    words = keys.select(word, bit).groupBy("word").agg(F.bit_or(single).alias("bits"))
    marked = rows.withColumns({"word": word, "bit": bit}).join(F.broadcast(words), "word")
    return marked.filter(F.col("bits").bitwiseAND(single) != 0).select(rows.columns)


def ngram_groups(docs: DataFrame, width: int = 4, percent: int = 85, fragments: int = 16) -> DataFrame:
    """Group documents that share at least ``percent`` in a hundred of the ``width``-word n-grams
    that the two have together, directly or through other documents.

    One row per input row: ``doc_id``, ``n_shingles`` (number of distinct n-grams) and
    ``component_id``, the smallest id of the group. A text with fewer words is one n-gram; a
    NULL, empty or blank one has none and is linked with nothing, not even its copies. Repeated
    rows stay repeated; rows without id are grouped but never name a group. Other columns are
    ignored. Texts and n-grams are told apart by 64-bit hashes.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cuts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // FRAGMENT_BYTES)
    parts = rows.select("key", "text").mapInArrow(cut_texts(width, cuts), "fragment long, keys binary, sizes binary, grams binary")
    counts = parts.groupBy("fragment").applyInArrow(count_shared(cuts), "bucket long, keys binary, sizes binary, shared binary")
    sizes = saved(counts.groupBy("bucket").applyInArrow(sum_shared, "key long, size long, shared long"))
    # One row of each text that can have a partner.
    able = sizes.filter((F.col("size") > 0) & (F.col("shared") * 100 >= F.col("size") * percent)).select("key")
    likely = maybe_in(rows, able)
    one = likely.select("key", "doc_id").join(able, "key").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    texts = likely.join(one, "key").filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("key", "text")
    segments = texts.mapInArrow(segments_of(width, fragments), "key long, size long, fragment int, grams array<long>")
    segments = saved(segments.dropDuplicates(["key", "fragment"]))
    keys = saved(linked_keys(segments, percent))
    named = rows.select("doc_id", "key").join(sizes.select("key", "size"), "key").join(keys.withColumnRenamed("node", "key"), "key", "left")
    named = saved(named.select("doc_id", "size", F.when(F.col("size") > 0, F.coalesce("label", "key")).alias("label")))
    lowest = named.filter("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return named.join(lowest, "label", "left").select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id"))


def overlaps(owner: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` texts share, from rows (text, n-gram) of one fragment."""
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    same = grams[1:] == grams[:-1]
    common = np.r_[same, False] | np.r_[False, same]
    column = np.cumsum(np.r_[True, ~same][: len(grams)][common]) - 1
    owner, out = owner[common], np.zeros((n, n), np.int64)
    if not len(owner):
        return out
    bits = np.zeros((n, -(-(column[-1] + 1) // 64)), np.uint64)
    np.bitwise_or.at(bits, (owner, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    for i in np.unique(owner).tolist():
        out[i] = np.bitwise_count(bits & bits[i]).sum(1)
    return out


def link_blocks(percent: int):
    """Task function: rows (block, fragment, key, size, grams), sorted by block and fragment,
    to the links of a spanning forest of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, fragment, held = None, None, []
        keys: dict[int, int] = {}
        sizes, sums = [], np.zeros((0, 0), np.int64)

        def count() -> None:
            """Add the partial overlaps of the fragment that is complete."""
            nonlocal sums
            new = np.concatenate([k for k, _, _, _ in held])
            for key, size in zip(new.tolist(), np.concatenate([s for _, s, _, _ in held]).tolist(), strict=True):
                if keys.setdefault(key, len(keys)) == len(sizes):
                    sizes.append(size)
            sums = np.pad(sums, (0, len(keys) - len(sums)))
            owner = np.repeat([keys[k] for k in new.tolist()], np.concatenate([n for _, _, n, _ in held]))
            sums += overlaps(owner, np.concatenate([g for _, _, _, g in held]), len(keys))
            held.clear()

        def links() -> pa.RecordBatch:
            size, names = np.array(sizes), np.array(list(keys))
            i, j = np.nonzero(np.triu(sums * 100 >= (size[:, None] + size[None, :] - sums) * percent, 1))
            root = forest(len(names), i, j)
            child = np.flatnonzero(root != np.arange(len(names)))
            return pa.RecordBatch.from_arrays([pa.array(names[child], pa.int64()), pa.array(names[root[child]], pa.int64())], ["a", "b"])

        for batch in batches:
            blocks, fragments = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]) | (fragments[1:] != fragments[:-1])) + 1).tolist(), len(blocks)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if held and (blocks[a], fragments[a]) != (block, fragment):
                    count()
                if blocks[a] != block and keys:
                    yield links()
                    keys, sizes, sums = {}, [], sums[:0, :0]
                block, fragment, part = blocks[a], fragments[a], batch.slice(a, b - a)
                grams = part.column(4)
                held.append((part.column(2).to_numpy(), part.column(3).to_numpy(), grams.value_lengths().to_numpy(), grams.flatten().to_numpy()))
        if held:
            count()
            yield links()

    return run


def linked_keys(segments: DataFrame, percent: int) -> DataFrame:
    """Groups of texts: ``node`` and the smallest key ``label`` of its group."""
    grams = segments.select("key", "size", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
    # Two texts that are close enough have one of these rarest n-grams in common.
    place = F.row_number().over(Window.partitionBy("key").orderBy("texts", "gram"))
    needed = F.ceil(F.col("size") * percent / 100)
    rare = grams.join(common, "gram").withColumn("place", place).filter(F.col("place") <= F.col("size") - needed + 1)
    rare = saved(rare.filter("texts > 1").select("gram", "key", "texts"))
    first = rare.groupBy("gram").agg(F.min("key").alias("a"))
    family = components(rare.join(first, "gram").filter("key <> a").select("a", F.col("key").alias("b")).distinct())
    family = family.select(F.col("node").alias("key"), F.col("label").alias("family"))
    # The leader's n-grams are the most common ones of its family, as those of an original are.
    known = rare.groupBy("key").agg(F.avg("texts").alias("fame")).join(family, "key")
    leaders = known.groupBy("family").agg(F.max_by("key", F.struct("fame", "key")).alias("leader"))
    members = saved(segments.join(family.join(leaders, "family"), "key"))
    lead = members.filter("key = leader").select("family", "fragment", F.col("grams").alias("lead_grams"), F.col("size").alias("lead_size"))
    partial = members.join(lead, ["family", "fragment"]).select("family", "key", "leader", "size", "lead_size", F.size(F.array_intersect("grams", "lead_grams")).alias("n"))
    sums = partial.groupBy("family", "key", "leader", "size", "lead_size").agg(F.sum("n").alias("n"))
    led = saved(sums.filter(F.col("n") * 100 >= (F.col("size") + F.col("lead_size") - F.col("n")) * percent).select("key", "leader"))
    # Texts linked to their leader need not be compared with each other, only with the rest.
    roles = family.join(led.select("key", F.lit(1).alias("led")), "key", "left").fillna(0, ["led"])
    counts = roles.groupBy("family").agg(F.sum("led").alias("n_led"), F.sum(1 - F.col("led")).alias("n_rest")).filter("n_rest > 0")
    half = BLOCK // 2
    small = F.col("n_led") + F.col("n_rest") <= BLOCK
    rest_parts, led_parts = F.ceil(F.col("n_rest") / half).cast("int"), F.ceil(F.col("n_led") / half).cast("int")
    own = F.when(F.col("led") == 0, F.pmod(F.xxhash64("key"), rest_parts)).otherwise(rest_parts + F.pmod(F.xxhash64("key"), F.greatest(led_parts, F.lit(1))))
    last = F.when(F.col("led") == 0, rest_parts + led_parts).otherwise(rest_parts) - 1
    placed = roles.join(counts, "family").withColumn("part", F.when(small, 0).otherwise(own).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(small, 0).otherwise(last))))
    placed = placed.select("key", F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    rows = segments.join(placed, "key").select("block", "fragment", "key", "size", "grams")
    found = rows.repartition("block").sortWithinPartitions("block", "fragment").mapInArrow(link_blocks(percent), "a long, b long")
    return components(found.union(led.filter("key <> leader")).distinct())


def ngram_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents by four-word n-grams at a Jaccard similarity of 0.85."""
    return ngram_groups(read_table(spark, tables_dir, "documents"))
