"""Prefix tree of conversations with subtree totals by time-forward processing.

Conversations that begin with the same turns share the nodes of these turns. Totals of
subtrees (leaves, tokens saved by storing a shared turn once) flow from the deepest
nodes to the root. Nodes are sorted by reverse level order; each one takes the totals
that its children have sent it from a priority queue and sends its own to its parent.
The queue spills sorted runs to disk, so memory is bounded at any size of a tree.

The few nodes that many conversations pass through form the top of the tree. What hangs
below it are shards that are processed on their own and in parallel. The totals of their
roots are then summed per parent and the top is processed in the same way.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdiag.llm.common import saved

# Polynomial hashes of the turns modulo a prime, with one random base per lane,
# identify a prefix: four lanes of 31 bits.
PRIME = (1 << 31) - 1
BASES = [int(x) for x in np.random.default_rng(7).integers(1 << 20, PRIME, 4)]
# The top of the tree holds at most TOP_DEPTH nodes for each of TOP_SHARES shares.
TOP_DEPTH, TOP_SHARES = 64, 1000
WORD = r"[^\x20\x09-\x0D]+"


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.r_[out, out * pow(base, len(out), PRIME) % PRIME]
    return out[:n]


def joined(state: tuple[int, list[int]], other: tuple[int, list[int]]) -> tuple[int, list[int]]:
    """Length and lanes of one sequence of turns followed by another."""
    return state[0] + other[0], [(a + pow(b, state[0], PRIME) * c) % PRIME for a, b, c in zip(state[1], BASES, other[1], strict=True)]


NOTHING = (0, [0, 0, 0, 0])


def prefixes(batch: pa.RecordBatch, conv: int | None, state: tuple[int, list[int]]) -> tuple[np.ndarray, np.ndarray, int, tuple[int, list[int]]]:
    """Depth and lanes of every row's prefix, then the last conversation and its state.
    ``state`` is what came before of conversation ``conv``."""
    convs = batch.column("conv_id").to_numpy()
    real = batch.column("real").to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, convs[1:] != convs[:-1]])
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(convs)]))
    count = np.cumsum(real)
    local = count - (count - real)[starts][group]
    hashes = [batch.column(name).to_numpy().view(np.uint64) for name in ("h1", "h2")]
    lanes = []
    for lane, base in enumerate(BASES):
        turn = ((hashes[lane // 2] >> np.uint64(32 * (lane % 2))) % np.uint64(PRIME)).astype(np.int64)
        value = np.cumsum(turn * powers(base, len(convs) + 1)[np.maximum(local - 1, 0)] % PRIME * real)
        before = np.r_[0, value][starts]
        lanes.append((value - before[group]) % PRIME)
    depth, lanes = local, np.array(lanes)
    if conv == convs[0]:
        here = group == 0
        for lane, base in enumerate(BASES):
            lanes[lane, here] = (state[1][lane] + pow(base, state[0], PRIME) * lanes[lane, here]) % PRIME
        depth = depth + state[0] * here
    return depth, lanes, int(convs[-1]), (int(depth[-1]), lanes[:, -1].tolist())


def last_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per partition: its first and last conversation, and the state of the last one."""
    part, first, conv, state = None, None, None, NOTHING
    for batch in batches:
        if batch.num_rows:
            part = batch.column("part")[0].as_py()
            first = batch.column("conv_id")[0].as_py() if first is None else first
            _, _, conv, state = prefixes(batch, conv, state)
    if part is not None:
        yield pa.RecordBatch.from_pydict({"part": [part], "first": [first], "last": [conv], "n": [state[0]], "lanes": [state[1]]})


def as_ids(lanes: np.ndarray) -> pa.Array:
    raw = np.ascontiguousarray(lanes.T.astype("<u4"))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(raw), [None, pa.py_buffer(raw.tobytes())]).cast(pa.binary())


def tree_paths(rows: DataFrame) -> DataFrame:
    """Node and parent node of every turn. ``rows`` has ``conv_id``, ``turn``, ``real`` (false for a
    row that only states that the conversation exists), two hashes and ``words``."""
    # Ranges of turns, so a conversation of any length is spread over tasks. They are stored,
    # since what a range carries over to the next one must fit to the same ranges.
    order = [F.col("conv_id"), F.col("real"), F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    ends = ranged.mapInArrow(last_states, "part long, first long, last long, n long, lanes array<long>").orderBy("part").collect()
    carried, conv, state = {}, None, NOTHING
    for end in ends:
        carried[end.part] = (conv, state)
        own = (end.n, list(end.lanes))
        state = joined(state, own) if conv == end.first == end.last else own
        conv = end.last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, NOTHING
        for batch in batches:
            if not batch.num_rows:
                continue
            if conv is None:
                conv, state = carried[batch.column("part")[0].as_py()]
            before, held = conv, state
            depth, lanes, conv, state = prefixes(batch, conv, state)
            convs, real = batch.column("conv_id").to_numpy(), batch.column("real").to_numpy(zero_copy_only=False)
            fresh = np.r_[before is None or convs[0] != before, convs[1:] != convs[:-1]]
            # A parent is the row before, or what was carried for the first row.
            parent = np.c_[np.array(held[1])[:, None], lanes[:, :-1]] * ~fresh
            words = batch.column("words").to_numpy()
            # A conversation's first row also stands for the root.
            root = np.zeros(int(fresh.sum()), np.int64)
            yield paths_of(convs[fresh], root, np.zeros((4, len(root)), np.int64), None, root)
            yield paths_of(convs[real], depth[real], lanes[:, real], parent[:, real], words[real])

    return ranged.mapInArrow(run, "conv_id long, depth long, node binary, parent binary, words long")


def paths_of(convs: np.ndarray, depth: np.ndarray, node: np.ndarray, parent: np.ndarray | None, words: np.ndarray) -> pa.RecordBatch:
    above = pa.nulls(len(convs), pa.binary()) if parent is None else as_ids(parent)
    return pa.RecordBatch.from_arrays([pa.array(convs), pa.array(depth), as_ids(node), above, pa.array(words)], ["conv_id", "depth", "node", "parent", "words"])


def summed(rows: np.ndarray) -> np.ndarray:
    """Messages (key and totals in rows of an array) sorted and added up by key."""
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    first = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]]) if rows.shape[1] else []
    return np.vstack([rows[:1, first], np.add.reduceat(rows[1:], first, axis=1)]) if len(first) else rows


class MessageQueue:
    """Priority queue of totals on their way to nodes of the next level. More than ``room``
    messages are written to a sorted run in an unnamed file that ends with the task."""

    def __init__(self, room: int):
        self.room, self.level, self.fresh, self.held = room, None, [], 0
        self.coming: list[np.ndarray] = []
        self.runs: list[np.ndarray] = []

    def push(self, keys: np.ndarray, totals: np.ndarray) -> None:
        self.fresh.append(np.vstack([keys, totals]))
        self.held += len(keys)
        if self.held > self.room:
            rows = summed(np.hstack(self.fresh))
            run = np.memmap(tempfile.TemporaryFile(), np.int64, "w+", shape=rows.shape)
            run[:] = rows
            self.coming.append(run)
            self.fresh, self.held = [], 0

    def enter(self, level: int) -> None:
        """Go on to ``level``. Messages to levels above it that have no nodes here are dropped:
        their receivers belong to another shard."""
        if level == self.level:
            return
        here = self.level is not None and level == self.level - 1
        self.runs = [*self.coming, *([summed(np.hstack(self.fresh))] if self.fresh else [])] if here else []
        self.level, self.coming, self.fresh, self.held = level, [], [], 0

    def pop(self, keys: np.ndarray) -> np.ndarray:
        """Totals sent to each of the ascending ``keys``, which must exceed all earlier ones."""
        got = [np.empty((4, 0), np.int64)]
        for i, run in enumerate(self.runs):
            end = np.searchsorted(run[0], keys[-1], "right")
            got.append(np.asarray(run[:, :end]))
            self.runs[i] = run[:, end:]
        rows, out = summed(np.hstack(got)), np.zeros((3, len(keys)), np.int64)
        at = np.searchsorted(keys, rows[0])
        mine = keys[np.minimum(at, len(keys) - 1)] == rows[0]
        out[:, at[mine]] = rows[1:, mine]
        return out


def time_forward(room: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function over nodes in reverse level order, by ``conv_id`` within a level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = MessageQueue(room)
        for batch in batches:
            depths = batch.column("depth").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(depths)) + 1).tolist(), len(depths)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                level = batch.slice(a, b - a)
                number = lambda name, level=level: level.column(name).fill_null(-1).to_numpy()
                queue.enter(int(depths[a]))
                children, leaves, tokens = queue.pop(number("conv_id")) + np.array([number(c) for c in ("n_children", "n_leaves", "saved_tokens")])
                leaves = np.where(children == 0, 1, leaves)
                tokens = tokens + (number("n_convs") - 1) * number("words")
                queue.push(number("parent_conv_id"), np.array([np.ones(b - a, np.int64), leaves, tokens]))
                new = {"n_children": children, "n_leaves": leaves, "saved_tokens": tokens}
                yield pa.RecordBatch.from_arrays([pa.array(new[c]) if c in new else level.column(c) for c in level.schema.names], level.schema.names)

    return run


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, shares: int = TOP_SHARES, room: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree, and where conversations end in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list further
    ``conv_id`` without turns. Turns are ordered by ``turn``, NULL first; turns of the same
    number come in an order that depends on their content alone, and repeated rows are
    repeated turns. NULL roles and texts equal empty ones. Rows without ``conv_id`` are
    ignored, as are other columns. Without any conversation both results are empty.

    Nodes have ``node`` (an id of the sequence of turns), ``conv_id`` (the smallest that begins
    with it), ``depth`` (its number of turns; 0 for the root), ``parent_conv_id``, ``n_convs``
    (conversations that begin with it), ``n_children``, and over its subtree, itself included,
    ``n_leaves`` and ``saved_tokens``: words that need not be stored again if every node's last
    turn is stored once. Its texts are the first ``depth`` turns of conversation ``conv_id``. Ends have ``node`` and ``conv_id``, one row per conversation.

    A node is in the top if more than one in ``shares`` conversations pass it and it lies less
    than 64 turns deep; ``room`` is the number of totals that a task holds in memory.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.lit(True).alias("real"),
        F.xxhash64(F.lit(1), role, text).alias("h1"),
        F.xxhash64(F.lit(2), text, role).alias("h2"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    if conversations is not None:
        none = F.lit(0).cast("long")
        known = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(known.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(False).alias("real"), none.alias("h1"), none.alias("h2"), none.alias("words")))
    paths = saved(tree_paths(rows))
    total = paths.filter("depth = 0").count()
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    # At most TOP_DEPTH x ``shares`` nodes, whatever the input.
    busy = paths.filter(F.col("depth") < TOP_DEPTH).groupBy("node").count().filter(F.col("count") * shares > total)
    top = F.broadcast(busy.select("node", F.lit(True).alias("top")))
    marked = paths.join(top, "node", "left")
    # The shard of a node is the first one on the way to it that is not in the top.
    shards = marked.filter("top IS NULL").groupBy("conv_id").agg(F.min_by(F.xxhash64("node"), "depth").alias("shard"))
    nodes = marked.groupBy("node", "parent", "depth", "words", "top").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    nodes = saved(nodes)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    sums = ["n_children", "n_leaves", "saved_tokens"]
    nodes = nodes.join(above, "parent", "left").withColumns({c: F.lit(0).cast("long") for c in sums})
    order = [F.desc("depth"), F.col("conv_id")]
    below = nodes.filter("top IS NULL").join(shards, "conv_id").drop("top").repartition("shard").sortWithinPartitions(*order)
    below = saved(below.mapInArrow(time_forward(room), below.schema))
    sent = below.filter(F.col("shard") == F.xxhash64("node")).groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    sent = sent.withColumnRenamed("parent", "node")
    upper = nodes.filter("top").drop("top", *sums).join(sent, "node", "left").fillna(0, sums).repartition(1).sortWithinPartitions(*order)
    upper = upper.mapInArrow(time_forward(room), upper.schema)
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", *sums]
    return upper.select(columns).unionByName(below.select(columns)), ends


def ends_digests(ends: DataFrame, piece: int = 1 << 16) -> DataFrame:
    """SHA-256 (``ends_sha256``, lower-case hexadecimal) of the ids of the conversations that
    end at each ``node``: decimal, ascending, joined by commas.

    Ids are first joined to pieces of about ``piece`` bytes in parallel. A digest has to
    read its input in order, so one task then reads the few pieces of a node as a stream."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, convs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            cuts, size = [0], 0
            for i in range(1, len(nodes)):
                size += 8
                if nodes[i] != nodes[i - 1] or size > piece:
                    cuts.append(i)
                    size = 0
            rows = [(nodes[a], convs[a], ",".join(map(str, convs[a:b]))) for a, b in zip(cuts, [*cuts[1:], len(nodes)], strict=True) if b > a]
            yield pa.RecordBatch.from_pydict({"node": pa.array([r[0] for r in rows], pa.binary()), "first": pa.array([r[1] for r in rows], pa.int64()), "ids": pa.array([r[2] for r in rows], pa.string())})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if key == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = ends.select("node", "conv_id").repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined_up = ranged.mapInArrow(pieces, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    return joined_up.mapInArrow(digests, "node binary, ends_sha256 string")
