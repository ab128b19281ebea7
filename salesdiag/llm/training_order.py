"""Token ids of all documents as fixed-length sequences in training order.

Documents are tokenized, joined end to end and cut into sequences. A keyed Feistel
permutation gives every sequence its place in the training order, a slot from 0 to
the number of sequences; where the network's square range is larger than that, it
is applied again until it lands inside (cycle-walking). So the order needs neither
a sort on random numbers nor a stored index, and can be computed for any sequence.
Ranges of slots form shards in which every sequence takes the same number of bytes.
A reader can therefore stop at any slot and go on from there.
"""

from __future__ import annotations

import base64
import math
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm.common import small_slices
from salesdiag.sources.schema import read_table

# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content (base64 token and rank in each line)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each one (the SplitMix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each sequence number: a permutation of 0 .. total-1."""
    side = np.uint64(math.isqrt(max(total - 1, 0)) + 1)
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    keys = mixed(np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    while len(walking):
        left, right = out[walking] // side, out[walking] % side
        for turn in keys:
            left, right = right, (left + mixed(right ^ turn) % side) % side
        out[walking] = left * side + right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def frequent_first(docs: DataFrame, tokens: tiktoken.Encoding) -> np.ndarray:
    """All token ids, the end token included, those most frequent at the start of a few texts first."""
    texts = docs.select(F.substring(F.col("text").cast("string"), 1, 2000).alias("text")).limit(200).toArrow().column("text")
    found = [tokens.encode_to_numpy(t or "", disallowed_special=()) for t in texts.to_pylist()]
    counts = np.bincount(np.concatenate([np.empty(0, np.int64), *found]).astype(np.int64), minlength=tokens.n_vocab + 1)
    return np.argsort(-counts, kind="stable").astype("<u2")


def packed(ids: np.ndarray, places: np.ndarray) -> bytes:
    """Token ids in about half their space. ``places`` has each id's place by frequency; written
    as a UTF-8 character, a small one takes a single byte."""
    text = places[ids].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return pa.compress(text.encode("utf-8", "surrogatepass"), "zstd", asbytes=True)


def unpacked(content: bytes, order: np.ndarray) -> np.ndarray:
    """The token ids that were ``packed``; ``order`` has the id at each place."""
    text = pa.input_stream(pa.py_buffer(content), compression="zstd").read().decode("utf-8", "surrogatepass")
    return order[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]


def token_sequences(docs: DataFrame, ranks: bytes, order: np.ndarray, length: int) -> DataFrame:
    """Sequences of ``length`` token ids, packed by ``order`` and numbered within their task. An
    end token, the first id after the ranks, follows each text and fills up the last sequence."""
    shared, places = docs.sparkSession.sparkContext.broadcast(ranks), np.argsort(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(shared.value)
        end, left, done, task = np.array([tokens.n_vocab], "<u2"), np.empty(0, "<u2"), 0, TaskContext.get().partitionId()

        def cut(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal done
            rows = [packed(x, places) for x in ids.reshape(-1, length)]
            numbers, done = np.arange(done, done + len(rows)), done + len(rows)
            return pa.RecordBatch.from_arrays([pa.array([task] * len(rows), pa.int32()), pa.array(numbers), pa.array(rows, pa.binary())], ["task", "number", "tokens"])

        for batch in small_slices(batches, "text"):
            parts = [left]
            for text in batch.column(0):
                parts += [tokens.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype("<u2"), end]
            ids = np.concatenate(parts)
            whole = len(ids) // length * length
            left = ids[whole:]
            yield cut(ids[:whole])
        if len(left):
            yield cut(np.concatenate([left, np.repeat(end, length - len(left))]))

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "task int, number long, tokens binary")


def in_training_order(docs: DataFrame, ranks_path: str, length: int = 2048, per_shard: int = 4096, key: int = 1) -> DataFrame:
    """All texts of ``docs`` as token sequences in training order.

    One row per sequence: ``shard``, ``slot`` and ``tokens`` (``length`` little-endian two-byte
    ids). Slots run from 0 without gaps; each shard is one partition, sorted, of
    ``per_shard`` sequences (the last may have fewer). ``ranks_path`` is a rank file with
    fewer than 65,536 tokens. NULL and empty texts give one end token; no rows give no
    sequences. Repeated rows are kept. Other columns are ignored. The sequences are
    written once below spark.checkpoint.dir before they are ordered. Until they are in
    order they stay packed, which halves the disk space of that copy and of the shuffle.
    """
    spark = docs.sparkSession
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    written = f"{spark.sparkContext.getCheckpointDir()}/sequences-{uuid.uuid4().hex}"
    order = frequent_first(docs, encoding(ranks))
    token_sequences(docs, ranks, order, length).write.option("compression", "zstd").parquet(written)
    rows = spark.read.parquet(written)
    # One count per task that wrote sequences.
    counts = rows.groupBy("task").agg(F.max("number").alias("last")).toPandas().sort_values("task")
    sizes = counts["last"].to_numpy() + 1
    first, total = dict(zip(counts["task"].tolist(), (np.cumsum(sizes) - sizes).tolist(), strict=True)), int(sizes.sum())
    offsets = spark.sparkContext.broadcast(first)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = np.array([offsets.value[t] for t in batch.column(0).to_pylist()], np.int64)
            slot = slots(start + batch.column(1).to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array((slot // per_shard).astype(np.int32)), pa.array(slot), batch.column(2)], ["shard", "slot", "tokens"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([unpacked(x.as_py(), order).tobytes() for x in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["shard", "slot", "tokens"])

    schema = "shard int, slot long, tokens binary"
    placed = rows.mapInArrow(place, schema).repartitionById(max(1, -(-total // per_shard)), F.col("shard"))
    return placed.sortWithinPartitions("slot").mapInArrow(unpack, schema)


def write_shards(ordered: DataFrame, folder: str) -> None:
    """Write one file per shard, in shard order by name, to a new folder on any file
    system Spark knows. Every sequence takes its token bytes and one line feed."""
    ordered.select(F.col("tokens").cast("string")).write.text(folder)


def read_shards(files: list[str], slot: int = 0, length: int = 2048, per_shard: int = 4096) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, from the sorted files of ``write_shards``."""
    stride = 2 * length + 1
    for number in range(slot // per_shard, len(files)):
        with open(files[number], "rb") as file:
            file.seek(max(0, slot - number * per_shard) * stride)
            while record := file.read(stride):
                yield np.frombuffer(record, "<u2", length)


def shard_rows(spark: SparkSession, folder: str, length: int = 2048, per_shard: int = 4096) -> DataFrame:
    """The sequences in the files of ``write_shards``, with the columns of
    ``in_training_order``. A task holds one file at a time, as its fixed stride tells
    every sequence's slot."""
    stride = 2 * length + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard = int(re.search(r"/part-(\d+)[^/]*$", path)[1])
                rows = [x.tobytes() for x in np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)[:, :-1]]
                slot = shard * per_shard + np.arange(len(rows))
                yield pa.RecordBatch.from_arrays([pa.array([shard] * len(rows), pa.int32()), pa.array(slot), pa.array(rows, pa.binary())], ["shard", "slot", "tokens"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(run, "shard int, slot long, tokens binary")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards of token sequences in training order to a new folder
    ``shards-...`` below spark.checkpoint.dir, and return the sequences in them. The
    byte-level vocabulary of 50,256 tokens lies in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = f"{spark.sparkContext.getCheckpointDir()}/shards-{uuid.uuid4().hex}"
    write_shards(in_training_order(read_table(spark, tables_dir, "documents"), ranks), folder)
    return shard_rows(spark, folder)
