"""Document quality by a convolutional network over bytes.

Each byte has a learned vector, and another one where it repeats what stood a few
bytes before. Filters run over overlapping chunks of bytes that
cover the whole document; the strongest response of every filter, wherever it
occurs, feeds a small dense layer that gives one probability. The network is
plain numpy: it is trained on a bounded sample of labelled documents and then
scores all documents in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdiag.llm.common import in_training_part, small_slices
from salesdiag.sources.schema import read_table

WIDTH, STRIDE, VECTOR, FILTERS, HIDDEN = 12, 4, 6, 32, 16
# A byte repeats if the 8 bytes from it on also stand 2 to 24 bytes earlier.
LAGS = range(2, 25)
GAP = 32
# Bytes whose filter responses are held at once.
PART = 1 << 19

Network = dict[str, np.ndarray]


def new_network(seed: int) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {
        "bytes": draw(0.5, 512, VECTOR),
        "filters": draw((WIDTH * VECTOR) ** -0.5, WIDTH * VECTOR, FILTERS),
        "filter_bias": np.zeros(FILTERS, np.float32),
        "dense": draw(FILTERS**-0.5, FILTERS, HIDDEN),
        "dense_bias": np.zeros(HIDDEN, np.float32),
        "out": draw(HIDDEN**-0.5, HIDDEN),
        "out_bias": np.zeros(1, np.float32),
    }


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts in one array, and the number of each text's first
    chunk. A symbol is a byte, plus 256 where it repeats. Each text is followed by
    zeros, so that no text is seen as the continuation of another."""
    spans = np.array([-(-len(t) // STRIDE) * STRIDE + GAP for t in texts], np.int64)
    data = np.frombuffer(b"".join(t.ljust(n, b"\0") for t, n in zip(texts, spans, strict=True)) + bytes(8), np.uint8)
    runs = np.lib.stride_tricks.as_strided(data.view(np.uint8), (len(data) - 8, 8), (1, 1)).copy().view(np.uint64)[:, 0]
    repeats = np.zeros(len(runs), bool)
    for lag in LAGS:
        repeats[lag:] |= runs[lag:] == runs[:-lag]
    repeats &= data[:-8] > 0
    return data[:-8] + repeats * np.int16(256), (np.cumsum(spans) - spans) // STRIDE


def responses(net: Network, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every chunk's vectors, and the response of every filter to it (0 at least)."""
    vectors = net["bytes"][data].reshape(-1)
    count = (len(data) - WIDTH) // STRIDE + 1
    step = vectors.itemsize
    chunks = np.lib.stride_tricks.as_strided(vectors, (count, WIDTH * VECTOR), (STRIDE * VECTOR * step, step))
    found = np.maximum(chunks @ net["filters"] + net["filter_bias"], 0)
    for back in range(1, WIDTH // STRIDE):  # chunks that run into the next text
        found[first[1:] - back] = 0
    return chunks, found


def probability(net: Network, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(pooled @ net["dense"] + net["dense_bias"])
    return hidden, 1 / (1 + np.exp(-np.clip(hidden @ net["out"] + net["out_bias"], -30, 30)))


def score(net: Network, texts: list[bytes]) -> np.ndarray:
    """Probability of good quality for each whole text."""
    pooled = np.zeros((len(texts), FILTERS), np.float32)
    pieces: list[tuple[int, bytes]] = []
    for i, text in enumerate(texts):  # very long texts go through in overlapping parts
        pieces += [(i, text[a : a + PART + WIDTH]) for a in range(0, max(1, len(text)), PART)]
    at = 0
    while at < len(pieces):
        end, held = at, 0
        while end < len(pieces) and (end == at or held + len(pieces[end][1]) <= PART):
            held += len(pieces[end][1])
            end += 1
        data, first = laid_out([t for _, t in pieces[at:end]])
        best = np.maximum.reduceat(responses(net, data, first)[1], first, axis=0)
        np.maximum.at(pooled, [i for i, _ in pieces[at:end]], best)
        at = end
    return probability(net, pooled)[1].astype(float)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.004, seed: int = 0) -> Network:
    """Fit the network by Adam. Both labels weigh alike in total. A part of the good
    texts is cut to a short piece each time, since good texts can be short too."""
    net, rng = new_network(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.02, 0.98))
    weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    mean, square, step = {k: 0.0 for k in net}, {k: 0.0 for k in net}, 0
    total = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            part = [texts[i] for i in rows]
            for k in np.flatnonzero((labels[rows] > 0) & (rng.random(len(rows)) < 0.3)):
                start, size = rng.integers(0, len(part[k]) + 1), rng.integers(1, 200)
                part[k] = part[k][start : start + size]
            data, first = laid_out(part)
            chunks, found = responses(net, data, first)
            ends = np.r_[first[1:], len(found)]
            top = np.array([a + found[a:b].argmax(0) for a, b in zip(first, ends, strict=True)])
            pooled = found[top, np.arange(FILTERS)]
            hidden, p = probability(net, pooled)
            slope = (p - labels[rows]) * weight[rows] / len(rows)
            back = np.outer(slope, net["out"]) * (1 - hidden**2)
            up = (back @ net["dense"].T) * (pooled > 0)
            to_bytes = up[:, :, None] * net["filters"].T[None]
            used = data[top[:, :, None] * STRIDE + np.arange(WIDTH)].reshape(-1)
            spread = to_bytes.reshape(-1, VECTOR)
            grads = {
                "bytes": np.stack([np.bincount(used, spread[:, k], 512) for k in range(VECTOR)], 1),
                "filters": np.einsum("df,dfk->kf", up, chunks[top]),
                "filter_bias": up.sum(0),
                "dense": pooled.T @ back,
                "dense_bias": back.sum(0),
                "out": hidden.T @ slope,
                "out_bias": slope.sum(keepdims=True),
            }
            step += 1
            pace = rate * min(1.0, 2 * (1 - step / (total + 1)))
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                net[k] = (net[k] - change).astype(np.float32)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, total_bytes: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``rows`` labelled training documents and ``total_bytes`` of text, chosen
    by a hash of their id. This bounds what is sent to the driver. Single texts of more
    than a quarter of ``total_bytes`` are left out, so that none takes the others' place."""
    marked = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    marked = marked.filter(in_training_part("doc_id", 4, 2)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    joined = texts.join(F.broadcast(marked), "doc_id").filter(F.length("text") <= total_bytes // 4)
    upto = F.sum(F.length("text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    kept = joined.withColumn("upto", upto).filter(F.col("upto") <= total_bytes).select("text", "quality").toArrow()
    return kept.column("text").to_pylist(), kept.column("quality").to_numpy()


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, sample_bytes: int = 32 << 20, keep_columns: bool = False) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``
    (1 if the score is 0.7 or more), or with ``keep_columns`` all columns of ``docs``,
    then ``score`` and ``predicted``.

    The network learns from at most ``sample_rows`` labelled documents and
    ``sample_bytes`` of text that are not held out, none of them longer than a quarter of
    ``sample_bytes`` (8 MB by default), and sees nothing but text. One row
    per input row; NULL texts score like empty ones. Labels other than 0 and 1 are
    ignored; a document labelled twice counts once. Without labels every score is that
    of an untrained network. Columns called ``score``
    or ``predicted`` are replaced.
    """
    texts, marks = labelled_sample(docs, labels, sample_rows, sample_bytes)
    net = docs.sparkSession.sparkContext.broadcast(train(texts, marks))

    kept = docs.drop("score", "predicted") if keep_columns else docs.select("doc_id", (~in_training_part("doc_id", 4, 2)).alias("held_out"), "text")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text"):
            found = pa.array(score(net.value, [(t or "").encode() for t in batch.column(at).to_pylist()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "score"])

    scored = kept.mapInArrow(run, kept.withColumn("score", F.lit(0.0)).schema)
    scored = scored if keep_columns else scored.drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents, learned from the labels table."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
