"""Log probability of documents under a recurrent language model of the corpus.

Word counts cover all training documents. The most frequent words, a bounded
number, go to every task; counts of the others are joined. The network starts from
the unigram model, is trained on a bounded first sample, then each task goes on
over all its documents, and the results are averaged.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm import recurrent as rnn
from salesdiag.llm.common import in_training_part, saved, small_slices, words_of
from salesdiag.sources.schema import read_table

END = b""  # no word is empty
CHUNK = 8192


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % rnn.ENDING_CLASSES


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``ending`` and count ``n`` over all texts; each text also has one end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = list(counts)
            columns = [pa.array(words, pa.binary()), pa.array(map(ending, words), pa.int32()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

        for batch in small_slices(batches, "text"):
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
            counts[END] += batch.num_rows
            if len(counts) > 500_000:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The most frequent words and their counts, the totals per ending, and the token
    of every word."""

    def __init__(self, words: list[bytes], counts: np.ndarray, endings: np.ndarray, kinds: np.ndarray):
        # The end is always a frequent word.
        lead = [i for i in np.argsort(-counts, kind="stable").tolist() if words[i] != END][: rnn.FREQUENT - 1]
        front = [words.index(END), *lead] if END in words else lead
        self.words, self.counts = words, counts
        self.tokens = np.array([rnn.FREQUENT + ending(w) for w in words], np.int32)
        rest_n, rest_kinds = endings.astype(float), kinds.astype(float)
        np.subtract.at(rest_n, self.tokens[front] - rnn.FREQUENT, counts[front])
        np.subtract.at(rest_kinds, self.tokens[front] - rnn.FREQUENT, 1)
        self.tokens[front] = np.arange(len(front))
        self.frequent = counts[front]
        self.rest = rest_n
        # log10 of what a count is divided by, for words outside the frequent ones.
        self.shares = np.log10(rest_n + rest_kinds + 1)
        self.index: dict[bytes, int] = {}

    def __getstate__(self):
        return self.__dict__ | {"index": {}}

    def lookup(self, words: list[bytes]) -> np.ndarray:
        """Place of each word among the listed words, -1 for others."""
        self.index = self.index or {w: i for i, w in enumerate(self.words)}
        return np.fromiter(map(self.index.get, words, [-1] * len(words)), np.int32, len(words))

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places and tokens of a text's words and end, and the words that are not listed."""
        words = [*words_of(text), END]
        places = self.lookup(words)
        tokens = self.tokens[places] if len(self.tokens) else np.zeros(len(words), np.int32)
        others = np.flatnonzero(places < 0)
        rare = [words[i] for i in others.tolist()]
        tokens[others] = [rnn.FREQUENT + ending(w) for w in rare]
        return places, tokens, rare


def averaged_training(docs: DataFrame, vocabulary, net) -> rnn.Net:
    """Go on training in each task over all its texts; average by number of tokens.
    Chunks of the networks are summed in parallel, so the driver gets one network."""
    names = sorted(net.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = net.value, 0
        for batch in small_slices(batches, "text", 16 << 20):
            texts = [vocabulary.value.read(t.as_py())[1] for t in batch.column(0)]
            own, tokens = rnn.train(own, texts, rate=0.02), tokens + sum(map(len, texts))
        if tokens:
            flat = np.concatenate([own[k].reshape(-1) for k in names]) * np.float64(tokens)
            parts = [flat[a : a + CHUNK].tobytes() for a in range(0, len(flat), CHUNK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary()), pa.array([float(tokens)] * len(parts))], ["part", "sums", "tokens"]
            )

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = 0.0, 0.0
        for batch in batches:
            for sums, n in zip(batch.column(1), batch.column(2), strict=True):
                total, tokens = total + np.frombuffer(sums.as_py()), tokens + n.as_py()
        mean = (total / tokens).astype(np.float32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([mean], pa.binary())], ["part", "mean"])

    trained = docs.select("text").mapInArrow(run, "part int, sums binary, tokens double")
    parts = trained.groupBy("part").applyInArrow(add, "part int, mean binary").toArrow().sort_by("part").column("mean").to_pylist()
    if not parts:
        return net.value
    flat, at, out = np.frombuffer(b"".join(parts), np.float32), 0, {}
    for k in names:
        out[k] = flat[at : at + net.value[k].size].reshape(net.value[k].shape)
        at += net.value[k].size
    return out


def score_documents(docs: DataFrame, listed_words: int = 1 << 17, first_documents: int = 2000, first_updates: int = 1500) -> DataFrame:
    """Score every document by the language model and by a smoothed unigram model.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities of
    the complete text. Held-out documents are not learned from. NULL texts count as
    empty; their only token is the end. One row per input row; other columns are ignored.
    ``listed_words`` bounds what every task holds, ``first_documents`` and
    ``first_updates`` the training before all documents are used.
    """
    spark = docs.sparkSession
    training = in_training_part("doc_id", 7, 2)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (~training).alias("held_out"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    learned = texts.filter("NOT held_out")
    counts = saved(word_counts(learned))
    sums = {r.ending: r for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect()}
    endings = np.array([sums[i].n if i in sums else 0 for i in range(rnn.ENDING_CLASSES)])
    kinds = np.array([sums[i].kinds if i in sums else 0 for i in range(rnn.ENDING_CLASSES)])
    top = counts.orderBy(F.desc("n"), "word").limit(listed_words).toArrow()
    words = Vocabulary(top.column("word").to_pylist(), top.column("n").to_numpy(), endings, kinds)
    train_tokens, all_log = int(endings.sum()), float(np.log10(endings.sum() + kinds.sum() + 1))

    sample = learned.filter(F.length("text") < 100_000).orderBy(F.xxhash64("doc_id")).limit(first_documents).select("text").toArrow()
    first = [words.read(t)[1] for t in sample.column("text").to_pylist()]
    net = rnn.train(rnn.new_net(words.frequent, words.rest), first, first_updates, passes=3, width=64)
    vocabulary = spark.sparkContext.broadcast(words)
    net = spark.sparkContext.broadcast(averaged_training(learned, vocabulary, spark.sparkContext.broadcast(net)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary.value
        logs, shares = np.log10(own.counts + 1.0), own.shares
        for batch in small_slices(batches, "text", 16 << 20):
            tokens, base, fixed, known, rare, ends = [], [], [], [], [], [0]
            for text in batch.column(2):
                places, t, others = own.read(text.as_py())
                seen, plain = places[places >= 0], t >= rnn.FREQUENT
                listed = places[(places >= 0) & plain]
                tokens.append(t)
                known.append(len(seen))
                base.append(logs[seen].sum() - len(t) * all_log)
                fixed.append(logs[listed].sum() - shares[t[plain] - rnn.FREQUENT].sum())
                rare += others
                ends.append(len(rare))
            score = rnn.log_likelihoods(net.value, tokens) / np.log(10) + np.array(fixed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array([len(t) for t in tokens], pa.int64()), pa.array(known, pa.int64()),
                    pa.array(base), pa.array(score), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary())),
                ],
                ["doc_id", "held_out", "n_tokens", "known", "base", "fixed", "rare"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, known long, base double, fixed double, rare array<binary>"
    parts = saved(texts.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    # What is left: words outside the list, of which ``counts`` knows some.
    rare = parts.select("row", F.explode("rare").alias("word"))
    joined = rare.join(counts.select("word", "n"), "word")
    more = joined.groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    extra = F.coalesce("more", F.lit(0.0))
    return parts.drop("rare").join(more, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + extra).alias("base_score"),
        (F.col("fixed") + extra).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model and unigram scores of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
