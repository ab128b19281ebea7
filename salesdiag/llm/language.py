"""Language of documents, and of the spans of mixed-language text.

Each word is scored in every language by its letter trigrams. The script of a word
first narrows the candidates to the languages written in it. A Viterbi pass with a
penalty for switching then finds the best sequence of languages over the words of
a document, so single odd words do not break a span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.llm.common import in_training_part, small_slices
from salesdiag.sources.schema import read_table

TRIGRAMS = 1 << 15
SCORES = 1 << 26  # scores held at a time
NONE = TRIGRAMS  # the trigram number of what belongs to no word
# First UTF-8 bytes of scripts: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic,
# South and South-East Asian, Georgian to Greek extended, Kana, Han, Hangul, others.
SCRIPT_STARTS = (0x00, 0xCE, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE)
SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), "right") - 1
LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256))
A_LETTER = re.compile(r"[^\W\d_]")


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all texts one after another: the trigram ending at every byte, where each
    word starts, its script, and each text's number of words."""
    parts = [b"  " + t.lower().encode("utf-8", "replace").translate(LETTERS) + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    wide = data.astype(np.uint32)
    mixed = (wide[:-2] * np.uint32(961) + wide[1:-1] * np.uint32(31) + wide[2:]) * np.uint32(2654435761)
    codes = np.concatenate([np.full(2, NONE, np.int32), (mixed >> np.uint32(17)).astype(np.int32)])
    space = data == 32
    codes[1:][space[1:] & space[:-1]] = NONE
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    ends = np.cumsum([len(p) for p in parts])
    words = np.diff(np.searchsorted(starts, ends), prepend=0)
    return codes, starts, SCRIPT[data[starts]], words


class Model:
    """Log probabilities of trigrams and the scripts of each language."""

    def __init__(self, counts: dict[str, np.ndarray], scripts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        found = np.array([counts[k] for k in self.languages], np.float64).reshape(-1, TRIGRAMS)
        chance = (found + 0.2) / (found.sum(1, keepdims=True) + 0.2 * TRIGRAMS)
        self.scores = np.zeros((TRIGRAMS + 1, len(self.languages)), np.float32)
        self.scores[:TRIGRAMS] = np.log(chance).T
        written = np.array([scripts[k] for k in self.languages], np.float64).reshape(-1, len(SCRIPT_STARTS))
        self.start = np.log((written.sum(1) + 1) / (written.sum() + len(written)))
        # A language is a candidate for a script that a thousandth of its words use.
        allowed = (written >= 0.001 * written.sum(1, keepdims=True)) & (written > 0)
        allowed[:, ~allowed.any(0)] = True
        self.barred = np.where(allowed.T, 0, -1e6).astype(np.float32)


def best_languages(scores: np.ndarray, words: np.ndarray, start: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word (Viterbi), for all texts side by side."""
    order = np.argsort(-words, kind="stable")
    first, sizes = (np.cumsum(words) - words)[order], words[order]
    out = np.zeros(len(scores), np.int16)
    if not len(scores):
        return out
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    stays, tops = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
    value = np.tile(start, (len(words), 1))
    for t, k in enumerate(active):
        at, now = first[:k] + t, value[:k]
        if t:
            top = now.argmax(1)
            switched = now[np.arange(k), top][:, None] - penalty
            stays[at], tops[at] = now >= switched, top
            now = np.maximum(now, switched)
        value[:k] = now + scores[at]
    state = value.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        at = first[:k] + t
        out[at] = state[:k]
        state[:k] = np.where(stays[at, state[:k]], state[:k], tops[at])
    return out


def piece_size(model: Model) -> int:
    """Bytes of text whose scores in all languages take about a quarter of a GB."""
    return max(1 << 12, min(8 << 20, SCORES // max(1, len(model.languages))))


def word_scores(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Score of every word in each language, for all texts one after another, and each
    text's number of words."""
    codes, starts, script, words = trigrams(texts)
    if not len(starts):
        return np.zeros((0, len(model.languages)), np.float32), words
    return np.add.reduceat(model.scores[codes], starts, axis=0) + model.barred[script], words


def pieces(text: str, size: int) -> list[str]:
    """``text`` cut at white space into pieces of about ``size`` characters. Letters without
    any white space for as long again are cut too, and then count as several words."""
    cuts = [0]
    while len(text) - cuts[-1] > size:
        space = re.compile(r"\s").search(text, cuts[-1] + size, cuts[-1] + 2 * size)
        cuts.append(space.start() if space else min(len(text), cuts[-1] + 2 * size))
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True) if b > a]


def long_text_languages(model: Model, text: str, size: int, penalty: float) -> np.ndarray:
    """The language of every word of one very long text. The values at the start of each
    piece are kept, and the choices within it are worked out again on the way back."""

    def walk(scores: np.ndarray, value: np.ndarray, begins: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stays, tops = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
        for t, own in enumerate(scores):
            if t or not begins:
                tops[t] = value.argmax()
                switched = value[tops[t]] - penalty
                stays[t] = value >= switched
                value = np.maximum(value, switched)
            value = value + own
        return value, stays, tops

    parts, values, known = pieces(text, size), [model.start], [False]
    for part in parts:
        scores = word_scores(model, [part])[0]
        values.append(walk(scores, values[-1], not known[-1])[0] if len(scores) else values[-1])
        known.append(known[-1] or len(scores) > 0)
    state, found = int(values[-1].argmax()), []
    for part, value, begun in zip(reversed(parts), values[-2::-1], known[-2::-1], strict=True):
        scores = word_scores(model, [part])[0]
        _, stays, tops = walk(scores, value, not begun)
        own = np.zeros(len(scores), np.int16)
        for t in range(len(scores) - 1, -1, -1):
            own[t] = state
            state = state if stays[t, state] else int(tops[t])
        found.append(own)
    return np.concatenate(found[::-1])


def identify(model: Model, texts: list[str | None], penalty: float) -> list[tuple[str, float, list[dict]]]:
    """Language, its share of the words, and the spans, for each whole text."""
    has_letter = [bool(t) and A_LETTER.search(t) is not None for t in texts]
    if not model.languages:
        return [("und", 0.0, [])] * len(texts)
    size = piece_size(model)
    if len(texts) > 1 and (long := [i for i, t in enumerate(texts) if t and len(t) > size]):
        found = identify(model, [None if i in long else t for i, t in enumerate(texts)], penalty)
        for i in long:
            found[i] = identify(model, [texts[i]], penalty)[0]
        return found
    if len(texts) == 1 and has_letter[0] and len(texts[0]) > size:
        chosen = long_text_languages(model, texts[0], size, penalty)
        words = np.array([len(chosen)])
    else:
        scores, words = word_scores(model, [t if ok else "" for t, ok in zip(texts, has_letter, strict=True)])
        chosen = best_languages(scores, words, model.start, penalty)
    found, at = [], 0
    for ok, n in zip(has_letter, words.tolist(), strict=True):
        own, at = chosen[at : at + n], at + n
        if not ok or not n:
            found.append(("und", 0.0, []))
            continue
        counts = np.bincount(own, minlength=len(model.languages))
        cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), n]
        spans = [{"first_word": a, "words": b - a, "lang": model.languages[own[a]]} for a, b in zip(cuts, cuts[1:], strict=False)]
        found.append((model.languages[counts.argmax()], float(counts.max() / n), spans))
    return found


def learn(docs: DataFrame) -> Model:
    """Count trigrams and scripts per language over all given documents. What reaches
    the driver is one sum per language and trigram or script."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small_slices(batches, "text"):
            langs = np.array(batch.column(1).to_pylist())
            texts = np.array(batch.column(0).to_pylist(), object)
            for lang in np.unique(langs).tolist():
                codes, _, script, _ = trigrams(texts[langs == lang].tolist())
                both = np.bincount(codes, minlength=TRIGRAMS + 1)[:TRIGRAMS], np.bincount(script, minlength=len(SCRIPT_STARTS))
                sums[lang] = sums.get(lang, 0) + np.concatenate(both)
        for lang, found in sums.items():
            kinds = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(kinds)), pa.array(kinds.astype(np.int32)), pa.array(found[kinds].astype(np.int64))], ["lang", "kind", "n"]
            )

    rows = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
    summed = rows.mapInArrow(run, "lang string, kind int, n long").groupBy("lang", "kind").agg(F.sum("n").alias("n")).toPandas()
    counts, scripts = {}, {}
    for lang, part in summed.groupby("lang"):
        full = np.zeros(TRIGRAMS + len(SCRIPT_STARTS))
        full[part["kind"]] = part["n"]
        counts[lang], scripts[lang] = full[:TRIGRAMS], full[TRIGRAMS:]
    return Model(counts, scripts)


def identify_languages(docs: DataFrame, penalty: float = 12.0) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (the
    share of words in that language) and ``spans`` (first word, number of words, language).

    Learns from ``text`` and ``lang`` of the documents that are not held out. Words here
    are runs of letters. A text that is NULL or has no letter is ``und`` with score 0, as
    is every text if there is nothing to learn from. One row per input row; other
    columns are ignored.
    """
    training = in_training_part("doc_id", 3, 1)
    model = docs.sparkSession.sparkContext.broadcast(learn(docs.filter(training)))
    schema = "doc_id long, held_out boolean, lang_pred string, score double, spans array<struct<first_word:int,words:int,lang:string>>"
    span = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", piece_size(model.value)):
            lang, score, spans = zip(*identify(model.value, batch.column(2).to_pylist(), penalty), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lang), pa.array(score), pa.array(spans, span)],
                ["doc_id", "held_out", "lang_pred", "score", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), (~training).alias("held_out"), "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
