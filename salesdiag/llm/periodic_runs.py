"""Find and collapse periodic runs of words, such as a line repeated over and over.

A run is a stretch of words that repeats itself with a period, as long as it can be. A
suffix array enhanced by its longest common prefixes finds all runs without a tree: an
interval of suffixes that share ``depth`` words holds a square (two equal halves of that
length, side by side) wherever a suffix of a smaller child has the one ``depth`` words
before or after it in another child. Such squares end where their run ends. Rotating them
to the left gives the start, and squares of one run are merged to its smallest period.
All texts of a slice of the input share one suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdiag.llm.common import small_slices

# Suffixes that are looked up in one go.
CHUNK = 1 << 21


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and ranks of all substrings of 1, 2, 4, ... words:
    equal substrings have equal ranks. No suffix may be the beginning of another one."""
    order = np.argsort(text, kind="stable").astype(np.int32)
    rank = np.empty(len(text), np.int32)
    starts = np.r_[True, text[order][1:] != text[order][:-1]]
    rank[order] = np.flatnonzero(starts)[np.cumsum(starts) - 1]
    levels, width = [rank], 1
    while True:
        ordered = rank[order]
        same = ordered[1:] == ordered[:-1]
        open_places = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
        if not len(open_places):
            return order, levels
        at = order[open_places]
        keys = rank[at].astype(np.int64) * len(text) + rank[at + width]
        by_key = np.argsort(keys, kind="stable")
        at, keys = at[by_key], keys[by_key]
        order[open_places] = at
        starts = np.r_[True, keys[1:] != keys[:-1]]
        rank = rank.copy()
        rank[at] = open_places[starts][np.cumsum(starts) - 1]
        levels.append(rank)
        width *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix shares with the one before it in order; -1 for the first."""
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = (levels[level][a] == levels[level][b]).astype(np.int32) << level
        a += same
        b += same
    return np.r_[np.int32(-1), a - order[:-1]]


def last_below(values: np.ndarray, at: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each place in ``at`` the last one before it with a smaller value (or an equal one).
    The first value must be smaller than all others. Searches a tree of minima."""
    tree = [values]
    while len(tree[-1]) > 1:
        v = tree[-1] if len(tree[-1]) % 2 == 0 else np.r_[tree[-1], np.iinfo(values.dtype).max]
        tree.append(np.minimum(v[::2], v[1::2]))
    limit = values[at] + or_equal
    node, found = at.copy(), np.full(len(at), -1)
    for level, low in enumerate(tree):
        left = np.flatnonzero((found < 0) & (node % 2 == 1))
        left = left[low[node[left] - 1] < limit[left]]
        found[left] = level
        node[left] -= 1
        up = found < 0
        node[up] //= 2
    for level in range(len(tree) - 1, 0, -1):
        down = np.flatnonzero(found == level)
        right = np.minimum(2 * node[down] + 1, len(tree[level - 1]) - 1)
        node[down] = np.where(tree[level - 1][right] < limit[down], right, 2 * node[down])
        found[down] = level - 1
    return node


def branching_squares(order: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that does not go on to the right."""
    n = len(order)
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    # Each border between two suffixes joins the children on its two sides.
    border = np.flatnonzero(shared > 0)
    begin = last_below(shared, border, True)
    end = n - last_below(np.r_[np.int32(-1), shared[:0:-1]], n - border, False)
    small_left = border - begin <= end - border
    first, size = np.where(small_left, begin, border), np.minimum(border - begin, end - border)
    other, other_end = np.where(small_left, border, begin), np.where(small_left, end, border)
    depth, starts, periods = shared[border].astype(np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    cuts = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + CHUNK, CHUNK))
    for a, b in zip(cuts, [*cuts[1:], len(border)], strict=True):
        which = np.repeat(np.arange(a, b), size[a:b])
        suffix = order[first[which] + np.arange(len(which)) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b])]
        for step in (depth[which], -depth[which]):
            partner = suffix + step
            inside = np.flatnonzero((partner >= 0) & (partner < n))
            there = place[partner[inside]]
            inside = inside[(there >= other[which[inside]]) & (there < other_end[which[inside]])]
            starts.append(np.minimum(suffix[inside], partner[inside]))
            periods.append(depth[which[inside]])
    return np.concatenate(starts), np.concatenate(periods)


def runs_in(text: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs of at least ``least`` words and ``times``
    periods, by start and period."""
    if len(text) < 2:
        return (np.empty(0, np.int64),) * 3
    order, levels = suffix_array(text)
    start, period = branching_squares(order, common_prefixes(order, levels))
    end = start + 2 * period
    # The words that a long enough run has before the square must repeat with it.
    long_enough = np.maximum(least, times * period)
    start, repeated = end - long_enough, long_enough - period
    level = np.log2(repeated).astype(np.int64) if len(repeated) else repeated
    fine = (start >= 0) & (level < len(levels))
    start, end, period, repeated, level = (x[fine] for x in (start, end, period, repeated, level))
    ranks = np.array(levels) if len(start) else np.empty((0, 0))
    last = start + repeated - (1 << level)
    fine = np.flatnonzero((ranks[level, start] == ranks[level, start + period]) & (ranks[level, last] == ranks[level, last + period])) if len(start) else np.empty(0, int)
    start, end, period = start[fine], end[fine], period[fine]
    for level in range(len(levels) - 1, -1, -1):
        before = start - (1 << level)
        at = np.maximum(before, 0)
        turn = (before >= 0) & (levels[level][at] == levels[level][at + period])
        start = np.where(turn, before, start)
    by_run = np.lexsort((period, end, start))
    start, end, period = start[by_run], end[by_run], period[by_run]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    by_start = np.lexsort((period, start))
    return start[by_start], end[by_start], period[by_start]


def text_runs(texts: list[list[bytes]], least: int, times: int) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each list of words."""
    words, owner, place, known = [np.empty(0, np.int64)], [], [], 0
    for number, text in enumerate(texts):
        ids: dict[bytes, int] = {}
        own = np.fromiter((ids.setdefault(w, len(ids)) for w in text), np.int64, len(text))
        # A word of a run occurs once in each period, so the text can be cut at rarer ones.
        rare = np.r_[-1, np.flatnonzero(np.bincount(own, minlength=len(ids))[own] < times), len(own)]
        for i in np.flatnonzero(np.diff(rare) > least).tolist():
            a, b = rare[i] + 1, rare[i + 1]
            # A number of its own ends each piece, so that no run crosses it.
            words.append(np.r_[own[a:b] + known, known + len(ids)])
            owner.append(number)
            place.append(a)
            known += len(ids) + 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    first = np.cumsum([len(w) for w in words])[:-1]
    start, end, period = runs_in(np.concatenate(words), least, times)
    piece = np.searchsorted(first, start, "right") - 1
    for i, a, b, p in zip(piece.tolist(), start.tolist(), end.tolist(), period.tolist(), strict=True):
        found[owner[i]].append((int(place[i] + a - first[i]), b - a, p))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are not in the second or a later period of any run."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with the runs of ``text_col`` in ``runs`` and the text without their repeats in
    ``collapsed``.

    A run has at least ``least`` words and ``times`` periods. ``runs`` holds (``start``, ``length``,
    ``period``), counted in words from 0 and sorted by start and period; no runs give an empty
    list. ``collapsed`` has the remaining words, each run's first period included, joined by
    one space. NULL texts count as empty. Every row is handled by itself, so repeated rows and
    other columns pass through; columns already called ``runs`` or ``collapsed`` are replaced.
    One text is searched as a whole and takes up to about 150 bytes of memory per word.
    """
    docs = docs.drop("runs", "collapsed").withColumn(text_col, F.col(text_col).cast("string"))
    at = docs.columns.index(text_col)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, text_col, 4 << 20):
            texts = [t.split() if t else [] for t in batch.column(at).cast(pa.binary()).to_pylist()]
            found = text_runs(texts, least, times)
            runs = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in rs] for rs in found], kind)
            rest = pa.array([b" ".join(without_repeats(t, r)) for t, r in zip(texts, found, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, rest], [*batch.schema.names, "runs", "collapsed"])

    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    return docs.mapInArrow(run, docs.withColumns({"runs": none, "collapsed": F.lit("")}).schema)
