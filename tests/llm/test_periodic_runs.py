import random

import numpy as np
from salesdiag.llm.periodic_runs import collapse_runs, runs_in, text_runs


def plain_runs(words, least, times):
    found = {}
    n = len(words)
    for p in range(1, n // times + 1):
        i = 0
        while i + p < n:
            if words[i] != words[i + p]:
                i += 1
                continue
            a = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            if i + p - a >= max(least, times * p):
                found.setdefault((a, i + p), p)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up(pick):
    """Words of a tiny vocabulary with repeated stretches put in."""
    words = [pick.choice("ab" * pick.randint(1, 3) + "cdefgh"[: pick.randint(0, 6)]) for _ in range(pick.randint(0, 60))]
    for _ in range(pick.randint(0, 3)):
        at, period = pick.randint(0, len(words)), [pick.choice("abcx") for _ in range(pick.randint(1, 9))]
        words[at:at] = (period * 12)[: pick.randint(1, 50)]
    return [w.encode() for w in words]


def test_runs_equal_brute_force():
    pick = random.Random(11)
    texts = [made_up(pick) for _ in range(1500)]
    for least, times in ((24, 3), (2, 2), (6, 2), (1, 3), (10, 4)):
        got = text_runs(texts, least, times)
        for text, runs in zip(texts, got, strict=True):
            assert runs == plain_runs(text, least, times), (least, times, text)


def test_a_long_periodic_text():
    one = runs_in(np.r_[np.zeros(50000, np.int64), 1], 24, 3)
    assert [x.tolist() for x in one] == [[0], [50000], [1]]


def test_documents_are_collapsed(spark):
    rows = [(1, "x " + "line of text\n" * 9 + "end"), (1, "x " + "line of text\n" * 9 + "end"), (2, "É é " * 12), (3, None), (4, ""), (None, "no run here")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS runs", "text AS start")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(df).collect()), key=str)
    lines = (1, [(1, 27, 3)], "x line of text end")
    assert got == sorted([lines, lines, (2, [(0, 24, 2)], "É é"), (3, [], ""), (4, [], ""), (0, [], "no run here")], key=str)
    assert collapse_runs(df.limit(0)).collect() == []
