import hashlib
import random

import pytest
from salesdiag.llm.prefix_tree import ends_digests, prefix_tree


def plain_tree(turns, ids=()):
    """Nodes by brute force, from rows (conv_id, turn, role, text)."""
    convs = {c: [] for c in ids if c is not None}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            convs.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, seq in convs.items():
        for d in range(len(seq) + 1):
            members.setdefault(tuple(seq[:d]), []).append(conv)
    out = set()
    for node, here in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        tokens = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = sorted(c for c in here if len(convs[c]) == len(node))
        out.add(
            (min(here), len(node), min(members[node[:-1]]) if node else None, len(here), sum(1 for n in below if len(n) == len(node) + 1),
             len(leaves), tokens, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
        )
    return out


def found_tree(turns, ids=None, **settings):
    nodes, ends = prefix_tree(turns, ids, **settings)
    rows = nodes.join(ends_digests(ends, piece=64), "node", "left").collect()
    empty = hashlib.sha256().hexdigest()
    assert len({r.node for r in rows}) == len(rows)
    return {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256 or empty) for r in rows}


@pytest.mark.parametrize("settings", [{}, {"shares": 2, "room": 3}, {"shares": 5, "room": 50}])
def test_tree_equals_brute_force(spark, settings):
    # Made-up chat turns from a small vocabulary, so that many conversations begin alike.
    pick = random.Random(5)
    rows = [(c, t, pick.choice("ua"), " ".join(pick.choices(["yes", "no"], k=pick.randint(1, 2)))) for c in range(90) for t in range(pick.randint(1, 7))]
    rows += [(200, t, "u", "a long talk") for t in range(150)] + [(201, t, "u", "a long talk") for t in range(90)]
    rows += [(300 + c, 0, "u", "the same") for c in range(60)]
    rows += [(7000000000, None, "u", None), (7000000000, 1, None, "yes"), (-3, 1, "u", ""), (None, 1, "u", "lost")]
    ids = [(500,), (3,), (None,), (500,)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    shuffled = df.selectExpr("*", "text AS node", "turn AS depth").repartition(7)
    got = found_tree(shuffled, spark.createDataFrame(ids, "conv_id long"), **settings)
    assert got == plain_tree(rows, [i for (i,) in ids])


def test_repeated_rows_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert found_tree(spark.createDataFrame([], schema)) == set()
    rows = [(1, 0, "u", "hi"), (1, 0, "u", "hi"), (2, 0, "u", "hi")]
    assert found_tree(spark.createDataFrame(rows, schema)) == plain_tree(rows)
    only = spark.createDataFrame([(4,), (9,)], "conv_id long")
    assert found_tree(spark.createDataFrame([], schema), only) == plain_tree([], [4, 9])
