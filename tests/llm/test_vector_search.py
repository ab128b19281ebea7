import numpy as np
from salesdiag.llm import exact_search, hash_forest


def vectors(spark, rng, n=3000):
    """Random vectors around a few centres, with copies and odd ones."""
    centres = rng.standard_normal((20, 12))
    v = centres[rng.integers(0, 20, n)] + rng.standard_normal((n, 12)) * 0.2
    v[100:160] = v[100]
    rows = [(i, [float(x) for x in np.float32(r)], "e") for i, r in enumerate(v)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.0] * 12]
    rows += [(100_000 + 50 * i, x, "o") for i, x in enumerate(odd)] + [(None, [1.0] * 12, "n")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"), np.float32(v).astype(float)


def test_exact_top_k_equals_brute_force(spark):
    df, v = vectors(spark, np.random.default_rng(0))
    whole = np.floor(v * 256)
    ids = np.r_[np.arange(len(v)), 100_050, 100_250]  # an empty and a zero vector take part
    whole = np.r_[whole, np.zeros((2, 12))]
    got = {}
    for r in exact_search.exact_top_k(df).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    want = {}
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want[ids[q]] = {k + 1: (ids[i], scores[i]) for k, i in enumerate(order)}
    assert got == want
    assert exact_search.exact_top_k(df.limit(0)).collect() == []
    assert exact_search.exact_top_k(df.filter("vec_id = 0")).collect() == []


def test_cover_tree_covers_and_halves():
    points = np.random.default_rng(1).standard_normal((500, 5))
    tree = exact_search.CoverTree(points)
    assert sorted(tree.order.tolist()) == list(range(500))
    for n, children in enumerate(tree.children):
        own = tree.order[tree.begin[n] : tree.end[n]]
        assert np.linalg.norm(points[own] - points[tree.centre[n]], axis=1).max() <= tree.radius[n]
        assert all(tree.radius[c] <= tree.radius[n] / 2 * (1 + 1e-9) for c in children)
        assert sum(tree.end[c] - tree.begin[c] for c in children) in (0, len(own))


def test_hash_forest_recall(spark):
    df, v = vectors(spark, np.random.default_rng(2))
    found = hash_forest.nearest_neighbours(df).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 20))
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = v @ v[q]
        assert np.allclose(own.sort_values("rank")["score"], scores[own.sort_values("rank").vec_id], atol=1e-12)
        scores[q] = -np.inf
        hits += (scores[own.vec_id] >= np.sort(scores)[-20] - 1e-12).sum()
    assert hits >= 0.9 * len(found) and len(found) == 150 * 20
    assert hash_forest.nearest_neighbours(df.limit(0)).collect() == []


def test_hash_forest_fills_the_ranks_of_small_tables(spark):
    rng = np.random.default_rng(3)
    for n, want in ((5, {0: 4}), (30, {0: 20, 20: 20})):
        v = rng.standard_normal((n, 12))
        rows = [(i, [float(x) for x in r / np.linalg.norm(r)]) for i, r in enumerate(v)]
        found = hash_forest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
        assert found.groupby("query_id").vec_id.nunique().to_dict() == want
