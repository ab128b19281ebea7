import numpy as np
import xxhash
from salesdiag.llm import near_duplicates as nd


def plain_fingerprint(text, width=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [words[i : i + width] for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_bit_sliced_pairs_equal_plain_distances():
    rng = np.random.default_rng(3)
    v = rng.integers(0, 2**64, 200, dtype=np.uint64)
    v = np.unique(np.r_[v, v[:90] ^ np.uint64(5), v[:60] ^ np.uint64(1 << 63), v[:70] ^ np.uint64(7)])
    for radius in (0, 1, 2, 3, 5):
        i, j = nd.close_pairs(v, radius)
        want = {(a, b) for a in range(len(v)) for b in range(a + 1, len(v)) if (int(v[a]) ^ int(v[b])).bit_count() <= radius}
        assert set(zip(i.tolist(), j.tolist(), strict=True)) == want


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 300, 400)) for _ in range(12)]
    # Made-up texts: copies, near copies, odd and empty ones.
    texts = [*base, *base[:5], *[t + " end" for t in base[:6]], *[t.replace("w7 ", "w8 ") for t in base], None, "", " \n", "A b", "a  B", "É x y z"]
    texts += [base[0] + " " + " ".join(["tail"] * k) for k in range(40)]
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in nd.near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == group


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    # A chain of fingerprints that share their upper half, more than one block holds.
    values = sorted({(i ^ (i >> 1)) for i in range(3000)})
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    found = nd.components(nd.links(df, 2)).collect()
    assert len(found) == len(values) and {r.label for r in found} == {0}


def test_long_chains_take_few_rounds_and_keep_size_estimates_small(spark, monkeypatch):
    nodes = np.random.default_rng(2).permutation(600).tolist()
    df = spark.createDataFrame(list(zip(nodes, nodes[1:], strict=False)), "a long, b long")
    rounds, real = [], nd.saved
    monkeypatch.setattr(nd, "saved", lambda rows: rounds.append(rows) or real(rows))
    found = nd.components(df)
    assert {(r.node, r.label) for r in found.collect()} == {(n, 0) for n in nodes}
    assert len(rounds) <= 15
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 30


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(empty).collect() == []
    same = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in nd.near_duplicates(same).collect()) == [(0, 5), (2, 2), (5, 5), (5, 5)]
