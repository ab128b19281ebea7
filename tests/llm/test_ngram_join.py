import random

from salesdiag.llm.ngram_join import ngram_groups


def plain_groups(rows, percent=85):
    """Number of n-grams and smallest linked id of each row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group[top(i)] = top(j)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            lowest[top(i)] = min(doc, lowest.get(top(i), doc))
    return sorted(((doc, len(s), lowest.get(top(i))) for i, ((doc, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def found_groups(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in ngram_groups(df).collect()), key=str)


def test_groups_equal_brute_force(spark):
    pick = random.Random(2)
    word = lambda: f"w{pick.randrange(400)}"
    quote = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(pick.choice([9, 60, 200]))]
        for _ in range(9):  # Made-up near copies at all distances around the limit.
            copy = base.copy()
            for _ in range(pick.randrange(6)):
                at = pick.randrange(len(copy))
                copy[at : at + pick.randrange(2)] = [word()]
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:5] + quote + base[5:]))
    chain = [word() for _ in range(120)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 20, 2)]
    texts += ["a b", "A  b", "a b c", "é É x y", "", " \n", None, None, texts[0], texts[0].upper(), " ".join(quote)]
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)] + [(1, texts[4]), (None, texts[9]), (None, "alone without an id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS key", "doc_id AS size").repartition(5)
    assert found_groups(df) == plain_groups(rows)


def test_empty_table_and_repeated_rows(spark):
    assert found_groups(spark.createDataFrame([], "doc_id long, text string")) == []
    rows = [(5, "a b c d e"), (5, "a b c d e"), (2, None), (2, None)]
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == plain_groups(rows)
