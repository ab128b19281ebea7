"""Core operators against direct Python computations on made-up rows."""

import random

from pyspark.sql import functions as F

from salesdiag.operators import first_row_per_key, number_rows


def test_number_rows_matches_sorted_enumeration(spark):
    # Made-up keys with NULLs and repeats, spread over many partitions.
    rng = random.Random(5)
    data = [(rng.choice([None, "a", "b", "c", "d"]), rng.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(data, "k string, v int, id int").repartition(11)
    got = number_rows(df, ["k", "v", "id"], "n", num_partitions=7).collect()
    expected = sorted(data, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert sorted(r.n for r in got) == list(range(1, len(data) + 1))
    by_n = {r.n: (r.k, r.v, r.id) for r in got}
    assert [by_n[i + 1] for i in range(len(data))] == expected


def test_number_rows_is_complete_when_partitions_are_sampled(spark):
    # 300,000 rows with a column outside the sort key.
    df = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("k"), F.lit("text").alias("other"))
    got = number_rows(df, ["k"], "n", num_partitions=8)
    ordered = got.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(ordered) == (300_000, 1, 300_000)
    a = got.select("k", "n").toPandas().sort_values("k")
    assert a["n"].is_monotonic_increasing


def test_first_row_per_key_keeps_smallest_row_number(spark):
    # Made-up lines: NULL keys match each other; text and numeric carries.
    rows = [(5, "x", None, "late", 1.0), (2, "x", None, "early", 2.0), (3, None, None, "n1", 3.0), (1, None, None, "n0", None)]
    df = spark.createDataFrame(rows, "row_id long, a string, b string, note string, val double")
    numeric = {(r.a, r.b): (r.row_id, r.val) for r in first_row_per_key(df, ["a", "b"], ["val"]).collect()}
    assert numeric == {("x", None): (2, 2.0), (None, None): (1, None)}
    text = {(r.a, r.b): (r.row_id, r.note) for r in first_row_per_key(df, ["a", "b"], ["note", "val"]).collect()}
    assert text == {("x", None): (2, "early"), (None, None): (1, "n0")}
    assert df.groupBy("a", "b").agg(F.min("row_id")).count() == 2


def test_tree_walk_reports_ok_orphan_and_cycle_chains(spark):
    # Made-up roster: A is the top, B and C report up to it, D points to a
    # missing X, and E and F point at each other.
    import datetime as dt

    from salesdiag.plans import roster

    day = dt.date(2024, 1, 1)
    stamp = dt.datetime(2024, 1, 1)
    rows = [
        ("A", "AD", None),
        ("B", "RM", "A"),
        ("C", "DM", "B"),
        ("D", "DM", "X"),
        ("E", "DM", "F"),
        ("F", "RM", "E"),
    ]
    df = spark.createDataFrame(
        [(code, level, parent, None, None, None, None, None, day, None, stamp) for code, level, parent in rows],
        "position_cd string, position_level string, parent_position_cd string, holder_name string, "
        "base_province_name string, base_city_name string, pt_group string, region string, "
        "valid_from date, valid_to date, updated_at timestamp",
    )
    got = {r.position_cd: (r.status, r.root_cd, r.depth, r.path) for r in roster.org_tree_paths(df, dt.date(2024, 9, 30)).collect()}
    assert got == {
        "A": ("ok", "A", 0, ["A"]),
        "B": ("ok", "A", 1, ["A", "B"]),
        "C": ("ok", "A", 2, ["A", "B", "C"]),
        "D": ("orphan", "X", 1, ["X", "D"]),
        "E": ("cycle", None, None, None),
        "F": ("cycle", None, None, None),
    }
