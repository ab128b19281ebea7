"""Properties and brute-force checks: partitioning does not change results,
repeats add sales but not de-duplicated potential, legacy and canonical
inputs agree, approximations stay in bounds, the tree walk matches a direct
walk, and report plans stay inside the JVM."""

import math
import re

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from salesdiag.plans import coverage, deployment, diagnosis, quality, roster
from salesdiag.sources import headers
from salesdiag.sources.schema import conform_schema, read_table


@pytest.fixture(scope="module")
def base(spark, sf001):
    return conform_schema(read_table(spark, sf001, "territory_rows"))


def test_repartitioning_changes_nothing(base):
    shuffled = base.repartition(13, "hco_cd")
    for build in (coverage.dm_city_coverage, coverage.rm_coverage, deployment.dm_deployment):
        assert rows_of(build(base)) == rows_of(build(shuffled))


def test_repeating_rows_doubles_sales_but_not_deduplicated_potential(base):
    shift = base.agg(F.max("row_id")).first()[0] + 1
    doubled = base.unionByName(base.withColumn("row_id", F.col("row_id") + shift))
    once = {r.dm_pos + r.dm_name + r.hco_city_name + r.hco_province_name: r for r in coverage.dm_city_coverage(base).collect()}
    twice = {r.dm_pos + r.dm_name + r.hco_city_name + r.hco_province_name: r for r in coverage.dm_city_coverage(doubled).collect()}
    assert once.keys() == twice.keys()
    for k, r in once.items():
        assert twice[k].r6m_actual_sales == pytest.approx(2 * r.r6m_actual_sales)
        assert twice[k].hco_potential_value == r.hco_potential_value
    r1 = {(r.mr_pos, r.hco_city_name, r.hco_province_name, r.mr_name): r.hco_potential_value for r in coverage.mr_city_coverage(base).collect()}
    r1x2 = {(r.mr_pos, r.hco_city_name, r.hco_province_name, r.mr_name): r.hco_potential_value for r in coverage.mr_city_coverage(doubled).collect()}
    assert all(r1x2[k] == pytest.approx(2 * v) for k, v in r1.items())


def test_legacy_and_canonical_inputs_agree(spark, sf001):
    canonical = read_table(spark, sf001, "territory_rows").drop("row_id", "source_file", "sheet_row")
    legacy = headers.unmap_columns(canonical)
    back = headers.map_columns(legacy)
    assert back.columns == canonical.columns
    assert rows_of(deployment.rm_deployment(back)) == rows_of(deployment.rm_deployment(canonical))


def test_renames_that_collide_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "MR_Pos int, mr_pos int")
    with pytest.raises(ValueError, match="mr_pos"):
        headers.rename_columns(df, {"MR_Pos": "mr_pos"})


def test_approximate_distinct_accounts_within_five_percent(spark, sf001):
    rows = read_table(spark, sf001, "territory_rows")
    est = {r.dm_pos: r.accounts_estimate for r in quality.approx_hospitals_per_owner(rows).collect()}
    exact = {
        r.dm_pos: r.n
        for r in rows.filter(F.col("dm_pos").isNotNull()).groupBy("dm_pos").agg(F.count_distinct("hco_cd").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_potential_quantiles_respect_rank_tolerance(spark, sf001):
    hosp = read_table(spark, sf001, "hospitals")
    values = {}
    for r in hosp.collect():
        v = r.hco_potential_value
        if v is not None and not math.isnan(v):
            values.setdefault(r.hco_province_name, []).append(v)
    for r in quality.potential_quantiles_approx(hosp).collect():
        vs = sorted(values[r.hco_province_name])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_tree_walk_matches_direct_walk(spark, sf001):
    positions = read_table(spark, sf001, "positions")
    snap = {r.position_cd: r.parent_position_cd for r in roster.roster_current(positions).collect()}

    def walk(code):
        path = [code]
        while True:
            parent = snap[path[0]] if path[0] in snap else None
            if path[0] not in snap:
                return "orphan", path
            if parent is None:
                return "ok", path
            if parent in path:
                return "cycle", None
            path.insert(0, parent)

    got = {r.position_cd: (r.status, r.path) for r in roster.org_tree_paths(positions).collect()}
    assert got.keys() == snap.keys()
    for code in snap:
        status, path = walk(code)
        assert got[code] == (status, path)


def test_report_plans_have_no_python_and_no_unpartitioned_window(base):
    for r in diagnosis.REPORTS:
        plan = r.build(base)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
        windows = [line for line in plan.splitlines() if "Window [" in line]
        # A window node prints its partition keys as the second bracket group;
        # an empty group would move all rows into one task.
        assert all(not re.search(r"\], \[\](,|$)", line) for line in windows)


def test_reports_correct_when_one_account_holds_a_third_of_lines(spark, sf001, scratch):
    # Built for the test: every third line is moved onto one account.
    import duckdb

    from conftest import norm
    from salesdiag.plans import coverage as cov

    rows = read_table(spark, sf001, "territory_rows")
    hot = rows.withColumn("hco_cd", F.when(F.col("row_id") % 3 == 0, F.lit("HOT")).otherwise(F.col("hco_cd")))
    hot.write.parquet(f"{scratch}/territory_rows.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW territory_rows AS SELECT * FROM read_parquet('{scratch}/territory_rows.parquet/*.parquet')")
    base = conform_schema(read_table(spark, scratch, "territory_rows"))
    for build, sql in ((cov.dm_city_coverage, cov.DM_CITY_COVERAGE_SQL), (cov.rm_coverage, cov.RM_COVERAGE_SQL)):
        want = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
        assert rows_of(build(base)) == want
