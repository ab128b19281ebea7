"""Territory rebalancing keeps every account once inside its district and never
widens the potential spread; the sales model beats the mean on held-out
lines; an incremental refresh equals a full recompute."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from salesdiag import jobs
from salesdiag.plans import coverage, diagnosis, incremental, planning
from salesdiag.sources.schema import conform_schema, read_table


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return read_table(spark, sf001, "territory_rows")


def test_rebalance_keeps_accounts_in_district_and_narrows_spread(rows):
    plan = planning.territory_rebalance(rows).cache()
    accounts = planning.district_accounts(rows)
    assert plan.count() == accounts.count()
    assert plan.groupBy("dm_pos", "hco_cd").count().filter("count > 1").count() == 0
    district_mrs = planning.district_mrs(rows)
    outside = plan.join(
        district_mrs.withColumnRenamed("mr_pos", "proposed_mr"), ["dm_pos", "proposed_mr"], "left_anti"
    )
    assert outside.count() == 0
    balance = planning.territory_balance(plan).collect()
    assert all(b.spread_after <= b.spread_before + 1e-6 for b in balance)
    assert sum(b.moves for b in balance) > 0


def test_rebalance_of_one_small_district(spark):
    # Made-up district: one representative holds both accounts, a second has none.
    df = spark.createDataFrame(
        [
            (1, "D1", "M1", "H1", 100.0, 10.0),
            (2, "D1", "M1", "H2", 100.0, 10.0),
            (3, "D1", "M2", None, None, 0.0),
        ],
        "row_id long, dm_pos string, mr_pos string, hco_cd string, hco_potential_value double, r6m_actual_sales double",
    )
    plan = {r.hco_cd: r for r in planning.territory_rebalance(df).collect()}
    assert {r.proposed_mr for r in plan.values()} == {"M1", "M2"}
    assert sum(r.moved for r in plan.values()) == 1


def test_idle_representatives_count_in_the_spread(spark):
    # Made-up district: M1 holds both accounts, one with its potential only in the master.
    df = spark.createDataFrame(
        [(1, "D1", "M1", "H1", 40.0, 1.0), (2, "D1", "M1", "H2", None, 1.0), (3, "D1", "M2", None, None, 0.0)],
        "row_id long, dm_pos string, mr_pos string, hco_cd string, hco_potential_value double, r6m_actual_sales double",
    )
    master = spark.createDataFrame([("H2", 40.0)], "hco_cd string, hco_potential_value double")
    plan = planning.territory_rebalance(df, master)
    (b,) = planning.territory_balance(plan, planning.district_mrs(df)).collect()
    assert (b.spread_before, b.spread_after, b.moves) == (80.0, 0.0, 1)


def test_large_district_is_balanced_without_a_limit_on_moves():
    # Made up: one of twenty representatives holds all 100,000 accounts.
    n = 100_000
    accounts = pd.DataFrame({"dm_pos": "D", "hco_cd": [f"H{i}" for i in range(n)], "potential": np.arange(n) % 97 + 1.0, "workload": 1, "current_mr": "M00", "mr_pos": "M00"})
    idle = pd.DataFrame({"dm_pos": "D", "mr_pos": [f"M{i:02}" for i in range(1, 20)]})
    plan = planning._balance(pd.concat([accounts, idle], ignore_index=True))
    loads = plan.groupby("proposed_mr")["workload"].sum() / n + plan.groupby("proposed_mr")["potential"].sum() / plan["potential"].sum()
    assert len(plan) == n and len(loads) == 20 and loads.max() - loads.min() < 1e-3


def test_sales_model_beats_the_mean_on_held_out_lines(spark, rows):
    scores, metrics = planning.sales_regression(rows, max_iter=20)
    assert scores.count() == rows.count()
    (m,) = metrics.collect()
    assert m.held_out_rows > 100
    assert m.rmse < m.baseline_rmse and m.r2 > 0.5


def test_incremental_refresh_equals_full_recompute(spark, rows):
    month = F.regexp_extract("source_file", r"_(\d{6})\.xlsx$", 1)
    latest = rows.agg(F.max(month)).first()[0]
    previous = rows.filter(month != latest)
    arrival = rows.filter(month == latest)
    new_rows = previous.unionByName(arrival)
    changed = incremental.changed_lines(previous, new_rows)
    assert changed.count() == arrival.count()
    new_base = conform_schema(new_rows)
    dm = incremental.refresh_dm_city_coverage(coverage.dm_city_coverage(conform_schema(previous)), new_base, changed)
    assert rows_of(dm) == rows_of(coverage.dm_city_coverage(new_base))
    rm = incremental.refresh_rm_coverage(coverage.rm_coverage(conform_schema(previous)), new_base, changed)
    assert rows_of(rm) == rows_of(coverage.rm_coverage(new_base))


def test_incremental_refresh_after_removed_lines(spark, rows):
    # Lines of one DM disappear from the new extract.
    dm = rows.filter(F.col("dm_pos").isNotNull()).select("dm_pos").first()[0]
    new_rows = rows.filter((F.col("dm_pos") != dm) | F.col("dm_pos").isNull() | (F.col("row_id") % 2 == 0))
    changed = incremental.changed_lines(rows, new_rows)
    old_base, new_base = conform_schema(rows), conform_schema(new_rows)
    rm = incremental.refresh_rm_coverage(coverage.rm_coverage(old_base), new_base, changed)
    assert rows_of(rm) == rows_of(coverage.rm_coverage(new_base))


def test_refreshed_diagnosis_equals_full_recompute(spark, rows):
    # Lines are added, removed and altered; some keys are NULL in both versions.
    part = F.crc32(F.col("row_id").cast("string").cast("binary")) % 100
    pairs = F.pmod(F.xxhash64("mr_pos", "hco_cd"), F.lit(10))
    old = rows.filter((pairs > 0) | (part > 10))
    new = rows.filter((pairs != 1) | (part > 20)).withColumn(
        "r6m_actual_sales", F.when((pairs == 2) & (part < 30), F.col("r6m_actual_sales") + 1).otherwise(F.col("r6m_actual_sales"))
    )
    changed = incremental.changed_lines(old, new)
    stored, new_base = jobs.stored_summary(spark, conform_schema(old)), conform_schema(new)
    kept = stored.join(changed, stored.mr_pos.eqNullSafe(changed.mr_pos) & stored.hco_cd.eqNullSafe(changed.hco_cd), "left_anti")
    assert 0 < kept.count() < stored.count()
    got = jobs.refreshed_diagnosis(spark, stored, new_base, changed)
    assert rows_of(got) == rows_of(diagnosis.diagnosis_cells(diagnosis.diagnosis(new_base)))


def test_off_portfolio_lines_flags_unlisted_and_unknown_brands(spark):
    # Made-up lines and brand master: G1 may sell A only; brand Z is unknown.
    from salesdiag.plans import quality

    rows = spark.createDataFrame(
        [("M1", "G1", "A", 1.0), ("M1", "G1", "B", 2.0), ("M2", "G1", "B", 3.0), ("M3", "G2", "Z", 4.0), ("M4", None, "B", 5.0)],
        "mr_pos string, pt_group string, product_cd string, r6m_actual_sales double",
    )
    brands = spark.createDataFrame([("A", ["G1"]), ("B", ["G2"])], "product_cd string, pt_groups array<string>")
    got = {(r.pt_group, r.product_cd): (r.lines, r.mrs, r.r6m_actual_sales, r.known_brand) for r in quality.off_portfolio_lines(rows, brands).collect()}
    assert got == {("G1", "B"): (2, 2, 5.0, True), ("G2", "Z"): (1, 1, 4.0, False)}
