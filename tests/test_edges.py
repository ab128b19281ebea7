"""Boundary cases of the report rules: thresholds, ties, IEEE division,
first-row de-duplication, empty input and missing columns."""

import math

import pytest

from test_golden import frame, golden_rows
from salesdiag.plans import coverage, deployment, diagnosis, performance
from salesdiag.sources.schema import conform_schema


def row(**kw):
    base = golden_rows()[0].copy()
    base.update(kw)
    return base


def test_city_count_threshold(spark):
    three = [row(row_id=i, hco_city_name=c) for i, c in enumerate("ABC", 1)]
    four = [row(row_id=10 + i, mr_pos="MR9", hco_city_name=c) for i, c in enumerate("ABCD", 1)]
    got = {r.mr_pos: r.multi_city_coverage for r in coverage.mr_city_coverage(frame(spark, three + four)).collect()}
    assert got == {"MR1": "No", "MR9": "Yes"}


def test_one_city_name_in_two_provinces_counts_once(spark):
    rows = [row(row_id=1, hco_province_name="P1"), row(row_id=2, hco_province_name="P2")]
    out = coverage.mr_city_coverage(frame(spark, rows)).collect()
    assert len(out) == 2 and {r.num_cities_covered for r in out} == {1}


@pytest.mark.parametrize("span,expected", [(5, "No"), (6, "Yes"), (10, "Yes"), (11, "No")])
def test_dm_span_range(spark, span, expected):
    rows = [row(row_id=i, mr_pos=f"M{i}") for i in range(span)]
    (r,) = deployment.dm_deployment(frame(spark, rows)).collect()
    assert r.span_of_control == span and r.span_range_check == expected


@pytest.mark.parametrize("span,expected", [(5, "No"), (6, "Yes"), (8, "Yes"), (9, "No")])
def test_rm_span_range(spark, span, expected):
    rows = [row(row_id=i, dm_pos=f"D{i}", dm_name=f"D{i}") for i in range(span)]
    (r,) = deployment.rm_deployment(frame(spark, rows)).collect()
    assert r.span_range_check == expected


def _low_target_team(spark, span, code_col, member_col):
    # One small team with a low target against a large second manager.
    small = [row(row_id=i, **{member_col: f"M{i}", "tyq2_target": 1}) for i in range(span)]
    big_kw = {code_col: "BIG", member_col: "X"}
    if code_col == "dm_pos":
        big_kw["dm_name"] = "BIG"
    else:
        big_kw["rm_name"] = "BIG"
    big = [row(row_id=100, tyq2_target=1000, **big_kw)]
    return frame(spark, small + big)


@pytest.mark.parametrize("span,expected", [(6, "Yes"), (7, "No")])
def test_dm_violation_span_limit(spark, span, expected):
    df = _low_target_team(spark, span, "dm_pos", "mr_pos")
    got = {r.dm_pos: r.violation for r in deployment.dm_deployment(df).collect()}
    assert got["DM1"] == expected


@pytest.mark.parametrize("span,expected", [(5, "Yes"), (6, "No")])
def test_rm_violation_span_limit(spark, span, expected):
    df = _low_target_team(spark, span, "rm_position_cd", "dm_pos")
    got = {r.rm_position_cd: r.violation for r in deployment.rm_deployment(df).collect()}
    assert got["RM1"] == expected


def test_productivity_equal_to_floor_is_no_violation(spark):
    # Benchmark 90 over two DMs; 0.7 * 90 is 63 in decimal but 62.99999999999999
    # in binary doubles, so a total of 63 is not below the floor.
    rows = [row(row_id=1, tyq2_target=63), row(row_id=2, dm_pos="D2", dm_name="D2", tyq2_target=117)]
    got = {r.dm_pos: r.violation for r in deployment.dm_deployment(frame(spark, rows)).collect()}
    assert got["DM1"] == "No"


def test_value_equal_to_overall_is_no_violation(spark):
    rows = [row(row_id=1, hco_province_name="P1"), row(row_id=2, hco_province_name="P2", mr_pos="MR2")]
    got = deployment.personnel_deployment(frame(spark, rows)).collect()
    assert {r.violation for r in got} == {"N"}


def test_index_exactly_0_7_with_low_growth_is_medium(spark):
    # Group average 10 (two MRs with 7 and 13); MR1's growth is below the group's.
    rows = [
        row(row_id=1, tyq2_target=7, lyq2_actual_sales=10),
        row(row_id=2, mr_pos="MR2", mr_name="Bo", tyq2_target=13, lyq2_actual_sales=2),
    ]
    got = {r.mr_pos: r for r in performance.mr_performance(frame(spark, rows)).collect()}
    assert got["MR1"].Q2_Productivity_Index == pytest.approx(0.7)
    assert got["MR1"].Q2_Growth_Low_and_Productivity_Index_Medium == "Yes"


def test_negative_current_over_zero_prior_is_minus_infinity(spark):
    rows = [row(row_id=1, tyq2_target=-5, lyq2_actual_sales=0)]
    (r,) = performance.mr_performance(frame(spark, rows)).collect()
    assert r.Q2_Growth == -math.inf


def test_group_growth_zero_over_zero_gives_no_medium(spark):
    rows = [row(row_id=1, tyq2_target=0, lyq2_actual_sales=0), row(row_id=2, mr_pos="MR2", tyq2_target=0, lyq2_actual_sales=0)]
    out = performance.mr_performance(frame(spark, rows)).collect()
    assert all(r["24Q2_growth_rate"] is None for r in out)
    assert {r.Q2_Growth_Low_and_Productivity_Index_Medium for r in out} == {"No"}


def test_blank_hospital_codes_of_a_place_are_one_account(spark):
    rows = [row(row_id=1, hco_cd=None, hco_potential_value=10), row(row_id=2, hco_cd=None, hco_potential_value=99)]
    (r,) = coverage.dm_city_coverage(frame(spark, rows)).collect()
    assert r.hco_potential_value == 10


def test_first_duplicate_with_blank_potential_adds_zero(spark):
    rows = [row(row_id=1, hco_potential_value=None), row(row_id=2, hco_potential_value=99)]
    (r,) = coverage.dm_city_coverage(frame(spark, rows)).collect()
    assert r.hco_potential_value == 0


def test_name_only_on_duplicate_rows_gets_null_potential(spark):
    rows = [row(row_id=1), row(row_id=2, dm_name="DM1 (acting)")]
    got = {r.dm_name: r.hco_potential_value for r in coverage.dm_city_coverage(frame(spark, rows)).collect()}
    assert got == {"DM1": 100, "DM1 (acting)": None}


def test_no_potential_anywhere_gives_null_top_city(spark):
    rows = [row(row_id=1, dm_name=None), row(row_id=2, dm_name="DM1")]
    (r,) = coverage.dm_city_coverage(frame(spark, rows)).collect()
    assert r.hco_potential_value is None and r.top_potential_city is None and r.top_sales_city == "A"


def test_nan_measures_count_as_missing(spark):
    rows = [row(row_id=1, r6m_actual_sales=float("nan")), row(row_id=2)]
    (r,) = coverage.mr_city_coverage(frame(spark, rows)).collect()
    assert r.r6m_actual_sales == 30


def test_empty_input_gives_empty_reports_with_schemas(spark):
    empty = frame(spark, golden_rows()).limit(0)
    reports = diagnosis.diagnosis(empty)
    cols = [len(df.columns) for df in reports.values()]
    assert cols == [12, 7, 6, 6, 10, 19, 14, 14]
    assert all(df.count() == 0 for df in reports.values())


def test_missing_required_column_is_named(spark):
    df = frame(spark, golden_rows()).drop("pt_group", "hco_cd")
    with pytest.raises(ValueError, match="pt_group.*hco_cd|hco_cd.*pt_group"):
        conform_schema(df)


def test_segment_may_be_a_column_of_the_reports(spark, sf0001):
    from salesdiag import jobs

    assert jobs.segment_deployment(spark, sf0001, "pt_group").count() > 0
