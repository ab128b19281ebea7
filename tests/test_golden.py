"""Eight hand-checked rows covering repeats, ties, blank names and groups,
a NULL province and zero or missing prior sales."""

import math

import pytest
from pyspark.sql import types as T

from salesdiag.plans import coverage, deployment, diagnosis, performance

COLUMNS = (
    "row_id rm_position_cd dm_pos mr_pos mr_name mr_base_city_name pt_group hco_province_name "
    "hco_city_name hco_cd hco_potential_value lyq1_actual_sales lyq2_actual_sales tyq1_actual_sales "
    "tyq2_target r6m_actual_sales"
).split()
# Made-up sales lines (codes, names and places are invented for the test).
ROWS = [
    (1, "RM1", "DM1", "MR1", "Ann", "A", "G1", "P1", "A", "H1", 100, 10, 10, 10, 20, 30),
    (2, "RM1", "DM1", "MR1", "Ann", "A", "G1", "P1", "A", "H1", 100, 10, 10, 10, 20, 30),
    (3, "RM1", "DM1", "MR1", "Ann", "A", "G1", "P1", "B", "H2", 150, 30, 20, 5, 60, 60),
    (4, "RM1", "DM1", "MR2", "Bo", "A", "G1", "P1", "B", "H2", 999, 50, 40, 125, 30, 10),
    (5, "RM1", "DM1", "MR3", "Cy", "C", "G1", "P2", "C", "H3", 50, 0, 0, 0, 20, 5),
    (6, "RM2", "DM2", "MR4", "Di", "C", "G2", "P2", "C", "H4", 80, 10, 50, 40, 10, 40),
    (7, "RM2", "DM2", "MR5", None, "C", "G2", "P2", "D", "H5", None, None, None, None, None, None),
    (8, "RM2", "DM2", "MR4", "Di", "C", None, None, "E", "H6", 10, 10, 30, 0, 10, 0),
]
BASES = {"DM1": ("P1", "A"), "DM2": ("P2", "C"), "RM1": ("P1", "A"), "RM2": ("P2", "C")}


def golden_rows():
    out = []
    for r in ROWS:
        d = dict(zip(COLUMNS, r))
        d["dm_name"], d["rm_name"] = d["dm_pos"], d["rm_position_cd"]
        d["dm_base_province_name"], d["dm_base_city_name"] = BASES[d["dm_pos"]]
        d["rm_base_province_name"], d["rm_base_city_name"] = BASES[d["rm_position_cd"]]
        out.append(d)
    return out


def frame(spark, rows):
    text = [c for c in COLUMNS[1:10]] + [
        "dm_name",
        "rm_name",
        "dm_base_province_name",
        "dm_base_city_name",
        "rm_base_province_name",
        "rm_base_city_name",
    ]
    nums = COLUMNS[10:]
    schema = T.StructType(
        [T.StructField("row_id", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in text]
        + [T.StructField(c, T.DoubleType()) for c in nums]
    )
    data = [
        tuple([r["row_id"]] + [r[c] for c in text] + [None if r[c] is None else float(r[c]) for c in nums])
        for r in rows
    ]
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def base(spark):
    return frame(spark, golden_rows())


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_mr_city_coverage(base):
    got = by(coverage.mr_city_coverage(base), "mr_pos", "hco_city_name")
    assert set(got) == {("MR1", "A"), ("MR1", "B"), ("MR2", "B"), ("MR3", "C"), ("MR4", "C")}
    a = got[("MR1", "A")]
    assert (a.r6m_actual_sales, a.hco_potential_value, a.num_cities_covered) == (60, 200, 2)
    assert (a.top_sales_city, a.top_potential_city, a.base_city_aligned) == ("A", "A", "Yes")
    assert (got[("MR1", "B")].r6m_actual_sales, got[("MR1", "B")].hco_potential_value) == (60, 150)
    assert got[("MR2", "B")].base_city_aligned == "No"
    assert got[("MR3", "C")].base_city_aligned == "Yes" and got[("MR4", "C")].num_cities_covered == 1


def test_personnel_deployment(base):
    got = by(deployment.personnel_deployment(base), "hco_province_name")
    p1, p2 = got[("P1",)], got[("P2",)]
    assert (p1.lyq2_actual_sales, p1.tyq2_target, p1.mr_pos, p1.productivity) == (80, 130, 2, 260)
    assert p1.growth_rate == pytest.approx(0.625) and p1.violation == "N"
    assert (p2.lyq2_actual_sales, p2.tyq2_target, p2.mr_pos, p2.productivity) == (50, 30, 3, 40)
    assert p2.growth_rate == pytest.approx(-0.4) and p2.violation == "Y"


def test_manager_deployment(base):
    dm = by(deployment.dm_deployment(base), "dm_pos")
    assert [(dm[(k,)].span_of_control, dm[(k,)].span_range_check, dm[(k,)].productivity, dm[(k,)].violation) for k in ("DM1", "DM2")] == [
        (3, "No", 150, "No"),
        (2, "No", 20, "Yes"),
    ]
    rm = by(deployment.rm_deployment(base), "rm_position_cd")
    assert [(rm[(k,)].span_of_control, rm[(k,)].productivity, rm[(k,)].violation) for k in ("RM1", "RM2")] == [
        (1, 150, "No"),
        (1, 20, "Yes"),
    ]


def test_pt_group_metrics(base):
    got = by(performance.pt_group_metrics(base), "pt_group")
    g1, g2 = got[("G1",)], got[("G2",)]
    assert (g1.lyq1_actual_sales, g1.lyq2_actual_sales, g1.tyq1_actual_sales, g1.tyq2_target, g1.num_people) == (100, 80, 150, 150, 3)
    assert (g1["24Q2_avg_productivity"], g1["24Q1_avg_productivity"]) == (50, 50)
    assert g1["24Q2_growth_rate"] == pytest.approx(0.875) and g1["24Q1_growth_rate"] == pytest.approx(0.5)
    assert (g2.lyq1_actual_sales, g2.lyq2_actual_sales, g2.tyq1_actual_sales, g2.tyq2_target, g2.num_people) == (10, 50, 40, 10, 2)
    assert g2["24Q2_growth_rate"] == pytest.approx(-0.8) and g2["24Q1_growth_rate"] == pytest.approx(3.0)


def test_mr_performance(base):
    got = by(performance.mr_performance(base), "mr_pos", "pt_group")
    assert set(got) == {("MR1", "G1"), ("MR2", "G1"), ("MR3", "G1"), ("MR4", "G2"), ("MR4", None)}
    m1 = got[("MR1", "G1")]
    assert (m1.Q2_Productivity_Index, m1.Q2_Growth, m1.Q1_Productivity_Index, m1.Q1_Growth) == (2, 1.5, 0.5, -0.5)
    assert (m1.Q1_Productivity_Index_Low, m1.Q1_Growth_Low_and_Productivity_Index_Medium) == ("No", "Yes")
    m2 = got[("MR2", "G1")]
    assert m2.Q2_Productivity_Index == pytest.approx(0.6) and m2.Q2_Growth_Low_and_Productivity_Index_Medium == "Yes"
    m3 = got[("MR3", "G1")]
    assert m3.Q2_Growth == math.inf and m3.Q1_Growth is None and m3.Q1_Productivity_Index == 0
    assert (m3.Q2_Productivity_Index_Low, m3.Q1_Productivity_Index_Low) == ("Yes", "Yes")
    m4 = got[("MR4", "G2")]
    assert (m4.Q2_Productivity_Index, m4.Q2_Growth, m4.Q1_Productivity_Index, m4.Q1_Growth) == (4, -0.75, 2, 1)
    n4 = got[("MR4", None)]
    assert n4.Q2_Productivity_Index is None and n4.Q2_Growth == -0.75
    assert {n4[f] for f in diagnosis.report_by_name("MR Performance").flags} == {"No"}


def test_dm_city_coverage(base):
    got = by(coverage.dm_city_coverage(base), "dm_pos", "hco_city_name")
    assert [(got[("DM1", c)].r6m_actual_sales, got[("DM1", c)].hco_potential_value) for c in "ABC"] == [(60, 100), (70, 150), (5, 50)]
    d1 = got[("DM1", "A")]
    assert (d1.top_sales_city, d1.top_potential_city, d1.base_city_aligned, d1.cross_province_all) == ("B", "B", "No", "Yes")
    assert [got[("DM1", c)].cross_province for c in "ABC"] == ["No", "No", "Yes"]
    assert (got[("DM2", "D")].r6m_actual_sales, got[("DM2", "D")].hco_potential_value) == (0, 0)
    assert got[("DM2", "C")].base_city_aligned == "Yes" and got[("DM2", "C")].cross_province_all == "No"
    assert ("DM2", "E") not in got


def test_rm_coverage(base):
    got = by(coverage.rm_coverage(base), "rm_position_cd", "hco_province_name")
    assert [(got[("RM1", p)].r6m_actual_sales, got[("RM1", p)].hco_potential_value) for p in ("P1", "P2")] == [(130, 250), (5, 50)]
    r1 = got[("RM1", "P2")]
    assert (r1.top_sales_province, r1.base_province_aligned, r1.cross_province, r1.multiple_rms) == ("P1", "Yes", "Yes", "Yes")
    assert got[("RM1", "P1")].multiple_rms == "No"
    r2 = got[("RM2", "P2")]
    assert (r2.r6m_actual_sales, r2.hco_potential_value, r2.cross_province_all, r2.multiple_rms) == (40, 80, "No", "Yes")


def test_unknown_report_lists_names(base):
    with pytest.raises(ValueError, match="MR City Coverage.*RM Coverage"):
        diagnosis.run_report(base, "City Coverage")
