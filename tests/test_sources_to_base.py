"""The base table built from its sources, account code recovery, changes between
two diagnoses and reports on lines without row numbers."""

import duckdb
from conftest import rows_of

from salesdiag import jobs
from salesdiag.plans import diagnosis, feed
from salesdiag.plans.sources_to_base import account_code_recovery
from salesdiag.sources.headers import map_columns
from salesdiag.sources.schema import conform_schema, ordered_by_values, read_table


def test_recovery_by_name_then_by_city(spark):
    master = spark.createDataFrame(
        [("H1", "Ａlpha Clinic", "X"), ("H2", "Beta", "X"), ("H3", "beta ", "Y"), ("H4", "BETA", "Y"), ("H5", " ", "X"), ("H6", None, "X")],
        "hco_cd string, hco_name string, hco_city_name string",
    )
    lines = [
        (1, None, "\u3000ALPHA CLINIC", None, 1, "H1"),
        (2, "", "Beta", "x", 3, "H2"),
        (3, "H9", "Beta", "Y", 3, None),
        (4, "H9", "Beta", None, 3, None),
        (5, None, " ", "X", 0, None),
        (6, None, None, "X", 0, None),
        (7, "h1", "Alpha  Clinic", "X", 0, None),
        (8, "H1", "Beta", "X", None, None),
        (9, None, "Beta", "X", 3, "H2"),
        (9, None, "Beta", "X", 3, "H2"),
    ]
    got = account_code_recovery(spark.createDataFrame([r[:4] for r in lines], "row_id long, hco_cd string, hco_name string, hco_city_name string"), master)
    assert rows_of(got) == sorted([(r[0], r[1], r[2], r[4], r[5]) for r in lines if r[0] != 8], key=repr)


def test_base_table_has_every_key_once_and_can_be_diagnosed(spark, sf0001):
    got = jobs.base_table_from_sources(spark, sf0001)
    keys = ["mr_pos", "hco_cd", "product_cd"]
    wanted = jobs.monthly_rollup_to_base(spark, sf0001).select(keys).union(feed.surviving_lines(read_table(spark, sf0001, "territory_rows")).select(keys)).distinct()
    assert rows_of(got.select(keys)) == rows_of(wanted)
    assert got.select("row_id").distinct().count() == got.count()
    roster = {r.position_cd: r for r in jobs.roster_current(spark, sf0001).collect()}
    for r in got.collect():
        mr, dm, rm = roster.get(r.mr_pos), roster.get(r.dm_pos), roster.get(r.rm_position_cd)
        assert (r.mr_name, r.dm_pos, r.pt_group) == ((mr.holder_name, mr.parent_position_cd, mr.pt_group) if mr else (None, None, None))
        assert (r.dm_name, r.rm_position_cd) == ((dm.holder_name, dm.parent_position_cd) if dm else (None, None))
        assert r.rm_base_province_name == (rm.base_province_name if rm else None)
    assert all(report.count() for report in diagnosis.diagnosis(got).values())


def test_changes_are_the_differing_flags_of_two_diagnoses(spark, sf001):
    rows = feed.surviving_lines(read_table(spark, sf001, "territory_rows"))
    earlier = feed.surviving_lines(feed.before_latest_extract(read_table(spark, sf001, "territory_rows")))
    sides = [{(r.report, tuple(r.row_key), r.flag): r.value for r in diagnosis.flag_values(diagnosis.diagnosis(d)).collect()} for d in (earlier, rows)]
    wanted = {(*k, sides[0].get(k), sides[1].get(k)) for k in sides[0].keys() | sides[1].keys() if sides[0].get(k) != sides[1].get(k)}
    got = jobs.diagnosis_changes(spark, sf001).collect()
    assert wanted and len(got) == len(wanted)
    assert {(r.report, tuple(r.row_key), r.flag, r.before, r.after) for r in got} == wanted


def test_lines_without_numbers_count_from_the_smallest(spark, sf0001):
    stored = map_columns(read_table(spark, sf0001, "legacy_rows"))
    # The same order stated as row numbers by another engine.
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in stored.columns)
    lines = stored.toArrow()
    numbered = duckdb.from_arrow(lines).query("lines", f"SELECT row_number() OVER (ORDER BY {order}) AS row_id, * FROM lines").to_arrow_table()
    expected = diagnosis.diagnosis_cells(diagnosis.diagnosis(conform_schema(spark.createDataFrame(numbered))))
    got = diagnosis.diagnosis_cells(diagnosis.diagnosis(conform_schema(ordered_by_values(stored.repartition(5)))))
    assert rows_of(got) == rows_of(expected)
