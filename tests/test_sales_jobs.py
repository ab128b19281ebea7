"""Forecasts, sales as known in the past, team totals and repaired lines on small rows."""

import datetime as dt
import math

from salesdiag import jobs
from salesdiag.plans import coverage, feed, repair, roster
from salesdiag.plans.forecast import sales_forecast

FEED = "record_id long, mr_pos string, sales_month date, amount double, received_at timestamp"
MAY, JUNE, JULY = dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1)


def at(month, day=1, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def test_forecast_beats_repeating_old_months(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        feed_rows = spark.read.parquet(f"{folder}/monthly_actuals.parquet")
        rows = sales_forecast(feed_rows).collect()
        assert all(math.isfinite(r.forecast) for r in rows)
        assert len(rows) == 6 * len({r.mr_pos for r in rows})
        known = {(r.mr_pos, r.sales_month): r.month_amount for r in feed.r6m_rolling(feed_rows).collect()}
        tested = [r for r in rows if r.backtest]
        assert all(abs(r.actual - known[r.mr_pos, r.sales_month]) < 1e-6 for r in tested)
        error = sum(abs(r.forecast - r.actual) for r in tested)
        assert error <= sum(abs(known[r.mr_pos, JUNE] - r.actual) for r in tested)
        assert error <= sum(abs(known[r.mr_pos, r.sales_month.replace(year=2023)] - r.actual) for r in tested)


def test_later_sales_change_no_backtest(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/monthly_actuals.parquet")
    before = {(r.mr_pos, r.sales_month): r.forecast for r in sales_forecast(rows).filter("backtest").collect()}
    doubled = rows.selectExpr("* except (amount)", "IF(sales_month >= DATE'2024-07-01', amount * 2 + 5, amount) AS amount")
    assert before == {(r.mr_pos, r.sales_month): r.forecast for r in sales_forecast(doubled).filter("backtest").collect()}


def test_sales_as_known_follow_a_record_to_another_representative(spark):
    rows = [(1, "A", MAY, 10.0, at(5, 9)), (1, "A", MAY, 10.0, at(5, 9)), (1, "B", MAY, 12.0, at(6, 1)), (2, "A", MAY, 1.0, at(6, 30, 23)), (2, None, MAY, 1.0, at(8))]
    got = sorted((r.mr_pos, r.known_at, r.amount, r.records) for r in feed.sales_as_known(spark.createDataFrame(rows, FEED)).collect())
    assert got == [("A", JUNE, 10.0, 1), ("A", JULY, 1.0, 1), ("A", dt.date(2024, 9, 1), 0.0, 0), ("B", JULY, 12.0, 1)]


def test_team_totals_follow_the_roster_of_the_month(spark):
    roster_rows = [("m", "d", at(1).date(), MAY), ("m", "e", MAY, None), ("d", "top", at(1).date(), None), ("top", "d", at(1).date(), None), ("e", "gone", at(1).date(), None)]
    positions = spark.createDataFrame(roster_rows, "position_cd string, parent_position_cd string, valid_from date, valid_to date")
    positions = positions.selectExpr("*", "TIMESTAMP'2024-01-01' AS updated_at", *[f"CAST(NULL AS STRING) AS {c}" for c in roster.ROSTER_COLUMNS if c not in positions.columns])
    april = dt.date(2024, 4, 1)
    sales = spark.createDataFrame([(1, "m", april, 1.0, at(5)), (2, "m", MAY, 2.0, at(6)), (3, "m", MAY, -1.0, at(6)), (4, None, MAY, 9.0, at(6))], FEED)
    got = sorted(tuple(r) for r in roster.team_sales_rollup(sales, positions).collect())
    assert got == [("d", april, 1.0, 1, 1), ("e", MAY, 1.0, 1, 2), ("gone", MAY, 1.0, 1, 2), ("m", april, 1.0, 1, 1), ("m", MAY, 1.0, 1, 2), ("top", april, 1.0, 1, 1)]


def test_subtotals_of_an_empty_table(spark, sf0001):
    none = spark.read.parquet(f"{sf0001}/territory_rows.parquet").limit(0)
    assert [tuple(r) for r in coverage.coverage_subtotals(none).collect()] == [("total", None, None, None, 0, 0, 0.0, 0.0, 0.0)]


def test_repairs_are_listed_and_padding_changes_nothing(spark, sf0001):
    rows, accounts = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("territory_rows", "hospitals"))
    lines, quarantine, repairs = repair.repaired_lines(rows, accounts)
    kept = lines.collect()
    assert kept and lines.columns == rows.columns and quarantine.count() > 0
    assert len({(r.mr_pos, r.mr_name) for r in kept}) == len({r.mr_pos for r in kept})
    original = {r.row_id: r for r in rows.collect()}
    listed = {(r.row_id, r.column_name): (r.old_value, r.new_value) for r in repairs.collect()}
    for r in kept:
        for c in ("hco_cd", "mr_name", "dm_name", "hco_city_name"):
            old, new = original[r.row_id][c], r[c]
            assert listed.get((r.row_id, c)) == ((old, new) if old != new else None)
    padded = rows.selectExpr("* except (hco_city_name)", "concat('\u3000 ', hco_city_name, ' ') AS hco_city_name").select(rows.columns)
    again = repair.repaired_lines(padded, accounts)[0]
    assert sorted(map(repr, again.collect())) == sorted(map(repr, kept))


def test_repaired_diagnosis_gives_each_position_one_name(spark, sf0001):
    found = jobs.repaired_diagnosis(spark, sf0001)
    assert found.columns == ["report_name", "row_key", "column_name", "text_value", "number_value"]
    names = found.filter("report_name = 'DM Deployment'").selectExpr("row_key[0] AS code", "row_key[1] AS name").distinct()
    assert names.count() == names.select("code").distinct().count() > 0
