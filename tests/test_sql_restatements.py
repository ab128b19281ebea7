"""Every job with an SQL restatement returns exactly the rows DuckDB computes
from the same stored tables."""

import duckdb
import pytest

from conftest import norm, rows_of
from salesdiag import jobs
from salesdiag.plans import coverage, deployment, diagnosis_sql, feed_sql, performance, quality_sql

TABLES = (
    "territory_rows",
    "legacy_rows",
    "monthly_actuals",
    "positions",
    "hospitals",
    "geo_cities",
    "product_brands",
)

CASES = {
    "mr_city_coverage": (jobs.mr_city_coverage, coverage.MR_CITY_COVERAGE_SQL),
    "personnel_deployment": (jobs.personnel_deployment, deployment.PERSONNEL_DEPLOYMENT_SQL),
    "dm_deployment": (jobs.dm_deployment, deployment.DM_DEPLOYMENT_SQL),
    "rm_deployment": (jobs.rm_deployment, deployment.RM_DEPLOYMENT_SQL),
    "pt_group_metrics": (jobs.pt_group_metrics, performance.PT_GROUP_METRICS_SQL),
    "mr_performance": (jobs.mr_performance, performance.MR_PERFORMANCE_SQL),
    "dm_city_coverage": (jobs.dm_city_coverage, coverage.DM_CITY_COVERAGE_SQL),
    "rm_coverage": (jobs.rm_coverage, coverage.RM_COVERAGE_SQL),
    "run_report": (jobs.run_report, performance.MR_PERFORMANCE_SQL),
    "write_report": (jobs.write_report, deployment.DM_DEPLOYMENT_SQL),
    "segment_deployment": (jobs.segment_deployment, deployment.SEGMENT_DEPLOYMENT_SQL),
    "span_of_control": (jobs.span_of_control, deployment.SPAN_OF_CONTROL_SQL),
    "overall_benchmarks": (jobs.overall_benchmarks, deployment.OVERALL_BENCHMARKS_SQL),
    "mr_city_summary": (jobs.mr_city_summary, coverage.MR_CITY_SUMMARY_SQL),
    "shared_provinces": (jobs.shared_provinces, coverage.SHARED_PROVINCES_SQL),
    "deduplicated_potential": (jobs.deduplicated_potential, coverage.DEDUPLICATED_POTENTIAL_SQL),
    "top_place_per_owner": (jobs.top_place_per_owner, coverage.TOP_PLACE_PER_OWNER_SQL),
    "product_group_metrics": (jobs.product_group_metrics, performance.PRODUCT_GROUP_METRICS_SQL),
    "peer_benchmark_external": (jobs.peer_benchmark_external, performance.PEER_BENCHMARK_EXTERNAL_SQL),
    "full_diagnosis": (jobs.full_diagnosis, diagnosis_sql.FULL_DIAGNOSIS_SQL),
    "write_diagnosis": (jobs.write_diagnosis, diagnosis_sql.WRITE_DIAGNOSIS_SQL),
    "split_export_by_rm": (jobs.split_export_by_rm, diagnosis_sql.SPLIT_EXPORT_BY_RM_SQL),
    "ordered_report": (jobs.ordered_report, diagnosis_sql.ORDERED_REPORT_SQL),
    "position_lookup": (jobs.position_lookup, diagnosis_sql.POSITION_LOOKUP_SQL),
    "flagged_rows": (jobs.flagged_rows, diagnosis_sql.FLAGGED_ROWS_SQL),
    "dm_scorecard": (jobs.dm_scorecard, diagnosis_sql.DM_SCORECARD_SQL),
    "mr_scorecard": (jobs.mr_scorecard, diagnosis_sql.MR_SCORECARD_SQL),
    "diagnosis_summary": (jobs.diagnosis_summary, diagnosis_sql.DIAGNOSIS_SUMMARY_SQL),
    "legacy_diagnosis": (jobs.legacy_diagnosis, diagnosis_sql.LEGACY_DIAGNOSIS_SQL),
    "map_columns": (jobs.map_columns, quality_sql.MAP_COLUMNS_SQL),
    "migrate_table": (jobs.migrate_table, quality_sql.MAP_COLUMNS_SQL),
    "conform_schema": (jobs.conform, quality_sql.CONFORM_SCHEMA_SQL),
    "table_shape": (jobs.table_shape, quality_sql.TABLE_SHAPE_SQL),
    "distinct_memberships": (jobs.distinct_memberships, quality_sql.DISTINCT_MEMBERSHIPS_SQL),
    "first_row_per_key": (jobs.first_row_per_key, quality_sql.FIRST_ROW_PER_KEY_SQL),
    "hierarchy_conflicts": (jobs.hierarchy_conflicts, quality_sql.HIERARCHY_CONFLICTS_SQL),
    "required_field_profile": (jobs.required_field_profile, quality_sql.REQUIRED_FIELD_PROFILE_SQL),
    "duplicate_row_groups": (jobs.duplicate_row_groups, quality_sql.DUPLICATE_ROW_GROUPS_SQL),
    "hospital_enrichment": (jobs.hospital_enrichment, quality_sql.HOSPITAL_ENRICHMENT_SQL),
    "orphan_hospital_rows": (jobs.orphan_hospital_rows, quality_sql.ORPHAN_HOSPITAL_ROWS_SQL),
    "potential_conflicts": (jobs.potential_conflicts, quality_sql.POTENTIAL_CONFLICTS_SQL),
    "place_name_cleanup": (jobs.place_name_cleanup, quality_sql.PLACE_NAME_CLEANUP_SQL),
    "city_tier_coverage": (jobs.city_tier_coverage, quality_sql.CITY_TIER_COVERAGE_SQL),
    "pharmacy_rollup": (jobs.pharmacy_rollup, quality_sql.PHARMACY_ROLLUP_SQL),
    "potential_decile_recompute": (jobs.potential_decile_recompute, quality_sql.POTENTIAL_DECILE_RECOMPUTE_SQL),
    "hospital_pareto": (jobs.hospital_pareto, quality_sql.HOSPITAL_PARETO_SQL),
    "off_portfolio_lines": (jobs.off_portfolio_lines, quality_sql.OFF_PORTFOLIO_LINES_SQL),
    "feed_latest_restatement": (jobs.feed_latest_restatement, feed_sql.FEED_LATEST_RESTATEMENT_SQL),
    "monthly_rollup_to_base": (jobs.monthly_rollup_to_base, feed_sql.MONTHLY_ROLLUP_TO_BASE_SQL),
    "r6m_rolling": (jobs.r6m_rolling, feed_sql.R6M_ROLLING_SQL),
    "quarter_growth_by_territory": (jobs.quarter_growth_by_territory, feed_sql.QUARTER_GROWTH_BY_TERRITORY_SQL),
    "feed_vs_extract_reconciliation": (jobs.feed_vs_extract_reconciliation, feed_sql.FEED_VS_EXTRACT_RECONCILIATION_SQL),
    "base_extract_upsert": (jobs.base_extract_upsert, feed_sql.BASE_EXTRACT_UPSERT_SQL),
    "sales_as_known": (jobs.sales_as_known, feed_sql.SALES_AS_KNOWN_SQL),
    "extract_changes": (jobs.extract_changes, feed_sql.EXTRACT_CHANGES_SQL),
    "team_sales_rollup": (jobs.team_sales_rollup, feed_sql.TEAM_SALES_ROLLUP_SQL),
    "coverage_subtotals": (jobs.coverage_subtotals, coverage.COVERAGE_SUBTOTALS_SQL),
    "roster_current": (jobs.roster_current, feed_sql.ROSTER_CURRENT_SQL),
    "roster_upsert": (jobs.roster_upsert, feed_sql.ROSTER_UPSERT_SQL),
    "roster_asof_attribution": (jobs.roster_asof_attribution, feed_sql.ROSTER_ASOF_ATTRIBUTION_SQL),
    "roster_span_check": (jobs.roster_span_check, feed_sql.ROSTER_SPAN_CHECK_SQL),
    "streaming_monthly_totals": (jobs.streaming_monthly_totals, feed_sql.STREAMING_MONTHLY_TOTALS_SQL),
    "streaming_late_quarantine": (jobs.streaming_late_quarantine, feed_sql.STREAMING_LATE_QUARANTINE_SQL),
    "streaming_dedup_feed": (jobs.streaming_dedup_feed, feed_sql.STREAMING_DEDUP_FEED_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_restatement(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got.columns == want_cols
    assert rows_of(got) == want
