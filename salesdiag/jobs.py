"""Runnable jobs: each takes a SparkSession and a folder of stored tables
(``<dir>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (exports, run folders, upserts) write under the shared work
folder named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.plans import coverage, deployment, diagnosis, feed, forecast, incremental, performance, planning, quality, repair, roster, sources_to_base
from salesdiag.plans.workbook_runs import diagnose_workbooks
from salesdiag.sources import headers, sinks
from salesdiag.sources.schema import REQUIRED_COLUMNS, conform_schema, ordered_by_values, read_table
from salesdiag.sources.workbooks import (
    decode_workbooks,
    ingest_workbooks,
    normalize_headers,
    unreadable_files,
    workbook_scan,
)
from salesdiag.streaming import feed_stream

BASE = "territory_rows"


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_schema(read_table(spark, tables_dir, BASE))


def _raw(spark: SparkSession, tables_dir: str, name: str = BASE) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------ the eight reports


def mr_city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.mr_city_coverage(_base(spark, tables_dir))


def personnel_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deployment.personnel_deployment(_base(spark, tables_dir))


def dm_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deployment.dm_deployment(_base(spark, tables_dir))


def rm_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deployment.rm_deployment(_base(spark, tables_dir))


def pt_group_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.pt_group_metrics(_base(spark, tables_dir))


def mr_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.mr_performance(_base(spark, tables_dir))


def dm_city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.dm_city_coverage(_base(spark, tables_dir))


def rm_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.rm_coverage(_base(spark, tables_dir))


# ------------------------------------------------------------ registry and drill-downs


def run_report(spark: SparkSession, tables_dir: str, display_name: str = "MR Performance") -> DataFrame:
    return diagnosis.run_report(_base(spark, tables_dir), display_name)


def segment_deployment(spark: SparkSession, tables_dir: str, segment: str = "hco_segment") -> DataFrame:
    df = _raw(spark, tables_dir)
    return deployment.segment_deployment(conform_schema(df, keep=("row_id", segment)), segment)


def span_of_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deployment.span_of_control(_raw(spark, tables_dir))


def overall_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deployment.overall_benchmarks(_base(spark, tables_dir))


def mr_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.mr_city_summary(_base(spark, tables_dir))


def shared_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.shared_provinces(_base(spark, tables_dir))


def deduplicated_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.deduplicated_potential(_base(spark, tables_dir))


def top_place_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.top_place_per_owner(_base(spark, tables_dir))


def product_group_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _raw(spark, tables_dir)
    return performance.product_group_metrics(conform_schema(df, keep=("row_id", "product_cd")))


def peer_benchmark_external(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _raw(spark, tables_dir)
    return performance.peer_benchmark_external(conform_schema(df, keep=("row_id", "region")))


def position_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DM city coverage rows of the DM with the most base rows."""
    base = _base(spark, tables_dir)
    busiest = diagnosis.busiest_position(base, "dm_pos")
    return diagnosis.position_lookup(coverage.dm_city_coverage(base), "dm_pos", busiest.scalar())


def flagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misaligned DMs: DM city coverage rows whose base city is not a top city."""
    report = coverage.dm_city_coverage(_base(spark, tables_dir))
    return diagnosis.flagged_rows(report, "base_city_aligned", "No")


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = deployment.dm_deployment(_base(spark, tables_dir))
    return diagnosis.ordered_report(report, ["dm_pos", "dm_name"])


def distinct_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_memberships(_base(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_shape(_raw(spark, tables_dir))


def first_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.first_lines(_base(spark, tables_dir), ["mr_pos", "hco_cd"])


def dm_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnosis.dm_scorecard(_raw(spark, tables_dir))


def mr_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnosis.mr_scorecard(_raw(spark, tables_dir))


def diagnosis_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnosis.diagnosis_summary(_raw(spark, tables_dir))


def conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_schema(_raw(spark, tables_dir))


# ------------------------------------------------------------ headers and legacy extracts


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headers.map_columns(_raw(spark, tables_dir, "legacy_rows"))


def legacy_diagnosis(spark: SparkSession, tables_dir: str, display_name: str = "RM Deployment") -> DataFrame:
    canonical = headers.map_columns(_raw(spark, tables_dir, "legacy_rows"))
    return diagnosis.run_report(conform_schema(canonical, keep=()), display_name)


def legacy_full_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight reports on the legacy extract, each written as its own dataset; returned in long form."""
    canonical = ordered_by_values(headers.map_columns(_raw(spark, tables_dir, "legacy_rows")))
    reports = diagnosis.diagnosis_from_summary(diagnosis.line_summary(conform_schema(canonical)).checkpoint())
    run_dir = f"{sinks.new_output_dir(spark, 'legacy_full_diagnosis')}/{sinks.run_folder_name('legacy_rows')}"
    sinks.write_reports(spark, reports, run_dir)
    return diagnosis.diagnosis_cells({name: spark.read.parquet(f"{run_dir}/{name}") for name in reports})


def migrate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename the legacy extract's headers and write it to a new location."""
    out = f"{sinks.new_output_dir(spark, 'migrate_table')}/legacy_rows_canonical"
    sinks.write_dataset(headers.map_columns(_raw(spark, tables_dir, "legacy_rows")), out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ workbooks


def workbook_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook_scan(_raw(spark, tables_dir, "workbook_files"))


def normalize_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_headers(_raw(spark, tables_dir, "workbook_files"))


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all stored workbooks, write the base table and the quarantine,
    and return the base table read back."""
    rows, quarantine = ingest_workbooks(_raw(spark, tables_dir, "workbook_files"))
    out = sinks.new_output_dir(spark, "workbook_ingest")
    sinks.write_dataset(rows, f"{out}/base_table")
    sinks.write_dataset(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/base_table")


def workbook_diagnosis(spark: SparkSession, tables_dir: str, out_dir: str | None = None, sheet: str | None = None) -> DataFrame:
    """Diagnose every stored workbook alone; write one workbook each below ``out_dir``."""
    out_dir = out_dir or sinks.new_output_dir(spark, "diagnosed_workbooks")
    findings, _ = diagnose_workbooks(_raw(spark, tables_dir, "workbook_files"), out_dir, sheet)
    return findings


# ------------------------------------------------------------ exports


def write_report(spark: SparkSession, tables_dir: str, display_name: str = "DM Deployment") -> DataFrame:
    report = diagnosis.run_report(_base(spark, tables_dir), display_name)
    out = f"{sinks.new_output_dir(spark, 'write_report')}/{diagnosis.result_name(display_name)}"
    sinks.write_dataset(report, out)
    return spark.read.parquet(out)


def _diagnosis_reports(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The eight reports from one stored line summary: the base lines are scanned and
    shuffled once for all of them, and each report reads only its own columns."""
    return diagnosis.diagnosis_from_summary(stored_summary(spark, _base(spark, tables_dir)))


def stored_summary(spark: SparkSession, base: DataFrame) -> DataFrame:
    """The line summary of ``base``, written as Parquet to a new folder and read back."""
    path = f"{sinks.new_output_dir(spark, 'line_summary')}/summary"
    sinks.write_dataset(diagnosis.line_summary(base), path)
    return spark.read.parquet(path)


def refreshed_diagnosis(spark: SparkSession, summary: DataFrame, new_base: DataFrame, changed: DataFrame) -> DataFrame:
    """All eight reports of ``new_base`` in long form, from the line ``summary`` that an earlier
    diagnosis stored and the lines ``changed`` since then."""
    path = f"{sinks.new_output_dir(spark, 'line_summary')}/summary"
    sinks.write_dataset(incremental.refresh_summary(summary, new_base, changed), path)
    return diagnosis.diagnosis_cells(diagnosis.diagnosis_from_summary(spark.read.parquet(path)))


def full_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all eight reports into a new run folder; return the run manifest."""
    reports = _diagnosis_reports(spark, tables_dir)
    run_dir = f"{sinks.new_output_dir(spark, 'full_diagnosis')}/{sinks.run_folder_name(BASE)}"
    sinks.write_reports(spark, reports, run_dir)
    return sinks.run_manifest(spark, run_dir, list(reports))


def resume_diagnosis(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Finish a stopped diagnosis run folder; return the run manifest. Nothing is
    computed when only the mark of a complete run is missing, or nothing at all."""
    names = diagnosis.REPORT_NAMES
    if all(sinks.is_complete_dataset(spark, f"{run_dir}/{name}") for name in names):
        sinks.touch(spark, f"{run_dir}/{sinks.COMPLETE_MARKER}")
    else:
        sinks.write_reports(spark, _diagnosis_reports(spark, tables_dir), run_dir)
    return sinks.run_manifest(spark, run_dir, names)


def write_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight reports into one xlsx workbook; return its sheet manifest."""
    reports = _diagnosis_reports(spark, tables_dir)
    path = f"{sinks.new_output_dir(spark, 'write_diagnosis')}/{sinks.run_folder_name(BASE)}.xlsx"
    sheets = [(r.display_name, reports[r.display_name], r.keys) for r in diagnosis.REPORTS]
    sinks.write_workbook(sheets, path)
    return sinks.workbook_manifest(spark, path)


def split_export_by_rm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RM coverage as one workbook per RM; return the manifest read back from the files."""
    report = coverage.rm_coverage(_base(spark, tables_dir))
    out = sinks.new_output_dir(spark, "split_export_by_rm")
    written = sinks.split_workbooks(report, "rm_position_cd", "RM_Coverage_result", out, coverage.RM_KEYS)
    written.write.format("noop").mode("overwrite").save()
    files = spark.read.format("binaryFile").load(f"{out}/*.xlsx").select("path", "content")
    cells = decode_workbooks(files).filter(F.col("problem").isNull() & (F.col("sheet_row") > 1))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return (
        cells.groupBy(name.alias("file_name"))
        .agg(F.count_distinct("sheet_row").cast("long").alias("row_count"))
        .select(
            F.regexp_replace("file_name", r"_RM_Coverage_result\.xlsx$", "").alias("rm_position_cd"),
            "file_name",
            "row_count",
        )
    )


# ------------------------------------------------------------ checks and account analytics


def hierarchy_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hierarchy_conflicts(_raw(spark, tables_dir))


def required_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.required_field_profile(_raw(spark, tables_dir))


def duplicate_row_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_row_groups(_raw(spark, tables_dir))


def hospital_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hospital_enrichment(_raw(spark, tables_dir), _raw(spark, tables_dir, "hospitals"))


def orphan_hospital_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_hospital_rows(_raw(spark, tables_dir), _raw(spark, tables_dir, "hospitals"))


def potential_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.potential_conflicts(_raw(spark, tables_dir), _raw(spark, tables_dir, "hospitals"))


def place_name_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.place_name_cleanup(_raw(spark, tables_dir), _raw(spark, tables_dir, "geo_cities"))


def city_tier_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.city_tier_coverage(_raw(spark, tables_dir))


def pharmacy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.pharmacy_rollup(_raw(spark, tables_dir))


def approx_hospitals_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_hospitals_per_owner(_raw(spark, tables_dir))


def potential_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.potential_quantiles_approx(_raw(spark, tables_dir, "hospitals"))


def potential_decile_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.potential_decile_recompute(_raw(spark, tables_dir, "hospitals"))


def hospital_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hospital_pareto(_raw(spark, tables_dir))


# ------------------------------------------------------------ feed and extract merges


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "monthly_actuals")


def feed_latest_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current-version table of the feed and return it read back."""
    out = f"{sinks.new_output_dir(spark, 'feed_latest_restatement')}/current"
    sinks.write_dataset(feed.feed_latest_restatement(_feed(spark, tables_dir)), out)
    return spark.read.parquet(out)


def monthly_rollup_to_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.monthly_rollup_to_base(_feed(spark, tables_dir))


def r6m_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.r6m_rolling(_feed(spark, tables_dir))


def quarter_growth_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.quarter_growth_by_territory(_feed(spark, tables_dir))


def feed_vs_extract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_vs_extract_reconciliation(_raw(spark, tables_dir), _feed(spark, tables_dir))


def base_extract_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the base extracts; write the current table and the quarantine."""
    current, quarantine = feed.base_extract_upsert(_raw(spark, tables_dir))
    out = sinks.new_output_dir(spark, "base_extract_upsert")
    sinks.write_dataset(current, f"{out}/current")
    sinks.write_dataset(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/current")


def diagnosis_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings that appeared, changed or vanished with the latest month's extracts."""
    rows = _raw(spark, tables_dir)

    def reports(lines: DataFrame) -> dict[str, DataFrame]:
        base = conform_schema(feed.surviving_lines(lines))
        return diagnosis.diagnosis_from_summary(diagnosis.line_summary(base).checkpoint())

    columns = ["source_file", "row_id", "product_cd", *REQUIRED_COLUMNS]
    rows = rows.select(*columns)
    return diagnosis.diagnosis_changes(reports(feed.before_latest_extract(rows)), reports(rows))


def base_table_from_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the base table from feed, roster, account master and targets; write it and read it back."""
    tables = [_raw(spark, tables_dir, t) for t in ("monthly_actuals", "positions", "hospitals", BASE)]
    out = f"{sinks.new_output_dir(spark, 'base_table_from_sources')}/base_table"
    sinks.write_dataset(sources_to_base.base_table_from_sources(*tables), out)
    return spark.read.parquet(out)


def account_code_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account codes found by name and city for lines whose code is missing or unknown."""
    return sources_to_base.account_code_recovery(_raw(spark, tables_dir), _raw(spark, tables_dir, "hospitals"))


def repaired_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnose the repaired base table; write it, the lines left out, all repairs and the reports."""
    lines, quarantine, repairs = repair.repaired_lines(_raw(spark, tables_dir), _raw(spark, tables_dir, "hospitals"))
    out = sinks.new_output_dir(spark, "repaired_diagnosis")
    for name, table in (("base_table", lines), ("quarantine", quarantine), ("repairs", repairs)):
        sinks.write_dataset(table, f"{out}/{name}")
    summary = stored_summary(spark, conform_schema(spark.read.parquet(f"{out}/base_table")))
    run_dir = f"{out}/{sinks.run_folder_name('repaired')}"
    sinks.write_reports(spark, diagnosis.diagnosis_from_summary(summary), run_dir)
    return diagnosis.diagnosis_cells({name: spark.read.parquet(f"{run_dir}/{name}") for name in diagnosis.REPORT_NAMES})


def extract_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the latest month's extracts change in the base table, per key and column."""
    return feed.extract_changes(_raw(spark, tables_dir))


def sales_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per representative as known at each past month-end."""
    return feed.sales_as_known(_feed(spark, tables_dir))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next quarter's monthly sales per representative, with a backtest on the last known one."""
    return forecast.sales_forecast(_feed(spark, tables_dir))


def coverage_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of the company and each region, province and city."""
    return coverage.coverage_subtotals(_raw(spark, tables_dir))


# ------------------------------------------------------------ roster


def team_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of every manager's whole team, as the hierarchy stood then."""
    return roster.team_sales_rollup(feed.feed_latest_restatement(_feed(spark, tables_dir)), _raw(spark, tables_dir, "positions"))


def roster_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.roster_current(_raw(spark, tables_dir, "positions"))


def roster_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the position history table and return it read back."""
    out = f"{sinks.new_output_dir(spark, 'roster_upsert')}/position_history"
    sinks.write_dataset(roster.roster_upsert(_raw(spark, tables_dir, "positions")), out)
    return spark.read.parquet(out)


def roster_asof_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = feed.feed_latest_restatement(_feed(spark, tables_dir))
    return roster.roster_asof_attribution(current, _raw(spark, tables_dir, "positions"))


def roster_span_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.roster_span_check(_raw(spark, tables_dir, "positions"), _raw(spark, tables_dir))


def org_tree_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.org_tree_paths(_raw(spark, tables_dir, "positions"))


# ------------------------------------------------------------ streaming


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A pattern, because a stream accepts a single file only as the match of one.
    return feed_stream.read_feed_stream(spark, f"{tables_dir.rstrip('/')}/monthly_actuals.parque[t]")


def streaming_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a log of record versions; return the monthly totals."""
    out = sinks.new_output_dir(spark, "streaming_monthly_totals")
    q = feed_stream.start_monthly_totals(
        _feed_stream(spark, tables_dir), f"{out}/versions", f"{out}/_checkpoint"
    )
    q.awaitTermination()
    return feed_stream.monthly_totals(spark.read.parquet(f"{out}/versions"))


def streaming_late_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into accepted and quarantined rows; return the per-month summary."""
    out = sinks.new_output_dir(spark, "streaming_late_quarantine")
    q = feed_stream.start_late_split(_feed_stream(spark, tables_dir), f"{out}/rows", f"{out}/_checkpoint")
    q.awaitTermination()
    return feed_stream.late_summary(spark.read.parquet(f"{out}/rows"))


def streaming_dedup_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed dropping exact re-sent rows; return the written rows."""
    out = sinks.new_output_dir(spark, "streaming_dedup_feed")
    q = feed_stream.start_dedup(
        _feed_stream(spark, tables_dir), f"{out}/rows", f"{out}/_checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


# ------------------------------------------------------------ planning


def territory_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed account moves that balance potential and workload per district."""
    return planning.territory_rebalance(_raw(spark, tables_dir), _raw(spark, tables_dir, "hospitals"))


def sales_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted model of the Q2 target scored on every line."""
    scores, _ = planning.sales_regression(_raw(spark, tables_dir))
    return scores


def unreadable_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files that are not readable workbooks, with the reason."""
    return unreadable_files(decode_workbooks(_raw(spark, tables_dir, "workbook_files")))


def workbook_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows held back by ingest: file, sheet row and the numeric
    columns that held text."""
    _, quarantine = ingest_workbooks(_raw(spark, tables_dir, "workbook_files"))
    return quarantine


def off_portfolio_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peer groups selling brands the brand master does not list for them."""
    return quality.off_portfolio_lines(_raw(spark, tables_dir), _raw(spark, tables_dir, "product_brands"))


def territory_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: potential spread per representative before and after the
    proposed rebalancing, and the number of moves."""
    plan = territory_rebalance(spark, tables_dir).checkpoint()
    return planning.territory_balance(plan, planning.district_mrs(_raw(spark, tables_dir)))


def sales_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the sales model next to predicting the mean."""
    _, metrics = planning.sales_regression(_raw(spark, tables_dir))
    return metrics
