"""The diagnosis: eight named reports in a fixed order, and views built on them.

``REPORTS`` is the registry. :func:`run_report` runs one report by display
name, :func:`diagnosis` builds all eight lazy plans over one input, and the
remaining functions are drill-downs and summaries of those reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdiag.functions import flag, measure
from salesdiag.operators import number_rows
from salesdiag.plans import coverage, deployment, performance
from salesdiag.sources.schema import REQUIRED_TEXT, conform_schema


@dataclass(frozen=True)
class Report:
    display_name: str
    name: str
    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    flags: tuple[str, ...]
    yes: str = "Yes"


REPORTS: tuple[Report, ...] = (
    Report(
        "MR City Coverage",
        "mr_city_coverage",
        coverage.mr_city_coverage,
        coverage.MR_KEYS,
        ("multi_city_coverage", "base_city_aligned"),
    ),
    Report(
        "Personnel Deployment",
        "personnel_deployment",
        deployment.personnel_deployment,
        ("hco_province_name",),
        ("violation",),
        "Y",
    ),
    Report(
        "DM Deployment",
        "dm_deployment",
        deployment.dm_deployment,
        ("dm_pos", "dm_name"),
        ("span_range_check", "violation"),
    ),
    Report(
        "RM Deployment",
        "rm_deployment",
        deployment.rm_deployment,
        ("rm_position_cd", "rm_name"),
        ("span_range_check", "violation"),
    ),
    Report("PT Group Metrics", "pt_group_metrics", performance.pt_group_metrics, ("pt_group",), ()),
    Report(
        "MR Performance",
        "mr_performance",
        performance.mr_performance,
        ("mr_pos", "mr_name", "pt_group"),
        (
            "Q2_Productivity_Index_Low",
            "Q2_Growth_Low_and_Productivity_Index_Medium",
            "Q1_Productivity_Index_Low",
            "Q1_Growth_Low_and_Productivity_Index_Medium",
        ),
    ),
    Report(
        "DM City Coverage",
        "dm_city_coverage",
        coverage.dm_city_coverage,
        coverage.DM_KEYS,
        ("base_city_aligned", "cross_province", "cross_province_all"),
    ),
    Report(
        "RM Coverage",
        "rm_coverage",
        coverage.rm_coverage,
        coverage.RM_KEYS,
        ("base_province_aligned", "cross_province", "cross_province_all", "multiple_rms"),
    ),
)

REPORT_NAMES: tuple[str, ...] = tuple(r.display_name for r in REPORTS)


def report_by_name(display_name: str) -> Report:
    for r in REPORTS:
        if r.display_name == display_name:
            return r
    raise ValueError(
        f"unknown report {display_name!r}; valid reports are: {', '.join(REPORT_NAMES)}"
    )


def run_report(df: DataFrame, display_name: str) -> DataFrame:
    """Run one report by display name; MR Performance gets the group metrics
    of the same input."""
    return report_by_name(display_name).build(df)


def diagnosis(df: DataFrame) -> dict[str, DataFrame]:
    """All eight reports, in order, over one conformed input (lazy plans)."""
    base = conform_schema(df)
    return {r.display_name: r.build(base) for r in REPORTS}


# Group keys of the line summary: every key any report groups or de-duplicates by.
SUMMARY_KEYS: tuple[str, ...] = tuple(
    dict.fromkeys(
        coverage.MR_KEYS
        + coverage.DM_KEYS
        + coverage.RM_KEYS
        + coverage.DM_DEDUP
        + coverage.RM_DEDUP
        + ("mr_pos", "dm_pos", "rm_position_cd", "pt_group", "hco_cd")
    )
)
SUMMED = (
    "r6m_actual_sales",
    "lyq1_actual_sales",
    "lyq2_actual_sales",
    "tyq1_actual_sales",
    "tyq2_target",
    "hco_potential_value",
)
FIRST_POTENTIAL = "first_potential"


def line_summary(base: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per distinct combination of all report keys and the account.

    Carries the measures summed (NULL when all are missing), the first row
    number and the potential on that row. Every report of the diagnosis
    gives the same rows from this summary as from the lines, because sums add
    up, distinct counts only see key columns, and the first line of an
    account lies in the summary row with the smallest first row number. Further
    columns to group by can be named in ``also``.
    """
    return base.groupBy(*also, *SUMMARY_KEYS).agg(
        *[F.sum(measure(m)).alias(m) for m in SUMMED],
        F.min("row_id").alias("row_id"),
        F.min_by(measure("hco_potential_value"), F.col("row_id")).alias(FIRST_POTENTIAL),
    )


def diagnosis_from_summary(summary: DataFrame, per: str | None = None) -> dict[str, DataFrame]:
    """All eight reports, in order, from a :func:`line_summary`. The reports that compare with
    whole-table benchmarks take them from the rows of one value of ``per`` if it is given."""
    out = {}
    for r in REPORTS:
        if r.build in (coverage.dm_city_coverage, coverage.rm_coverage):
            out[r.display_name] = r.build(summary, potential=FIRST_POTENTIAL)
        elif r.build in (deployment.personnel_deployment, deployment.dm_deployment, deployment.rm_deployment):
            out[r.display_name] = r.build(summary, per=per)
        else:
            out[r.display_name] = r.build(summary)
    return out


# Digits in front of every text while the lines of many files are diagnosed together.
TAG = 15


def diagnosis_per_file(lines: DataFrame) -> dict[str, DataFrame]:
    """All eight reports for each ``file_no`` of ``lines`` by itself, in one plan for all files.

    Every text carries the number of its file while the reports are built. So equal codes
    and places of two files are different ones, whatever a report groups or joins by.
    Each report has ``file_no`` as its first column.
    """
    base = conform_schema(lines, keep=("row_id", "file_no"))
    tag = F.lpad(F.col("file_no").cast("string"), TAG, "0")
    tagged = base.withColumns({c: F.concat(tag, F.col(c)) for c in REQUIRED_TEXT})
    summary = line_summary(tagged, also=["file_no"]).checkpoint()
    out = {}
    for r in REPORTS:
        report = diagnosis_from_summary(summary, per="file_no")[r.display_name]
        own = F.substring(F.col(r.keys[0]), 1, TAG)
        plain = {c: F.when(F.startswith(F.col(c), own), F.expr(f"substring(`{c}`, {TAG + 1})")).otherwise(F.col(c)) for c, t in report.dtypes if t == "string"}
        out[r.display_name] = report.select(own.cast("long").alias("file_no"), *[plain.get(c, F.col(c)).alias(c) for c in report.columns])
    return out


def report_cells(report: DataFrame, entry: Report, keep: Sequence[str] = ()) -> DataFrame:
    """A report in long form: one row per report row and column outside its key, with the
    value in ``text_value`` or ``number_value``. All reports share this shape; columns named in
    ``keep`` come first and unchanged."""
    types = dict(report.dtypes)

    def cell(c: str) -> F.Column:
        text = types[c] == "string"
        return F.struct(
            F.lit(c).alias("column_name"),
            (F.col(c) if text else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None) if text else F.col(c)).cast("double").alias("number_value"),
        )

    return report.select(
        *keep,
        F.lit(entry.display_name).alias("report_name"),
        F.array(*entry.keys).alias("row_key"),
        F.explode(F.array(*[cell(c) for c in report.columns if c not in (*entry.keys, *keep)])).alias("_cell"),
    ).select(*keep, "report_name", "row_key", "_cell.*")


def diagnosis_cells(reports: Mapping[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """All reports of a diagnosis in long form."""
    return reduce(DataFrame.unionByName, [report_cells(reports[r.display_name], r, keep) for r in REPORTS])


def flag_values(reports: Mapping[str, DataFrame]) -> DataFrame:
    """``report``, ``row_key``, ``flag`` and ``value`` of every flag of a diagnosis."""
    parts = []
    for r in REPORTS:
        if r.flags:
            flags = F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("value")) for f in r.flags]))
            parts.append(reports[r.display_name].select(F.lit(r.name).alias("report"), F.array(*r.keys).alias("row_key"), flags.alias("_f")))
    return reduce(DataFrame.unionByName, parts).select("report", "row_key", "_f.*")


def diagnosis_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Flags that differ between two diagnoses. A row that only one of them has gives
    NULL for the other; NULL key parts match each other."""
    sides = flag_values(before).withColumn("_after", F.lit(False)).unionByName(flag_values(after).withColumn("_after", F.lit(True)))
    return (
        sides.groupBy("report", "row_key", "flag")
        .agg(F.max(F.when(~F.col("_after"), F.col("value"))).alias("before"), F.max(F.when(F.col("_after"), F.col("value"))).alias("after"))
        .filter(~F.col("before").eqNullSafe(F.col("after")))
    )


def result_name(display_name: str) -> str:
    """Dataset name of an exported report: ``DM Deployment`` -> ``DM_Deployment_result``."""
    return display_name.replace(" ", "_") + "_result"


def diagnosis_summary(df: DataFrame) -> DataFrame:
    """Rows and 'Yes' rows ('Y' for personnel deployment) per report and flag.

    All reports come from one line summary written to a reliable checkpoint
    (this runs one job when called), so the base lines are scanned and
    shuffled once instead of once per report branch."""
    reports = diagnosis_from_summary(line_summary(conform_schema(df)).checkpoint())
    parts = []
    for r in REPORTS:
        if not r.flags:
            continue
        rep = reports[r.display_name]
        counts = rep.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count(F.when(F.col(f) == r.yes, 1)).alias(f) for f in r.flags],
        )
        stack = F.explode(
            F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("yes_count")) for f in r.flags])
        )
        parts.append(
            counts.select(F.lit(r.name).alias("report"), "row_count", stack.alias("s")).select(
                "report", "s.flag", "row_count", "s.yes_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "report", "flag", F.col("row_count").cast("long"), F.col("yes_count").cast("long")
    )


def busiest_position(df: DataFrame, code: str) -> DataFrame:
    """One-row frame: the code with the most input rows, ties to the smallest."""
    counts = df.filter(F.col(code).isNotNull()).groupBy(code).count()
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(code).alias("c"))).alias("b"))
    return best.select(F.col("b.c").alias(code))


def position_lookup(report: DataFrame, code_col: str, codes: DataFrame | Column | str) -> DataFrame:
    """Rows of a report for given position code(s), matched exactly.

    ``codes`` is a single code, as a value or scalar subquery, or a frame of codes in
    column ``code_col``. The filter on a single code reaches the lines below the report.
    """
    if isinstance(codes, str | Column):
        return report.filter(F.col(code_col) == F.lit(codes))
    return report.join(codes.select(code_col).distinct(), code_col, "left_semi")


def flagged_rows(report: DataFrame, flag_col: str, label: str) -> DataFrame:
    """Exception list: rows of a report whose flag equals the label exactly."""
    return report.filter(F.col(flag_col) == F.lit(label))


def ordered_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report rows numbered ``report_row`` from 1 in ascending key order (NULL
    last, text by code point), sorted by that number."""
    return number_rows(report, list(keys), "report_row").orderBy("report_row")


def dm_scorecard(df: DataFrame) -> DataFrame:
    """One line per DM combining deployment and city-coverage findings."""
    base = conform_schema(df)
    dep = deployment.dm_deployment(base)
    cov = coverage.dm_city_coverage(base)
    d = dep.groupBy("dm_pos").agg(
        F.array_sort(F.collect_set("dm_name")).alias("dm_names"),
        F.first("productivity").alias("productivity"),
        flag(F.bool_or(F.col("violation") == "Yes")).alias("deployment_violation"),
    )
    c = cov.groupBy("dm_pos").agg(
        F.first("num_cities_covered").alias("num_cities_covered"),
        F.first("top_sales_city").alias("top_sales_city"),
        F.first("top_potential_city").alias("top_potential_city"),
        F.first("cross_province_all").alias("cross_province_all"),
        F.count(F.when(F.col("base_city_aligned") == "No", 1)).cast("long").alias("misaligned_rows"),
    )
    return d.join(c, "dm_pos", "left").select(
        "dm_pos",
        "dm_names",
        "productivity",
        "deployment_violation",
        "num_cities_covered",
        "top_sales_city",
        "top_potential_city",
        "cross_province_all",
        "misaligned_rows",
    )


def mr_scorecard(df: DataFrame) -> DataFrame:
    """One line per MR combining city coverage and performance flags."""
    base = conform_schema(df)
    cov = coverage.mr_city_coverage(base).groupBy("mr_pos").agg(
        F.first("num_cities_covered").alias("num_cities_covered"),
        F.first("multi_city_coverage").alias("multi_city_coverage"),
        flag(F.bool_or(F.col("base_city_aligned") == "Yes")).alias("aligned_any"),
    )
    perf = performance.mr_performance(base).groupBy("mr_pos").agg(
        flag(F.bool_or(F.col("Q2_Productivity_Index_Low") == "Yes")).alias("q2_low"),
        flag(F.bool_or(F.col("Q1_Productivity_Index_Low") == "Yes")).alias("q1_low"),
        flag(
            F.bool_or(
                (F.col("Q2_Growth_Low_and_Productivity_Index_Medium") == "Yes")
                | (F.col("Q1_Growth_Low_and_Productivity_Index_Medium") == "Yes")
            )
        ).alias("medium_any"),
    )
    return cov.join(perf, "mr_pos", "full").select(
        "mr_pos",
        "num_cities_covered",
        "multi_city_coverage",
        "aligned_any",
        "q2_low",
        "q1_low",
        "medium_any",
    )
