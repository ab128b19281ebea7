"""DuckDB SQL restatements for the diagnosis registry, its exports and the
views built on the reports (:mod:`salesdiag.plans.diagnosis`)."""

from __future__ import annotations

from salesdiag.plans import coverage, deployment, performance
from salesdiag.plans.quality_sql import MAP_COLUMNS_SQL

# (display name, report SQL, output columns) in diagnosis order.
_REPORTS = (
    ("MR City Coverage", coverage.MR_CITY_COVERAGE_SQL, 12),
    ("Personnel Deployment", deployment.PERSONNEL_DEPLOYMENT_SQL, 7),
    ("DM Deployment", deployment.DM_DEPLOYMENT_SQL, 6),
    ("RM Deployment", deployment.RM_DEPLOYMENT_SQL, 6),
    ("PT Group Metrics", performance.PT_GROUP_METRICS_SQL, 10),
    ("MR Performance", performance.MR_PERFORMANCE_SQL, 19),
    ("DM City Coverage", coverage.DM_CITY_COVERAGE_SQL, 14),
    ("RM Coverage", coverage.RM_COVERAGE_SQL, 14),
)

FULL_DIAGNOSIS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, {i}::INTEGER AS report_order, COUNT(*) AS row_count, "
    f"{cols}::INTEGER AS column_count FROM ({sql})"
    for i, (name, sql, cols) in enumerate(_REPORTS, start=1)
)

WRITE_DIAGNOSIS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS sheet_name, {i}::INTEGER AS sheet_index, "
    f"(SELECT list(column_name) FROM (DESCRIBE ({sql}))) AS header, COUNT(*) AS data_rows FROM ({sql})"
    for i, (name, sql, _) in enumerate(_REPORTS, start=1)
)

SPLIT_EXPORT_BY_RM_SQL = f"""
SELECT rm_position_cd, rm_position_cd || '_RM_Coverage_result.xlsx' AS file_name, COUNT(*) AS row_count
FROM ({coverage.RM_COVERAGE_SQL}) WHERE rm_position_cd IS NOT NULL GROUP BY rm_position_cd
"""

ORDERED_REPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY dm_pos, dm_name) AS report_row
FROM ({deployment.DM_DEPLOYMENT_SQL})
"""

POSITION_LOOKUP_SQL = f"""
SELECT * FROM ({coverage.DM_CITY_COVERAGE_SQL})
WHERE dm_pos = (SELECT dm_pos FROM territory_rows WHERE dm_pos IS NOT NULL
                GROUP BY dm_pos ORDER BY COUNT(*) DESC, dm_pos LIMIT 1)
"""

FLAGGED_ROWS_SQL = f"""
SELECT * FROM ({coverage.DM_CITY_COVERAGE_SQL}) WHERE base_city_aligned = 'No'
"""

DM_SCORECARD_SQL = f"""
WITH d AS ({deployment.DM_DEPLOYMENT_SQL}), c AS ({coverage.DM_CITY_COVERAGE_SQL}),
dd AS (SELECT dm_pos, list_sort(list(DISTINCT dm_name)) AS dm_names, MIN(productivity) AS productivity,
              CASE WHEN bool_or(violation = 'Yes') THEN 'Yes' ELSE 'No' END AS deployment_violation
       FROM d GROUP BY dm_pos),
cc AS (SELECT dm_pos, MIN(num_cities_covered) AS num_cities_covered, MIN(top_sales_city) AS top_sales_city,
              MIN(top_potential_city) AS top_potential_city, MIN(cross_province_all) AS cross_province_all,
              COUNT(*) FILTER (WHERE base_city_aligned = 'No') AS misaligned_rows
       FROM c GROUP BY dm_pos)
SELECT dd.dm_pos, dm_names, productivity, deployment_violation, num_cities_covered, top_sales_city,
       top_potential_city, cross_province_all, misaligned_rows
FROM dd LEFT JOIN cc USING (dm_pos)
"""

MR_SCORECARD_SQL = f"""
WITH c AS ({coverage.MR_CITY_COVERAGE_SQL}), p AS ({performance.MR_PERFORMANCE_SQL}),
cc AS (SELECT mr_pos, MIN(num_cities_covered) AS num_cities_covered,
              MIN(multi_city_coverage) AS multi_city_coverage,
              CASE WHEN bool_or(base_city_aligned = 'Yes') THEN 'Yes' ELSE 'No' END AS aligned_any
       FROM c GROUP BY mr_pos),
pp AS (SELECT mr_pos,
              CASE WHEN bool_or(Q2_Productivity_Index_Low = 'Yes') THEN 'Yes' ELSE 'No' END AS q2_low,
              CASE WHEN bool_or(Q1_Productivity_Index_Low = 'Yes') THEN 'Yes' ELSE 'No' END AS q1_low,
              CASE WHEN bool_or(Q2_Growth_Low_and_Productivity_Index_Medium = 'Yes'
                                OR Q1_Growth_Low_and_Productivity_Index_Medium = 'Yes')
                   THEN 'Yes' ELSE 'No' END AS medium_any
       FROM p GROUP BY mr_pos)
SELECT COALESCE(cc.mr_pos, pp.mr_pos) AS mr_pos, num_cities_covered, multi_city_coverage, aligned_any,
       q2_low, q1_low, medium_any
FROM cc FULL OUTER JOIN pp ON cc.mr_pos = pp.mr_pos
"""

_FLAGS = (
    ("mr_city_coverage", coverage.MR_CITY_COVERAGE_SQL, ("multi_city_coverage", "base_city_aligned"), "Yes"),
    ("personnel_deployment", deployment.PERSONNEL_DEPLOYMENT_SQL, ("violation",), "Y"),
    ("dm_deployment", deployment.DM_DEPLOYMENT_SQL, ("span_range_check", "violation"), "Yes"),
    ("rm_deployment", deployment.RM_DEPLOYMENT_SQL, ("span_range_check", "violation"), "Yes"),
    (
        "mr_performance",
        performance.MR_PERFORMANCE_SQL,
        (
            "Q2_Productivity_Index_Low",
            "Q2_Growth_Low_and_Productivity_Index_Medium",
            "Q1_Productivity_Index_Low",
            "Q1_Growth_Low_and_Productivity_Index_Medium",
        ),
        "Yes",
    ),
    ("dm_city_coverage", coverage.DM_CITY_COVERAGE_SQL, ("base_city_aligned", "cross_province", "cross_province_all"), "Yes"),
    (
        "rm_coverage",
        coverage.RM_COVERAGE_SQL,
        ("base_province_aligned", "cross_province", "cross_province_all", "multiple_rms"),
        "Yes",
    ),
)

DIAGNOSIS_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rep}' AS report, '{flag}' AS flag, COUNT(*) AS row_count, "
    f"COUNT(*) FILTER (WHERE {flag} = '{yes}') AS yes_count FROM ({sql})"
    for rep, sql, flags, yes in _FLAGS
    for flag in flags
)

_CANONICAL_LEGACY = f"SELECT * FROM ({MAP_COLUMNS_SQL})"

LEGACY_DIAGNOSIS_SQL = deployment.RM_DEPLOYMENT_SQL.replace("territory_rows", f"({_CANONICAL_LEGACY})")
