"""DuckDB SQL restatements for the checks in :mod:`salesdiag.plans.quality`.

Each restates a check with plain SQL over the stored tables so tests can
compare it with the Spark plan.
"""

from __future__ import annotations

from salesdiag.plans.sqltext import div, num, tot
from salesdiag.sources.headers import CANONICAL_COLUMNS, PLAIN_TO_CANONICAL
from salesdiag.sources.schema import REQUIRED_DOUBLE, REQUIRED_TEXT

# RE2 class for Unicode white space: ASCII spaces and controls, NEL and every
# space, line and paragraph separator (the same set as Java's White_Space).
WS = r"[\s\x{0B}\x{85}\p{Z}]"


def strip_ws(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


DISTINCT_MEMBERSHIPS_SQL = """
SELECT mr_pos, pt_group, COUNT(*) OVER (PARTITION BY mr_pos) AS groups_of_mr
FROM (SELECT DISTINCT mr_pos, pt_group FROM territory_rows WHERE mr_pos IS NOT NULL)
"""

FIRST_ROW_PER_KEY_SQL = f"""
SELECT row_id, mr_pos, hco_cd, {num("hco_potential_value")} AS hco_potential_value
FROM (SELECT *, row_number() OVER (PARTITION BY mr_pos, hco_cd ORDER BY row_id) AS rn
      FROM territory_rows) WHERE rn = 1
"""

CONFORM_SCHEMA_SQL = (
    "SELECT row_id, "
    + ", ".join(REQUIRED_TEXT)
    + ", "
    + ", ".join(f"{num(c)} AS {c}" for c in REQUIRED_DOUBLE)
    + " FROM territory_rows"
)

MAP_COLUMNS_SQL = (
    "SELECT "
    + ", ".join(f"{plain} AS {canon}" for plain, canon in PLAIN_TO_CANONICAL.items())
    + " FROM legacy_rows"
)

TABLE_SHAPE_SQL = """
SELECT COUNT(*) AS row_count,
       (SELECT COUNT(*)::INTEGER FROM (DESCRIBE territory_rows)) AS column_count,
       (SELECT list(column_name) FROM (DESCRIBE territory_rows)) AS column_names
FROM territory_rows
"""

HIERARCHY_CONFLICTS_SQL = """
WITH s AS (
  SELECT 'MR' AS level, mr_pos AS position_cd, dm_pos AS parent, mr_name AS name,
         mr_base_city_name AS base FROM territory_rows
  UNION ALL SELECT 'DM', dm_pos, rm_position_cd, dm_name, dm_base_city_name FROM territory_rows
  UNION ALL SELECT 'RM', rm_position_cd, areaad_position_cd, rm_name, rm_base_city_name FROM territory_rows)
SELECT level, position_cd, COUNT(DISTINCT parent) AS parents, COUNT(DISTINCT name) AS names,
       COUNT(DISTINCT base) AS base_cities, COUNT(*) AS rows
FROM s WHERE position_cd IS NOT NULL GROUP BY level, position_cd
HAVING COUNT(DISTINCT parent) > 1 OR COUNT(DISTINCT name) > 1 OR COUNT(DISTINCT base) > 1
"""


def _profile_part(c: str, text: bool) -> str:
    if text:
        s = strip_ws(c)
        return f"""SELECT '{c}' AS column_name,
  COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {s} = '') AS blank_count,
  COUNT(*) FILTER (WHERE upper({s}) IN ('NA', 'N/A', 'NULL')) AS marker_count,
  COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {s} <> '' AND {s} <> {c}) AS padded_count,
  COUNT(DISTINCT {c}) AS distinct_count FROM territory_rows"""
    return f"""SELECT '{c}', COUNT(*) FILTER (WHERE {num(c)} IS NULL), 0, 0, 0,
  COUNT(DISTINCT {num(c)}) FROM territory_rows"""


REQUIRED_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    [_profile_part(c, True) for c in REQUIRED_TEXT] + [_profile_part(c, False) for c in REQUIRED_DOUBLE]
)

DUPLICATE_ROW_GROUPS_SQL = f"""
SELECT MIN(row_id) AS first_row_id, COUNT(*) AS copies, list_sort(list(row_id)) AS row_ids
FROM territory_rows GROUP BY {", ".join(CANONICAL_COLUMNS)} HAVING COUNT(*) >= 2
"""

HOSPITAL_ENRICHMENT_SQL = f"""
SELECT t.row_id, t.hco_cd, h.hco_cd IS NOT NULL AS matched,
       COALESCE(t.hco_province_name, h.hco_province_name) AS hco_province_name,
       COALESCE(t.hco_city_name, h.hco_city_name) AS hco_city_name,
       COALESCE({num("t.hco_potential_value")}, {num("h.hco_potential_value")}) AS hco_potential_value
FROM territory_rows t LEFT JOIN hospitals h ON t.hco_cd = h.hco_cd
"""

ORPHAN_HOSPITAL_ROWS_SQL = f"""
SELECT hco_cd, COUNT(*) AS rows, {tot("r6m_actual_sales")} AS r6m_actual_sales,
       COUNT(DISTINCT mr_pos) AS mrs
FROM territory_rows t
WHERE t.hco_cd IS NULL OR NOT EXISTS (SELECT 1 FROM hospitals h WHERE h.hco_cd = t.hco_cd)
GROUP BY hco_cd
"""

POTENTIAL_CONFLICTS_SQL = f"""
WITH per AS (
  SELECT hco_cd, MIN({num("hco_potential_value")}) AS min_potential,
         MAX({num("hco_potential_value")}) AS max_potential,
         COUNT(DISTINCT {num("hco_potential_value")}) AS n_values, COUNT(*) AS rows
  FROM territory_rows WHERE hco_cd IS NOT NULL GROUP BY hco_cd
  HAVING COUNT(DISTINCT {num("hco_potential_value")}) >= 2),
firsts AS (
  SELECT hco_cd, {num("hco_potential_value")} AS first_potential FROM
    (SELECT *, row_number() OVER (PARTITION BY hco_cd ORDER BY row_id) AS rn FROM territory_rows)
  WHERE rn = 1)
SELECT per.hco_cd, min_potential, max_potential, n_values, rows, first_potential,
       {num("h.hco_potential_value")} AS master_potential
FROM per JOIN firsts USING (hco_cd) LEFT JOIN hospitals h ON h.hco_cd = per.hco_cd
"""

PLACE_NAME_CLEANUP_SQL = f"""
WITH n AS (
  SELECT hco_city_name AS raw, {strip_ws("hco_city_name")} AS clean, COUNT(*) AS rows
  FROM territory_rows WHERE hco_city_name IS NOT NULL GROUP BY hco_city_name)
SELECT raw, clean, rows, EXISTS (SELECT 1 FROM geo_cities g WHERE g.city_name = n.clean) AS known
FROM n WHERE clean <> raw
"""

CITY_TIER_COVERAGE_SQL = f"""
SELECT region, hco_city_tier, COUNT(DISTINCT mr_pos) AS mrs, COUNT(DISTINCT hco_cd) AS accounts,
       {tot("r6m_actual_sales")} AS r6m_actual_sales, COUNT(*) AS rows
FROM territory_rows WHERE region IS NOT NULL AND hco_city_tier IS NOT NULL
GROUP BY region, hco_city_tier
"""

PHARMACY_ROLLUP_SQL = f"""
SELECT real_hco_cd, COUNT(DISTINCT hco_cd) AS accounts, COUNT(DISTINCT mr_pos) AS mrs,
       {tot("r6m_actual_sales")} AS r6m_actual_sales, {tot("tyq2_target")} AS tyq2_target,
       COUNT(*) FILTER (WHERE real_hco_type = '药房') AS pharmacy_rows
FROM territory_rows WHERE real_hco_cd IS NOT NULL GROUP BY real_hco_cd
"""

POTENTIAL_DECILE_RECOMPUTE_SQL = f"""
WITH v AS (SELECT hco_cd, {num("hco_potential_value")} AS p, hco_potential_decile AS s
           FROM hospitals WHERE {num("hco_potential_value")} IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY p, hco_cd) AS i, COUNT(*) OVER () AS n FROM v)
SELECT hco_cd, p AS hco_potential_value, CEIL(10.0 * i / n)::INTEGER AS decile,
       s AS source_decile, (s IS NULL OR s <> CEIL(10.0 * i / n)) AS changed
FROM r
"""

HOSPITAL_PARETO_SQL = f"""
WITH f AS (
  SELECT dm_pos, hco_cd, COALESCE({num("hco_potential_value")}, 0.0) AS p FROM
    (SELECT *, row_number() OVER (PARTITION BY dm_pos, hco_cd ORDER BY row_id) AS rn
     FROM territory_rows WHERE dm_pos IS NOT NULL AND hco_cd IS NOT NULL) WHERE rn = 1),
r AS (SELECT dm_pos, p, SUM(p) OVER (PARTITION BY dm_pos) AS total_potential,
        SUM(p) OVER (PARTITION BY dm_pos ORDER BY p DESC, hco_cd
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        row_number() OVER (PARTITION BY dm_pos ORDER BY p DESC, hco_cd) AS k FROM f),
g AS (SELECT dm_pos, COUNT(*) AS accounts, MIN(total_potential) AS total_potential,
        MIN(k) FILTER (WHERE cum >= 0.8::DOUBLE * total_potential) AS k80 FROM r GROUP BY dm_pos)
SELECT dm_pos, accounts, total_potential,
       (CASE WHEN total_potential <= 0 THEN 0 ELSE COALESCE(k80, accounts) END)::BIGINT AS accounts_for_80,
       {div("(CASE WHEN total_potential <= 0 THEN 0 ELSE COALESCE(k80, accounts) END)", "accounts")} AS share
FROM g
"""

OFF_PORTFOLIO_LINES_SQL = f"""
WITH p AS (
  SELECT pt_group, product_cd, COUNT(*) AS lines, COUNT(DISTINCT mr_pos) AS mrs,
         {tot("r6m_actual_sales")} AS r6m_actual_sales
  FROM territory_rows WHERE pt_group IS NOT NULL AND product_cd IS NOT NULL
  GROUP BY pt_group, product_cd)
SELECT p.pt_group, p.product_cd, lines, mrs, r6m_actual_sales, b.product_cd IS NOT NULL AS known_brand
FROM p LEFT JOIN product_brands b ON p.product_cd = b.product_cd
WHERE NOT COALESCE(list_contains(b.pt_groups, p.pt_group), FALSE)
"""
