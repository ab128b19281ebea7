"""DuckDB SQL restatements for :mod:`salesdiag.plans.feed`, the roster and
the streaming feed jobs (whose final results equal batch computations)."""

from __future__ import annotations

from salesdiag.plans.sqltext import div, num
from salesdiag.sources.headers import CANONICAL_COLUMNS

CURRENT_FEED = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn
  FROM monthly_actuals) WHERE rn = 1
"""

FEED_LATEST_RESTATEMENT_SQL = f"""
SELECT record_id, mr_pos, hco_cd, product_cd, sales_month, amount, received_at
FROM ({CURRENT_FEED})
"""


def _period(first: str, last: str) -> str:
    return f"COALESCE(SUM({num('amount')}) FILTER (WHERE sales_month BETWEEN DATE '{first}' AND DATE '{last}'), 0.0)"


def _q(year: int, q: int) -> str:
    m = 3 * (q - 1) + 1
    return _period(f"{year}-{m:02d}-01", f"{year}-{m + 2:02d}-01")


MONTHLY_ROLLUP_TO_BASE_SQL = f"""
SELECT mr_pos, hco_cd, product_cd,
  {_q(2023, 1)} AS lyq1_actual_sales, {_q(2023, 2)} AS lyq2_actual_sales,
  {_q(2023, 3)} AS lyq3_actual_sales, {_q(2023, 4)} AS lyq4_actual_sales,
  {_q(2024, 1)} AS tyq1_actual_sales, {_q(2024, 2)} AS tyq2_actual_sales,
  {_q(2024, 3)} AS tyq3_actual_sales,
  {_period("2024-04-01", "2024-09-01")} AS r6m_actual_sales,
  {_period("2023-10-01", "2024-09-01")} AS mat_actual_sales
FROM ({CURRENT_FEED}) WHERE mr_pos IS NOT NULL GROUP BY mr_pos, hco_cd, product_cd
"""

R6M_ROLLING_SQL = f"""
WITH cur AS (SELECT * FROM ({CURRENT_FEED}) WHERE mr_pos IS NOT NULL),
months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-09-01', INTERVAL 1 MONTH))::DATE AS sales_month),
grid AS (SELECT DISTINCT cur.mr_pos, months.sales_month FROM cur, months),
m AS (SELECT mr_pos, sales_month, SUM({num("amount")}) AS a FROM cur GROUP BY mr_pos, sales_month),
f AS (SELECT grid.mr_pos, grid.sales_month, COALESCE(m.a, 0.0) AS month_amount
      FROM grid LEFT JOIN m USING (mr_pos, sales_month))
SELECT mr_pos, sales_month, month_amount,
       SUM(month_amount) OVER (PARTITION BY mr_pos ORDER BY sales_month
                               ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS r6m_amount
FROM f
"""

QUARTER_GROWTH_BY_TERRITORY_SQL = f"""
SELECT mr_pos, {", ".join(f"ly_q{q}, ty_q{q}, {div(f'ty_q{q}', f'ly_q{q}')} - 1 AS growth_q{q}" for q in (1, 2, 3))}
FROM (SELECT mr_pos, {", ".join(f"{_q(2023, q)} AS ly_q{q}, {_q(2024, q)} AS ty_q{q}" for q in (1, 2, 3))}
      FROM ({CURRENT_FEED}) WHERE mr_pos IS NOT NULL GROUP BY mr_pos)
"""

FEED_VS_EXTRACT_RECONCILIATION_SQL = f"""
WITH e AS (SELECT mr_pos, COALESCE(SUM({num("r6m_actual_sales")}), 0.0) AS extract_r6m
           FROM territory_rows WHERE mr_pos IS NOT NULL GROUP BY mr_pos),
f AS (SELECT mr_pos, {_period("2024-04-01", "2024-09-01")} AS feed_r6m
      FROM ({CURRENT_FEED}) WHERE mr_pos IS NOT NULL GROUP BY mr_pos)
SELECT COALESCE(e.mr_pos, f.mr_pos) AS mr_pos, COALESCE(extract_r6m, 0.0) AS extract_r6m,
       COALESCE(feed_r6m, 0.0) AS feed_r6m, COALESCE(extract_r6m, 0.0) - COALESCE(feed_r6m, 0.0) AS diff,
       e.mr_pos IS NOT NULL AS in_extract, f.mr_pos IS NOT NULL AS in_feed
FROM e FULL OUTER JOIN f ON e.mr_pos = f.mr_pos
"""

BASE_EXTRACT_UPSERT_SQL = r"""
SELECT mr_pos, hco_cd, product_cd, row_id, source_file, tyq2_target, r6m_actual_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY mr_pos, hco_cd, product_cd
    ORDER BY NULLIF(regexp_extract(source_file, '_(\d{6})\.xlsx$', 1), '') DESC NULLS LAST,
             row_id DESC) AS rn
  FROM territory_rows
  WHERE mr_pos IS NOT NULL AND hco_cd IS NOT NULL AND product_cd IS NOT NULL
    AND hco_cd NOT IN ('', 'N/A'))
WHERE rn = 1
"""

VERSIONS = """
SELECT DISTINCT ON (position_cd, valid_from) * FROM positions ORDER BY position_cd, valid_from, updated_at DESC
"""

ROSTER_COLUMNS = (
    "position_cd, position_level, parent_position_cd, holder_name, base_province_name, "
    "base_city_name, pt_group, region, valid_from, valid_to"
)

ROSTER_CURRENT_SQL = f"""
SELECT {ROSTER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY position_cd ORDER BY valid_from DESC) AS rn
  FROM ({VERSIONS})
  WHERE valid_from <= DATE '2024-09-30' AND (valid_to IS NULL OR DATE '2024-09-30' < valid_to))
WHERE rn = 1
"""

ROSTER_UPSERT_SQL = f"""
SELECT {ROSTER_COLUMNS},
       row_number() OVER (PARTITION BY position_cd ORDER BY valid_from)::INTEGER AS version_no,
       valid_from = MAX(valid_from) OVER (PARTITION BY position_cd) AS is_current
FROM ({VERSIONS})
"""

ROSTER_ASOF_ATTRIBUTION_SQL = f"""
WITH cur AS (SELECT * FROM ({CURRENT_FEED}) WHERE mr_pos IS NOT NULL),
v AS (SELECT * FROM ({VERSIONS}) WHERE position_level = 'MR'),
m AS (SELECT cur.record_id, v.parent_position_cd,
             row_number() OVER (PARTITION BY cur.record_id ORDER BY v.valid_from DESC) AS rn
      FROM cur JOIN v ON v.position_cd = cur.mr_pos
       AND v.valid_from <= date_trunc('month', cur.sales_month)
       AND (v.valid_to IS NULL OR date_trunc('month', cur.sales_month) < v.valid_to))
SELECT cur.record_id, cur.mr_pos, cur.sales_month, cur.amount, m.parent_position_cd AS dm_pos
FROM cur LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON m.record_id = cur.record_id
"""

ROSTER_SPAN_CHECK_SQL = f"""
WITH snap AS ({ROSTER_CURRENT_SQL}),
r AS (SELECT d.position_cd AS dm_pos,
             (SELECT COUNT(*) FROM snap m WHERE m.position_level = 'MR'
                AND m.parent_position_cd = d.position_cd) AS roster_span
      FROM snap d WHERE d.position_level = 'DM'),
t AS (SELECT dm_pos, COUNT(DISTINCT mr_pos) AS data_span FROM territory_rows
      WHERE dm_pos IS NOT NULL GROUP BY dm_pos)
SELECT COALESCE(r.dm_pos, t.dm_pos) AS dm_pos, r.roster_span, COALESCE(t.data_span, 0) AS data_span,
       (r.roster_span IS NULL OR r.roster_span <> COALESCE(t.data_span, 0)) AS differs
FROM r FULL OUTER JOIN t ON r.dm_pos = t.dm_pos
"""

STREAMING_MONTHLY_TOTALS_SQL = f"""
SELECT mr_pos, sales_month, COALESCE(SUM(amount), 0.0) AS amount, COUNT(*) AS records
FROM ({CURRENT_FEED}) WHERE mr_pos IS NOT NULL GROUP BY mr_pos, sales_month
"""

STREAMING_LATE_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM monthly_actuals),
t AS (SELECT *, received_at > timezone('UTC', (date_trunc('month', sales_month) + INTERVAL 1 MONTH
                                + INTERVAL 35 DAY)::TIMESTAMP) AS late FROM d)
SELECT sales_month,
       COUNT(*) FILTER (WHERE NOT late) AS on_time_rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       COALESCE(SUM(COALESCE(amount, 0.0)) FILTER (WHERE NOT late), 0.0) AS on_time_amount,
       COALESCE(SUM(COALESCE(amount, 0.0)) FILTER (WHERE late), 0.0) AS late_amount
FROM t GROUP BY sales_month
"""

STREAMING_DEDUP_FEED_SQL = "SELECT DISTINCT * FROM monthly_actuals"

SALES_AS_KNOWN_SQL = f"""
WITH v AS (SELECT DISTINCT record_id, received_at, mr_pos, sales_month, amount FROM monthly_actuals),
n AS (SELECT *, lead(received_at) OVER w AS replaced_at, lag(mr_pos) OVER w AS old_mr, lag(sales_month) OVER w AS old_month,
             CAST(date_trunc('month', received_at) + INTERVAL 1 MONTH AS DATE) AS known_at
      FROM v WINDOW w AS (PARTITION BY record_id ORDER BY received_at)),
t AS (SELECT mr_pos, sales_month, known_at FROM n WHERE mr_pos IS NOT NULL
      UNION SELECT old_mr, old_month, known_at FROM n WHERE old_mr IS NOT NULL)
SELECT t.mr_pos, t.sales_month, t.known_at, COALESCE(SUM({num("n.amount")}), 0.0) AS amount, COUNT(n.record_id) AS records
FROM t LEFT JOIN n ON n.mr_pos = t.mr_pos AND n.sales_month = t.sales_month AND n.received_at < t.known_at
  AND (n.replaced_at IS NULL OR n.replaced_at >= t.known_at)
GROUP BY t.mr_pos, t.sales_month, t.known_at
"""

TEAM_SALES_ROLLUP_SQL = f"""
WITH RECURSIVE cur AS (SELECT * FROM ({CURRENT_FEED}) WHERE mr_pos IS NOT NULL),
days AS (SELECT DISTINCT sales_month FROM cur),
links AS (SELECT position_cd, parent_position_cd, sales_month FROM (
    SELECT p.*, d.sales_month, row_number() OVER (PARTITION BY p.position_cd, d.sales_month ORDER BY p.valid_from DESC, p.updated_at DESC) AS rn
    FROM positions p JOIN days d ON p.valid_from <= date_trunc('month', d.sales_month)
      AND (p.valid_to IS NULL OR p.valid_to > date_trunc('month', d.sales_month))) WHERE rn = 1),
chain AS (
    SELECT DISTINCT mr_pos, sales_month, mr_pos AS position_cd, [mr_pos] AS path FROM cur
    UNION ALL
    SELECT c.mr_pos, c.sales_month, l.parent_position_cd, list_append(c.path, l.parent_position_cd)
    FROM chain c JOIN links l ON l.position_cd = c.position_cd AND l.sales_month = c.sales_month
    WHERE l.parent_position_cd IS NOT NULL AND NOT list_contains(c.path, l.parent_position_cd))
SELECT chain.position_cd, chain.sales_month, SUM({num("amount")}) AS amount,
       COUNT(DISTINCT cur.mr_pos) AS representatives, COUNT(*) AS records
FROM chain JOIN cur ON cur.mr_pos = chain.mr_pos AND cur.sales_month = chain.sales_month
GROUP BY chain.position_cd, chain.sales_month
"""

_COMPARED = sorted(c for c in CANONICAL_COLUMNS if c not in ("mr_pos", "hco_cd", "product_cd"))
_DIFFERING = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)

EXTRACT_CHANGES_SQL = f"""
WITH dated AS (SELECT *, regexp_extract(source_file, '_([0-9]{{6}})[.]xlsx$', 1) AS month FROM territory_rows
               WHERE mr_pos IS NOT NULL AND product_cd IS NOT NULL AND hco_cd IS NOT NULL AND hco_cd NOT IN ('', 'N/A')),
last AS (SELECT max(regexp_extract(source_file, '_([0-9]{{6}})[.]xlsx$', 1)) AS m FROM territory_rows),
ranked AS (SELECT *, month = (SELECT m FROM last) AS fresh,
                  row_number() OVER (PARTITION BY mr_pos, hco_cd, product_cd, month = (SELECT m FROM last)
                                     ORDER BY month DESC, row_id DESC) AS rn FROM dated),
pairs AS (SELECT n.mr_pos, n.hco_cd, n.product_cd, o.row_id AS old_row_id, n.row_id AS new_row_id,
                 [{_DIFFERING}] AS marks
          FROM (SELECT * FROM ranked WHERE fresh AND rn = 1) n
          LEFT JOIN (SELECT * FROM ranked WHERE NOT fresh AND rn = 1) o
            ON o.mr_pos = n.mr_pos AND o.hco_cd = n.hco_cd AND o.product_cd = n.product_cd),
named AS (SELECT *, CASE WHEN old_row_id IS NULL THEN [] ELSE list_filter(marks, lambda x: x IS NOT NULL) END AS changed_columns FROM pairs)
SELECT mr_pos, hco_cd, product_cd,
       CASE WHEN old_row_id IS NULL THEN 'added' WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'same' END AS status,
       old_row_id, new_row_id, changed_columns
FROM named
"""
