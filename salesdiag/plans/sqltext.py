"""Small builders for the DuckDB SQL restatements kept beside each report.

The SQL restatements express each report with plain joins and sub-queries so
that tests can compare the Spark plans with an independent formulation.
"""

from __future__ import annotations


def num(c: str) -> str:
    """A measure with NaN as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def tot(c: str) -> str:
    """Sum skipping NULL and NaN, 0 when empty."""
    return f"COALESCE(SUM({num(c)}), 0.0)"


def div(n: str, d: str) -> str:
    """n / d with +/-Infinity for a zero divisor and NULL for 0/0 or NaN."""
    q = (
        f"(CASE WHEN ({d}) = 0 THEN (CASE WHEN ({n}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({n}) < 0 THEN '-inf'::DOUBLE END) ELSE ({n})::DOUBLE / ({d}) END)"
    )
    return f"(CASE WHEN isnan({q}) THEN NULL ELSE {q} END)"


def yes(cond: str, y: str = "Yes", n: str = "No") -> str:
    return f"(CASE WHEN {cond} THEN '{y}' ELSE '{n}' END)"


def not_null(cols) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)
