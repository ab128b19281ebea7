"""Relational building blocks: NULL-aware grouping, first rows, owner windows, top places."""

from salesdiag.operators.relational import (
    any_over,
    distinct_count,
    distinct_over,
    distinct_pairs,
    drop_null_keys,
    first_row_per_key,
    grouped_totals,
    number_rows,
    owner_window,
    require_columns,
    summed_with_first_rows,
    top_by,
)

__all__ = [
    "any_over",
    "distinct_count",
    "distinct_over",
    "distinct_pairs",
    "drop_null_keys",
    "first_row_per_key",
    "grouped_totals",
    "number_rows",
    "owner_window",
    "require_columns",
    "summed_with_first_rows",
    "top_by",
]
