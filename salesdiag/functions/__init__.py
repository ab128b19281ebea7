"""Reusable column expressions (totals, guarded ratios, flags, text cleanup)."""

from salesdiag.functions.expressions import (
    all_not_null,
    flag,
    growth,
    is_blank,
    measure,
    ratio,
    strip_unicode_space,
    total,
)

__all__ = [
    "all_not_null",
    "flag",
    "growth",
    "is_blank",
    "measure",
    "ratio",
    "strip_unicode_space",
    "total",
]
