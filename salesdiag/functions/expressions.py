"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. They encode three rules the reports depend on:

* a measure that is NaN counts as missing, and a sum of nothing is 0;
* ``x / 0`` is +/-Infinity for non-zero ``x`` and ``0 / 0`` is NULL (never NaN,
  because Spark orders NaN above every number, which would flip comparisons);
* a flag compares as false when any side is NULL, so it always ends in its
  "no" label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")

# Java regex class for Unicode white space (ASCII spaces, tabs and line breaks,
# no-break space, the U+2000 range and the ideographic space U+3000).
UNICODE_SPACE_CLASS = r"\p{IsWhite_Space}"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def measure(c: str | Column) -> Column:
    """A double measure with NaN turned into NULL."""
    if isinstance(c, str):
        # One SQL expression is one call to the JVM instead of five.
        return F.expr(f"nanvl(CAST({_quoted(c)} AS DOUBLE), CAST(NULL AS DOUBLE))")
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def total(c: str | Column) -> Column:
    """Sum that skips NULL and NaN and is 0.0 when nothing is left."""
    if isinstance(c, str):
        q = _quoted(c)
        return F.expr(f"coalesce(sum(nanvl(CAST({q} AS DOUBLE), CAST(NULL AS DOUBLE))), CAST(0 AS DOUBLE))")
    return F.coalesce(F.sum(measure(c)), F.lit(0.0))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with IEEE signs for a zero divisor and NULL for 0/0.

    The division is guarded with CASE so that ANSI mode never raises, and any
    NaN result (for example Infinity / Infinity) becomes NULL.
    """
    num = col(num).cast("double")
    den = col(den).cast("double")
    q = (
        F.when(den == 0, F.when(num > 0, F.lit(POS_INF)).when(num < 0, F.lit(NEG_INF)))
        .otherwise(num / den)
    )
    return F.nanvl(q, F.lit(None).cast("double"))


def growth(current: str | Column, prior: str | Column) -> Column:
    """Year-on-year growth as a fraction: ``current / prior - 1``."""
    return ratio(current, prior) - F.lit(1.0)


def flag(cond: Column, yes: str = "Yes", no: str = "No") -> Column:
    """Label column that is never NULL: a NULL condition gives ``no``."""
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & col(c).isNotNull()
    return cond


def strip_unicode_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, ideographic space included."""
    pattern = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
    return F.regexp_replace(col(c), pattern, "")


def is_blank(c: str | Column) -> Column:
    """True for an empty or all-white-space text (NULL stays NULL)."""
    return strip_unicode_space(c) == F.lit("")
