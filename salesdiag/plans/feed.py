"""Monthly sales feed and extract merges.

The feed re-sends rows unchanged and restates records later. The current
version of a record is the one received last; it is chosen with a grouped
``max_by`` (partial aggregation, so a record or account with many versions is
reduced before the shuffle). Merging is idempotent: merging the same rows
again, or in another order, gives the same table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdiag.functions import growth, measure, total

FEED_COLUMNS = ("mr_pos", "hco_cd", "product_cd", "sales_month", "amount", "received_at")


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per record_id: the version with the latest ``received_at``."""
    cols = [c for c in feed.columns if c not in ("record_id", "received_at")]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("received_at"))
    return (
        feed.groupBy("record_id")
        .agg(latest.alias("_v"), F.max("received_at").alias("received_at"))
        .select("record_id", *[F.col(f"_v.{c}").alias(c) for c in cols], "received_at")
    )


def feed_latest_restatement(feed: DataFrame) -> DataFrame:
    """Current version of every sales record with its key fields and amount."""
    return latest_versions(feed.select("record_id", *FEED_COLUMNS))


def merge_current(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert newly delivered feed rows into a current-version table."""
    return feed_latest_restatement(current.unionByName(delivered.select(current.columns)))


def _month(y: int, m: int) -> F.Column:
    return F.lit(_dt.date(y, m, 1))


def _in_months(start: tuple[int, int], end: tuple[int, int]) -> F.Column:
    s = F.col("sales_month")
    return (s >= _month(*start)) & (s <= _month(*end))


def _period_sum(cond: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, measure("amount"))), F.lit(0.0))


def _quarter(year: int, q: int) -> F.Column:
    first = 3 * (q - 1) + 1
    return _in_months((year, first), (year, first + 2))


def monthly_rollup_to_base(feed: DataFrame, last_year: int = 2023, this_year: int = 2024) -> DataFrame:
    """Period measures per (MR, account, brand) from the current feed versions."""
    cur = feed_latest_restatement(feed).filter(F.col("mr_pos").isNotNull())
    aggs = [_period_sum(_quarter(last_year, q)).alias(f"lyq{q}_actual_sales") for q in (1, 2, 3, 4)]
    aggs += [_period_sum(_quarter(this_year, q)).alias(f"tyq{q}_actual_sales") for q in (1, 2, 3)]
    aggs += [
        _period_sum(_in_months((this_year, 4), (this_year, 9))).alias("r6m_actual_sales"),
        _period_sum(_in_months((last_year, 10), (this_year, 9))).alias("mat_actual_sales"),
    ]
    return cur.groupBy("mr_pos", "hco_cd", "product_cd").agg(*aggs)


def _mr_amounts(feed: DataFrame) -> DataFrame:
    """Current amounts by MR and month; only the columns this needs are shuffled."""
    needed = feed.select("record_id", "mr_pos", "sales_month", "amount", "received_at")
    return latest_versions(needed).filter(F.col("mr_pos").isNotNull())


def r6m_rolling(feed: DataFrame, first: _dt.date = _dt.date(2023, 1, 1), last: _dt.date = _dt.date(2024, 9, 1)) -> DataFrame:
    """Monthly and rolling six-month sales per MR over a fixed month range."""
    cur = _mr_amounts(feed)
    monthly = (
        cur.filter((F.col("sales_month") >= F.lit(first)) & (F.col("sales_month") <= F.lit(last)))
        .groupBy("mr_pos", "sales_month")
        .agg(total("amount").alias("month_amount"))
    )
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    grid = cur.select("mr_pos").distinct().select("mr_pos", F.explode(months).alias("sales_month"))
    filled = grid.join(monthly, ["mr_pos", "sales_month"], "left").withColumn(
        "month_amount", F.coalesce("month_amount", F.lit(0.0))
    )
    w = Window.partitionBy("mr_pos").orderBy("sales_month").rowsBetween(-5, 0)
    return filled.select("mr_pos", "sales_month", "month_amount", F.sum("month_amount").over(w).alias("r6m_amount"))


def quarter_growth_by_territory(feed: DataFrame, last_year: int = 2023, this_year: int = 2024) -> DataFrame:
    """Year-on-year growth of quarters 1 to 3 per MR from the current feed."""
    cur = _mr_amounts(feed)
    aggs = []
    for q in (1, 2, 3):
        aggs += [
            _period_sum(_quarter(last_year, q)).alias(f"ly_q{q}"),
            _period_sum(_quarter(this_year, q)).alias(f"ty_q{q}"),
        ]
    sums = cur.groupBy("mr_pos").agg(*aggs)
    cols = ["mr_pos"]
    out = []
    for q in (1, 2, 3):
        out += [F.col(f"ly_q{q}"), F.col(f"ty_q{q}"), growth(f"ty_q{q}", f"ly_q{q}").alias(f"growth_q{q}")]
    return sums.select(*cols, *out)


def feed_vs_extract_reconciliation(
    rows: DataFrame, feed: DataFrame, first: _dt.date = _dt.date(2024, 4, 1), last: _dt.date = _dt.date(2024, 9, 1)
) -> DataFrame:
    """Six-month sales per MR in the base extract against the current feed."""
    extract = (
        rows.filter(F.col("mr_pos").isNotNull())
        .groupBy("mr_pos")
        .agg(total("r6m_actual_sales").alias("extract_r6m"))
        .withColumn("in_extract", F.lit(True))
    )
    cur = _mr_amounts(feed)
    in_window = (F.col("sales_month") >= F.lit(first)) & (F.col("sales_month") <= F.lit(last))
    fed = cur.groupBy("mr_pos").agg(
        F.coalesce(F.sum(F.when(in_window, measure("amount"))), F.lit(0.0)).alias("feed_r6m")
    ).withColumn("in_feed", F.lit(True))
    both = extract.join(fed, "mr_pos", "full")
    e = F.coalesce("extract_r6m", F.lit(0.0))
    f = F.coalesce("feed_r6m", F.lit(0.0))
    return both.select(
        "mr_pos",
        e.alias("extract_r6m"),
        f.alias("feed_r6m"),
        (e - f).alias("diff"),
        F.coalesce("in_extract", F.lit(False)).alias("in_extract"),
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
    )


UPSERT_KEY = ("mr_pos", "hco_cd", "product_cd")
EXTRACT_MONTH = r"_(\d{6})\.xlsx$"


def unmatchable(df: DataFrame) -> F.Column:
    """Whether a line's key is missing or a placeholder."""
    bad = F.lit(False)
    for k in UPSERT_KEY:
        bad = bad | F.col(k).isNull()
    return bad | F.col("hco_cd").isin("", "N/A")


def extract_month() -> F.Column:
    """Month (YYYYMM) at the end of a line's source file name, NULL without one."""
    month = F.regexp_extract("source_file", EXTRACT_MONTH, 1)
    return F.when(month != "", month)


def surviving_lines(rows: DataFrame) -> DataFrame:
    """Per (MR, account, brand) the complete line of the latest extract month, then of the
    largest row_id. Lines whose key cannot be matched are left out."""
    keep = [c for c in rows.columns if c not in UPSERT_KEY]
    line = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(extract_month(), F.col("row_id")))
    return rows.filter(~unmatchable(rows)).groupBy(*UPSERT_KEY).agg(line.alias("_v")).select(*UPSERT_KEY, "_v.*")


def before_latest_extract(rows: DataFrame) -> DataFrame:
    """Lines of all extracts but those of the latest month."""
    latest = rows.select(F.max(extract_month())).scalar()
    return rows.filter(extract_month() < latest)


def base_extract_upsert(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge monthly base extracts. Returns the surviving lines and, as quarantine, those
    whose key cannot be matched. The merge is order-free and idempotent."""
    keep = [*UPSERT_KEY, "row_id", "source_file", "tyq2_target", "r6m_actual_sales"]
    return surviving_lines(rows.select(*keep)), rows.filter(unmatchable(rows))


def extract_changes(rows: DataFrame) -> DataFrame:
    """What the extracts of the latest month change, per key of their lines.

    The surviving line of each key in the latest month is compared with the one of all earlier
    months: ``status`` is 'added', 'changed' or 'same', and ``changed_columns`` names what
    differs. NULL equals NULL and NaN equals NaN. Keys that the latest month lacks give no
    row, since an extract may be partial. Both lines come from one aggregation.
    """
    values = sorted(c for c in rows.columns if c not in (*UPSERT_KEY, "row_id", "source_file", "sheet_row"))
    month, latest = F.col("_month"), rows.select(F.max(extract_month())).scalar()
    line, order = F.struct("row_id", *values), F.struct("_month", "row_id")
    dated = rows.filter(~unmatchable(rows)).withColumn("_month", extract_month()).withColumn("_new", month == latest)
    both = dated.groupBy(*UPSERT_KEY).agg(
        F.max_by(line, F.when(~F.col("_new"), order)).alias("old"),
        F.max_by(line, F.when(F.col("_new"), order)).alias("new"),
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    changed = F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(differing)
    status = F.when(F.col("old").isNull(), "added").when(F.size("changed_columns") > 0, "changed").otherwise("same")
    found = both.filter("new IS NOT NULL").withColumn("changed_columns", changed)
    return found.select(*UPSERT_KEY, status.alias("status"), F.col("old.row_id").alias("old_row_id"), F.col("new.row_id").alias("new_row_id"), "changed_columns")


def sales_as_known(feed: DataFrame) -> DataFrame:
    """Monthly sales per representative as known at each past month-end.

    A version adds its amount to its own representative and month when it arrives, and takes
    away the amount of the version that it replaces from that one's. ``known_at`` is the first
    day (UTC) after the month in which something arrived; running sums give what was known
    then. Months without arrivals have no row: the latest earlier one still holds.
    """
    versions = feed.select("record_id", "received_at", "mr_pos", "sales_month", measure("amount").alias("amount"))
    versions = versions.dropDuplicates(["record_id", "received_at"])
    before = F.lag(F.struct("mr_pos", "sales_month", "amount")).over(Window.partitionBy("record_id").orderBy("received_at"))
    arrived = F.trunc(F.to_utc_timestamp("received_at", F.current_timezone()).cast("date"), "month")
    gain = F.struct("mr_pos", "sales_month", F.coalesce("amount", F.lit(0.0)).alias("amount"), F.lit(1).alias("records"))
    loss = F.struct("before.mr_pos", "before.sales_month", (-F.coalesce("before.amount", F.lit(0.0))).alias("amount"), F.lit(-1).alias("records"))
    changes = versions.withColumn("before", before).select(F.add_months(arrived, 1).alias("known_at"), F.inline(F.array(gain, loss)))
    net = changes.filter("mr_pos IS NOT NULL").groupBy("mr_pos", "sales_month", "known_at").agg(F.sum("amount").alias("amount"), F.sum("records").alias("records"))
    so_far = Window.partitionBy("mr_pos", "sales_month").orderBy("known_at")
    records, amount = F.sum("records").over(so_far), F.sum("amount").over(so_far)
    return net.select("mr_pos", "sales_month", "known_at", F.when(records == 0, 0.0).otherwise(amount).alias("amount"), records.alias("records"))
