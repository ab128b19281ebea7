"""Sales forecast per representative by exponential smoothing, with a backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdiag.functions import total
from salesdiag.plans.feed import latest_versions

# How much a new month moves the level; the one that fitted a representative best is used.
WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5)


def months_from(first: dt.date, n: int) -> list[dt.date]:
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(n)]


def smoothed(history: Column, start: int = 6) -> Column:
    """Level at the end of ``history``: a running average in which every month has a fixed
    weight, beginning with the mean of the first ``start`` months. The weight is the one whose
    levels have missed the following months by least."""
    zero = F.lit(0.0)
    first = F.aggregate(F.slice(history, 1, start), zero, lambda s, x: s + x) / start

    def run(weight: float) -> Column:
        begin = F.struct(zero.alias("missed"), first.alias("level"))
        step = lambda s, x: F.struct((s["missed"] + F.abs(x - s["level"])).alias("missed"), (s["level"] + weight * (x - s["level"])).alias("level"))
        return F.aggregate(F.slice(history, start + 1, F.size(history)), begin, step)

    return F.array_min(F.array(*[run(w) for w in WEIGHTS]))["level"]


def sales_forecast(feed: DataFrame, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2024, 9, 1), ahead: int = 3) -> DataFrame:
    """Monthly sales of each representative for the ``ahead`` months after ``last``.

    The same forecast is made for the last ``ahead`` known months from the months before them,
    as a ``backtest`` beside the ``actual`` sales. Months without records count 0. All
    figures come from one row per representative that holds the whole history.
    """
    months = months_from(first, (last.year - first.year) * 12 + last.month - first.month + 1)
    coming = months_from(months_from(last, 2)[1], ahead)
    needed = feed.select("record_id", "received_at", "mr_pos", "sales_month", "amount")
    current = latest_versions(needed).filter(F.col("mr_pos").isNotNull() & F.col("sales_month").between(F.lit(first), F.lit(last)))
    known = current.groupBy("mr_pos").agg(*[total(F.when(F.col("sales_month") == F.lit(m), F.col("amount"))).alias(f"m{i}") for i, m in enumerate(months)])
    history = known.select("mr_pos", F.array(*[f"m{i}" for i in range(len(months))]).alias("history"))
    levels = history.select("mr_pos", "history", smoothed(F.slice("history", 1, len(months) - ahead)).alias("then"), smoothed(F.col("history")).alias("now"))

    def row(month: dt.date, actual: Column | None, forecast: str) -> Column:
        return F.struct(
            F.lit(month).alias("sales_month"),
            F.lit(actual is not None).alias("backtest"),
            (F.lit(None).cast("double") if actual is None else actual).alias("actual"),
            F.col(forecast).alias("forecast"),
        )

    tested = [row(months[i], F.col("history")[i], "then") for i in range(len(months) - ahead, len(months))]
    return levels.select("mr_pos", F.inline(F.array(*tested, *[row(m, None, "now") for m in coming])))
