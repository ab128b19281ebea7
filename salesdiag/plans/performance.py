"""Peer-group reports: group productivity and growth, and each MR against them.

``peer_metrics`` computes per-group totals, head count, per-head productivity
and growth for each period. ``peer_performance`` sums each MR's periods, fans
them out to every group the MR appears in (a NULL group counts as one), and
compares them with the group values, which may come from another population.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdiag.functions import flag, growth, measure, ratio, total
from salesdiag.operators import distinct_count, grouped_totals, require_columns
from salesdiag.plans.sqltext import div, tot, yes

# (label, current column, prior column) of the compared periods, in output order.
PERIODS: tuple[tuple[str, str, str], ...] = (
    ("Q2", "tyq2_target", "lyq2_actual_sales"),
    ("Q1", "tyq1_actual_sales", "lyq1_actual_sales"),
)
MEASURES = ("lyq1_actual_sales", "lyq2_actual_sales", "tyq1_actual_sales", "tyq2_target")


def _avg(label: str) -> str:
    return f"24{label}_avg_productivity"


def _growth(label: str) -> str:
    return f"24{label}_growth_rate"


def peer_metrics(df: DataFrame, group_keys: Sequence[str] = ("pt_group",)) -> DataFrame:
    """Per non-NULL group: the four measures summed, ``num_people`` (distinct
    MRs), and for Q2 and Q1 the average productivity (current / people) and
    growth (current / prior - 1)."""
    keys = list(group_keys)
    require_columns(df, keys + list(MEASURES) + ["mr_pos"])
    g = grouped_totals(df, keys, MEASURES, [distinct_count("mr_pos").alias("num_people")])
    cols = [F.col(c) for c in keys + list(MEASURES) + ["num_people"]]
    avgs = [ratio(cur, "num_people").alias(_avg(lbl)) for lbl, cur, _ in PERIODS]
    grows = [growth(cur, pri).alias(_growth(lbl)) for lbl, cur, pri in PERIODS]
    return g.select(*cols, *avgs, *grows)


def pt_group_metrics(df: DataFrame) -> DataFrame:
    """Peer-group head count, totals, per-head productivity and growth."""
    return peer_metrics(df, ["pt_group"])


def product_group_metrics(df: DataFrame) -> DataFrame:
    """Peer-group metrics split by brand (group and brand both non-NULL)."""
    return peer_metrics(df, ["pt_group", "product_cd"])


def peer_performance(df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each MR's totals against the peer-group values of ``metrics``.

    One row per (MR code and name, group the MR's code appears in); NULL groups
    and groups missing from ``metrics`` get NULL values and 'No' flags.
    Per period: index = current / group average, growth = current / prior - 1,
    ``..._Low`` when index < 0.5, ``..._Medium`` when growth is below the group's
    and 0.5 <= index <= 0.7.
    """
    require_columns(df, ["mr_pos", "mr_name", "pt_group"] + list(MEASURES))
    totals = grouped_totals(df, ["mr_pos", "mr_name"], MEASURES)
    groups = df.select("mr_pos", "pt_group").filter(F.col("mr_pos").isNotNull()).distinct()
    bench_cols = [c for lbl, _, _ in PERIODS for c in (_avg(lbl), _growth(lbl))]
    bench = metrics.select("pt_group", *bench_cols)
    rows = totals.join(groups, "mr_pos", "left").join(bench, "pt_group", "left")
    out = [F.col(c) for c in ["mr_pos", "mr_name", *MEASURES, "pt_group"]]
    for lbl, cur, pri in PERIODS:
        index = ratio(cur, _avg(lbl))
        grow = growth(cur, pri)
        out += [
            F.col(_avg(lbl)),
            F.col(_growth(lbl)),
            index.alias(f"{lbl}_Productivity_Index"),
            grow.alias(f"{lbl}_Growth"),
            flag(index < 0.5).alias(f"{lbl}_Productivity_Index_Low"),
            flag((grow < F.col(_growth(lbl))) & index.between(0.5, 0.7)).alias(
                f"{lbl}_Growth_Low_and_Productivity_Index_Medium"
            ),
        ]
    return rows.select(*out)


def mr_group_sums(df: DataFrame) -> DataFrame:
    """The four measures summed per (MR code, MR name, peer group), NULL keys
    kept. MR totals, memberships and group metrics all come out of it exactly:
    sums add up and distinct counts only see key columns."""
    return df.groupBy("mr_pos", "mr_name", "pt_group").agg(*[F.sum(measure(m)).alias(m) for m in MEASURES])


def mr_performance(df: DataFrame) -> DataFrame:
    """MR performance against the peer-group metrics of the same input."""
    sums = mr_group_sums(df)
    return peer_performance(sums, pt_group_metrics(sums))


def largest_region(df: DataFrame) -> DataFrame:
    """One-row frame with the region holding the most rows (ties to the smallest name)."""
    counts = df.filter(F.col("region").isNotNull()).groupBy("region").count()
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("region").alias("r"))).alias("b"))
    return best.select(F.col("b.r").alias("region"))


def peer_benchmark_external(df: DataFrame) -> DataFrame:
    """MR performance of the largest region judged against company-wide peer
    benchmarks (group values from all rows)."""
    require_columns(df, ["region"])
    population = df.join(F.broadcast(largest_region(df)), "region", "left_semi")
    return peer_performance(population, pt_group_metrics(df))


def _metrics_sql(keys: Sequence[str]) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    sums = ", ".join(f"{tot(m)} AS {m}" for m in MEASURES)
    return f"""
SELECT {k}, {", ".join(MEASURES)}, num_people,
  {div("tyq2_target", "num_people")} AS "24Q2_avg_productivity",
  {div("tyq1_actual_sales", "num_people")} AS "24Q1_avg_productivity",
  {div("tyq2_target", "lyq2_actual_sales")} - 1 AS "24Q2_growth_rate",
  {div("tyq1_actual_sales", "lyq1_actual_sales")} - 1 AS "24Q1_growth_rate"
FROM (SELECT {k}, {sums}, COUNT(DISTINCT mr_pos) AS num_people
      FROM territory_rows WHERE {nn} GROUP BY {k})
"""


PT_GROUP_METRICS_SQL = _metrics_sql(["pt_group"])
PRODUCT_GROUP_METRICS_SQL = _metrics_sql(["pt_group", "product_cd"])


def _performance_sql(population: str, bench_source: str) -> str:
    sums = ", ".join(f"{tot(m)} AS {m}" for m in MEASURES)
    parts = []
    for lbl, cur, pri in PERIODS:
        idx = div(f"t.{cur}", f'm."24{lbl}_avg_productivity"')
        gr = f"({div(f't.{cur}', f't.{pri}')} - 1)"
        parts.append(
            f"""m."24{lbl}_avg_productivity", m."24{lbl}_growth_rate",
  {idx} AS {lbl}_Productivity_Index, {gr} AS {lbl}_Growth,
  {yes(f"{idx} < 0.5")} AS {lbl}_Productivity_Index_Low,
  {yes(f'{gr} < m."24{lbl}_growth_rate" AND {idx} BETWEEN 0.5 AND 0.7')}
    AS {lbl}_Growth_Low_and_Productivity_Index_Medium"""
        )
    return f"""
WITH pop AS ({population}),
m AS ({bench_source}),
t AS (SELECT mr_pos, mr_name, {sums} FROM pop
      WHERE mr_pos IS NOT NULL AND mr_name IS NOT NULL GROUP BY mr_pos, mr_name),
g AS (SELECT DISTINCT mr_pos, pt_group FROM pop WHERE mr_pos IS NOT NULL)
SELECT t.mr_pos, t.mr_name, t.lyq1_actual_sales, t.lyq2_actual_sales, t.tyq1_actual_sales,
  t.tyq2_target, g.pt_group, {", ".join(parts)}
FROM t LEFT JOIN g ON t.mr_pos = g.mr_pos LEFT JOIN m ON g.pt_group = m.pt_group
"""


MR_PERFORMANCE_SQL = _performance_sql("SELECT * FROM territory_rows", PT_GROUP_METRICS_SQL)

PEER_BENCHMARK_EXTERNAL_SQL = _performance_sql(
    """SELECT * FROM territory_rows WHERE region = (
         SELECT region FROM territory_rows WHERE region IS NOT NULL
         GROUP BY region ORDER BY COUNT(*) DESC, region LIMIT 1)""",
    PT_GROUP_METRICS_SQL,
)
