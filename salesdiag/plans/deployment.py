"""Deployment reports: is head count placed where productivity and growth are?

* ``segment_deployment`` (``personnel_deployment`` by province): segments whose
  annualised productivity per MR and growth are both below the overall level.
* ``span_deployment`` (``dm_deployment``, ``rm_deployment``): each manager's span
  of control against a range, and a violation for small, low-target teams.
* ``span_of_control``: distinct direct reports at every hierarchy level.
* ``overall_benchmarks``: the whole-table figures these reports compare with.

Whole-table benchmarks are one-row aggregates used as scalar subqueries: each
is computed once and compared as a value, without a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdiag.functions import flag, growth, measure, ratio, total
from salesdiag.operators import distinct_count, require_columns
from salesdiag.plans.sqltext import div, tot, yes

TARGET = "tyq2_target"
PRIOR = "lyq2_actual_sales"


def benchmark(stats: DataFrame, figures: dict[str, Column], level: Callable[[], Column], per: str | None) -> tuple[DataFrame, Column]:
    """``stats`` and a column with the level that its rows are compared with: ``level`` of the
    whole-table ``figures``, or of those of each value of ``per``."""
    if per is None:
        # A one-row benchmark enters as a scalar subquery: computed once, no join.
        return stats, stats.agg(*[f.alias(c) for c, f in figures.items()]).select(level()).scalar()
    each = stats.groupBy(per).agg(*[f.alias(c) for c, f in figures.items()]).select(per, level().alias("_level"))
    return stats.join(each, per), F.col("_level")


def segment_deployment(df: DataFrame, segment: str = "hco_province_name", per: str | None = None) -> DataFrame:
    """Per non-NULL segment: prior Q2 sales, Q2 target, distinct MRs (column
    ``mr_pos``), productivity ``target / mrs * 4`` and growth; ``violation`` is
    'Y' when both are strictly below the overall values, else 'N'.

    Overall productivity sums the segment targets and head counts (an MR in two
    segments counts twice); overall growth divides by the prior sales of every
    row, NULL segments included. Both come from one aggregation in which the
    NULL segment is kept as a group and only dropped afterwards. ``per`` names a
    column whose values are judged each by itself.
    """
    require_columns(df, [segment, PRIOR, TARGET, "mr_pos"])
    stats = df.groupBy(*[c for c in (per,) if c], segment).agg(
        total(PRIOR).alias(PRIOR),
        total(TARGET).alias(TARGET),
        distinct_count("mr_pos").alias("mr_pos"),
    )
    seg_known = F.col(segment).isNotNull()
    overall = {
        "_t": F.coalesce(F.sum(F.when(seg_known, F.col(TARGET))), F.lit(0.0)),
        "_n": F.coalesce(F.sum(F.when(seg_known, F.col("mr_pos"))), F.lit(0)),
        "_p": F.coalesce(F.sum(PRIOR), F.lit(0.0)),
    }
    stats, levels = benchmark(stats, overall, lambda: F.struct((ratio("_t", "_n") * 4).alias("p"), growth("_t", "_p").alias("g")), per)
    # Bound to one column so the subquery is planned once.
    out = stats.filter(seg_known).withColumn("_overall", levels)
    overall_productivity, overall_growth = F.col("_overall.p"), F.col("_overall.g")
    productivity = ratio(TARGET, "mr_pos") * 4
    growth_rate = growth(TARGET, PRIOR)
    return out.select(
        segment,
        PRIOR,
        TARGET,
        "mr_pos",
        productivity.alias("productivity"),
        growth_rate.alias("growth_rate"),
        flag(
            (productivity < overall_productivity) & (growth_rate < overall_growth),
            "Y",
            "N",
        ).alias("violation"),
    )


def personnel_deployment(df: DataFrame, per: str | None = None) -> DataFrame:
    """Per province deployment check (see :func:`segment_deployment`)."""
    return segment_deployment(df, "hco_province_name", per)


def span_deployment(
    df: DataFrame,
    code: str,
    name: str,
    member: str,
    span_range: tuple[int, int],
    low_span: int,
    floor: float = 0.7,
    measure_col: str = TARGET,
    per: str | None = None,
) -> DataFrame:
    """Manager span of control and low-target violation.

    One row per non-NULL (code, name): ``span_of_control`` = distinct members,
    ``span_range_check`` 'Yes' inside the inclusive range, ``productivity`` =
    total of the measure over all rows of the code (NULL names included), and
    ``violation`` 'Yes' when span < ``low_span`` and productivity is below
    ``floor`` times the benchmark (whole-table total / distinct codes). ``per`` names
    a column whose values are judged each by itself; codes of two must differ.
    """
    require_columns(df, [code, name, member, measure_col])
    per_pair = df.groupBy(*[c for c in (per,) if c], code, name).agg(
        distinct_count(member).alias("span_of_control"),
        total(measure_col).alias("_t"),
    )
    # The code's total over all its names (NULL names included) rides on each
    # (code, name) row through a window over the small per-pair table.
    with_total = per_pair.withColumn("productivity", F.sum("_t").over(Window.partitionBy(code)))
    figures = {"_all": F.coalesce(F.sum("_t"), F.lit(0.0)), "_codes": F.count_distinct(F.col(code))}
    with_total, bench = benchmark(with_total, figures, lambda: ratio("_all", "_codes"), per)
    lo, hi = span_range
    rows = with_total.filter(F.col(code).isNotNull() & F.col(name).isNotNull())
    span = F.col("span_of_control")
    return rows.select(
        code,
        name,
        "span_of_control",
        flag(span.between(lo, hi)).alias("span_range_check"),
        "productivity",
        flag(
            (span < low_span) & (F.col("productivity") < F.lit(floor) * bench)
        ).alias("violation"),
    )


def dm_deployment(df: DataFrame, per: str | None = None) -> DataFrame:
    """DM span over MRs (6 to 10 is in range); violation when span < 7 and the
    DM's Q2 target is below 70% of the average DM total."""
    return span_deployment(df, "dm_pos", "dm_name", "mr_pos", (6, 10), 7, per=per)


def rm_deployment(df: DataFrame, per: str | None = None) -> DataFrame:
    """RM span over DMs (6 to 8 is in range); violation when span < 6 and the
    RM's Q2 target is below 70% of the average RM total."""
    return span_deployment(df, "rm_position_cd", "rm_name", "dm_pos", (6, 8), 6, per=per)


# Hierarchy levels: (level, manager code, manager name, member code, span range).
HIERARCHY_LEVELS = (
    ("AD", "areaad_position_cd", "ad_name", "rm_position_cd", None),
    ("RM", "rm_position_cd", "rm_name", "dm_pos", (6, 8)),
    ("DM", "dm_pos", "dm_name", "mr_pos", (6, 10)),
)


def span_of_control(df: DataFrame) -> DataFrame:
    """Distinct direct reports per manager code and name at every level.

    The levels are stacked into one (level, manager, name, member) relation so
    a single aggregation serves all three.
    """
    cols = {c for _, a, b, m, _ in HIERARCHY_LEVELS for c in (a, b, m)}
    require_columns(df, sorted(cols))
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(level).alias("level"),
                    F.col(code).alias("manager_cd"),
                    F.col(name).alias("manager_name"),
                    F.col(member).alias("member"),
                )
                for level, code, name, member, _ in HIERARCHY_LEVELS
            ]
        )
    )
    pairs = (
        df.select(stacked.alias("s"))
        .select("s.*")
        .filter(F.col("manager_cd").isNotNull() & F.col("manager_name").isNotNull())
    )
    spans = pairs.groupBy("level", "manager_cd", "manager_name").agg(
        distinct_count("member").alias("span")
    )
    check = F.lit(None).cast("string")
    for level, _, _, _, rng in HIERARCHY_LEVELS:
        if rng is not None:
            check = F.when(F.col("level") == level, flag(F.col("span").between(*rng))).otherwise(check)
    return spans.withColumn("span_range_check", check)


def overall_benchmarks(df: DataFrame) -> DataFrame:
    """Whole-table totals and the benchmarks of the deployment reports, one row."""
    require_columns(df, [TARGET, PRIOR, "dm_pos", "rm_position_cd", "hco_province_name", "mr_pos"])
    whole = df.agg(
        total(TARGET).alias("total_target"),
        total(PRIOR).alias("total_prior_q2"),
        distinct_count("dm_pos").alias("distinct_dms"),
        distinct_count("rm_position_cd").alias("distinct_rms"),
        F.coalesce(
            F.sum(F.when(F.col("hco_province_name").isNotNull(), measure(TARGET))), F.lit(0.0)
        ).alias("province_target"),
    )
    heads = (
        df.filter(F.col("hco_province_name").isNotNull())
        .groupBy("hco_province_name")
        .agg(distinct_count("mr_pos").alias("n"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long"))
    )
    return whole.withColumn("province_headcount", heads.scalar()).select(
        "total_target",
        "total_prior_q2",
        "distinct_dms",
        "distinct_rms",
        ratio("total_target", "distinct_dms").alias("dm_benchmark"),
        ratio("total_target", "distinct_rms").alias("rm_benchmark"),
        "province_target",
        "province_headcount",
        (ratio("province_target", "province_headcount") * 4).alias("overall_productivity"),
        growth("province_target", "total_prior_q2").alias("overall_growth"),
    )


def _segment_sql(segment: str) -> str:
    return f"""
WITH st AS (
  SELECT {segment}, {tot(PRIOR)} AS {PRIOR}, {tot(TARGET)} AS {TARGET},
         COUNT(DISTINCT mr_pos) AS mr_pos
  FROM territory_rows GROUP BY {segment}),
known AS (SELECT * FROM st WHERE {segment} IS NOT NULL),
ov AS (SELECT {div("(SELECT COALESCE(SUM(" + TARGET + "), 0.0) FROM known)",
                   "(SELECT COALESCE(SUM(mr_pos), 0) FROM known)")} * 4 AS op,
              {div("(SELECT COALESCE(SUM(" + TARGET + "), 0.0) FROM known)",
                   "(SELECT " + tot(PRIOR) + " FROM territory_rows)")} - 1 AS og),
ev AS (SELECT known.*, {div(TARGET, "mr_pos")} * 4 AS productivity,
              {div(TARGET, PRIOR)} - 1 AS growth_rate FROM known)
SELECT {segment}, {PRIOR}, {TARGET}, mr_pos, productivity, growth_rate,
       {yes("productivity < ov.op AND growth_rate < ov.og", "Y", "N")} AS violation
FROM ev, ov
"""


PERSONNEL_DEPLOYMENT_SQL = _segment_sql("hco_province_name")
SEGMENT_DEPLOYMENT_SQL = _segment_sql("hco_segment")


def _span_sql(code: str, name: str, member: str, lo: int, hi: int, low: int) -> str:
    return f"""
WITH span AS (
  SELECT {code}, {name}, COUNT(DISTINCT {member}) AS span_of_control
  FROM territory_rows WHERE {code} IS NOT NULL AND {name} IS NOT NULL GROUP BY {code}, {name}),
prod AS (SELECT {code}, {tot(TARGET)} AS productivity FROM territory_rows
         WHERE {code} IS NOT NULL GROUP BY {code}),
bench AS (SELECT {div("(SELECT " + tot(TARGET) + " FROM territory_rows)",
                      "(SELECT COUNT(DISTINCT " + code + ") FROM territory_rows)")} AS b)
SELECT span.{code}, span.{name}, span_of_control,
       {yes(f"span_of_control BETWEEN {lo} AND {hi}")} AS span_range_check,
       prod.productivity,
       {yes(f"span_of_control < {low} AND prod.productivity < 0.7::DOUBLE * bench.b")} AS violation
FROM span LEFT JOIN prod USING ({code}), bench
"""


DM_DEPLOYMENT_SQL = _span_sql("dm_pos", "dm_name", "mr_pos", 6, 10, 7)
RM_DEPLOYMENT_SQL = _span_sql("rm_position_cd", "rm_name", "dm_pos", 6, 8, 6)

SPAN_OF_CONTROL_SQL = """
SELECT 'AD' AS level, areaad_position_cd AS manager_cd, ad_name AS manager_name,
       COUNT(DISTINCT rm_position_cd) AS span, NULL::VARCHAR AS span_range_check
FROM territory_rows WHERE areaad_position_cd IS NOT NULL AND ad_name IS NOT NULL
GROUP BY areaad_position_cd, ad_name
UNION ALL
SELECT 'RM', rm_position_cd, rm_name, COUNT(DISTINCT dm_pos),
       CASE WHEN COUNT(DISTINCT dm_pos) BETWEEN 6 AND 8 THEN 'Yes' ELSE 'No' END
FROM territory_rows WHERE rm_position_cd IS NOT NULL AND rm_name IS NOT NULL
GROUP BY rm_position_cd, rm_name
UNION ALL
SELECT 'DM', dm_pos, dm_name, COUNT(DISTINCT mr_pos),
       CASE WHEN COUNT(DISTINCT mr_pos) BETWEEN 6 AND 10 THEN 'Yes' ELSE 'No' END
FROM territory_rows WHERE dm_pos IS NOT NULL AND dm_name IS NOT NULL
GROUP BY dm_pos, dm_name
"""

OVERALL_BENCHMARKS_SQL = f"""
WITH w AS (
  SELECT {tot(TARGET)} AS total_target, {tot(PRIOR)} AS total_prior_q2,
         COUNT(DISTINCT dm_pos) AS distinct_dms, COUNT(DISTINCT rm_position_cd) AS distinct_rms,
         COALESCE(SUM(CASE WHEN hco_province_name IS NOT NULL THEN {"(CASE WHEN isnan(" + TARGET + ") THEN NULL ELSE " + TARGET + " END)"} END), 0.0)
           AS province_target
  FROM territory_rows),
h AS (SELECT COALESCE(SUM(n), 0)::BIGINT AS province_headcount FROM
        (SELECT COUNT(DISTINCT mr_pos) AS n FROM territory_rows
         WHERE hco_province_name IS NOT NULL GROUP BY hco_province_name))
SELECT total_target, total_prior_q2, distinct_dms, distinct_rms,
       {div("total_target", "distinct_dms")} AS dm_benchmark,
       {div("total_target", "distinct_rms")} AS rm_benchmark,
       province_target, province_headcount,
       {div("province_target", "province_headcount")} * 4 AS overall_productivity,
       {div("province_target", "total_prior_q2")} - 1 AS overall_growth
FROM w, h
"""
