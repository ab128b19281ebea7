"""Territory coverage reports: where each owner sells, and whether the owner's
home base sits where the business is.

Three presets of :func:`territory_coverage`:

* ``mr_city_coverage``: per MR and served city; potential summed over all
  lines (no account de-duplication); flags MRs covering more than 3 cities.
* ``dm_city_coverage``: per DM and served city; each account's potential
  counted once per DM and city, from its first line in file order.
* ``rm_coverage``: per RM and served province, de-duplicated per RM and
  province, plus provinces shared by two or more RMs.

Plan shape: partial aggregation of base rows to one summary row per group key,
then a single window partitioned by owner over those summary rows for the
count of places, the top places and the any-row flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdiag.functions import flag, measure, total
from salesdiag.operators import (
    any_over,
    distinct_over,
    first_row_per_key,
    grouped_totals,
    owner_window,
    require_columns,
    summed_with_first_rows,
    top_by,
)
from salesdiag.plans.sqltext import not_null, num, tot, yes

SALES = "r6m_actual_sales"
POTENTIAL = "hco_potential_value"

MR_KEYS = ("mr_pos", "mr_name", "hco_province_name", "hco_city_name", "mr_base_city_name")
DM_KEYS = (
    "dm_pos",
    "dm_name",
    "dm_base_province_name",
    "hco_province_name",
    "hco_city_name",
    "dm_base_city_name",
)
DM_DEDUP = ("dm_pos", "hco_city_name", "hco_cd")
RM_KEYS = (
    "rm_position_cd",
    "rm_name",
    "rm_base_city_name",
    "rm_base_province_name",
    "hco_province_name",
)
RM_DEDUP = ("rm_position_cd", "hco_province_name", "hco_cd")


def territory_coverage(
    df: DataFrame,
    owner: str,
    keys: Sequence[str],
    place: str,
    base: str,
    dedup_by: Sequence[str] | None = None,
    sales: str = SALES,
    potential: str = POTENTIAL,
) -> DataFrame:
    """Summary rows per ``keys`` with owner-level coverage columns.

    Adds ``num_places``, ``top_sales``, ``top_potential`` (the place of the
    owner's summary row with the largest value, ties to the first in ``keys``
    order) and ``base_aligned`` (``base`` equals either top place).
    """
    needed = list(dict.fromkeys(list(keys) + [sales, potential] + list(dedup_by or [])))
    require_columns(df, needed + (["row_id"] if dedup_by else []))
    if dedup_by is None:
        summary = grouped_totals(df, keys, [sales, potential])
    else:
        summary = summed_with_first_rows(df, keys, dedup_by, sales, potential)
    w = owner_window(owner)
    out = summary.select(
        *keys,
        sales,
        potential,
        distinct_over(place, w).alias("num_places"),
        top_by(place, sales, keys, w).alias("top_sales"),
        top_by(place, potential, keys, w).alias("top_potential"),
    )
    base_col = F.col(base)
    return out.withColumn(
        "base_aligned",
        flag((base_col == F.col("top_sales")) | (base_col == F.col("top_potential"))),
    )


def mr_city_coverage(df: DataFrame) -> DataFrame:
    """Per MR and served city: sales, potential, cities covered, top cities and
    whether the MR's base city is one of them."""
    cov = territory_coverage(df, "mr_pos", MR_KEYS, "hco_city_name", "mr_base_city_name")
    return cov.select(
        "mr_pos",
        "mr_name",
        "mr_base_city_name",
        "hco_province_name",
        "hco_city_name",
        SALES,
        POTENTIAL,
        F.col("num_places").alias("num_cities_covered"),
        flag(F.col("num_places") > 3).alias("multi_city_coverage"),
        F.col("top_sales").alias("top_sales_city"),
        F.col("top_potential").alias("top_potential_city"),
        F.col("base_aligned").alias("base_city_aligned"),
    )


def dm_city_coverage(df: DataFrame, potential: str = POTENTIAL) -> DataFrame:
    """Per DM and served city: sales, account-de-duplicated potential, cities
    covered, top cities, base-city alignment and cross-province work.

    ``potential`` names the column holding each line's potential (a line
    summary passes the potential of its first line)."""
    cov = territory_coverage(
        df, "dm_pos", DM_KEYS, "hco_city_name", "dm_base_city_name", dedup_by=DM_DEDUP, potential=potential
    )
    crosses = F.col("dm_base_province_name") != F.col("hco_province_name")
    w = owner_window("dm_pos")
    return cov.select(
        "dm_pos",
        "dm_name",
        "dm_base_city_name",
        "dm_base_province_name",
        "hco_province_name",
        "hco_city_name",
        SALES,
        F.col(potential).alias(POTENTIAL),
        F.col("num_places").alias("num_cities_covered"),
        F.col("top_sales").alias("top_sales_city"),
        F.col("top_potential").alias("top_potential_city"),
        F.col("base_aligned").alias("base_city_aligned"),
        flag(crosses).alias("cross_province"),
        flag(any_over(crosses, w)).alias("cross_province_all"),
    )


def rm_coverage(df: DataFrame, potential: str = POTENTIAL) -> DataFrame:
    """Per RM and served province: sales, de-duplicated potential, provinces
    covered, top provinces, base alignment, cross-province work and provinces
    shared by two or more RMs (``potential`` as in :func:`dm_city_coverage`)."""
    cov = territory_coverage(
        df,
        "rm_position_cd",
        RM_KEYS,
        "hco_province_name",
        "rm_base_province_name",
        dedup_by=RM_DEDUP,
        potential=potential,
    )
    crosses = F.col("rm_base_province_name") != F.col("hco_province_name")
    w = owner_window("rm_position_cd")
    by_province = Window.partitionBy("hco_province_name")
    return cov.select(
        "rm_position_cd",
        "rm_name",
        "rm_base_city_name",
        "rm_base_province_name",
        "hco_province_name",
        SALES,
        F.col(potential).alias(POTENTIAL),
        F.col("num_places").alias("num_provinces_covered"),
        F.col("top_sales").alias("top_sales_province"),
        F.col("top_potential").alias("top_potential_province"),
        F.col("base_aligned").alias("base_province_aligned"),
        flag(crosses).alias("cross_province"),
        flag(any_over(crosses, w)).alias("cross_province_all"),
        flag(distinct_over("rm_position_cd", by_province) >= 2).alias("multiple_rms"),
    )


def mr_city_summary(df: DataFrame) -> DataFrame:
    """Sales and potential per MR, name, province and city (no base-city key)."""
    keys = ["mr_pos", "mr_name", "hco_province_name", "hco_city_name"]
    require_columns(df, keys + [SALES, POTENTIAL])
    return grouped_totals(df, keys, [SALES, POTENTIAL])


def shared_provinces(df: DataFrame) -> DataFrame:
    """Provinces served by two or more RMs in the RM coverage report, with the
    sorted list of those RMs."""
    rows = rm_coverage(df)
    return (
        rows.groupBy("hco_province_name")
        .agg(F.array_sort(F.collect_set("rm_position_cd")).alias("rms"))
        .select("hco_province_name", F.size("rms").cast("long").alias("num_rms"), "rms")
        .filter(F.col("num_rms") >= 2)
    )


def deduplicated_potential(
    df: DataFrame,
    owner: str = "dm_pos",
    place: str = "hco_city_name",
    account: str = "hco_cd",
) -> DataFrame:
    """Account potential per owner and place, each account counted once from its
    first line in file order; ``accounts`` counts the kept lines (all blank
    account codes of a place are one account)."""
    require_columns(df, [owner, place, account, POTENTIAL, "row_id"])
    firsts = first_row_per_key(df, [owner, place, account], carry=[POTENTIAL])
    return (
        firsts.filter(F.col(owner).isNotNull() & F.col(place).isNotNull())
        .groupBy(owner, place)
        .agg(total(POTENTIAL).alias("potential"), F.count(F.lit(1)).alias("accounts"))
    )


PLACES = ("region", "hco_province_name", "hco_city_name")
LEVELS = ("total", "region", "province", "city")


def coverage_subtotals(df: DataFrame) -> DataFrame:
    """Accounts, representatives, potential, sales and target for the whole table and for each
    region, province and city.

    ``level`` tells a subtotal from a row whose place is missing. Within each row an account
    counts once, with the potential on its first line there. Lines are reduced to accounts and
    representatives per city before they are repeated for the four levels. An empty table
    gives the total alone.
    """
    require_columns(df, [*PLACES, "hco_cd", "mr_pos", "row_id", POTENTIAL, SALES, "tyq2_target"])

    def at_all_levels(rows: DataFrame) -> DataFrame:
        known = [F.struct(F.lit(level).alias("level"), *[(F.col(p) if i < n else F.lit(None).cast("string")).alias(p) for i, p in enumerate(PLACES)]) for n, level in enumerate(LEVELS)]
        return rows.withColumn("_at", F.explode(F.array(*known))).drop(*PLACES).select("_at.*", *[c for c in rows.columns if c not in PLACES])

    keys = ["level", *PLACES]
    first = [F.min("row_id").alias("row_id"), F.min_by("potential", "row_id").alias("potential"), F.sum("sales").alias("sales"), F.sum("target").alias("target")]
    lines = df.select(*PLACES, "hco_cd", "row_id", measure(POTENTIAL).alias("potential"), measure(SALES).alias("sales"), measure("tyq2_target").alias("target"))
    accounts = at_all_levels(lines.groupBy(*PLACES, "hco_cd").agg(*first)).groupBy(*keys, "hco_cd").agg(*first)
    mrs = at_all_levels(df.select(*PLACES, "mr_pos").filter("mr_pos IS NOT NULL").distinct()).distinct()
    # A line of its own, so that an empty table has a total too.
    whole = df.sparkSession.range(1).select(F.lit("total").alias("level"))
    rows = accounts.unionByName(mrs, allowMissingColumns=True).unionByName(whole, allowMissingColumns=True)
    own = F.when(F.col("hco_cd").isNotNull(), F.col("potential"))
    return rows.groupBy(*keys).agg(
        F.count("hco_cd").alias("accounts"),
        F.count("mr_pos").alias("mrs"),
        total(own).alias(POTENTIAL),
        total("sales").alias(SALES),
        total("target").alias("tyq2_target"),
    )


def top_place_per_owner(
    df: DataFrame,
    owner: str = "rm_position_cd",
    place: str = "hco_city_name",
    value: str = "tyq2_target",
) -> DataFrame:
    """Per owner: the place with the largest total of ``value`` (ties to the
    smallest place), that total and the number of places served."""
    require_columns(df, [owner, place, value])
    per_place = grouped_totals(df, [owner, place], [value])
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(place).alias("place")))
    return (
        per_place.groupBy(owner)
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("places"))
        .select(
            owner,
            F.col("_b.place").alias("top_place"),
            (-F.col("_b.neg")).alias("top_value"),
            F.col("places").cast("long").alias("places"),
        )
    )


def _coverage_sql(owner, keys, place, base, dedup, extra_cols, out_cols) -> str:
    k = ", ".join(keys)
    if dedup is None:
        summary = f"""
        SELECT {k}, {tot(SALES)} AS {SALES}, {tot(POTENTIAL)} AS {POTENTIAL}
        FROM territory_rows WHERE {not_null(keys)} GROUP BY {k}"""
    else:
        d = ", ".join(dedup)
        summary = f"""
        SELECT s.*, p.{POTENTIAL} FROM
          (SELECT {k}, {tot(SALES)} AS {SALES} FROM territory_rows
           WHERE {not_null(keys)} GROUP BY {k}) s
        LEFT JOIN
          (SELECT {k}, {tot(POTENTIAL)} AS {POTENTIAL} FROM
             (SELECT *, row_number() OVER (PARTITION BY {d} ORDER BY row_id) AS rn
              FROM territory_rows) f
           WHERE rn = 1 AND {not_null(keys)} GROUP BY {k}) p
        USING ({k})"""
    tie = ", ".join(keys)
    return f"""
WITH summ AS ({summary}),
cnt AS (SELECT {owner}, COUNT(DISTINCT {place}) AS n FROM summ GROUP BY {owner}),
ts AS (SELECT {owner}, {place} AS top_s FROM (SELECT *, row_number() OVER
        (PARTITION BY {owner} ORDER BY {SALES} DESC, {tie}) rn FROM summ
        WHERE {SALES} IS NOT NULL) WHERE rn = 1),
tp AS (SELECT {owner}, {place} AS top_p FROM (SELECT *, row_number() OVER
        (PARTITION BY {owner} ORDER BY {POTENTIAL} DESC, {tie}) rn FROM summ
        WHERE {POTENTIAL} IS NOT NULL) WHERE rn = 1),
ev AS (
  SELECT summ.*, cnt.n, ts.top_s, tp.top_p,
         {yes(f"{base} = ts.top_s OR {base} = tp.top_p")} AS aligned
  FROM summ LEFT JOIN cnt USING ({owner}) LEFT JOIN ts USING ({owner})
  LEFT JOIN tp USING ({owner})){extra_cols}
SELECT {out_cols} FROM ev2
"""


MR_CITY_COVERAGE_SQL = _coverage_sql(
    "mr_pos",
    MR_KEYS,
    "hco_city_name",
    "mr_base_city_name",
    None,
    ", ev2 AS (SELECT * FROM ev)",
    "mr_pos, mr_name, mr_base_city_name, hco_province_name, hco_city_name, "
    f"{SALES}, {POTENTIAL}, n AS num_cities_covered, {yes('n > 3')} AS multi_city_coverage, "
    "top_s AS top_sales_city, top_p AS top_potential_city, aligned AS base_city_aligned",
)

DM_CITY_COVERAGE_SQL = _coverage_sql(
    "dm_pos",
    DM_KEYS,
    "hco_city_name",
    "dm_base_city_name",
    DM_DEDUP,
    """, cx AS (SELECT dm_pos, MAX(CASE WHEN dm_base_province_name <> hco_province_name
                 THEN 1 ELSE 0 END) AS any_cross FROM ev GROUP BY dm_pos),
ev2 AS (SELECT ev.*, cx.any_cross FROM ev LEFT JOIN cx USING (dm_pos))""",
    "dm_pos, dm_name, dm_base_city_name, dm_base_province_name, hco_province_name, "
    f"hco_city_name, {SALES}, {POTENTIAL}, n AS num_cities_covered, top_s AS top_sales_city, "
    "top_p AS top_potential_city, aligned AS base_city_aligned, "
    f"{yes('dm_base_province_name <> hco_province_name')} AS cross_province, "
    f"{yes('any_cross = 1')} AS cross_province_all",
)

RM_COVERAGE_SQL = _coverage_sql(
    "rm_position_cd",
    RM_KEYS,
    "hco_province_name",
    "rm_base_province_name",
    RM_DEDUP,
    """, cx AS (SELECT rm_position_cd, MAX(CASE WHEN rm_base_province_name <> hco_province_name
                 THEN 1 ELSE 0 END) AS any_cross FROM ev GROUP BY rm_position_cd),
pr AS (SELECT hco_province_name, COUNT(DISTINCT rm_position_cd) AS n_rm FROM ev
       GROUP BY hco_province_name),
ev2 AS (SELECT ev.*, cx.any_cross, pr.n_rm FROM ev LEFT JOIN cx USING (rm_position_cd)
        LEFT JOIN pr USING (hco_province_name))""",
    "rm_position_cd, rm_name, rm_base_city_name, rm_base_province_name, hco_province_name, "
    f"{SALES}, {POTENTIAL}, n AS num_provinces_covered, top_s AS top_sales_province, "
    "top_p AS top_potential_province, aligned AS base_province_aligned, "
    f"{yes('rm_base_province_name <> hco_province_name')} AS cross_province, "
    f"{yes('any_cross = 1')} AS cross_province_all, {yes('n_rm >= 2')} AS multiple_rms",
)

MR_CITY_SUMMARY_SQL = f"""
SELECT mr_pos, mr_name, hco_province_name, hco_city_name,
       {tot(SALES)} AS {SALES}, {tot(POTENTIAL)} AS {POTENTIAL}
FROM territory_rows
WHERE {not_null(["mr_pos", "mr_name", "hco_province_name", "hco_city_name"])}
GROUP BY mr_pos, mr_name, hco_province_name, hco_city_name
"""

SHARED_PROVINCES_SQL = f"""
WITH cov AS ({RM_COVERAGE_SQL})
SELECT hco_province_name, COUNT(DISTINCT rm_position_cd) AS num_rms,
       list_sort(list(DISTINCT rm_position_cd)) AS rms
FROM cov GROUP BY hco_province_name HAVING COUNT(DISTINCT rm_position_cd) >= 2
"""

DEDUPLICATED_POTENTIAL_SQL = f"""
SELECT dm_pos, hco_city_name, {tot(POTENTIAL)} AS potential, COUNT(*) AS accounts
FROM (SELECT *, row_number() OVER (PARTITION BY dm_pos, hco_city_name, hco_cd
                                   ORDER BY row_id) AS rn FROM territory_rows) f
WHERE rn = 1 AND dm_pos IS NOT NULL AND hco_city_name IS NOT NULL
GROUP BY dm_pos, hco_city_name
"""

TOP_PLACE_PER_OWNER_SQL = f"""
WITH per AS (
  SELECT rm_position_cd, hco_city_name, {tot("tyq2_target")} AS v FROM territory_rows
  WHERE rm_position_cd IS NOT NULL AND hco_city_name IS NOT NULL
  GROUP BY rm_position_cd, hco_city_name)
SELECT rm_position_cd, top_place, top_value, places FROM (
  SELECT rm_position_cd, hco_city_name AS top_place, v AS top_value,
         COUNT(*) OVER (PARTITION BY rm_position_cd) AS places,
         row_number() OVER (PARTITION BY rm_position_cd ORDER BY v DESC, hco_city_name) AS rn
  FROM per) WHERE rn = 1
"""


def _subtotal_sql(n: int) -> str:
    keys = PLACES[:n]
    shown = ", ".join(p if p in keys else f"CAST(NULL AS VARCHAR) AS {p}" for p in PLACES)
    return f"""
SELECT '{LEVELS[n]}' AS level, {shown}, COUNT(DISTINCT hco_cd) AS accounts, COUNT(DISTINCT mr_pos) AS mrs,
  COALESCE(SUM(CASE WHEN rn = 1 AND hco_cd IS NOT NULL THEN {num(POTENTIAL)} END), 0.0) AS {POTENTIAL},
  {tot(SALES)} AS {SALES}, {tot("tyq2_target")} AS tyq2_target
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join([*keys, "hco_cd"])} ORDER BY row_id) AS rn FROM territory_rows)
{"GROUP BY " + ", ".join(keys) if keys else ""}"""


COVERAGE_SUBTOTALS_SQL = " UNION ALL ".join(_subtotal_sql(n) for n in range(4))
