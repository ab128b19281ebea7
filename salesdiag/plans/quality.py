"""Checks and account analytics run before or beside a diagnosis.

Profiling the required columns, finding repeated lines, conflicting
hierarchy rows and potentials, orphan accounts, padded place names, plus
account roll-ups and potential distributions. All are aggregations that run
partially on the map side; windows only run over per-account or per-DM
summary rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdiag.functions import is_blank, measure, ratio, strip_unicode_space, total
from salesdiag.operators import distinct_count, first_row_per_key, number_rows, require_columns
from salesdiag.sources.schema import REQUIRED_DOUBLE, REQUIRED_TEXT


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names of a table, as one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def distinct_memberships(df: DataFrame) -> DataFrame:
    """Distinct (MR, peer group) pairs, NULL group included, with the number of
    groups of each MR."""
    pairs = df.select("mr_pos", "pt_group").filter(F.col("mr_pos").isNotNull()).distinct()
    w = Window.partitionBy("mr_pos")
    return pairs.withColumn("groups_of_mr", F.count(F.lit(1)).over(w).cast("long"))


def first_lines(df: DataFrame, keys: Sequence[str], value: str = "hco_potential_value") -> DataFrame:
    """The first line (smallest row_id) of each key, NULLs equal, with its value."""
    require_columns(df, list(keys) + [value, "row_id"])
    firsts = first_row_per_key(df, keys, carry=[value])
    return firsts.select("row_id", *keys, measure(value).alias(value))


# (level, code, parent, name, base city) of the hierarchy levels in the base table.
HIERARCHY_COLUMNS = (
    ("MR", "mr_pos", "dm_pos", "mr_name", "mr_base_city_name"),
    ("DM", "dm_pos", "rm_position_cd", "dm_name", "dm_base_city_name"),
    ("RM", "rm_position_cd", "areaad_position_cd", "rm_name", "rm_base_city_name"),
)


def hierarchy_conflicts(df: DataFrame) -> DataFrame:
    """Positions whose rows disagree on parent, holder name or base city. Lines are reduced
    to their distinct hierarchy values before they are split by level."""
    columns = dict.fromkeys(c for _, *level in HIERARCHY_COLUMNS for c in level)
    df = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_lines"))
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(level).alias("level"),
                    F.col(code).alias("position_cd"),
                    F.col(parent).alias("parent"),
                    F.col(name).alias("name"),
                    F.col(base).alias("base"),
                )
                for level, code, parent, name, base in HIERARCHY_COLUMNS
            ]
        )
    )
    rows = df.select("_lines", stacked.alias("s")).select("_lines", "s.*").filter(F.col("position_cd").isNotNull())
    out = rows.groupBy("level", "position_cd").agg(
        distinct_count("parent").alias("parents"),
        distinct_count("name").alias("names"),
        distinct_count("base").alias("base_cities"),
        F.sum("_lines").alias("rows"),
    )
    return out.filter((F.col("parents") > 1) | (F.col("names") > 1) | (F.col("base_cities") > 1))


def required_field_profile(df: DataFrame) -> DataFrame:
    """Missing, blank, placeholder, padded and distinct counts of the 21 required columns.

    The columns are stacked into (column, value) pairs and reduced in two
    partial aggregations: first per distinct value, then per column.
    """
    require_columns(df, list(REQUIRED_TEXT) + list(REQUIRED_DOUBLE))
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("t"), F.lit(None).cast("double").alias("d"), F.lit(True).alias("is_text"))
        for c in REQUIRED_TEXT
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("t"), measure(c).alias("d"), F.lit(False).alias("is_text"))
        for c in REQUIRED_DOUBLE
    ]
    pairs = df.select(F.explode(F.array(*items)).alias("s")).select("s.*")
    per_value = pairs.groupBy("column_name", "is_text", "t", "d").agg(F.count(F.lit(1)).alias("n"))
    t = F.col("t")
    stripped = strip_unicode_space(t)
    blank = t.isNotNull() & is_blank(t)
    marker = F.upper(stripped).isin("NA", "N/A", "NULL")
    padded = t.isNotNull() & ~is_blank(t) & (stripped != t)
    missing = F.when(F.col("is_text"), t.isNull()).otherwise(F.col("d").isNull())
    n = F.col("n")
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(missing, n).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(blank, n).otherwise(0)).cast("long").alias("blank_count"),
        F.sum(F.when(marker, n).otherwise(0)).cast("long").alias("marker_count"),
        F.sum(F.when(padded, n).otherwise(0)).cast("long").alias("padded_count"),
        F.count(F.when(~missing, 1)).cast("long").alias("distinct_count"),
    )


NON_BUSINESS_COLUMNS = ("row_id", "source_file", "sheet_row")


def duplicate_row_groups(df: DataFrame) -> DataFrame:
    """Groups of lines equal in every business column (NULL = NULL, NaN = NaN),
    with the first row number, the group size and all row numbers."""
    business = [c for c in df.columns if c not in NON_BUSINESS_COLUMNS]
    # Lines whose hash occurs once cannot have copies; only the others are grouped by all columns.
    hashed = df.withColumn("_hash", F.xxhash64(*business))
    repeated = hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    groups = hashed.join(repeated, "_hash", "left_semi").groupBy(*business).agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.collect_list("row_id").alias("row_ids"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        "first_row_id", "copies", F.array_sort("row_ids").alias("row_ids")
    )


def hospital_enrichment(rows: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Fill missing account province, city and potential from the account master."""
    master = hospitals.select(
        F.col("hco_cd"),
        F.lit(True).alias("_m"),
        F.col("hco_province_name").alias("_prov"),
        F.col("hco_city_name").alias("_city"),
        measure("hco_potential_value").alias("_pot"),
    )
    joined = rows.select(
        "row_id", "hco_cd", "hco_province_name", "hco_city_name", measure("hco_potential_value").alias("_own")
    ).join(master, "hco_cd", "left")
    return joined.select(
        "row_id",
        "hco_cd",
        F.coalesce(F.col("_m"), F.lit(False)).alias("matched"),
        F.coalesce("hco_province_name", "_prov").alias("hco_province_name"),
        F.coalesce("hco_city_name", "_city").alias("hco_city_name"),
        F.coalesce("_own", "_pot").alias("hco_potential_value"),
    )


def orphan_hospital_rows(rows: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Account codes on base rows that the master lacks (NULL is one group).

    Lines are reduced to (account, MR) pairs before the anti join, so an
    account holding a large share of all lines is aggregated map-side rather
    than shuffled line by line into one join task.
    """
    pairs = rows.groupBy("hco_cd", "mr_pos").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(measure("r6m_actual_sales")).alias("_s"),
    )
    orphans = pairs.join(hospitals.select("hco_cd"), "hco_cd", "left_anti")
    return orphans.groupBy("hco_cd").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("r6m_actual_sales"),
        F.count("mr_pos").cast("long").alias("mrs"),
    )


def potential_conflicts(rows: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Accounts whose lines carry two or more different potentials."""
    pot = measure("hco_potential_value")
    per = (
        rows.filter(F.col("hco_cd").isNotNull())
        .groupBy("hco_cd")
        .agg(
            F.min(pot).alias("min_potential"),
            F.max(pot).alias("max_potential"),
            F.count_distinct(pot).cast("long").alias("n_values"),
            F.count(F.lit(1)).alias("rows"),
            F.min_by(pot, F.col("row_id")).alias("first_potential"),
        )
        .filter(F.col("n_values") >= 2)
    )
    master = hospitals.select("hco_cd", measure("hco_potential_value").alias("master_potential"))
    return per.join(master, "hco_cd", "left").select(
        "hco_cd",
        "min_potential",
        "max_potential",
        "n_values",
        "rows",
        "first_potential",
        "master_potential",
    )


def place_name_cleanup(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Served-city names that change when outer white space is removed, and
    whether the cleaned name is a known city."""
    names = (
        rows.filter(F.col("hco_city_name").isNotNull())
        .groupBy(F.col("hco_city_name").alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("clean", strip_unicode_space("raw"))
        .filter(F.col("clean") != F.col("raw"))
    )
    known = cities.select(F.col("city_name").alias("clean")).distinct().withColumn("known", F.lit(True))
    return names.join(known, "clean", "left").select(
        "raw", "clean", "rows", F.coalesce("known", F.lit(False)).alias("known")
    )


def city_tier_coverage(df: DataFrame) -> DataFrame:
    """Representatives, accounts, recent sales and rows per region and city tier."""
    return (
        df.filter(F.col("region").isNotNull() & F.col("hco_city_tier").isNotNull())
        .groupBy("region", "hco_city_tier")
        .agg(
            distinct_count("mr_pos").alias("mrs"),
            distinct_count("hco_cd").alias("accounts"),
            total("r6m_actual_sales").alias("r6m_actual_sales"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


PHARMACY_TYPE = "药房"


def pharmacy_rollup(df: DataFrame) -> DataFrame:
    """Account lines rolled up to the billing account."""
    return (
        df.filter(F.col("real_hco_cd").isNotNull())
        .groupBy("real_hco_cd")
        .agg(
            distinct_count("hco_cd").alias("accounts"),
            distinct_count("mr_pos").alias("mrs"),
            total("r6m_actual_sales").alias("r6m_actual_sales"),
            total("tyq2_target").alias("tyq2_target"),
            F.count(F.when(F.col("real_hco_type") == PHARMACY_TYPE, 1)).cast("long").alias("pharmacy_rows"),
        )
    )


def approx_hospitals_per_owner(df: DataFrame, owner: str = "dm_pos", rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++) of distinct accounts per owner."""
    return (
        df.filter(F.col(owner).isNotNull())
        .groupBy(owner)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("hco_cd", rsd).cast("double").alias("accounts_estimate"),
        )
    )


def potential_quantiles_approx(hospitals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of potential per province."""
    pot = measure("hco_potential_value")
    q = F.percentile_approx(pot, [0.1, 0.5, 0.9], accuracy)
    return (
        hospitals.filter(pot.isNotNull())
        .groupBy("hco_province_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("hco_province_name", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def potential_decile_recompute(hospitals: DataFrame) -> DataFrame:
    """Deciles of potential over the account master (10 = largest), compared
    with the stored decile."""
    pot = measure("hco_potential_value")
    valued = hospitals.select("hco_cd", pot.alias("hco_potential_value"), F.col("hco_potential_decile").alias("source_decile")).filter(
        F.col("hco_potential_value").isNotNull()
    )
    numbered = number_rows(valued, ["hco_potential_value", "hco_cd"], "_i")
    n = valued.agg(F.count(F.lit(1))).scalar()
    decile = F.ceil(F.lit(10) * F.col("_i") / n).cast("int")
    return numbered.withColumn("_decile", decile).select(
        "hco_cd",
        "hco_potential_value",
        F.col("_decile").alias("decile"),
        F.col("source_decile").cast("long"),
        (F.col("source_decile").isNull() | (F.col("source_decile") != F.col("_decile"))).alias("changed"),
    )


def hospital_pareto(df: DataFrame, owner: str = "dm_pos", share: float = 0.8) -> DataFrame:
    """Per owner: accounts, their de-duplicated potential, and the fewest
    accounts whose largest potentials reach ``share`` of the total."""
    firsts = first_row_per_key(
        df.filter(F.col(owner).isNotNull() & F.col("hco_cd").isNotNull()),
        [owner, "hco_cd"],
        carry=["hco_potential_value"],
    ).select(owner, "hco_cd", F.coalesce(measure("hco_potential_value"), F.lit(0.0)).alias("p"))
    w_all = Window.partitionBy(owner)
    w_run = Window.partitionBy(owner).orderBy(F.col("p").desc(), F.col("hco_cd")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = firsts.select(
        owner,
        F.sum("p").over(w_all).alias("total_potential"),
        F.sum("p").over(w_run).alias("_cum"),
        F.row_number().over(Window.partitionBy(owner).orderBy(F.col("p").desc(), F.col("hco_cd"))).alias("_k"),
    )
    target = F.lit(share) * F.col("total_potential")
    out = ranked.groupBy(owner).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.first("total_potential").alias("total_potential"),
        F.min(F.when(F.col("_cum") >= target, F.col("_k"))).alias("_k80"),
    )
    k80 = F.when(F.col("total_potential") <= 0, F.lit(0)).otherwise(F.coalesce("_k80", F.col("accounts")))
    return out.select(
        owner,
        "accounts",
        "total_potential",
        k80.cast("long").alias("accounts_for_80"),
        ratio(k80, "accounts").alias("share"),
    )


def off_portfolio_lines(rows: DataFrame, brands: DataFrame) -> DataFrame:
    """Lines sold by a peer group the brand master does not list for the brand.

    Lines are first reduced to one row per (peer group, brand), since the test
    depends on those two values only; the reduced rows are then matched with
    the brand master. Brands missing from the master are reported with
    ``known_brand`` false.
    """
    per_pair = (
        rows.filter(F.col("pt_group").isNotNull() & F.col("product_cd").isNotNull())
        .groupBy("pt_group", "product_cd")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            distinct_count("mr_pos").alias("mrs"),
            total("r6m_actual_sales").alias("r6m_actual_sales"),
        )
    )
    master = brands.select("product_cd", "pt_groups", F.lit(True).alias("known_brand"))
    joined = per_pair.join(master, "product_cd", "left")
    listed = F.coalesce(F.array_contains("pt_groups", F.col("pt_group")), F.lit(False))
    return joined.filter(~listed).select(
        "pt_group",
        "product_cd",
        "lines",
        "mrs",
        "r6m_actual_sales",
        F.coalesce("known_brand", F.lit(False)).alias("known_brand"),
    )
