"""Build the wide base table from its sources, and repair account codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdiag.functions import measure
from salesdiag.plans.feed import UPSERT_KEY, monthly_rollup_to_base, surviving_lines
from salesdiag.plans.roster import roster_current

SALES = ("lyq1_actual_sales", "lyq2_actual_sales", "tyq1_actual_sales", "r6m_actual_sales")


def base_table_from_sources(feed: DataFrame, positions: DataFrame, accounts: DataFrame, extracts: DataFrame) -> DataFrame:
    """One line per (MR, account, brand) that the sales feed or the merged extracts know.

    Sales come from the feed (0 without any), the target from the extracts, names and
    bases from the current roster along MR, DM and RM, and place and potential from
    the account master. What a source does not know is NULL. ``row_id`` is unique once
    the result is written.
    """
    sales = monthly_rollup_to_base(feed).select(*UPSERT_KEY, *SALES, F.lit(None).cast("double").alias("tyq2_target"))
    targets = surviving_lines(extracts.select(*UPSERT_KEY, "row_id", "source_file", "tyq2_target"))
    targets = targets.select(*UPSERT_KEY, *[F.lit(None).cast("double").alias(c) for c in SALES], measure("tyq2_target").alias("tyq2_target"))
    lines = sales.unionByName(targets).groupBy(*UPSERT_KEY).agg(
        *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in SALES], F.max("tyq2_target").alias("tyq2_target")
    )
    roster = roster_current(positions)

    def level(code: str, prefix: str, parent: str | None, *places: str) -> DataFrame:
        columns = [F.col("position_cd").alias(code), F.col("holder_name").alias(f"{prefix}_name")]
        columns += [F.col(f"base_{p}_name").alias(f"{prefix}_base_{p}_name") for p in places]
        columns += [F.col("parent_position_cd").alias(parent)] if parent else []
        return roster.select(*columns, *(["pt_group"] if prefix == "mr" else []))

    master = accounts.select("hco_cd", "hco_province_name", "hco_city_name", measure("hco_potential_value").alias("hco_potential_value"))
    # The three levels are joined among positions first, so the lines are joined once.
    people = (
        level("mr_pos", "mr", "dm_pos", "city")
        .join(level("dm_pos", "dm", "rm_position_cd", "city", "province"), "dm_pos", "left")
        .join(level("rm_position_cd", "rm", None, "city", "province"), "rm_position_cd", "left")
    )
    return lines.join(people, "mr_pos", "left").join(master, "hco_cd", "left").select(
        F.monotonically_increasing_id().alias("row_id"),
        "mr_pos", "hco_cd", "product_cd", "mr_name", "mr_base_city_name", "pt_group",
        "dm_pos", "dm_name", "dm_base_city_name", "dm_base_province_name",
        "rm_position_cd", "rm_name", "rm_base_city_name", "rm_base_province_name",
        "hco_province_name", "hco_city_name", "hco_potential_value",
        "lyq1_actual_sales", "lyq2_actual_sales", "tyq1_actual_sales", "r6m_actual_sales", "tyq2_target",
    )


FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
HALF_WIDTH = "".join(map(chr, range(0x21, 0x7F)))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_name(c: str) -> F.Column:
    """A name without differences of width, A-Z case and outer white space."""
    narrow = F.translate(F.translate(F.col(c), FULL_WIDTH, HALF_WIDTH), UPPER, LOWER)
    return F.regexp_replace(narrow, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def account_code_recovery(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lines whose account code is missing or unknown, with the number of master accounts of
    the same name and the code of the only one that fits by name, or by name and city.

    The master is reduced to one row per name and per name and city before it is joined.
    """
    unknown = lines.select("row_id", "hco_cd", "hco_name", "hco_city_name").join(accounts.select("hco_cd").distinct(), "hco_cd", "left_anti")
    unknown = unknown.withColumn("_name", plain_name("hco_name")).withColumn("_city", plain_name("hco_city_name"))
    master = accounts.select("hco_cd", plain_name("hco_name").alias("_name"), plain_name("hco_city_name").alias("_city")).filter("_name != ''")
    by_name = master.groupBy("_name").agg(F.count("hco_cd").alias("_named"), F.min("hco_cd").alias("_only_named"))
    by_city = master.groupBy("_name", "_city").agg(F.count("hco_cd").alias("_placed"), F.min("hco_cd").alias("_only_placed"))
    return unknown.join(by_name, "_name", "left").join(by_city, ["_name", "_city"], "left").select(
        "row_id",
        "hco_cd",
        "hco_name",
        F.coalesce("_named", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("_named") == 1, F.col("_only_named")).when(F.col("_placed") == 1, F.col("_only_placed")).alias("recovered_hco_cd"),
    )
