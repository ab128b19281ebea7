"""Repair the base table before a diagnosis: current lines only, recovered account codes,
filled gaps and one spelling per position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdiag.functions import measure, strip_unicode_space
from salesdiag.plans.feed import surviving_lines, unmatchable
from salesdiag.plans.sources_to_base import account_code_recovery

# What is unified for each position.
OWNED = {
    "mr_pos": ("mr_name", "mr_base_province_name", "mr_base_city_name"),
    "dm_pos": ("dm_name", "dm_base_province_name", "dm_base_city_name"),
    "rm_position_cd": ("rm_name", "rm_base_province_name", "rm_base_city_name"),
}


def plain_places(df: DataFrame) -> DataFrame:
    """Province and city names without white space around them; empty ones are NULL."""
    places = [c for c in df.columns if c.endswith(("province_name", "city_name"))]
    return df.withColumns({c: F.nullif(strip_unicode_space(c), F.lit("")) for c in places})


def unified(lines: DataFrame, code: str, columns: tuple[str, ...]) -> DataFrame:
    """``lines`` with the most frequent value of each column on all lines of a code, ties to the
    smallest text. Lines without a code keep their own."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("v")
    counts = lines.filter(F.col(code).isNotNull()).select(code, values).select(code, "v.*").groupBy(code, "column", "value").count()
    order = F.when(F.col("value").isNotNull(), F.struct(-F.col("count"), "value"))
    best = counts.groupBy(code).agg(*[F.min_by("value", F.when(F.col("column") == c, order)).alias(f"_{c}") for c in columns])
    both = lines.join(best, code, "left")
    return both.withColumns({c: F.when(F.col(code).isNull(), F.col(c)).otherwise(F.col(f"_{c}")) for c in columns}).drop(*best.drop(code).columns)


def repaired_lines(rows: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The repaired base table, the lines left out because their key cannot be matched, and
    every repaired value (``row_id``, ``column_name``, ``old_value``, ``new_value``)."""
    changing = list(dict.fromkeys(["hco_cd", "hco_potential_value", *[c for c in rows.columns if c.endswith(("province_name", "city_name"))], *[c for cs in OWNED.values() for c in cs]]))
    before = F.struct(*[F.col(c).cast("string").alias(c) for c in changing])
    found = account_code_recovery(rows, accounts).filter("recovered_hco_cd IS NOT NULL").select("row_id", "recovered_hco_cd")
    coded = rows.withColumn("_before", before).join(found, "row_id", "left")
    coded = coded.withColumn("hco_cd", F.coalesce("recovered_hco_cd", "hco_cd")).drop("recovered_hco_cd")
    lines = plain_places(surviving_lines(coded))
    master = plain_places(accounts).select(
        "hco_cd", F.col("hco_province_name").alias("_province"), F.col("hco_city_name").alias("_city"), measure("hco_potential_value").alias("_potential")
    )
    lines = lines.join(master, "hco_cd", "left").withColumns({
        "hco_province_name": F.coalesce("hco_province_name", "_province"),
        "hco_city_name": F.coalesce("hco_city_name", "_city"),
        "hco_potential_value": F.coalesce(measure("hco_potential_value"), "_potential"),
    })
    for code, columns in OWNED.items():
        lines = unified(lines, code, columns)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_before.{c}").alias("old_value"), F.col(c).cast("string").alias("new_value")) for c in changing])).alias("v")
    lines = lines.checkpoint()
    repairs = lines.select("row_id", pairs).select("row_id", "v.*").filter("NOT (old_value <=> new_value)")
    return lines.select(rows.columns), coded.filter(unmatchable(coded)).select(rows.columns), repairs
