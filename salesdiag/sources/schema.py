"""Required columns of the base table, their types, and table loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdiag.functions import measure
from salesdiag.operators import require_columns

# The 21 columns the eight reports read: 15 text columns, then 6 measures.
REQUIRED_TEXT: tuple[str, ...] = (
    "mr_pos",
    "mr_name",
    "mr_base_city_name",
    "dm_pos",
    "dm_name",
    "dm_base_city_name",
    "dm_base_province_name",
    "rm_position_cd",
    "rm_name",
    "rm_base_city_name",
    "rm_base_province_name",
    "pt_group",
    "hco_province_name",
    "hco_city_name",
    "hco_cd",
)
REQUIRED_DOUBLE: tuple[str, ...] = (
    "hco_potential_value",
    "r6m_actual_sales",
    "lyq1_actual_sales",
    "lyq2_actual_sales",
    "tyq1_actual_sales",
    "tyq2_target",
)
REQUIRED_COLUMNS: tuple[str, ...] = REQUIRED_TEXT + REQUIRED_DOUBLE


def conform_schema(df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Check that the 21 required columns exist, then cast them to their types
    with NaN as NULL. Text is passed through unchanged (no trimming)."""
    require_columns(df, REQUIRED_COLUMNS, "base table")
    kept = [c for c in keep if c in df.columns and c not in REQUIRED_COLUMNS]
    return df.select(
        *[F.col(c) for c in kept],
        *[F.col(c).cast("string").alias(c) for c in REQUIRED_TEXT],
        *[measure(c).alias(c) for c in REQUIRED_DOUBLE],
    )


def ordered_by_values(df: DataFrame) -> DataFrame:
    """Give rows without numbers a ``row_id`` made of all their values, so that reports which
    keep an account's first line keep the smallest one. Values compare from the first
    column to the last, NULL lowest and NaN highest; no sort of the table is needed."""
    return df.withColumn("row_id", F.struct(*[F.col(c) for c in df.columns]))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a tables folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
