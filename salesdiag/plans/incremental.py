"""Incremental refresh of the diagnosis.

All eight reports derive from the line summary, whose rows each depend on the lines of
one MR and account. :func:`refresh_summary` recomputes those that changed lines touch.

Stored coverage reports can also be refreshed by themselves. When a new extract arrives,
only owners that appear on changed lines can see
different coverage rows: every column of DM and RM city coverage is computed
per owner (the shared-province flag of RM coverage is per province, so RM
coverage is refreshed for every RM serving an affected province). The refresh
recomputes those owners from the new base, keeps the stored rows of all
other owners, and equals a full recompute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdiag.operators import drop_null_keys
from salesdiag.plans import coverage
from salesdiag.plans.diagnosis import line_summary
from salesdiag.sources.headers import CANONICAL_COLUMNS


def changed_lines(old: DataFrame, new: DataFrame, columns: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Business lines present on one side only (multiset difference both ways)."""
    cols = [c for c in columns if c in old.columns and c in new.columns]
    a = old.select(*cols)
    b = new.select(*cols)
    return a.exceptAll(b).unionByName(b.exceptAll(a))


def _affected(changed: DataFrame, owner: str) -> DataFrame:
    return changed.select(owner).filter(F.col(owner).isNotNull()).distinct()


def refresh_summary(stored: DataFrame, new_base: DataFrame, changed: DataFrame) -> DataFrame:
    """The line summary of ``new_base`` from the ``stored`` one. Summary rows are computed
    anew only for pairs of MR and account on ``changed`` lines, be they added, altered or
    removed. Lines that stay must keep their ``row_id``. NULL keys match each other."""
    pairs = changed.select(F.col("mr_pos").alias("_mr"), F.col("hco_cd").alias("_account")).distinct()
    touched = F.col("mr_pos").eqNullSafe(F.col("_mr")) & F.col("hco_cd").eqNullSafe(F.col("_account"))
    fresh = line_summary(new_base.join(pairs, touched, "left_semi"))
    return stored.join(pairs, touched, "left_anti").unionByName(fresh)


def refresh_dm_city_coverage(previous: DataFrame, new_base: DataFrame, changed: DataFrame) -> DataFrame:
    """DM city coverage of ``new_base`` from the stored ``previous`` report,
    recomputing only DMs that appear on changed lines."""
    owners = _affected(changed, "dm_pos")
    fresh = coverage.dm_city_coverage(new_base.join(owners, "dm_pos", "left_semi"))
    kept = previous.join(owners, "dm_pos", "left_anti")
    return kept.unionByName(fresh)


def refresh_rm_coverage(previous: DataFrame, new_base: DataFrame, changed: DataFrame) -> DataFrame:
    """RM coverage of ``new_base``, recomputing RMs on changed lines and every
    RM serving a province those lines touch (shared-province flag)."""
    provinces = _affected(changed, "hco_province_name")
    touched = _affected(changed, "rm_position_cd").unionByName(
        new_base.join(provinces, "hco_province_name", "left_semi").select("rm_position_cd")
    ).filter(F.col("rm_position_cd").isNotNull()).distinct()
    recomputed = coverage.rm_coverage(new_base.join(touched, "rm_position_cd", "left_semi"))
    # The shared-province flag counts RMs over the whole report: for affected
    # provinces count them in the new base, elsewhere the stored flag holds.
    affected_flags = (
        drop_null_keys(new_base.join(provinces, "hco_province_name", "left_semi"), coverage.RM_KEYS)
        .groupBy("hco_province_name")
        .agg(F.when(F.count_distinct("rm_position_cd") >= 2, "Yes").otherwise("No").alias("_new"))
    )
    stored_flags = previous.groupBy("hco_province_name").agg(F.first("multiple_rms").alias("_old"))
    fresh = (
        recomputed.join(affected_flags, "hco_province_name", "left")
        .join(stored_flags, "hco_province_name", "left")
        .withColumn("multiple_rms", F.coalesce("_new", "_old", "multiple_rms"))
        .drop("_new", "_old")
    )
    kept = previous.join(touched, "rm_position_cd", "left_anti")
    return kept.unionByName(fresh.select(*previous.columns))
