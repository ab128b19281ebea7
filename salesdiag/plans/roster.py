"""Position roster: versions, snapshots, attribution and the reporting tree.

The roster is a change log with one row per version of a position
(``valid_from`` inclusive, ``valid_to`` exclusive, NULL = open). Double loads
are collapsed on (position, valid_from). When two versions are valid on a day
the one with the later ``valid_from`` wins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdiag.functions import total
from salesdiag.operators import distinct_count

ROSTER_COLUMNS = (
    "position_cd",
    "position_level",
    "parent_position_cd",
    "holder_name",
    "base_province_name",
    "base_city_name",
    "pt_group",
    "region",
    "valid_from",
    "valid_to",
)


def versions(positions: DataFrame) -> DataFrame:
    """One row per (position, valid_from); double loads collapse to the last update."""
    cols = [c for c in ROSTER_COLUMNS if c not in ("position_cd", "valid_from")]
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("updated_at"))
    return (
        positions.groupBy("position_cd", "valid_from")
        .agg(pick.alias("_v"))
        .select(*[F.col(c) if c in ("position_cd", "valid_from") else F.col(f"_v.{c}").alias(c) for c in ROSTER_COLUMNS])
    )


def valid_on(day: F.Column) -> F.Column:
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))


def roster_current(positions: DataFrame, as_of: _dt.date = _dt.date(2024, 9, 30)) -> DataFrame:
    """The version of each position valid on ``as_of`` (later valid_from wins)."""
    valid = versions(positions).filter(valid_on(F.lit(as_of)))
    cols = [c for c in ROSTER_COLUMNS if c != "position_cd"]
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("valid_from"))
    return valid.groupBy("position_cd").agg(pick.alias("_v")).select(
        "position_cd", *[F.col(f"_v.{c}").alias(c) for c in cols]
    )


def roster_upsert(positions: DataFrame) -> DataFrame:
    """Position history: every version with its number and a current flag."""
    v = versions(positions)
    w = Window.partitionBy("position_cd").orderBy("valid_from")
    last = F.max("valid_from").over(Window.partitionBy("position_cd"))
    return v.select(
        *ROSTER_COLUMNS,
        F.row_number().over(w).cast("int").alias("version_no"),
        (F.col("valid_from") == last).alias("is_current"),
    )


def roster_asof_attribution(current_feed: DataFrame, positions: DataFrame) -> DataFrame:
    """Each current feed record with the DM its MR reported to in the sales month."""
    records = current_feed.filter(F.col("mr_pos").isNotNull()).select(
        "record_id", "mr_pos", "sales_month", "amount"
    )
    mr_versions = versions(positions).filter(F.col("position_level") == "MR").select(
        F.col("position_cd").alias("mr_pos"), "valid_from", "valid_to", "parent_position_cd"
    )
    day = F.trunc(F.col("sales_month"), "month")
    joined = records.join(mr_versions, "mr_pos", "left")
    # max_by skips NULL orderings, so only versions valid that month compete
    # and a record without one gets NULL, all in one grouped pass.
    pick = F.max_by(F.col("parent_position_cd"), F.when(valid_on(day), F.col("valid_from")))
    return joined.groupBy("record_id", "mr_pos", "sales_month", "amount").agg(pick.alias("dm_pos"))


def roster_span_check(positions: DataFrame, rows: DataFrame, as_of: _dt.date = _dt.date(2024, 9, 30)) -> DataFrame:
    """DM span of control in the roster snapshot against the sales extract."""
    snap = roster_current(positions, as_of)
    dms = snap.filter(F.col("position_level") == "DM").select(F.col("position_cd").alias("dm_pos"))
    mr_counts = (
        snap.filter(F.col("position_level") == "MR")
        .groupBy(F.col("parent_position_cd").alias("dm_pos"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    roster = dms.join(mr_counts, "dm_pos", "left").select(
        "dm_pos", F.coalesce("_n", F.lit(0)).cast("long").alias("roster_span")
    )
    data = rows.filter(F.col("dm_pos").isNotNull()).groupBy("dm_pos").agg(distinct_count("mr_pos").alias("data_span"))
    both = roster.join(data, "dm_pos", "full")
    data_span = F.coalesce("data_span", F.lit(0)).cast("long")
    return both.select(
        "dm_pos",
        "roster_span",
        data_span.alias("data_span"),
        (F.col("roster_span").isNull() | (F.col("roster_span") != data_span)).alias("differs"),
    )


def org_tree_paths(positions: DataFrame, as_of: _dt.date = _dt.date(2024, 9, 30), checkpoint_every: int = 4) -> DataFrame:
    """Manager chain of every position in the snapshot, walked level by level.

    Each step joins the unfinished chains with the snapshot's parent links
    (one equi-join per level of the tree). A chain ends when its top has no
    parent ('ok'), when the parent is not in the snapshot ('orphan', the
    missing code heads the path) or when it revisits a code ('cycle').
    Lineage is cut with a reliable checkpoint every few steps.
    """
    snap = roster_current(positions, as_of).select("position_cd", "parent_position_cd")
    links = snap.select(F.col("position_cd").alias("_top"), F.col("parent_position_cd").alias("_parent"), F.lit(True).alias("_known"))
    chains = snap.select(
        "position_cd",
        F.array(F.col("position_cd")).alias("path"),
        F.col("position_cd").alias("_top"),
        F.lit(None).cast("string").alias("status"),
    )
    done = None
    step = 0
    while True:
        step += 1
        nxt = chains.join(links, "_top", "left")
        parent = F.col("_parent")
        status = (
            F.when(F.col("_known").isNull(), F.lit("orphan"))
            .when(parent.isNull(), F.lit("ok"))
            .when(F.array_contains("path", parent), F.lit("cycle"))
        )
        nxt = nxt.select(
            "position_cd",
            F.when(status.isNull(), F.concat(F.array(parent), "path")).otherwise(F.col("path")).alias("path"),
            F.when(status.isNull(), parent).otherwise(F.col("_top")).alias("_top"),
            status.alias("status"),
        )
        if step % checkpoint_every == 0:
            nxt = nxt.checkpoint()
        finished = nxt.filter(F.col("status").isNotNull())
        done = finished if done is None else done.unionByName(finished)
        chains = nxt.filter(F.col("status").isNull())
        if chains.isEmpty():
            break
    # An orphan chain stopped at a code with no version: that code (already the
    # head of its path) is the root; for a top with a NULL parent, the top is.
    cyc = F.col("status") == "cycle"
    return done.select(
        "position_cd",
        "status",
        F.when(cyc, F.lit(None)).otherwise(F.col("path")[0]).alias("root_cd"),
        F.when(cyc, F.lit(None)).otherwise(F.size("path") - 1).cast("int").alias("depth"),
        F.when(cyc, F.lit(None)).otherwise(F.col("path")).alias("path"),
    )


def team_sales_rollup(current_feed: DataFrame, positions: DataFrame) -> DataFrame:
    """Monthly sales of every position's whole team, by the hierarchy of the sales month.

    A record counts for its representative and for every manager above, as the roster stood on
    the first day of its month. A chain ends at a position without manager or valid version,
    and before a code that it already holds. Sales are summed per representative first; then
    each level of the hierarchy is one join of the chains that still go on.
    """
    sales = current_feed.filter(F.col("mr_pos").isNotNull()).groupBy("mr_pos", "sales_month").agg(
        total("amount").alias("amount"), F.count(F.lit(1)).alias("records")
    )
    sales = sales.checkpoint()
    links = versions(positions).select(F.col("position_cd").alias("top"), "parent_position_cd", "valid_from", "valid_to").checkpoint()
    chains = sales.select("mr_pos", "sales_month", F.array("mr_pos").alias("path"))
    managed = F.max_by("parent_position_cd", F.when(valid_on(F.trunc("sales_month", "month")), F.col("valid_from")))
    done = None
    while True:
        above = chains.withColumn("top", F.element_at("path", -1)).join(links, "top", "left")
        above = above.groupBy("mr_pos", "sales_month", "path").agg(managed.alias("parent"))
        above = above.withColumn("goes_on", F.col("parent").isNotNull() & ~F.coalesce(F.array_contains("path", F.col("parent")), F.lit(False)))
        longer = F.when(F.col("goes_on"), F.array_append("path", F.col("parent"))).otherwise(F.col("path"))
        above = above.select("mr_pos", "sales_month", longer.alias("path"), "goes_on").checkpoint()
        ended = above.filter("NOT goes_on").drop("goes_on")
        done = ended if done is None else done.unionByName(ended)
        chains = above.filter("goes_on").drop("goes_on")
        if chains.isEmpty():
            break
    members = done.select("mr_pos", "sales_month", F.explode("path").alias("position_cd"))
    return members.join(sales, ["mr_pos", "sales_month"]).groupBy("position_cd", "sales_month").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("representatives"), F.sum("records").alias("records")
    )
