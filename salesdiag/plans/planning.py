"""Territory planning: rebalancing accounts within districts, and a sales
model scored on every line.

Rebalancing works on one row per (district, account): the account's first
line in file order carries its potential, its workload is its line count and
its current representative is the one with the most recent sales on it. Each
district is then balanced by a greedy move heuristic in ``applyInPandas``;
a district's accounts are bounded by the account master, not by the number
of lines, because lines are reduced to accounts before the shuffle.
"""

from __future__ import annotations

import bisect
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdiag.functions import measure
from salesdiag.operators import first_row_per_key

# Account codes that stand for "no account" in extracts; such lines are not moved.
PLACEHOLDER_CODES = ("", "N/A")

REBALANCE_SCHEMA = (
    "dm_pos string, hco_cd string, potential double, workload long, "
    "current_mr string, proposed_mr string, moved boolean"
)


def district_accounts(df: DataFrame, hospitals: DataFrame | None = None) -> DataFrame:
    """One row per (DM, account): potential from the first line, line count,
    and the current MR (largest recent sales on the account, ties to the
    smallest code)."""
    real_account = F.col("hco_cd").isNotNull() & ~F.col("hco_cd").isin(*PLACEHOLDER_CODES)
    keyed = df.filter(F.col("dm_pos").isNotNull() & real_account & F.col("mr_pos").isNotNull())
    firsts = first_row_per_key(keyed, ["dm_pos", "hco_cd"], carry=["hco_potential_value"]).select(
        "dm_pos", "hco_cd", measure("hco_potential_value").alias("potential")
    )
    if hospitals is not None:
        master = hospitals.select("hco_cd", measure("hco_potential_value").alias("_known"))
        firsts = firsts.join(master, "hco_cd", "left").withColumn("potential", F.coalesce("potential", "_known"))
    per_mr = keyed.groupBy("dm_pos", "hco_cd", "mr_pos").agg(
        F.coalesce(F.sum(measure("r6m_actual_sales")), F.lit(0.0)).alias("sales"),
        F.count(F.lit(1)).alias("lines"),
    )
    owner = per_mr.groupBy("dm_pos", "hco_cd").agg(
        F.min(F.struct((-F.col("sales")).alias("s"), F.col("mr_pos").alias("mr"))).alias("_o"),
        F.sum("lines").alias("workload"),
    )
    return firsts.join(owner, ["dm_pos", "hco_cd"]).select(
        "dm_pos", "hco_cd", F.coalesce("potential", F.lit(0.0)).alias("potential"), "workload", F.col("_o.mr").alias("current_mr")
    )


def district_mrs(df: DataFrame) -> DataFrame:
    """Every MR seen in a district (a representative without accounts can receive some)."""
    return df.filter(F.col("dm_pos").isNotNull() & F.col("mr_pos").isNotNull()).select("dm_pos", "mr_pos").distinct()


def _balance(pdf: pd.DataFrame) -> pd.DataFrame:
    """Greedy rebalancing of one district.

    Each account weighs half its share of the district's potential and half
    its share of the workload. Repeatedly move, from the heaviest to the
    lightest representative, the account that best halves their gap; stop
    when no move narrows it.
    """
    accounts = pdf[pdf["hco_cd"].notna()].copy()
    mrs = sorted(set(pdf["mr_pos"].dropna()) | set(accounts["current_mr"].dropna()))
    if accounts.empty or len(mrs) < 2:
        accounts["proposed_mr"] = accounts["current_mr"]
    else:
        pot = accounts["potential"].clip(lower=0).to_numpy(dtype=float)
        work = accounts["workload"].to_numpy(dtype=float)
        pot_share = pot / pot.sum() if pot.sum() > 0 else np.zeros_like(pot)
        work_share = work / work.sum() if work.sum() > 0 else np.zeros_like(work)
        weight = 0.5 * pot_share + 0.5 * work_share
        owner = accounts["current_mr"].tolist()
        held: dict[str, list[tuple[float, int]]] = {m: [] for m in mrs}
        for i in np.argsort(weight, kind="stable").tolist():
            held[owner[i]].append((weight[i], i))
        load = {m: sum(w for w, _ in held[m]) for m in mrs}
        while True:
            hi = max(mrs, key=lambda m: (load[m], m))
            lo = min(mrs, key=lambda m: (load[m], m))
            gap = load[hi] - load[lo]
            # Accounts are held by weight, so the best one stands next to half the gap.
            at = bisect.bisect_left(held[hi], (gap / 2, -1))
            near = [k for k in (at - 1, at) if 0 <= k < len(held[hi])]
            best = min(near, key=lambda k: abs(gap - 2 * held[hi][k][0]), default=None)
            if best is None or abs(gap - 2 * held[hi][best][0]) >= gap - 1e-12:
                break
            w, i = held[hi].pop(best)
            bisect.insort(held[lo], (w, i))
            owner[i] = lo
            load[hi] -= w
            load[lo] += w
        accounts["proposed_mr"] = owner
    accounts["moved"] = accounts["proposed_mr"] != accounts["current_mr"]
    return accounts[["dm_pos", "hco_cd", "potential", "workload", "current_mr", "proposed_mr", "moved"]]


def territory_rebalance(df: DataFrame, hospitals: DataFrame | None = None) -> DataFrame:
    """Proposed account moves between representatives within each district. Potentials
    missing on the lines come from the account master ``hospitals``."""
    accounts = district_accounts(df, hospitals)
    spare = district_mrs(df).join(accounts.select("dm_pos", F.col("current_mr").alias("mr_pos")).distinct(), ["dm_pos", "mr_pos"], "left_anti")
    # Representatives without accounts join their district as rows without an account.
    rows = accounts.withColumn("mr_pos", F.col("current_mr")).unionByName(
        spare.select(
            "dm_pos",
            F.lit(None).cast("string").alias("hco_cd"),
            F.lit(None).cast("double").alias("potential"),
            F.lit(None).cast("long").alias("workload"),
            F.lit(None).cast("string").alias("current_mr"),
            "mr_pos",
        )
    )
    return rows.groupBy("dm_pos").applyInPandas(_balance, REBALANCE_SCHEMA)


def territory_balance(plan: DataFrame, representatives: DataFrame | None = None) -> DataFrame:
    """Per district: spread (max - min) of potential per representative before and after
    the proposed moves, and the number of moves. ``representatives`` (``dm_pos``, ``mr_pos``)
    adds those without any account, who count with 0."""
    sides = plan.select("dm_pos", F.col("current_mr").alias("mr"), F.col("potential").alias("before"), F.lit(0.0).alias("after")).unionByName(
        plan.select("dm_pos", F.col("proposed_mr").alias("mr"), F.lit(0.0).alias("before"), F.col("potential").alias("after"))
    )
    if representatives is not None:
        sides = sides.unionByName(representatives.select("dm_pos", F.col("mr_pos").alias("mr"), F.lit(0.0).alias("before"), F.lit(0.0).alias("after")))
    loads = sides.groupBy("dm_pos", "mr").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    spreads = loads.groupBy("dm_pos").agg(
        (F.max("before") - F.min("before")).alias("spread_before"), (F.max("after") - F.min("after")).alias("spread_after")
    )
    moves = plan.groupBy("dm_pos").agg(F.count(F.when(F.col("moved"), 1)).alias("moves"))
    return spreads.join(moves, "dm_pos")


# ------------------------------------------------------------ sales model

FEATURES_NUMERIC = (
    "lyq1_actual_sales",
    "lyq2_actual_sales",
    "lyq3_actual_sales",
    "lyq4_actual_sales",
    "hco_potential_value",
    "hco_potential_decile",
)
FEATURES_CATEGORICAL = ("hco_city_tier", "hco_tier", "hco_segment", "product_cd", "pt_group")


def sales_model_frame(df: DataFrame, label: str = "tyq2_target") -> DataFrame:
    """Lines with a numeric label and NULL-free features (missing numbers as
    0, missing categories as 'unknown'), plus a stable split key."""
    cols = [F.coalesce(measure(c), F.lit(0.0)).alias(c) for c in FEATURES_NUMERIC]
    cols += [F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in FEATURES_CATEGORICAL]
    return df.select(
        "row_id",
        *cols,
        measure(label).alias("label"),
        F.pmod(F.xxhash64("mr_pos", "hco_cd", "product_cd"), F.lit(10)).alias("_fold"),
    )


def sales_regression(df: DataFrame, label: str = "tyq2_target", max_iter: int = 30, seed: int = 7):
    """Fit a gradient-boosted tree regression of ``label`` on prior sales,
    potential and account attributes; score every line.

    Returns ``(scores, metrics)``: one row per line (row_id, label,
    prediction, held_out) and one row of held-out RMSE and R-squared next to
    the same figures for predicting the training mean. Lines whose label is
    missing are scored but not trained on. Folds come from a hash of MR,
    account and brand, so copies of a line stay on one side.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = sales_model_frame(df, label)
    train = data.filter((F.col("_fold") < 8) & F.col("label").isNotNull())
    # A tree must be able to tell all values of a category apart.
    kinds = train.agg(*[F.count_distinct(c) for c in FEATURES_CATEGORICAL]).first()
    bins = max(64, *[n + 2 for n in kinds])
    idx = [f"{c}_idx" for c in FEATURES_CATEGORICAL]
    stages = [
        StringIndexer(inputCols=list(FEATURES_CATEGORICAL), outputCols=idx, handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES_NUMERIC) + idx, outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=5, maxBins=bins, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data).select(
        "row_id", "label", "prediction", (F.col("_fold") >= 8).alias("held_out")
    )
    mean = train.agg(F.avg("label")).scalar()
    test = scored.filter(F.col("held_out") & F.col("label").isNotNull()).withColumn("m", mean)
    metrics = test.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("m") - F.col("label")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("held_out_rows"),
    ).withColumn("r2", 1 - (F.col("rmse") / F.col("baseline_rmse")) ** 2)
    return scored, metrics


# Ship this module's code with the tasks that call it, so executors need only
# pyspark, pyarrow and pandas installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
