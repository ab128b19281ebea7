"""Mix sources to target weights with a low-discrepancy schedule.

Every source is one line of words: its documents in shuffled order, cut into
blocks of equal length, walked through again once it is used up. The mix is a row
of slots. Slot ``i`` takes the point ``frac(i * golden ratio)``, and the source
whose part of the cumulative target shares holds that point fills it. Such points
spread evenly at every length, so any stretch of the mix has nearly the target
shares. The ``r``-th slot of a source joins the source's ``r``-th block.

Only DataFrame functions run here. Sorted numbering is split by slot ranges and
by hash buckets, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdiag.llm.common import saved
from salesdiag.sources.schema import read_table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
# frac(2**20 * golden ratio): keeps the points exact beyond a billion slots.
GOLDEN_HIGH = 0.4768639491703157
CELLS = 4096
SLOTS_PER_PART = 1024
DOCS_PER_PART = 512


def point(slot: Column) -> Column:
    """The golden-ratio point of a slot, in [0, 1)."""
    high, low = F.shiftright(slot, 20), slot % (1 << 20)
    return F.pmod(high * F.lit(GOLDEN_HIGH) + low * F.lit(GOLDEN), F.lit(1.0))


def source_targets(sized: DataFrame, weights: Sequence[float], epochs: float, limit: float) -> DataFrame:
    """Per source: ``source_size``, ``target`` and its range ``lo`` to ``hi`` of the
    cumulative shares.

    Sources in code-point order (NULL last) take the weights in turn and share
    ``epochs`` times all words. No target exceeds ``limit`` times its source's size;
    the excess is shared again by weight. The windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sums.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(float(limit)))
    # Sources reach their limit in the order of most / weight. ``level`` is the words
    # per weight if exactly the sources before this one are at their limit.
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) * F.lit(float(epochs)) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    )
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    shared = levels.withColumn("target", F.least("most", F.coalesce(F.max(fits).over(everything), F.lit(float("inf"))) * F.col("weight")))
    total = F.sum("target").over(everything)
    upto = F.sum("target").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return shared.select(
        "source",
        "source_size",
        "target",
        F.try_divide(upto - F.col("target"), total).alias("lo"),
        F.try_divide(upto, total).alias("hi"),
    )


def schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """The mix: ``slot``, ``source`` and ``block``, the slot's rank within its source."""
    cell = F.explode(F.sequence(F.floor(F.col("lo") * CELLS), F.least(F.floor(F.col("hi") * CELLS), F.lit(CELLS - 1))))
    parts = targets.filter("target > 0").select("source", "lo", "hi", cell.alias("cell"))
    # Rounding may leave the last share a hair below 1.
    parts = parts.withColumn("hi", F.when(F.col("hi") > 1 - 1e-9, F.lit(2.0)).otherwise(F.col("hi")))
    points = spark.range(slots).select(F.col("id").alias("slot"), point(F.col("id")).alias("at"))
    points = points.withColumn("cell", F.floor(F.col("at") * CELLS))
    placed = points.join(parts, "cell").filter("at >= lo AND at < hi").select("slot", "source", F.floor(F.col("slot") / SLOTS_PER_PART).alias("part"))
    counts = placed.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    inside = F.row_number().over(Window.partitionBy("source", "part").orderBy("slot")) - 1
    ranked = placed.withColumn("inside", inside)
    return ranked.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).select(
        "slot", "source", (F.col("offset") + F.col("inside")).alias("block")
    )


def word_lines(sized: DataFrame, targets: DataFrame, documents: int, seed: int) -> DataFrame:
    """Each document's ``start`` on its source's line of words, in shuffled order."""
    shuffled = sized.filter("size > 0").withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
    buckets = max(1, documents // DOCS_PER_PART)
    # Buckets are ranges of the hash, so bucket order and hash order agree.
    bucket = F.floor((F.shiftright("order", 11) / F.lit(float(1 << 53)) + 0.5) * buckets)
    shuffled = shuffled.withColumn("bucket", bucket)
    sums = shuffled.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        shuffled.withColumn("upto", F.sum("size").over(inside))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .select("row", "source", "size", (F.col("offset") + F.col("upto") - F.col("size")).alias("start"))
        .join(F.broadcast(targets.select(F.col("source").alias("s"), "source_size")), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    epochs: float = 1.5,
    limit: int = 2,
    block_words: int = 64,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) to target weights.

    Returns the mix and the totals. The mix has a row for each part of a document in
    a slot: ``slot``, ``source``, ``doc_id``, ``first_word``, ``words``. The totals have
    a row for each input row: ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``taken`` (words the mix takes, repeats counted). A NULL source is a source of its
    own, after all others. NULL, empty and blank texts have size 0 and are never taken.
    Repeated rows count as separate documents. Other columns are ignored. The same
    rows give the same mix.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")))
    targets = saved(source_targets(sized, weights, epochs, limit))
    documents = sized.count()
    words = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    planned = schedule(spark, targets, round(words / block_words))
    lines = word_lines(sized, targets, documents, seed)
    # Walk through each line ``limit`` times, and cut documents where blocks end.
    passes = lines.withColumn("at", F.explode(F.transform(F.sequence(F.lit(0), F.lit(limit - 1)), lambda k: F.col("start") + k * F.col("source_size"))))
    first, last = F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)
    pieces = passes.withColumn("block", F.explode(F.sequence(first, last))).select(
        "row",
        "source",
        "block",
        (F.greatest("at", F.col("block") * block_words) - F.col("at")).alias("first_word"),
        (F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest("at", F.col("block") * block_words)).alias("words"),
    )
    slots = planned.select("slot", F.col("source").alias("s"), F.col("block").alias("b"))
    mixed = pieces.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).drop("s", "b", "block")
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"))
    totals = (
        sized.join(taken, "row", "left")
        .join(F.broadcast(targets.select(F.col("source").alias("s"), "source_size", "target")), F.col("source").eqNullSafe(F.col("s")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
    return mixed.join(sized.select("row", "doc_id"), "row").drop("row"), totals


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all documents takes from each of
    them, with weights 5, 2 and 1 in turn and no source used more than twice."""
    return mix(read_table(spark, tables_dir, "documents"))[1]
