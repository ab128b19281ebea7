"""Table operators the reports are assembled from.

Every operator is a lazy DataFrame transformation. The design rules:

* Aggregate first, window later. Windows run only over aggregated summary rows
  (one per owner and place), never over base rows, so a very large owner or
  account cannot pile its raw rows into one task.
* "First row per key" is a grouped ``min(row_id)`` with ``min_by(value,
  row_id)`` (or a ``min`` over a struct led by the row number for text
  values). It aggregates partially on the map side, so a key that holds a
  large share of all rows is reduced before the shuffle instead of being
  sorted in one window partition.
* Grouping on columns that may be NULL drops those rows per aggregate, never
  once on the base table, because some totals include them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdiag.functions import all_not_null, measure, total


# Column types whose aggregation buffers have a fixed width (hash-aggregatable).
FIXED_WIDTH_TYPES = frozenset(
    {"tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "date", "timestamp", "timestamp_ntz"}
)


def require_columns(df: DataFrame, cols: Sequence[str], what: str = "input") -> None:
    """Fail with every missing column named, before any job is started."""
    have = set(df.columns)
    missing = [c for c in cols if c not in have]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(all_not_null(keys))


def grouped_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Sum measures per group of non-NULL keys (NULL and NaN skipped, 0 if none)."""
    aggs = [total(m).alias(m) for m in measures] + list(extra)
    return drop_null_keys(df, keys).groupBy(*keys).agg(*aggs)


def distinct_count(c: str) -> Column:
    """Exact distinct count of non-NULL values, as a long."""
    return F.count_distinct(F.col(c)).cast("long")


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    order_by: str = "row_id",
) -> DataFrame:
    """The first row (smallest ``order_by``) of every key, NULL keys equal.

    Returns the key columns, ``order_by`` and the ``carry`` columns of that row.
    Implemented as ``min(struct(order_by, ...))`` so partial aggregation runs
    before the shuffle; ties on ``order_by`` fall to the remaining fields.
    """
    fields = [order_by] + [c for c in carry if c not in keys and c != order_by]
    types = dict(df.dtypes)
    if all(types[c] in FIXED_WIDTH_TYPES for c in fields):
        # Fixed-width values: min and min_by keep hash aggregation.
        aggs = [F.min(order_by).alias(order_by)] + [
            F.min_by(F.col(c), F.col(order_by)).alias(c) for c in fields[1:]
        ]
        return df.groupBy(*keys).agg(*aggs).select(*keys, *fields)
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in fields])


def owner_window(owner: str) -> Window:
    """Whole-partition frame over one owner's summary rows."""
    return Window.partitionBy(owner).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def distinct_over(c: str, w: Window) -> Column:
    """Distinct non-NULL count over a window (``count(DISTINCT)`` is not allowed)."""
    return F.size(F.collect_set(F.col(c)).over(w)).cast("long")


def top_by(place: str, value: str, tie_keys: Sequence[str], w: Window) -> Column:
    """Place of the row with the largest non-NULL ``value`` in the window.

    Ties go to the row first in ascending ``tie_keys`` order; rows with a NULL
    value are skipped, and an owner with none gets NULL.
    """
    v = F.col(value)
    order = F.when(v.isNotNull(), F.struct((-v).alias("v"), *[F.col(k) for k in tie_keys]))
    return F.min_by(F.col(place), order).over(w)


def any_over(cond: Column, w: Window) -> Column:
    return F.coalesce(F.bool_or(cond).over(w), F.lit(False))


def distinct_pairs(df: DataFrame, cols: Sequence[str], not_null: Sequence[str] = ()) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value of its own."""
    out = df.select(*cols)
    if not_null:
        out = drop_null_keys(out, not_null)
    return out.distinct()


def summed_with_first_rows(
    df: DataFrame,
    keys: Sequence[str],
    dedup_keys: Sequence[str],
    sales: str,
    potential: str,
    order_by: str = "row_id",
) -> DataFrame:
    """Sales over all rows and potential over the first row of each dedup key.

    ``dedup_keys`` is the owner, place and account; the first row (smallest
    ``order_by``) of each carries the account's potential, with NULL dedup keys
    matching each other. Both sums are per group ``keys`` (rows with a NULL
    key part dropped). The potential is NULL when a group kept no first row,
    and 0.0 when it kept rows whose potential is missing.
    """
    # One hash aggregation over the base lines: per (group keys, dedup keys)
    # the sales sum, the first row number and the potential on that row. All
    # buffers are fixed-width, so the map side aggregates by hashing instead
    # of sorting every line.
    fine_keys = list(dict.fromkeys(list(keys) + list(dedup_keys)))
    fine = df.groupBy(*fine_keys).agg(
        F.sum(measure(sales)).alias("_sales"),
        F.min(order_by).alias("_first"),
        F.min_by(measure(potential), F.col(order_by)).alias("_pot"),
    )
    # The first line of a dedup key sits in its fine row with the smallest
    # row number; a dedup key has one fine row per variant of the group keys.
    won = F.col("_first") == F.min("_first").over(Window.partitionBy(*dedup_keys))
    marked = fine.withColumn("_won", won)
    return drop_null_keys(marked, keys).groupBy(*keys).agg(
        F.coalesce(F.sum("_sales"), F.lit(0.0)).alias(sales),
        F.when(
            F.count(F.when(F.col("_won"), 1)) > 0,
            F.coalesce(F.sum(F.when(F.col("_won"), F.col("_pot"))), F.lit(0.0)),
        ).alias(potential),
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add consecutive numbers 1..n in ``order`` without a single-task sort.

    The rows are range-partitioned and sorted once and written to the checkpoint
    folder, so that the numbers inside the partitions and the partition sizes
    come from the same rows. The offsets table has one row per partition, so
    broadcasting it is bounded by the partition count, not by the data.
    """
    cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The generated id holds the partition in its upper bits and the row's
    # position within the partition in the lower 33.
    local = (
        df.repartitionByRange(num_partitions, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_id", 33))
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
        .drop("_id")
    )
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


__all__ = [
    "any_over",
    "distinct_count",
    "distinct_over",
    "distinct_pairs",
    "drop_null_keys",
    "first_row_per_key",
    "grouped_totals",
    "measure",
    "number_rows",
    "owner_window",
    "require_columns",
    "summed_with_first_rows",
    "top_by",
]
