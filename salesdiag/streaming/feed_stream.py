"""Structured Streaming jobs over the monthly sales feed.

The feed arrives as Parquet files in ``received_at`` order. Every job writes
through Spark's file sink, whose commit log gives exactly-once output across
restarts from the same checkpoint, and runs with ``availableNow`` so a call
processes what has arrived and stops.

* :func:`start_monthly_totals` appends the columns that totals need to a log
  of record versions. The totals count the latest version of each record, so a
  restatement replaces the old amount and nothing is counted twice.
* :func:`start_dedup` writes every delivered version once. ``record_id`` and
  ``received_at`` identify a version, and no version is forgotten, however late
  a copy arrives.
* :func:`start_late_split` writes each version once, in a partition for those
  in time for their month or one for late ones.

The de-duplication state holds two columns per version; at cluster scale,
configure the RocksDB state store provider for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("mr_pos", T.StringType()),
        T.StructField("hco_cd", T.StringType()),
        T.StructField("product_cd", T.StringType()),
        T.StructField("sales_month", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("units", T.LongType()),
        T.StructField("booked_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at ``path``, one file or a folder in which files
    arrive, as a stream of feed rows."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_monthly_totals(feed: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append the record versions of the feed to the log in ``out_dir``."""
    return (
        feed.select("record_id", "mr_pos", "sales_month", "amount", "received_at")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_dir)
    )


def monthly_totals(versions: DataFrame) -> DataFrame:
    """Totals per (MR, month) with at least one current record, from the log of
    record versions."""
    latest = versions.groupBy("record_id").agg(
        F.max_by(F.struct("mr_pos", "sales_month", "amount"), "received_at").alias("now")
    )
    return (
        latest.select("now.*")
        .filter(F.col("mr_pos").isNotNull())
        .groupBy("mr_pos", "sales_month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"), F.count(F.lit(1)).alias("records"))
    )


def deduplicated(feed: DataFrame) -> DataFrame:
    """Every record version once."""
    return feed.dropDuplicates(["record_id", "received_at"])


def start_dedup(feed: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    return (
        deduplicated(feed)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def late_flag(max_days: int = 35) -> F.Column:
    """Late: received more than ``max_days`` after the first day of the next month."""
    next_month = F.add_months(F.trunc("sales_month", "month"), 1)
    day = F.date_format(F.date_add(next_month, max_days), "yyyy-MM-dd")
    deadline = F.to_timestamp(F.concat(day, F.lit("T00:00:00Z")))  # midnight UTC
    return F.col("received_at") > deadline


def start_late_split(feed: DataFrame, out_dir: str, checkpoint: str, max_days: int = 35) -> StreamingQuery:
    """Write every version to the partition ``late=false`` or ``late=true`` of ``out_dir``."""
    return (
        deduplicated(feed)
        .withColumn("late", F.coalesce(late_flag(max_days), F.lit(False)))
        .writeStream.format("parquet")
        .partitionBy("late")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def late_summary(split: DataFrame) -> DataFrame:
    """Per sales month: rows and amounts accepted and quarantined."""
    late = F.col("late").cast("boolean")
    amt = F.coalesce(F.col("amount"), F.lit(0.0))
    return split.groupBy("sales_month").agg(
        F.count(F.when(~late, 1)).cast("long").alias("on_time_rows"),
        F.count(F.when(late, 1)).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(~late, amt)), F.lit(0.0)).alias("on_time_amount"),
        F.coalesce(F.sum(F.when(late, amt)), F.lit(0.0)).alias("late_amount"),
    )
