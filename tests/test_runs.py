"""Restartable runs: a stopped diagnosis is finished without rewriting or
duplicating reports, and streaming jobs survive a stop between batches."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from salesdiag import jobs
from salesdiag.plans import diagnosis, feed
from salesdiag.sources import sinks
from salesdiag.sources.schema import read_table
from salesdiag.streaming import feed_stream


def test_restart_keeps_finished_reports_and_discards_partial(spark, sf0001, scratch):
    reports = diagnosis.diagnosis(read_table(spark, sf0001, "territory_rows"))
    names = list(reports)
    run_dir = f"{scratch}/territory_rows_20240101_000000_diagnosis"
    sinks.write_reports(spark, reports, run_dir, only=names[:2])
    first_files = sorted(os.listdir(f"{run_dir}/{names[0]}"))
    # A writer stopped part-way through the third report: data files, no marker.
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        reports[names[2]].limit(1).write.parquet(f"{run_dir}/{names[2]}")
    finally:
        hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert not os.path.exists(f"{run_dir}/{sinks.COMPLETE_MARKER}")

    written = sinks.write_reports(spark, reports, run_dir)
    assert written == names[2:]
    assert sorted(os.listdir(f"{run_dir}/{names[0]}")) == first_files
    assert os.path.exists(f"{run_dir}/{sinks.COMPLETE_MARKER}")
    assert sorted(n for n in os.listdir(run_dir) if not n.startswith(("_", "."))) == sorted(names)
    resumed = sinks.run_manifest(spark, run_dir, names)
    fresh = jobs.full_diagnosis(spark, sf0001)
    assert rows_of(resumed) == rows_of(fresh)


def _split_feed(src, folder, parts):
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture()
def landing(sf0001, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    return folder


def test_streaming_totals_survive_restart_and_apply_restatements(spark, sf0001, scratch, landing):
    staged = f"{scratch}/staged"
    _split_feed(f"{sf0001}/monthly_actuals.parquet", staged, 3)
    out, ckpt = f"{scratch}/changes", f"{scratch}/ckpt"
    for i in range(3):
        os.rename(f"{staged}/part-{i:03d}.parquet", f"{landing}/part-{i:03d}.parquet")
        q = feed_stream.start_monthly_totals(feed_stream.read_feed_stream(spark, landing), out, ckpt)
        q.awaitTermination()
    totals = feed_stream.monthly_totals(spark.read.parquet(out))
    current = feed.feed_latest_restatement(read_table(spark, sf0001, "monthly_actuals"))
    batch = (
        current.filter(F.col("mr_pos").isNotNull())
        .groupBy("mr_pos", "sales_month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"), F.count(F.lit(1)).alias("records"))
    )
    assert rows_of(totals) == rows_of(batch)


def test_streaming_dedup_writes_each_row_once_across_restart(spark, sf0001, scratch, landing):
    staged = f"{scratch}/staged"
    _split_feed(f"{sf0001}/monthly_actuals.parquet", staged, 2)
    out, ckpt = f"{scratch}/rows", f"{scratch}/ckpt"
    for i in range(2):
        os.rename(f"{staged}/part-{i:03d}.parquet", f"{landing}/part-{i:03d}.parquet")
        feed_stream.start_dedup(feed_stream.read_feed_stream(spark, landing), out, ckpt).awaitTermination()
        # A second start with nothing new must not write anything again.
        feed_stream.start_dedup(feed_stream.read_feed_stream(spark, landing), out, ckpt).awaitTermination()
    written = spark.read.parquet(out)
    assert rows_of(written) == rows_of(read_table(spark, sf0001, "monthly_actuals").distinct())


def test_streaming_totals_with_versions_split_across_arrow_batches(spark, scratch, landing):
    # Made-up feed: record 1 is sent, re-sent and restated within one batch;
    # record 2 moves to another month when restated.
    import datetime as dt

    rows = [
        (1, "M1", "H1", "B", dt.date(2024, 1, 1), 10.0, 1, dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 1), "b1"),
        (1, "M1", "H1", "B", dt.date(2024, 1, 1), 10.0, 1, dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 1), "b1"),
        (1, "M1", "H1", "B", dt.date(2024, 1, 1), -4.0, 1, dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 1), "b2"),
        (2, "M1", "H2", "B", dt.date(2024, 1, 1), 5.0, 1, dt.datetime(2024, 1, 6), dt.datetime(2024, 2, 2), "b1"),
        (2, "M1", "H2", "B", dt.date(2024, 2, 1), 7.0, 1, dt.datetime(2024, 1, 6), dt.datetime(2024, 3, 2), "b2"),
    ]
    spark.createDataFrame(rows, feed_stream.FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/batch")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        q = feed_stream.start_monthly_totals(
            feed_stream.read_feed_stream(spark, f"{landing}/batch"), f"{scratch}/changes", f"{scratch}/ckpt"
        )
        q.awaitTermination()
    finally:
        spark.conf.set(key, before)
    got = {(r.mr_pos, str(r.sales_month)): (r.amount, r.records) for r in feed_stream.monthly_totals(spark.read.parquet(f"{scratch}/changes")).collect()}
    assert got == {("M1", "2024-01-01"): (-4.0, 1), ("M1", "2024-02-01"): (7.0, 1)}


def test_old_deliveries_that_arrive_last_are_kept(spark, sf0001, scratch, landing):
    # Made-up order of arrival: the newest half of the feed comes first.
    staged = f"{scratch}/staged"
    _split_feed(f"{sf0001}/monthly_actuals.parquet", staged, 2)
    for i in (1, 0):
        os.rename(f"{staged}/part-{i:03d}.parquet", f"{landing}/part-{i:03d}.parquet")
        feed_stream.start_dedup(feed_stream.read_feed_stream(spark, landing), f"{scratch}/rows", f"{scratch}/ckpt").awaitTermination()
    want = read_table(spark, sf0001, "monthly_actuals").distinct()
    assert rows_of(spark.read.parquet(f"{scratch}/rows")) == rows_of(want)


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    _split_feed(f"{sf0001}/monthly_actuals.parquet", f"{scratch}/tables/monthly_actuals.parquet", 3)
    for job in (jobs.streaming_monthly_totals, jobs.streaming_late_quarantine, jobs.streaming_dedup_feed):
        assert rows_of(job(spark, f"{scratch}/tables")) == rows_of(job(spark, sf0001))


def test_late_quarantine_survives_restart(spark, sf0001, scratch, landing):
    staged = f"{scratch}/staged"
    _split_feed(f"{sf0001}/monthly_actuals.parquet", staged, 2)
    out, ckpt = f"{scratch}/split", f"{scratch}/ckpt"
    for i in range(2):
        os.rename(f"{staged}/part-{i:03d}.parquet", f"{landing}/part-{i:03d}.parquet")
        feed_stream.start_late_split(feed_stream.read_feed_stream(spark, landing), out, ckpt).awaitTermination()
    got = feed_stream.late_summary(spark.read.parquet(out))
    rows = read_table(spark, sf0001, "monthly_actuals").distinct().withColumn("_late", feed_stream.late_flag(35))
    amt = F.coalesce(F.col("amount"), F.lit(0.0))
    want = rows.groupBy("sales_month").agg(
        F.count(F.when(~F.col("_late"), 1)).cast("long").alias("on_time_rows"),
        F.count(F.when(F.col("_late"), 1)).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(~F.col("_late"), amt)), F.lit(0.0)).alias("on_time_amount"),
        F.coalesce(F.sum(F.when(F.col("_late"), amt)), F.lit(0.0)).alias("late_amount"),
    )
    assert rows_of(got) == rows_of(want)


def test_upserts_are_idempotent_and_order_free(spark, sf001):
    from salesdiag.plans import roster

    feed_rows = read_table(spark, sf001, "monthly_actuals")
    once = feed.feed_latest_restatement(feed_rows)
    # Re-delivering every batch into the current-version table changes nothing.
    again = feed.merge_current(feed.latest_versions(feed_rows), feed_rows)
    assert rows_of(again) == rows_of(once)
    assert rows_of(feed.feed_latest_restatement(feed_rows.unionByName(feed_rows).repartition(5))) == rows_of(once)

    lines = read_table(spark, sf001, "territory_rows")
    current, _ = feed.base_extract_upsert(lines)
    rerun, _ = feed.base_extract_upsert(lines.unionByName(lines).repartition(7))
    assert rows_of(rerun) == rows_of(current)

    positions = read_table(spark, sf001, "positions")
    history = roster.roster_upsert(positions)
    assert rows_of(roster.roster_upsert(positions.unionByName(positions).repartition(3))) == rows_of(history)
