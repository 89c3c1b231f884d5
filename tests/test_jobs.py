"""Writes and reruns: partition replacement, the end-of-day load, audit rows and CSV export."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ticktape.plans import catalog, eod, ingest
from ticktape.schemas import LOAD_AUDIT_SCHEMA, TRADE_SCHEMA
from ticktape.sinks import replace_partitions
from ticktape.sources.stores import read_store, read_table

D28, D29, D30 = dt.date(2026, 5, 28), dt.date(2026, 5, 29), dt.date(2026, 5, 30)


def test_replace_partitions_keeps_others_and_empties_requested(spark, scratch, small_dir):
    trades = read_table(spark, small_dir, "trades")
    root = os.path.join(scratch, "store")
    trades.write.partitionBy("trade_dt").parquet(root)
    before = read_store(spark, root, TRADE_SCHEMA)
    d = before.agg(F.max("trade_dt")).first()[0]
    other = before.where(F.col("trade_dt") != d).count()
    total = before.count()
    # Replace session d with no rows, and a session that does not exist yet with no rows.
    empty = replace_partitions(trades.limit(0), root, "trade_dt", [d, D30])
    assert set(empty) == {d, D30}
    after = read_store(spark, root, TRADE_SCHEMA)
    assert after.where(F.col("trade_dt") == d).count() == 0
    assert after.count() == other
    # Put it back twice: a rerun changes nothing.
    for _ in range(2):
        replace_partitions(trades, root, "trade_dt", [d])
    assert read_store(spark, root, TRADE_SCHEMA).count() == total


def test_eod_load_rows_add_up(spark, medium_dir):
    trades = catalog.eod_load_trades(spark, medium_dir).count()
    quotes = catalog.eod_load_quotes(spark, medium_dir).count()
    rejects = catalog.eod_load_rejects(spark, medium_dir)
    events = catalog.ingest_feeds(spark, medium_dir)
    qt = events.where(F.col("partition").isin("Q", "T")).count()
    assert trades + quotes + rejects.count() == qt
    assert "partition" not in rejects.columns


def test_late_events_are_rejects_not_merged(spark, medium_dir):
    store = catalog.merge_day_into_trades(spark, medium_dir)
    original = read_table(spark, medium_dir, "trades")
    for d in (D28, dt.date(2026, 5, 27)):
        assert store.where(F.col("trade_dt") == d).count() == original.where(F.col("trade_dt") == d).count()
    assert store.where(F.col("trade_dt") == D29).count() == catalog.eod_load_trades(spark, medium_dir).count()


def test_merge_rerun_changes_nothing(spark, scratch, small_dir):
    run = catalog._Run(spark, "rerun")
    catalog._seed_stores(spark, small_dir, run)
    catalog._ingest_and_load(spark, small_dir, run, [D29])
    eod.merge_sessions(spark, run.eod.trades, run.trades, "trades", [D29])
    first = sorted(read_store(spark, run.trades, TRADE_SCHEMA).collect())
    eod.merge_sessions(spark, run.eod.trades, run.trades, "trades", [D29])
    assert sorted(read_store(spark, run.trades, TRADE_SCHEMA).collect()) == first


def test_audit_counts_match_and_failure_is_recorded(spark, scratch, small_dir):
    csv_lines, json_lines = read_table(spark, small_dir, "feed_csv"), read_table(spark, small_dir, "feed_json")
    audit = os.path.join(scratch, "audit")
    counts = ingest.ingest_feeds(spark, csv_lines, json_lines, os.path.join(scratch, "events"), audit, "ok-1")
    assert counts.quote_rows + counts.trade_rows + counts.bad_rows == csv_lines.count() + json_lines.count()
    # A feed without a value column cannot be normalized: the run fails and says so.
    broken = csv_lines.select("file_name", "line_no")
    with pytest.raises(Exception):
        ingest.ingest_feeds(spark, broken, None, os.path.join(scratch, "events2"), audit, "bad-1")
    rows = {r.job_id: r for r in spark.read.schema(LOAD_AUDIT_SCHEMA).parquet(audit).collect()}
    assert rows["ok-1"].job_status == "Successful Data Ingestion." and rows["ok-1"].bad_rows == counts.bad_rows
    assert rows["bad-1"].job_status == "Failed Data Ingestion." and rows["bad-1"].quote_rows is None


def test_quarantine_keeps_only_bad_lines(spark, medium_dir):
    bad = catalog.quarantine_bad_lines(spark, medium_dir)
    summary = catalog.feed_file_summary(spark, medium_dir)
    assert bad.count() == summary.agg(F.sum("bad_rows")).first()[0]
    assert bad.where(F.col("value").isNull()).count() == 0


def test_export_round_trip(spark, small_dir):
    lines = catalog.export_report_csv(spark, small_dir)
    report = catalog.quote_trade_report_day(spark, small_dir)
    assert lines.count() == report.count()
    got = sorted((r.symbol, r.event_tm, r.bid_pr, r.last_mov_avg_pr) for r in lines.collect())
    want = sorted((r.symbol, r.event_tm.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f"),
                   "" if r.bid_pr is None else f"{r.bid_pr:.6f}",
                   r.last_mov_avg_pr) for r in report.collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all((g[3] == "" and w[3] is None) or float(g[3]) == w[3] for g, w in zip(got, want))


def test_nightly_rerun_gives_same_outputs(spark, small_dir):
    from ticktape.plans.nightly import nightly_run
    from ticktape.plans.report import read_report
    from ticktape.schemas import JOB_TRACKER_SCHEMA, QUOTE_SCHEMA

    run = catalog._Run(spark, "nightly-rerun")
    catalog._seed_stores(spark, small_dir, run)
    csv_lines, json_lines = read_table(spark, small_dir, "feed_csv"), read_table(spark, small_dir, "feed_json")

    def snapshot():
        return (sorted(read_store(spark, run.trades, TRADE_SCHEMA).collect()),
                sorted(read_store(spark, run.quotes, QUOTE_SCHEMA).collect()),
                sorted(read_report(spark, run.report).collect()))

    nightly_run(spark, csv_lines, json_lines, D29, "Data_Ingestion0000120260529", run)
    first = snapshot()
    nightly_run(spark, csv_lines, json_lines, D29, "Data_Ingestion0000120260529", run)
    assert snapshot() == first
    statuses = [r.job_status for r in spark.read.schema(JOB_TRACKER_SCHEMA).parquet(run.status).collect()]
    assert statuses == ["Successful EOD Load.", "Successful EOD Load."]
    assert spark.read.schema(LOAD_AUDIT_SCHEMA).parquet(run.audit).count() == 2


def test_ingest_from_text_files_equals_line_tables(spark, scratch, small_dir):
    from pyspark.sql import functions as F

    from tests.compare import rows_of_spark
    from ticktape.sources.feeds import read_feed_files

    tables = {name: read_table(spark, small_dir, name) for name in ("feed_csv", "feed_json")}
    for name, lines in tables.items():
        (lines.withColumn("k", F.regexp_replace("file_name", "[^A-Za-z0-9]", "_"))
         .repartition("k").sortWithinPartitions("k", "line_no").select("k", "value")
         .write.partitionBy("k").text(os.path.join(scratch, name)))
    from_files = {name: read_feed_files(spark, os.path.join(scratch, name)) for name in tables}
    events = os.path.join(scratch, "events")
    ingest.ingest_feeds(spark, from_files["feed_csv"], from_files["feed_json"], events,
                        os.path.join(scratch, "audit"), "files-1")
    got = ingest.read_events(spark, events)
    want = catalog.conform_events(spark, small_dir)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)
    # Line numbers of bad lines survive the trip through files.
    bad = ingest.stored_bad_lines(spark, events).select("feed", "line_no", "value")
    expected = ingest.quarantine_bad_lines(tables["feed_csv"], tables["feed_json"]).select("feed", "line_no", "value")
    assert rows_of_spark(bad, bad.columns) == rows_of_spark(expected, bad.columns)


def test_replace_partition_keys_two_levels(spark, scratch):
    from pyspark.sql import functions as F

    from ticktape.sinks import replace_partition_keys

    # Made-up rows: two sessions, two instrument buckets each.
    rows = [(dt.date(2026, 5, 28), b, i) for b in (0, 1) for i in range(3)] + \
           [(dt.date(2026, 5, 29), b, i) for b in (0, 1) for i in range(2)]
    df = spark.createDataFrame(rows, "trade_dt date, ibucket int, n int")
    root = os.path.join(scratch, "two")
    df.write.partitionBy("trade_dt", "ibucket").parquet(root)
    update = spark.createDataFrame([(dt.date(2026, 5, 28), 1, 99)], "trade_dt date, ibucket int, n int")
    keys = [(dt.date(2026, 5, 28), 1), (dt.date(2026, 5, 29), 0)]
    empty = replace_partition_keys(update, root, ["trade_dt", "ibucket"], keys)
    assert empty == [(dt.date(2026, 5, 29), 0)]
    got = spark.read.parquet(root)
    assert sorted(r.n for r in got.where((F.col("trade_dt") == "2026-05-28") & (F.col("ibucket") == 1)).collect()) == [99]
    assert got.where((F.col("trade_dt") == "2026-05-29") & (F.col("ibucket") == 0)).count() == 0
    assert got.where((F.col("trade_dt") == "2026-05-28") & (F.col("ibucket") == 0)).count() == 3
    assert got.where((F.col("trade_dt") == "2026-05-29") & (F.col("ibucket") == 1)).count() == 2
