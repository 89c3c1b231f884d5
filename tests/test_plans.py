"""Physical plan checks: no Python in batch jobs, no pair-producing joins, pruned dated scans."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ticktape.operators import market, quality, quotes as quote_ops, summaries
from ticktape.plans.report import report_for_sessions
from ticktape.sources.stores import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return read_table(spark, small_dir, "trades"), read_table(spark, small_dir, "quotes")


@pytest.mark.parametrize("build", [
    lambda t, q: market.quote_trade_report(q, t),
    lambda t, q: market.prior_session_close(t, q),
    lambda t, q: market.close_to_close_returns(t),
    lambda t, q: quote_ops.nbbo(q),
    lambda t, q: quote_ops.trades_with_prevailing_quote(t, q),
    lambda t, q: quote_ops.quote_mid_moving_avg(q),
    lambda t, q: summaries.ohlc_bars(t),
    lambda t, q: quality.latest_trade_versions(t),
    lambda t, q: quote_ops.trades_with_nbbo(t, q),
    lambda t, q: quote_ops.trade_throughs_daily(t, q),
    lambda t, q: quote_ops.quote_venue_staleness(q),
    lambda t, q: quote_ops.quote_gap_stats(q),
])
def test_no_python_and_no_pair_joins(tables, build):
    plan = _plan(build(*tables))
    for op in FORBIDDEN:
        assert op not in plan


def test_best_bid_and_offer_shuffles_quotes_once_and_repeats_none(spark, tables):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(quote_ops.nbbo(tables[1]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert "Generate" not in plan and "_salt" not in plan
    # each quote meets one row of its bucket, so the one join is to the small per-bucket table
    assert plan.count("Join") == 1


def test_window_partitions_include_time_bucket(tables):
    t, q = tables
    plan = _plan(market.quote_trade_report(q, t))
    # Every large window is split by a time bucket as well as the instrument-day.
    assert "_tt_bucket" in plan


def test_dated_report_prunes_partitions(spark, scratch, small_dir):
    t, q = read_table(spark, small_dir, "trades"), read_table(spark, small_dir, "quotes")
    troot, qroot = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    t.write.partitionBy("trade_dt").parquet(troot)
    q.write.partitionBy("trade_dt").parquet(qroot)
    rep = report_for_sessions(spark, troot, qroot, [dt.date(2026, 5, 28)])
    plan = _plan(rep)
    assert "PartitionFilters: [isnotnull(trade_dt" in plan and "2026-05-27" in plan


def test_instrument_filter_reaches_scan(spark, small_dir):
    from ticktape.plans.catalog import instrument_report

    plan = _plan(instrument_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(exchange), EqualTo(symbol,SYMH)" in plan


def test_report_reads_full_quotes_once(spark, tables):
    t, q = tables
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(market.quote_trade_report(q, t))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    lines = plan.split("\n")
    full = [line for line in lines if "FileScan" in line and "bid_size" in line]
    rows = [line for line in lines if "FileScan" in line and "quotes.parquet" in line and "event_seq_nb" in line]
    # Quote rows are read, and so shuffled, once: the per-bucket table needs only
    # trades and the key columns of quotes (no sequence numbers, no prices).
    assert len(full) == 1
    assert len(rows) == 1


def test_moving_average_reads_its_rows_once(tables):
    assert _plan(market.trade_moving_avg(tables[0])).count("FileScan") == 1
    assert _plan(quote_ops.quote_mid_moving_avg(tables[1])).count("FileScan") == 1


def test_moving_average_keeps_repeated_rows_and_rows_without_key_time_or_price(spark):
    day, noon = dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)
    rows = [(day, symbol, "NYSE", None if minute is None else noon + dt.timedelta(minutes=minute),
             None if price is None else Decimal(price))
            for symbol in ("SYMA", None)
            for minute, price in ((45, 2), (45, 2), (50, None), (65, 5), (100, None), (None, 7))]
    trades = spark.createDataFrame(rows, "trade_dt date, symbol string, exchange string, event_tm timestamp, trade_pr decimal(18,6)")
    got = {}
    for r in market.trade_moving_avg(trades).collect():
        minute = None if r.event_tm is None else (r.event_tm.astimezone(dt.timezone.utc) - noon).seconds // 60
        got.setdefault((r.symbol, minute), []).append(r.mov_avg_pr)
    for symbol in ("SYMA", None):
        assert [got[symbol, m] for m in (45, 50, 65, 100)] == [[2.0, 2.0], [2.0], [3.0], [None]]
        assert len(got[symbol, None]) == 1
