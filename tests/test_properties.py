"""Property tests: the report against a brute-force Python version on generated timelines.

Generated rows are made up for the test. Small time buckets force values to cross
many bucket boundaries, and a coarse clock forces ties in time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticktape.operators.market import quote_trade_report
from ticktape.plans.report import report_from_tables
from ticktape.schemas import QUOTE_SCHEMA, TRADE_SCHEMA
from ticktape.sources.stores import read_table

UTC = dt.timezone.utc
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
MINUTE = dt.timedelta(minutes=1)


def _instant(day, minute):
    return dt.datetime(day.year, day.month, day.day, 9, 30, tzinfo=UTC) + minute * MINUTE


trade_st = st.tuples(st.sampled_from(DAYS), st.sampled_from(["NYSE", "ARCA"]), st.integers(0, 150).map(lambda m: m - m % 5),
                     st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.integers(90, 110)))
quote_st = st.tuples(st.sampled_from(["NYSE", "ARCA"]), st.integers(0, 150).map(lambda m: m - m % 5),
                     st.integers(1, 5), st.integers(90, 110))


def brute_force(trades, quotes):
    def rank(t):
        return (t["tm"], t["seq"] is not None, t["seq"] or 0, t["pr"] is not None, t["pr"] or 0)

    for t in trades:
        frame = [u["pr"] for u in trades if (u["day"], u["ex"]) == (t["day"], t["ex"])
                 and t["tm"] - 30 * MINUTE <= u["tm"] <= t["tm"] and u["pr"] is not None]
        t["avg"] = sum(frame) / len(frame) if frame else None
    out = {}
    for i, q in enumerate(quotes):
        seen = sorted((t for t in trades if (t["day"], t["ex"]) == (DAYS[1], q["ex"]) and t["tm"] <= q["tm"]), key=rank)
        priced = [t for t in seen if t["pr"] is not None]
        averaged = [t for t in seen if t["avg"] is not None]
        prev = sorted((t for t in trades if (t["day"], t["ex"]) == (DAYS[0], q["ex"]) and t["pr"] is not None), key=rank)
        close = prev[-1]["pr"] if prev else None
        out[i] = (priced[-1]["pr"] if priced else None, averaged[-1]["avg"] if averaged else None,
                  None if close is None else q["bid"] - close)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade_st, max_size=25), st.lists(quote_st, min_size=1, max_size=12))
def test_report_matches_brute_force(spark, raw_trades, raw_quotes):
    trades = [{"day": d, "ex": e, "tm": _instant(d, m), "seq": s, "pr": None if p is None else Decimal(p)}
              for d, e, m, s, p in raw_trades]
    quotes = [{"ex": e, "tm": _instant(DAYS[1], m), "seq": i, "bid": Decimal(b)}
              for i, (e, m, _, b) in enumerate(raw_quotes)]
    tdf = spark.createDataFrame(
        [(t["day"], "SYMA", t["ex"], t["tm"], t["seq"], t["tm"], t["pr"], None, 1) for t in trades] or [],
        TRADE_SCHEMA)
    qdf = spark.createDataFrame(
        [(DAYS[1], "SYMA", q["ex"], q["tm"], q["seq"], q["tm"], q["bid"], 1, q["bid"] + 1, 1) for q in quotes],
        QUOTE_SCHEMA)
    report = quote_trade_report(qdf, tdf, bucket_us=30 * 60_000_000, carry_bucket_us=7 * 60_000_000)
    want = brute_force(trades, quotes)
    got = {r.event_seq_nb: r for r in report.collect()}
    assert len(got) == len(quotes)
    for i, (last, avg, move) in want.items():
        r = got[i]
        assert r.last_trade_pr == last
        assert (r.last_mov_avg_pr is None) == (avg is None)
        if avg is not None:
            assert abs(r.last_mov_avg_pr - float(avg)) < 1e-9
        assert r.bid_pr_mv == move


def test_sessions_one_at_a_time_equal_all_at_once(spark, small_dir):
    trades, quotes = read_table(spark, small_dir, "trades"), read_table(spark, small_dir, "quotes")
    whole = quote_trade_report(quotes, trades)
    days = [r.trade_dt for r in quotes.select("trade_dt").distinct().collect()]
    parts = None
    for d in days:
        one = report_from_tables(quotes, trades, [d])
        parts = one if parts is None else parts.unionByName(one)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    assert whole.count() == quotes.count()


def test_report_ignores_input_order_and_partitioning(spark, small_dir):
    trades, quotes = read_table(spark, small_dir, "trades"), read_table(spark, small_dir, "quotes")
    base = quote_trade_report(quotes, trades)
    shuffled = quote_trade_report(quotes.repartition(7, F.rand(1)), trades.repartition(3, F.rand(2)))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 24).map(lambda k: k * 15), st.integers(-1, 1),
                          st.one_of(st.none(), st.integers(1, 50))), min_size=1, max_size=30),
       st.sampled_from([30, 45, 60, 240]))
def test_moving_average_matches_brute_force(spark, raw, bucket_minutes):
    from ticktape.operators.market import trade_moving_avg

    # Times sit on quarter hours, one microsecond either side, so rows fall exactly on
    # bucket starts and exactly 30 minutes apart.
    base = dt.datetime(2024, 1, 2, 9, 0, tzinfo=UTC)
    rows = [(DAYS[1], "SYMA", "NYSE", base + m * MINUTE + dt.timedelta(microseconds=e), i, base,
             None if p is None else Decimal(p), None, 1) for i, (m, e, p) in enumerate(raw)]
    df = spark.createDataFrame(rows, TRADE_SCHEMA)
    got = {r.event_seq_nb: r.mov_avg_pr for r in
           trade_moving_avg(df, bucket_us=bucket_minutes * 60_000_000).collect()}
    for _, _, _, tm, i, _, _, _, _ in rows:
        frame = [r[6] for r in rows if tm - 30 * MINUTE <= r[3] <= tm and r[6] is not None]
        want = float(sum(frame)) / len(frame) if frame else None
        assert (got[i] is None) == (want is None)
        if want is not None:
            assert abs(got[i] - want) < 1e-9
