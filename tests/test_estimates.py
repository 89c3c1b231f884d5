"""Sketch-based summaries against exact answers computed by brute force in Python."""

from __future__ import annotations

import math
from collections import defaultdict

from ticktape.plans import catalog
from ticktape.sources.stores import read_table


def _within(values_sorted, q, got):
    n = len(values_sorted)
    pos = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    lo, hi = max(1, pos - tol), min(n, pos + tol)
    return got in values_sorted[lo - 1:hi]


def test_trade_size_quantiles(spark, medium_dir):
    groups = defaultdict(list)
    for r in read_table(spark, medium_dir, "trades").where("trade_size is not null").collect():
        groups[(r.trade_dt, r.symbol, r.exchange)].append(r.trade_size)
    got = catalog.trade_size_quantiles(spark, medium_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.trade_dt, r.symbol, r.exchange)])
        assert r.sized_rows == len(vals)
        assert _within(vals, 0.5, r.median_size) and _within(vals, 0.9, r.p90_size)


def test_arrival_latency_quantiles(spark, medium_dir):
    groups = defaultdict(list)
    for t in ("trades", "quotes"):
        for r in read_table(spark, medium_dir, t).where("arrival_tm is not null").collect():
            groups[(r.trade_dt, r.exchange)].append((r.arrival_tm - r.event_tm) / __import__("datetime").timedelta(milliseconds=1))
    got = catalog.arrival_latency_quantiles(spark, medium_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.trade_dt, r.exchange)])
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert any(abs(v - x) < 1e-6 for x in vals[max(0, math.ceil(q * len(vals)) - 1 - max(1, int(0.01 * len(vals)))):
                                                         math.ceil(q * len(vals)) + max(1, int(0.01 * len(vals)))])


def test_approx_distinct_symbols(spark, medium_dir):
    groups = defaultdict(set)
    rows = defaultdict(int)
    for r in read_table(spark, medium_dir, "quotes").collect():
        groups[(r.trade_dt, r.exchange)].add(r.symbol)
        rows[(r.trade_dt, r.exchange)] += 1
    for r in catalog.approx_distinct_symbols_daily(spark, medium_dir).collect():
        exact = len(groups[(r.trade_dt, r.exchange)])
        assert r.quote_rows == rows[(r.trade_dt, r.exchange)]
        assert r.symbols >= 1 and abs(r.symbols - exact) <= 0.05 * exact
