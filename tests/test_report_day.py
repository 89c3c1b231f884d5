"""The report on a hand-worked day: ties, frame edges, NULL prices and missing closes.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ticktape.operators.market import prior_close, quote_trade_report, trade_moving_avg
from ticktape.schemas import QUOTE_SCHEMA, TRADE_SCHEMA

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _ts(day, clock):
    h, m, s = clock.split(":")
    sec, _, frac = s.partition(".")
    return dt.datetime(day.year, day.month, day.day, int(h), int(m), int(sec),
                       int((frac + "000000")[:6]), tzinfo=dt.timezone.utc)


TRADES = [  # day, symbol, exchange, time, seq, price, expected moving average
    (D1, "SYMA", "NYSE", "15:59:00", 1, 99, 99),
    (D1, "SYMA", "NYSE", "16:00:00", 2, 103, 101),
    (D1, "SYMA", "NYSE", "16:00:00", 3, 101, 101),
    (D1, "SYMB", "NYSE", "15:50:00", 1, 54, 54),
    (D1, "SYMB", "NYSE", "16:00:00", 2, 50, 52),
    (D1, "SYMB", "NYSE", "16:01:00", 3, None, 52),
    (D2, "SYMA", "NYSE", "09:30:00", 1, 100, 100),
    (D2, "SYMA", "NYSE", "10:00:00", 2, 102, 101),
    (D2, "SYMA", "NYSE", "10:00:00.000001", 3, 104, 103),
    (D2, "SYMA", "NYSE", "11:00:00", 4, 108, 107),
    (D2, "SYMA", "NYSE", "11:00:00", 5, 106, 107),
    (D2, "SYMA", "NYSE", "11:20:00", 6, 113, 109),
    (D2, "SYMA", "NYSE", "11:25:00", 7, 115, 110.5),
    (D2, "SYMA", "NYSE", "11:40:00", 8, None, 114),
    (D2, "SYMA", "NASDAQ", "09:45:00", 1, 200, 200),
]
QUOTES = [  # symbol, exchange, time, seq, bid, ask, last price, last average, bid move, ask move
    ("SYMA", "NYSE", "09:00:00", 1, 100.5, 101.5, None, None, -0.5, 0.5),
    ("SYMA", "NYSE", "10:00:00", 2, 101, 103, 102, 101, 0, 2),
    ("SYMA", "NYSE", "10:45:00", 3, 103, 105, 104, 103, 2, 4),
    ("SYMA", "NYSE", "11:00:00", 4, 107, 109, 106, 107, 6, 8),
    ("SYMA", "NYSE", "11:45:00", 5, 114, 116, 115, 114, 13, 15),
    ("SYMA", "NASDAQ", "10:00:00", 6, 199, 201, 200, 200, None, None),
    ("SYMB", "NYSE", "10:00:00", 7, 49, 51, None, None, -1, 1),
]


def _dec(v):
    return None if v is None else Decimal(str(v))


@pytest.fixture()
def trades(spark):
    rows = [(d, s, e, _ts(d, t), n, _ts(d, t), _dec(p), None, 10) for d, s, e, t, n, p, _ in TRADES]
    return spark.createDataFrame(rows, TRADE_SCHEMA)


@pytest.fixture()
def quotes(spark):
    rows = [(D2, s, e, _ts(D2, t), n, _ts(D2, t), _dec(b), 10, _dec(a), 10) for s, e, t, n, b, a, *_ in QUOTES]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_moving_average(trades):
    got = {(r.trade_dt, r.symbol, r.exchange, r.event_seq_nb): r.mov_avg_pr for r in trade_moving_avg(trades).collect()}
    for d, s, e, _, n, _, want in TRADES:
        assert got[(d, s, e, n)] == pytest.approx(want)


def test_closes(trades):
    got = {(r.trade_dt, r.symbol, r.exchange): r.close_pr for r in prior_close(trades).collect()}
    assert got[(D2, "SYMA", "NYSE")] == Decimal("101")
    assert got[(D2, "SYMB", "NYSE")] == Decimal("50")


@pytest.mark.parametrize("bucket_minutes,carry_minutes", [(30, 1), (60, 15), (24 * 60, 24 * 60)])
def test_report(quotes, trades, bucket_minutes, carry_minutes):
    report = quote_trade_report(quotes, trades, bucket_us=bucket_minutes * 60_000_000,
                                carry_bucket_us=carry_minutes * 60_000_000)
    got = {r.event_seq_nb: r for r in report.collect()}
    assert len(got) == len(QUOTES)
    for s, e, _, n, _, _, last, avg, bmv, amv in QUOTES:
        r = got[n]
        assert (r.symbol, r.exchange) == (s, e)
        assert r.last_trade_pr == _dec(last)
        assert (r.last_mov_avg_pr is None) == (avg is None) and (avg is None or r.last_mov_avg_pr == pytest.approx(avg))
        assert r.bid_pr_mv == _dec(bmv) and r.ask_pr_mv == _dec(amv)
