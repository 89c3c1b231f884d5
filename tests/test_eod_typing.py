"""Golden cases for the end-of-day load: which events load, and how their values are typed.

All events here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ticktape.plans.eod import load_rejects, typed_quotes, typed_trades
from ticktape.schemas import COMMON_EVENT_SCHEMA

DAY = dt.date(2026, 5, 29)
UTC = dt.timezone.utc


def _trade(trade_dt="2026-05-29", symbol="SYMA", exchange="NYSE", event_tm="2026-05-29 10:00:00",
           seq="7", arrival="2026-05-29 10:00:01", price="12.50", execution_id="NA", size="NA"):
    return (trade_dt, "T", symbol, exchange, event_tm, seq, arrival, price, "-", "-", "-", "-",
            execution_id, size, "T")


@pytest.mark.parametrize("event,loads", [
    (_trade(), True),
    (_trade(event_tm="2026-05-29T07:14:00.000000-04:00"), True),
    (_trade(event_tm="2026-05-29T10:00:00.5Z"), True),
    (_trade(event_tm="2026-05-29 10:00:00.123"), True),
    (_trade(event_tm="05/29/2026 13:27:33.875000"), False),
    (_trade(event_tm="2026-05-29 24:00:00"), False),
    (_trade(event_tm="2026-05-29 10:00:00.1234567"), False),
    (_trade(event_tm=""), False),
    (_trade(trade_dt="2026/05/29"), False),
    (_trade(trade_dt="2026-05-28"), False),
    (_trade(symbol=""), False),
    (_trade(exchange=""), False),
    (_trade(symbol=" SYMA"), True),
    (_trade(price="abc"), True),
    (_trade(arrival="garbage"), True),
])
def test_which_trades_load(spark, event, loads):
    events = spark.createDataFrame([event], COMMON_EVENT_SCHEMA)
    assert typed_trades(events, [DAY]).count() == (1 if loads else 0)
    assert load_rejects(events, [DAY]).count() == (0 if loads else 1)


def test_trade_values_are_typed(spark):
    events = spark.createDataFrame([
        _trade(event_tm="2026-05-29T07:14:00.000000-04:00", price="abc", size="300", execution_id="J1"),
        _trade(price="", size="100.0", arrival="garbage", seq="-"),
        _trade(price="-", symbol=" syma"),
        _trade(price="NA"),
    ], COMMON_EVENT_SCHEMA)
    rows = typed_trades(events, [DAY]).collect()
    first, second, third, fourth = rows
    assert first.event_tm.astimezone(UTC) == dt.datetime(2026, 5, 29, 11, 14, tzinfo=UTC)
    assert (first.trade_pr, first.trade_size, first.execution_id) == (None, 300, "J1")
    assert (second.trade_pr, second.trade_size, second.arrival_tm, second.event_seq_nb) == (None, None, None, None)
    assert second.execution_id is None
    assert third.symbol == " syma" and third.trade_pr is None
    assert fourth.trade_pr is None
    assert all(r.trade_dt == DAY for r in rows)


def test_quote_values_are_typed(spark):
    quote = ("2026-05-29", "Q", "SYMA", "ARCA", "2026-05-29 10:00:00", "1", "2026-05-29 10:00:00",
             "-", "10.25", "", "10.20", "300", "NA", "NA", "Q")
    one_sided = quote[:8] + ("", "", "10.30", "100") + quote[12:]
    rows = typed_quotes(spark.createDataFrame([quote, one_sided], COMMON_EVENT_SCHEMA), [DAY]).collect()
    assert len(rows) == 2
    crossed = [r for r in rows if r.bid_pr is not None][0]
    assert (crossed.bid_pr, crossed.bid_size, crossed.ask_pr, crossed.ask_size) == (
        Decimal("10.25"), None, Decimal("10.20"), 300)
    half = [r for r in rows if r.bid_pr is None][0]
    assert (half.bid_size, half.ask_pr, half.ask_size) == (None, Decimal("10.30"), 100)
