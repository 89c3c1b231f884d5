"""Golden cases for feed normalization: every odd line lands in its class.

All feed lines here are made up for the test.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from ticktape.operators.normalize import classify_json, normalize_csv, normalize_json
from ticktape.schemas import COMMON_EVENT_COLUMNS

Q_CSV = "2024-01-02,2024-01-02 09:30:00,Q,SYMA,2024-01-02 09:30:05,1,NYSE,100.50,10,101.50,20"
T_CSV = "2024-01-02,2024-01-02 09:31:00,T,SYMA,2024-01-02 09:31:05,2,NYSE,101.00"


def _events(spark, lines, fn):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return [r.asDict() for r in fn(df).collect()]


@pytest.mark.parametrize("line,cls", [
    (Q_CSV, "Q"),
    (T_CSV, "T"),
    (T_CSV + ",300", "T"),
    (T_CSV.replace("101.00", ""), "T"),
    (T_CSV.replace("101.00", "abc"), "T"),
    (",".join(Q_CSV.split(",")[:10]), "B"),
    (",".join(T_CSV.split(",")[:7]), "B"),
    (Q_CSV.replace(",Q,", ",X,"), "B"),
    (Q_CSV.replace(",Q,", ",q,"), "B"),
    (Q_CSV.replace(",Q,", ", Q,"), "B"),
    (Q_CSV.replace(",Q,", ",Q ,"), "B"),
    ("trade_dt,event_tm,rec_type,symbol,arrival_tm,event_seq_nb,exchange,bid_pr,bid_size,ask_pr,ask_size", "B"),
    ("", "B"),
    (Q_CSV.replace("SYMA", '"SY,MA"'), "Q"),
])
def test_csv_classes(spark, line, cls):
    (ev,) = _events(spark, [line], normalize_csv)
    assert ev["partition"] == cls
    if cls == "B":
        assert all(ev[c] is None for c in COMMON_EVENT_COLUMNS if c != "partition")
    else:
        assert ev["rec_type"] == cls
        assert ev["execution_id"] == "NA" and ev["trade_size"] == "NA"


def test_csv_fields(spark):
    q, t, shifted = _events(spark, [Q_CSV, T_CSV + ",300", Q_CSV.replace("SYMA", '"SY,MA"')], normalize_csv)
    assert (q["trade_dt"], q["event_tm"], q["symbol"], q["arrival_tm"], q["event_seq_nb"], q["exchange"]) == (
        "2024-01-02", "2024-01-02 09:30:00", "SYMA", "2024-01-02 09:30:05", "1", "NYSE")
    assert (q["bid_pr"], q["bid_size"], q["ask_pr"], q["ask_size"], q["trade_pr"]) == ("100.50", "10", "101.50", "20", "-")
    assert (t["trade_pr"], t["bid_pr"], t["bid_size"], t["ask_pr"], t["ask_size"]) == ("101.00", "-", "-", "-", "-")
    # Quoting is not honoured: the comma inside quotes shifts every later field.
    assert shifted["symbol"] == '"SY' and shifted["arrival_tm"] == 'MA"'


JQ = {"trade_dt": "2024-01-02", "event_type": "Q", "symbol": "SYMA", "exchange": "NASDAQ",
      "event_tm": "2024-01-02 09:30:00", "event_seq_nb": 1, "file_tm": "2024-01-02 09:30:05",
      "bid_pr": 100.5, "bid_size": 10, "ask_pr": 101.5, "ask_size": 20}
JT = {"trade_dt": "2024-01-02", "event_type": "T", "symbol": "SYMA", "exchange": "NASDAQ",
      "event_tm": "2024-01-02 09:31:00", "event_seq_nb": 2, "file_tm": "2024-01-02 09:31:05",
      "price": 101.25, "execution_id": "EX-2", "size": 300}


def _without(d, key):
    return {k: v for k, v in d.items() if k != key}


@pytest.mark.parametrize("line,cls", [
    (json.dumps(JQ), "Q"),
    (json.dumps(JT), "T"),
    (json.dumps({**JT, "note": "x", "cond_codes": ["@"]}), "T"),
    (json.dumps({**JT, "size": None}), "T"),
    (json.dumps(dict(reversed(list(JT.items())))), "T"),
    (json.dumps(_without(JT, "size")), "B"),
    (json.dumps(_without(JQ, "ask_size")), "B"),
    (json.dumps({**JT, "event_type": "X"}), "B"),
    (json.dumps({**JT, "event_type": "t"}), "B"),
    (json.dumps({**JT, "event_type": None}), "B"),
    ("{}", "B"), ("[1]", "B"), ("42", "B"), ("null", "B"), ('"Q"', "B"),
    (json.dumps(JT)[:60], "B"),
    ("", "B"),
    (json.dumps(JT) + " trailing", "B"),
    (json.dumps(JT).replace('"', "'"), "B"),
])
def test_json_classes(spark, line, cls):
    (ev,) = _events(spark, [line], normalize_json)
    assert ev["partition"] == cls
    if cls == "B":
        assert all(ev[c] is None for c in COMMON_EVENT_COLUMNS if c != "partition")


def test_json_fields(spark):
    q, t, nul, esc, text_price = _events(spark, [
        json.dumps(JQ), json.dumps(JT), json.dumps({**JT, "size": None}),
        json.dumps({**JT, "symbol": "SÉM"}), json.dumps({**JT, "price": "12.50"})], normalize_json)
    assert (q["bid_pr"], q["bid_size"], q["ask_pr"], q["ask_size"]) == ("100.5", "10", "101.5", "20")
    assert (q["trade_pr"], q["execution_id"], q["trade_size"]) == ("-", "-", "-")
    assert (q["arrival_tm"], q["event_seq_nb"]) == ("2024-01-02 09:30:05", "1")
    assert (t["trade_pr"], t["execution_id"], t["trade_size"]) == ("101.25", "EX-2", "300")
    assert (t["bid_pr"], t["bid_size"], t["ask_pr"], t["ask_size"]) == ("-", "-", "-", "-")
    assert nul["partition"] == "T" and nul["trade_size"] is None
    assert esc["symbol"] == "SÉM"
    assert text_price["trade_pr"] == "12.50"


def test_every_line_counts_once(spark, medium_dir):
    from ticktape.sources import read_table

    for name, fn in (("feed_csv", normalize_csv), ("feed_json", normalize_json)):
        lines = read_table(spark, medium_dir, name)
        classes = {r["partition"]: r["count"] for r in fn(lines).groupBy("partition").count().collect()}
        assert set(classes) <= {"Q", "T", "B"}
        assert sum(classes.values()) == lines.count()


def _json_trade(price: str, rest: str = "") -> str:
    """A made-up trade line with the given text as its price."""
    return ('{"trade_dt":"2026-05-29","event_type":"T","symbol":"SYMA","exchange":"BATS","event_tm":"2026-05-29 10:00:00",'
            f'"event_seq_nb":1,"file_tm":"2026-05-29 10:00:01","price":{price},"execution_id":"e1","size":5}}{rest}')


def test_json_lines_must_hold_one_strict_object(spark):
    # deliberately malformed lines, made up for this test
    bad = [_json_trade("1.5", _json_trade("2.5")), _json_trade("1.5", " junk }"), _json_trade("1.5", ",{}"),
           _json_trade("NaN"), _json_trade("Infinity"), _json_trade("'1.5'"), "null", "{}"]
    lines = spark.createDataFrame([(x,) for x in [*bad, _json_trade("1.5", "  ")]], "value string")
    assert [r.partition for r in classify_json(lines).collect()] == ["B"] * len(bad) + ["T"]


def test_json_prices_keep_every_digit(spark):
    prices = ["123456789012.123456", "0.123456789012345678", "12.5", '"12.50"', "1e3"]
    lines = spark.createDataFrame([(_json_trade(p),) for p in prices], "value string")
    got = [Decimal(r.trade_pr) for r in classify_json(lines).collect()]
    assert got == [Decimal(p.strip('"')) for p in prices]
