"""Feed normalization against a plain-Python implementation of the same rules, on generated lines.

Generated lines are made up for the test: well-formed and malformed CSV and JSON,
with missing keys, JSON nulls, repeated keys, odd record types and cut-off text.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ticktape.operators.normalize import JSON_QUOTE_KEYS, JSON_TRADE_KEYS, normalize_csv, normalize_json
from ticktape.schemas import COMMON_EVENT_COLUMNS

NULLS = [None] * 14


def python_csv(line: str) -> list:
    f = line.split(",")
    if len(f) >= 11 and f[2] == "Q":
        return [f[0], "Q", f[3], f[6], f[1], f[5], f[4], "-", f[7], f[8], f[9], f[10], "NA", "NA", "Q"]
    if len(f) >= 8 and f[2] == "T":
        return [f[0], "T", f[3], f[6], f[1], f[5], f[4], f[7], "-", "-", "-", "-", "NA", "NA", "T"]
    return NULLS + ["B"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def python_json(line: str) -> list:
    try:
        doc = json.loads(line)
    except ValueError:
        return NULLS + ["B"]
    if not isinstance(doc, dict):
        return NULLS + ["B"]
    kind = doc.get("event_type")
    keys = JSON_QUOTE_KEYS if kind == "Q" else JSON_TRADE_KEYS if kind == "T" else None
    if keys is None or any(k not in doc for k in keys):
        return NULLS + ["B"]
    g = {k: _text(doc.get(k)) for k in doc}
    common = [g["trade_dt"], kind, g["symbol"], g["exchange"], g["event_tm"], g["event_seq_nb"], g["file_tm"]]
    if kind == "Q":
        return common + ["-", g["bid_pr"], g["bid_size"], g["ask_pr"], g["ask_size"], "-", "-", "Q"]
    return common + [g["price"], "-", "-", "-", "-", g["execution_id"], g["size"], "T"]


field = st.sampled_from(["2026-05-29", "SYMA", "NYSE", "10.5", "", "abc", " Q", "7", "2026-05-29 10:00:00"])
csv_line = st.one_of(
    st.lists(st.one_of(field, st.sampled_from(["Q", "T", "q", "X"])), min_size=0, max_size=13).map(",".join),
    st.text(alphabet=st.sampled_from(list("QT,ab 1\"")), max_size=20),
)
json_value = st.one_of(st.none(), st.integers(-5, 10**11), st.sampled_from(["Q", "T", "x", "é", "12.50", ""]),
                       st.floats(allow_nan=False, allow_infinity=False, width=32).filter(lambda x: abs(x) < 1e6))
json_obj = st.dictionaries(st.sampled_from(JSON_QUOTE_KEYS + JSON_TRADE_KEYS + ["note"]), json_value, max_size=14)


def _complete(d, kind):
    keys = JSON_QUOTE_KEYS if kind == "Q" else JSON_TRADE_KEYS
    return {**{k: "v" for k in keys}, **d, "event_type": kind}


json_line = st.one_of(
    json_obj.map(json.dumps),
    st.tuples(json_obj, st.sampled_from(["Q", "T"])).map(lambda p: json.dumps(_complete(*p))),
    st.tuples(json_obj, st.sampled_from(["Q", "T"]), st.integers(1, 40)).map(
        lambda p: json.dumps(_complete(p[0], p[1]))[: p[2]]),
    st.tuples(json_obj, st.sampled_from(["Q", "T"])).map(
        lambda p: json.dumps(_complete(*p))[:-1] + ', "symbol": "DUP"}'),
    st.sampled_from(["", "[1]", "42", "null", '"Q"', "{}", " {} ", "{'a': 1}"]),
)


def _run(spark, lines, fn):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return [[r[c] for c in COMMON_EVENT_COLUMNS] for r in fn(df).collect()]


def _same_number_text(a, b):
    if a == b:
        return True
    try:
        return float(a) == float(b)
    except (TypeError, ValueError):
        return False


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(csv_line, min_size=1, max_size=40))
def test_csv_matches_python(spark, lines):
    assert _run(spark, lines, normalize_csv) == [python_csv(v) for v in lines]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(json_line, min_size=1, max_size=40))
def test_json_matches_python(spark, lines):
    got = _run(spark, lines, normalize_json)
    want = [python_json(v) for v in lines]
    for line, g, w in zip(lines, got, want):
        assert g[-1] == w[-1], line
        assert all(_same_number_text(a, b) for a, b in zip(g, w)), (line, g, w)
