"""Order-insensitive comparison of a Spark result with rows from DuckDB or plain Python.

Values are brought to one canonical form: instants as UTC ISO text, dates as ISO
text, whole numbers exactly, others rounded to 12 significant digits, NaN and missing as None.
Results are compared as multisets of rows, so repeated rows must match in number.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pandas as pd


def canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00+00:00"
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return int(v) if v == int(v) else float(f"{float(v):.12g}")
    if hasattr(v, "item"):
        return canon(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of_spark(df, columns: list[str]) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.select(*columns).collect())


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in pdf[columns].itertuples(index=False))


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a, only_b = a - b, b - a
    lines = [f"only left: {sum(only_a.values())}, only right: {sum(only_b.values())}"]
    lines += [f"  L {r}" for r in list(only_a.elements())[:limit]]
    lines += [f"  R {r}" for r in list(only_b.elements())[:limit]]
    return "\n".join(lines)
