"""Normalization of raw feed lines into the 15-column common event.

Both formats are handled by one projection over the lines, with no Python in the
row path:

* CSV lines are split at every comma (no quoting, trimming or header handling).
  Field 2 must be exactly ``Q`` with at least 11 fields, or exactly ``T`` with at
  least 8. Extra fields are ignored, so a CSV trade never carries a size.
* JSON lines are decoded into a struct of the known keys, each read as text:
  string values arrive decoded, numbers as text of the same value, and a key given
  twice keeps its last value. A second decoding into a map tells a missing key
  from a JSON ``null``. Text that is not strict JSON decodes to no values. The
  line must be a JSON object whose ``event_type`` is exactly ``Q`` or ``T`` and
  which holds every key of its kind.

Every other line becomes a bad record: ``partition = 'B'`` and 14 NULLs.
Each line is split or decoded once, in a projection of its own, and every event
column reads that result. The classify functions keep the input columns, so
callers can quarantine the text of bad lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ticktape.schemas import COMMON_EVENT_COLUMNS

# Keys a JSON quote must hold, and those of a JSON trade.
JSON_QUOTE_KEYS = [
    "trade_dt", "event_type", "symbol", "exchange", "event_tm", "event_seq_nb", "file_tm",
    "bid_pr", "bid_size", "ask_pr", "ask_size",
]
JSON_TRADE_KEYS = [
    "trade_dt", "event_type", "symbol", "exchange", "event_tm", "event_seq_nb", "file_tm",
    "price", "execution_id", "size",
]

# Every key either kind reads, each decoded as text.
_JSON_SCHEMA = StructType([StructField(k, StringType()) for k in dict.fromkeys(JSON_QUOTE_KEYS + JSON_TRADE_KEYS)])

# Placeholders written into columns a record kind does not have.
CSV_UNUSED = "-"
CSV_NO_EXECUTION = "NA"
JSON_UNUSED = "-"

# A JSON text that is one object, allowing only JSON white space around it.
_JSON_OBJECT_SHAPE = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*\z"

# Only strict JSON is decoded: no single quotes, no NaN or Infinity.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Stands behind the line's object; the decoder finds it there only if nothing else follows the object.
_JSON_END = "_end"

# Text of a number that may have lost digits in decoding: an exponent, or as many digits as a double holds.
_ROUNDED_NUMBER = r"^-?[0-9.]+E-?[0-9]+\z|^-?[0-9.]{16,}\z"

_B = "B"


def _event(ok: Column, kind: Column, values: dict[str, Column]) -> list[Column]:
    """The 15 event columns: values where ``ok``, else 14 NULLs and partition B."""
    cols = []
    for name in COMMON_EVENT_COLUMNS:
        if name == "partition":
            cols.append(F.when(ok, kind).otherwise(F.lit(_B)).alias(name))
        elif name == "rec_type":
            cols.append(F.when(ok, kind).alias(name))
        else:
            cols.append(F.when(ok, values[name]).cast("string").alias(name))
    return cols


def csv_fields(value: Column | str) -> Column:
    """The fields of a CSV line: split at every comma, empty fields kept."""
    line = F.col(value) if isinstance(value, str) else value
    return F.split(line, ",", -1).alias("_fields")


def csv_event_columns(fields: str = "_fields") -> list[Column]:
    """Event columns of a CSV feed line from its split ``fields`` (see ``csv_fields``)."""
    f = F.col(fields)
    kind = F.get(f, 2)
    n = F.size(f)
    is_q = (kind == F.lit("Q")) & (n >= 11)
    is_t = (kind == F.lit("T")) & (n >= 8)
    ok = F.coalesce(is_q | is_t, F.lit(False))

    def quote_or_trade(q: Column, t: Column) -> Column:
        return F.when(is_q, q).otherwise(t)

    unused = F.lit(CSV_UNUSED)
    values = {
        "trade_dt": F.get(f, 0),
        "event_tm": F.get(f, 1),
        "symbol": F.get(f, 3),
        "arrival_tm": F.get(f, 4),
        "event_seq_nb": F.get(f, 5),
        "exchange": F.get(f, 6),
        "trade_pr": quote_or_trade(unused, F.get(f, 7)),
        "bid_pr": quote_or_trade(F.get(f, 7), unused),
        "bid_size": quote_or_trade(F.get(f, 8), unused),
        "ask_pr": quote_or_trade(F.get(f, 9), unused),
        "ask_size": quote_or_trade(F.get(f, 10), unused),
        "execution_id": F.lit(CSV_NO_EXECUTION),
        "trade_size": F.lit(CSV_NO_EXECUTION),
    }
    return _event(ok, kind, values)


def json_decoded(value: Column | str) -> list[Column]:
    """A JSON line, its decoded known keys, and whether it holds every key of each kind."""
    line = F.col(value) if isinstance(value, str) else value
    marked = F.concat(F.lit("["), line, F.lit(f',{{"{_JSON_END}":"1"}}]'))
    listed = F.from_json(marked, ArrayType(StructType([*_JSON_SCHEMA.fields, StructField(_JSON_END, StringType())])), _STRICT_JSON)
    alone = F.filter(F.array(F.when(line.rlike(_JSON_OBJECT_SHAPE), listed)),
                     lambda x: (F.size(x) == 2) & (F.get(x, 1).getField(_JSON_END) == "1"))
    doc = F.get(F.get(alone, 0), 0)
    present = F.from_json(line, "map<string,string>", _STRICT_JSON)

    def has_all(keys: list[str]) -> Column:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.map_contains_key(present, k)
        return F.coalesce(cond, F.lit(False))

    return [line.alias("_line"), doc.alias("_doc"), has_all(JSON_QUOTE_KEYS).alias("_quote_keys"),
            has_all(JSON_TRADE_KEYS).alias("_trade_keys")]


def json_event_columns(doc: str = "_doc", quote_keys: str = "_quote_keys",
                       trade_keys: str = "_trade_keys") -> list[Column]:
    """Event columns of a JSON feed line from its text and decoded columns (see ``json_decoded``)."""
    d = F.col(doc)
    kind = d.getField("event_type")
    is_q = (kind == F.lit("Q")) & F.col(quote_keys)
    is_t = (kind == F.lit("T")) & F.col(trade_keys)
    ok = F.coalesce(is_q | is_t, F.lit(False))

    def quote_or_trade(q: Column, t: Column) -> Column:
        return F.when(is_q, q).otherwise(t)

    def price(key: str) -> Column:
        """The number with all its digits; long ones are read again, as decoding rounds to a double."""
        text = d.getField(key)
        exact = F.try_variant_get(F.try_parse_json("_line"), f"$.{key}", "string")
        return F.coalesce(F.when(text.rlike(_ROUNDED_NUMBER), exact), text)

    unused = F.lit(JSON_UNUSED)
    values = {
        "trade_dt": d.getField("trade_dt"),
        "symbol": d.getField("symbol"),
        "exchange": d.getField("exchange"),
        "event_tm": d.getField("event_tm"),
        "event_seq_nb": d.getField("event_seq_nb"),
        "arrival_tm": d.getField("file_tm"),
        "trade_pr": quote_or_trade(unused, price("price")),
        "bid_pr": quote_or_trade(price("bid_pr"), unused),
        "bid_size": quote_or_trade(d.getField("bid_size"), unused),
        "ask_pr": quote_or_trade(price("ask_pr"), unused),
        "ask_size": quote_or_trade(d.getField("ask_size"), unused),
        "execution_id": quote_or_trade(unused, d.getField("execution_id")),
        "trade_size": quote_or_trade(unused, d.getField("size")),
    }
    return _event(ok, kind, values)


def classify_csv(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with the 15 event columns of each CSV line appended."""
    keep = [c for c in lines.columns if c not in COMMON_EVENT_COLUMNS]
    return lines.select(*keep, csv_fields(value)).select(*keep, *csv_event_columns())


def classify_json(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with the 15 event columns of each JSON line appended."""
    keep = [c for c in lines.columns if c not in COMMON_EVENT_COLUMNS]
    return lines.select(*keep, *json_decoded(value)).select(*keep, *json_event_columns())


def normalize_csv(lines: DataFrame, value: str = "value") -> DataFrame:
    """One common event per CSV line, in storage column order."""
    return lines.select(csv_fields(value)).select(*csv_event_columns())


def normalize_json(lines: DataFrame, value: str = "value") -> DataFrame:
    """One common event per JSON line, in storage column order.

    The line is decoded in a projection of its own, so every event column reads
    the decoded struct instead of decoding the line again.
    """
    return lines.select(*json_decoded(value)).select(*json_event_columns())


def normalize_feeds(csv_lines: DataFrame | None, json_lines: DataFrame | None,
                    value: str = "value") -> DataFrame:
    """Common events of any mix of CSV and JSON lines, as one relation."""
    parts = []
    if csv_lines is not None:
        parts.append(normalize_csv(csv_lines, value))
    if json_lines is not None:
        parts.append(normalize_json(json_lines, value))
    if not parts:
        raise ValueError("no feed given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
