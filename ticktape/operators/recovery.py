"""Repair of feed lines that are rejected only for how a type, a date or a time is spelt.

A line is repaired field by field and classified again, so it must pass the same tests as any
other line. Lines with further faults stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktape.operators.normalize import csv_event_columns, csv_fields, json_decoded, json_event_columns

_SLASHED_DATE = r"^\d{4}/\d{2}/\d{2}\z"
_MONTH_FIRST_TIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})\z"


def repaired_type(c: Column) -> Column:
    """``Q`` or ``T`` where only letter case and surrounding spaces differ."""
    letter = F.upper(F.trim(c))
    return F.when(letter.isin("Q", "T"), letter).otherwise(c)


def repaired_date(c: Column) -> Column:
    """``YYYY/MM/DD`` as ``YYYY-MM-DD``."""
    return F.when(c.rlike(_SLASHED_DATE), F.translate(c, "/", "-")).otherwise(c)


def repaired_time(c: Column) -> Column:
    """``MM/DD/YYYY HH:MM:SS`` as ``YYYY-MM-DD HH:MM:SS``, which is read as UTC."""
    return F.when(c.rlike(_MONTH_FIRST_TIME), F.regexp_replace(c, _MONTH_FIRST_TIME, "$3-$1-$2 $4")).otherwise(c)


def classify_repaired(lines: DataFrame) -> DataFrame:
    """``lines`` (``feed, file_name, line_no, value``) with the 15 event columns of each line once repaired."""
    keep = ["feed", "file_name", "line_no", "value"]
    by_place = {0: repaired_date, 1: repaired_time, 2: repaired_type, 4: repaired_time}

    def repaired_field(field: Column, at: Column) -> Column:
        out = field
        for place, repair in by_place.items():
            out = F.when(at == place, repair(field)).otherwise(out)
        return out

    csv = (lines.where("feed = 'csv'").select(*keep, csv_fields("value"))
           .withColumn("_fields", F.transform("_fields", repaired_field)).select(*keep, *csv_event_columns()))
    doc = F.col("_doc")
    for key, repair in (("trade_dt", repaired_date), ("event_type", repaired_type), ("event_tm", repaired_time), ("file_tm", repaired_time)):
        doc = doc.withField(key, repair(F.col("_doc").getField(key)))
    json = (lines.where("feed = 'json'").select(*keep, *json_decoded("value"))
            .withColumn("_doc", doc).select(*keep, *json_event_columns()))
    return csv.unionByName(json)
