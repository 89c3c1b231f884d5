"""Headerless CSV export: values are written as they are."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import canon
from ticktape.functions.parsing import parse_instant, parse_iso_date
from ticktape.sinks import write_headerless_csv


def test_values_are_neither_quoted_nor_trimmed(spark, scratch):
    rows = [("a,b", "#x", " pad ", Decimal("1.500000"), None), ('q"q', "", None, None, None)]
    df = (spark.createDataFrame(rows, "a string, b string, c string, d decimal(18,6), e string")
          .withColumn("t", F.timestamp_micros(F.lit(1780048800000042))).withColumn("n", F.lit(None).cast("timestamp")))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_headerless_csv(df, f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert got == sorted(["a,b,#x, pad ,1.500000,,2026-05-29 10:00:00.000042,", 'q"q,,,,,2026-05-29 10:00:00.000042,'])


def test_times_with_a_line_break_are_rejected(spark):
    texts = ["2026-05-29 10:00:00\n", "2026-05-29 10:00:00"]
    df = spark.createDataFrame([(t, t[:10] + t[19:]) for t in texts], "t string, d string")
    assert [tuple(r) for r in df.select(parse_instant("t").isNull(), parse_iso_date("d").isNull()).collect()] == [
        (True, True), (False, False)]


def test_sequence_numbers_off_by_one_differ():
    assert canon(18_000_017_162) != canon(18_000_017_161)
    assert canon(dt.date(2026, 5, 29)) == "2026-05-29T00:00:00+00:00"
