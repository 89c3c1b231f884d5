"""Streaming queries on small landed files, checked against batch answers, across restarts.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from ticktape.operators.normalize import normalize_csv, normalize_json
from ticktape.operators.summaries import ohlc_bars
from ticktape.schemas import COMMON_EVENT_SCHEMA, QUOTE_SCHEMA, TRADE_SCHEMA
from ticktape.streaming.bars import start_bar_stream
from ticktape.streaming.dedup import start_trade_dedup
from ticktape.streaming.ingest import start_feed_ingestion
from ticktape.streaming.report import last_trade_values, start_watermarked_enrichment, trades_in_order

UTC = dt.timezone.utc
DAY = dt.date(2024, 1, 2)


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 2, h, m, s, tzinfo=UTC)


def _trade(h, m, arrival, seq, price, size=100, symbol="SYMA"):
    return (DAY, symbol, "NYSE", _t(h, m), seq, arrival, None if price is None else Decimal(price), None, size)


def test_bars_follow_the_lateness_rule(spark, scratch):
    rows = [
        _trade(9, 31, _t(9, 31, 5), 1, "10"),
        _trade(9, 45, _t(9, 45, 1), 2, "12"),
        _trade(9, 50, _t(10, 9), 3, "9"),           # 9 minutes after its bar ends: counts
        _trade(9, 55, _t(10, 11), 4, "30"),          # 11 minutes after: dropped
        _trade(10, 0, _t(10, 0, 2), 5, "11", None),  # exactly at the next bar's start
        _trade(10, 5, None, 6, "13"),                # unknown arrival: dropped
        _trade(10, 7, _t(10, 7, 1), 7, None),        # no price: not in the bar's values
        _trade(10, 20, _t(10, 20, 1), 8, "14", symbol="SYMB"),
    ]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    by_arrival = sorted((r for r in rows if r[5] is not None), key=lambda r: r[5])
    halves = [by_arrival[:3], by_arrival[3:]]
    for half in halves:
        spark.createDataFrame(half, TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_bar_stream(spark, landing, out, ckpt).awaitTermination()
    clock = _trade(10, 20, _t(23, 0), 99, "1", symbol="CLOCK")
    spark.createDataFrame([clock], TRADE_SCHEMA).write.mode("append").parquet(landing)
    start_bar_stream(spark, landing, out, ckpt).awaitTermination()

    bar_end = F.timestamp_micros((F.floor(F.unix_micros("event_tm") / 1_800_000_000) + 1) * 1_800_000_000)
    counted = trades.where(F.col("arrival_tm").isNotNull()
                           & (F.col("arrival_tm") <= bar_end + F.expr("INTERVAL 10 MINUTES")))
    want = ohlc_bars(counted)
    got = spark.read.parquet(out)
    cols = want.columns
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)
    assert got.count() == 3


def test_bars_close_by_built_in_aggregation_whatever_arrives(spark, scratch):
    """A trade without a price moves the clock as well, and no bar needs a Python call of its own."""
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    for row in (_trade(9, 31, _t(9, 31, 5), 1, "10"), _trade(11, 0, _t(11, 0, 1), 2, None)):
        spark.createDataFrame([row], TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = start_bar_stream(spark, landing, out, ckpt)
        query.awaitTermination()
    assert [(r.bar_start.minute, r.trade_count) for r in spark.read.parquet(out).collect()] == [(30, 1)]
    assert [o["operatorName"] for o in query.lastProgress["stateOperators"]] == ["stateStoreSave"]


def test_dedup_is_exact_across_restarts(spark, scratch, small_dir):
    from ticktape.sources.stores import read_store, read_table

    trades = read_table(spark, small_dir, "trades")
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    trades.write.mode("append").parquet(landing)
    start_trade_dedup(spark, landing, out, ckpt).awaitTermination()
    # The same rows delivered again after a restart are all repeats.
    trades.write.mode("append").parquet(landing)
    start_trade_dedup(spark, landing, out, ckpt).awaitTermination()
    got = read_store(spark, out, TRADE_SCHEMA)
    assert rows_of_spark(got, got.columns) == rows_of_spark(trades.distinct(), got.columns)


def test_feed_stream_equals_batch(spark, scratch, small_dir):
    from ticktape.sources.stores import read_table

    csv, js = read_table(spark, small_dir, "feed_csv"), read_table(spark, small_dir, "feed_json")
    root = scratch
    events, ckpt = os.path.join(root, "events"), os.path.join(root, "ckpt")
    for part in (0, 1):
        for lines, name in ((csv, "csv"), (js, "json")):
            (lines.where(F.pmod(F.hash("file_name"), F.lit(2)) == part)
             .withColumn("k", F.regexp_replace("file_name", "[^A-Za-z0-9]", "_"))
             .repartition("k").sortWithinPartitions("k", "line_no").select("k", "value")
             .write.mode("append").partitionBy("k").text(os.path.join(root, name)))
        start_feed_ingestion(spark, os.path.join(root, "csv"), os.path.join(root, "json"), events, ckpt).awaitTermination()
    got = spark.read.schema(COMMON_EVENT_SCHEMA).parquet(events)
    want = normalize_csv(csv).unionByName(normalize_json(js))
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_feed_files_are_numbered_across_splits(spark, scratch):
    from ticktape.sources.feeds import read_feed_files

    texts = {}
    for i in range(3):
        lines = [f"line {i}-{n}" + ("x" * (n % 7)) for n in range(400 + 50 * i)] + ["", "last"]
        path = os.path.join(scratch, f"f{i}.txt")
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        texts[path] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_feed_files(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(p, n + 1, v) for p, lines in texts.items() for n, v in enumerate(lines)}
    assert {(re.sub(r"^file:(//)?", "", r.file_name), r.line_no, r.value) for r in got} == want


def _brute_force_values(trades, at, window):
    """Last price and last average at a time, by going through all trades."""
    price = average = None
    for us, _, p in sorted(trades, key=lambda t: (t[0], -1 if t[1] is None else t[1], Decimal(t[2] or 0))):
        if us <= at:
            price = Decimal(p) if p else price
            frame = [Decimal(x) for u, _, x in trades if us - window <= u <= us and x]
            average = float(sum(frame) / len(frame)) if frame else average
    return price, average


def test_last_trade_values_equal_brute_force():
    draw = np.random.default_rng(5)
    for _ in range(150):
        trades = [(int(draw.integers(0, 40)), [None, 1, 2][draw.integers(3)], [None, "1.5", "2", "7.25"][draw.integers(4)])
                  for _ in range(draw.integers(0, 12))]
        window = int(draw.integers(0, 15))
        table = trades_in_order(*([t[k] for t in trades] for k in range(3)))
        price, average = last_trade_values(table, np.arange(-1, 50), window)
        for at, p, a in zip(range(-1, 50), price, average):
            want_price, want_average = _brute_force_values(trades, at, window)
            assert p == want_price
            assert np.isnan(a) if want_average is None else abs(a - want_average) < 1e-9


def test_watermarked_quotes_keep_their_own_last_trade(spark, scratch):
    """Trades and quotes out of order across micro-batches, with a restart between them."""
    def quote(h, m, seq, day=DAY):
        return (day, "SYMA", "NYSE", _t(h, m), seq, None, Decimal(99), 1, None, None)

    steps = [
        ([_trade(10, 5, None, 1, "105")], [quote(10, 4, 1)]),
        ([_trade(10, 2, None, 2, "102")], [quote(10, 6, 2), quote(10, 3, 3)]),
        ([_trade(11, 0, None, 3, None), _trade(12, 30, None, 4, "110")], [quote(10, 1, 4), quote(11, 30, 5)]),
        ([_trade(10, 10, None, 5, "1")], [quote(10, 20, 6), quote(10, 30, 7)]),   # this trade is behind the watermark
        ([_trade(15, 0, None, 6, "120")], [quote(15, 0, 8)]),
        ([], [quote(12, 40, 9), quote(14, 0, 10), quote(16, 0, 11)]),            # the first one is over two hours behind the watermark
    ]
    trades, quotes, out, ckpt = (os.path.join(scratch, x) for x in ("trades", "quotes", "out", "ckpt"))
    for t, q in steps:
        spark.createDataFrame(t, TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(trades)
        spark.createDataFrame(q, QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(quotes)
        start_watermarked_enrichment(spark, trades, quotes, out, ckpt).awaitTermination()
    got = {r.event_seq_nb: (r.last_trade_pr and int(r.last_trade_pr), r.last_mov_avg_pr) for r in spark.read.parquet(out).collect()}
    assert got == {1: (None, None), 2: (105, 103.5), 3: (102, 102.0), 4: (None, None), 5: (105, 103.5),
                   6: (105, 103.5), 7: (105, 103.5), 8: (120, 120.0), 9: (110, 110.0), 10: (110, 110.0), 11: (120, 120.0)}
    assert spark.read.parquet(out).count() == 11


def test_watermarked_instruments_share_state(spark, scratch):
    """Each instrument has its own last trade, though a few state entries hold them all."""
    symbols = [f"S{i}" for i in range(300)]
    trades, quotes, out, ckpt = (os.path.join(scratch, x) for x in ("trades", "quotes", "out", "ckpt"))
    for at, minute in enumerate((1, 3)):
        t = [_trade(10, minute, None, i, str(i + 1 + at), symbol=s) for i, s in enumerate(symbols) if i % 3]
        q = [(DAY, s, "NYSE", _t(10, minute + 1), i, None, Decimal(99), 1, None, None) for i, s in enumerate(symbols)]
        spark.createDataFrame(t, TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(trades)
        spark.createDataFrame(q, QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(quotes)
        query = start_watermarked_enrichment(spark, trades, quotes, out, ckpt)
        query.awaitTermination()
    got = sorted((r.event_seq_nb, r.event_tm.minute, r.last_trade_pr and int(r.last_trade_pr)) for r in spark.read.parquet(out).collect())
    assert got == [(i, 2 + 2 * at, i + 1 + at if i % 3 else None) for i in range(300) for at in (0, 1)]
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 64
