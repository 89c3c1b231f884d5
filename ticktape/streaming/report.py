"""The quote/trade report kept current while trades and quotes arrive as streams.

``start_report_stream`` appends every micro-batch of trades and quotes to the
date-partitioned stores, then recomputes the report only where the batch can have
changed it. The report is partitioned by session and, inside each session, by a
hash bucket of the instrument; a batch touches some (session, bucket) pairs, and
those pairs plus the same buckets of the next calendar day (whose prior close may
have changed) are recomputed and replaced. A late trade of one instrument thus
rewrites one bucket of two sessions, not whole sessions. Once both streams are
processed the stored report equals the batch report over the stores, whatever the
arrival order.

Each batch is written under a ``batch_id`` sub-folder of its sessions with dynamic
partition overwrite, so a batch replayed after a failure rewrites its own files
instead of adding them twice; the report recomputation is deterministic. The
checkpoint records the files read, so restarts neither lose nor repeat rows.

``start_watermarked_enrichment`` is the low-latency variant: it enriches every quote
as it arrives from bounded per-instrument state, and drops only trades that arrive
behind an event-time watermark.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticktape.functions.timecols import MICROS_PER_DAY, MICROS_PER_MINUTE
from ticktape.operators.market import quote_trade_report
from ticktape.schemas import QUOTE_COLUMNS, QUOTE_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA
from ticktape.sinks import replace_partition_keys
from ticktape.sources.stores import read_store

# Instrument hash buckets per session in the streamed report.
REPORT_BUCKETS = 8


def instrument_bucket(buckets: int = REPORT_BUCKETS):
    """Hash bucket of an instrument (symbol, exchange)."""
    return F.pmod(F.xxhash64("symbol", "exchange"), F.lit(buckets)).cast("int")


def _source(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path)


def market_stream(spark: SparkSession, trades_landing: str, quotes_landing: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Trades and quotes landing in two folders, as one stream tagged by ``rec_type``."""
    trades = _source(spark, TRADE_SCHEMA, trades_landing, max_files_per_trigger).withColumn("rec_type", F.lit("T"))
    quotes = _source(spark, QUOTE_SCHEMA, quotes_landing, max_files_per_trigger).withColumn("rec_type", F.lit("Q"))
    return trades.unionByName(quotes, allowMissingColumns=True)


def _store_batch(rows: DataFrame, root: str, columns: list[str], batch_id: int) -> None:
    (rows.select(*columns).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_dt", "batch_id").parquet(root))


def _in_pairs(pairs: list[tuple], day_shift: int = 0):
    """Whether a row's (trade_dt + day_shift, bucket) is one of ``pairs``."""
    by_day: dict = {}
    for d, b in pairs:
        by_day.setdefault(d, set()).add(b)
    cond = F.lit(False)
    for d, buckets in by_day.items():
        cond = cond | ((F.date_add("trade_dt", day_shift) == F.lit(d)) & F.col("ibucket").isin(sorted(buckets)))
    return cond


def refresh_report(spark: SparkSession, trades_root: str, quotes_root: str, report_root: str,
                   pairs: list[tuple], buckets: int = REPORT_BUCKETS) -> None:
    """Recompute and replace the report of the given (session, instrument bucket) pairs."""
    days = sorted({d for d, _ in pairs})
    trade_days = sorted(set(days) | {d - timedelta(days=1) for d in days})
    quotes = (read_store(spark, quotes_root, QUOTE_SCHEMA, days)
              .withColumn("ibucket", instrument_bucket(buckets)).where(_in_pairs(pairs)))
    trades = (read_store(spark, trades_root, TRADE_SCHEMA, trade_days)
              .withColumn("ibucket", instrument_bucket(buckets))
              .where(_in_pairs(pairs) | _in_pairs(pairs, day_shift=1)))
    report = quote_trade_report(quotes, trades).withColumn("ibucket", instrument_bucket(buckets))
    # The stores only grow, so a pair without quotes now never had report rows:
    # there is no partition to empty, and only pairs with rows are written.
    replace_partition_keys(report, report_root, ["trade_dt", "ibucket"], pairs, replace_empty=False)


def report_batch_writer(spark: SparkSession, trades_root: str, quotes_root: str, report_root: str,
                        buckets: int = REPORT_BUCKETS):
    """The ``foreachBatch`` function: store the batch, then refresh what it can have changed."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _store_batch(batch.where(F.col("rec_type") == "T"), trades_root, TRADE_COLUMNS, batch_id)
            _store_batch(batch.where(F.col("rec_type") == "Q"), quotes_root, QUOTE_COLUMNS, batch_id)
            # At most (sessions in the batch) x (buckets) pairs.
            touched = {(r["trade_dt"], r["ibucket"]) for r in
                       batch.select("trade_dt", instrument_bucket(buckets).alias("ibucket")).distinct().collect()}
        finally:
            batch.unpersist()
        if touched:
            affected = touched | {(d + timedelta(days=1), b) for d, b in touched}
            refresh_report(spark, trades_root, quotes_root, report_root, sorted(affected), buckets)
    return apply


def start_report_stream(spark: SparkSession, trades_landing: str, quotes_landing: str, trades_root: str,
                        quotes_root: str, report_root: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping ``report_root`` current from trades and quotes landing as files."""
    stream = market_stream(spark, trades_landing, quotes_landing, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(report_batch_writer(spark, trades_root, quotes_root, report_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Low-latency enrichment with bounded state ------------------------------------------------

_ENRICH_KEY = ["trade_dt", "symbol", "exchange"]
# The instruments of a bucket with their number of trades and when they expire, then all trades in that order.
_ENRICH_STATE = ("instrument array<string>, trades array<long>, expiry_ms array<long>, "
                 "trade_us array<long>, trade_seq array<long>, trade_pr array<string>")
# Buckets of instruments per session; one call of Python handles all instruments of a bucket.
ENRICH_BUCKETS = 64
_ENRICH_OUT = ("trade_dt date, symbol string, event_tm_us long, event_seq_nb long, exchange string, "
               "bid_pr decimal(18,6), bid_size long, ask_pr decimal(18,6), ask_size long, "
               "last_trade_pr decimal(18,6), last_mov_avg_pr double")


def trades_in_order(us: list[int], seq: list[int | None], price: list[str | None],
                    instrument: list[str] | None = None) -> pd.DataFrame:
    """Trades by instrument (one if not given), time, then sequence number (unknown first) and price."""
    trades = pd.DataFrame({"us": np.array(us, np.int64), "seq": np.array(seq, float),
                           "price": pd.Series([None if pd.isna(p) else Decimal(p) for p in price], dtype=object)})
    trades["instrument"] = pd.Series([""] * len(trades) if instrument is None else instrument, dtype=object)
    return trades.sort_values(["instrument", "us", "seq", "price"], na_position="first", ignore_index=True)


def last_trade_values(trades: pd.DataFrame, times: np.ndarray, window_us: int,
                      instruments: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The last price and the last moving average at or before each of ``times``, over ordered trades.

    ``instruments`` tells whose trades count for each time (those of the only one if not given).
    """
    us, priced = trades["us"].to_numpy(), trades["price"].notna().to_numpy()
    wanted = np.full(len(times), "", object) if instruments is None else instruments
    code, _ = pd.factorize(np.concatenate([trades["instrument"].to_numpy(object), wanted]), sort=True)
    own, asked = code[:len(us)].astype(np.int64), code[len(us):].astype(np.int64)
    # One number for instrument and time, so that all instruments are searched at once.
    moments = np.unique(np.concatenate([us, us - window_us, times]))
    place = lambda of, at: of * (len(moments) + 1) + np.searchsorted(moments, at)
    order = place(own, us)

    total = np.concatenate([[Decimal(0)], np.cumsum(trades["price"].where(priced, Decimal(0)).to_numpy(object))])
    count = np.concatenate([[0], np.cumsum(priced)])
    first, end = np.searchsorted(order, place(own, us - window_us), "left"), np.searchsorted(order, order, "right")
    n = count[end] - count[first]
    average = (total[end] - total[first]).astype(float) / np.maximum(n, 1)

    at, start = np.searchsorted(order, place(asked, times), "right"), np.searchsorted(own, asked, "left")
    def latest(values: np.ndarray, usable: np.ndarray, missing) -> np.ndarray:
        last = np.maximum.accumulate(np.concatenate([[0], np.where(usable, np.arange(1, len(us) + 1), 0)]))[at]
        return np.concatenate([np.array([missing], values.dtype), values])[np.where(last > start, last, 0)]

    return latest(trades["price"].to_numpy(object), priced, None), latest(average, n > 0, np.nan)


def session_expiry_us(day: date | None, last_us: np.ndarray, open_us: int) -> np.ndarray:
    """When sessions expire: ``open_us`` after the end of their date or after their last trade, if that is later."""
    day_end = 0 if pd.isna(day) else ((day - date(1970, 1, 1)).days + 1) * MICROS_PER_DAY
    return np.maximum(day_end, last_us) + open_us


def _keep_open(state: GroupState, expiry_ms: np.ndarray, names: np.ndarray, sizes: np.ndarray, trades: tuple[list, list, list]) -> None:
    """Store the trades of the instruments that haven't expired, until the next of them does."""
    is_open = expiry_ms > max(state.getCurrentWatermarkMs(), 0)
    if is_open.any():
        kept = np.flatnonzero(np.repeat(is_open, sizes)).tolist()
        state.update((names[is_open].tolist(), sizes[is_open].tolist(), expiry_ms[is_open].tolist(),
                      *([values[i] for i in kept] for values in trades)))
        state.setTimeoutTimestamp(int(expiry_ms[is_open].min()))
    elif state.exists:
        state.remove()


def _enrich_step(window_us: int, open_us: int):
    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        names, sizes, expiry_ms, *kept = state.get if state.exists else ([], [], [], [], [], [])
        names, sizes, expiry_ms = np.array(names, object), np.array(sizes, np.int64), np.array(expiry_ms, np.int64)
        if state.hasTimedOut:
            _keep_open(state, expiry_ms, names, sizes, kept)
            return
        rows = pd.concat(list(frames), ignore_index=True)
        new = rows[(rows["role"] == 0) & rows["event_us"].notna()]
        is_open = np.flatnonzero(np.repeat(expiry_ms > state.getCurrentWatermarkMs(), sizes)).tolist()
        kept = [[values[i] for i in is_open] for values in (*kept, np.repeat(names, sizes))]
        trades = trades_in_order(*(old + new[c].tolist() for old, c in zip(kept, ("event_us", "event_seq_nb", "trade_pr", "instrument"))))

        quotes = rows[rows["role"] == 1]
        if len(quotes):
            known = quotes["event_us"].notna().to_numpy()
            price, average = last_trade_values(trades, quotes["event_us"].fillna(0).to_numpy(np.int64), window_us,
                                               quotes["instrument"].to_numpy(object))
            out = quotes[[*_ENRICH_KEY, "event_seq_nb", "bid_pr", "bid_size", "ask_pr", "ask_size"]].assign(
                event_tm_us=quotes["event_us"], last_trade_pr=np.where(known, price, None),
                last_mov_avg_pr=np.where(known, average, np.nan))
            yield out[[field.split()[0] for field in _ENRICH_OUT.split(", ")]]

        names, first, sizes = np.unique(trades["instrument"].to_numpy(str), return_index=True, return_counts=True)
        last_us = trades["us"].to_numpy()[first + sizes - 1]
        _keep_open(state, session_expiry_us(key[0], last_us, open_us) // 1000, names, sizes,
                   (trades["us"].tolist(), [None if pd.isna(x) else int(x) for x in trades["seq"]],
                    [None if p is None else str(p) for p in trades["price"]]))
    return step


def watermarked_enrichment(trades: DataFrame, quotes: DataFrame, delay: str = "10 minutes",
                           window_minutes: int = 30, open_days: int = 7) -> DataFrame:
    """Every streamed quote with the last trade price and 30-minute average at its own time.

    A quote comes out in the micro-batch that brings it, with the values that the trades
    received by then give. Instruments of a session are handled in buckets. Trades more than ``delay`` behind the latest trade time seen (the
    watermark) are dropped; quotes never are. The state keeps all trades of an instrument-day
    until the watermark is ``open_days`` past its session. Quotes that come later still, and
    quotes without a time, have NULL trade values.
    """
    t = trades.select(*_ENRICH_KEY, "event_tm", "event_seq_nb", F.col("trade_pr").cast("string").alias("trade_pr"),
                      F.lit(0).alias("role"))
    q = quotes.select(*_ENRICH_KEY, "event_tm", "event_seq_nb", "bid_pr", "bid_size", "ask_pr", "ask_size",
                      F.lit(1).alias("role"))
    # Only trades have a time on the watermark's clock, so no quote can be late.
    rows = (t.unionByName(q, allowMissingColumns=True)
            .select("*", F.unix_micros("event_tm").alias("event_us"),
                    F.when(F.col("role") == 0, F.col("event_tm")).alias("trade_clock"))
            .withColumn("instrument", F.to_json(F.struct("symbol", "exchange"))).withColumn("ibucket", instrument_bucket(ENRICH_BUCKETS))
            .drop("event_tm").withWatermark("trade_clock", delay))
    enriched = rows.groupBy("trade_dt", "ibucket").applyInPandasWithState(
        _enrich_step(window_minutes * MICROS_PER_MINUTE, open_days * MICROS_PER_DAY), _ENRICH_OUT,
        _ENRICH_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return enriched.select("trade_dt", "symbol", F.timestamp_micros("event_tm_us").alias("event_tm"),
                           "event_seq_nb", "exchange", "bid_pr", "bid_size", "ask_pr", "ask_size",
                           "last_trade_pr", "last_mov_avg_pr")


def start_watermarked_enrichment(spark: SparkSession, trades_landing: str, quotes_landing: str, out_path: str,
                                 checkpoint: str, delay: str = "10 minutes", available_now: bool = True,
                                 max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start writing enriched quotes of files landing in two folders to ``out_path``."""
    trades = _source(spark, TRADE_SCHEMA, trades_landing, max_files_per_trigger)
    quotes = _source(spark, QUOTE_SCHEMA, quotes_landing, max_files_per_trigger)
    writer = (watermarked_enrichment(trades, quotes, delay).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
