"""30-minute OHLC bars from a trade stream, each emitted once after its lateness passes.

A trade counts for its bar when its arrival time is known and at most ``lateness``
after the bar's end; later arrivals are dropped. Because the rule uses each row's
own arrival time, the bars do not depend on how the stream is cut into batches.

Bars are a streaming aggregation whose groups hold the time when the bar closes. The
watermark is the smaller one of two clocks, the latest closing time and the latest arrival
(in whole minutes). As no trade counts that arrives after its bar closes, that is the latest
arrival: a bar is emitted, and its state dropped, only once no counted trade can still arrive. State is therefore bounded by the bars still open, and a restarted query
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticktape.functions.timecols import MICROS_PER_MINUTE
from ticktape.schemas import TRADE_SCHEMA

KEY = ["trade_dt", "symbol", "exchange", "bar_us"]


def bar_stream(trades: DataFrame, minutes: int = 30, lateness_minutes: int = 10) -> DataFrame:
    """Final bars of a streaming trade relation, emitted when each bar's lateness has passed."""
    width = minutes * MICROS_PER_MINUTE
    bar_us = F.floor(F.unix_micros("event_tm") / F.lit(width)).cast("bigint") * F.lit(width)
    last_us = F.col("bar_us") + F.lit(width + lateness_minutes * MICROS_PER_MINUTE)
    arrived = trades.where(F.col("arrival_tm").isNotNull()).withColumn("minute", F.date_trunc("minute", "arrival_tm"))
    counts = F.col("trade_pr").isNotNull() & (F.unix_micros("arrival_tm") <= last_us)
    if_counted = lambda value: F.when(F.col("counts"), value)
    # A trade may arrive at the last moment itself, so the bar closes a millisecond (the watermark's unit) later.
    # Trades that don't count only move the clock; they share groups without a trade.
    rows = (arrived.withColumn("bar_us", bar_us).withColumn("counts", counts)
            .select(*(if_counted(F.col(c)).alias(c) for c in KEY),
                    F.coalesce(if_counted(F.timestamp_micros(last_us + 1000)), "minute").alias("closes"),
                    if_counted(F.struct("event_tm", "event_seq_nb", "trade_pr")).alias("trade"),
                    if_counted(F.col("trade_size")).alias("trade_size"))
            .withWatermark("closes", "0 seconds"))
    clock = arrived.select(F.col("minute").alias("closes")).withWatermark("closes", "0 seconds")
    bars = (rows.unionByName(clock, allowMissingColumns=True).groupBy(*KEY, "closes")
            .agg(F.min("trade").alias("first"), F.max("trade").alias("last"), F.max("trade.trade_pr").alias("high_pr"),
                 F.min("trade.trade_pr").alias("low_pr"), F.count("trade").alias("trade_count"), F.sum("trade_size").alias("volume"))
            .where(F.col("trade_count") > 0))
    return bars.select("trade_dt", "symbol", "exchange", F.timestamp_micros("bar_us").alias("bar_start"),
                       F.col("first.trade_pr").alias("open_pr"), "high_pr", "low_pr", F.col("last.trade_pr").alias("close_pr"),
                       "trade_count", "volume")


def start_bar_stream(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                     minutes: int = 30, lateness_minutes: int = 10, available_now: bool = True,
                     max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start writing final bars of the trades landing in ``source_dir`` to ``out_path``."""
    reader = spark.readStream.schema(TRADE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    bars = bar_stream(reader.load(source_dir), minutes, lateness_minutes)
    writer = (bars.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
