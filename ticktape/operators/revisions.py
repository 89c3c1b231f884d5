"""Quotes whose reported values changed after the first report of their session.

A first report knows only what had arrived by the end of its session's date. Since quotes don't
affect each other's values, both reports are read off one timeline: every trade value is carried
twice, once from all trades and once from those known in time. Repeated quotes thus stay apart
without joining two reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktape.functions.timecols import utc_date
from ticktape.operators.market import K, price_movement, trade_order
from ticktape.operators.timeseries import (
    DEFAULT_BUCKET_US,
    DEFAULT_CARRY_BUCKET_US,
    DEFAULT_WINDOW_US,
    carry_last,
    moving_mean,
)

#: Values that a revision compares, as the report names them.
VALUES = ["last_trade_pr", "last_mov_avg_pr", "bid_pr_mv", "ask_pr_mv"]


def known_by(day: Column | str) -> Column:
    """Whether a row had arrived by the end of ``day``; rows without an arrival time had."""
    return F.coalesce(utc_date("arrival_tm") <= (F.col(day) if isinstance(day, str) else day), F.lit(True))


def _closes(trades: DataFrame) -> DataFrame:
    """The close of the previous calendar day as known now, and as known by the end of the day it serves."""
    serves = F.date_add("trade_dt", 1)
    return (trades.where(F.col("trade_pr").isNotNull()).groupBy(*K)
            .agg(F.max_by("trade_pr", trade_order()).alias("close_pr"),
                 F.max_by("trade_pr", F.when(known_by(serves), trade_order())).alias("first_close_pr"))
            .withColumn("trade_dt", serves))


def _same(a: Column, b: Column) -> Column:
    """Equal, NULLs included; doubles up to a relative 1e-9."""
    close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def report_revisions(quotes: DataFrame, trades: DataFrame, window_us: int = DEFAULT_WINDOW_US, bucket_us: int = DEFAULT_BUCKET_US,
                     carry_bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """One row per quote that is new or different in the final report.

    ``change`` is ``added`` for a quote that had not arrived in time, else ``revised``. The values of the final
    report come first, then those of the first one, which are NULL for an added quote.
    """
    rows = (trades.select(*K, "event_tm", "event_seq_nb", "trade_pr", known_by("trade_dt").alias("_known"))
            .withColumn("_known_pr", F.when(F.col("_known"), F.col("trade_pr"))))
    rows = moving_mean(rows, K, "event_tm", "trade_pr", "_avg", window_us, bucket_us)
    rows = moving_mean(rows, K, "event_tm", "_known_pr", "_known_avg", window_us, bucket_us)
    rows = rows.withColumn("_known_avg", F.when(F.col("_known"), F.col("_known_avg"))).withColumn("_role", F.lit(0))
    asked = quotes.select(*K, "event_tm", "event_seq_nb", "bid_pr", "ask_pr", known_by("trade_dt").alias("_known"), F.lit(1).alias("_role"))
    timeline = rows.unionByName(asked, allowMissingColumns=True)
    order = [F.col("event_tm"), F.col("_role"), F.col("event_seq_nb"), F.col("trade_pr")]
    bucket = F.floor(F.unix_micros("event_tm") / F.lit(carry_bucket_us)).cast("bigint")
    carried = carry_last(timeline, K, bucket, order,
                         {"trade_pr": "last_trade_pr", "_avg": "last_mov_avg_pr", "_known_pr": "_first_trade_pr", "_known_avg": "_first_avg"},
                         attach=_closes(trades)).where(F.col("_role") == 1)
    first = {"last_trade_pr": F.col("_first_trade_pr"), "last_mov_avg_pr": F.col("_first_avg"),
             "bid_pr_mv": price_movement(F.col("bid_pr"), F.col("first_close_pr")),
             "ask_pr_mv": price_movement(F.col("ask_pr"), F.col("first_close_pr"))}
    both = carried.select(*K, "event_tm", "event_seq_nb", F.when(F.col("_known"), "revised").otherwise("added").alias("change"),
                          "last_trade_pr", "last_mov_avg_pr", price_movement(F.col("bid_pr"), F.col("close_pr")).alias("bid_pr_mv"),
                          price_movement(F.col("ask_pr"), F.col("close_pr")).alias("ask_pr_mv"),
                          *[F.when(F.col("_known"), value).alias(f"first_{name}") for name, value in first.items()])
    same = F.lit(True)
    for name in VALUES:
        same = same & _same(F.col(name), F.col(f"first_{name}"))
    return both.where((F.col("change") == "added") | ~same)
