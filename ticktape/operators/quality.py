"""Data-quality operators over the stores: repeats, restatements, timing anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktape.functions.timecols import utc_date
from ticktape.schemas import QUOTE_COLUMNS, TRADE_COLUMNS

_SEQ_KEY = ["trade_dt", "exchange", "event_seq_nb"]


def duplicate_trades(trades: DataFrame) -> DataFrame:
    """Trade rows stored more than once, word for word (NULLs equal), with their copies."""
    return (trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """The quote store with exact repeats removed (all ten columns, NULLs equal)."""
    return quotes.select(*QUOTE_COLUMNS).distinct()


def latest_trade_versions(trades: DataFrame) -> DataFrame:
    """Each trade sequence number reduced to its latest-arriving version.

    Rows sharing (trade_dt, exchange, event_seq_nb) keep only those with the
    greatest arrival time (NULL counts as earliest, so an all-NULL group keeps all),
    and exact copies collapse to one. Rows without a sequence number pass through
    unchanged. Copies are collapsed first, a partial aggregation that absorbs any
    number of repeats map-side, so the window over a sequence number only sees its
    distinct versions.
    """
    versions = trades.where(F.col("event_seq_nb").isNotNull()).select(*TRADE_COLUMNS).distinct()
    latest = F.max("arrival_tm").over(Window.partitionBy(*_SEQ_KEY))
    kept = (versions.withColumn("_latest", latest)
            .where(F.col("_latest").isNull() | (F.col("arrival_tm") == F.col("_latest")))
            .select(*TRADE_COLUMNS))
    return kept.unionByName(trades.where(F.col("event_seq_nb").isNull()).select(*TRADE_COLUMNS))


def trade_restatements(trades: DataFrame) -> DataFrame:
    """Trade sequence numbers stored in more than one distinct version, with their spread."""
    versions = (trades.where(F.col("event_seq_nb").isNotNull())
                .groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy(*_SEQ_KEY)
            .agg(F.sum("_copies").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("trade_pr").alias("min_trade_pr"),
                 F.max("trade_pr").alias("max_trade_pr"),
                 F.min("arrival_tm").alias("first_arrival_tm"),
                 F.max("arrival_tm").alias("last_arrival_tm"))
            .where(F.col("versions") >= 2)
            .select(*_SEQ_KEY, F.col("rows").cast("bigint"), "versions", "min_trade_pr", "max_trade_pr",
                    "first_arrival_tm", "last_arrival_tm"))


def _tagged(trades: DataFrame, quotes: DataFrame, cols: list[str]) -> DataFrame:
    """Trades and quotes as one relation with a record type column."""
    return (trades.select(F.lit("T").alias("rec_type"), *cols)
            .unionByName(quotes.select(F.lit("Q").alias("rec_type"), *cols)))


def late_arrivals(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored events that arrived on a UTC date after their session, with the delay in µs."""
    cols = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm"]
    rows = _tagged(trades, quotes, cols)
    late = F.col("arrival_tm").isNotNull() & (utc_date("arrival_tm") > F.col("trade_dt"))
    return rows.where(late).select(
        "rec_type", *cols, (F.unix_micros("arrival_tm") - F.unix_micros("event_tm")).alias("delay_us"))


def event_date_mismatch(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored events whose event time falls on another UTC date than their session."""
    cols = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
    rows = _tagged(trades, quotes, cols)
    return rows.where(utc_date("event_tm") != F.col("trade_dt"))


def crossed_or_locked_quotes(quotes: DataFrame) -> DataFrame:
    """Two-sided quotes whose bid is at or above the offer, flagged crossed or locked."""
    flagged = quotes.where(F.col("bid_pr").isNotNull() & F.col("ask_pr").isNotNull()
                           & (F.col("bid_pr") >= F.col("ask_pr")))
    return flagged.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "bid_pr", "ask_pr",
                          F.when(F.col("bid_pr") > F.col("ask_pr"), F.lit("crossed"))
                          .otherwise(F.lit("locked")).alias("state"))
