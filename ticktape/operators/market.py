"""Closes, moving averages and the quote/trade report.

The report gives every quote of a session its instrument's latest trade price, the
30-minute moving average of that trade, and the movement of its bid and ask
against a closing price. It is composed of three steps:

1. the trailing moving average of trade prices (``trade_moving_avg``);
2. a backward as-of lookup from quotes to trades: quotes and averaged trades are
   merged into one timeline per instrument-day, ordered by time with trades before
   quotes at the same instant, and the last non-null price and average are carried
   forward (``quotes_with_last_trade``);
3. the closing price that the quote moves against, attached per instrument-day.

The close table has one row per instrument-day, so it is joined into the small
per-(instrument-day, time bucket) table of the as-of step instead of the quotes:
the quotes themselves are shuffled once, for the as-of window, and never again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktape.operators.timeseries import (
    DEFAULT_BUCKET_US,
    DEFAULT_CARRY_BUCKET_US,
    DEFAULT_WINDOW_US,
    carry_last,
    moving_mean,
)
from ticktape.schemas import INSTRUMENT_DAY, REPORT_COLUMNS

K = INSTRUMENT_DAY
INSTRUMENT = ["symbol", "exchange"]


def trade_order() -> Column:
    """Rank of a trade within its instrument-day: time, sequence (NULL first), price."""
    return F.struct(F.col("event_tm"), F.col("event_seq_nb"), F.col("trade_pr"))


def session_closes(trades: DataFrame) -> DataFrame:
    """Close of each instrument-day: the price of its last trade with a price.

    Trades rank by event time, then sequence number (NULL first), then price, so
    repeated rows never change the close. Partial aggregation keeps a hot
    instrument to one row per map task before the shuffle.
    """
    return (trades.where(F.col("trade_pr").isNotNull())
            .groupBy(*K).agg(F.max_by("trade_pr", trade_order()).alias("close_pr")))


def prior_close(trades: DataFrame) -> DataFrame:
    """Each close keyed by the next calendar day, the day it serves as prior close."""
    return (session_closes(trades)
            .select(F.date_add("trade_dt", 1).alias("trade_dt"), "symbol", "exchange", "close_pr"))


def prior_session_close(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each quoted instrument-day, the close of the latest earlier session having one.

    A per-instrument timeline of closes and quoted days, one row per day each, is
    scanned in date order; a quoted day sorts before a close of the same day, so
    it only sees closes of strictly earlier sessions. Weekends and gaps bridge.
    """
    closes = session_closes(trades).select(*K, "close_pr", F.lit(1).alias("_kind"))
    quoted = quotes.select(*K).distinct().select(*K, F.lit(None).cast(closes.schema["close_pr"].dataType)
                                                 .alias("close_pr"), F.lit(0).alias("_kind"))
    days = closes.unionByName(quoted)
    upto = (Window.partitionBy(*INSTRUMENT).orderBy("trade_dt", "_kind")
            .rowsBetween(Window.unboundedPreceding, 0))
    scanned = days.select(
        *K, "_kind",
        F.last("close_pr", ignorenulls=True).over(upto).alias("prior_close_pr"),
        F.last(F.when(F.col("close_pr").isNotNull(), F.col("trade_dt")), ignorenulls=True)
        .over(upto).alias("prior_dt"))
    return (scanned.where((F.col("_kind") == 0) & F.col("prior_dt").isNotNull())
            .select(*K, "prior_dt", F.col("prior_close_pr").alias("close_pr")))


def close_to_close_returns(trades: DataFrame) -> DataFrame:
    """Session-to-session return of each instrument from consecutive closes.

    ``ret = close / previous close - 1`` as a double, NULL when the previous close is 0.
    """
    closes = session_closes(trades)
    prev = Window.partitionBy(*INSTRUMENT).orderBy("trade_dt")
    with_prev = closes.select(*K, "close_pr",
                              F.lag("trade_dt").over(prev).alias("prev_dt"),
                              F.lag("close_pr").over(prev).alias("prev_close_pr"))
    ret = F.try_divide(F.col("close_pr"), F.col("prev_close_pr")) - F.lit(1)
    return (with_prev.where(F.col("prev_dt").isNotNull())
            .select(*K, "close_pr", "prev_dt", "prev_close_pr",
                    F.when(F.col("prev_close_pr") != 0, ret.cast("double")).alias("ret")))


def top_movers(returns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` instrument-days of each session with the largest absolute return.

    Ties rank by symbol, then exchange. The ``row_number() <= k`` filter lets
    Spark keep only ``k`` rows per session in each task before the shuffle.
    """
    order = Window.partitionBy("trade_dt").orderBy(F.abs("ret").desc(), F.col("symbol"), F.col("exchange"))
    ranked = (returns.where(F.col("ret").isNotNull())
              .withColumn("rank", F.row_number().over(order)))
    return (ranked.where(F.col("rank") <= k)
            .select("trade_dt", F.col("rank").cast("int"), "symbol", "exchange",
                    "close_pr", "prev_close_pr", "ret"))


def trade_moving_avg(trades: DataFrame, window_us: int = DEFAULT_WINDOW_US,
                     bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Every trade with the mean price of its instrument-day over ``[t - 30 min, t]``.

    The mean covers the non-null prices of all trades in the frame, ties and
    repeats included; a trade without a price can still have an average.
    """
    return moving_mean(trades, K, "event_tm", "trade_pr", "mov_avg_pr", window_us, bucket_us)


def quote_trade_timeline(quotes: DataFrame, trades: DataFrame, window_us: int = DEFAULT_WINDOW_US,
                         bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Quotes and averaged trades as one timeline of 12 columns, tagged ``Q`` and ``T``.

    Quote rows have NULL trade columns and trade rows NULL quote columns;
    repeated rows stay.
    """
    averaged = trade_moving_avg(trades.select(*K, "event_tm", "event_seq_nb", "trade_pr"),
                                window_us, bucket_us).withColumn("rec_type", F.lit("T"))
    tagged = quotes.select(*K, "event_tm", "event_seq_nb", "bid_pr", "bid_size", "ask_pr", "ask_size",
                           F.lit("Q").alias("rec_type"))
    return averaged.unionByName(tagged, allowMissingColumns=True).select(
        "trade_dt", "rec_type", "symbol", "event_tm", "event_seq_nb", "exchange",
        "bid_pr", "bid_size", "ask_pr", "ask_size", "trade_pr", "mov_avg_pr")


def _carry(timeline: DataFrame, closes: DataFrame | None, bucket_us: int) -> DataFrame:
    """Carry the last trade price and average down a tagged timeline.

    Rows rank by time, trades before quotes at the same instant, then sequence
    number (NULL first) and price.
    """
    role = F.when(F.col("rec_type") == "T", F.lit(0)).otherwise(F.lit(1))
    rows = timeline.withColumn("_role", role)
    bucket = F.floor(F.unix_micros("event_tm") / F.lit(bucket_us)).cast("bigint")
    order = [F.col("event_tm"), F.col("_role"), F.col("event_seq_nb"), F.col("trade_pr")]
    carried = carry_last(rows, K, bucket, order,
                         {"trade_pr": "last_trade_pr", "mov_avg_pr": "last_mov_avg_pr"}, attach=closes)
    return carried.drop("_role")


def carried_timeline(quotes: DataFrame, trades: DataFrame, window_us: int = DEFAULT_WINDOW_US,
                     bucket_us: int = DEFAULT_BUCKET_US,
                     carry_bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """The tagged timeline with the last trade price and average at or before every row."""
    return _carry(quote_trade_timeline(quotes, trades, window_us, bucket_us), None, carry_bucket_us)


def _as_of_report(quotes: DataFrame, trades: DataFrame, closes: DataFrame | None,
                  window_us: int, bucket_us: int, carry_bucket_us: int) -> DataFrame:
    """Quotes with carried trade values and, when given, the close of their key.

    The moving average needs buckets at least as wide as its window; the carry over
    the much larger quote timeline uses its own, finer buckets.
    """
    timeline = quote_trade_timeline(quotes, trades, window_us, bucket_us)
    return _carry(timeline, closes, carry_bucket_us).where(F.col("rec_type") == "Q")


def quotes_with_last_trade(quotes: DataFrame, trades: DataFrame,
                           window_us: int = DEFAULT_WINDOW_US,
                           bucket_us: int = DEFAULT_BUCKET_US,
                           carry_bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """Each quote with the last trade price and moving average at or before it.

    Only trades of the quote's instrument-day count, however old. The two values
    skip NULLs separately, so after a trade without a price they can come from
    different trades. Both are NULL before the session's first trade.
    """
    out = _as_of_report(quotes, trades, None, window_us, bucket_us, carry_bucket_us)
    return out.select("trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange",
                      "bid_pr", "bid_size", "ask_pr", "ask_size", "last_trade_pr", "last_mov_avg_pr")


def price_movement(price: Column, close: Column) -> Column:
    """Signed difference of a price from a close; NULL when either is NULL."""
    return price - close


def quote_price_movement(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Each quote with its bid and ask movement against ``closes`` of its instrument-day.

    ``closes`` holds one row per (trade_dt, symbol, exchange) and a ``close_pr``;
    unmatched quotes keep NULL movements, and no quote is dropped or repeated.
    """
    joined = quotes.join(closes.select(*K, "close_pr"), K, "left")
    return joined.select("trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange",
                         "bid_pr", "ask_pr", "close_pr",
                         price_movement(F.col("bid_pr"), F.col("close_pr")).alias("bid_pr_mv"),
                         price_movement(F.col("ask_pr"), F.col("close_pr")).alias("ask_pr_mv"))


def quote_trade_report(quotes: DataFrame, trades: DataFrame, closes: DataFrame | None = None,
                       window_us: int = DEFAULT_WINDOW_US,
                       bucket_us: int = DEFAULT_BUCKET_US,
                       carry_bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """The quote/trade report: 13 columns, one row per quote.

    ``closes`` are the prices each quote moves against, keyed by the quote's
    instrument-day; by default each close of the previous calendar day.
    Values never carry across sessions, and a later trade never affects a quote.
    """
    if closes is None:
        closes = prior_close(trades)
    out = _as_of_report(quotes, trades, closes.select(*K, "close_pr"), window_us, bucket_us, carry_bucket_us)
    return out.select(
        *[c for c in REPORT_COLUMNS if c not in ("bid_pr_mv", "ask_pr_mv")],
        price_movement(F.col("bid_pr"), F.col("close_pr")).alias("bid_pr_mv"),
        price_movement(F.col("ask_pr"), F.col("close_pr")).alias("ask_pr_mv"))
