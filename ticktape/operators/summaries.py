"""Per-session summaries of trades and quotes.

All of them are grouped aggregates whose functions combine partially (counts,
sums, extremes, ``min_by``/``max_by``, sketches), so each map task reduces a hot
instrument to one row per group before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktape.functions.timecols import MICROS_PER_MINUTE, bucket_start, time_of_day_label
from ticktape.operators.market import trade_order
from ticktape.schemas import INSTRUMENT_DAY

K = INSTRUMENT_DAY

# Rank error of the quantile sketches: at most 1/1000 of a group's rows, ten times
# inside the 1% asked for, while each group's sketch stays small in memory.
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _ohlc(trades: DataFrame, keys: list) -> DataFrame:
    """Open, high, low, close, count and volume over the priced trades of each group."""
    priced = trades.where(F.col("trade_pr").isNotNull())
    order = trade_order()
    return priced.groupBy(*keys).agg(
        F.min_by("trade_pr", order).alias("open_pr"),
        F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"),
        F.max_by("trade_pr", order).alias("close_pr"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("trade_size").alias("volume"),
    )


def ohlc_daily(trades: DataFrame) -> DataFrame:
    """Open, high, low and close price, trade count and volume per instrument-day.

    Trades without a price are left out; prices rank by event time, sequence
    number (NULL first) and price. Volume sums the known sizes, NULL if none.
    """
    return _ohlc(trades, K)


def ohlc_bars(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """OHLC bars of ``minutes`` per instrument-day, aligned to the UTC clock.

    A bar is ``[bar_start, bar_start + minutes)``; empty intervals get no row.
    """
    with_bar = trades.withColumn("bar_start", bucket_start("event_tm", minutes * MICROS_PER_MINUTE))
    return _ohlc(with_bar, [*K, "bar_start"])


def vwap_daily(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price per instrument-day over priced trades with a size above 0."""
    sized = trades.where(F.col("trade_pr").isNotNull() & (F.col("trade_size") > 0))
    return (sized.groupBy(*K)
            .agg(F.sum("trade_size").alias("volume"),
                 F.sum(F.col("trade_pr") * F.col("trade_size")).alias("_notional"))
            .select(*K, "volume", (F.col("_notional").cast("double") / F.col("volume")).alias("vwap")))


def spread_stats_daily(quotes: DataFrame) -> DataFrame:
    """Bid-ask spread statistics per instrument-day over two-sided quotes.

    Crossed quotes count with their negative spread and are also counted apart.
    """
    two_sided = quotes.where(F.col("bid_pr").isNotNull() & F.col("ask_pr").isNotNull())
    spread = F.col("ask_pr") - F.col("bid_pr")
    return two_sided.groupBy(*K).agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.avg(spread.cast("double")).alias("avg_spread"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        F.count_if(F.col("bid_pr") > F.col("ask_pr")).alias("crossed_count"),
    )


def quote_trade_ratio(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Quote and trade row counts per instrument-day and their ratio.

    Both sides are pre-aggregated to one row per instrument-day before the full
    outer join, so the join never sees raw rows.
    """
    q = quotes.groupBy(*K).agg(F.count(F.lit(1)).alias("quote_rows"))
    t = trades.groupBy(*K).agg(F.count(F.lit(1)).alias("trade_rows"))
    both = q.join(t, K, "full")
    qn = F.coalesce(F.col("quote_rows"), F.lit(0)).cast("bigint")
    tn = F.coalesce(F.col("trade_rows"), F.lit(0)).cast("bigint")
    return both.select(*K, qn.alias("quote_rows"), tn.alias("trade_rows"),
                       F.when(tn != 0, qn.cast("double") / tn).alias("ratio"))


def top_symbols_by_volume(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols of each session with the greatest share volume, all exchanges summed.

    Symbols whose sizes are all unknown that day have no volume and are left out.
    """
    vol = (trades.where(F.col("trade_size").isNotNull())
           .groupBy("trade_dt", "symbol").agg(F.sum("trade_size").alias("volume")))
    order = Window.partitionBy("trade_dt").orderBy(F.col("volume").desc(), F.col("symbol"))
    ranked = vol.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("trade_dt", F.col("rank").cast("int"), "symbol", "volume")


def exchange_trade_share(trades: DataFrame) -> DataFrame:
    """Each exchange's share of a symbol's trades per session."""
    counts = trades.groupBy(*K).agg(F.count(F.lit(1)).alias("trade_count"))
    per_symbol = Window.partitionBy("trade_dt", "symbol")
    return counts.select(*K, "trade_count",
                         (F.col("trade_count") / F.sum("trade_count").over(per_symbol)).alias("share"))


def intraday_trade_profile(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """Each symbol's trades by UTC time-of-day slice (``HH:MM``) across all sessions."""
    counts = (trades.withColumn("bucket", time_of_day_label("event_tm", minutes))
              .groupBy("symbol", "bucket").agg(F.count(F.lit(1)).alias("trade_count")))
    per_symbol = Window.partitionBy("symbol")
    return counts.select("symbol", "bucket", "trade_count",
                         (F.col("trade_count") / F.sum("trade_count").over(per_symbol)).alias("share"))


def arrival_latency_quantiles(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Delivery latency (arrival minus event time, ms) percentiles per exchange and session."""
    cols = ["trade_dt", "exchange", "event_tm", "arrival_tm"]
    rows = trades.select(*cols).unionByName(quotes.select(*cols)).where(F.col("arrival_tm").isNotNull())
    latency = ((F.unix_micros("arrival_tm") - F.unix_micros("event_tm")) / F.lit(1000.0))
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("trade_dt", "exchange")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("trade_dt", "exchange", "rows",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Median and 90th percentile trade size per instrument-day over known sizes."""
    sized = trades.where(F.col("trade_size").isNotNull())
    q = F.percentile_approx("trade_size", [0.5, 0.9], QUANTILE_ACCURACY)
    return (sized.groupBy(*K).agg(F.count(F.lit(1)).alias("sized_rows"), q.alias("_q"))
            .select(*K, "sized_rows", F.col("_q")[0].cast("bigint").alias("median_size"),
                    F.col("_q")[1].cast("bigint").alias("p90_size")))


def approx_distinct_symbols_daily(quotes: DataFrame) -> DataFrame:
    """Quote rows and an estimate of distinct symbols per exchange and session."""
    return (quotes.groupBy("trade_dt", "exchange")
            .agg(F.count(F.lit(1)).alias("quote_rows"),
                 F.approx_count_distinct("symbol", DISTINCT_RSD).alias("_n"))
            .select("trade_dt", "exchange", "quote_rows",
                    F.greatest(F.col("_n"), F.lit(1)).cast("bigint").alias("symbols")))
