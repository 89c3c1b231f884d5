"""Quote-side operators: prevailing quote of a trade, national best bid and offer,
and the moving average of quote midpoints.

All as-of lookups use ``carry_last``, which splits every instrument timeline into
time buckets, so the busiest instrument is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktape.operators.timeseries import (
    DEFAULT_BUCKET_US,
    DEFAULT_CARRY_BUCKET_US,
    DEFAULT_WINDOW_US,
    carry_last,
    moving_sum_count,
)
from ticktape.schemas import INSTRUMENT_DAY

K = INSTRUMENT_DAY

# A quote's position in its symbol-day.
POSITION = ["event_tm", "event_seq_nb"]
_BUCKET = "_q_bucket"


def _bucket(bucket_us: int):
    return F.floor(F.unix_micros("event_tm") / F.lit(bucket_us)).cast("bigint")


def trades_with_prevailing_quote(trades: DataFrame, quotes: DataFrame,
                                 bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """Each trade with the last quote of its instrument-day at or before its time.

    Quotes rank by event time, sequence number, bid and ask (NULL first), and sort
    before trades at the same instant. One-sided quotes count as they are; the
    quote columns are NULL when no quote precedes the trade.
    """
    quote_rows = quotes.select(
        *K, "event_tm", F.col("event_seq_nb").alias("_q_seq"),
        F.col("bid_pr").alias("_q_bid"), F.col("ask_pr").alias("_q_ask"),
        F.struct(F.col("event_tm").alias("quote_tm"), "bid_pr", "ask_pr").alias("_quote"),
        F.lit(0).alias("_role"))
    trade_rows = trades.select(
        *K, "event_tm", "event_seq_nb", "trade_pr", "trade_size", F.lit(1).alias("_role"))
    timeline = quote_rows.unionByName(trade_rows, allowMissingColumns=True)
    order = [F.col("event_tm"), F.col("_role"), F.col("_q_seq"), F.col("_q_bid"), F.col("_q_ask")]
    carried = carry_last(timeline, K, _bucket(bucket_us), order, {"_quote": "_prevailing"})
    return (carried.where(F.col("_role") == 1)
            .select(*K, "event_tm", "event_seq_nb", "trade_pr", "trade_size",
                    F.col("_prevailing.quote_tm").alias("quote_tm"),
                    F.col("_prevailing.bid_pr").alias("bid_pr"),
                    F.col("_prevailing.ask_pr").alias("ask_pr")))


def execution_quality_daily(trades: DataFrame, quotes: DataFrame, later_us: int = 5 * 60_000_000,
                            bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """Per instrument-day: mean effective spread, realized spread and price impact of its trades.

    A trade's side tells whether it printed above or below the midpoint of the last two-sided quote. The effective
    spread is twice its distance from that midpoint, the realized one that from the midpoint ``later_us`` later,
    and the impact is the difference. Trades without a price or a midpoint don't count.

    Trades of one time and price are one row with a count. Each asks for the midpoint twice, now and later, as two
    positions of the same timeline, so both answers come from one as-of pass.
    """
    quote_rows = (quotes.where(F.col("bid_pr").isNotNull() & F.col("ask_pr").isNotNull())
                  .select(*K, "event_tm", F.col("event_seq_nb").alias("_q_seq"), F.col("bid_pr").alias("_q_bid"), F.col("ask_pr").alias("_q_ask"),
                          (F.col("bid_pr") + F.col("ask_pr")).alias("_both"), F.lit(0).alias("_role")))
    prints = trades.where(F.col("trade_pr").isNotNull()).groupBy(*K, "event_tm", "trade_pr").agg(F.count("*").alias("_n"))
    probes = (prints.withColumnRenamed("event_tm", "_at").withColumn("_later", F.explode(F.array(F.lit(0), F.lit(later_us))))
              .withColumn("event_tm", F.timestamp_micros(F.unix_micros("_at") + F.col("_later"))).withColumn("_role", F.lit(1)))
    order = [F.col("event_tm"), F.col("_role"), F.col("_q_seq"), F.col("_q_bid"), F.col("_q_ask")]
    carried = carry_last(quote_rows.unionByName(probes, allowMissingColumns=True), K, _bucket(bucket_us), order, {"_both": "_twice_mid"})
    at = (carried.where(F.col("_role") == 1).groupBy(*K, "_at", "trade_pr", "_n")
          .agg(F.max(F.when(F.col("_later") == 0, F.col("_twice_mid"))).alias("_now"),
               F.max(F.when(F.col("_later") != 0, F.col("_twice_mid"))).alias("_then"))
          .where(F.col("_now").isNotNull()))
    twice = F.col("trade_pr") * 2
    side = F.when(twice > F.col("_now"), 1).when(twice < F.col("_now"), -1).otherwise(0)

    def mean(difference) -> Column:
        total = F.sum((side * F.col("_n")).cast("decimal(12, 0)") * difference.cast("decimal(20, 6)"))
        return total.cast("double") / F.sum("_n")

    return at.groupBy(*K).agg(F.sum("_n").alias("trade_count"), mean(twice - F.col("_now")).alias("avg_effective_spread"),
                              mean(twice - F.col("_then")).alias("avg_realized_spread"),
                              mean(F.col("_then") - F.col("_now")).alias("avg_price_impact"))


def _with_states(quotes: DataFrame, others: DataFrame | None, order: list[str], bucket_us: int) -> tuple[DataFrame, list[Column]]:
    """Quotes (``_role`` 0) and ``others`` of a symbol-day on one timeline, and each exchange's latest state there.

    A state is the greatest ``bid`` and least ``ask`` of the exchange's tied quotes at their position, and its ``tm``.
    Each exchange has a column of its own, so that one running window finds all of them and no row is repeated
    per exchange. The names of exchanges are few, and a first pass over that column lists them.
    """
    exchanges = sorted(r.exchange for r in quotes.select("exchange").distinct().collect())
    tied = Window.partitionBy("trade_dt", "symbol", _BUCKET, "exchange", *POSITION)
    state = F.struct(F.max("bid_pr").over(tied).alias("bid"), F.min("ask_pr").over(tied).alias("ask"), F.col("event_tm").alias("tm"))
    # dealt out by bucket once, for this window and the running one
    dealt = quotes.withColumn(_BUCKET, _bucket(bucket_us)).repartition("trade_dt", "symbol", _BUCKET)
    rows = dealt.withColumn("_state", state).withColumn("_role", F.lit(0))
    if others is not None:
        rows = rows.unionByName(others.withColumn(_BUCKET, _bucket(bucket_us)).withColumn("_role", F.lit(1)), allowMissingColumns=True)
    own = {f"_own_{i}": F.when((F.col("_role") == 0) & (F.col("exchange") == e), F.col("_state")) for i, e in enumerate(exchanges)}
    found = carry_last(rows.select("*", *[value.alias(name) for name, value in own.items()]), ["trade_dt", "symbol"], F.col(_BUCKET), [F.col(c) for c in order],
                       {name: f"_latest_{i}" for i, name in enumerate(own)}, include_ties=True)
    return found, [F.col(f"_latest_{i}") for i in range(len(exchanges))]


def _best(states: list[Column], pick: str, of) -> Column:
    """The greatest or least value over the exchanges' states; NULLs don't count."""
    return of(F.array(*[s[pick] for s in states])) if states else F.lit(None)


def trades_with_nbbo(trades: DataFrame, quotes: DataFrame, bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """Each trade with the best bid and offer across exchanges prevailing at its time.

    Every exchange's latest quote at or before the trade's time counts (its tied
    quotes at that position together). ``through`` is ``above_offer`` when the
    trade printed above the best offer, ``below_bid`` when below the best bid,
    else NULL.
    """
    rows, states = _with_states(quotes.select(*K, "event_tm", "event_seq_nb", "bid_pr", "ask_pr"),
                                trades.select(*K, "event_tm", "event_seq_nb", "trade_pr"), ["event_tm", "_role"], bucket_us)
    joined = rows.where(F.col("_role") == 1).withColumns({"nbb_pr": _best(states, "bid", F.array_max), "nbo_pr": _best(states, "ask", F.array_min)})
    through = (F.when(F.col("trade_pr") > F.col("nbo_pr"), F.lit("above_offer"))
               .when(F.col("trade_pr") < F.col("nbb_pr"), F.lit("below_bid")))
    return joined.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr",
                         "nbb_pr", "nbo_pr", through.alias("through"))


def trade_throughs_daily(trades: DataFrame, quotes: DataFrame,
                         bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """Per instrument-day: trades, those printed outside the best bid and offer, and their share.

    Only trades with a price and a best bid or offer at their time can be judged;
    ``judged`` counts them and ``share`` is ``throughs / judged`` (NULL when none).
    """
    flagged = trades_with_nbbo(trades, quotes, bucket_us)
    judged = F.col("trade_pr").isNotNull() & (F.col("nbb_pr").isNotNull() | F.col("nbo_pr").isNotNull())
    counts = flagged.groupBy(*K).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(judged).alias("judged"),
        F.count_if(F.col("through").isNotNull()).alias("throughs"))
    return counts.select(*K, "trades", "judged", "throughs",
                         F.when(F.col("judged") > 0, F.col("throughs") / F.col("judged")).alias("share"))


def quote_gap_stats(quotes: DataFrame, long_gap_us: int = 5 * 60_000_000,
                    bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """Per instrument-day: quote count, longest time between consecutive quotes, long gaps.

    Consecutive means next in (event time, sequence number, bid, ask) order, NULL
    first; repeated quotes are 0 apart. A long gap exceeds ``long_gap_us``, a sign
    of a frozen feed.
    """
    rows = quotes.select(*K, "event_tm", "event_seq_nb", "bid_pr", "ask_pr").withColumn("_tm", F.col("event_tm"))
    order = [F.col("event_tm"), F.col("event_seq_nb"), F.col("bid_pr"), F.col("ask_pr")]
    prev = carry_last(rows, K, _bucket(bucket_us), order, {"_tm": "_prev_tm"}, include_current=False)
    gap = F.unix_micros("event_tm") - F.unix_micros("_prev_tm")
    return (prev.groupBy(*K)
            .agg(F.count(F.lit(1)).alias("quote_count"), F.max(gap).alias("max_gap_us"),
                 F.count_if(gap > long_gap_us).alias("long_gaps")))


def quote_venue_staleness(quotes: DataFrame, bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """Each quote with how many exchanges have quoted its symbol-day so far, and the oldest of them.

    At the quote's position (event time, sequence number, NULL first), every
    exchange of the symbol-day that has quoted by then has a latest update;
    ``venues`` counts them and ``max_stale_us`` is the quote's time minus the
    oldest of those updates, so a large value flags a venue whose prices are stale.
    """
    rows, states = _with_states(quotes.select(*K, "event_tm", "event_seq_nb", "bid_pr", "ask_pr"), None, POSITION, bucket_us)
    times = F.filter(F.array(*[s["tm"] for s in states]), F.isnotnull)
    return rows.select("trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", F.size(times).cast("long").alias("venues"),
                       (F.unix_micros("event_tm") - F.unix_micros(F.array_min(times))).alias("max_stale_us"))


def nbbo(quotes: DataFrame, bucket_us: int = DEFAULT_CARRY_BUCKET_US) -> DataFrame:
    """Each quote with the best bid and offer across all exchanges of its symbol-day.

    A position is (event_tm, event_seq_nb), NULL sequence first. Each exchange's
    state at a position is set by its quotes at its latest position not after it;
    tied quotes at that position all count, and a quote without a bid withdraws
    the exchange's bid. The best bid is the greatest bid over all exchange
    states, the best offer the least offer.

    All exchanges of a symbol-day are followed in one running window per time bucket. Quotes are shuffled
    once, and their number never grows with that of the exchanges.
    """
    rows, states = _with_states(quotes.select(*K, "event_tm", "event_seq_nb", "bid_pr", "ask_pr"), None, POSITION, bucket_us)
    return rows.select("trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", "bid_pr", "ask_pr",
                       _best(states, "bid", F.array_max).alias("nbb_pr"), _best(states, "ask", F.array_min).alias("nbo_pr"))


def quote_mid_moving_avg(quotes: DataFrame, window_us: int = DEFAULT_WINDOW_US,
                         bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Each two-sided quote's midpoint and the 30-minute mean of midpoints of its instrument-day.

    The mean sums ``bid + ask`` exactly as decimals and halves once at the end.
    """
    two_sided = quotes.where(F.col("bid_pr").isNotNull() & F.col("ask_pr").isNotNull())
    summed = moving_sum_count(two_sided, K, "event_tm", F.col("bid_pr") + F.col("ask_pr"),
                              window_us, bucket_us)
    return summed.select(*K, "event_tm", "event_seq_nb",
                         ((F.col("bid_pr") + F.col("ask_pr")).cast("double") / 2).alias("mid_pr"),
                         (F.col("_mov_sum").cast("double") / (F.col("_mov_count") * 2)).alias("mov_avg_mid"))
