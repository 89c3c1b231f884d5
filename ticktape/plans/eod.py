"""End-of-day load: typed trade and quote stores from the stored common events.

The load takes the Q and T events of ingestion and types the rows of the
requested sessions:

* a row loads when its ``trade_dt`` is a ``YYYY-MM-DD`` date among the requested
  sessions, its ``event_tm`` is a strict ISO timestamp (UTC unless an offset is
  given) and its symbol and exchange are non-empty;
* other typed columns never reject a row: values that do not parse, and the
  placeholders ``-`` and ``NA``, become NULL;
* every other Q or T row is a reject, kept as its 14 original strings. Late
  events of earlier sessions are rejects too, so one stray old record can never
  replace an already loaded session.

Loaded rows replace exactly the requested sessions of a store partitioned by
``trade_dt``; a requested session with no rows is replaced by an empty one, and
every other session's files stay untouched. Reruns give the same store.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.functions.parsing import parse_instant, parse_iso_date, placeholder_to_null, to_long, to_price
from ticktape.schemas import COMMON_EVENT_COLUMNS, QUOTE_SCHEMA, TRADE_SCHEMA
from ticktape.sinks import replace_partitions
from ticktape.sources.stores import read_store

REJECT_COLUMNS = [c for c in COMMON_EVENT_COLUMNS if c != "partition"]


def loadable(dates: Iterable[date] | None = None) -> Column:
    """Whether an event row can be typed into a requested session; by default into that of its own date."""
    wanted = F.lit(True) if dates is None else F.col("trade_dt").isin([d.isoformat() for d in dates])
    return (F.coalesce(wanted & parse_iso_date("trade_dt").isNotNull(), F.lit(False))
            & parse_instant("event_tm").isNotNull()
            & F.coalesce(F.length("symbol") > 0, F.lit(False))
            & F.coalesce(F.length("exchange") > 0, F.lit(False)))


def _typed_common() -> list[Column]:
    return [
        parse_iso_date("trade_dt").alias("trade_dt"),
        F.col("symbol"),
        F.col("exchange"),
        parse_instant("event_tm").alias("event_tm"),
        to_long(placeholder_to_null("event_seq_nb")).alias("event_seq_nb"),
        parse_instant("arrival_tm").alias("arrival_tm"),
    ]


def _typed_trade() -> list[Column]:
    return [
        to_price(placeholder_to_null("trade_pr")).alias("trade_pr"),
        placeholder_to_null("execution_id").alias("execution_id"),
        to_long(placeholder_to_null("trade_size")).alias("trade_size"),
    ]


def _typed_quote() -> list[Column]:
    return [
        to_price(placeholder_to_null("bid_pr")).alias("bid_pr"),
        to_long(placeholder_to_null("bid_size")).alias("bid_size"),
        to_price(placeholder_to_null("ask_pr")).alias("ask_pr"),
        to_long(placeholder_to_null("ask_size")).alias("ask_size"),
    ]


def typed_columns() -> list[Column]:
    """The columns of both stores, typed; those that an event's kind lacks hold placeholders and become NULL."""
    return [*_typed_common(), *_typed_trade(), *_typed_quote()]


def typed_trades(events: DataFrame, dates: Iterable[date] | None = None) -> DataFrame:
    """Trade events of the requested sessions (by default of all), typed to the trade store schema."""
    dates = None if dates is None else list(dates)
    return events.where((F.col("partition") == "T") & loadable(dates)).select(*_typed_common(), *_typed_trade())


def typed_quotes(events: DataFrame, dates: Iterable[date] | None = None) -> DataFrame:
    """Quote events of the requested sessions (by default of all), typed to the quote store schema.

    Crossed, locked and one-sided quotes load as they are.
    """
    dates = None if dates is None else list(dates)
    return events.where((F.col("partition") == "Q") & loadable(dates)).select(*_typed_common(), *_typed_quote())


def load_rejects(events: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Q and T events the load cannot type into a requested session, as their 14 strings."""
    dates = list(dates)
    return (events.where(F.col("partition").isin("Q", "T") & ~loadable(dates))
            .select(*REJECT_COLUMNS))


@dataclass(frozen=True)
class EodPaths:
    """Where one end-of-day load writes: the typed trades, typed quotes and rejects."""

    trades: str
    quotes: str
    rejects: str


def eod_load(events: DataFrame, dates: Iterable[date], paths: EodPaths) -> None:
    """Type the requested sessions, replace them in the load's stores, set rejects aside."""
    dates = list(dates)
    replace_partitions(typed_trades(events, dates), paths.trades, "trade_dt", dates)
    replace_partitions(typed_quotes(events, dates), paths.quotes, "trade_dt", dates)
    load_rejects(events, dates).write.mode("overwrite").parquet(paths.rejects)


def merge_sessions(spark: SparkSession, loaded_root: str, store_root: str, kind: str,
                   dates: Iterable[date]) -> None:
    """Upsert the requested sessions of a loaded dataset into a date-partitioned store.

    ``kind`` is ``trades`` or ``quotes``. Only the requested sessions' folders are
    read from the load (partition pruning) and replaced in the store.
    """
    dates = list(dates)
    schema = TRADE_SCHEMA if kind == "trades" else QUOTE_SCHEMA
    loaded = read_store(spark, loaded_root, schema, dates)
    replace_partitions(loaded, store_root, "trade_dt", dates)
