"""Report jobs: the quote/trade report over stores, written per session, and its CSV export.

``report_sessions`` reads only the requested sessions of the quote store and those
sessions plus their previous calendar days of the trade store (partition pruning
on ``trade_dt``), computes the report and replaces exactly those sessions' report
folders. A session without quotes is replaced by an empty folder, so a rerun
never leaves stale rows behind.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.operators.market import quote_trade_report
from ticktape.schemas import QUOTE_SCHEMA, REPORT_SCHEMA, TRADE_SCHEMA
from ticktape.sinks import replace_partitions, write_headerless_csv
from ticktape.sources.stores import read_store


def report_for_sessions(spark: SparkSession, trades_root: str, quotes_root: str,
                        dates: Iterable[date]) -> DataFrame:
    """The report of the given sessions, reading only the store folders it needs."""
    dates = sorted(set(dates))
    needed_trade_days = sorted(set(dates) | {d - timedelta(days=1) for d in dates})
    trades = read_store(spark, trades_root, TRADE_SCHEMA, needed_trade_days)
    quotes = read_store(spark, quotes_root, QUOTE_SCHEMA, dates)
    return quote_trade_report(quotes, trades)


def report_from_tables(quotes: DataFrame, trades: DataFrame, dates: Iterable[date]) -> DataFrame:
    """The report of the given sessions from unpartitioned trade and quote tables.

    Only the sessions' quotes and the sessions' and previous calendar days' trades
    are read: the date filters reach the Parquet scans as pushed filters.
    """
    dates = sorted(set(dates))
    trade_days = sorted(set(dates) | {d - timedelta(days=1) for d in dates})
    return quote_trade_report(quotes.where(F.col("trade_dt").isin(dates)),
                              trades.where(F.col("trade_dt").isin(trade_days)))


def report_sessions(spark: SparkSession, trades_root: str, quotes_root: str, report_root: str,
                    dates: Iterable[date]) -> None:
    """Compute and store the report of the given sessions, replacing only their folders."""
    dates = sorted(set(dates))
    report = report_for_sessions(spark, trades_root, quotes_root, dates)
    replace_partitions(report, report_root, "trade_dt", dates)


def read_report(spark: SparkSession, report_root: str, dates: Iterable[date] | None = None) -> DataFrame:
    """Stored report rows, optionally only some sessions."""
    return read_store(spark, report_root, REPORT_SCHEMA, dates)


def export_report_csv(report: DataFrame, path: str) -> None:
    """Replace ``path`` with the report as headerless CSV, 13 fields per line in report order."""
    write_headerless_csv(report.select(*REPORT_SCHEMA.fieldNames()), path)
