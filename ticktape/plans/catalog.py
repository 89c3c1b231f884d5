"""Runnable jobs over a data folder, one function per job, each ``(spark, data_dir, **params)``.

``data_dir`` holds the tables ``feed_csv``, ``feed_json``, ``trades``, ``quotes``
and ``job_tracker`` as Parquet. Jobs that write do so under a new folder of their
own in the session's shared checkpoint folder (see ``ticktape.workspace``), and
return what they wrote, read back, so the result shows the stored state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.operators import market, quality, quotes as quote_ops, revisions, summaries
from ticktape.operators.normalize import normalize_csv, normalize_json
from ticktape.operators.status import job_latest_status as latest_status
from ticktape.operators.status import load_audit_history as audit_history
from ticktape.plans import eod, ingest, late, report
from ticktape.plans.nightly import nightly_run
from ticktape.schemas import (
    COMMON_EVENT_SCHEMA,
    LOAD_AUDIT_SCHEMA,
    QUOTE_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    TRADE_SCHEMA,
)
from ticktape.sinks import replace_partitions, write_partitioned
from ticktape.sources.stores import read_store, read_table
from ticktape.workspace import new_run_dir

NEXT_SESSION = date(2026, 5, 29)
LAST_STORED_SESSION = date(2026, 5, 28)
DEFAULT_JOB_ID = "Data_Ingestion0000120260529"


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def _q(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_csv"), read_table(spark, data_dir, "feed_json")


def _dates(dates: Sequence[date] | None, default: date) -> list[date]:
    return list(dates) if dates else [default]


class _Run:
    """Folder layout of one job run."""

    def __init__(self, spark: SparkSession, job: str):
        self.root = new_run_dir(spark, job)
        self.events = f"{self.root}/events"
        self.audit = f"{self.root}/load_audit"
        self.quarantine = f"{self.root}/quarantine"
        self.eod = eod.EodPaths(f"{self.root}/eod/trades", f"{self.root}/eod/quotes", f"{self.root}/eod/rejects")
        self.trades = f"{self.root}/store/trades"
        self.quotes = f"{self.root}/store/quotes"
        self.report = f"{self.root}/report"
        self.export = f"{self.root}/export"
        self.out = f"{self.root}/out"
        self.status = f"{self.root}/job_status"


def _ingest_and_load(spark: SparkSession, data_dir: str, run: _Run, dates: list[date],
                     job_id: str = DEFAULT_JOB_ID) -> None:
    csv_lines, json_lines = _feeds(spark, data_dir)
    ingest.ingest_feeds(spark, csv_lines, json_lines, run.events, run.audit, job_id)
    eod.eod_load(ingest.read_events(spark, run.events, ["Q", "T"]), dates, run.eod)


def _seed_stores(spark: SparkSession, data_dir: str, run: _Run) -> None:
    """Initial load of the date-partitioned stores from the data folder's tables."""
    write_partitioned(_t(spark, data_dir), run.trades, "trade_dt")
    write_partitioned(_q(spark, data_dir), run.quotes, "trade_dt")


# Ingestion ---------------------------------------------------------------------------

def ingest_feeds(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID) -> DataFrame:
    """Normalize both feeds into stored common events (by class) and audit the load."""
    run = _Run(spark, "ingest")
    csv_lines, json_lines = _feeds(spark, data_dir)
    ingest.ingest_feeds(spark, csv_lines, json_lines, run.events, run.audit, job_id)
    return spark.read.schema(COMMON_EVENT_SCHEMA).parquet(run.events)


def ingest_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the CSV feed alone and store its events by class."""
    run = _Run(spark, "ingest-csv")
    write_partitioned(normalize_csv(read_table(spark, data_dir, "feed_csv")), run.events, "partition", gather=False)
    return spark.read.schema(COMMON_EVENT_SCHEMA).parquet(run.events)


def ingest_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the JSON feed alone and store its events by class."""
    run = _Run(spark, "ingest-json")
    write_partitioned(normalize_json(read_table(spark, data_dir, "feed_json")), run.events, "partition", gather=False)
    return spark.read.schema(COMMON_EVENT_SCHEMA).parquet(run.events)


def load_audit(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID) -> DataFrame:
    """Run ingestion once and return its load audit row."""
    run = _Run(spark, "load-audit")
    csv_lines, json_lines = _feeds(spark, data_dir)
    ingest.ingest_feeds(spark, csv_lines, json_lines, run.events, run.audit, job_id)
    return spark.read.schema(LOAD_AUDIT_SCHEMA).parquet(run.audit).where(F.col("job_id") == job_id)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID) -> DataFrame:
    """Ingest the feeds, store the bad lines' origin and text beside the events, return them."""
    run = _Run(spark, "quarantine")
    csv_lines, json_lines = _feeds(spark, data_dir)
    ingest.ingest_feeds(spark, csv_lines, json_lines, run.events, run.audit, job_id)
    ingest.stored_bad_lines(spark, run.events).write.mode("overwrite").parquet(run.quarantine)
    return spark.read.parquet(run.quarantine)


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered feed file, its lines by outcome."""
    return ingest.feed_file_summary(*_feeds(spark, data_dir))


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed line texts delivered more than once."""
    return ingest.resent_lines(*_feeds(spark, data_dir))


def job_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest outcome of each job and run date."""
    return latest_status(read_table(spark, data_dir, "job_tracker"))


def load_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ingestion runs with the change in counts from the previous run of the same job."""
    return audit_history(read_table(spark, data_dir, "load_audits"))


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected lines with misspelt types, dates or times; store and return their events."""
    run = _Run(spark, "recover")
    late.recover_rejected_lines(spark, *_feeds(spark, data_dir), f"{run.root}/rejected", run.out, run.quarantine)
    return spark.read.parquet(run.out)


# End-of-day load and merge ---------------------------------------------------------------

def eod_load_trades(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Ingest the feeds, load the requested sessions and return the stored typed trades."""
    dates = _dates(dates, NEXT_SESSION)
    run = _Run(spark, "eod-load")
    _ingest_and_load(spark, data_dir, run, dates)
    return read_store(spark, run.eod.trades, TRADE_SCHEMA, dates)


def eod_load_quotes(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Ingest the feeds, load the requested sessions and return the stored typed quotes."""
    dates = _dates(dates, NEXT_SESSION)
    run = _Run(spark, "eod-load")
    _ingest_and_load(spark, data_dir, run, dates)
    return read_store(spark, run.eod.quotes, QUOTE_SCHEMA, dates)


def eod_load_rejects(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Ingest the feeds, load the requested sessions and return the stored rejects."""
    dates = _dates(dates, NEXT_SESSION)
    run = _Run(spark, "eod-load")
    _ingest_and_load(spark, data_dir, run, dates)
    return spark.read.parquet(run.eod.rejects)


def _merge(spark: SparkSession, data_dir: str, kind: str, dates: Sequence[date] | None) -> DataFrame:
    dates = _dates(dates, NEXT_SESSION)
    run = _Run(spark, f"merge-{kind}")
    _seed_stores(spark, data_dir, run)
    _ingest_and_load(spark, data_dir, run, dates)
    root, loaded, schema = ((run.trades, run.eod.trades, TRADE_SCHEMA) if kind == "trades"
                            else (run.quotes, run.eod.quotes, QUOTE_SCHEMA))
    eod.merge_sessions(spark, loaded, root, kind, dates)
    return read_store(spark, root, schema)


def merge_day_into_trades(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Upsert freshly loaded sessions into the trade store and return the whole store."""
    return _merge(spark, data_dir, "trades", dates)


def merge_day_into_quotes(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Upsert freshly loaded sessions into the quote store and return the whole store."""
    return _merge(spark, data_dir, "quotes", dates)


def backfill_late_events(spark: SparkSession, data_dir: str, trade_date: date = NEXT_SESSION) -> DataFrame:
    """Add late events to the stores of their sessions; return the reports that were issued again."""
    run = _Run(spark, "backfill")
    _seed_stores(spark, data_dir, run)
    ingest.write_events(ingest.events_with_bad_text(*_feeds(spark, data_dir)), run.events)
    sessions = late.backfill_late_events(spark, ingest.read_events(spark, run.events, ["Q", "T"]), run.trades, run.quotes,
                                         run.report, trade_date)
    if not sessions:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return report.read_report(spark, run.report, sessions)


# Store quality -----------------------------------------------------------------------

def latest_trade_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the trades reduced to the latest version of each sequence number."""
    run = _Run(spark, "latest-versions")
    write_partitioned(quality.latest_trade_versions(_t(spark, data_dir)), run.out, "trade_dt")
    return read_store(spark, run.out, TRADE_SCHEMA)


def trade_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade sequence numbers stored in several versions."""
    return quality.trade_restatements(_t(spark, data_dir))


def duplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows stored more than once."""
    return quality.duplicate_trades(_t(spark, data_dir))


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the quotes without exact repeats."""
    run = _Run(spark, "distinct-quotes")
    write_partitioned(quality.distinct_quotes(_q(spark, data_dir)), run.out, "trade_dt")
    return read_store(spark, run.out, QUOTE_SCHEMA)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events that arrived after their session's date."""
    return quality.late_arrivals(_t(spark, data_dir), _q(spark, data_dir))


def event_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events whose event time falls on another date than their session."""
    return quality.event_date_mismatch(_t(spark, data_dir), _q(spark, data_dir))


def crossed_or_locked_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose bid is at or above their offer."""
    return quality.crossed_or_locked_quotes(_q(spark, data_dir))


# Session summaries ---------------------------------------------------------------------

def ohlc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close, count and volume per instrument-day."""
    return summaries.ohlc_daily(_t(spark, data_dir))


def ohlc_bars_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-minute OHLC bars per instrument-day."""
    return summaries.ohlc_bars(_t(spark, data_dir), 30)


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per instrument-day."""
    return summaries.vwap_daily(_t(spark, data_dir))


def spread_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted spread statistics per instrument-day."""
    return summaries.spread_stats_daily(_q(spark, data_dir))


def quote_trade_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote and trade activity per instrument-day."""
    return summaries.quote_trade_ratio(_q(spark, data_dir), _t(spark, data_dir))


def top_symbols_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most traded symbols by share volume in each session."""
    return summaries.top_symbols_by_volume(_t(spark, data_dir), k)


def exchange_trade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each symbol's trades split across exchanges per session."""
    return summaries.exchange_trade_share(_t(spark, data_dir))


def intraday_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's trades by 30-minute time-of-day slice across sessions."""
    return summaries.intraday_trade_profile(_t(spark, data_dir), 30)


def arrival_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery latency percentiles per exchange and session."""
    return summaries.arrival_latency_quantiles(_t(spark, data_dir), _q(spark, data_dir))


def approx_distinct_symbols_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct quoted symbols per exchange and session."""
    return summaries.approx_distinct_symbols_daily(_q(spark, data_dir))


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile trade size per instrument-day."""
    return summaries.trade_size_quantiles(_t(spark, data_dir))


# Closes and returns ------------------------------------------------------------------------

def prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument-day close, keyed by the next calendar day."""
    return market.prior_close(_t(spark, data_dir))


def prior_session_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quoted instrument-day, the close of the latest earlier session with one."""
    return market.prior_session_close(_t(spark, data_dir), _q(spark, data_dir))


def close_to_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-to-session returns from consecutive closes."""
    return market.close_to_close_returns(_t(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The largest close-to-close moves of each session."""
    return market.top_movers(market.close_to_close_returns(_t(spark, data_dir)), k)


# Time series and as-of joins ----------------------------------------------------------------

def trade_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with its instrument's 30-minute moving average price."""
    return market.trade_moving_avg(_t(spark, data_dir)).select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "mov_avg_pr")


def quotes_with_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with the latest trade price and its moving average."""
    return market.quotes_with_last_trade(_q(spark, data_dir), _t(spark, data_dir))


def quote_price_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote's bid and ask movement against the previous calendar day's close."""
    trades = _t(spark, data_dir)
    return market.quote_price_movement(_q(spark, data_dir), market.prior_close(trades))


def trades_with_prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with the latest quote at or before it."""
    return quote_ops.trades_with_prevailing_quote(_t(spark, data_dir), _q(spark, data_dir))


def nbbo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with the best bid and offer across exchanges."""
    return quote_ops.nbbo(_q(spark, data_dir))


def trades_with_nbbo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with the cross-exchange best bid and offer at its time, flagging trade-throughs."""
    return quote_ops.trades_with_nbbo(_t(spark, data_dir), _q(spark, data_dir))


def trade_throughs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument-day, how many trades printed outside the best bid and offer."""
    return quote_ops.trade_throughs_daily(_t(spark, data_dir), _q(spark, data_dir))


def quote_venue_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with the number of exchanges quoting its symbol so far and the stalest of them."""
    return quote_ops.quote_venue_staleness(_q(spark, data_dir))


def quote_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument-day, the longest pause between quotes and the number of long pauses."""
    return quote_ops.quote_gap_stats(_q(spark, data_dir))


def quote_mid_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-sided quote's midpoint and its 30-minute moving average."""
    return quote_ops.quote_mid_moving_avg(_q(spark, data_dir))


def execution_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument-day, the mean effective spread, realized spread and price impact of its trades."""
    return quote_ops.execution_quality_daily(_t(spark, data_dir), _q(spark, data_dir))


# Reports ---------------------------------------------------------------------------------

def quote_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over all sessions, stored by session and read back."""
    run = _Run(spark, "report")
    rep = market.quote_trade_report(_q(spark, data_dir), _t(spark, data_dir))
    (rep.hint("rebalance", "trade_dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_dt").parquet(run.report))
    return report.read_report(spark, run.report)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose reported values changed after their session's first report."""
    return revisions.report_revisions(_q(spark, data_dir), _t(spark, data_dir))


def instrument_report(spark: SparkSession, data_dir: str, symbol: str = "SYMH",
                      exchange: str = "NYSE") -> DataFrame:
    """The report of one instrument across all sessions.

    The instrument filter is applied to both stores before anything else, so it
    reaches the Parquet scans and other instruments are never read.
    """
    def one(df: DataFrame) -> DataFrame:
        return df.where((F.col("symbol") == symbol) & (F.col("exchange") == exchange))

    return market.quote_trade_report(one(_q(spark, data_dir)), one(_t(spark, data_dir)))


def quote_trade_report_day(spark: SparkSession, data_dir: str,
                           trade_date: date = LAST_STORED_SESSION) -> DataFrame:
    """The daily report job: one session's report written to its own folder.

    Reads only that session's quotes and the session's and previous calendar
    day's trades, and replaces only that session's report folder.
    """
    run = _Run(spark, "report-day")
    rep = report.report_from_tables(_q(spark, data_dir), _t(spark, data_dir), [trade_date])
    replace_partitions(rep, run.report, "trade_dt", [trade_date])
    return report.read_report(spark, run.report, [trade_date])


def quote_trade_report_prior_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with movements against the latest earlier session's close."""
    run = _Run(spark, "report-prior-session")
    trades, quotes = _t(spark, data_dir), _q(spark, data_dir)
    closes = market.prior_session_close(trades, quotes)
    rep = market.quote_trade_report(quotes, trades, closes=closes)
    (rep.hint("rebalance", "trade_dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_dt").parquet(run.report))
    return report.read_report(spark, run.report)


def export_report_csv(spark: SparkSession, data_dir: str, trade_date: date = LAST_STORED_SESSION) -> DataFrame:
    """Export one session's report as headerless CSV and return its lines split at commas."""
    run = _Run(spark, "export")
    rep = report.report_from_tables(_q(spark, data_dir), _t(spark, data_dir), [trade_date])
    report.export_report_csv(rep, run.export)
    fields = F.split(F.col("value"), ",", -1)
    return spark.read.text(run.export).select(
        *[F.get(fields, i).alias(name) for i, name in enumerate(REPORT_COLUMNS)])


def daily_run(spark: SparkSession, data_dir: str, trade_date: date = NEXT_SESSION,
              job_id: str = DEFAULT_JOB_ID) -> DataFrame:
    """The nightly run: ingest and audit, quarantine, load, merge into the stores, report.

    Returns the stored report of ``trade_date``.
    """
    run = _Run(spark, "daily-run")
    _seed_stores(spark, data_dir, run)
    csv_lines, json_lines = _feeds(spark, data_dir)
    nightly_run(spark, csv_lines, json_lines, trade_date, job_id, run)
    return report.read_report(spark, run.report, [trade_date])


# Operator-level entry points ------------------------------------------------------------
# Each runs one building block of the jobs above over a data folder's whole tables.

def scan_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both feeds with their origin: feed, file_name, line_no, value."""
    csv_lines, json_lines = _feeds(spark, data_dir)
    return (csv_lines.select(F.lit("csv").alias("feed"), "file_name", "line_no", "value")
            .unionByName(json_lines.select(F.lit("json").alias("feed"), "file_name", "line_no", "value")))


def scan_trades_day(spark: SparkSession, data_dir: str, trade_date: date = LAST_STORED_SESSION) -> DataFrame:
    """Trades of one session."""
    return _t(spark, data_dir).where(F.col("trade_dt") == trade_date)


def scan_trades_prior_day(spark: SparkSession, data_dir: str, trade_date: date = LAST_STORED_SESSION) -> DataFrame:
    """Trades of the calendar day before a session."""
    return _t(spark, data_dir).where(F.col("trade_dt") == trade_date - timedelta(days=1))


def scan_quotes_day(spark: SparkSession, data_dir: str, trade_date: date = LAST_STORED_SESSION) -> DataFrame:
    """Quotes of one session."""
    return _q(spark, data_dir).where(F.col("trade_dt") == trade_date)


def write_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the common events of both feeds by class and read them back."""
    run = _Run(spark, "write-events")
    write_partitioned(conform_events(spark, data_dir), run.events, "partition", gather=False)
    return spark.read.schema(COMMON_EVENT_SCHEMA).parquet(run.events)


def write_report_day(spark: SparkSession, data_dir: str, trade_date: date = LAST_STORED_SESSION) -> DataFrame:
    """Replace one session's report folder and read it back."""
    return quote_trade_report_day(spark, data_dir, trade_date)


def export_csv(spark: SparkSession, data_dir: str, trade_date: date = LAST_STORED_SESSION) -> DataFrame:
    """Export one session's report as headerless CSV and read the lines back split at commas."""
    return export_report_csv(spark, data_dir, trade_date)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the data folder's tables as temporary views and count their rows with SQL."""
    for name in ("feed_csv", "feed_json", "trades", "quotes", "job_tracker"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(
        "SELECT 'feed_csv' AS view_name, count(*) AS rows FROM feed_csv UNION ALL "
        "SELECT 'feed_json', count(*) FROM feed_json UNION ALL "
        "SELECT 'trades', count(*) FROM trades UNION ALL "
        "SELECT 'quotes', count(*) FROM quotes UNION ALL "
        "SELECT 'job_tracker', count(*) FROM job_tracker")


def _csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_csv(read_table(spark, data_dir, "feed_csv"))


def _json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_json(read_table(spark, data_dir, "feed_json"))


def normalize_csv_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common events of the CSV quote lines."""
    return _csv_events(spark, data_dir).where(F.col("partition") == "Q")


def normalize_csv_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common events of the CSV trade lines."""
    return _csv_events(spark, data_dir).where(F.col("partition") == "T")


def normalize_json_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common events of the JSON quote lines."""
    return _json_events(spark, data_dir).where(F.col("partition") == "Q")


def normalize_json_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common events of the JSON trade lines."""
    return _json_events(spark, data_dir).where(F.col("partition") == "T")


def route_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bad records of both feeds: partition B and 14 NULLs each."""
    return conform_events(spark, data_dir).where(F.col("partition") == "B")


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as one relation of 15-column common events."""
    return _csv_events(spark, data_dir).unionByName(_json_events(spark, data_dir))


def project_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade columns the report reads."""
    return _t(spark, data_dir).select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr")


def project_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote columns the report reads."""
    return _q(spark, data_dir).select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
                                      "bid_pr", "bid_size", "ask_pr", "ask_size")


def union_quotes_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and averaged trades as one 12-column timeline, tagged Q and T."""
    return market.quote_trade_timeline(_q(spark, data_dir), _t(spark, data_dir))


def carry_last_trade_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline with the last trade price at or before every row."""
    return market.carried_timeline(_q(spark, data_dir), _t(spark, data_dir)).drop("last_mov_avg_pr")


def carry_last_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline with the last trade moving average at or before every row."""
    return market.carried_timeline(_q(spark, data_dir), _t(spark, data_dir)).drop("last_trade_pr")


def filter_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote rows of the carried timeline, without trade rows and helper columns."""
    return quotes_with_last_trade(spark, data_dir)


def asof_quote_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward as-of join of quotes to the latest trade values of their instrument-day."""
    return quotes_with_last_trade(spark, data_dir)


def join_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with the close of the previous calendar day of their instrument."""
    quotes = project_quotes(spark, data_dir)
    return quotes.join(market.prior_close(_t(spark, data_dir)), ["trade_dt", "symbol", "exchange"], "left")


def price_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask movement of every quote against the previous calendar day's close."""
    return quote_price_movement(spark, data_dir)


def eod_load(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """Ingest the feeds, load the requested sessions and return stored quotes and trades, tagged."""
    dates = _dates(dates, NEXT_SESSION)
    run = _Run(spark, "eod-load")
    _ingest_and_load(spark, data_dir, run, dates)
    trades = read_store(spark, run.eod.trades, TRADE_SCHEMA, dates).withColumn("rec_type", F.lit("T"))
    quotes = read_store(spark, run.eod.quotes, QUOTE_SCHEMA, dates).withColumn("rec_type", F.lit("Q"))
    return quotes.unionByName(trades, allowMissingColumns=True).select(
        *QUOTE_SCHEMA.fieldNames(), "trade_pr", "execution_id", "trade_size", "rec_type")
