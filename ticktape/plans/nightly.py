"""The nightly run: ingest and audit the feeds, set bad data aside, load the new session
into the stores and report it.

Steps run in order and the run stops at the first failure. Ingestion records its
own outcome in the load audit table; the later steps record theirs in the job
status table (``job_id, job_status, update_time``) and raise. Each step replaces
only what it owns for the session, so rerunning the same date gives the same
outputs.
"""

from __future__ import annotations

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.plans import eod, ingest, report
from ticktape.schemas import JOB_TRACKER_SCHEMA
from ticktape.sinks import append_rows

EOD_JOB = "EOD_Load"
EOD_SUCCESS = "Successful EOD Load."
EOD_FAILURE = "Failed EOD Load."


class NightlyLayout(Protocol):
    """Folders the nightly run reads and writes."""

    events: str
    audit: str
    quarantine: str
    eod: eod.EodPaths
    trades: str
    quotes: str
    report: str
    status: str


def status_row(spark: SparkSession, job_id: str, status: str) -> DataFrame:
    """One job status row stamped with the time it is written."""
    return (spark.createDataFrame([(job_id, status, None)], JOB_TRACKER_SCHEMA)
            .withColumn("update_time", F.current_timestamp()))


def eod_job_id(ingest_job_id: str, run_suffix_length: int = 13) -> str:
    """The end-of-day job id sharing the run number and date of an ingestion id."""
    return EOD_JOB + ingest_job_id[-run_suffix_length:]


def nightly_run(spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame, trade_date: date,
                job_id: str, layout: NightlyLayout) -> None:
    """Run every nightly step for ``trade_date``; raise at the first failure."""
    ingest.ingest_feeds(spark, csv_lines, json_lines, layout.events, layout.audit, job_id)
    load_id = eod_job_id(job_id)
    try:
        ingest.stored_bad_lines(spark, layout.events).write.mode("overwrite").parquet(layout.quarantine)
        events = ingest.read_events(spark, layout.events, ["Q", "T"])
        eod.eod_load(events, [trade_date], layout.eod)
        eod.merge_sessions(spark, layout.eod.trades, layout.trades, "trades", [trade_date])
        eod.merge_sessions(spark, layout.eod.quotes, layout.quotes, "quotes", [trade_date])
        report.report_sessions(spark, layout.trades, layout.quotes, layout.report, [trade_date])
    except Exception:
        append_rows(status_row(spark, load_id, EOD_FAILURE), layout.status)
        raise
    append_rows(status_row(spark, load_id, EOD_SUCCESS), layout.status)
