"""Latest outcome of each job run date, from the insert-only job status table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktape.functions.timecols import MICROS_PER_DAY
from ticktape.operators.timeseries import carry_last

# A job id is the job name, a five-digit run number and the run date YYYYMMDD.
RUN_SUFFIX_LENGTH = 13
RUN_DATE_LENGTH = 8
# Status texts that mean a run succeeded: a prefix, and one exact legacy value.
SUCCESS_PREFIX = "Successful"
SUCCESS_LEGACY = "SUCCESS"


def job_latest_status(job_tracker: DataFrame) -> DataFrame:
    """One row per (job_name, run_date): its number of rows and its latest status.

    The latest row has the greatest update time, ties going to the greatest status
    text in binary order. A run succeeded when that status starts with
    ``Successful`` or equals ``SUCCESS``.
    """
    name = F.expr(f"substring(job_id, 1, length(job_id) - {RUN_SUFFIX_LENGTH})")
    run_date = F.expr(f"substring(job_id, length(job_id) - {RUN_DATE_LENGTH - 1})")
    runs = job_tracker.select(
        name.alias("job_name"),
        F.try_to_timestamp(run_date, F.lit("yyyyMMdd")).cast("date").alias("run_date"),
        "job_status", "update_time")
    latest = F.max_by(F.struct("job_status", "update_time"), F.struct("update_time", "job_status"))
    status = F.col("_latest.job_status")
    return (runs.groupBy("job_name", "run_date")
            .agg(F.count(F.lit(1)).alias("runs"), latest.alias("_latest"))
            .select("job_name", "run_date", "runs", status.alias("job_status"),
                    F.col("_latest.update_time").alias("update_time"),
                    (status.startswith(SUCCESS_PREFIX) | (status == SUCCESS_LEGACY)).alias("succeeded")))


def load_audit_history(audits: DataFrame, run_suffix_length: int = 13) -> DataFrame:
    """Every ingestion run with the change of its counts from the latest earlier run of the job that has one.

    A job's name is its id without the run number and date. Runs are ordered by time, then id. The history of a
    busy job is split by month, so it is never one task's.
    """
    counts = {"quote_rows": "quote_change", "trade_rows": "trade_change", "bad_rows": "bad_change"}
    name = F.substring("job_id", F.lit(1), F.greatest(F.length("job_id") - run_suffix_length, F.lit(0)))
    month = F.floor(F.unix_micros("update_time") / F.lit(30 * MICROS_PER_DAY)).cast("bigint")
    before = carry_last(audits.withColumn("job_name", name), ["job_name"], month, [F.col("update_time"), F.col("job_id")],
                        {c: f"_{c}" for c in counts}, include_current=False)
    return before.select("job_id", "job_name", "job_status", "update_time", *counts,
                         *[(F.col(c) - F.col(f"_{c}")).alias(change) for c, change in counts.items()])
