"""Jobs for events that the nightly run leaves behind: late ones, and those in misspelt lines.

``backfill_late_events`` adds late events to the stores of their sessions and reports again what they
affect. ``recover_rejected_lines`` repairs rejected feed lines and keeps what stays rejected.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.operators.recovery import classify_repaired
from ticktape.plans import eod, ingest, report
from ticktape.schemas import QUOTE_SCHEMA, TRADE_SCHEMA
from ticktape.sources.stores import read_store


def missing_copies(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``delivered`` that ``stored`` lacks, as often as it lacks them.

    Rows are equal if all columns are, NULLs included. Only stored rows that equal a delivered one are
    counted, so a small delivery doesn't shuffle large sessions.
    """
    columns = delivered.columns
    wanted = delivered.groupBy(*columns).agg(F.count("*").alias("_wanted"))

    def same(left: DataFrame, right: DataFrame):
        match = F.lit(True)
        for c in columns:
            match = match & left[c].eqNullSafe(right[c])
        return match

    asked = delivered.distinct()
    held = (stored.join(asked, same(stored, asked), "left_semi").groupBy(*columns).agg(F.count("*").alias("_held"))
            .select(*[F.col(c).alias(f"_{c}") for c in columns], "_held"))
    match = F.lit(True)
    for c in columns:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    lacking = F.col("_wanted") - F.coalesce("_held", F.lit(0))
    return (wanted.join(held, match, "left").where(lacking > 0)
            .select(*columns, F.explode(F.sequence(F.lit(1), lacking.cast("int"))).alias("_copy")).drop("_copy"))


def backfill_late_events(spark: SparkSession, events: DataFrame, trades_root: str, quotes_root: str, report_root: str,
                         before: date) -> list[date]:
    """Add the late events of sessions before ``before`` to existing stores and replace the reports they affect.

    Rows are only ever added, as new files of their own session, so stored files stay as they are. A session
    then holds each row as often as it did or as it was delivered late, whichever is more; a rerun adds
    nothing. A late trade also affects the report of the next calendar day, which moves against its
    close. Returns the sessions reported again.
    """
    affected: set[date] = set()
    for late, root, schema, reach in ((eod.typed_trades(events), trades_root, TRADE_SCHEMA, (0, 1)),
                                      (eod.typed_quotes(events), quotes_root, QUOTE_SCHEMA, (0,))):
        late = late.where(F.col("trade_dt") < before)
        sessions = [r.trade_dt for r in late.select("trade_dt").distinct().collect()]  # at most one for each day
        if not sessions:
            continue
        affected |= {d + timedelta(days=n) for d in sessions for n in reach}
        added = missing_copies(late, read_store(spark, root, schema, sessions))
        added.hint("rebalance", "trade_dt").write.mode("append").partitionBy("trade_dt").parquet(root)
    report.report_sessions(spark, trades_root, quotes_root, report_root, affected)
    return sorted(affected)


def split_by_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classified ``lines`` that the end-of-day load takes for their own date, and all others.

    The rows are counted before they are filtered. Spark keeps a filter above such a count; otherwise it moves
    the filter below the decoding of the lines and decodes each line again for every mention of a field.
    """
    counted = lines.observe("classified_lines", F.count("*").alias("lines"))
    fine = F.col("partition").isin("Q", "T") & eod.loadable()
    return counted.where(fine), counted.where(~fine)


def recover_rejected_lines(spark: SparkSession, csv_lines: DataFrame | None, json_lines: DataFrame | None,
                           rejected_path: str, recovered_path: str, quarantine_path: str) -> None:
    """Store the events of rejected lines that load once repaired, and the lines that stay rejected.

    A line is rejected if it is no event, or if the end-of-day load would not take its event even for its own
    date. The feeds are read once, into ``rejected_path``; recovered events go to ``recovered_path`` with the
    origin of their line, and lines that stay rejected to ``quarantine_path``.
    """
    _, rejected = split_by_load(ingest.classified_lines(csv_lines, json_lines))
    rejected.select(*ingest.ORIGIN_COLUMNS).write.mode("overwrite").parquet(rejected_path)
    recovered, still_rejected = split_by_load(classify_repaired(spark.read.parquet(rejected_path)))
    (recovered.select("feed", "file_name", "line_no", "rec_type", *eod.typed_columns())
     .write.mode("overwrite").parquet(recovered_path))
    still_rejected.select(*ingest.ORIGIN_COLUMNS).write.mode("overwrite").parquet(quarantine_path)
