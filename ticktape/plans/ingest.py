"""Ingestion: raw feed lines to stored common events, audited, with bad lines kept.

``ingest_feeds`` is the nightly ingestion job. It normalizes every CSV and JSON line
in one scan per format, writes the events split by class (Q, T, B) in one write,
and appends one status row to the load audit table with the numbers of quote,
trade and bad rows, counted by observation during that same write. A failed load
appends a failure row with NULL counts and raises.

Bad records keep their origin (feed, file, line number) and text in extra columns
of the ``B`` folder only, so quarantining them later reads that small folder
instead of scanning and parsing the raw feeds again. Readers of the events use
the 15-column schema and never see these columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticktape.operators.normalize import classify_csv, classify_json
from ticktape.schemas import COMMON_EVENT_COLUMNS, COMMON_EVENT_SCHEMA, FEED_LINE_SCHEMA, LOAD_AUDIT_SCHEMA
from ticktape.sinks import append_rows, write_partitioned

SUCCESS_STATUS = "Successful Data Ingestion."
FAILURE_STATUS = "Failed Data Ingestion."


@dataclass(frozen=True)
class LoadCounts:
    quote_rows: int
    trade_rows: int
    bad_rows: int


def audit_row(spark: SparkSession, job_id: str, status: str, counts: LoadCounts | None) -> DataFrame:
    """One load audit row, stamped with the time it is written."""
    values = (counts.quote_rows, counts.trade_rows, counts.bad_rows) if counts else (None, None, None)
    return spark.createDataFrame(
        [(job_id, status, None, *values)], LOAD_AUDIT_SCHEMA
    ).withColumn("update_time", F.current_timestamp()).select(*LOAD_AUDIT_SCHEMA.fieldNames())


def write_events(events: DataFrame, events_path: str) -> LoadCounts:
    """Replace the event dataset with ``events`` split by class; returns the class counts."""
    counts = Observation("event_classes")
    observed = events.observe(
        counts,
        F.count_if(F.col("partition") == "Q").alias("quote_rows"),
        F.count_if(F.col("partition") == "T").alias("trade_rows"),
        F.count_if(F.col("partition") == "B").alias("bad_rows"),
    )
    write_partitioned(observed, events_path, "partition", gather=False)
    got = counts.get
    return LoadCounts(int(got["quote_rows"]), int(got["trade_rows"]), int(got["bad_rows"]))


def ingest_feeds(spark: SparkSession, csv_lines: DataFrame | None, json_lines: DataFrame | None,
                 events_path: str, audit_path: str, job_id: str) -> LoadCounts:
    """Normalize, store and audit one load of CSV and JSON feed lines.

    On success the audit row carries ``Successful Data Ingestion.`` and the counts;
    on any error it carries ``Failed Data Ingestion.`` and NULL counts, and the
    error is raised again after the row is written.
    """
    try:
        counts = write_events(events_with_bad_text(csv_lines, json_lines), events_path)
    except Exception:
        append_rows(audit_row(spark, job_id, FAILURE_STATUS, None), audit_path)
        raise
    append_rows(audit_row(spark, job_id, SUCCESS_STATUS, counts), audit_path)
    return counts


ORIGIN_COLUMNS = ["feed", "file_name", "line_no", "value"]
_ORIGIN = {c: f"bad_{c}" for c in ORIGIN_COLUMNS}


def events_with_bad_text(csv_lines: DataFrame | None, json_lines: DataFrame | None) -> DataFrame:
    """Common events of both feeds; bad records also carry their origin and text."""
    lines = classified_lines(csv_lines, json_lines)
    bad = F.col("partition") == "B"
    return lines.select(*COMMON_EVENT_COLUMNS,
                        *[F.when(bad, F.col(c)).alias(_ORIGIN[c]) for c in ORIGIN_COLUMNS])


def stored_bad_lines(spark: SparkSession, events_path: str) -> DataFrame:
    """Origin and text of the bad records of a stored ingestion, read from its ``B`` folder only."""
    schema = StructType(COMMON_EVENT_SCHEMA.fields + [
        StructField(_ORIGIN["feed"], StringType()),
        *[StructField(_ORIGIN[f.name], f.dataType) for f in FEED_LINE_SCHEMA.fields]])
    return (spark.read.schema(schema).parquet(events_path).where(F.col("partition") == "B")
            .select(*[F.col(_ORIGIN[c]).alias(c) for c in ORIGIN_COLUMNS]))


def read_events(spark: SparkSession, events_path: str, classes: list[str] | None = None) -> DataFrame:
    """Stored common events, optionally only some classes (pruned by folder)."""
    df = spark.read.schema(COMMON_EVENT_SCHEMA).parquet(events_path)
    if classes is not None:
        df = df.where(F.col("partition").isin(classes))
    return df


def classified_lines(csv_lines: DataFrame | None, json_lines: DataFrame | None) -> DataFrame:
    """Feed lines of both formats with their origin and event class.

    Columns: feed ('csv' or 'json'), file_name, line_no, value, then the 15 event columns.
    """
    parts = []
    for feed, lines, classify in (("csv", csv_lines, classify_csv), ("json", json_lines, classify_json)):
        if lines is not None:
            parts.append(classify(lines.select("file_name", "line_no", "value"))
                         .select(F.lit(feed).alias("feed"), "file_name", "line_no", "value",
                                 *COMMON_EVENT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_bad_lines(csv_lines: DataFrame | None, json_lines: DataFrame | None) -> DataFrame:
    """The text and origin of every feed line that normalization classes as bad."""
    return (classified_lines(csv_lines, json_lines).where(F.col("partition") == "B")
            .select("feed", "file_name", "line_no", "value"))


def feed_file_summary(csv_lines: DataFrame | None, json_lines: DataFrame | None) -> DataFrame:
    """Per delivered file: its lines, and how many became quotes, trades and bad records."""
    return (classified_lines(csv_lines, json_lines)
            .groupBy("feed", "file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("partition") == "Q").alias("quote_rows"),
                 F.count_if(F.col("partition") == "T").alias("trade_rows"),
                 F.count_if(F.col("partition") == "B").alias("bad_rows")))


def resent_lines(csv_lines: DataFrame | None, json_lines: DataFrame | None) -> DataFrame:
    """Non-empty line texts delivered more than once, with copies and distinct files.

    Comparison is exact. The distinct-file count is planned by Spark as two
    partial aggregations, so a line repeated everywhere is never one group's list.
    """
    parts = [x.select("file_name", "value") for x in (csv_lines, json_lines) if x is not None]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return (lines.where(F.col("value") != "")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"))
            .where(F.col("copies") > 1))
