"""Continuous feed ingestion: normalize feed files as they land.

Each landing folder is a file source: a new file is picked up once, whole, in the
micro-batch after it appears. The events go to a Parquet file sink partitioned by
class. The checkpoint records which files were read and the sink's log records
which batches were committed, so a stopped and restarted query neither loses nor
repeats a line; repeated lines inside or across files stay separate rows, as in
the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticktape.operators.normalize import normalize_csv, normalize_json


def feed_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``landing_dir``, one row per line (``value``)."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def feed_event_stream(spark: SparkSession, csv_landing: str | None, json_landing: str | None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Common events of CSV and JSON files landing in their folders, as one stream."""
    parts = []
    if csv_landing:
        parts.append(normalize_csv(feed_line_stream(spark, csv_landing, max_files_per_trigger)))
    if json_landing:
        parts.append(normalize_json(feed_line_stream(spark, json_landing, max_files_per_trigger)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_feed_ingestion(spark: SparkSession, csv_landing: str | None, json_landing: str | None,
                         events_path: str, checkpoint: str, available_now: bool = True,
                         processing_time: str = "1 minute") -> StreamingQuery:
    """Start appending the events of landing feed files to ``events_path``, by class.

    With ``available_now`` the query processes every file present and stops, which
    suits scheduled runs; otherwise it keeps polling at ``processing_time``.
    """
    writer = (feed_event_stream(spark, csv_landing, json_landing).writeStream
              .format("parquet").partitionBy("partition")
              .option("path", events_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
