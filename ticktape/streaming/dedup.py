"""Exactly-once de-duplication of a trade stream.

Rows are compared on all nine trade columns, NULLs equal. The rows already passed
on are the query's state, saved with every checkpoint, and the Parquet file sink
commits each batch once, so a restarted query never emits a row twice. The state
holds one entry per distinct row; for long-running feeds use the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``) so it lives on disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticktape.schemas import TRADE_COLUMNS, TRADE_SCHEMA


def start_trade_dedup(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start passing the trades landing in ``source_dir`` to ``out_path`` without exact repeats."""
    reader = spark.readStream.schema(TRADE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    distinct = reader.load(source_dir).dropDuplicates(TRADE_COLUMNS)
    writer = (distinct.writeStream.format("parquet").partitionBy("trade_dt")
              .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
