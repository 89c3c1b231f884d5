"""Reading the trade, quote and status tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticktape.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder ``<name>.parquet``) of a data folder."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_store(spark: SparkSession, root: str, schema: StructType,
               dates: Iterable[date] | None = None, date_col: str = "trade_dt") -> DataFrame:
    """Read a store partitioned by ``date_col`` with its declared schema.

    With ``dates``, the filter on the partition column prunes every other session's
    folder at planning time, so only those sessions are listed and read.
    """
    df = spark.read.schema(schema).parquet(root)
    if dates is not None:
        df = df.where(F.col(date_col).isin(list(dates)))
    return df.select(*schema.fieldNames())
