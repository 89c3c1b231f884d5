"""Reading corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.workspace import new_run_dir

#: Bits of the filter that keeps rows out of joins on ids; its size bounds what is sent to each task.
FILTER_BITS = 1 << 23
#: Settings while a table is written. Python workers get small batches, so long texts don't add up in memory.
#: Shuffle files go when the table is there, as later steps read the table.
WRITE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
                  "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    What follows then reads files instead of recomputing, also after an executor is lost,
    and Spark knows the table's real size when it picks a join.
    """
    return _written(df, new_run_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under ``WRITE_SETTINGS`` and read it back; the session's own settings hold again afterwards."""
    spark = df.sparkSession
    before = {name: spark.conf.get(name, None) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_in_turn(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``stored`` for steps that each need only the table of the step before.

    It removes the table before the one just written, and at the end the last.
    """
    made: list[str] = []

    def remove_first() -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(df: DataFrame) -> DataFrame:
        made.append(new_run_dir(spark, name))
        table = _written(df, made[-1])
        if len(made) > 1:
            remove_first()
        return table

    try:
        yield store
    finally:
        while made:
            remove_first()


def release_memory() -> None:
    """Give free memory back to the system, as Spark keeps Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of a task in groups of at most ``rows``; releases memory after the last."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    release_memory()


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased, NULL as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _told_by_bits(df: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``df`` whose id may be in column ``id`` of ``ids`` (``left_semi``), or can't be (``left_anti``).

    It looks up one hashed bit, so most rows of a large table are told apart where they are
    read. With very many ids more rows may be among them, which an exact join has to sort out.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = (ids.select(F.shiftright(place, 6).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
             .groupBy("_word").agg(F.bit_or("bit").alias("_bits")))  # at most FILTER_BITS / 64 rows
    at = F.pmod(F.xxhash64(df[id_col]), F.lit(FILTER_BITS))
    is_set = F.call_function("shiftright", F.col("_bits"), (at % 64).cast("int")).bitwiseAND(1) == 1
    return df.join(F.broadcast(words), (F.shiftright(at, 6) == F.col("_word")) & is_set, how)


def rows_with_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id is in column ``id`` of ``ids``; only few others are shuffled."""
    wanted = ids.select(F.col("id").alias("_wanted"))
    return _told_by_bits(df, id_col, ids, "left_semi").join(wanted, F.col(id_col) == F.col("_wanted"), "left_semi")


def rows_without_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id is NULL or not in column ``id`` of ``ids``; only few of them are shuffled."""
    unwanted = ids.select(F.col("id").alias("_unwanted"))
    doubtful = _told_by_bits(df, id_col, ids, "left_semi").join(unwanted, F.col(id_col) == F.col("_unwanted"), "left_anti")
    return _told_by_bits(df, id_col, ids, "left_anti").unionByName(doubtful)
