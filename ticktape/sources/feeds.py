"""Raw feed lines, from a line table or from delivered text files.

A delivered feed is a set of text files with one event per line. Reading them
gives ``(file_name, line_no, value)``. Line numbers are computed without sending
a file through one task: each split of a file is numbered locally, and the line
counts of the earlier splits of the same file are added to it (a prefix sum over
a table with one row per split).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.sources.stores import read_table


def read_feed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Feed lines stored as a table ``(file_name, line_no, value)``."""
    return read_table(spark, data_dir, name)


def read_feed_files(spark: SparkSession, paths: str | Sequence[str],
                    with_line_numbers: bool = True) -> DataFrame:
    """Feed lines of text files: ``(file_name, line_no, value)``.

    Lines end at ``\\n`` only, so a stray carriage return stays inside its line.
    Without ``with_line_numbers`` the ``line_no`` column is NULL and no shuffle runs.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths))
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value")))
    if not with_line_numbers:
        return raw.select("file_name", F.lit(None).cast("bigint").alias("line_no"), "value")

    # Rows of one split are read in file order inside one task, so their
    # increasing ids rank them. A split is identified by (file, block start).
    in_block = Window.partitionBy("file_name", "_block").orderBy("_pos")
    numbered = raw.withColumn("_n", F.row_number().over(in_block))
    blocks = (raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(
                  F.sum("_lines").over(Window.partitionBy("file_name").orderBy("_block")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .select("file_name", "_block", "_before"))
    return (numbered.join(blocks, ["file_name", "_block"])
            .select("file_name", (F.col("_before") + F.col("_n")).cast("bigint").alias("line_no"), "value"))
