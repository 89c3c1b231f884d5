"""Writers: class- and date-partitioned Parquet datasets, the audit table and CSV export.

Partition replacement follows one rule everywhere: a run replaces exactly the
partitions it was asked for and leaves every other partition's files alone.
Spark's dynamic overwrite replaces only partitions that receive rows, so a
requested partition that comes out empty is replaced through its own path with
an empty file.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType


def partition_path(root: str, column: str, value: date | str) -> str:
    """Folder of one partition value, in Spark's ``column=value`` layout."""
    return f"{root.rstrip('/')}/{column}={value}"


def write_partitioned(df: DataFrame, root: str, column: str, gather: bool = True) -> None:
    """Replace the whole dataset at ``root`` with ``df``, split into folders by ``column``.

    With ``gather`` the rows of one folder are brought together first, and large folders split, for few, even files.
    That costs a shuffle, which a column of a few values doesn't need: each task then writes a file per value.
    """
    (df.hint("rebalance", column) if gather else df).write.mode("overwrite").partitionBy(column).parquet(root)


def replace_partitions(df: DataFrame, root: str, column: str, values: Iterable) -> list:
    """Replace the partitions ``values`` of the dataset at ``root`` with the rows of ``df``.

    Rows of ``df`` outside ``values`` are not written. Other partitions survive.
    A value with no rows gets an empty partition, so stale rows never outlive a
    rerun. Returns the values written empty.
    """
    empty = replace_partition_keys(df, root, [column], [(v,) for v in values])
    return [k[0] for k in empty]


def replace_partition_keys(df: DataFrame, root: str, columns: list[str], keys: Iterable[tuple],
                           replace_empty: bool = True) -> list[tuple]:
    """Replace the partitions ``keys`` (tuples of ``columns`` values) at ``root`` with ``df``'s rows.

    The keys are a caller's list (sessions, or sessions by instrument bucket), so the
    set of written keys observed during the write is bounded by it. Keys without
    rows are written as empty partitions unless ``replace_empty`` is off, for
    callers that know such partitions cannot exist yet.
    """
    keys = [tuple(k) for k in keys]
    if not keys:
        return []
    key_text = F.concat_ws("/", *[F.col(c).cast("string") for c in columns])
    texts = ["/".join(str(v) for v in k) for k in keys]
    seen = Observation("written_partitions")
    rows = df.where(key_text.isin(texts)).observe(seen, F.collect_set(key_text).alias("keys"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(root))
    written = set(seen.get.get("keys") or [])
    empty = [k for k, t in zip(keys, texts) if t not in written]
    for k in empty if replace_empty else []:
        path = "/".join([root.rstrip("/"), *[f"{c}={v}" for c, v in zip(columns, k)]])
        df.drop(*columns).limit(0).write.mode("overwrite").parquet(path)
    return empty


def append_rows(df: DataFrame, root: str) -> None:
    """Append ``df`` to an insert-only Parquet table, keeping earlier rows."""
    df.write.mode("append").parquet(root)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV text without a header.

    Values are written as they are: no quoting, no trimming, NULL as an empty
    field, timestamps in UTC with six fractional digits and dates as YYYY-MM-DD.
    """
    def text(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            micros = F.unix_micros(value)
            seconds = F.floor(micros / 1_000_000)
            clock = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
            value = F.concat(F.substring(clock.cast("string"), 1, 19), F.lit("."),
                             F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))
        return F.coalesce(value.cast("string"), F.lit(""))

    df.select(F.concat_ws(",", *[text(f) for f in df.schema]).alias("value")).write.mode("overwrite").text(path)
