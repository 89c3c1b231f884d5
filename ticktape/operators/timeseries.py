"""Time-series operators over instrument timelines, split in time so no key is one task.

A hot instrument can hold a large share of a day's rows, and a window partitioned
only by the instrument would sort all of them in one task. Both operators here
therefore partition by the instrument *and* a time bucket, and bring in what a
bucket needs from earlier buckets explicitly:

* ``moving_sum_count`` needs the trailing ``window`` before each row. With buckets
  at least as wide as the window, that lies in the row's own bucket or the one
  before, so rows near a bucket's end are copied into the next bucket as context.
  Sums use two growing frames (everything up to now, minus everything up to
  ``window`` ago), which Spark computes in one pass, instead of a sliding frame
  that is re-aggregated whenever it moves. Decimal sums keep the difference exact.
* ``carry_last`` finds, for every row, the last non-null value of some columns at
  or before it (an as-of lookup). Each bucket is scanned on its own, and the value
  a bucket inherits comes from a small table with one row per (key, bucket): a
  parallel prefix scan. Rows, not pairs of rows, flow through every step, and the
  full rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktape.functions.timecols import MICROS_PER_MINUTE

# The report's trailing window, the time buckets of trailing sums (at least the
# window), and the finer buckets of as-of carries, which have no such bound.
DEFAULT_WINDOW_US = 30 * MICROS_PER_MINUTE
DEFAULT_BUCKET_US = 60 * MICROS_PER_MINUTE
DEFAULT_CARRY_BUCKET_US = 15 * MICROS_PER_MINUTE

_US = "_tt_us"
_BUCKET = "_tt_bucket"
_CONTEXT = "_tt_context"


def with_time_bucket(df: DataFrame, time_col: str, bucket_us: int) -> DataFrame:
    """Add the row's epoch microseconds and bucket index as helper columns."""
    us = F.unix_micros(F.col(time_col))
    return df.withColumn(_US, us).withColumn(_BUCKET, F.floor(us / F.lit(bucket_us)).cast("bigint"))


def moving_sum_count(df: DataFrame, keys: Sequence[str], time_col: str, value: Column,
                     window_us: int = DEFAULT_WINDOW_US, bucket_us: int = DEFAULT_BUCKET_US,
                     sum_name: str = "_mov_sum", count_name: str = "_mov_count") -> DataFrame:
    """Sum and count of the non-null ``value`` over ``[t - window, t]`` within ``keys``.

    Both ends of the frame are included, as are rows at the same instant and
    repeated rows. Returns ``df`` with ``sum_name`` and ``count_name`` added.
    """
    if bucket_us < window_us:
        raise ValueError("bucket_us must be at least window_us")
    keys = list(keys)
    base = with_time_bucket(df.withColumn("_tt_value", value), time_col, bucket_us)
    # Rows within `window` of their bucket's end also serve the next bucket.
    next_start = (F.col(_BUCKET) + 1) * F.lit(bucket_us)
    serves_next = F.col("_tt_value").isNotNull() & (F.col(_US) >= next_start - F.lit(window_us))
    uses = F.when(serves_next, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = (base.withColumn(_CONTEXT, F.explode(uses))
            .withColumn(_BUCKET, F.col(_BUCKET) + F.col(_CONTEXT).cast("bigint")))
    ordered = Window.partitionBy(*keys, _BUCKET).orderBy(_US)
    upto_now = ordered.rangeBetween(Window.unboundedPreceding, 0)
    before_window = ordered.rangeBetween(Window.unboundedPreceding, -(window_us + 1))
    total = F.sum("_tt_value").over(upto_now) - F.coalesce(F.sum("_tt_value").over(before_window), F.lit(0))
    count = F.count("_tt_value").over(upto_now) - F.coalesce(F.count("_tt_value").over(before_window), F.lit(0))
    return (rows.withColumn(sum_name, total).withColumn(count_name, count)
            .where(~F.col(_CONTEXT))
            .drop("_tt_value", _US, _BUCKET, _CONTEXT))


def moving_mean(df: DataFrame, keys: Sequence[str], time_col: str, value: str, out: str,
                window_us: int = DEFAULT_WINDOW_US, bucket_us: int = DEFAULT_BUCKET_US,
                divisor: float = 1.0) -> DataFrame:
    """Mean of the non-null ``value`` over ``[t - window, t]`` within ``keys``, as a double.

    The sum is exact (decimal values stay decimal) and is divided by the count
    (times ``divisor``) only at the end. NULL when the frame holds no value.
    """
    summed = moving_sum_count(df, keys, time_col, F.col(value), window_us, bucket_us)
    mean = F.try_divide(F.col("_mov_sum").cast("double"), F.col("_mov_count") * F.lit(divisor))
    return summed.withColumn(out, F.when(F.col("_mov_count") > 0, mean)).drop("_mov_sum", "_mov_count")


def carry_last(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
               values: dict[str, str], attach: DataFrame | None = None,
               include_current: bool = True, include_ties: bool = False) -> DataFrame:
    """For every row, the last non-null of each source column at or before it within ``keys``.

    ``order`` lists the value columns that rank a key's rows, ascending with NULL
    first; ties in all of them must not matter. A row sees the rows ranked before
    it and, with ``include_current``, itself; with ``include_ties`` also all rows of its own rank. ``bucket`` is a non-decreasing
    function of that ranking (a time bucket) that splits each key's timeline.
    ``values`` maps each source column to the name of its carried result.

    ``attach``, a table with at most one row per key, adds its other columns to
    every row of its key. It is joined to the small per-bucket table, so the
    rows of ``df`` meet it without another shuffle of their own.
    """
    keys = list(keys)
    rows = df.withColumn(_BUCKET, bucket)
    part = [*keys, _BUCKET]
    in_bucket = Window.partitionBy(*part).orderBy(*[o.asc_nulls_first() for o in order])
    in_bucket = (in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow) if include_ties
                 else in_bucket.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    # Structs compare field by field with NULL first, like the window's order.
    rank = F.struct(*order)

    scanned = rows.select("*", *[
        F.last(F.col(src), ignorenulls=True).over(in_bucket).alias(f"_tt_own_{i}")
        for i, src in enumerate(values)])

    # The small per-bucket table: each bucket's last value of every column, read
    # from the rows that carry one, and every bucket that holds rows at all. Both
    # come from the input, not from the scan above: rows that carry no value
    # (constant NULLs) drop out of the first at planning time, and the second is a
    # partial aggregate of a few columns, so the full rows are shuffled only once.
    carries = F.lit(False)
    for src in values:
        carries = carries | F.col(src).isNotNull()
    last_in_bucket = rows.where(carries).groupBy(*part).agg(*[
        F.max_by(F.col(src), F.when(F.col(src).isNotNull(), rank)).alias(f"_tt_last_{i}")
        for i, src in enumerate(values)]).withColumn("_tt_kind", F.lit(1))
    buckets = rows.select(*part).distinct().withColumn("_tt_kind", F.lit(0))
    # Value inherited from earlier buckets: a prefix scan over that small table. A
    # bucket's own key row sorts before its values, so it sees earlier buckets only.
    earlier = (Window.partitionBy(*keys).orderBy(_BUCKET, "_tt_kind")
               .rowsBetween(Window.unboundedPreceding, -1))
    inherited = (buckets.unionByName(last_in_bucket, allowMissingColumns=True)
                 .select(*part, "_tt_kind", *[
                     F.last(F.col(f"_tt_last_{i}"), ignorenulls=True).over(earlier).alias(f"_tt_in_{i}")
                     for i in range(len(values))])
                 .where(F.col("_tt_kind") == 0).drop("_tt_kind"))
    extra: list[str] = []
    if attach is not None:
        extra = [c for c in attach.columns if c not in keys]
        inherited = inherited.join(attach, keys, "left")

    joined = scanned.join(inherited, part, "left")
    return joined.select(*df.columns, *[
        F.coalesce(F.col(f"_tt_own_{i}"), F.col(f"_tt_in_{i}")).alias(dst)
        for i, dst in enumerate(values.values())], *extra)
