"""UTC time arithmetic on microseconds since the epoch.

Dates, buckets and clock labels are computed from ``unix_micros`` so that results
never depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket_index(ts: Column | str, width_us: int) -> Column:
    """Index of the ``width_us``-wide slice of the epoch that holds the instant."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(width_us)).cast("bigint")


def bucket_start(ts: Column | str, width_us: int) -> Column:
    """Start instant of the ``width_us``-wide slice (aligned to the epoch, so UTC)."""
    return F.timestamp_micros(bucket_index(ts, width_us) * F.lit(width_us))


def time_of_day_label(ts: Column | str, width_minutes: int) -> Column:
    """``HH:MM`` start of the slice of the UTC time of day that holds the instant."""
    minute_of_day = F.floor(
        F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_MINUTE)
    ).cast("int")
    start = minute_of_day - F.pmod(minute_of_day, F.lit(width_minutes))
    return F.format_string("%02d:%02d", (start / 60).cast("int"), F.pmod(start, F.lit(60)))
