"""Column expressions shared by the operators: text parsing and UTC time arithmetic.

Every helper returns a ``Column`` built from built-in Spark functions, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from ticktape.functions.parsing import (
    ISO_DATE_PATTERN,
    ISO_INSTANT_PATTERN,
    parse_instant,
    parse_iso_date,
    placeholder_to_null,
    to_long,
    to_price,
)
from ticktape.functions.timecols import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    bucket_index,
    bucket_start,
    time_of_day_label,
    utc_date,
)

__all__ = [
    "ISO_DATE_PATTERN",
    "ISO_INSTANT_PATTERN",
    "MICROS_PER_DAY",
    "MICROS_PER_MINUTE",
    "bucket_index",
    "bucket_start",
    "parse_instant",
    "parse_iso_date",
    "placeholder_to_null",
    "time_of_day_label",
    "to_long",
    "to_price",
    "utc_date",
]
