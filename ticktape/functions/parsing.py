"""Typing of feed text: dates, instants, prices and counts.

The feeds carry every value as text. The end-of-day load accepts a row only when
its date and event time have a strict form, and types the remaining columns
leniently: anything that does not parse becomes NULL instead of failing the job.
``try_cast`` alone is too lenient (it reads ``2024`` as a date and a bare time as
today), so each parse is guarded by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticktape.schemas import PRICE

# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# YYYY-MM-DD, a space or 'T', HH:MM:SS, an optional 1-6 digit fraction and an
# optional 'Z' or +HH:MM / -HH:MM offset. No offset means UTC.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """Date of a strict ``YYYY-MM-DD`` text, else NULL (also for impossible dates)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_instant(c: Column | str) -> Column:
    """Instant of a strict ISO timestamp text, else NULL.

    Text without an offset is read as UTC whatever the session time zone is, by
    appending ``Z`` before the cast.
    """
    c = _col(c)
    zoned = F.when(c.rlike(_ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def placeholder_to_null(c: Column | str) -> Column:
    """NULL for the placeholders ``-`` and ``NA`` that feed normalization writes."""
    c = _col(c)
    return F.when(~c.isin("-", "NA"), c)


def to_price(c: Column | str) -> Column:
    """``decimal(18,6)`` of a numeric text; NULL for placeholders, blanks and junk."""
    return _col(c).try_cast(PRICE)


def to_long(c: Column | str) -> Column:
    """``bigint`` of an integral text; NULL otherwise (``100.0`` included)."""
    return _col(c).try_cast("bigint")
