"""Event time parsing and calendar fields.

``eventTime`` is ISO-8601 text: ``YYYY-MM-DDTHH:MM:SS`` with an optional
fraction and an optional ``Z`` or ``+hh:mm`` offset; no offset means UTC.
Anything else, impossible dates included, becomes a null time. Hours and
weekdays are derived from the epoch value, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(col: Column | str = "eventTime") -> Column:
    """Parsed instant (TIMESTAMP) or null for text that is not an ISO date-time."""
    s = _col(col)
    zoned = F.when(s.rlike(ZONE_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_PATTERN), F.try_to_timestamp(zoned)).cast("timestamp")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0..23 in UTC, null for a null time."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week in UTC with Monday = 0, null for a null time (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY)
    return F.pmod(days + F.lit(3), F.lit(7)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def is_weekend(weekday: Column | str) -> Column:
    """Saturday or Sunday; false for a null time."""
    return F.coalesce(_col(weekday) >= 5, F.lit(False))


def is_night(hour: Column | str) -> Column:
    """Hour 22..23 or 0..6; false for a null time."""
    h = _col(hour)
    return F.coalesce((h >= 22) | (h <= 6), F.lit(False))


def day_period(hour: Column | str) -> Column:
    """'day' for office hours 8..18, 'night' otherwise, null for a null time."""
    h = _col(hour)
    return F.when(h.between(8, 18), F.lit("day")).when(h.isNotNull(), F.lit("night"))
