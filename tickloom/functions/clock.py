"""UTC date and time bucketing helpers.

All calculations use epoch arithmetic, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = 15
HOUR = 60
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide bucket containing ``timestamp``, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / (60 * minutes))


def time_bucket_start(bucket_index: Column, minutes: int) -> Column:
    """Return the start timestamp for a ``time_bucket`` index."""
    return F.timestamp_seconds(bucket_index * (60 * minutes))


def bin_start(timestamp: Column | str, minutes: int) -> Column:
    """Floor ``timestamp`` to its bucket start. ``minutes`` must divide a day evenly so buckets align with midnight."""
    if minutes <= 0 or DAY % minutes:
        raise ValueError(f"bins of {minutes} minutes do not divide a day")
    return time_bucket_start(time_bucket(timestamp, minutes), minutes)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_day_start(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp. Uses integer division, as a double can lose microsecond precision."""
    return F.timestamp_micros(F.call_function("div", nanos, F.lit(1000)))


def to_epoch_nanos(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch nanoseconds, returning null on 64-bit overflow."""
    return F.try_multiply(F.unix_micros(timestamp), F.lit(1000))


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()
