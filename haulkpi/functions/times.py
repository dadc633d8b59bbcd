"""UTC date and time arithmetic based on Unix epoch values."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of a timestamp's fixed-length period."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    return period_number(end, MINUTE) - period_number(start, MINUTE)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of hour boundaries crossed: 08:59 to 10:01 is 2."""
    return period_number(end, HOUR) - period_number(start, HOUR)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    duration = as_utc(value) - _EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def format_iso_timestamp(dt: datetime) -> str:
    """A time as messages quote it, such as ``2024-06-30T06:00:00Z``."""
    return as_utc(dt).isoformat().replace("+00:00", "Z")


def format_run_timestamp(dt: datetime) -> str:
    """Format a run timestamp for use in file and directory names."""
    return f"{as_utc(dt):%Y%m%d_%H%M%S}"
