"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime, which must be timezone-aware, to a SQL timestamp constant."""
    return f"timestamp_micros({to_micros(dt - EPOCH)})"


def shift_timestamp(timestamp: str, duration: timedelta) -> str:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)})"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}D)"


def truncate_to_seconds(timestamp: str) -> str:
    """Truncate a timestamp to whole seconds."""
    return f"timestamp_seconds(unix_seconds({timestamp}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return f"date_from_unix_date(CAST({days} AS INT))"


def week_start(date: str) -> str:
    """Return the Monday of the week containing `date`."""
    return f"date_sub({date}, weekday({date}))"
