"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trim,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_EXPORT_TIME_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_EXPORT_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks, windows and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike interval addition, this is unaffected by DST."""
    return timestamp_micros(unix_micros(timestamp) + duration // MICROSECOND)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed between two timestamp columns."""
    elapsed_micros = unix_micros(end_col) - unix_micros(start_col)
    return unix_seconds(timestamp_micros(elapsed_micros))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / int(duration.total_seconds()))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(index.cast("bigint") * int(duration.total_seconds()))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Derive the `year`, `month` and `day` partition columns from a timestamp."""
    day = utc_day(timestamp)
    return {"year": year(day), "month": month(day), "day": F.day(day)}


def in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on a timestamp column that allows predicate pushdown."""
    return (col(timestamp_col) >= utc_midnight(start_date)) & (
        col(timestamp_col) < utc_midnight(end_date + DAY)
    )


def parse_event_time(text: Column | str) -> Column:
    """Parse a message timestamp leniently, defaulting to UTC. Returns null for invalid dates.

    A plain cast would also accept a bare number as a year and a time-only string as today.
    """
    cleaned = trim(replace(text, lit(" UTC")))
    as_utc = concat(cleaned, lit("Z"))
    as_utc_midnight = concat(cleaned, lit("T00:00:00Z"))
    candidates = [
        variant.try_cast("timestamp") for variant in (as_utc, as_utc_midnight, cleaned)
    ]
    return when(cleaned.rlike(_DATE_PREFIX_PATTERN), coalesce(*candidates))


def parse_export_time(text: str) -> Column:
    """Parse an export timestamp strictly: null unless it starts with `yyyy-MM-dd HH:mm:ss`."""
    as_utc = concat(substring(text, 1, _EXPORT_TIME_LENGTH), lit("Z"))
    return when(
        col(text).rlike(_EXPORT_TIME_PREFIX_PATTERN), as_utc.try_cast("timestamp")
    )
