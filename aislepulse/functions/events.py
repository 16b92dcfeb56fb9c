"""Column expressions for event predicates and derived fields."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_sub, lit, substring_index, when

from aislepulse.functions.text import empty_as_null
from aislepulse.functions.times import add_duration, utc_day
from aislepulse.rules import ALLOWED_LATENESS, DEFAULT_CATEGORY, EVENT_WEIGHTS


def is_event_type(*event_types: str) -> Column:
    """Return whether `event_type` exactly matches one of the given types."""
    return col("event_type").isin(*event_types)


def has_event_time() -> Column:
    """Return whether `event_time` is non-null."""
    return col("event_time").isNotNull()


def event_time_if_type(*event_types: str) -> Column:
    """Return `event_time` for events of the given types, otherwise null."""
    return when(is_event_type(*event_types), col("event_time"))


def event_day() -> Column:
    """Return the event's UTC date, aliased as `event_day`."""
    return utc_day("event_time").alias("event_day")


def event_weight(weights: Mapping[str, int] = EVENT_WEIGHTS) -> Column:
    """Look up the weight by exact event type, defaulting to 0 for unknown or null types."""
    matches = [
        when(is_event_type(event_type), weight)
        for event_type, weight in weights.items()
    ]
    return coalesce(*matches, lit(0))


def category_path(default: str = DEFAULT_CATEGORY) -> Column:
    """Return the dot-separated category code, or `default` if it is null or empty."""
    return coalesce(empty_as_null("category_code"), lit(default))


def top_level_category(path: Column | str) -> Column:
    """Return the first segment of a dot-separated category path."""
    return substring_index(path, ".", 1)


def last_closed_day(
    timestamp: Column, lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Return the previous UTC date if `timestamp` is at least `lateness` past midnight, else null."""
    day = utc_day(timestamp)
    return when(utc_day(add_duration(timestamp, -lateness)) == day, date_sub(day, 1))
