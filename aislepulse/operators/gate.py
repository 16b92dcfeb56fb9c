"""Readiness checks for the nightly job's run dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    format_string,
    regexp_extract,
    when,
)

from aislepulse.functions.events import event_day, has_event_time
from aislepulse.functions.times import date_range, add_duration, utc_day
from aislepulse.operators.relational import create_small_dataframe
from aislepulse.rules import ALLOWED_LATENESS, DECAY_FACTORS, MARKER_KEY
from aislepulse.scratch import checkpoint


def parse_day_markers(objects: DataFrame) -> DataFrame:
    """Return listed objects whose key exactly matches the marker format, with `closed_day`."""
    day = regexp_extract("object_key", r"\d{4}-\d{2}-\d{2}", 0).try_cast("date")
    expected_key = format_string(MARKER_KEY, col("closed_day").cast("string"))
    candidates = objects.select(day.alias("closed_day"), "object_key", "modified_at")
    return candidates.where(
        col("closed_day").isNotNull() & (col("object_key") == expected_key)
    )


def get_run_states(
    objects: DataFrame, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the `state` and input row count of each run from `start_date` through `end_date`.

    A date is 'ready' once it has a marker. Without one it is 'marker_missing' if the event-time
    watermark has passed that day, and 'open' otherwise.
    """
    run_dates = [(day,) for day in date_range(start_date, end_date)]
    markers = parse_day_markers(objects).select(
        col("closed_day").alias("run_date"), col("modified_at").alias("marked_at")
    )
    day_offsets = range(1, len(DECAY_FACTORS) + 1)
    dependent_run_dates = explode(
        array(*(date_add("event_day", offset) for offset in day_offsets))
    )
    daily_stats = checkpoint(
        events.where(has_event_time())
        .groupBy(event_day())
        .agg(count("*").alias("count"), F.max("event_time").alias("newest"))
    )
    input_counts = (
        daily_stats.select(dependent_run_dates.alias("run_date"), "count")
        .groupBy("run_date")
        .agg(F.sum("count").alias("input_rows"))
    )
    watermark_day = daily_stats.agg(
        utc_day(add_duration(F.max("newest"), -ALLOWED_LATENESS))
    ).scalar()
    state = (
        when(col("marked_at").isNotNull(), "ready")
        .when(col("run_date") < watermark_day, "marker_missing")
        .otherwise("open")
    )
    return (
        create_small_dataframe(events.sparkSession, run_dates, "run_date date")
        .join(markers, "run_date", "left")
        .join(input_counts, "run_date", "left")
        .fillna(0, "input_rows")
        .select("run_date", state.alias("state"), "marked_at", "input_rows")
    )
