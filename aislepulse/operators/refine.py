"""Conversion of messages to events. Decoding and enrichment support both streaming and batch."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    json_tuple,
    struct,
    unix_micros,
    when,
)

from aislepulse.functions.events import category_path, event_weight, top_level_category
from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import MICROSECOND, date_parts, parse_event_time
from aislepulse.operators.relational import with_column_evaluated_once
from aislepulse.rules import (
    ALLOWED_LATENESS,
    DEFAULT_CATEGORY,
    EVENT_KEY,
    EVENT_WEIGHTS,
)
from aislepulse.schemas import EVENT_DETAILS, MESSAGE_ID, RAW_FIELDS, REQUIRED_FIELDS


def decode(messages: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Replace `payload` with its `fields` as string columns, all null if it is not a JSON object.

    For flat string fields `json_tuple` is faster than `from_json`, and downstream filters on the
    fields do not make Spark parse the payload again.
    """
    values = json_tuple(col("payload").cast("string"), *fields).alias(*fields)
    return messages.select("*", values).drop("payload")


def enrich(
    raw: DataFrame,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
    default_category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Parse the event time of decoded messages and enrich them. No rows are dropped."""
    parsed = with_column_evaluated_once(
        raw, "event_time", parse_event_time("event_time")
    )
    return enrich_parsed(parsed, weights, default_category)


def enrich_parsed(
    parsed: DataFrame,
    weights: Mapping[str, int] = EVENT_WEIGHTS,
    default_category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Add date parts and an event weight, and truncate the category code to its top level.

    Expects `event_time` to be parsed already.
    """
    return parsed.withColumns(
        {
            "category_code": top_level_category(category_path(default_category)),
            **date_parts("event_time"),
            "event_weight": event_weight(weights),
        }
    )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Return one enriched event per message, including duplicate and undecodable messages."""
    return enrich(decode(messages))


def is_on_time(tolerance: timedelta = ALLOWED_LATENESS) -> Column:
    """Check whether event time and arrival time differ by less than `tolerance`.

    Unlike a watermark, this check does not depend on micro-batch boundaries.
    """
    diff_micros = F.abs(unix_micros("event_time") - unix_micros("received_at"))
    return diff_micros < tolerance // MICROSECOND


def validate(raw: DataFrame) -> DataFrame:
    """Add each decoded message's rejection `reason` and first missing required field, if any."""
    is_undecodable = coalesce(*RAW_FIELDS).isNull()
    missing_field = coalesce(
        *(when(~all_non_empty(name), name) for name in REQUIRED_FIELDS)
    )
    reason = (
        when(is_undecodable, "undecodable")
        .when(missing_field.isNotNull(), "missing_field")
        .when(parse_event_time("event_time").isNull(), "bad_time")
    )
    return raw.withColumns(
        {"reason": reason, "field_name": when(~is_undecodable, missing_field)}
    )


def deduplicate_events(
    events: DataFrame, detail_cols: Sequence[str] = EVENT_DETAILS
) -> DataFrame:
    """Deduplicate events, keeping the first message's `detail_cols` and a count of `copies`."""
    return (
        events.groupBy(*EVENT_KEY)
        .agg(
            F.min(struct("received_at", *MESSAGE_ID, *detail_cols)).alias("first"),
            count("*").alias("copies"),
        )
        .select(*EVENT_KEY, *(f"first.{name}" for name in detail_cols), "copies")
    )
