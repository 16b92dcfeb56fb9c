"""Classification and routing of CSV export records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, pmod, to_json, when

from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import HOUR, parse_export_time, period_index, utc_day
from aislepulse.operators.refine import enrich_parsed
from aislepulse.operators.relational import with_column_evaluated_once
from aislepulse.rules import PUBLISHED_HOURS
from aislepulse.schemas import RAW_FIELDS

REJECT_REASONS = ("no_time", "bad_time")


def classify_records(
    records: DataFrame, published_hours: int = PUBLISHED_HOURS
) -> DataFrame:
    """Add each record's `valid_time`, `source_day` and `outcome`.

    The outcome is 'published' in the first `published_hours` hours of a day and 'skipped' after
    that; 'no_time' marks a missing timestamp and 'bad_time' an unparseable one.
    """
    hour = pmod(period_index("valid_time", HOUR), lit(24))
    outcome = (
        when(hour < published_hours, "published")
        .when(col("valid_time").isNotNull(), "skipped")
        .when(all_non_empty("event_time"), "bad_time")
        .otherwise("no_time")
    )
    parsed = with_column_evaluated_once(
        records, "valid_time", parse_export_time("event_time")
    )
    return parsed.withColumns({"source_day": utc_day("valid_time"), "outcome": outcome})


def prune_for_publishing(classified: DataFrame) -> DataFrame:
    """Keep every row's metadata, but `record` only if published and `line_text` only if rejected."""
    outcome = col("outcome")
    return classified.select(
        "file_name",
        "line_no",
        "valid_time",
        "source_day",
        "outcome",
        when(outcome == "published", col("record")).alias("record"),
        when(outcome.isin(*REJECT_REASONS), col("line_text")).alias("line_text"),
    )


def to_messages(classified: DataFrame) -> DataFrame:
    """Serialize each published record to a JSON `payload`, with its event time and line number."""
    return classified.where(col("outcome") == "published").select(
        col("valid_time").alias("event_time"),
        "line_no",
        to_json("record").cast("binary").alias("payload"),
    )


def to_events(classified: DataFrame) -> DataFrame:
    """Convert records with a valid timestamp to enriched events, regardless of the hour."""
    valid_time = col("valid_time")
    valid_records = classified.where(valid_time.isNotNull()).withColumn(
        "event_time", valid_time
    )
    return enrich_parsed(valid_records.select(*RAW_FIELDS))


def rejects(classified: DataFrame) -> DataFrame:
    """Return the source location, `reason` and raw text of records without a valid timestamp."""
    return classified.where(col("outcome").isin(*REJECT_REASONS)).select(
        "file_name", "line_no", col("outcome").alias("reason"), "line_text"
    )


def count_outcomes(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total, published, skipped and rejected records per group."""
    outcome = col("outcome")
    return classified.groupBy(*keys).agg(
        count("*").alias("records"),
        count_if(outcome == "published").alias("published"),
        count_if(outcome == "skipped").alias("skipped"),
        count_if(outcome.isin(*REJECT_REASONS)).alias("rejected"),
    )
