"""Ingestion queries: parse CSV exports, decode messages and refine them into events."""

from pyspark.sql import DataFrame, SparkSession

from aislepulse.jobs.ingestion import (
    add_missing_events,
    quarantine_records,
    validate_and_route_messages,
)
from aislepulse.operators import ingest, refine
from aislepulse.plans.context import resolve_output_path, create_warehouse_with_lake
from aislepulse.schemas import MESSAGE_ID, RAW_FIELDS, REFINED_FIELDS
from aislepulse.sources import tables
from aislepulse.sources.exports import parse_records


def export_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine export records without a valid timestamp, with their file, line and reason."""
    classified = ingest.classify_records(
        parse_records(tables.export_lines(spark, data_dir))
    )
    return quarantine_records(
        classified, resolve_output_path(spark, "export_rejects", out_dir)
    ).read()


def ingest_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published, skipped and rejected export records per file and day."""
    classified = ingest.classify_records(
        parse_records(tables.export_lines(spark, data_dir))
    )
    return ingest.count_outcomes(classified, ["file_name", "source_day"])


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into raw string fields, which are null if decoding fails."""
    return refine.decode(tables.topic_messages(spark, data_dir)).select(
        *MESSAGE_ID, *RAW_FIELDS
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert messages to events with a timestamp, date parts, top-level category and weight."""
    events = refine.messages_to_events(tables.topic_messages(spark, data_dir))
    return events.select(*MESSAGE_ID, *REFINED_FIELDS)


def quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid messages as events and quarantine invalid ones with a rejection reason."""
    quarantine = validate_and_route_messages(
        tables.topic_messages(spark, data_dir),
        resolve_output_path(spark, "accepted_events", out_dir),
        resolve_output_path(spark, "quarantined_messages", out_dir),
    )
    return quarantine.read().select(*MESSAGE_ID, "reason", "field_name")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate refined events across the whole topic, keeping the first occurrence."""
    events = refine.messages_to_events(tables.topic_messages(spark, data_dir))
    return refine.deduplicate_events(events).select(*REFINED_FIELDS, "copies")


def merge_topic_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert topic events that are missing from the lake, and return the inserted events."""
    lake = create_warehouse_with_lake(tables.lake_events(spark, data_dir)).lake
    return add_missing_events(tables.topic_messages(spark, data_dir), lake)
