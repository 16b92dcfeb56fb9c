"""Ingestion jobs that load CSV exports into the topic or lake, and topic messages into tables."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when

from aislepulse.functions.times import utc_day
from aislepulse.operators import ingest, refine
from aislepulse.operators.relational import null_safe_join, get_latest_per_key
from aislepulse.rules import EVENT_KEY, PUBLISHED_HOURS
from aislepulse.schemas import EXPORT_REJECTS, MESSAGE_ID, RAW_FIELDS
from aislepulse.scratch import materialize
from aislepulse.sources.exports import read_records
from aislepulse.sources.topic import Topic
from aislepulse.storage.lake import Lake, cluster_by_day, day_partition
from aislepulse.storage.table import Table, save_table

log = logging.getLogger(__name__)


def publish_exports(
    spark: SparkSession,
    source_path: str,
    topic: Topic,
    rejects_path: str,
    hours: int = PUBLISHED_HOURS,
) -> list[Row]:
    """Publish the first `hours` hours of each day from the CSV files under `source_path`.

    Records without a valid timestamp are appended to the table at `rejects_path`. Logs a summary
    and returns the published, skipped and rejected record counts for each source day.
    """
    classified = ingest.classify_records(read_records(spark, source_path), hours)
    classified = materialize(ingest.prune_for_publishing(classified))
    quarantine_records(classified, rejects_path)
    topic.publish(ingest.to_messages(classified))

    counts = ingest.count_outcomes(classified, ["source_day"]).collect()
    daily_counts = sorted(counts, key=lambda row: str(row.source_day))
    for row in daily_counts:
        if row.source_day is None:
            log.warning(
                "%d records have no readable time; see %s", row.rejected, rejects_path
            )
        else:
            log.info(
                "%s: published %d of %d records",
                row.source_day,
                row.published,
                row.records,
            )
    return daily_counts


def backfill_from_exports(
    source_path: str, lake: Lake, rejects_path: str, replace_days: Collection[date] = ()
) -> None:
    """Backfill the lake with all hours of the CSV files under `source_path`.

    Partitions for `replace_days` are overwritten with the records from these files. Other
    partitions only have missing events inserted, so records that spill over from an adjacent day
    cannot overwrite that day's data.
    """
    classified = ingest.classify_records(read_records(lake.spark, source_path))
    quarantine_records(classified, rejects_path)
    events = get_latest_per_key(ingest.to_events(classified), EVENT_KEY)
    is_replaced = utc_day("event_time").isin(list(replace_days))
    _insert_missing(events.where(~is_replaced), lake)
    if replace_days:
        old_files = lake.files(map(day_partition, replace_days))
        lake.replace(old_files, cluster_by_day(events.where(is_replaced)))


def quarantine_records(classified: DataFrame, path: str) -> Table:
    """Append rejected export records to the table at `path`, skipping those already present."""
    table = Table(classified.sparkSession, path, EXPORT_REJECTS)
    rejects = ingest.rejects(classified)
    if table.files():
        rejects = rejects.join(table.read(), rejects.columns, "anti")
    table.append(rejects)
    return table


def validate_and_route_messages(
    messages: DataFrame, accepted_path: str, quarantine_path: str
) -> Table:
    """Write valid messages as events and quarantine the rest with their raw payload and a reason.

    Returns the quarantine table.
    """
    is_rejected = col("reason").isNotNull()
    validated = materialize(
        refine.validate(refine.decode(messages.withColumn("untouched", col("payload"))))
        .withColumn("payload", when(is_rejected, col("untouched")))
        .drop("untouched")
    )
    accepted = validated.where(~is_rejected).select(
        *MESSAGE_ID, "received_at", *RAW_FIELDS
    )
    save_table(refine.enrich(accepted), accepted_path)
    return save_table(validated.where(is_rejected).drop(*RAW_FIELDS), quarantine_path)


def add_missing_events(messages: DataFrame, lake: Lake) -> DataFrame:
    """Insert and return the events in `messages` missing from the lake, regardless of lateness.

    This is idempotent and reads only the affected partitions. Pass only messages that the stream
    has already processed, otherwise it will append their events again as duplicates.
    """
    return _insert_missing(
        refine.deduplicate_events(refine.messages_to_events(messages)), lake
    )


def _insert_missing(distinct_events: DataFrame, lake: Lake) -> DataFrame:
    events = materialize(distinct_events)
    existing_keys = lake.read(lake.partitions_in(events)).select(*EVENT_KEY).distinct()
    return lake.read_files(
        lake.append(
            cluster_by_day(null_safe_join(events, existing_keys, EVENT_KEY, "anti"))
        )
    )
