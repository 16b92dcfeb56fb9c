"""Maintenance jobs for the refined table. Each rewrites only the affected daily partitions."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from aislepulse.functions.events import event_day, event_weight
from aislepulse.functions.text import empty_as_null, all_non_empty
from aislepulse.functions.times import date_parts
from aislepulse.operators.relational import (
    BROADCAST_BYTES,
    estimate_memory_bytes,
    null_safe_join,
    stack,
)
from aislepulse.rules import EVENT_KEY, EVENT_WEIGHTS
from aislepulse.schemas import DATE_PARTS, EVENT_DETAILS
from aislepulse.scratch import checkpoint, materialize
from aislepulse.session import small_tasks
from aislepulse.storage.lake import Lake, cluster_by_day

log = logging.getLogger(__name__)


def reweight_events(
    lake: Lake, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Recompute each event's weight from its type and report the changes by day and type."""
    old_weight = col("event_weight")
    new_weight = event_weight(weights)
    metrics = {
        "row_count": count("*"),
        "changed_rows": count_if(~old_weight.eqNullSafe(new_weight)),
        "old_total": F.sum(old_weight),
        "new_total": F.sum(new_weight),
    }
    changes = checkpoint(
        lake.read()
        .groupBy(*DATE_PARTS, event_day(), "event_type")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    stale_partitions = lake.partitions_in(changes.where(col("changed_rows") > 0))
    if stale_partitions:
        lake.rewrite(
            lake.files(stale_partitions),
            lambda events: events.withColumn("event_weight", new_weight),
        )
    totals = [F.sum(name).alias(name) for name in metrics]
    return changes.groupBy("event_day", "event_type").agg(*totals)


def deduplicate_events(lake: Lake, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Deduplicate the lake by event key and return the events that had duplicates.

    `removed` is the number of rows dropped; `conflicting` flags duplicates with different content.
    Duplicates are detected from the key columns alone. If their keys are small enough to broadcast,
    the other rows in the affected partitions are copied without a shuffle.
    """
    files = lake.files()
    events = lake.read_files(files)
    with small_tasks(lake.spark, events.count()):
        duplicate_keys = materialize(
            events.groupBy(*EVENT_KEY).count().where(col("count") > 1)
        )
        merged = _rewrite_duplicate_partitions(
            lake, files, duplicate_keys, broadcast_bytes
        )
    return merged.where(col("removed") > 0).select(
        "user_id", "event_time", "product_id", "event_type", "removed", "conflicting"
    )


def anonymise_inactive(
    lake: Lake, store_writes: DataFrame, inactive_since: datetime
) -> DataFrame:
    """Null out the user and session IDs of users with no activity after `inactive_since`.

    Both event times and `written_at` in `store_writes` count as activity. Events are retained, so
    product totals do not change. Returns the total and changed row counts and the remaining users,
    sessions and score for each day and category.

    Replaced files from earlier runs still contain the IDs. They are moved out of the table, and a
    warning lists the directories that must then be deleted.
    """
    activity_times = stack(
        lake.read().select("user_id", col("event_time").alias("seen_at")),
        store_writes.select("user_id", col("written_at").alias("seen_at")),
    )
    is_inactive = ~coalesce(F.max("seen_at") > inactive_since, lit(False))
    by_user = activity_times.where(all_non_empty("user_id")).groupBy("user_id")
    inactive_users = materialize(
        by_user.agg(is_inactive.alias("is_inactive")).where("is_inactive")
    )

    group_cols = ["event_day", "category_code"]
    event_counts = (
        lake.read()
        .groupBy(*DATE_PARTS, event_day(), "category_code", "user_id")
        .count()
    )
    changes = materialize(
        null_safe_join(event_counts, inactive_users, ["user_id"], "semi")
        .groupBy(*DATE_PARTS, *group_cols)
        .agg(F.sum("count").alias("changed_rows"))
    )

    def nullify_inactive_ids(events: DataFrame) -> DataFrame:
        keep_ids = col("is_inactive").isNull()
        masked_ids = {
            name: when(keep_ids, col(name)) for name in ("user_id", "user_session")
        }
        return cluster_by_day(
            null_safe_join(events, inactive_users, ["user_id"], "left").withColumns(
                masked_ids
            )
        )

    if partitions := lake.partitions_in(changes):
        lake.rewrite(lake.files(partitions), nullify_inactive_ids)
    if replaced_dirs := lake.replaced_folders():
        log.warning(
            "replaced files may hold removed ids; delete %s", ", ".join(replaced_dirs)
        )

    changed_counts = changes.groupBy(*group_cols).agg(
        F.sum("changed_rows").alias("changed_rows")
    )
    by_day_and_category = lake.read().groupBy(event_day(), "category_code")
    summary = by_day_and_category.agg(
        count("*").alias("row_count"),
        count_distinct(empty_as_null("user_id")).alias("users"),
        count_distinct(empty_as_null("user_session")).alias("sessions"),
        F.sum("event_weight").alias("score"),
    )
    report = null_safe_join(summary, changed_counts, group_cols, "left").fillna(
        0, "changed_rows"
    )
    return report.select(
        *group_cols, "row_count", "changed_rows", "users", "sessions", "score"
    )


def _rewrite_duplicate_partitions(
    lake: Lake,
    scanned_files: Collection[str],
    duplicate_keys: DataFrame,
    broadcast_bytes: int,
) -> DataFrame:
    """Rewrite the partitions containing `duplicate_keys` and return the merged events."""
    partitions = lake.partitions_in(
        duplicate_keys.withColumns(date_parts("event_time"))
    )
    # Files that a stream appended after the scan were not counted, so they must not be replaced.
    affected_files = sorted(lake.files(partitions).keys() & scanned_files)

    events = lake.read_files(affected_files)
    passthrough_dfs = []
    (estimated_bytes,) = duplicate_keys.agg(
        estimate_memory_bytes("user_id", "product_id", "event_type")
    ).first()
    if estimated_bytes <= broadcast_bytes:
        passthrough_dfs.append(
            null_safe_join(events, broadcast(duplicate_keys), EVENT_KEY, "anti")
        )
        events = null_safe_join(events, broadcast(duplicate_keys), EVENT_KEY, "semi")
    merged = materialize(_merge_duplicates(events))
    if affected_files:
        lake.replace(affected_files, stack(*passthrough_dfs, cluster_by_day(merged)))
    return merged


def _merge_duplicates(events: DataFrame) -> DataFrame:
    details = struct(*EVENT_DETAILS)
    return (
        events.groupBy(*EVENT_KEY)
        .agg(
            F.min(details).alias("kept"),
            (count("*") - 1).alias("removed"),
            (F.min(details) != F.max(details)).alias("conflicting"),
        )
        .select(*EVENT_KEY, "kept.*", "removed", "conflicting")
    )
