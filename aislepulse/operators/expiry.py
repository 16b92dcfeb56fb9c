"""Time-to-live (TTL) expiry of store keys, computed from DataFrames of writes.

A key is a user or a category, and its entries are the scores stored under it. Any write resets the
TTL of the whole key. Once a full TTL passes without a write, all of the key's entries expire, and
a later write recreates the key.

A user has at most one entry per category, so its entries fit in one window partition. A category
can hold much of the catalog, so its expiry is computed separately and joined back to its entries.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from aislepulse.functions.times import add_duration, period_index
from aislepulse.layouts import StoreLayout
from aislepulse.operators.relational import null_safe_join, get_latest_per_key


def apply_writes(
    writes: DataFrame, layout: StoreLayout, ties: Sequence[str] = ()
) -> DataFrame:
    """Apply writes in order of `revision`, `renewed_at`, `ties` and return the resulting entries.

    Each entry's `renewed_at` is set to that of its key's latest write.
    """
    order_by = ["revision", "renewed_at", *ties]
    if layout.has_small_keys:
        value_cols = [
            *order_by,
            *(
                name
                for name in writes.columns
                if name not in (*layout.entry, *order_by)
            ),
        ]
        entries = (
            aggregate_since_last_expiry(
                writes, layout, layout.entry, F.max(struct(*value_cols)).alias("last")
            )
            .groupBy(*layout.entry, "key_renewed_at")
            .agg(F.max("last").alias("last"))
            .select("*", "last.*")
        )
    else:
        entries = null_safe_join(
            get_latest_per_key(writes, layout.entry, order_by).select(
                "*", _ttl_period(layout)
            ),
            aggregate_since_last_expiry(writes, layout, [layout.key]),
            [layout.key, "revision", "period"],
        )
    return entries.withColumn("renewed_at", col("key_renewed_at")).select(
        *writes.columns
    )


def aggregate_since_last_expiry(
    writes: DataFrame,
    layout: StoreLayout,
    group_cols: Sequence[str],
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate the writes since each key last expired by `group_cols`, `revision` and `period`.

    `key_renewed_at` is the time of the key's latest write. A period is one TTL long, so a key
    cannot expire between writes in the same period, and only the first and last write times are
    needed. This reduces even a hot key to a few rows before the window functions run.
    """
    key_window = Window.partitionBy(layout.key)
    order_by = ("revision", "first_write")
    preceding_window = key_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within_ttl = col("first_write") < add_duration(
        F.max("last_write").over(preceding_window), layout.lifetime
    )
    sort_key = struct(*order_by)
    return (
        writes.groupBy(*group_cols, "revision", _ttl_period(layout))
        .agg(
            F.min("renewed_at").alias("first_write"),
            F.max("renewed_at").alias("last_write"),
            *agg_exprs,
        )
        .withColumn("fresh_start", when(within_ttl, None).otherwise(sort_key))
        .withColumns(
            {
                "fresh_start": F.max("fresh_start").over(key_window),
                "key_renewed_at": F.max("last_write").over(key_window),
            }
        )
        .where(sort_key >= col("fresh_start"))
    )


def with_renewed_at(entries: DataFrame, layout: StoreLayout) -> DataFrame:
    """Add `renewed_at`, the latest `written_at` among entries with the same key."""
    max_written_at = F.max("written_at")
    if layout.has_small_keys:
        return entries.withColumn(
            "renewed_at", max_written_at.over(Window.partitionBy(layout.key))
        )
    renewals = entries.groupBy(layout.key).agg(max_written_at.alias("renewed_at"))
    return null_safe_join(entries, renewals, [layout.key])


def filter_unexpired(entries: DataFrame, ttl: timedelta, as_of: datetime) -> DataFrame:
    """Add `expires_at` (`renewed_at` plus `ttl`) and keep entries that expire after `as_of`."""
    expires_at = add_duration("renewed_at", ttl)
    return entries.withColumn("expires_at", expires_at).where(col("expires_at") > as_of)


def get_live_entries_from_snapshot(
    entries: DataFrame, layout: StoreLayout, as_of: datetime
) -> DataFrame:
    """Return the entries of a store snapshot that are live at `as_of`, ignoring later writes."""
    renewed = with_renewed_at(_filter_writes_as_of(entries, as_of), layout)
    return filter_unexpired(renewed, layout.lifetime, as_of).drop("renewed_at")


def get_live_entries_from_log(
    write_log: DataFrame, layout: StoreLayout, as_of: datetime
) -> DataFrame:
    """Reconstruct a store's state at `as_of` from its full write log.

    Write time takes precedence over batch ID, since IDs restart if the checkpoint is lost.
    """
    entries = replay_writes(
        _filter_writes_as_of(write_log, as_of), layout, ties=["batch_id", layout.score]
    )
    return filter_unexpired(entries, layout.lifetime, as_of).drop("renewed_at")


def replay_writes(
    write_log: DataFrame, layout: StoreLayout, ties: Sequence[str] = ()
) -> DataFrame:
    """Replay writes in order of `written_at`, then `ties`, and return the resulting entries."""
    writes = write_log.withColumns(
        {"renewed_at": col("written_at"), "revision": lit(0)}
    )
    return apply_writes(writes, layout, ties).drop("revision")


def compute_key_expirations(
    writes: DataFrame, layout: StoreLayout, as_of: datetime
) -> DataFrame:
    """Compute each key's `last_write`, `expires_at` and `alive` flag at `as_of`."""
    return (
        _filter_writes_as_of(writes, as_of)
        .groupBy(col(layout.key).alias("store_key"))
        .agg(F.max("written_at").alias("last_write"))
        .withColumn("expires_at", add_duration("last_write", layout.lifetime))
        .withColumn("alive", col("expires_at") > as_of)
    )


def _ttl_period(layout: StoreLayout) -> Column:
    return period_index("renewed_at", layout.lifetime).alias("period")


def _filter_writes_as_of(writes: DataFrame, as_of: datetime) -> DataFrame:
    return writes.where(col("written_at") <= as_of)
