"""Merge-on-read tables with one entry per key.

An upsert appends only the changed entries as a new revision, and reads return the latest revision
of each entry. Small revisions are compacted periodically, and large ones only after a comparable
amount of data has been added, so the cost of a trigger scales with batch size rather than table
size. Each table supports a single writer at a time.
"""

import time
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from aislepulse.layouts import StoreLayout
from aislepulse.operators.expiry import filter_unexpired, apply_writes, with_renewed_at
from aislepulse.operators.relational import null_safe_join, get_latest_per_key, stack
from aislepulse.storage.swap import Batch
from aislepulse.storage.table import (
    Partition,
    Table,
    group_by_partition,
    select_files_to_compact,
)

MAX_REVISIONS = 24

# Number of hash buckets for keys. It must not change once a store has been created.
BUCKETS = 8


class KeyedTable:
    """A table with last-write-wins semantics per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_revisions: int = MAX_REVISIONS,
    ):
        self.revisions = Table(spark, path, f"{schema}, revision bigint", partition_by)
        self.keys = tuple(keys)
        self.max_revisions = max_revisions

    def read(self, partitions: Iterable[Partition] = ((),)) -> DataFrame:
        """Read the latest entry per key from the given partitions, or from the whole table."""
        return self._newest(self.revisions.read(partitions)).drop("revision")

    def upsert(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Upsert entries, then compact small revisions in partitions exceeding `max_revisions`."""
        table = self.revisions
        for partition_dir in group_by_partition(
            dict.fromkeys(table.append(_with_revision(entries), batch), 0)
        ):
            partition = tuple(
                part.partition("=")[2] for part in partition_dir.split("/") if part
            )
            if to_compact := select_files_to_compact(
                table.files([partition]), self.max_revisions
            ):
                table.rewrite(to_compact, self._newest)

    def _newest(self, revisions: DataFrame) -> DataFrame:
        return get_latest_per_key(revisions, self.keys, ["revision"])


class ExpiringStore:
    """A keyed store where any write resets the key's TTL, and expiry removes all its members.

    Each bucket holds at most one 'snapshot' of its entries, plus the 'changes' upserted since.
    Files are sorted by key, so a point lookup reads one bucket and skips most of its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: StoreLayout,
        max_revisions: int = MAX_REVISIONS,
        buckets: int = BUCKETS,
    ):
        schema = f"{layout.schema}, renewed_at timestamp, revision bigint, bucket int, kind string"
        self.revisions = Table(spark, path, schema, partition_by=["bucket", "kind"])
        self.layout = layout
        self.max_revisions = max_revisions
        self.buckets = buckets
        self._tidied_at: datetime | None = None

    def read(self, now: datetime, key: str | None = None) -> DataFrame:
        """Read the entries unexpired at `now` for one key or all, with each key's `expires_at`."""
        df = self.revisions.read()
        if key is not None:
            in_bucket = col("bucket") == bucket_for_key(lit(key), self.buckets)
            df = df.where(in_bucket & (col(self.layout.key) == key))
        has_changes = bool(self.revisions.root.glob("bucket=*/kind=changes/[^_.]*"))
        return self._live(df, now, has_changes).drop("renewed_at", "revision")

    def load(self, entries: DataFrame) -> None:
        """Overwrite the store with a snapshot. A key's entries may have different write times."""
        snapshot = self._filed(with_renewed_at(entries, self.layout), "snapshot")
        self.revisions.replace(self.revisions.files(), snapshot)

    def upsert(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Upsert entries in `written_at` order without rewriting existing data."""
        changes = entries.withColumn("renewed_at", col("written_at"))
        self.revisions.append(self._filed(changes, "changes"), batch)

    def merge(self, entries: DataFrame, now: datetime) -> None:
        """Purge expired keys and upsert entries timestamped `now`, in a single snapshot write."""
        updates = entries.withColumn("written_at", lit(now))
        if self.revisions.files():
            self.load(
                stack(
                    null_safe_join(self.read(now), updates, self.layout.entry, "anti"),
                    updates,
                )
            )
        else:
            renewed = updates.withColumn("renewed_at", lit(now))
            self.revisions.append(self._filed(renewed, "snapshot"))

    def purge(self, now: datetime, buckets: Iterable[int] | None = None) -> None:
        """Compact the given buckets, or all, into snapshots, dropping keys expired as of `now`."""
        buckets = range(self.buckets) if buckets is None else buckets
        if files := self.revisions.files((bucket,) for bucket in buckets):
            unexpired = self._live(
                self.revisions.read_files(files), now, has_changes=True
            )
            self.revisions.replace(files, self._filed(unexpired, "snapshot"))

    def tidy(self, now: datetime, turn: int) -> None:
        """Run maintenance after a micro-batch on one bucket, selected round-robin by `turn`.

        The bucket's small revisions are compacted, and merged into its snapshot only once they
        reach half its size. Every bucket is also purged once per TTL, on a staggered schedule.
        """
        table = self.revisions
        bucket = turn % self.buckets
        files = table.files([(bucket,)])
        due_buckets = self._buckets_due(now)
        to_compact = (
            []
            if bucket in due_buckets
            else select_files_to_compact(files, self.max_revisions)
        )
        if to_compact and (
            len(to_compact) == len(files)
            or any("kind=snapshot" in name for name in to_compact)
        ):
            due_buckets.add(bucket)
        elif to_compact:
            table.rewrite(to_compact, self._in_key_order)
        self.purge(now, due_buckets)

    def _buckets_due(self, now: datetime) -> set[int]:
        interval = self.layout.lifetime.total_seconds() / self.buckets
        start, end = (
            int(ts.timestamp() // interval) for ts in (self._tidied_at or now, now)
        )
        self._tidied_at = now
        return {
            slot % self.buckets for slot in range(max(start, end - self.buckets), end)
        }

    def _live(self, df: DataFrame, now: datetime, has_changes: bool) -> DataFrame:
        df = df.drop("bucket", "kind")
        entries = apply_writes(df, self.layout) if has_changes else df
        return filter_unexpired(entries, self.layout.lifetime, now)

    def _filed(self, entries: DataFrame, kind: str) -> DataFrame:
        partition_cols = {
            "bucket": bucket_for_key(col(self.layout.key), self.buckets),
            "kind": lit(kind),
        }
        return self._in_key_order(_with_revision(entries).withColumns(partition_cols))

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        rebalanced = df.hint("rebalance", "bucket")
        return rebalanced.sortWithinPartitions("bucket", "kind", self.layout.key)


def bucket_for_key(key: Column, buckets: int) -> Column:
    """Return a key's hash bucket. For a literal key, constant folding enables partition pruning."""
    return pmod(xxhash64(key), lit(buckets)).cast("int")


def _with_revision(df: DataFrame) -> DataFrame:
    return df.withColumn("revision", lit(time.time_ns()))
