"""Optional Redis cache of the score stores, for low-latency key lookups from the storefront.

The on-disk stores remain the source of truth. Scores are set rather than incremented and expiry is
an absolute timestamp, so retrying a task or batch is idempotent.
"""

from collections.abc import Callable, Iterable
from itertools import batched, groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, format_string, lit, unix_millis

from aislepulse import layouts
from aislepulse.layouts import StoreLayout

# Placeholder for null IDs, since Redis has no null value.
NULL_TEXT = "None"


class CacheKeySpec(NamedTuple):
    """A store's Redis key format, and whether its keys are sorted sets rather than hashes."""

    key_format: str
    is_ranking: bool


# The Redis keys that the storefront expects for each store.
CACHE_KEY_SPECS = {
    layouts.USER_SCORES: CacheKeySpec("pref:user:%s:today", is_ranking=False),
    layouts.USER_HISTORY: CacheKeySpec("pref:user:%s:history", is_ranking=False),
    layouts.PRODUCT_SCORES: CacheKeySpec("cat:rank:%s:today", is_ranking=True),
    layouts.PRODUCT_RANKS: CacheKeySpec("cat:rank:%s:yesterday", is_ranking=True),
}


class ScoreCache:
    """Writes store entries to Redis from the executors, calling `connect` once per task."""

    def __init__(self, connect: Callable[[], Any], entries_per_request: int = 1_000):
        self.connect = connect
        self.entries_per_request = entries_per_request

    @classmethod
    def from_url(cls, url: str) -> "ScoreCache":
        """Create a cache from a `redis://` URL. Requires the `redis` package on every executor."""
        try:
            import redis
        except ImportError as error:
            raise RuntimeError("a score cache needs the package redis") from error
        return cls(lambda: redis.Redis.from_url(url))

    def push(self, entries: DataFrame, layout: StoreLayout) -> None:
        """Write the scores of a store's entries and set their keys to expire at `expires_at`."""
        spec = CACHE_KEY_SPECS[layout]
        connect = self.connect
        batch_size = self.entries_per_request

        def write_partition(rows: Iterable[Row]) -> None:
            with connect() as client:
                for chunk in batched(rows, batch_size):
                    pipeline = client.pipeline(transaction=False)
                    for (key, expires_at_ms), members in groupby(
                        chunk, lambda row: row[:2]
                    ):
                        set_scores = pipeline.zadd if spec.is_ranking else pipeline.hset
                        set_scores(
                            key, mapping={row.member: row.score for row in members}
                        )
                        pipeline.pexpireat(key, expires_at_ms)
                    pipeline.execute()

        commands = entries.select(
            format_string(spec.key_format, _fill_null_text(layout.key)).alias("key"),
            unix_millis("expires_at").alias("deadline"),
            _fill_null_text(layout.member).alias("member"),
            col(layout.score).alias("score"),
        )
        commands.sortWithinPartitions("key").foreachPartition(write_partition)


def _fill_null_text(col_name: str) -> Column:
    return coalesce(col_name, lit(NULL_TEXT))
