"""Running user scores that expire after a period of inactivity.

Scores are held in Spark's state store. A call into Python costs far more than aggregating one user,
so users are hashed into groups that share a state entry, and a micro-batch only touches groups with
an active or expiring user. Messages are pre-aggregated map-side, which reduces even the most active
user to a few rows per task.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import chain
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aislepulse.folder import HadoopDirectory
from aislepulse.functions.times import MICROSECOND, format_interval, period_index
from aislepulse.layouts import StoreLayout
from aislepulse.operators.refine import messages_to_events
from aislepulse.operators.relational import get_max_timestamp
from aislepulse.rules import RUNNING_LIFETIME
from aislepulse.shipping import ship_library
from aislepulse.sources.topic import Topic
from aislepulse.storage.keyed import ExpiringStore
from aislepulse.storage.swap import Batch
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming.runner import Pace, start_stream

_ACTIVITY_SPAN_SCHEMA = (
    "user_id string, category_code string, first bigint, last bigint, score bigint"
)
_SCORE_SCHEMA = "user_id string, category_code string, total_score bigint"
_STATE_SCHEMA = "users array<string>, categories array<string>, scores array<bigint>, last_seen array<bigint>"

GROUPS_PER_PARTITION = 128


class ExpiringUserScores:
    """Running scores per user and category that expire after `lifetime` of user inactivity.

    Expiry uses message arrival time, so a replay produces the same scores as a live run.
    `groups_per_partition` is fixed on first start and does not affect the scores. Use more groups
    when each micro-batch contains only a small fraction of the active users.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lifetime: timedelta = RUNNING_LIFETIME,
        groups_per_partition: int = GROUPS_PER_PARTITION,
    ):
        self.groups_per_partition = groups_per_partition
        self.progress_path = warehouse.progress_path("expiring_user_scores")
        schema = f"{_SCORE_SCHEMA}, written_at timestamp"
        self.store = ExpiringStore(
            warehouse.spark,
            warehouse.path("expiring_user_scores"),
            StoreLayout(schema, "user_id", "category_code", "total_score", lifetime),
        )

    def start(self, topic: Topic, config: Pace) -> StreamingQuery:
        """Start a query that upserts active users' scores and periodically purges expired users."""
        lifetime = self.store.layout.lifetime
        ship_library(self.store.revisions.spark)
        messages = messages_to_events(topic.stream(config.intake)).select(
            "user_id",
            "category_code",
            period_index("received_at", lifetime).alias("period"),
            unix_micros("received_at").alias("micros"),
            "event_weight",
        )
        updated_scores = (
            messages.mapInArrow(_aggregate_activity_spans, _ACTIVITY_SPAN_SCHEMA)
            .withColumn("received_at", timestamp_micros("last"))
            .withColumn(
                "user_group", pmod(xxhash64("user_id"), lit(self._groups(config)))
            )
            .withWatermark("received_at", format_interval(lifetime))
            .groupBy("user_group")
            .applyInPandasWithState(
                partial(_update_group_state, lifetime // MICROSECOND),
                f"{_SCORE_SCHEMA}, last_seen bigint",
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumn("written_at", timestamp_micros("last_seen"))
        )
        return start_stream(updated_scores, self._write, self.progress_path, config)

    def read(self) -> DataFrame:
        """Return the unexpired scores as of the latest message's arrival time."""
        as_of = get_max_timestamp(self.store.revisions.read(), "written_at")
        return self.store.read(as_of).drop("written_at")

    def _groups(self, config: Pace) -> int:
        """Return the group count, saved with the checkpoint to keep group assignment stable."""
        spark = self.store.revisions.spark
        partitions = config.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        checkpoint_dir = HadoopDirectory(spark, self.progress_path)
        checkpoint_dir.put_if_absent(
            "groups", str(partitions * self.groups_per_partition)
        )
        return int(checkpoint_dir.read_text("groups"))

    def _write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.store.upsert(batch_df, batch)
        self.store.tidy(get_max_timestamp(batch_df, "written_at"), batch.number)


def _aggregate_activity_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate messages by period. A period spans one TTL, so no user expires within it."""
    for batch in batches:
        groups = pa.table(batch).group_by(
            ["user_id", "category_code", "period"], use_threads=False
        )
        totals = groups.aggregate(
            [("micros", "min"), ("micros", "max"), ("event_weight", "sum")]
        )
        names = {
            "micros_min": "first",
            "micros_max": "last",
            "event_weight_sum": "score",
        }
        spans = totals.rename_columns(names).select(
            ["user_id", "category_code", *names.values()]
        )
        yield from spans.to_batches()


def _update_group_state(
    lifetime: int, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge activity spans into group state, evict expired users and yield active users' scores.

    Timestamps and `lifetime` are in microseconds.
    """
    scores, last_seen, active_users = {}, {}, set()
    for user, category, score, seen_at in zip(*(state.getOption or ())):
        scores.setdefault(user, {})[category], last_seen[user] = score, seen_at

    columns = ("first", "last", "user_id", "category_code", "score")
    spans = (zip(*(frame[name].tolist() for name in columns)) for frame in frames)
    sorted_spans = (
        []
        if state.hasTimedOut
        else sorted(chain.from_iterable(spans), key=itemgetter(0))
    )
    for span_start, span_end, user, category, score in sorted_spans:
        if user not in last_seen or span_start - last_seen[user] >= lifetime:
            scores[user], last_seen[user] = {}, span_end
        scores[user][category] = scores[user].get(category, 0) + score
        last_seen[user] = max(last_seen[user], span_end)
        active_users.add(user)

    # The watermark delay equals the TTL, so a user expires when it passes their last message.
    watermark = state.getCurrentWatermarkMs()
    unexpired_entries = [
        (user, category, score, seen_at)
        for user, seen_at in last_seen.items()
        if user in active_users or seen_at // 1000 + 1 >= watermark
        for category, score in scores[user].items()
    ]
    if unexpired_entries:
        users, categories, totals, timestamps = map(list, zip(*unexpired_entries))
        state.update((users, categories, totals, timestamps))
        state.setTimeoutTimestamp(max(min(timestamps) // 1000, watermark) + 1)
    else:
        state.remove()
    if active_users:
        yield pd.DataFrame(
            [entry for entry in unexpired_entries if entry[0] in active_users],
            columns=["user_id", "category_code", "total_score", "last_seen"],
        )
