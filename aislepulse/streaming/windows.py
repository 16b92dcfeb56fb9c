"""Streaming aggregations over event-time windows, with state evicted as the windows close.

Only on-time events are counted. In arrival order, an on-time event lags the latest one by less
than twice the allowed lateness, so a watermark with that delay drops none of them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, session_window
from pyspark.sql.streaming import StreamingQuery

from aislepulse.folder import HadoopDirectory
from aislepulse.functions.events import is_event_type
from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import (
    HOUR,
    MINUTE,
    format_interval,
    add_duration,
    utc_day,
)
from aislepulse.operators.leaderboards import get_daily_top_products
from aislepulse.operators.relational import stack
from aislepulse.operators.scores import compute_running_totals
from aislepulse.rules import ALLOWED_LATENESS
from aislepulse.sources.topic import Topic
from aislepulse.storage.keyed import KeyedTable
from aislepulse.storage.swap import Batch
from aislepulse.storage.table import Table
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming.runner import Pace, read_on_time_events, start_stream


class DailyUserScores:
    """Scores per user and category, reset daily."""

    def __init__(self, warehouse: Warehouse):
        self.progress_path = warehouse.progress_path("daily_user_scores")
        self.scores = KeyedTable(
            warehouse.spark,
            warehouse.path("daily_user_scores"),
            "event_day date, user_id string, category_code string, total_score bigint, "
            "event_time timestamp",
            keys=["user_id", "category_code", "event_day"],
            partition_by=["event_day"],
        )

    def start(self, topic: Topic, config: Pace) -> StreamingQuery:
        """Start a query that upserts the scores updated by each micro-batch."""
        events = _get_watermarked_events(topic, config)
        totals = _aggregate_by_day(events, ["user_id", "category_code"], "total_score")
        return start_stream(totals, self.scores.upsert, self.progress_path, config)

    def read(self) -> DataFrame:
        """Return the scores for all days, including the day in progress."""
        return self.scores.read()


class DailyTopProducts:
    """Daily top products per category."""

    def __init__(self, warehouse: Warehouse):
        self.progress_path = warehouse.progress_path("daily_top_products")
        self.scores = KeyedTable(
            warehouse.spark,
            warehouse.path("daily_product_scores"),
            "event_day date, category_code string, product_id string, score bigint",
            keys=["category_code", "product_id", "event_day"],
            partition_by=["event_day"],
        )
        self.leaders = Table(
            warehouse.spark,
            warehouse.path("daily_top_products"),
            "event_day date, category_code string, position int, product_id string, score bigint",
            partition_by=["event_day"],
        )

    def start(self, topic: Topic, config: Pace) -> StreamingQuery:
        """Start a query that refreshes the top products for the days in each micro-batch."""
        events = _get_watermarked_events(topic, config).where(
            all_non_empty("product_id")
        )
        totals = _aggregate_by_day(events, ["category_code", "product_id"], "score")
        return start_stream(totals, self._write, self.progress_path, config)

    def read(self) -> DataFrame:
        """Return the top products for all days, including the day in progress."""
        return self.leaders.read()

    def _write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.scores.upsert(
            batch_df.sortWithinPartitions("event_day", "category_code"), batch
        )
        files = self.leaders.files(self.leaders.partitions_in(batch_df))
        self.leaders.rewrite(
            files, lambda top_df: self._rerank(top_df, batch_df), batch
        )

    def _rerank(self, top_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Compute the new top products from the previous ones and the updated products.

        Other products can only enter if a top product's score drops, in which case its category
        is fully reranked.
        """
        join_keys = list(self.scores.keys)
        new_scores = batch_df.select(*join_keys, col("score").alias("new_score"))
        decreased_df = top_df.join(new_scores, join_keys).where(
            col("new_score") < col("score")
        )
        stale_rankings = (
            decreased_df.groupBy("event_day")
            .agg(collect_set("category_code"))
            .collect()
        )
        needs_rerank = lit(False)
        for day, categories in stale_rankings:
            needs_rerank |= (col("event_day") == day) & col("category_code").isin(
                categories
            )
        candidates = stack(top_df.join(new_scores, join_keys, "anti"), batch_df).where(
            ~needs_rerank
        )
        reloaded_scores = self.scores.read((day,) for day, _ in stale_rankings).where(
            needs_rerank
        )
        return get_daily_top_products(stack(candidates, reloaded_scores))


class CategoryTrends:
    """Activity per category over sliding windows."""

    def __init__(
        self,
        warehouse: Warehouse,
        length: timedelta = HOUR,
        step: timedelta = 10 * MINUTE,
    ):
        self.length, self.step = length, step
        self.progress_path = warehouse.progress_path("category_trends")
        self.windows = KeyedTable(
            warehouse.spark,
            warehouse.path("category_trends"),
            "start_day date, window_start timestamp, category_code string, events bigint, "
            "purchases bigint, score bigint",
            keys=["window_start", "category_code", "start_day"],
            partition_by=["start_day"],
        )

    def start(self, topic: Topic, config: Pace) -> StreamingQuery:
        """Start a query that upserts the windows updated by each micro-batch."""
        window = F.window(
            "event_time", format_interval(self.length), format_interval(self.step)
        )
        activity = (
            _get_watermarked_events(topic, config)
            .groupBy(window, "category_code")
            .agg(
                count("*").alias("events"),
                count_if(is_event_type("purchase")).alias("purchases"),
                F.sum("event_weight").alias("score"),
            )
            .withColumn("window_start", col("window.start"))
            .withColumn("start_day", utc_day("window_start"))
        )
        return start_stream(activity, self._write, self.progress_path, config)

    def read(self) -> DataFrame:
        """Return all windows, including those still open."""
        return self.windows.read().drop("start_day")

    def _write(self, batch_df: DataFrame, batch: Batch) -> None:
        # A day has few rows per category, so repartition to avoid a small file per state partition.
        self.windows.upsert(batch_df.repartition("start_day"), batch)


class UserVisits:
    """Sessionizes each user's events, splitting on inactivity longer than `session_gap`."""

    def __init__(self, warehouse: Warehouse, session_gap: timedelta = 30 * MINUTE):
        self.pause = session_gap
        self.progress_path = warehouse.progress_path("user_visits")
        self.finished = Table(
            warehouse.spark,
            warehouse.path("user_visits"),
            "user_id string, started_at timestamp, ended_at timestamp, events bigint, score bigint",
        )

    def start(self, topic: Topic, config: Pace) -> StreamingQuery:
        """Start a query that appends each session once no further event can extend it."""
        sessions = (
            _get_watermarked_events(topic, config)
            .where(all_non_empty("user_id"))
            .groupBy(
                session_window("event_time", format_interval(self.pause)), "user_id"
            )
            .agg(count("*").alias("count"), F.sum("event_weight").alias("sum"))
        )
        output_df = self._as_visits(sessions)
        return start_stream(
            output_df, self._write, self.progress_path, config, "append"
        )

    def read(self) -> DataFrame:
        """Return all sessions of a stopped query. Open sessions are read from its state store."""
        spark = self.finished.spark
        closed_sessions = self.finished.read()
        if not HadoopDirectory(spark, self.progress_path).exists("state"):
            return closed_sessions
        open_sessions = (
            spark.read.format("statestore").load(self.progress_path).select("value.*")
        )
        return closed_sessions.unionByName(self._as_visits(open_sessions))

    def _write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.finished.append(batch_df, batch)
        self.finished.compact_if_due(batch)

    def _as_visits(self, sessions: DataFrame) -> DataFrame:
        # `count` and `sum` match the names Spark gives these aggregates in the state store.
        return sessions.select(
            "user_id",
            col("session_window.start").alias("started_at"),
            add_duration("session_window.end", -self.pause).alias("ended_at"),
            col("count").alias("events"),
            col("sum").alias("score"),
        )


def _get_watermarked_events(topic: Topic, config: Pace) -> DataFrame:
    events = read_on_time_events(topic, config)
    return events.withWatermark("event_time", format_interval(2 * ALLOWED_LATENESS))


def _aggregate_by_day(
    events: DataFrame, keys: list[str], score_column: str
) -> DataFrame:
    totals = compute_running_totals(
        events, [F.window("event_time", "1 day"), *keys], score_column
    )
    return totals.withColumn("event_day", utc_day("window.start")).drop("window")
