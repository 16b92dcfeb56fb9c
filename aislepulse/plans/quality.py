"""Queries that check event data quality and repair the refined table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislepulse.functions.times import DAY
from aislepulse.jobs import maintenance
from aislepulse.layouts import PRODUCT_SCORES, USER_SCORES
from aislepulse.operators import arrivals, quality, robots, score_logs
from aislepulse.operators.refine import messages_to_events
from aislepulse.operators.relational import stack
from aislepulse.plans.context import (
    AS_OF,
    create_empty_warehouse,
    create_warehouse_with_lake,
)
from aislepulse.rules import EVENT_WEIGHTS
from aislepulse.sources import tables


def lake_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the refined table by day: volume, duplicates, missing IDs and unknown event types."""
    return quality.compute_daily_profile(tables.lake_events(spark, data_dir))


def robot_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely bots by daily event volume or peak rate, and report their score contribution."""
    return robots.detect_bot_days(tables.lake_events(spark, data_dir))


def robot_free_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top five products per category, excluding bot events."""
    return robots.get_top_products_excluding_bots(tables.lake_events(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages that arrive behind the watermark, and flag events the stream may drop."""
    return arrivals.find_late_arrivals(
        messages_to_events(tables.topic_messages(spark, data_dir))
    )


def lateness_allowance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the refined stream's potential data loss for watermarks from a minute to a day."""
    return arrivals.estimate_watermark_losses(
        messages_to_events(tables.topic_messages(spark, data_dir))
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check topic partitions for skew, missing offsets and delayed messages."""
    return arrivals.compute_partition_health(
        messages_to_events(tables.topic_messages(spark, data_dir))
    )


def duplicate_score_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate messages affect running product scores and ranks."""
    return quality.compute_score_inflation(
        messages_to_events(tables.topic_messages(spark, data_dir))
    )


def score_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect streaming state resets and count replayed rows in the user and product score logs."""
    user_runs = score_logs.summarize_stream_runs(
        tables.user_score_log(spark, data_dir), USER_SCORES
    )
    product_runs = score_logs.summarize_stream_runs(
        tables.product_score_log(spark, data_dir), PRODUCT_SCORES
    )
    return stack(
        user_runs.select(lit("user").alias("log"), "*"),
        product_runs.select(lit("product").alias("log"), "*"),
    )


def reweight_lake(
    spark: SparkSession, data_dir: str, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Apply the event weights to the whole refined table, and report what changed."""
    lake = create_empty_warehouse(spark).lake
    lake.append(tables.lake_events(spark, data_dir))
    return maintenance.reweight_events(lake, weights)


def repair_lake_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed events in the refined table, and report the removed duplicates."""
    return maintenance.deduplicate_events(
        create_warehouse_with_lake(tables.lake_events(spark, data_dir)).lake
    )


def anonymise_inactive_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 14
) -> DataFrame:
    """Remove inactive users' IDs from the refined table, and return a summary of the result."""
    lake = create_warehouse_with_lake(tables.lake_events(spark, data_dir)).lake
    stores = tables.user_score_log(spark, data_dir), tables.user_history_store(
        spark, data_dir
    )
    return maintenance.anonymise_inactive(lake, stack(*stores), as_of - days * DAY)
