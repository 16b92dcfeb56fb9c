"""Queries that run a streaming job over the entire archived topic and return its stored output.

Jobs that do not depend on message order read the archive in place, unless a number of `batches`
is requested. Otherwise the archive is first replayed in arrival order.
"""

import math
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from aislepulse.functions.times import utc_day
from aislepulse.jobs.nightly import (
    union_nightly_stores,
    due_at,
    get_input_days,
    upsert_preferences,
)
from aislepulse.jobs.storefront import favorite_categories
from aislepulse.operators.gate import parse_day_markers
from aislepulse.operators.relational import stack
from aislepulse.plans.context import (
    RUN_DATE,
    create_empty_warehouse,
    build_replay_config,
    create_warehouse_with_lake,
)
from aislepulse.scratch import new_scratch_path
from aislepulse.sources import tables
from aislepulse.sources.topic import FileTopic, Topic
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming import application, windows
from aislepulse.streaming.carts import CartConversions
from aislepulse.streaming.catalog import ProductCatalog
from aislepulse.streaming.expiring import ExpiringUserScores
from aislepulse.streaming.lake_totals import DailyProductTotals
from aislepulse.streaming.recovery import BootstrappedScores
from aislepulse.streaming.runner import MaterializedView, Pace

# Micro-batches used to replay a small archive. A large one needs more because file size is capped.
REPLAY_BATCHES = 3


def stream_refined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the refined table, dropping duplicates and late events."""
    warehouse = create_empty_warehouse(spark)
    topic, config = _prepare_replay(spark, data_dir)
    application.start_refined_events(topic, warehouse, config).awaitTermination()
    return warehouse.lake.read()


def stream_user_scores(
    spark: SparkSession, data_dir: str, batches: int = 0
) -> DataFrame:
    """Maintain each user's running score per category in a keyed store and a log."""
    store = _run_sink_to_completion(
        spark, data_dir, application.start_user_scores, batches
    ).user_scores
    scores_df = store.read(datetime.now(UTC))
    return scores_df.select("user_id", "category_code", "total_score", "event_time")


def stream_product_scores(
    spark: SparkSession, data_dir: str, batches: int = 0
) -> DataFrame:
    """Maintain each product's running score per category in a keyed store and a log."""
    store = _run_sink_to_completion(
        spark, data_dir, application.start_product_scores, batches
    ).product_scores
    scores_df = store.read(datetime.now(UTC))
    return scores_df.select("category_code", "product_id", "pop_score", "event_time")


def stream_day_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each day as closed once event time is ten minutes into the next day."""
    markers = _run_sink_to_completion(
        spark, data_dir, application.start_day_markers
    ).markers
    return parse_day_markers(markers.listing()).select("closed_day", "object_key")


def stream_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming application and union its refined events and both score stores."""
    warehouse = create_empty_warehouse(spark)
    topic, config = _prepare_replay(spark, data_dir)
    application.run_application(topic, warehouse, config)
    now = datetime.now(UTC)
    sink_dfs = {
        "refined": warehouse.lake.read().withColumnRenamed("event_weight", "score"),
        "user": warehouse.user_scores.read(now).withColumnRenamed(
            "total_score", "score"
        ),
        "product": warehouse.product_scores.read(now).withColumnRenamed(
            "pop_score", "score"
        ),
    }
    combined_df = stack(
        *(df.withColumn("sink", lit(name)) for name, df in sink_dfs.items())
    )
    return combined_df.select(
        "sink",
        "user_id",
        "category_code",
        "product_id",
        "event_type",
        "event_time",
        "score",
    )


def stream_with_nightly_runs(
    spark: SparkSession, data_dir: str, lake_format: str = "parquet"
) -> DataFrame:
    """Stream into an existing lake, run the nightly job as each day closes, and return the output."""
    warehouse = create_warehouse_with_lake(
        tables.lake_events(spark, data_dir), lake_format
    )
    topic, config = _prepare_replay(spark, data_dir)
    application.run_with_nights(topic, warehouse, config, clock=due_at)
    daily_counts_df = (
        warehouse.lake.read_days(warehouse.run_dates.finished())
        .groupBy(utc_day("event_time").alias("run_date"), "category_code")
        .agg(lit("lake").alias("store"), count("*").cast("double").alias("score"))
    )
    combined_df = stack(
        union_nightly_stores(warehouse, lambda store: store.runs.read()),
        daily_counts_df,
    )
    return combined_df.select(
        "run_date", "store", "member_id", "category_code", "score"
    )


def stream_scores_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap running scores from the lake's totals, then add messages missing from the lake."""
    job = BootstrappedScores(create_empty_warehouse(spark))
    job.seed(tables.lake_events(spark, data_dir))
    job.run(
        tables.open_archived_topic(spark, data_dir),
        build_replay_config(spark, data_dir),
    )
    return job.read()


def events_to_user_top3(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's top three categories from streaming scores plus one nightly run."""
    warehouse = _run_sink_to_completion(spark, data_dir, application.start_user_scores)
    events_df = tables.lake_events(spark, data_dir, get_input_days(run_date))
    now = datetime.now(UTC)
    upsert_preferences(events_df, warehouse.user_history, run_date, now)
    return favorite_categories(warehouse, now)


def stream_daily_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-category user scores that reset daily."""
    return _run_view_to_completion(spark, data_dir, windows.DailyUserScores)


def stream_daily_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five products per category and day."""
    return _run_view_to_completion(spark, data_dir, windows.DailyTopProducts)


def stream_sliding_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category's activity over a one-hour window that slides every ten minutes."""
    return _run_view_to_completion(spark, data_dir, windows.CategoryTrends)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than 30 minutes."""
    return _run_view_to_completion(spark, data_dir, windows.UserVisits)


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart event with a purchase in the following hour, if there is one."""
    return _run_view_to_completion(spark, data_dir, CartConversions)


def stream_expiring_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running user scores that expire after 24 hours of inactivity."""
    return _run_view_to_completion(spark, data_dir, ExpiringUserScores)


def stream_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's latest known category, brand and price."""
    return _run_view_to_completion(spark, data_dir, ProductCatalog)


def stream_lake_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the refined table as a stream and incrementally update daily product totals."""
    job = DailyProductTotals(
        create_warehouse_with_lake(tables.lake_events(spark, data_dir))
    )
    job.start(
        Pace(intake=math.ceil(len(job.lake.files()) / REPLAY_BATCHES))
    ).awaitTermination()
    return job.read()


def _prepare_replay(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> tuple[FileTopic, Pace]:
    config = build_replay_config(spark, data_dir)
    if not batches:
        return tables.open_archived_topic(spark, data_dir), config
    topic = FileTopic(spark, new_scratch_path(spark, "topic"))
    topic.replay(tables.topic_messages(spark, data_dir), batches * config.intake)
    return topic, config


def _run_sink_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[Topic, Warehouse, Pace], StreamingQuery],
    batches: int = 0,
) -> Warehouse:
    warehouse = create_empty_warehouse(spark)
    topic, config = _prepare_replay(spark, data_dir, batches)
    start(topic, warehouse, config).awaitTermination()
    return warehouse


def _run_view_to_completion(
    spark: SparkSession, data_dir: str, create: Callable[[Warehouse], MaterializedView]
) -> DataFrame:
    view = create(create_empty_warehouse(spark))
    view.start(*_prepare_replay(spark, data_dir)).awaitTermination()
    return view.read()
