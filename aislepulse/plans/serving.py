"""Queries that serve the storefront from stored scores and maintain the score stores."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislepulse.functions.times import DAY, date_range
from aislepulse.layouts import PRODUCT_RANKS, PRODUCT_SCORES, USER_HISTORY, USER_SCORES
from aislepulse.operators import expiry, score_logs, serving
from aislepulse.operators.refine import messages_to_events
from aislepulse.operators.relational import filter_by_key, stack
from aislepulse.plans.context import AS_OF, resolve_output_path, save_and_reload
from aislepulse.sources import tables
from aislepulse.storage.answers import ServingSnapshot
from aislepulse.storage.keyed import ExpiringStore


def merge_history_today(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """Return the nightly, running and combined category scores for all users or a given user."""
    history_df = filter_by_key(
        tables.user_history_store(spark, data_dir), "user_id", user_id
    )
    log_df = filter_by_key(tables.user_score_log(spark, data_dir), "user_id", user_id)
    return serving.merge_preferences(
        expiry.get_live_entries_from_snapshot(history_df, USER_HISTORY, as_of),
        expiry.get_live_entries_from_log(log_df, USER_SCORES, as_of),
    )


def serve_user_top3(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """Return the top three categories for each user, or for a given user."""
    return serving.get_top_categories(
        merge_history_today(spark, data_dir, as_of, user_id)
    )


def serve_preference_shares(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """Return the preference chart's category shares for each user, or for a given user."""
    return serving.compute_preference_shares(
        serve_user_top3(spark, data_dir, as_of, user_id)
    )


def serve_categories(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (AS_OF, AS_OF + 2 * DAY),
) -> DataFrame:
    """List the categories with an unexpired ranking at each timestamp in `moments`.

    The defaults are `AS_OF` and two days later, to show the menu after two days without writes.
    """
    end_times = [as_of.astimezone(UTC) for as_of in moments]
    date_ranges = [
        date_range((end - PRODUCT_SCORES.lifetime).date(), end.date())
        for end in end_times
    ]
    log_df = tables.product_score_log(
        spark, data_dir, {day for days in date_ranges for day in days}
    )
    return serving.build_category_menu(log_df, moments)


def serve_category_top5(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    category: str | None = None,
) -> DataFrame:
    """Return the five most popular products for each unexpired category, or for a given one."""
    log_df = filter_by_key(
        tables.product_score_log(spark, data_dir), "category_code", category
    )
    return serving.get_top_products(
        expiry.get_live_entries_from_log(log_df, PRODUCT_SCORES, as_of)
    )


def serve_yesterday_top5(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    category: str | None = None,
) -> DataFrame:
    """Return the top five products by nightly total for each unexpired category, or a given one."""
    totals_df = filter_by_key(
        tables.product_rank_store(spark, data_dir), "category_code", category
    )
    live_df = expiry.get_live_entries_from_snapshot(totals_df, PRODUCT_RANKS, as_of)
    return serving.get_top_products(live_df, PRODUCT_RANKS.score, kept=["written_at"])


def publish_serving_answers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish precomputed responses for every user and category to make point lookups cheap."""
    responses_df = serving.answers(
        expiry.get_live_entries_from_snapshot(
            tables.user_history_store(spark, data_dir), USER_HISTORY, as_of
        ),
        expiry.get_live_entries_from_log(
            tables.user_score_log(spark, data_dir), USER_SCORES, as_of
        ),
        expiry.get_live_entries_from_log(
            tables.product_score_log(spark, data_dir), PRODUCT_SCORES, as_of
        ),
    )
    snapshot = ServingSnapshot(spark, resolve_output_path(spark, "answers", out_dir))
    snapshot.publish(responses_df)
    return snapshot.read()


def restore_user_store(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the running user score store from its log, excluding expired entries."""
    store = ExpiringStore(
        spark, resolve_output_path(spark, "user_scores", out_dir), USER_SCORES
    )
    store.load(
        expiry.get_live_entries_from_log(
            tables.user_score_log(spark, data_dir), USER_SCORES, as_of
        )
    )
    return store.read(as_of).drop("event_time", "batch_id")


def latest_product_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the product score log into a snapshot of each product's latest write."""
    latest_df = score_logs.get_latest_product_writes(
        tables.product_score_log(spark, data_dir)
    )
    return save_and_reload(latest_df, "latest_product_scores", out_dir)


def product_score_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the product score log from the topic by simulating one-minute triggers."""
    log_df = score_logs.simulate_product_score_log(
        messages_to_events(tables.topic_messages(spark, data_dir))
    )
    return save_and_reload(log_df, "product_score_changes", out_dir)


def expire_store_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the expiration time and status at `as_of` of every key in the four stores."""
    stores = (
        ("user_today", tables.user_score_log, USER_SCORES),
        ("product_today", tables.product_score_log, PRODUCT_SCORES),
        ("user_history", tables.user_history_store, USER_HISTORY),
        ("product_yesterday", tables.product_rank_store, PRODUCT_RANKS),
    )
    expiration_dfs = [
        expiry.compute_key_expirations(
            read_table(spark, data_dir), layout, as_of
        ).select(lit(store_name).alias("store"), "*")
        for store_name, read_table, layout in stores
    ]
    return stack(*expiration_dfs)
