"""Data quality reports on missing values and duplicate events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from aislepulse.functions.events import event_day, is_event_type
from aislepulse.functions.text import all_non_empty
from aislepulse.operators.ranking import product_order, rank_all
from aislepulse.rules import DEFAULT_CATEGORY, EVENT_KEY, EVENT_WEIGHTS
from aislepulse.schemas import MESSAGE_ID
from aislepulse.scratch import checkpoint

_PRODUCT_KEY = ("category_code", "product_id")


def compute_daily_profile(events: DataFrame) -> DataFrame:
    """Compute daily data quality metrics.

    Counts rows, duplicates, missing IDs, unknown event types, default categories and the rows of
    the most active user.
    """
    issue_conditions = {
        "no_user": ~all_non_empty("user_id"),
        "no_product": ~all_non_empty("product_id"),
        "no_session": ~all_non_empty("user_session"),
        "unknown_type": col("event_type").isNull() | ~is_event_type(*EVENT_WEIGHTS),
        "default_category": col("category_code") == DEFAULT_CATEGORY,
    }
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("row_count", "repeated_rows", *issue_conditions)
    ]
    top_user_rows = F.max(when(all_non_empty("user_id"), col("row_count")).otherwise(0))
    return (
        events.groupBy(*EVENT_KEY)
        .agg(
            count("*").alias("row_count"),
            (count("*") - 1).alias("repeated_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
        .groupBy(event_day(), "user_id")
        .agg(*sum_exprs)
        .groupBy("event_day")
        .agg(*sum_exprs, top_user_rows.alias("top_user_rows"))
    )


def compute_score_inflation(events: DataFrame) -> DataFrame:
    """Return raw and deduplicated scores and ranks for products whose two scores differ."""
    score_types = ["live", "clean"]
    scores = checkpoint(_compute_raw_and_deduplicated_scores(events)).unpivot(
        _PRODUCT_KEY, score_types, "kind", "score"
    )
    pivot_exprs = [
        F.max(when(col("kind") == score_type, col(metric))).alias(
            f"{score_type}_{metric}"
        )
        for metric in ("score", "position")
        for score_type in score_types
    ]
    return (
        rank_all(scores, ["category_code", "kind"], product_order("score"))
        .groupBy(*_PRODUCT_KEY)
        .agg(*pivot_exprs)
        .where(col("live_score") != col("clean_score"))
    )


def _compute_raw_and_deduplicated_scores(events: DataFrame) -> DataFrame:
    # Duplicates may differ in category; the deduplicated score uses that of the first message.
    first_message = col("first")
    weight = col("event_weight")
    is_first = first_message == F.min(first_message).over(
        Window.partitionBy(*EVENT_KEY)
    )
    return (
        events.where(all_non_empty("product_id"))
        .groupBy(*EVENT_KEY, "category_code", "event_weight")
        .agg(
            count("*").alias("copies"),
            F.min(struct("received_at", *MESSAGE_ID)).alias("first"),
        )
        .withColumn("clean", when(is_first, weight).otherwise(0))
        .groupBy(*_PRODUCT_KEY)
        .agg(F.sum(weight * col("copies")).alias("live"), F.sum("clean").alias("clean"))
    )
