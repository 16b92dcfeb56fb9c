"""Detect bot accounts and exclude them from product rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    unix_micros,
    when,
)

from aislepulse.functions.events import event_day, has_event_time
from aislepulse.functions.text import empty_as_null, all_non_empty
from aislepulse.functions.times import MICROSECOND, MINUTE, add_duration, period_index
from aislepulse.operators.ranking import product_order, top_k
from aislepulse.operators.relational import null_safe_join
from aislepulse.operators.timelines import TIME_SLICE
from aislepulse.rules import TOP_PRODUCTS
from aislepulse.scratch import materialize

_USER_DAY = ["user_id", "event_day"]


def detect_bot_days(
    events: DataFrame, day_limit: int = 200, minute_limit: int = 30
) -> DataFrame:
    """Return user-days with at least `day_limit` events, or `minute_limit` in any 60 seconds."""
    valid_events = events.where(has_event_time() & all_non_empty("user_id")).select(
        "*", event_day()
    )
    daily_counts = valid_events.groupBy(*_USER_DAY).count()
    # Prefilter before the sliding window: few users reach even the lower limit in a whole day.
    candidate_days = materialize(
        daily_counts.where(col("count") >= min(day_limit, minute_limit))
    )
    event_counts = valid_events.groupBy(*_USER_DAY, "event_time", "product_id").agg(
        count("*").alias("events"), F.sum("event_weight").alias("score")
    )
    candidate_counts = null_safe_join(event_counts, candidate_days, _USER_DAY, "semi")
    return (
        candidate_counts.groupBy(*_USER_DAY)
        .agg(
            F.sum("events").alias("events"),
            count_distinct(empty_as_null("product_id")).alias("products"),
            F.sum("score").alias("score"),
        )
        .join(_compute_peak_events_per_minute(candidate_counts), _USER_DAY)
        .where((col("events") >= day_limit) | (col("peak_minute") >= minute_limit))
        .select(*_USER_DAY, "events", "peak_minute", "products", "score")
    )


def get_top_products_excluding_bots(
    events: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products per day and category by non-bot `score`, with their `robot_score`."""
    ranking_keys = ["event_day", "category_code"]
    is_bot = col("is_robot")
    weight = col("event_weight")
    bot_days = materialize(
        detect_bot_days(events).select(*_USER_DAY, lit(True).alias("is_robot"))
    )
    # Bots are the hot keys of this join, so pre-aggregate by product to reduce skew.
    user_product_weights = (
        events.where(has_event_time() & all_non_empty("product_id"))
        .groupBy("user_id", event_day(), "category_code", "product_id")
        .agg(F.sum(weight).alias("event_weight"))
    )
    totals = (
        null_safe_join(user_product_weights, bot_days, _USER_DAY, "left")
        .groupBy(*ranking_keys, "product_id")
        .agg(
            F.sum(when(is_bot.isNull(), weight)).alias("score"),
            F.sum(when(is_bot, weight).otherwise(0)).alias("robot_score"),
        )
        .where(col("score").isNotNull())
    )
    top_products = top_k(totals, ranking_keys, product_order("score"), k)
    return top_products.select(
        *ranking_keys, "position", "product_id", "score", "robot_score"
    )


def _compute_peak_events_per_minute(event_counts: DataFrame) -> DataFrame:
    """Return the maximum `events` in any 60-second sliding window, per user and day.

    Each time slice is processed independently and includes the last minute of the previous slice.
    """
    slices = sequence(
        period_index("event_time", TIME_SLICE),
        period_index(add_duration("event_time", MINUTE), TIME_SLICE),
    )
    running_window = Window.partitionBy(*_USER_DAY, "slice").orderBy("micros")
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -(MINUTE // MICROSECOND)
    )
    minute_count = F.sum("events").over(running_window) - coalesce(
        F.sum("events").over(expired_window), lit(0)
    )
    return (
        event_counts.groupBy(*_USER_DAY, "event_time")
        .agg(F.sum("events").alias("events"))
        .withColumns({"slice": explode(slices), "micros": unix_micros("event_time")})
        .withColumn("in_minute", minute_count)
        .groupBy(*_USER_DAY)
        .agg(F.max("in_minute").alias("peak_minute"))
    )
