"""Product leaderboards and rank changes over time."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)

from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import (
    HOUR,
    MICROSECOND,
    add_duration,
    period_index,
    period_start,
)
from aislepulse.operators.ranking import product_order, top_k
from aislepulse.operators.relational import null_safe_join, get_latest_per_key
from aislepulse.operators.scores import compute_daily_totals
from aislepulse.rules import TOP_PRODUCTS
from aislepulse.scratch import materialize

_LEADERBOARD_KEY = ("event_day", "category_code")
_PRODUCT_KEY = ("product_id", "category_code")


def get_daily_top_products(totals: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top `k` products by `score` for each day and category."""
    top_products = top_k(totals, _LEADERBOARD_KEY, product_order("score"), k)
    return top_products.select(*_LEADERBOARD_KEY, "position", "product_id", "score")


def compute_rank_changes(events: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return each day's top products with their position in the previous day's full ranking.

    The previous position is computed by counting higher-ranked products, which avoids a full sort.
    """
    totals = materialize(_compute_daily_product_scores(events))
    top_products = materialize(get_daily_top_products(totals, k))
    previous_totals = totals.withColumn("event_day", date_add("event_day", 1))
    previous_scores = materialize(
        top_products.drop("score").join(
            previous_totals, [*_LEADERBOARD_KEY, "product_id"]
        )
    )
    sort_key = struct("score", "product_id")
    previous_ranks = (
        null_safe_join(
            previous_totals.select(*_LEADERBOARD_KEY, sort_key.alias("rival")),
            previous_scores,
            _LEADERBOARD_KEY,
        )
        .where(col("rival") >= sort_key)
        .groupBy(*_LEADERBOARD_KEY, "position")
        .agg(count("*").alias("previous_position"))
    )
    is_new_entry = coalesce(col("previous_position") > k, lit(True))
    return top_products.join(
        previous_ranks, [*_LEADERBOARD_KEY, "position"], "left"
    ).withColumn("entered", is_new_entry)


def get_trending_products(
    events: DataFrame, lookback_days: int = 3, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top `k` products per day and category by gain over their trailing average."""
    day_window = Window.partitionBy(*_PRODUCT_KEY).orderBy(unix_date("event_day"))
    lookback_window = day_window.rangeBetween(-lookback_days, -1)
    gains = (
        _compute_daily_product_scores(events)
        .withColumn(
            "prior_score", coalesce(F.sum("score").over(lookback_window), lit(0))
        )
        .withColumn(
            "gain", (col("score") * lookback_days - col("prior_score")) / lookback_days
        )
        .where(col("gain") > 0)
    )
    top_products = top_k(gains, _LEADERBOARD_KEY, product_order("gain"), k)
    return top_products.select(
        *_LEADERBOARD_KEY, "position", "product_id", "score", "prior_score", "gain"
    )


def get_hourly_top_products(
    score_log: DataFrame,
    start_time: datetime,
    end_time: datetime,
    k: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return each category's top products at every full hour from `start_time` to `end_time`.

    Each logged score is valid for an interval of hours. Among scores with the same interval, only
    the top `k` can appear in the result, so only those are exploded into hourly rows.
    """
    start_hour, end_hour = (
        period_index(lit(timestamp), HOUR) for timestamp in (start_time, end_time)
    )
    next_full_hour = period_index(add_duration("written_at", -MICROSECOND), HOUR) + 1
    writes = score_log.where(col("written_at") <= end_time).select(
        *_PRODUCT_KEY,
        greatest(next_full_hour, start_hour).alias("from_hour"),
        "written_at",
        "batch_id",
        col("pop_score").alias("score"),
    )
    latest_scores = get_latest_per_key(
        writes, [*_PRODUCT_KEY, "from_hour"], ["written_at", "batch_id", "score"]
    )
    next_update_hour = lead("from_hour").over(
        Window.partitionBy(*_PRODUCT_KEY).orderBy("from_hour")
    )
    intervals = latest_scores.withColumn(
        "to_hour", coalesce(next_update_hour - 1, end_hour)
    )
    order_by = product_order("score")
    candidates = (
        top_k(intervals, ["category_code", "from_hour", "to_hour"], order_by, k)
        .withColumn("hour", explode(sequence("from_hour", "to_hour")))
        .withColumn("as_of", period_start(col("hour"), HOUR))
    )
    top_products = top_k(candidates, ["as_of", "category_code"], order_by, k)
    return top_products.select(
        "as_of", "category_code", "position", "product_id", "score"
    )


def _compute_daily_product_scores(events: DataFrame) -> DataFrame:
    return compute_daily_totals(
        events.where(all_non_empty("product_id")), *_PRODUCT_KEY
    )
