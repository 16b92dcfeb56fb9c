"""Running, daily and time-decayed aggregations of event weights."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, posexplode, when

from aislepulse.functions.events import event_day, has_event_time
from aislepulse.functions.times import DAY, in_date_range
from aislepulse.rules import DECAY_FACTORS

# Decay factors use four-decimal fixed-point precision. Summing integers and dividing once preserves
# ties and lets sums cancel to exactly 0, regardless of Spark's aggregation order.
_FIXED_POINT_SCALE = 10_000


def compute_running_totals(
    events: DataFrame, keys: Sequence[Column | str], score_col: str
) -> DataFrame:
    """Return each group's total event weight as `score_col`, with its latest `event_time`."""
    return events.groupBy(*keys).agg(
        F.sum("event_weight").alias(score_col), F.max("event_time").alias("event_time")
    )


def compute_daily_totals(events: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's `score` per `event_day`, excluding events without a timestamp."""
    timestamped_events = events.where(has_event_time())
    return timestamped_events.groupBy(event_day(), *keys).agg(
        F.sum("event_weight").alias("score")
    )


def compute_previous_day_totals(events: DataFrame, run_date: date) -> DataFrame:
    """Compute `daily_score` per category and product for the day before `run_date`."""
    return (
        events.where(in_date_range("event_time", run_date - DAY, run_date - DAY))
        .groupBy("category_code", "product_id")
        .agg(F.sum("event_weight").alias("daily_score"))
    )


def compute_decayed_preferences(
    events: DataFrame, run_date: date, factors: Sequence[float] = DECAY_FACTORS
) -> DataFrame:
    """Compute time-decayed scores per user and category over the days before `run_date`.

    `score_<n>` is the total event weight n days earlier. `final_score` is the sum of those daily
    scores, weighted by `factors`.
    """
    daily_sums, weighted_total = [], lit(0)
    for days_ago, scaled_factor in enumerate(_to_fixed_point(factors), start=1):
        day = run_date - days_ago * DAY
        weight = when(
            in_date_range("event_time", day, day), col("event_weight")
        ).otherwise(0)
        daily_sums.append(F.sum(weight).alias(f"score_{days_ago}"))
        weighted_total += col(f"score_{days_ago}") * scaled_factor
    return (
        events.where(
            in_date_range("event_time", run_date - len(factors) * DAY, run_date - DAY)
        )
        .groupBy("user_id", "category_code")
        .agg(*daily_sums)
        .withColumn("final_score", weighted_total / _FIXED_POINT_SCALE)
    )


def compute_rolling_preferences(
    events: DataFrame, factors: Sequence[float] = DECAY_FACTORS
) -> DataFrame:
    """Compute the `final_score` of `compute_decayed_preferences` for every `run_date` in one scan.

    Daily aggregation leaves one row per user, day and category, so repartitioning by user is safe
    from skew. Per-user rankings on the result need no further shuffle.
    """
    exploded_factors = posexplode(lit(_to_fixed_point(factors))).alias("gap", "points")
    run_date = date_add("event_day", col("gap") + 1).alias("run_date")
    return (
        compute_daily_totals(events, "user_id", "category_code")
        .repartition("user_id")
        .select("*", exploded_factors)
        .groupBy(run_date, "user_id", "category_code")
        .agg(
            (F.sum(col("score") * col("points")) / _FIXED_POINT_SCALE).alias(
                "final_score"
            )
        )
    )


def _to_fixed_point(factors: Sequence[float]) -> list[int]:
    return [round(factor * _FIXED_POINT_SCALE) for factor in factors]
