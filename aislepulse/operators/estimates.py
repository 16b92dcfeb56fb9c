"""Approximate distinct user counts and score distributions using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from aislepulse.functions.events import event_day, has_event_time
from aislepulse.functions.text import all_non_empty
from aislepulse.operators.relational import null_safe_join

# 2**14 HyperLogLog buckets give a standard error of 0.8% using at most 16 KB.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_user_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of active users per day and category."""
    return (
        events.where(has_event_time() & all_non_empty("user_id"))
        .groupBy(event_day(), "category_code")
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_daily_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `users` per day and category; a null category marks the daily total."""
    rollup_categories = explode(array("category_code", lit(None)))
    return (
        sketches.withColumn("category_code", rollup_categories)
        .groupBy("event_day", "category_code")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct users per category over the `window_days` ending on each sketch's day."""
    return (
        sketches.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy(date_add("event_day", "age").alias("event_day"), "category_code")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"),
            F.min("age").alias("freshest"),
        )
        .where(col("freshest") == 0)
        .drop("freshest")
    )


def estimate_score_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of per-user total scores in each category."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        events.where(all_non_empty("user_id"))
        .groupBy("category_code", "user_id")
        .agg(F.sum("event_weight").alias("total"))
        .groupBy("category_code")
        .agg(
            count("*").alias("users"),
            lit(list(percentiles)).alias("percent"),
            percentile_approx("total", quantiles, QUANTILE_ACCURACY).alias("score"),
        )
        .select("category_code", "users", inline(arrays_zip("percent", "score")))
        .select("category_code", "percent", "users", "score")
    )


def find_heavy_hitters(events: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Return products with at least 1 / `share_denominator` of their category's events.

    Counts are exact: map-side aggregation already limits the shuffle to one row per product and
    task.
    """
    counts = (
        events.where(all_non_empty("product_id"))
        .groupBy("category_code", "product_id")
        .agg(count("*").alias("events"))
    )
    totals = counts.groupBy("category_code").agg(
        F.sum("events").alias("category_events")
    )
    counts_with_totals = null_safe_join(counts, totals, ["category_code"])
    return counts_with_totals.where(
        col("events") * share_denominator >= col("category_events")
    )
