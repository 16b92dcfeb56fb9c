"""Approximate queries that accept a small error in exchange for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from aislepulse.operators import estimates
from aislepulse.plans.context import save_and_reload
from aislepulse.sources import tables


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active users per day and category, and per day overall."""
    return estimates.estimate_daily_users(
        estimates.build_user_sketches(tables.lake_events(spark, data_dir))
    )


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a small sketch per day and category, then estimate weekly users from the sketches."""
    sketches = estimates.build_user_sketches(tables.lake_events(spark, data_dir))
    return estimates.estimate_rolling_reach(
        save_and_reload(sketches, "user_sketches", out_dir)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of user scores per category."""
    return estimates.estimate_score_quantiles(tables.lake_events(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.1% of their category's events."""
    return estimates.find_heavy_hitters(tables.lake_events(spark, data_dir))
