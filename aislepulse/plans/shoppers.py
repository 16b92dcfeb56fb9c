"""Shopper analytics queries: preferences, sessions and purchase journeys."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from aislepulse.jobs.nightly import get_input_days
from aislepulse.operators import audiences, components, journeys
from aislepulse.plans.context import AS_OF, RUN_DATE
from aislepulse.sources import tables


def favorite_category_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users whose top category changed from the previous day, per run date."""
    return audiences.count_top_category_changes(tables.lake_events(spark, data_dir))


def personal_product_picks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Recommend the top products in each user's top categories, excluding their past purchases."""
    return audiences.recommend_products(tables.lake_events(spark, data_dir), run_date)


def category_top_users(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build each category's campaign audience: the top 10% of its users by preference score."""
    return audiences.get_top_users(
        tables.lake_events(spark, data_dir, get_input_days(run_date)), run_date
    )


def preference_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest preferences by measuring how often purchases are in the buyer's top categories."""
    return audiences.compute_hit_rates(tables.lake_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active users, buyers and retention for each weekly cohort."""
    return audiences.compute_cohort_retention(tables.lake_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions into connected components, e.g. a person or household."""
    return components.group_linked_accounts(tables.lake_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, activity, score and entry product."""
    return journeys.summarize_sessions(tables.lake_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-session view, cart and purchase funnel for each category."""
    return journeys.compute_funnel(tables.lake_events(spark, data_dir))


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List products added to a cart at least a day ago and not purchased or removed since."""
    return journeys.find_abandoned_carts(tables.lake_events(spark, data_dir), as_of)


def view_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the buyer's views of that product in a three-day lookback window."""
    return journeys.count_views_before_purchases(tables.lake_events(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between categories within sessions, including session exits."""
    return journeys.count_category_transitions(tables.lake_events(spark, data_dir))
