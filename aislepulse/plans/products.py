"""Product queries: categories, rankings, affinity and similarity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislepulse.functions.times import HOUR
from aislepulse.operators import (
    affinity,
    catalog,
    leaderboards,
    sales,
    similarity,
    walks,
)
from aislepulse.operators.refine import decode
from aislepulse.plans.context import AS_OF
from aislepulse.sources import tables


def infer_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing product categories from other products with the same category ID."""
    return catalog.inferred_categories(decode(tables.topic_messages(spark, data_dir)))


def category_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scores to every level of the dot-separated category hierarchy."""
    return catalog.rollup_category_scores(
        decode(tables.topic_messages(spark, data_dir))
    )


def brand_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated purchases and their revenue by day, category and brand."""
    return sales.compute_brand_revenue(tables.topic_messages(spark, data_dir))


def product_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's category history as validity intervals (SCD Type 2)."""
    return catalog.build_category_history(tables.lake_events(spark, data_dir))


def daily_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top five products per category, with their previous-day rank."""
    return leaderboards.compute_rank_changes(tables.lake_events(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top five products per category by gain over their trailing average."""
    return leaderboards.get_trending_products(tables.lake_events(spark, data_dir))


def hourly_leaderboard_history(
    spark: SparkSession, data_dir: str, last: datetime = AS_OF, hours: int = 96
) -> DataFrame:
    """Rebuild hourly snapshots of each category's top five products for the last `hours` hours."""
    score_log = tables.product_score_log(spark, data_dir)
    return leaderboards.get_hourly_top_products(
        score_log, last - (hours - 1) * HOUR, last
    )


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often viewed in the same session as each product."""
    return affinity.get_top_coviewed_products(tables.lake_events(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets: products carted or purchased together in at least three sessions."""
    return affinity.find_frequent_itemsets(tables.lake_events(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose user sets have a high Jaccard similarity."""
    return similarity.find_similar_audiences(tables.lake_events(spark, data_dir))


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over the graph of in-session view transitions."""
    return walks.walk_ranks(tables.lake_events(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a browsing path from each product ends in a purchase."""
    return walks.purchase_chances(tables.lake_events(spark, data_dir))
