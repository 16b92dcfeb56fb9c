"""Recommendations, audience segments and evaluation metrics based on time-decayed user preferences."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    lag,
    map_from_entries,
    struct,
    trunc,
    try_divide,
    try_element_at,
)

from aislepulse.functions.events import event_day, has_event_time, is_event_type
from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import utc_midnight, utc_day
from aislepulse.operators.ranking import category_order, product_order, top_k
from aislepulse.operators.relational import null_safe_join
from aislepulse.operators.scores import (
    compute_decayed_preferences,
    compute_previous_day_totals,
    compute_rolling_preferences,
)
from aislepulse.rules import TOP_CATEGORIES, TOP_PRODUCTS
from aislepulse.scratch import materialize


def count_top_category_changes(events: DataFrame) -> DataFrame:
    """Count users whose top category changed since the previous day, per run date and category pair."""
    preferences = compute_rolling_preferences(
        events.where(all_non_empty("user_id"))
    ).where(col("final_score") > 0)
    top_categories = top_k(
        preferences, ["user_id", "run_date"], category_order("final_score"), 1
    )
    user_window = Window.partitionBy("user_id").orderBy("run_date")
    return (
        top_categories.select(
            "run_date",
            datediff("run_date", lag("run_date").over(user_window)).alias("nights"),
            lag("category_code").over(user_window).alias("from_category"),
            col("category_code").alias("to_category"),
        )
        .where((col("nights") == 1) & (col("from_category") != col("to_category")))
        .groupBy("run_date", "from_category", "to_category")
        .agg(count("*").alias("users"))
    )


def recommend_products(events: DataFrame, run_date: date) -> DataFrame:
    """Recommend the previous day's top products in each user's top categories.

    Products the user purchased before `run_date` are excluded.
    """
    user_events = events.where(all_non_empty("user_id"))
    preferences = compute_decayed_preferences(user_events, run_date).where(
        col("final_score") > 0
    )
    top_categories = top_k(
        preferences,
        ["user_id"],
        category_order("final_score"),
        TOP_CATEGORIES,
        "category_position",
    )
    totals = compute_previous_day_totals(
        events.where(all_non_empty("product_id")), run_date
    )
    top_products = top_k(
        totals.where(col("daily_score") > 0),
        ["category_code"],
        product_order("daily_score"),
        TOP_PRODUCTS,
        "product_position",
    )
    purchases = user_events.where(
        is_event_type("purchase") & (col("event_time") < utc_midnight(run_date))
    )
    purchased_products = purchases.select("user_id", "product_id").distinct()
    return (
        null_safe_join(top_categories, top_products, ["category_code"])
        .join(purchased_products, ["user_id", "product_id"], "anti")
        .select(
            "user_id",
            "category_position",
            "product_position",
            "category_code",
            "product_id",
        )
    )


def get_top_users(events: DataFrame, run_date: date, percent: int = 10) -> DataFrame:
    """Return the top `percent` of users with a positive score per category, including cutoff ties.

    Ranks are derived from user counts per score to avoid sorting all of a category's users.
    """
    preferences = (
        compute_decayed_preferences(events.where(all_non_empty("user_id")), run_date)
        .where(col("final_score") > 0)
        .select("category_code", "user_id", "final_score")
    )
    category_window = Window.partitionBy("category_code")
    cumulative_users = F.sum("count").over(category_window.orderBy(desc("final_score")))
    top_scores = (
        preferences.groupBy("category_code", "final_score")
        .count()
        .withColumn("user_rank", cumulative_users - col("count") + 1)
        .withColumn("interested", F.sum("count").over(category_window))
        .where(col("user_rank") <= ceil(col("interested") * percent / 100))
        .drop("count")
    )
    return null_safe_join(preferences, top_scores, ["category_code", "final_score"])


def compute_hit_rates(events: DataFrame) -> DataFrame:
    """Compute the daily hit rate of purchases against each buyer's top categories from the night before."""
    user_events = events.where(has_event_time() & all_non_empty("user_id"))
    user_day_keys = ["user_id", "event_day"]
    purchases = user_events.where(is_event_type("purchase"))
    purchased_categories = materialize(
        purchases.select("user_id", event_day(), "category_code").distinct()
    )
    preferences = compute_rolling_preferences(user_events).withColumnRenamed(
        "run_date", "event_day"
    )
    buyer_preferences = preferences.join(purchased_categories, user_day_keys, "semi")
    top_categories = top_k(
        buyer_preferences, user_day_keys, category_order("final_score"), 3
    )
    rankings = top_categories.groupBy(*user_day_keys).agg(
        map_from_entries(collect_list(struct("category_code", "position"))).alias(
            "positions"
        )
    )
    position = try_element_at("positions", col("category_code"))
    return (
        purchased_categories.join(rankings, user_day_keys, "left")
        .groupBy("event_day")
        .agg(
            count("*").alias("cases"),
            count("positions").alias("covered"),
            count_if(position == 1).alias("hits_1"),
            count(position).alias("hits_3"),
        )
        .withColumn("hit_rate", try_divide("hits_3", "covered"))
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute active users, buyers and retention by week for each weekly cohort of new users."""
    week = trunc(utc_day("event_time"), "week").alias("week")
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    # Every user is active in their first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.where(has_event_time() & all_non_empty("user_id"))
        .groupBy("user_id", week)
        .agg(bool_or(is_event_type("purchase")).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
        .withColumn("cohort_users", cohort_size)
        .select("cohort_week", "weeks_later", "cohort_users", "active_users", "buyers")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
