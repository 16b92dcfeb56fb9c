"""Storefront serving views, computed in bulk from live store entries."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from aislepulse.operators.ranking import category_order, product_order, top_k
from aislepulse.operators.relational import create_small_dataframe, stack
from aislepulse.rules import (
    FALLBACK_CATEGORIES,
    RUNNING_LIFETIME,
    TOP_CATEGORIES,
    TOP_PRODUCTS,
)


def merge_preferences(history: DataFrame, today: DataFrame) -> DataFrame:
    """Return the nightly and running scores per user and category, with their sum as `score`.

    The nightly score is truncated toward zero before it is added. Both inputs have one row per user
    and category, so a single shuffle by user is safe, and downstream rankings can reuse it.
    """
    keys = ("user_id", "category_code")
    combined_scores = stack(
        history.select(
            *keys, col("final_score").try_cast("bigint").alias("history_score")
        ),
        today.select(*keys, col("total_score").alias("today_score")),
    )
    return (
        combined_scores.repartition("user_id")
        .groupBy(*keys)
        .agg(
            *(
                F.sum(score_col).alias(score_col)
                for score_col in ("history_score", "today_score")
            )
        )
        .withColumn("score", zeroifnull("history_score") + zeroifnull("today_score"))
    )


def get_top_categories(preferences: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Return each user's top `k` categories by `score`, including zero and negative scores."""
    top_categories = top_k(preferences, ["user_id"], category_order("score"), k)
    return top_categories.select("user_id", "position", "category_code", "score")


def compute_preference_shares(top_categories: DataFrame) -> DataFrame:
    """Keep positive scores and add each one's `share` of the user's total, for charting."""
    total = F.sum("score").over(Window.partitionBy("user_id"))
    return top_categories.where(col("score") > 0).withColumn(
        "share", col("score") / total
    )


def get_top_products(
    entries: DataFrame,
    score_col: str = "pop_score",
    k: int = TOP_PRODUCTS,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return each category's top `k` products by score, passing through the `kept` columns."""
    scores = entries.select(
        "category_code", "product_id", col(score_col).alias("score"), *kept
    )
    top_products = top_k(scores, ["category_code"], product_order("score"), k)
    return top_products.select(
        "category_code", "position", "product_id", "score", *kept
    )


def answers(history: DataFrame, today: DataFrame, products: DataFrame) -> DataFrame:
    """Build one response row of ranked lists per user ('preference') and per category ('rank').

    `valid_until` is the earliest expiry of the underlying store keys. The null user cannot be
    looked up and therefore gets no row.
    """
    expiries = (
        stack(history, today)
        .groupBy("user_id")
        .agg(F.min("expires_at").alias("expires_at"))
    )
    top_categories = get_top_categories(merge_preferences(history, today)).join(
        expiries, "user_id"
    )
    top_products = get_top_products(products, kept=["expires_at"])
    return stack(
        _collect_ranked_lists(top_categories, "preference", "user_id", "category_code"),
        _collect_ranked_lists(top_products, "rank", "category_code", "product_id"),
    )


def build_category_menu(
    writes: DataFrame,
    as_of_times: Sequence[datetime],
    fallback: Sequence[str] = FALLBACK_CATEGORIES,
) -> DataFrame:
    """Return the sorted categories with a live ranking at each as-of time, or `fallback` if none."""
    written_at = col("written_at")
    ttl_conditions = [
        (written_at <= as_of) & (written_at > as_of - RUNNING_LIFETIME)
        for as_of in as_of_times
    ]
    live_as_of = explode(array(*map(when, ttl_conditions, as_of_times))).alias("as_of")
    live_categories = writes.where(reduce(or_, ttl_conditions)).select(
        live_as_of, "category_code"
    )
    fallback_categories = create_small_dataframe(
        writes.sparkSession,
        [
            (as_of, order, name)
            for as_of in as_of_times
            for order, name in enumerate(fallback)
        ],
        "as_of timestamp, fallback_order int, category_code string",
    )
    as_of_window = Window.partitionBy("as_of")
    is_live = col("fallback_order").isNull()
    position = row_number().over(
        as_of_window.orderBy("fallback_order", "category_code")
    )
    return (
        stack(live_categories.dropna(subset="as_of"), fallback_categories)
        .distinct()
        .withColumns(
            {"position": position, "any_live": bool_or(is_live).over(as_of_window)}
        )
        .where(is_live | ~col("any_live"))
        .select("as_of", "position", "category_code")
    )


def _collect_ranked_lists(
    ranked: DataFrame, request_type: str, key_col: str, member_col: str
) -> DataFrame:
    def collect_by_position(col_name: str) -> Column:
        return array_sort(collect_list(struct("position", col_name)))[col_name]

    return ranked.groupBy(
        lit(request_type).alias("request"), col(key_col).alias("lookup_key")
    ).agg(
        collect_by_position(member_col).alias("members"),
        collect_by_position("score").alias("scores"),
        F.min("expires_at").alias("valid_until"),
    )
