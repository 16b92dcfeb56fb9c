"""Customer journey analytics: sessions, funnels, cart abandonment and path to purchase."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from aislepulse.functions.events import (
    has_event_time,
    is_event_type,
    event_time_if_type,
)
from aislepulse.functions.text import empty_as_null, all_non_empty
from aislepulse.functions.times import DAY, add_duration, seconds_between
from aislepulse.operators.relational import null_safe_join, stack
from aislepulse.operators.timelines import with_running_aggregates, with_next_value
from aislepulse.scratch import materialize

_USER_PRODUCT = ("user_id", "product_id")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Compute each session's start and end time, activity counts, score and entry product.

    Users and products are counted separately, since two distinct counts in one aggregation
    triple its input.
    """
    valid_events = events.where(has_event_time() & all_non_empty("user_session"))
    user_counts = valid_events.groupBy("user_session").agg(
        count_distinct(empty_as_null("user_id")).alias("users")
    )
    per_product = valid_events.groupBy("user_session", "product_id").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("events"),
        count_if(is_event_type("purchase")).alias("purchases"),
        F.sum("event_weight").alias("score"),
    )
    first_product = F.min(
        when(all_non_empty("product_id"), struct("started_at", "product_id"))
    )
    sessions = per_product.groupBy("user_session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("events", "purchases", "score")),
        count_if(all_non_empty("product_id")).alias("products"),
        first_product["product_id"].alias("entry_product"),
    )
    count_cols = ("events", "purchases", "users", "products")
    return sessions.join(user_counts, "user_session").select(
        "user_session", "started_at", "ended_at", *count_cols, "score", "entry_product"
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Compute the view-cart-purchase funnel per category, counting session-product pairs."""
    funnel_keys = ("user_session", "category_code", "product_id")
    valid_events = events.where(
        has_event_time() & all_non_empty("user_session", "product_id")
    )
    views = valid_events.where(is_event_type("view"))
    first_views = views.groupBy(*funnel_keys).agg(
        F.min("event_time").alias("viewed_at")
    )
    post_view_actions = (
        null_safe_join(
            valid_events.where(is_event_type("cart", "purchase")),
            first_views,
            funnel_keys,
        )
        .where(col("event_time") >= col("viewed_at"))
        .groupBy(*funnel_keys)
        .agg(
            F.min(event_time_if_type("cart")).alias("carted_at"),
            F.max(event_time_if_type("purchase")).alias("bought_at"),
        )
    )
    return (
        stack(first_views, post_view_actions)
        .groupBy("category_code")
        .agg(
            count("viewed_at").alias("viewed"),
            count("carted_at").alias("carted"),
            count_if(col("bought_at") >= col("carted_at")).alias("purchased"),
        )
        .withColumn("conversion", col("purchased") / col("viewed"))
    )


def find_abandoned_carts(
    events: DataFrame, as_of: datetime, min_age: timedelta = DAY
) -> DataFrame:
    """Find products carted at least `min_age` before `as_of` and not purchased or removed since."""
    valid_events = events.where(
        (col("event_time") <= as_of) & all_non_empty(*_USER_PRODUCT)
    )
    carted_at = col("carted_at")
    closed_at = col("closed_at")
    abandoned_carts = materialize(
        valid_events.where(is_event_type("cart", "purchase", "remove_from_cart"))
        .groupBy(*_USER_PRODUCT)
        .agg(
            F.max(event_time_if_type("cart")).alias("carted_at"),
            F.max(event_time_if_type("purchase", "remove_from_cart")).alias(
                "closed_at"
            ),
        )
        .where(
            (carted_at <= as_of - min_age)
            & (closed_at.isNull() | (closed_at < carted_at))
        )
    )
    # Include cart events in the join so that carts without any views are not dropped.
    later_view_time = when(col("event_time") > carted_at, event_time_if_type("view"))
    return (
        null_safe_join(
            valid_events.where(is_event_type("view", "cart")),
            abandoned_carts,
            _USER_PRODUCT,
        )
        .groupBy(*_USER_PRODUCT, "carted_at")
        .agg(count_distinct(later_view_time).alias("views_since"))
    )


def count_views_before_purchases(
    events: DataFrame, lookback: timedelta = 3 * DAY
) -> DataFrame:
    """Count the buyer's views of the product in the `lookback` window before each purchase.

    Takes the difference of a running view count at the window's boundaries instead of joining
    each purchase to each view. This keeps the cost linear for users with many of both.
    """
    valid_events = events.where(has_event_time() & all_non_empty(*_USER_PRODUCT))

    def get_distinct_events(event_type: str) -> DataFrame:
        return (
            valid_events.where(is_event_type(event_type))
            .select(*_USER_PRODUCT, "event_time")
            .distinct()
        )

    purchases = materialize(get_distinct_events("purchase"))
    purchase_keys = purchases.select(*_USER_PRODUCT).distinct()
    event_time = col("event_time")
    purchased_at = col("purchased_at")
    views = null_safe_join(
        get_distinct_events("view"), purchase_keys, _USER_PRODUCT, "semi"
    ).withColumns({"views": lit(1), "last_view": event_time, "next_view": event_time})
    window_start = add_duration("purchased_at", -lookback)
    boundaries = purchases.withColumnRenamed("event_time", "purchased_at").withColumns(
        {"event_time": explode(array(window_start, purchased_at)), "views": lit(0)}
    )
    timeline = with_running_aggregates(
        stack(views, boundaries),
        _USER_PRODUCT,
        "event_time",
        until_now={"views": F.sum, "last_view": F.max},
        from_now={"next_view": F.min},
    )
    # A view exactly at the inclusive window start is in both running counts, so add it back.
    views_at_start = F.min("next_view").eqNullSafe(window_start).cast("int")
    views_in_window = F.max("views") - F.min("views") + views_at_start
    return (
        timeline.where(purchased_at.isNotNull())
        .groupBy(*_USER_PRODUCT, "purchased_at")
        .agg(
            views_in_window.alias("views"),
            when(views_in_window > 0, F.min("next_view")).alias("first_view"),
            when(views_in_window > 0, F.max("last_view")).alias("last_view"),
        )
        .withColumn("lag_seconds", seconds_between("first_view", "purchased_at"))
    )


def count_category_transitions(events: DataFrame) -> DataFrame:
    """Count category transitions within sessions; a null `to_category` marks a session exit."""
    valid_events = events.where(has_event_time() & all_non_empty("user_session"))
    total_transitions = F.sum("moves").over(Window.partitionBy("from_category"))
    return (
        with_next_value(valid_events, "user_session", "event_time", "category_code")
        .withColumnsRenamed(
            {"category_code": "from_category", "following": "to_category"}
        )
        .groupBy("from_category", "to_category")
        .agg(count("*").alias("moves"))
        .withColumn("share", col("moves") / total_transitions)
    )
