"""Category inference, hierarchy rollups and product category history derived from events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    min_by,
    regexp_count,
    sequence,
    struct,
)

from aislepulse.functions.events import (
    category_path,
    event_day,
    event_weight,
    has_event_time,
    top_level_category,
)
from aislepulse.functions.text import empty_as_null, all_non_empty
from aislepulse.operators.ranking import category_order, top_k
from aislepulse.operators.relational import null_safe_join
from aislepulse.scratch import checkpoint


def inferred_categories(raw: DataFrame) -> DataFrame:
    """Infer missing categories by majority vote among products with the same `category_id`.

    Expects decoded messages, since enrichment replaces missing category codes with the default.
    """
    id_cols = ("product_id", "category_id")
    reported_category = top_level_category(empty_as_null("category_code")).alias(
        "claim"
    )
    product_categories = checkpoint(
        raw.where(all_non_empty(*id_cols))
        .select(*id_cols, reported_category)
        .distinct()
    )
    majority_categories = (
        product_categories.where(col("claim").isNotNull())
        .groupBy("category_id", "claim")
        .count()
        .groupBy("category_id")
        .agg(
            min_by("claim", struct(-col("count"), "claim")).alias("inferred_category"),
            F.max("count").alias("votes"),
            F.sum("count").alias("all_votes"),
        )
    )
    uncategorized = product_categories.where(col("claim").isNull()).drop("claim")
    return null_safe_join(
        uncategorized, majority_categories, ["category_id"], "left"
    ).fillna(0, ["votes", "all_votes"])


def rollup_category_scores(raw: DataFrame) -> DataFrame:
    """Aggregate events, score, users and products at each level of the dotted category path.

    Expects decoded messages, since enrichment keeps only the top-level category.
    """
    path = category_path()
    depths = sequence(lit(1), regexp_count(path, lit(r"\.")) + 1)
    path_prefix = call_function("substring_index", path, lit("."), "depth")
    return (
        raw.withColumn("depth", explode(depths))
        .groupBy(path_prefix.alias("category_path"), "depth")
        .agg(
            count("*").alias("events"),
            F.sum(event_weight()).alias("score"),
            count_distinct(empty_as_null("user_id")).alias("users"),
            count_distinct(empty_as_null("product_id")).alias("products"),
        )
    )


def build_category_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each product's most frequent category per day."""
    counts = (
        events.where(has_event_time() & all_non_empty("product_id"))
        .groupBy("product_id", event_day(), "category_code")
        .count()
        .repartition("product_id")
    )
    daily_categories = top_k(
        counts, ["product_id", "event_day"], category_order("count"), 1
    )
    day_window = Window.partitionBy("product_id").orderBy("event_day")
    period_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        daily_categories.withColumn(
            "moved", col("category_code") != lag("category_code").over(day_window)
        )
        .withColumn("period", count_if("moved").over(day_window))
        .groupBy("product_id", "period", "category_code")
        .agg(F.min("event_day").alias("valid_from"), count("*").alias("days_seen"))
        .withColumn("valid_to", lead("valid_from").over(period_window))
        .select("product_id", "valid_from", "valid_to", "category_code", "days_seen")
    )
