"""Find products with similar audiences without self-joining on heavy users.

Candidate generation uses prefix filtering. A product must share a minimum number of users with any
match, so its most active users can be excluded without losing matches, provided they are fewer than
that minimum (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Heavy users, such as
crawlers, are excluded even beyond that bound. Products that could match through them alone are
paired by MinHash LSH instead. Verification counts all excluded users, so the values reported for
each pair are exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aislepulse.functions.text import all_non_empty
from aislepulse.operators.relational import null_safe_join, stack
from aislepulse.operators.tiles import join_by_tile
from aislepulse.scratch import materialize

# A user with more distinct products than this is a heavy user.
HEAVY_USER_THRESHOLD = 256

# Probability of missing a pair at the similarity threshold that shares only heavy users.
# Pairs that share any other user are never missed.
FALSE_NEGATIVE_RATE = 1e-4


def find_similar_audiences(
    events: DataFrame,
    min_similarity: float = 0.4,
    min_shared: int = 3,
    busy_user: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Return product pairs whose user sets meet the Jaccard similarity and overlap thresholds."""

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_shared) & (
            _jaccard_similarity(overlap) >= min_similarity
        )

    audiences = materialize(
        _build_audiences(events, min_similarity, min_shared, busy_user)
    )
    is_excluded = col("activity") >= col("product.held_from")

    # Products sort by `held_from`, so any shared user the self-join misses is excluded for `a`.
    prefix_users = audiences.where(~is_excluded).select("user_id", "product")
    a, b = (prefix_users.withColumnRenamed("product", side) for side in "ab")
    pairs = a.join(b, "user_id")
    lsh_input = audiences.where(col("is_crawled") & is_excluded)
    if not lsh_input.isEmpty():
        pairs = stack(
            pairs,
            _find_lsh_candidates(lsh_input, min_similarity, min_shared, busy_user),
        )
    candidates = (
        pairs.where(col("a") < col("b"))
        .where(
            least("a.size", "b.size") / greatest("a.size", "b.size") >= min_similarity
        )
        .groupBy("a", "b")
        .agg(count("user_id").alias("found"))
        .where(meets_thresholds(least(col("found") + col("a.held"), "b.size")))
        .withColumns({"id_a": col("a.product_id"), "id_b": col("b.product_id")})
    )

    product_id = col("product.product_id")
    shared_users = col("shared_users")
    excluded_users_a = audiences.where(is_excluded).select(
        product_id.alias("id_a"), "user_id"
    )
    users_b = audiences.select(product_id.alias("id_b"), "user_id", lit(1).alias("hit"))
    return (
        candidates.join(excluded_users_a, "id_a", "left")
        .join(users_b, ["id_b", "user_id"], "left")
        .groupBy("a", "b")
        .agg((F.max("found") + count("hit")).alias("shared_users"))
        .where(meets_thresholds(shared_users))
        .select(
            least("a.product_id", "b.product_id").alias("product_a"),
            greatest("a.product_id", "b.product_id").alias("product_b"),
            shared_users,
            _jaccard_similarity(shared_users).alias("similarity"),
        )
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("a.size") + col("b.size") - overlap)


def _find_lsh_candidates(
    audiences: DataFrame, min_similarity: float, min_shared: int, tile_size: int
) -> DataFrame:
    """Return product pairs `a`, `b` whose `min_shared` lowest-hash users match in some band.

    A match guarantees that many shared users, so one or two crawlers never produce a candidate.
    """
    min_collision_prob = min(
        math.comb(overlap, min_shared)
        / math.comb(int(overlap / min_similarity), min_shared)
        for overlap in range(min_shared, 10 * min_shared)
    )
    bands = sequence(
        lit(1), lit(math.ceil(-math.log(FALSE_NEGATIVE_RATE) / min_collision_prob))
    )

    def compute_signature(band: Column) -> Column:
        hashed = arrays_zip(
            transform("users", lambda user: xxhash64(band, user)), "users"
        )
        return xxhash64(sort_array(F.slice(sort_array(hashed), 1, min_shared)["users"]))

    product_users = audiences.groupBy("product").agg(
        collect_list(xxhash64("user_id")).alias("users")
    )
    signatures = explode(array_distinct(transform(bands, compute_signature))).alias(
        "sample"
    )
    product_signatures = materialize(product_users.select("product", signatures))
    shared_buckets = (
        product_signatures.groupBy("sample").count().where(col("count") > 1)
    )
    tile_counts = shared_buckets.select(
        "sample", ceil(col("count") / tile_size).alias("tiles")
    )
    tiled = materialize(null_safe_join(product_signatures, tile_counts, ["sample"]))
    a, b = (tiled.withColumnRenamed("product", side) for side in "ab")
    return join_by_tile(a, b, ["sample"], "a.product_id").select("a", "b")


def _build_audiences(
    events: DataFrame, min_similarity: float, min_shared: int, busy_user: int
) -> DataFrame:
    """Return one row per `user_id` and `product`, with the user's product count as `activity`.

    The `product` struct holds the audience `size` and the number of users excluded from candidate
    generation (`held`), namely those with an activity of at least `held_from`. `is_crawled` is
    true if the excluded users alone could produce a match.
    """
    keys = ("user_id", "product_id")
    user_products = events.where(all_non_empty(*keys)).select(*keys).distinct()
    user_activity = user_products.groupBy("user_id").agg(count("*").alias("activity"))
    user_products = null_safe_join(user_products, user_activity, ["user_id"])

    product_window = Window.partitionBy("product_id")
    cumulative_users = F.sum("count").over(product_window.orderBy(desc("activity")))
    cumulative_share = cumulative_users / F.sum("count").over(product_window)
    # For regular users, exclude only half the allowed share so the longer prefix prunes more pairs.
    share_limit = when(col("activity") > busy_user, min_similarity).otherwise(
        min_similarity / 2
    )
    product_stats = (
        user_products.groupBy("product_id", "activity")
        .count()
        .withColumn(
            "is_safe",
            (cumulative_users < min_shared) | (cumulative_share < share_limit),
        )
        .withColumn("is_held", col("is_safe") | (col("activity") > busy_user))
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("size"),
            F.sum(when(col("is_held"), col("count")).otherwise(0)).alias("held"),
            F.max(when(~col("is_held"), col("activity") + 1).otherwise(0)).alias(
                "held_from"
            ),
            bool_or(col("is_held") & ~col("is_safe")).alias("is_crawled"),
        )
        .where(col("size") >= min_shared)
    )
    product_struct = struct("held_from", "product_id", "size", "held").alias("product")
    audiences = null_safe_join(user_products, product_stats, ["product_id"])
    return audiences.select("user_id", "activity", "is_crawled", product_struct)
