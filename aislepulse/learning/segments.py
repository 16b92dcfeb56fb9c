"""Segment users by category preference with k-means clustering."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from aislepulse.functions.text import all_non_empty
from aislepulse.operators.relational import null_safe_join
from aislepulse.scratch import checkpoint, materialize


class Segmentation(NamedTuple):
    """User segment assignments and segment centroids (`mean_share` per category)."""

    users: DataFrame
    mean_profiles: DataFrame


def segment_users(
    events: DataFrame, num_segments: int = 8, seed: int = 0
) -> Segmentation:
    """Cluster users by each category's share of their positive scores.

    `distance` is the squared Euclidean distance from a user to their segment's exact centroid.
    """
    shares = materialize(
        events.where(all_non_empty("user_id"))
        .groupBy("user_id", "category_code")
        .agg(F.sum("event_weight").alias("score"))
        .where(col("score") > 0)
        .withColumn(
            "share", col("score") / F.sum("score").over(Window.partitionBy("user_id"))
        )
    )
    segmented_shares = checkpoint(
        shares.join(_cluster_users(shares, num_segments, seed), "user_id")
    )

    # Each user's shares sum to 1, so a segment's shares sum to its user count.
    segment_window = Window.partitionBy("segment")
    mean_share = col("mean_share")
    centroids = (
        segmented_shares.groupBy("segment", "category_code")
        .agg(F.sum("share").alias("total"))
        .withColumn("mean_share", col("total") / F.sum("total").over(segment_window))
        .withColumn(
            "squared_length", F.sum(mean_share * mean_share).over(segment_window)
        )
    )
    distance = F.max("squared_length") + F.sum(
        col("share") * (col("share") - 2 * mean_share)
    )
    main_category = min_by("category_code", struct(-col("score"), "category_code"))
    users = (
        null_safe_join(segmented_shares, centroids, ["segment", "category_code"])
        .groupBy("user_id", "segment")
        .agg(
            greatest(distance, lit(0.0)).alias("distance"),
            main_category.alias("main_category"),
        )
    )
    return Segmentation(
        users, centroids.select("segment", "category_code", "mean_share")
    )


def _cluster_users(shares: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if shares.isEmpty():
        return shares.select("user_id", lit(0).alias("segment"))
    indexer = StringIndexer(inputCol="category_code", outputCol="place").fit(shares)
    share_map = map_from_entries(
        collect_list(struct(col("place").cast("int"), "share"))
    )
    users = indexer.transform(shares).groupBy("user_id").agg(share_map.alias("entries"))
    category_indices = sequence(lit(0), lit(len(indexer.labels) - 1))
    profile = transform(
        category_indices, lambda index: zeroifnull(col("entries")[index])
    )
    # VectorAssembler converts each profile to a sparse vector when that is more compact.
    assembler = VectorAssembler(inputCols=["profile"], outputCol="features")
    dense_profiles = users.select("user_id", array_to_vector(profile).alias("profile"))
    profiles = checkpoint(assembler.transform(dense_profiles).drop("profile"))
    model = KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        profiles
    )
    return model.transform(profiles).select("user_id", "segment")
