"""Product embeddings in which consecutively viewed products have similar vectors."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    col,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from aislepulse.functions.events import has_event_time, is_event_type
from aislepulse.functions.text import all_non_empty
from aislepulse.operators.ranking import product_order, rank_all
from aislepulse.operators.relational import explode_symmetric_pair, null_safe_join
from aislepulse.operators.timelines import with_next_value
from aislepulse.rules import TOP_PRODUCTS
from aislepulse.scratch import materialize


def fit_product_vectors(
    events: DataFrame,
    vector_size: int = 32,
    iterations: int = 6,
    seed: int = 0,
    num_blocks: int | None = None,
) -> DataFrame:
    """Fit a unit-length `vector` for every product viewed in a session.

    Factorizes the co-occurrence counts of adjacent views with implicit ALS. Unlike Spark's
    Word2Vec, which holds the full model in each process, ALS keeps the vectors partitioned into
    `num_blocks` blocks.
    """
    pairs = materialize(_count_adjacent_views(events))
    if pairs.isEmpty():
        return pairs.select("product_id", array().cast("array<double>").alias("vector"))

    # ALS requires dense integer IDs.
    products = (
        pairs.select(explode_symmetric_pair("product_id", "neighbor"))
        .select("product_id")
        .distinct()
    )
    id_mapping = materialize(rank_all(products, [], [asc("product_id")], "id"))
    indexed_pairs = null_safe_join(pairs, id_mapping, ["product_id"])
    indexed_pairs = null_safe_join(
        indexed_pairs, id_mapping.toDF("neighbor", "neighbor_id"), ["neighbor"]
    )
    rating = log1p("meetings").alias("rating")
    is_self_loop = col("id") == col("neighbor_id")
    edge = struct("id", "neighbor_id")
    reverse_edge = struct(
        col("neighbor_id").alias("id"), col("id").alias("neighbor_id")
    )
    directed_edges = when(is_self_loop, array(edge)).otherwise(
        array(edge, reverse_edge)
    )
    ratings = indexed_pairs.select(inline(directed_edges), rating)
    estimator = ALS(
        rank=vector_size,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=20,
        userCol="neighbor_id",
        itemCol="id",
        seed=seed,
    )
    num_blocks = num_blocks or default_num_blocks(
        events.sparkSession.sparkContext.defaultParallelism
    )
    model = estimator.setNumBlocks(num_blocks).fit(ratings)

    features = col("features")
    norm = greatest(sqrt(_dot(features, features)), lit(1e-300))
    return (
        model.itemFactors.withColumn("length", norm)
        .join(id_mapping, "id")
        .select(
            "product_id",
            transform(features, lambda x: x / col("length")).alias("vector"),
        )
    )


def default_num_blocks(num_cores: int) -> int:
    """Return the ALS block count: one per core up to four, or one per three cores if greater.

    Each iteration shuffles a vector once to every block that holds one of its neighbors, so more
    blocks increase parallelism at the cost of disk and network I/O.
    """
    return max(min(num_cores, 4), math.ceil(num_cores / 3))


def find_nearest_products(
    vectors: DataFrame, product_id: str, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the `k` products with the highest cosine `similarity` to `product_id`."""
    query_vector = (
        vectors.where(col("product_id") == product_id).select("vector").scalar()
    )
    return (
        vectors.where(col("product_id") != product_id)
        .withColumn("wanted", query_vector)
        .select("product_id", _dot(col("vector"), col("wanted")).alias("similarity"))
        .dropna()
        .orderBy(*product_order("similarity"))
        .limit(k)
    )


def _count_adjacent_views(events: DataFrame) -> DataFrame:
    """Count consecutive views as `meetings`, with one row per unordered product pair.

    The last view in a session forms a self-loop, so a product viewed alone still gets a vector.
    Self-loops count twice, once per endpoint.
    """
    views = events.where(
        is_event_type("view")
        & has_event_time()
        & all_non_empty("user_session", "product_id")
    )
    pair_cols = ("product_id", "following")
    multiplier = when(col("product_id") == col("neighbor"), 2).otherwise(1)
    return (
        with_next_value(views, "user_session", "event_time", "product_id")
        .groupBy(
            least(*pair_cols).alias("product_id"),
            greatest(*pair_cols).alias("neighbor"),
        )
        .count()
        .select("product_id", "neighbor", (col("count") * multiplier).alias("meetings"))
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
