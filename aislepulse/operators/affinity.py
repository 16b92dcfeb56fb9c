"""Product co-occurrence in sessions and baskets.

Self-joining a session's products is quadratic, and a crawler session can span the whole catalog.
The strategy therefore depends on session size, and counts are exact in every case:

- Long sessions generate no pair rows. Each product has a `mask` listing the ranks of the long
  sessions it appears in. Intersecting two masks gives the sessions the two products share.
- Short sessions are self-joined as a single tile, with a bounded number of pairs per product.
- With thousands of long sessions, the shortest of them are split into tiles and joined in parallel.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from aislepulse.functions.events import is_event_type
from aislepulse.functions.text import all_non_empty
from aislepulse.operators.ranking import product_order, top_k
from aislepulse.operators.relational import (
    explode_symmetric_pair,
    null_safe_join,
    create_small_dataframe,
    stack,
)
from aislepulse.operators.tiles import (
    repartition_without_coalescing,
    explode_tiles,
    join_by_tile,
    assign_tile,
)
from aislepulse.rules import TOP_PRODUCTS
from aislepulse.scratch import materialize
from aislepulse.shipping import ship_library

# Sessions with more distinct products than this are treated as long. Does not affect results.
LONG_SESSION_THRESHOLD = 256

# Maximum sessions per mask, and the approximate number of masks on each side of a task's comparison.
MASKED_SESSIONS = 4_096
MASKS_PER_TILE = 2_048

_PRODUCT_PAIR_KEY = ("product_id", "other_product_id")


def get_top_coviewed_products(
    events: DataFrame, k: int = TOP_PRODUCTS, long_session: int = LONG_SESSION_THRESHOLD
) -> DataFrame:
    """Return the top `k` co-viewed products for each product, ranked by shared session count."""
    session_products, masks = get_session_products(
        events.where(is_event_type("view")), long_session
    )
    counts = (
        generate_unmasked_pairs(session_products)
        .groupBy(*_PRODUCT_PAIR_KEY)
        .agg(count("*").alias("sessions"))
    )
    if masks is not None:
        other_masks = masks.toDF("other_product_id", "other_mask")
        with_masks = null_safe_join(
            null_safe_join(counts, masks, _PRODUCT_PAIR_KEY[:1], "left"),
            other_masks,
            _PRODUCT_PAIR_KEY[1:],
            "left",
        )
        counts = with_masks.withColumn(
            "sessions", col("sessions") + size(_intersect_masks())
        )
    counts = counts.select(explode_symmetric_pair(*_PRODUCT_PAIR_KEY), "sessions")
    if masks is not None:
        # If a pair appears in both inputs, the first has its full count, so take the maximum.
        counts = (
            stack(
                _get_top_neighbors(counts, ["product_id"], k),
                _get_neighbors_by_mask(masks, k),
            )
            .groupBy(*_PRODUCT_PAIR_KEY)
            .agg(F.max("sessions").alias("sessions"))
        )
    top_neighbors = _get_top_neighbors(counts, ["product_id"], k)
    return top_neighbors.select(
        "product_id", "position", "other_product_id", "sessions"
    )


def find_frequent_itemsets(
    events: DataFrame, min_baskets: int = 3, long_session: int = LONG_SESSION_THRESHOLD
) -> DataFrame:
    """Find all sets of two or more products carted or purchased in at least `min_baskets` sessions.

    An itemset is a `prefix` plus one product with a greater id. Each pass merges pairs of frequent
    itemsets with the same prefix, but only within baskets containing both. Masked baskets add
    support through the masks. They generate candidates only for itemsets that are frequent in masked
    baskets alone, and each uses only products that also appear in enough larger baskets.
    """
    session_products, masks = get_session_products(
        events.where(is_event_type("cart", "purchase")), long_session
    )
    rank = col("rank")
    product_ids = array_append("prefix", col("product_id"))
    if masks is None:
        session_products = session_products.withColumn("mask", _empty_mask())
    else:
        session_products = materialize(
            null_safe_join(session_products, masks, ["product_id"], "left")
            .withColumn("mask", coalesce("mask", _empty_mask()))
            .where(rank.isNull() | (get("mask", min_baskets - 1) <= rank))
        )

    candidates = session_products.withColumn("prefix", array().cast("array<string>"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        frequent_itemsets = (
            candidates.groupBy("product_id", "prefix")
            .agg((count_if(rank.isNull()) + F.max(size("mask"))).alias("baskets"))
            .where(col("baskets") >= min_baskets)
        )
        levels.append(
            materialize(
                null_safe_join(candidates, frequent_itemsets, ["product_id", "prefix"])
            )
        )
        candidates = (
            _generate_ordered_pairs(levels[-1], ["user_session", "prefix"], "mask")
            .withColumn("mask", _intersect_masks())
            .where(rank.isNull() | (size("mask") >= min_baskets))
            .withColumns({"prefix": product_ids, "product_id": col("other_product_id")})
            .select(*candidates.columns)
        )
    return (
        stack(*levels)
        .select(
            product_ids.alias("product_ids"),
            size(product_ids).alias("set_size"),
            "baskets",
        )
        .where(col("set_size") > 1)
        .distinct()
    )


def get_session_products(
    events: DataFrame, long_session: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return distinct session-product rows and the product masks (None if no session is masked).

    Each row includes its session's number of `tiles` and, for masked sessions, its `rank` by size.
    """
    key_cols = ("user_session", "product_id")
    session_products = materialize(
        events.where(all_non_empty(*key_cols)).select(*key_cols).distinct()
    )
    long_session_sizes = (
        session_products.groupBy("user_session")
        .count()
        .where(col("count") > long_session)
    )
    largest_sessions = long_session_sizes.orderBy(desc("count"), "user_session").take(
        MASKED_SESSIONS
    )
    if not largest_sessions:
        return (
            session_products.withColumns(
                {"tiles": lit(1), "rank": lit(None).cast("smallint")}
            ),
            None,
        )

    rank_rows = enumerate(row.user_session for row in largest_sessions)
    ranks = create_small_dataframe(
        events.sparkSession, rank_rows, "rank smallint, user_session string"
    )
    sessions = long_session_sizes.join(ranks, "user_session", "left").select(
        "user_session", "rank", ceil(col("count") / long_session).alias("tiles")
    )
    session_products = materialize(
        null_safe_join(session_products, sessions, ["user_session"], "left").fillna(
            1, "tiles"
        )
    )
    masked_by_product = session_products.where(col("rank").isNotNull()).groupBy(
        "product_id"
    )
    return session_products, materialize(
        masked_by_product.agg(sort_array(collect_list("rank")).alias("mask"))
    )


def generate_unmasked_pairs(session_products: DataFrame) -> DataFrame:
    """Return one row per product pair in each unmasked session."""
    return _generate_ordered_pairs(
        session_products.where(col("rank").isNull()), ["user_session"]
    )


def _empty_mask() -> Column:
    return array().cast("array<smallint>")


def _intersect_masks() -> Column:
    both_non_empty = (size("mask") > 0) & (size("other_mask") > 0)
    return when(both_non_empty, array_intersect("mask", "other_mask")).otherwise(
        _empty_mask()
    )


def _generate_ordered_pairs(
    products: DataFrame, join_keys: Sequence[str], *shown: str
) -> DataFrame:
    """Self-join on `join_keys` to pair each product with every greater `other_product_id`.

    The other product's `shown` columns are included with an `other_` prefix.
    """
    other_products = _alias_as_other(products, [*join_keys, "tiles"], *shown)
    pairs = join_by_tile(products, other_products, join_keys, "product_id")
    return pairs.where(col("product_id") < col("other_product_id"))


def _alias_as_other(products: DataFrame, kept: Sequence[str], *shown: str) -> DataFrame:
    aliased_cols = [col(name).alias(f"other_{name}") for name in ("product_id", *shown)]
    return products.select(*kept, *aliased_cols)


def _get_neighbors_by_mask(masks: DataFrame, k: int) -> DataFrame:
    """Return a superset of each product's top `k` neighbors, counting only masked sessions.

    Products with the same mask differ only by id, so masks are compared instead of products. Two
    masks are compared in the smallest session they share, where only that session and larger ones
    matter. The largest session therefore has one distinct mask prefix, the second largest at most
    two, and so on, regardless of how many products they contain.
    """
    prefix_keys = ["rank", "mask"]
    mask_prefixes = masks.select("*", posexplode("mask").alias("place", "rank")).select(
        "product_id", "rank", F.slice("mask", 1, col("place") + 1).alias("mask")
    )
    # Ties go to the greater id and self-pairs are excluded, so keep the top k + 1 ids per mask.
    representatives = materialize(
        top_k(mask_prefixes, prefix_keys, [desc("product_id")], k + 1)
    )
    overlaps = _count_overlaps_by_tile(representatives, k + 1)
    return (
        null_safe_join(
            mask_prefixes, _get_top_neighbors(overlaps, prefix_keys, k + 1), prefix_keys
        )
        .where(col("product_id") != col("other_product_id"))
        .select(*_PRODUCT_PAIR_KEY, "sessions")
    )


def _count_overlaps_by_tile(representatives: DataFrame, top_n: int) -> DataFrame:
    """For each mask, return the `top_n` representatives per tile by number of shared `sessions`.

    Each session forms a grid with its masks as rows (queries) and its representatives as columns
    (candidates). Each grid cell is compared in memory, and only its top neighbors are emitted.
    """
    ship_library(representatives.sparkSession)
    tile_counts = representatives.groupBy("rank").agg(
        ceil(count("*") / MASKS_PER_TILE).alias("tiles")
    )
    representatives = null_safe_join(representatives, tile_counts, ["rank"])
    queries = representatives.where(col("position") == 1).select(
        "rank",
        "mask",
        assign_tile("product_id").alias("row"),
        explode_tiles().alias("column"),
    )
    # Redefine `rank` because the two sides of a cogroup cannot share a column reference.
    cell_keys = {
        "rank": col("rank"),
        "row": explode_tiles(),
        "column": assign_tile("product_id"),
    }
    candidates = _alias_as_other(
        representatives.withColumns(cell_keys), list(cell_keys), "mask"
    )
    return (
        repartition_without_coalescing(queries, *cell_keys)
        .groupBy(*cell_keys)
        .cogroup(
            repartition_without_coalescing(candidates, *cell_keys).groupBy(*cell_keys)
        )
        .applyInPandas(
            lambda queries, candidates: _get_top_overlaps(queries, candidates, top_n),
            "rank smallint, mask array<smallint>, other_product_id string, sessions bigint",
        )
    )


def _get_top_overlaps(
    queries: pd.DataFrame, candidates: pd.DataFrame, top_n: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("other_product_id")
    left, right = (
        _build_incidence_matrix(masks)
        for masks in (queries["mask"], candidates["other_mask"])
    )
    in_both = left.any(axis=0) & right.any(axis=0)
    overlaps = (left[:, in_both].astype(np.float32) @ right[:, in_both].T).astype(
        np.int16
    )
    top_indices = np.argsort(overlaps, axis=1, kind="stable")[:, -top_n:]
    return queries.loc[
        queries.index.repeat(top_indices.shape[1]), ["rank", "mask"]
    ].assign(
        other_product_id=candidates["other_product_id"].to_numpy()[top_indices].ravel(),
        sessions=np.take_along_axis(overlaps, top_indices, axis=1).ravel(),
    )


def _build_incidence_matrix(masks: pd.Series) -> np.ndarray:
    """Build a boolean mask-by-session matrix. All masks in a grid cell end with the same rank."""
    ranks = np.concatenate(masks.to_numpy())
    matrix = np.zeros((len(masks), ranks[-1] + 1), bool)
    matrix[np.repeat(np.arange(len(masks)), masks.map(len)), ranks] = True
    return matrix


def _get_top_neighbors(
    counts: DataFrame, partition_keys: Sequence[str], k: int
) -> DataFrame:
    return top_k(
        counts, partition_keys, product_order("sessions", "other_product_id"), k
    )
