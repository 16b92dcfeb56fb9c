"""Item-to-item recommendations based on the sequence of each user's product interactions.

The number of neighbors per product is capped, so cost scales with events rather than with users
times products. Scores are summed as integers to keep the result deterministic.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    sequence,
    struct,
)

from aislepulse.functions.events import has_event_time
from aislepulse.functions.text import all_non_empty
from aislepulse.operators.ranking import product_order, rank_all, top_k
from aislepulse.operators.relational import (
    explode_symmetric_pair,
    null_safe_join,
    repartition_by_row_count,
    stack,
)
from aislepulse.operators.timelines import HOT_KEY_THRESHOLD, with_next_value
from aislepulse.rules import TOP_PRODUCTS
from aislepulse.scratch import materialize

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_SCALE = 10_000
_POSITIONS_PER_ARRAY = 10_000

# Pseudocount added to each product's transition total to down-weight chance co-occurrences.
_SHRINKAGE = 5


class HitRateReport(NamedTuple):
    """Recommendation hit counts among users who later interacted with an unseen product."""

    test_users: int
    hits: int
    popularity_hits: int


class Recommender:
    """Recommends `k` unseen products to each user based on past events."""

    def __init__(
        self, past: DataFrame, k: int = TOP_PRODUCTS, neighbors_per_product: int = 10
    ):
        past = _filter_valid_events(past)
        self.k = k
        self.interests = materialize(_compute_interest_scores(past))
        self.neighbors_per_product = neighbors_per_product
        self.neighbors = _find_top_neighbors(past, neighbors_per_product)
        seen_counts = self.interests.groupBy("user_id").agg(count("*").alias("seen"))
        self.seen_counts = materialize(seen_counts)
        user_counts = self.interests.groupBy("product_id").count()
        self.chart = rank_all(user_counts, [], product_order("count"), "place").drop(
            "count"
        )

    def recommend(self, crowd: int = HOT_KEY_THRESHOLD) -> DataFrame:
        """Rank products per user by `affinity`, padding short lists with popular ones (below 0).

        Users with more than `crowd` candidate rows are treated as hot keys and spread across
        tasks. The threshold does not affect the result.
        """
        personalized = materialize(self._learned(crowd))
        users_with_full_list = personalized.where(col("position") == self.k)
        fallback = self._popular(
            self.seen_counts.join(users_with_full_list, "user_id", "anti")
        )
        candidates = (
            stack(personalized, fallback)
            .groupBy(*_USER_PRODUCT_KEY)
            .agg(F.max("affinity").alias("affinity"))
        )
        return self._best(candidates)

    def evaluate(self, recommended: DataFrame, later: DataFrame) -> HitRateReport:
        """Count hits on the `later` events for the recommendations and a popularity baseline."""
        sources = {
            "later": _filter_valid_events(later),
            "past": self.interests,
            "recommended": recommended,
            "popular": self._popular(self.seen_counts),
        }
        flagged_dfs = [
            df.select(*_USER_PRODUCT_KEY, lit(True).alias(name))
            for name, df in sources.items()
        ]
        is_new = col("later") & ~col("past")
        counts = (
            stack(*flagged_dfs)
            .groupBy(*_USER_PRODUCT_KEY)
            .agg(*((count(name) > 0).alias(name) for name in sources))
            .groupBy("user_id")
            .agg(
                (bool_or(is_new) & bool_or("recommended")).alias("test_users"),
                bool_or(is_new & col("recommended")).alias("hits"),
                bool_or(is_new & col("popular")).alias("popularity_hits"),
            )
            .agg(*map(count_if, HitRateReport._fields))
        )
        return HitRateReport(*counts.first())

    def _learned(self, crowd: int) -> DataFrame:
        """Return the top unseen neighbors of each user's products.

        Neighbors are shuffled as one array per product and exploded only afterwards.
        """
        neighbor_lists = self.neighbors.groupBy("product_id").agg(
            collect_list(struct("neighbor", "strength")).alias("list")
        )
        # Spark estimates an array's size as one element, so without a hint it might broadcast this.
        neighbor_lists = neighbor_lists.select(
            "product_id", "list.neighbor", "list.strength"
        ).hint("merge")
        user_neighbors = null_safe_join(
            self.interests, neighbor_lists, ["product_id"], "left"
        )
        fanout = self.neighbors_per_product + 1
        hot_users = materialize(self.seen_counts.where(col("seen") * fanout > crowd))
        regular_rows, hot_rows = (
            null_safe_join(user_neighbors, hot_users, ["user_id"], how)
            for how in ("anti", "semi")
        )
        regular_rows = repartition_by_row_count(
            regular_rows, "user_id", fanout * self.interests.count()
        )
        return stack(
            self._best(_score_unseen_products(regular_rows)),
            self._best(_score_unseen_products(hot_rows)),
        )

    def _popular(self, users: DataFrame) -> DataFrame:
        """Return each user's most popular unseen products, which rank in the top `seen` + `k`."""
        start = col("start")
        max_rank = col("seen") + self.k
        # Explode in chunks so that a crawler's row never holds a catalog-sized array.
        chunk_starts = sequence(lit(1), max_rank, lit(_POSITIONS_PER_ARRAY))
        chunk_ranks = sequence(start, least(start + _POSITIONS_PER_ARRAY - 1, max_rank))
        user_ranks = users.withColumn("start", explode(chunk_starts)).withColumn(
            "place", explode(chunk_ranks)
        )
        # Spark's size estimate ignores explode, so without a hint it might broadcast these rows.
        candidates = null_safe_join(
            user_ranks, self.chart.hint("shuffle_hash"), ["place"]
        )
        unseen = candidates.join(self.interests, _USER_PRODUCT_KEY, "anti")
        return self._best(unseen.withColumn("affinity", -col("place").cast("double")))

    def _best(self, scored: DataFrame) -> DataFrame:
        top_products = top_k(scored, ["user_id"], product_order("affinity"), self.k)
        return top_products.select("user_id", "position", "product_id", "affinity")


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.where(has_event_time() & all_non_empty(*_USER_PRODUCT_KEY))


def _compute_interest_scores(events: DataFrame) -> DataFrame:
    interest = log(2 + greatest(F.sum("event_weight"), lit(0)))
    return events.groupBy(*_USER_PRODUCT_KEY).agg(
        ceil(interest * _SCALE).alias("interest")
    )


def _score_unseen_products(user_neighbors: DataFrame) -> DataFrame:
    """Compute each user's `affinity` for their products' neighbors, excluding seen products."""
    # Append the product itself; arrays_zip pads its strength with null, which flags it as seen.
    product_ids = coalesce(
        array_append("neighbor", col("product_id")), array("product_id")
    )
    candidates = inline(arrays_zip(product_ids, "strength")).alias(
        "product_id", "strength"
    )
    weighted_sum = F.sum(col("interest") * col("strength"))
    return (
        user_neighbors.select("user_id", "interest", candidates)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            (weighted_sum / _SCALE**2).alias("affinity"),
            bool_or(isnull("strength")).alias("met"),
        )
        .where(~col("met"))
    )


def _find_top_neighbors(events: DataFrame, max_neighbors: int) -> DataFrame:
    """Find each product's top predecessors and successors, with smoothed share as `strength`."""
    pair_cols = ("product_id", "following")
    pairs = materialize(
        with_next_value(events, "user_id", "event_time", "product_id")
        .where(col("following") != col("product_id"))
        .groupBy(
            least(*pair_cols).alias("product_id"),
            greatest(*pair_cols).alias("neighbor"),
        )
        .count()
    )
    transitions = pairs.select(
        explode_symmetric_pair("product_id", "neighbor"), "count"
    )
    totals = transitions.groupBy("product_id").agg(F.sum("count").alias("total"))
    top_neighbors = top_k(
        transitions, ["product_id"], product_order("count", "neighbor"), max_neighbors
    )
    strength = ceil(col("count") * _SCALE / (col("total") + _SHRINKAGE))
    neighbors_with_totals = top_neighbors.join(totals, "product_id")
    return neighbors_with_totals.select(
        "product_id", "neighbor", strength.alias("strength")
    )
