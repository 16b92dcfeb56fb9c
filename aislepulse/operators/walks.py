"""Random walks on the product graph formed by users' browsing paths.

Events are first aggregated into one weighted edge per pair of consecutively viewed products. Each
iteration then propagates one value per product along those edges.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    lit,
    nullif,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aislepulse.functions.events import has_event_time, is_event_type
from aislepulse.functions.text import all_non_empty
from aislepulse.operators.relational import (
    BROADCAST_BYTES,
    estimate_memory_bytes,
    null_safe_join,
    stack,
)
from aislepulse.operators.timelines import with_next_value
from aislepulse.scratch import checkpoint, materialize

_EDGES_PER_PARTITION = 200_000
_EDGES_PER_SALT_BUCKET = 1_000_000
_HIGH_DEGREE_THRESHOLD = 20_000
_ITERATIONS_PER_CHECKPOINT = 5


def walk_ranks(
    events: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute product PageRank, with edges weighted by view-to-view transition counts."""
    with Network(_build_view_edges(events), broadcast_bytes) as graph:
        ranks = graph.everywhere(1 / max(graph.products, 1))
        incoming_rank = damping * F.sum(col("share") * col("value"))
        for _ in range(iterations if graph.products else 0):
            total_rank = Observation()
            contributions = (
                graph.send(ranks)
                .groupBy("product_id")
                .agg(incoming_rank.alias("value"))
            )
            contributions = checkpoint(
                contributions.observe(total_rank, F.sum("value").alias("value"))
            )
            # Redistribute the rank mass from teleportation and dangling nodes uniformly.
            residual_rank = (1 - total_rank.get["value"]) / graph.products
            ranks = contributions.withColumn("value", col("value") + residual_rank)
    return ranks.withColumnRenamed("value", "walk_rank")


def purchase_chances(
    events: DataFrame, iterations: int = 20, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Compute the probability of reaching a purchase from each product within `iterations` steps."""
    with Network(_build_purchase_edges(events), broadcast_bytes) as graph:
        probabilities = graph.everywhere(0.0)
        expected_purchases = F.sum(col("moves") * col("value") + col("purchases"))
        for remaining in reversed(range(iterations)):
            probabilities = (
                graph.send(probabilities)
                .groupBy("product_id")
                .agg(
                    F.sum("steps").alias("step_count"),
                    (expected_purchases / F.sum("steps")).alias("value"),
                )
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                probabilities = checkpoint(probabilities)
    return probabilities.withColumnRenamed("value", "probability")


class Network:
    """A directed graph of `sender` to `product_id` edges. Every product must have an incoming edge.

    Edges are shuffled once and cached. If the product values are small enough to broadcast, edges
    are partitioned by destination and iterations need no shuffle. Otherwise, edges are hashed by
    destination into partitions (`lane`), with high-degree destinations salted across all of them.
    Each value is then sent once to every partition that needs it, in an array without IDs. Each
    edge stores which array to read (`parcel`) and the index within it (`slot`).
    """

    def __init__(self, edges: DataFrame, broadcast_bytes: int):
        in_degrees = edges.groupBy("product_id").count()
        graph_stats = in_degrees.agg(
            count("*"), estimate_memory_bytes("product_id"), F.sum("count")
        )
        self.products, value_bytes, edge_count = graph_stats.first()
        self.is_small = self.products > 0 and value_bytes <= broadcast_bytes
        num_partitions = 2 + (edge_count or 0) // _EDGES_PER_PARTITION
        if self.is_small:
            self.links = edges.repartition(num_partitions, "product_id").persist()
            self._cached = [self.links]
        else:
            cores = edges.sparkSession.sparkContext.defaultParallelism
            self._lanes = max(
                min(num_partitions, 2 * cores),
                (edge_count or 0) // _EDGES_PER_SALT_BUCKET,
            )
            high_degree_nodes = materialize(
                in_degrees.where(col("count") > _HIGH_DEGREE_THRESHOLD)
            )
            self.links = _cached(self._in_lanes(edges, high_degree_nodes))
            routes = self.links.select("parcel", "sender", "lane", "slot").distinct()
            routes = routes.repartitionById(self._lanes, "parcel")
            self._routes = _cached(routes.sortWithinPartitions("parcel", "sender"))
            self._cached = [self.links, self._routes]

    def __enter__(self) -> "Network":
        return self

    def __exit__(self, *_) -> None:
        for df in self._cached:
            df.unpersist()

    def everywhere(self, value: float) -> DataFrame:
        """Return one row per product, initialized to `value`."""
        return (
            self.links.select("product_id").distinct().withColumn("value", lit(value))
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Join each edge to its sender's `value`."""
        messages = values.select(col("product_id").alias("sender"), "value")
        if self.is_small:
            return self.links.join(broadcast(messages), "sender")
        messages = messages.withColumn("parcel", self._place("sender"))
        messages = messages.repartitionById(self._lanes, "parcel").hint("merge")
        values_by_slot = sort_array(collect_list(struct("slot", "value")))["value"]
        message_blocks = (
            self._routes.join(messages, ["parcel", "sender"], "left")
            .groupBy("lane", "parcel")
            .agg(values_by_slot.alias("values"))
            .repartitionById(self._lanes, "lane")
        )
        edges_with_values = self.links.join(
            message_blocks.hint("merge"), ["lane", "parcel"]
        )
        return edges_with_values.withColumn("value", col("values")[col("slot")]).drop(
            "values"
        )

    def _in_lanes(self, edges: DataFrame, high_degree_nodes: DataFrame) -> DataFrame:
        """Partition edges by `lane` and sort them by `lane` and the sender's `parcel`."""
        salt = when(col("count").isNotNull(), col("sender"))
        slot = (
            dense_rank().over(Window.partitionBy("lane", "parcel").orderBy("sender"))
            - 1
        )
        return (
            null_safe_join(edges, high_degree_nodes, ["product_id"], "left")
            .select(*edges.columns, self._place("product_id", salt).alias("lane"))
            .repartitionById(self._lanes, "lane")
            .withColumn("parcel", self._place("sender"))
            .withColumn("slot", slot)
        )

    def _place(self, *keys: Column | str) -> Column:
        return pmod(xxhash64(*keys), lit(self._lanes)).cast("int")


def _cached(df: DataFrame) -> DataFrame:
    """Cache `df` eagerly, since Spark only knows its partitioning once it is materialized."""
    cached = df.persist()
    cached.count()
    return cached


def _build_view_edges(events: DataFrame) -> DataFrame:
    """Build edges weighted by their `share` of the sender's transitions to other products."""
    transitions = with_next_value(
        _filter_session_events(events, "view"),
        "user_session",
        "event_time",
        "product_id",
    )
    transition_counts = materialize(
        transitions.select("product_id", nullif("following", "product_id"))
        .toDF("sender", "product_id")
        .groupBy("sender", "product_id")
        .agg(count("product_id").alias("moves"))
    )
    sender_totals = transition_counts.groupBy("sender").agg(
        F.sum("moves").alias("all_moves")
    )
    share = (col("moves") / col("all_moves")).alias("share")
    edges = stack(
        null_safe_join(transition_counts.dropna(), sender_totals, ["sender"]).select(
            "sender", "product_id", share
        ),
        # A zero-weight self-loop keeps products with no other incoming edges in the result.
        sender_totals.select(
            "sender", col("sender").alias("product_id"), lit(0.0).alias("share")
        ),
    )
    # `Network` reads the edges several times, so materialize to avoid repeating the join's shuffle.
    return materialize(edges)


def _build_purchase_edges(events: DataFrame) -> DataFrame:
    """Count view transitions per product pair, up to each session's first purchase.

    Probabilities propagate backward along the browsing path, so the later product is the sender.
    A path's final transition, to a purchase or an exit, is recorded as a self-loop.
    """
    has_purchase = col("bought_at").isNotNull()
    is_last_view = col("following").isNull()

    def is_on_path(time_col: str) -> Column:
        return ~has_purchase | (col(time_col) <= col("bought_at"))

    views = with_next_value(
        _filter_session_events(events, "view"),
        "user_session",
        "event_time",
        "product_id",
    )
    first_purchases = (
        _filter_session_events(events, "purchase")
        .groupBy("user_session")
        .agg(F.min("event_time").alias("bought_at"))
    )
    return materialize(
        null_safe_join(views, first_purchases, ["user_session"], "left")
        .where(is_on_path("event_time"))
        .withColumn("following", when(is_on_path("following_at"), col("following")))
        .groupBy(coalesce("following", "product_id").alias("sender"), "product_id")
        .agg(
            count("*").alias("steps"),
            count_if(~is_last_view).alias("moves"),
            count_if(is_last_view & has_purchase).alias("purchases"),
        )
    )


def _filter_session_events(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(
        is_event_type(event_type)
        & has_event_time()
        & all_non_empty("user_session", "product_id")
    )
