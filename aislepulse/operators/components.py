"""Connected components of accounts linked by shared sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from aislepulse.functions.text import all_non_empty
from aislepulse.operators.relational import null_safe_join
from aislepulse.scratch import materialize


def group_linked_accounts(events: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts that share sessions, directly or transitively."""
    user_events = events.where(all_non_empty("user_id"))
    session_users = (
        user_events.where(all_non_empty("user_session"))
        .select("user_session", "user_id")
        .distinct()
    )
    # Link each user to the session's minimum user ID, so only one edge per user is needed.
    shared_sessions = (
        session_users.groupBy("user_session")
        .agg(F.min("user_id").alias("least"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges = null_safe_join(session_users, shared_sessions, ["user_session"]).select(
        "user_id", "least"
    )
    components = connected_components(edges).toDF("user_id", "leader")
    users = (
        user_events.groupBy("user_id")
        .agg(F.sum("event_weight").alias("score"))
        .join(components, "user_id", "left")
        .withColumn("group_id", coalesce("leader", "user_id"))
    )
    groups = users.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("score").alias("group_score")
    )
    return null_safe_join(users.select("user_id", "group_id"), groups, ["group_id"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node of its `component`.

    The minimum node itself is omitted. Alternating large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014) halve long chains in each iteration
    and never increase the edge count.
    """
    node_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(oriented_edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to the minimum of the node and its neighbors."""
    parents = _get_min_neighbors(edges).withColumnRenamed("high", "low")
    joined = null_safe_join(edges, parents, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to its minimum neighbor."""
    high = col("high")
    low = col("low")
    min_neighbor = col("least")
    return (
        null_safe_join(edges, _get_min_neighbors(edges), ["high"])
        .select(
            when(low == min_neighbor, high).otherwise(low).alias("high"),
            min_neighbor.alias("low"),
        )
        .distinct()
    )


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
