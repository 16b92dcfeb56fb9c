"""Operators that split, bitmask or defer large groups match brute-force results."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from aislepulse.functions.times import MINUTE
from aislepulse.operators import affinity, walks
from aislepulse.operators.components import connected_components
from aislepulse.operators.ranking import product_order, rank_all
from aislepulse.operators.similarity import find_similar_audiences
from aislepulse.operators.timelines import with_running_aggregates, with_next_value
from aislepulse.session import temporary_settings
from aislepulse.sources import tables
from tests.support import (
    assert_same_rows,
    parse_utc,
    event,
    create_events_df,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def random_groups(sizes, num_products):
    rng = random.Random(0)
    # The last two ids sort in opposite orders under UTF-8 and UTF-16.
    ids = [*map(str, range(num_products - 2)), "\uff5e", "\U0001f600"]
    return [set(rng.sample(ids, size)) for size in sizes]


def create_group_events_df(spark, groups, event_type):
    """Create events with one user and session per product group, including some duplicates."""
    rows = [
        event(None, event_type, product, user=f"u{index}", session=f"s{index}")
        for index, group in enumerate(groups)
        for product in [*sorted(group), None, ""]
    ]
    return create_events_df(spark, rows + rows[::7])


@pytest.mark.parametrize(
    ("sizes", "masks_per_tile"),
    [
        ([70, 50, 30, 9, *[1, 2, 3] * 15], 1),
        ([70, *[4, 7, 12] * 25, *[1, 2, 3] * 10], 9),
    ],
    ids=["few long sessions", "more long sessions than a mask holds"],
)
def test_coviewed_products_match_brute_force(spark, sizes, masks_per_tile, monkeypatch):
    monkeypatch.setattr(affinity, "MASKS_PER_TILE", masks_per_tile)
    monkeypatch.setattr(affinity, "MASKED_SESSIONS", 63)
    sessions = random_groups(sizes, 80)
    coview_counts = {}
    pair_counts = Counter(
        pair for session in sessions for pair in permutations(session, 2)
    )
    for (product, other), count in pair_counts.items():
        coview_counts.setdefault(product, []).append((count, other))

    result_df = affinity.get_top_coviewed_products(
        create_group_events_df(spark, sessions, "view"), long_session=3
    )

    assert collect_sorted_rows(result_df) == sort_rows(
        (product, position, other, count)
        for product, counts in coview_counts.items()
        for position, (count, other) in enumerate(
            sorted(counts, reverse=True)[:5], start=1
        )
    )


@pytest.mark.parametrize("masked", [2, 63])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, masked):
    monkeypatch.setattr(affinity, "MASKED_SESSIONS", masked)
    baskets = random_groups([13, 11, 9, 7, 6, *[1, 2, 4] * 5], 15)
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    result_df = affinity.find_frequent_itemsets(
        create_group_events_df(spark, baskets, "cart"), long_session=4
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (list(itemset), len(itemset), count)
        for itemset, count in counts.items()
        if count >= 3
    )


@pytest.mark.parametrize("busy_user", [5, 1_000])
def test_similar_audiences_match_brute_force(spark, busy_user):
    audiences = {}
    for user, products in enumerate(
        random_groups([40, 38, 38, 30, 20, *[2, 4, 6] * 12], 40)
    ):
        for product in products:
            audiences.setdefault(product, set()).add(user)
    pairs = [
        (a, b, len(users_a & users_b), len(users_a & users_b) / len(users_a | users_b))
        for (a, users_a), (b, users_b) in combinations(sorted(audiences.items()), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= 3 and pair[3] >= 0.4]
    rows = [
        event(None, product=product, user=str(user))
        for product, users in audiences.items()
        for user in users
    ]

    assert 20 < len(expected) < len(pairs) / 2
    assert (
        collect_sorted_rows(
            find_similar_audiences(create_events_df(spark, rows), busy_user=busy_user)
        )
        == expected
    )


def test_full_catalog_crawlers_do_not_cause_pair_explosion(spark):
    """Enumerating every product pair for these two crawlers would produce billions of rows."""
    crawler_id = (col("id") % 2).cast("string")
    events_df = spark.range(100_000).select(
        crawler_id.alias("user_id"),
        crawler_id.alias("user_session"),
        floor(col("id") / 2).cast("string").alias("product_id"),
        explode(lit(["view", "cart"])).alias("event_type"),
    )
    assert collect_sorted_rows(
        affinity.get_top_coviewed_products(events_df).groupBy("sessions").count()
    ) == [(2, 250_000)]
    assert affinity.find_frequent_itemsets(events_df).isEmpty()
    assert find_similar_audiences(events_df).isEmpty()


def test_many_long_sessions_generate_no_unmasked_pairs(spark):
    """Enumerating pairs would produce 9M rows. Adjacent sessions share half their products."""
    events_df = spark.range(60_000).selectExpr(
        "string(id div 300) AS user_session",
        "string(id div 300 * 150 + id % 300) AS product_id",
        "explode(array('view', 'cart')) AS event_type",
    )
    session_products_df, _ = affinity.get_session_products(
        events_df, affinity.LONG_SESSION_THRESHOLD
    )
    assert affinity.generate_unmasked_pairs(session_products_df).count() == 0
    counts_df = (
        affinity.get_top_coviewed_products(events_df).groupBy("sessions").count()
    )
    assert collect_sorted_rows(counts_df) == [(1, 5 * 300), (2, 5 * 199 * 150)]
    assert affinity.find_frequent_itemsets(events_df).isEmpty()


def test_many_heavy_users_do_not_cause_pair_explosion(spark):
    """Products are paired on five collinear users, so any other pair shares at most one user."""
    y_expr = "id div 10 + id div 410 * x"
    events_df = spark.range(10_000).withColumn("x", col("id") % 5)
    events_df = events_df.selectExpr(
        "string(id div 5) AS product_id", f"string(41 * x + ({y_expr}) % 41) AS user_id"
    )
    pairs_df = find_similar_audiences(events_df, busy_user=20)
    assert collect_sorted_rows(pairs_df.groupBy("shared_users").count()) == [(5, 1_000)]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
        *[(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)],
    ]
    components_df = connected_components(create_df(spark, edges, "a int, b int"))
    assert collect_sorted_rows(components_df) == [
        (node, min_node)
        for min_node, end in ((0, 200), (200, 300), (300, 303))
        for node in range(min_node + 1, end)
    ]


@pytest.mark.parametrize("walk", [walks.walk_ranks, walks.purchase_chances])
def test_random_walks_match_with_and_without_broadcast(spark, awkward_dir, walk):
    events_df = tables.lake_events(spark, awkward_dir)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_rows = collect_sorted_rows(
            walk(events_df, iterations=3, broadcast_bytes=0)
        )
    assert_same_rows(
        shuffle_join_rows, collect_sorted_rows(walk(events_df, iterations=3))
    )


def test_large_graph_splits_skewed_node_and_shuffles_only_values(spark):
    edges_df = spark.range(420_000).selectExpr(
        "if(id % 3 = 0, '0', string(id % 1000)) AS sender",
        "string(id) AS product_id",
        "1 AS moves",
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings), walks.Network(
        edges_df, broadcast_bytes=0
    ) as network:
        values_df = spark.range(1_000).selectExpr(
            "string(id) AS product_id", "1.0 AS value"
        )
        partition_sizes_df = (
            network.send(values_df).groupBy(spark_partition_id()).sum("moves")
        )
        plan = get_executed_plan(partition_sizes_df)
        assert (
            "Exchange"
            not in plan.split("SortMergeJoin")[1].split("InMemoryTableScan")[0]
        )
        assert max(size for _, size in partition_sizes_df.collect()) < 200_000


def test_ranks_are_contiguous_across_partitions_of_large_group(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "a", "hot", "hot", "hot"]), product, rng.randrange(-2, 3))
        for product in [None, "", *map(str, range(500))]
    ]
    scores_df = create_df(
        spark, rows, "category_code string, product_id string, score int"
    )
    window = Window.partitionBy("category_code").orderBy(*product_order("score"))
    with temporary_settings(spark, NO_COALESCE_CONFIG):
        ranked_df = rank_all(scores_df, ["category_code"], product_order("score"))
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        scores_df.withColumn("position", row_number().over(window))
    )


@pytest.fixture
def timeline(spark):
    rng = random.Random(0)
    rows = [
        (
            key,
            parse_utc("1969-12-31 23:00") + rng.randrange(200) * MINUTE,
            rng.randrange(4),
        )
        for key in ["hot"] * 400 + ["sparse"] * 6 + ["single"]
    ]
    return create_df(spark, rows, "key string, time timestamp, value bigint")


@pytest.mark.parametrize(
    "crowd", [0, 100, 1_000], ids=["all sliced", "hot sliced", "none sliced"]
)
def test_sliced_next_value_matches_plain_window(timeline, crowd):
    window = Window.partitionBy("key").orderBy("time", "value")
    lead_columns = [lead(name).over(window) for name in ("value", "time")]
    expected_df = timeline.distinct().select("*", *lead_columns)
    assert collect_sorted_rows(
        with_next_value(timeline, "key", "time", "value", crowd)
    ) == collect_sorted_rows(expected_df)


def test_sliced_running_aggregates_match_plain_window(timeline):
    input_df = timeline.withColumn("next_zero", when(col("value") == 0, col("time")))
    key_window = Window.partitionBy("key")
    expected_df = input_df.withColumns(
        {
            "value": F.sum("value").over(key_window.orderBy("time")),
            "next_zero": F.min("next_zero").over(key_window.orderBy(desc("time"))),
        }
    )
    result_df = with_running_aggregates(
        input_df, ["key"], "time", {"value": F.sum}, {"next_zero": F.min}
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
