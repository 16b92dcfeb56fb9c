"""Tests for streaming queries across micro-batches, restarts and crashes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aislepulse.jobs.maintenance import deduplicate_events
from aislepulse.jobs.nightly import union_nightly_stores, due_at
from aislepulse.plans import streams, streams_sql
from aislepulse.sources import tables
from aislepulse.sources.topic import FileTopic
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming import windows
from aislepulse.streaming.carts import CartConversions
from aislepulse.streaming.catalog import ProductCatalog
from aislepulse.streaming.expiring import ExpiringUserScores
from aislepulse.streaming.lake_totals import DailyProductTotals
from aislepulse.streaming.runner import DroppedEvents, Pace
from tests.support import (
    assert_matches_sql,
    parse_utc,
    event,
    create_events_df,
    create_messages_df,
    make_payload,
    collect_sorted_rows,
    run_sql,
)

FILE_BY_FILE = Pace(intake=1, state_partitions=2)
STOP_AT = parse_utc("2024-03-05 00:15")


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "topic"))


def send(topic, *payloads, received="2024-03-03"):
    topic.replay(create_messages_df(topic.spark, payloads, received), files=1)


def delete_last_checkpoint_commit(warehouse):
    """Simulate each stream crashing after its last batch write but before the checkpoint commit."""
    for commits_dir in Path(warehouse.root).glob("_progress/*/commits"):
        max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)).unlink()


def run_with_crash(spark, data_dir, topic, warehouse, run_stream):
    messages_df = tables.topic_messages(spark, data_dir)
    is_before_crash = col("received_at") < STOP_AT
    topic.replay(messages_df.where(is_before_crash), files=1)
    run_stream(warehouse)
    delete_last_checkpoint_commit(warehouse)
    topic.replay(messages_df.where(~is_before_crash), files=1)
    run_stream(Warehouse(spark, warehouse.root))


def assert_refined(events, data_dir):
    """Assert that events are unique, each matches a source row, and only late ones are dropped."""
    source_rows = collect_sorted_rows(
        run_sql(data_dir, streams_sql.REFINED_EVENTS_WITH_DUPLICATES)
    )
    dedup_keys = [(row[:3], row[5]) for row in events]
    assert len(dedup_keys) == len(set(dedup_keys))
    assert set(events) <= {row[:-1] for row in source_rows}
    assert set(dedup_keys) >= {(row[:3], row[5]) for row in source_rows if not row[-1]}


def test_refined_stream_deduplicates_and_drops_only_late_events(spark, sample_dir):
    assert_refined(
        collect_sorted_rows(streams.stream_refined_events(spark, sample_dir)),
        sample_dir,
    )


def test_category_scores_are_consistent_across_sinks(spark, awkward_dir):
    sinks_df = streams.stream_all_sinks(spark, awkward_dir)
    totals = collect_sorted_rows(
        sinks_df.groupBy("category_code")
        .pivot("sink", ["user", "product"])
        .sum("score")
    )
    assert totals and all(
        user_total == product_total for _, user_total, product_total in totals
    )


@pytest.mark.parametrize(
    ("view", "statement"),
    [
        pytest.param(
            windows.DailyUserScores, streams_sql.DAILY_USER_SCORES, id="daily scores"
        ),
        pytest.param(
            windows.DailyTopProducts, streams_sql.DAILY_TOP_PRODUCTS, id="daily top"
        ),
        pytest.param(windows.CategoryTrends, streams_sql.CATEGORY_TRENDS, id="trends"),
        pytest.param(windows.UserVisits, streams_sql.USER_VISITS, id="visits"),
        pytest.param(CartConversions, streams_sql.CART_CONVERSIONS, id="carts"),
        pytest.param(ExpiringUserScores, streams_sql.EXPIRING_USER_SCORES, id="expiry"),
        pytest.param(ProductCatalog, streams_sql.PRODUCT_CATALOG, id="catalog"),
    ],
)
def test_streaming_view_recovers_from_crash(
    spark, awkward_dir, topic, warehouse, view, statement, monkeypatch
):
    def run_stream(current_warehouse):
        view(current_warehouse).start(topic, FILE_BY_FILE).awaitTermination()

    monkeypatch.setattr("aislepulse.storage.table.BATCHES_PER_COMPACTION", 2)
    run_with_crash(spark, awkward_dir, topic, warehouse, run_stream)
    assert_matches_sql(view(warehouse).read(), awkward_dir, statement)


def test_unchanged_product_reenters_top_n_when_another_score_drops(topic, warehouse):
    view = windows.DailyTopProducts(warehouse)
    event_time = "2024-03-03 00:00:00"

    def send_and_get_ranking(event_type, products):
        send(
            topic,
            *(make_payload(event_time, event_type, product) for product in products),
        )
        view.start(topic, FILE_BY_FILE).awaitTermination()
        return "".join(
            row[1]
            for row in collect_sorted_rows(view.read().select("position", "product_id"))
        )

    assert send_and_get_ranking("view", "abcdef") == "fedcb"
    assert send_and_get_ranking("cart", "a") == "afedc"
    assert send_and_get_ranking("remove_from_cart", "e") == "afdcb"


def send_one_cart_every_other_day(topic):
    for day in (3, 5, 7):
        event_time = f"2024-03-0{day} 12:00:00"
        send(
            topic, make_payload(event_time, "cart", user=f"u{day}"), received=event_time
        )


@pytest.mark.parametrize(
    ("view", "rows_per_event"),
    [(windows.DailyUserScores, 1), (windows.CategoryTrends, 6)],
)
def test_closed_windows_are_evicted_from_state(topic, warehouse, view, rows_per_event):
    send_one_cart_every_other_day(topic)
    query = view(warehouse).start(topic, FILE_BY_FILE)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2 * rows_per_event


def test_resolved_carts_and_inactive_users_are_evicted_from_state(topic, warehouse):
    send_one_cart_every_other_day(topic)
    carts = CartConversions(warehouse)
    scores = ExpiringUserScores(warehouse)
    for query in [view.start(topic, FILE_BY_FILE) for view in (carts, scores)]:
        query.awaitTermination()
    assert collect_sorted_rows(carts.moments.read([("open",)]).select("user_id")) == [
        ("u7",)
    ]
    assert collect_sorted_rows(scores.store.revisions.read().select("user_id")) == [
        ("u7",)
    ]
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        >= 1
    )


def test_streaming_view_counts_dropped_events(topic, warehouse):
    send(
        topic,
        make_payload("2024-03-03 00:00:00"),
        make_payload("2024-03-01 00:00:00"),
        make_payload(None),
    )
    query = windows.DailyUserScores(warehouse).start(topic, FILE_BY_FILE)
    query.awaitTermination()
    assert DroppedEvents(query).update() == 2


def test_product_catalog_uses_latest_valid_value_per_field(topic, warehouse):
    send(topic, make_payload("2024-03-03 10:00:00", category="", brand="", price="1e3"))
    send(topic, make_payload("2024-03-02 10:00:00", brand="new", price="12.5"))
    send(
        topic,
        make_payload("2020-01-01 10:00:00", brand="old", price="3"),
        make_payload(None, brand="x"),
    )
    catalog = ProductCatalog(warehouse)
    catalog.start(topic, FILE_BY_FILE).awaitTermination()
    first_and_last_seen = parse_utc("2020-01-01 10:00"), parse_utc("2024-03-03 10:00")
    assert collect_sorted_rows(catalog.read()) == [
        ("p", "1", "toys.cars", "new", 1_250, *first_and_last_seen)
    ]


def test_lake_totals_include_late_rows_and_ignore_compaction_and_replayed_batches(
    spark, warehouse
):
    lake = warehouse.lake
    totals = DailyProductTotals(warehouse)
    for _ in range(2):
        lake.append(
            create_events_df(
                spark, [event("2024-03-01"), event("2024-03-02"), event(None)]
            )
        )
    totals.start(FILE_BY_FILE).awaitTermination()
    delete_last_checkpoint_commit(warehouse)

    lake.compact_day(parse_utc("2024-03-01").date())
    lake.append(create_events_df(spark, [event("2024-03-01", "purchase")]))
    totals.start(FILE_BY_FILE).awaitTermination()

    totals_df = totals.read().select(
        F.day("event_day"), "events", "purchases", "daily_score"
    )
    assert collect_sorted_rows(totals_df) == [(1, 3, 1, 12), (2, 2, 0, 2)]


def test_lake_totals_reflect_load_that_replaces_and_adds_partitions(spark, warehouse):
    lake = warehouse.lake
    totals = DailyProductTotals(warehouse)
    totals.start(FILE_BY_FILE).awaitTermination()
    lake.append(create_events_df(spark, [event("2024-03-01", product="withdrawn")]))
    totals.start(FILE_BY_FILE).awaitTermination()

    reloaded_events = [event(f"2024-03-0{day}", "cart") for day in (1, 2, 3)]
    lake.replace(lake.files([(2024, 3, 1)]), create_events_df(spark, reloaded_events))
    lake.append(create_events_df(spark, [event("2024-03-03")]))
    lake.compact_day(date(2024, 3, 3))
    totals.start(FILE_BY_FILE).awaitTermination()

    totals_df = totals.read().select(F.day("event_day"), "product_id", "daily_score")
    assert collect_sorted_rows(totals_df) == [(1, "p", 3), (2, "p", 3), (3, "p", 4)]
