"""Tests that users sharing a state store entry keep independent scores and expiry times."""

from aislepulse.functions.times import DAY, HOUR
from aislepulse.sources.topic import FileTopic
from aislepulse.streaming.expiring import ExpiringUserScores
from aislepulse.streaming.runner import Pace
from tests.support import (
    parse_utc,
    create_messages_df,
    make_payload,
    collect_sorted_rows,
)

NOON = parse_utc("2024-03-11 12:00")


def process_view_events(scores, warehouse, received_at, users):
    """Publish one view event per user, run the stream to completion and return the query."""
    topic = FileTopic(warehouse.spark, warehouse.path("topic"))
    payloads = [make_payload(None, user=user) for user in users]
    topic.replay(
        create_messages_df(warehouse.spark, payloads, received_at.isoformat()), files=1
    )
    query = scores.start(topic, Pace(intake=1, state_partitions=2))
    query.awaitTermination()
    return query


def test_state_updates_are_bounded_for_many_users(warehouse):
    scores = ExpiringUserScores(warehouse)
    users = [None, "", *map(str, range(2_000))]
    query = process_view_events(scores, warehouse, NOON, users)
    assert query.lastProgress.stateOperators[0].numRowsUpdated <= 256
    assert set(collect_sorted_rows(scores.read())) == {
        (user, "toys", 1, NOON + DAY) for user in users
    }


def test_users_expire_independently_and_keep_state_group_after_restart(warehouse):
    initial_scores = ExpiringUserScores(warehouse, groups_per_partition=1)
    process_view_events(
        initial_scores, warehouse, NOON, [None, "", "back", *map(str, range(20))]
    )
    scores = ExpiringUserScores(warehouse)
    process_view_events(scores, warehouse, NOON + 23 * HOUR, [None, ""])
    process_view_events(scores, warehouse, NOON + DAY, [None, "back"])
    assert collect_sorted_rows(scores.read()) == [
        (None, "toys", 3, NOON + 2 * DAY),
        ("", "toys", 2, NOON + 47 * HOUR),
        ("back", "toys", 1, NOON + 2 * DAY),
    ]
