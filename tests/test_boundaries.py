"""Tests for events exactly on a job's time boundaries and one microsecond beyond them."""

from datetime import date

from aislepulse.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from aislepulse.operators import journeys, robots
from aislepulse.sources.topic import FileTopic
from aislepulse.streaming.carts import CartConversions
from aislepulse.streaming.runner import Pace
from aislepulse.streaming.windows import UserVisits
from tests.support import (
    parse_utc,
    event,
    create_events_df,
    create_messages_df,
    make_payload,
    collect_sorted_rows,
)

NOON = parse_utc("2024-03-11 12:00")


def test_three_day_view_lookback_includes_both_bounds(spark):
    start = NOON - 3 * DAY
    view_times = {
        "both ends": [start - MICROSECOND, start, NOON, NOON + MICROSECOND],
        "inside": [start - MICROSECOND, NOON - HOUR],
        "outside": [start - MICROSECOND, NOON + MICROSECOND],
    }
    rows = [
        event(time, user=user) for user, times in view_times.items() for time in times
    ]
    rows += [event(NOON, "purchase", user=user) for user in view_times]

    view_counts_df = journeys.count_views_before_purchases(
        create_events_df(spark, rows * 2)
    )

    assert collect_sorted_rows(view_counts_df.drop("product_id", "purchased_at")) == [
        ("both ends", 2, start, NOON, 3 * 86_400),
        ("inside", 1, NOON - HOUR, NOON - HOUR, 3_600),
        ("outside", 0, None, None, None),
    ]


def test_cart_is_abandoned_after_one_day_unless_closed_at_same_timestamp(spark):
    rows = [
        event(NOON - DAY, "cart", "left"),
        event(NOON - DAY, "view", "left"),
        event(NOON + MICROSECOND, "purchase", "left"),
        event(NOON - DAY + MICROSECOND, "cart", "recent"),
        event(NOON - DAY, "cart", "closed"),
        event(NOON - DAY, "remove_from_cart", "closed"),
    ]
    abandoned_df = journeys.find_abandoned_carts(create_events_df(spark, rows), NOON)
    assert collect_sorted_rows(abandoned_df) == [("u", "left", NOON - DAY, 0)]


def test_burst_window_is_under_one_minute_and_does_not_cross_midnight(spark):
    before_noon = NOON - MINUTE / 2
    before_midnight = parse_utc("2024-03-10 23:59:59")
    times_by_user = {
        "burst": [before_noon, before_noon + MINUTE - MICROSECOND],
        "slower": [before_noon, before_noon + MINUTE],
        "overnight": [before_midnight, before_midnight + MINUTE / 2],
    }
    rows = [
        event(time, user=user)
        for user, times in times_by_user.items()
        for time in times * 15
    ]
    flagged_df = robots.detect_bot_days(create_events_df(spark, rows))
    assert collect_sorted_rows(flagged_df) == [
        ("burst", date(2024, 3, 11), 30, 30, 1, 30)
    ]


def run_view_on_batches(view, warehouse, batches):
    """Stream batches of (time, event type, user) through a view and return its output.

    Each batch arrives at the timestamp of its first event.
    """
    topic = FileTopic(warehouse.spark, warehouse.path("topic"))
    for batch in batches:
        payloads = [
            make_payload(time, event_type, user=user)
            for time, event_type, user in batch
        ]
        topic.replay(
            create_messages_df(warehouse.spark, payloads, batch[0][0].isoformat()),
            files=1,
        )
    view.start(topic, Pace(intake=1, state_partitions=2)).awaitTermination()
    return view.read()


def test_gap_of_exactly_thirty_minutes_continues_session(warehouse):
    return_time = NOON + 30 * MINUTE
    batches = [
        [(NOON, "view", "stays"), (NOON, "view", "leaves")],
        [(return_time, "view", "stays"), (return_time + MICROSECOND, "view", "leaves")],
    ]
    sessions_df = run_view_on_batches(UserVisits(warehouse), warehouse, batches).select(
        "user_id", "events"
    )
    assert collect_sorted_rows(sessions_df) == [
        ("leaves", 1),
        ("leaves", 1),
        ("stays", 2),
    ]


def test_purchase_within_one_hour_converts_cart_even_if_out_of_order(warehouse):
    batches = [
        [(NOON, "purchase", "at once"), (NOON - MICROSECOND, "purchase", "before")],
        [(NOON, "cart", user) for user in ("at once", "before", "in time", "too late")],
        [
            (NOON + HOUR, "purchase", "in time"),
            (NOON + HOUR + MICROSECOND, "purchase", "too late"),
        ],
    ]
    conversions_df = run_view_on_batches(CartConversions(warehouse), warehouse, batches)
    assert dict(
        collect_sorted_rows(conversions_df.select("user_id", "purchased_at"))
    ) == {
        "at once": NOON,
        "before": None,
        "in time": NOON + HOUR,
        "too late": None,
    }
