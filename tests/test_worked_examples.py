"""Small test cases with hand-calculated results for reports that are otherwise compared with SQL."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from aislepulse import schemas
from aislepulse.plans import nightly, products, quality, serving, shoppers
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    parse_utc,
    event,
    sort_rows,
    make_payload,
    collect_sorted_rows,
)

SCHEMAS = {
    "lake_events": schemas.REFINED_EVENTS,
    "topic_messages": schemas.MESSAGES,
    "user_score_log": schemas.USER_SCORE_LOG,
    "product_score_log": schemas.PRODUCT_SCORE_LOG,
    "user_history_store": schemas.USER_HISTORY,
    "product_rank_store": schemas.PRODUCT_RANKS,
    "status_objects": schemas.STATUS_OBJECTS,
}
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and assert that the selected columns match the expected rows."""

    def assert_query_result(query, columns, expected, options=None, **tables):
        for name, schema in SCHEMAS.items():
            pq.write_table(
                create_arrow_table(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        result_df = query(spark, str(tmp_path), **(options or {})).select(
            *columns.split()
        )
        assert_same_rows(collect_sorted_rows(result_df), sort_rows(expected))

    return assert_query_result


def make_messages(*arrivals):
    """Build messages for a single partition from (arrival time on 2024-03-03, payload) pairs."""
    return [
        (0, offset, parse_utc(f"2024-03-03 {time}"), payload)
        for offset, (time, payload) in enumerate(arrivals)
    ]


def make_session_events(session, product_ids, last_event_type="view"):
    """Build one session's events a minute apart: views, then a final `last_event_type` event."""
    event_types = ["view"] * (len(product_ids) - 1) + [last_event_type]
    steps = enumerate(zip(event_types, product_ids))
    return [
        event(f"2024-03-01 10:0{minute}", *step, session=session)
        for minute, step in steps
    ]


def make_product_write(product_id, score, batch_id, written_at):
    return ("toys", product_id, score, None, batch_id, parse_utc(written_at))


LATE_MESSAGES = make_messages(
    ("10:00", make_payload("2024-03-03 10:00:00")),
    ("10:01", make_payload("2024-03-03 09:50:01")),
    ("10:02", make_payload("2024-03-03 09:50:00", "cart")),
)


def test_daily_rank_moves_include_previous_position(check):
    rows = [event("2024-03-01", "cart", "a"), event("2024-03-01", "view", "b")]
    rows += [event("2024-03-02", "cart", "b"), event("2024-03-02", "view", "c")]
    expected = [(FIRST, 1, "a", None), (FIRST, 2, "b", None), (SECOND, 1, "b", 2)]
    columns = "event_day position product_id previous_position"
    check(
        products.daily_rank_moves,
        columns,
        [*expected, (SECOND, 2, "c", None)],
        lake_events=rows,
    )


def test_trending_gain_is_score_minus_previous_three_day_average(check):
    rows = [event("2024-03-01", "cart", product) for product in "ab"]
    rows += [event("2024-03-02", "cart", "a"), event("2024-03-02", "view", "b")]
    expected = [(FIRST, 1, "b", 3.0), (FIRST, 2, "a", 3.0), (SECOND, 1, "a", 2.0)]
    columns = "event_day position product_id gain"
    check(products.trending_products, columns, expected, lake_events=rows)


def test_leaderboard_forward_fills_inactive_hours_and_reflects_score_decreases(check):
    writes = [("a", 5, 0, "2024-03-03"), ("b", 2, 0, "2024-03-03")]
    writes += [("a", -1, 1, "2024-03-03 01:01")]
    snapshots = zip(("00:00", "01:00", "02:00"), ("ab", "ab", "ba"))
    expected = [
        (parse_utc(f"2024-03-03 {time}"), *row)
        for time, ids in snapshots
        for row in enumerate(ids, 1)
    ]
    score_log = [make_product_write(*write) for write in writes]
    columns = "as_of position product_id"
    check(
        products.hourly_leaderboard_history,
        columns,
        expected,
        product_score_log=score_log,
    )


def test_conversion_funnel_counts_only_in_order_steps(check):
    journeys = {
        "a": "view cart purchase",
        "b": "cart view purchase",
        "c": "view purchase cart",
    }
    rows = [
        event(f"2024-03-01 10:0{minute}", event_type, product)
        for product, event_types in (journeys | {"d": "cart purchase"}).items()
        for minute, event_type in enumerate(event_types.split())
    ]
    columns = "viewed carted purchased conversion"
    check(shoppers.conversion_funnel, columns, [(3, 2, 1, 1 / 3)], lake_events=rows)


def test_hit_rate_excludes_users_without_preferences(check):
    rows = [
        event("2024-03-01", "cart", category="a"),
        event("2024-03-01", category="b"),
    ]
    rows += [event("2024-03-02", "purchase", category=category) for category in "aabc"]
    rows += [event("2024-03-02", "purchase", user="new")]
    columns = "cases covered hits_1 hits_3 hit_rate"
    expected = [(4, 3, 1, 2, 2 / 3)]
    check(shoppers.preference_hit_rate, columns, expected, lake_events=rows)


def test_favorite_category_shifts_after_older_score_decays(check):
    rows = [event("2024-02-27", "purchase", category="a")]
    rows += [event("2024-02-28", "cart", category="b")]
    columns = "run_date from_category to_category users"
    expected = [(SECOND, "a", "b", 1)]
    check(shoppers.favorite_category_shifts, columns, expected, lake_events=rows)


def test_retention_weeks_start_on_monday(check):
    rows = [event("2024-02-25 23:59", user=user) for user in "ab"]
    rows += [event("2024-02-26", "purchase", user="a")]
    columns = "weeks_later buyers retention"
    expected = [(0, 0, 1.0), (1, 1, 0.5)]
    check(shoppers.weekly_retention, columns, expected, lake_events=rows)


def test_last_session_event_counts_as_exit_transition(check):
    rows = [
        event(f"2024-03-01 10:0{minute}", category=category)
        for minute, category in enumerate("aab")
    ]
    expected = [("a", "a", 0.5), ("a", "b", 0.5), ("b", None, 1.0)]
    columns = "from_category to_category share"
    check(shoppers.category_transitions, columns, expected, lake_events=rows)


def test_scores_roll_up_to_every_category_level(check):
    payloads = [
        make_payload(None, "cart", category=code) for code in ("a.b", "a", ".a")
    ]
    rows = make_messages(*(("10:00", payload) for payload in payloads))
    expected = [("a", 1, 6), ("a.b", 2, 3), ("", 1, 3), (".a", 2, 3)]
    check(
        products.category_tree_scores,
        "category_path depth score",
        expected,
        topic_messages=rows,
    )


def test_duplicates_inflate_scores_but_not_revenue(check):
    event_time = "2024-03-03 10:00:00"
    payloads = [make_payload(event_time, "purchase", "a", brand="x", price="1.25")] * 2
    payloads += [make_payload(event_time, "purchase", "b", brand="x", price="free")]
    rows = make_messages(*(("10:00", payload) for payload in payloads))
    columns = "product_id live_score clean_score live_position clean_position"
    check(
        quality.duplicate_score_inflation,
        columns,
        [("a", 20, 10, 1, 2)],
        topic_messages=rows,
    )
    columns = "brand purchases unpriced revenue_cents"
    check(
        products.brand_revenue_by_day, columns, [("x", 2, 1, 125)], topic_messages=rows
    )


def test_walk_rank_handles_dangling_node(check):
    # At the fixed point, a = 0.15 / 2 + 0.85 * b / 2 and a + b = 1; 20 iterations scale the error by 0.425 ** 20.
    rank_a = 20 / 57 + (0.5 - 20 / 57) * 0.425**20
    expected = [("a", rank_a), ("b", 1 - rank_a)]
    rows = make_session_events("s", "ab")
    check(
        products.product_walk_rank, "product_id walk_rank", expected, lake_events=rows
    )


def test_purchase_probability_multiplies_transition_probabilities(check):
    rows = [
        *make_session_events("s", "abb", "purchase"),
        *make_session_events("t", "b"),
        *make_session_events("u", "a"),
    ]
    expected = [("a", 0.25), ("b", 0.5)]
    check(
        products.purchase_reach_probability,
        "product_id probability",
        expected,
        lake_events=rows,
    )


def test_ten_minute_lateness_threshold_is_inclusive(check):
    check(
        quality.late_messages,
        "msg_offset seconds_behind",
        [(2, 600)],
        topic_messages=LATE_MESSAGES,
    )


def test_losses_decrease_as_allowed_lateness_increases(check):
    expected = [
        (1, 2, 4),
        (5, 2, 4),
        (10, 1, 3),
        *((minutes, 0, 0) for minutes in (30, 60, 360, 1_440)),
    ]
    columns = "allowance_minutes events_at_risk score_at_risk"
    check(
        quality.lateness_allowance_losses,
        columns,
        expected,
        topic_messages=LATE_MESSAGES,
    )


def test_partition_health(check):
    rows = [*LATE_MESSAGES, (0, 7, parse_utc("2024-03-03 11:00"), b"ping")]
    columns = "messages missing_offsets untimed delayed"
    check(quality.topic_partition_health, columns, [(4, 4, 1, 2)], topic_messages=rows)


def test_distinguishes_reset_from_replay_after_single_batch_run(check):
    totals = {"2024-03-01 10:00": 50, "2024-03-01 10:05": 50, "2024-03-02 10:00": 1}
    score_log = [
        make_product_write("p", total, 0, written_at)
        for written_at, total in totals.items()
    ]
    check(
        quality.score_log_runs,
        "run batches",
        [(1, 2), (2, 1)],
        product_score_log=score_log,
    )


def test_bot_traffic_is_excluded_from_product_ranking(check):
    rows = [event("2024-03-01", product="a", user="robot")] * 30
    rows += [event("2024-03-01", "view", "a"), event("2024-03-01", "cart", "b")]
    columns = "position product_id score robot_score"
    expected = [(1, "b", 3, 0), (2, "a", 1, 30)]
    check(quality.robot_free_top5, columns, expected, lake_events=rows)


def test_readiness_check_distinguishes_missing_marker_from_open_day(check):
    check(
        nightly.closed_day_gate,
        "run_date state input_rows",
        [
            (FIRST, "ready", 0),
            (SECOND, "marker_missing", 1),
            (date(2024, 3, 3), "open", 1),
        ],
        {"first": FIRST},
        lake_events=[event("2024-03-01"), event("2024-03-03 00:10")],
        status_objects=[
            ("status/streaming_done_2024-03-01.done", parse_utc("2024-03-02"))
        ],
    )


def test_backfill_restores_entries_that_expired_due_to_missed_nightly_run(check):
    rows = [
        event(f"2024-{day}", product=product, user=None, weight=0)
        for day, product in (
            ("02-28", "a"),
            ("02-29", "b"),
            ("03-01", "c"),
            ("03-03 01:00", "d"),
        )
    ]
    marker_keys = [
        f"status/streaming_done_2024-{day}.done" for day in ("02-29", "03-02")
    ]
    check(
        nightly.recover_missed_nights,
        "member_id recovered",
        [(None, False), ("a", True), ("b", True), ("c", False)],
        {"first": date(2024, 2, 29)},
        lake_events=rows,
        status_objects=[(key, parse_utc("2024-03-03")) for key in marker_keys],
    )


def test_yesterday_top5_includes_write_timestamp_of_each_entry(check):
    old_ts = parse_utc("2024-02-20")
    new_ts = parse_utc("2024-03-02")
    rank_store = [
        ("toys", "a", 9, old_ts),
        ("toys", "b", 1, new_ts),
        ("gone", "c", 5, old_ts),
    ]
    columns = "position product_id written_at"
    expected = [(1, "a", old_ts), (2, "b", new_ts)]
    check(
        serving.serve_yesterday_top5, columns, expected, product_rank_store=rank_store
    )


def test_serving_response_is_valid_until_earliest_key_expiry(check):
    check(
        serving.publish_serving_answers,
        "request lookup_key members scores valid_until",
        [
            (
                "preference",
                "",
                ["toys", "books"],
                [7, -3],
                parse_utc("2024-03-03 03:00"),
            ),
            ("rank", "toys", [None], [0], parse_utc("2024-03-04")),
        ],
        user_history_store=[
            (user, "toys", 7.9, parse_utc("2024-03-01 03:00")) for user in ("", None)
        ],
        user_score_log=[("", "books", -3, None, 0, parse_utc("2024-03-03"))],
        product_score_log=[make_product_write(None, 0, 0, "2024-03-03")],
    )


def test_session_entry_product_is_earliest_non_empty_id_with_lexicographic_tiebreak(
    check,
):
    rows = [
        event("2024-03-01 09:00", product=""),
        event("2024-03-01 10:00", product="9"),
        event("2024-03-01 10:00", product="10", user="v"),
        event("2024-03-02 10:00", "purchase", "9", user=None),
        event(None, "purchase"),
    ]
    columns = "events purchases users products score entry_product"
    check(shoppers.session_summary, columns, [(4, 1, 2, 2, 13, "10")], lake_events=rows)


def test_cart_is_abandoned_after_exactly_one_day_unless_purchased_at_same_timestamp(
    check,
):
    rows = [
        event("2024-03-02 02:00", "cart", product)
        for product in ("left", "bought", "again")
    ]
    rows += [event("2024-03-02 02:00", "purchase", "bought")]
    rows += [event("2024-03-02 02:01", "cart", "again")]
    rows += [event(f"2024-03-02 0{hour}:00", "view", "left") for hour in (2, 3, 3)]
    check(
        shoppers.abandoned_carts,
        "product_id views_since",
        [("left", 1)],
        lake_events=rows,
    )


def test_view_to_purchase_attribution_window_is_exactly_three_days(check):
    rows = [
        event("2024-03-02 10:00", "purchase", product) for product in ("p", "unseen")
    ]
    rows += map(
        event, ["2024-02-28 09:59:59", "2024-02-28 10:00", *["2024-03-02 10:00"] * 2]
    )
    expected = [("p", 2, 72 * 3_600), ("unseen", 0, None)]
    check(
        shoppers.view_to_purchase_lag,
        "product_id views lag_seconds",
        expected,
        lake_events=rows,
    )


def test_category_history_spans_inactive_days_and_breaks_ties_lexicographically(check):
    rows = [event(f"2024-{day}") for day in ("02-20", "03-01", "03-02")]
    rows += [event("2024-03-02", category="games")]
    expected = [("toys", date(2024, 2, 20), SECOND, 2), ("games", SECOND, None, 1)]
    columns = "category_code valid_from valid_to days_seen"
    check(products.product_category_history, columns, expected, lake_events=rows)


def test_category_inference_counts_one_vote_per_product(check):
    product_categories = [
        *[("a", "toys.cars")] * 3,
        ("b", "games.dice"),
        ("c", "games"),
        ("d", ""),
    ]
    rows = make_messages(
        *(("03:00", make_payload(None, "view", *pair)) for pair in product_categories)
    )
    columns = "product_id inferred_category votes all_votes"
    check(
        products.infer_missing_categories,
        columns,
        [("d", "games", 2, 3)],
        topic_messages=rows,
    )


def test_category_top_users_includes_ties_at_top_decile_cutoff(check):
    rows = [event("2024-03-01", user="recent")] * 7 + [
        event("2024-03-01", user="casual")
    ]
    rows += [event("2024-02-29", "purchase", user="buyer")]
    rows += [event("2024-03-01", "remove_from_cart", user="averse")]
    expected = [("buyer", 7.0, 1, 3), ("recent", 7.0, 1, 3)]
    columns = "user_id final_score user_rank interested"
    check(shoppers.category_top_users, columns, expected, lake_events=rows)


def test_cumulative_score_is_logged_after_each_minute_with_messages(check):
    event_types = {
        "03:00:00": "view",
        "03:00:59": "cart",
        "03:01:00": "other",
        "03:05:00": "purchase",
    }
    rows = make_messages(
        *(
            (time, make_payload(None, event_type))
            for time, event_type in event_types.items()
        )
    )
    expected = [
        (parse_utc(f"2024-03-03 03:0{minute}"), score)
        for minute, score in [(1, 4), (2, 4), (6, 14)]
    ]
    check(
        serving.product_score_changes,
        "trigger_at pop_score",
        expected,
        topic_messages=rows,
    )
