"""Tests for parsing message payloads into events. The malformed payloads are synthetic."""

import json
from datetime import date

from pyspark.sql.functions import col

from aislepulse.functions.events import last_closed_day
from aislepulse.functions.times import parse_event_time, parse_export_time
from aislepulse.jobs.ingestion import validate_and_route_messages
from aislepulse.operators import refine
from aislepulse.schemas import RAW_FIELDS
from tests.support import (
    parse_utc,
    create_df,
    create_messages_df,
    make_payload,
    collect_sorted_rows,
)


def evaluate(spark, expression, values, data_type="string"):
    input_df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_sorted_rows(input_df.select("value", expression)))


def collect_in_offset_order(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df.select("msg_offset", *columns))]


def test_event_time_is_parsed_leniently_as_utc(spark):
    expected = {
        "2024-03-10 02:30:00 UTC": parse_utc("2024-03-10 02:30"),
        "  2024-03-03 10:00:00 UTC UTC ": parse_utc("2024-03-03 10:00"),
        "2024-03-03T10:00:00.25Z": parse_utc("2024-03-03 10:00:00.25"),
        "2024-03-03T01:00:00+09:00": parse_utc("2024-03-02 16:00"),
        "2024-03-03": parse_utc("2024-03-03"),
    }
    expected |= dict.fromkeys(
        [None, "", "now", "2024", "10:00:00", "1709460000", "2023-02-29"]
    )
    assert evaluate(spark, parse_event_time("value"), expected) == expected


def test_export_time_requires_exact_format_prefix(spark):
    expected = dict.fromkeys(
        ["2024-02-29 02:59:59", "2024-02-29 02:59:59+09:00"],
        parse_utc("2024-02-29 02:59:59"),
    )
    expected |= dict.fromkeys(
        [None, "", "2024-01-22", " 2024-01-22 00:00:00", "2024-1-2 0:0:5"]
    )
    expected |= dict.fromkeys(
        ["2024-01-22T00:00:00", "2024-02-30 00:00:00", "2024-01-22 00:00:60"]
    )
    assert evaluate(spark, parse_export_time("value"), expected) == expected


def test_day_closes_ten_minutes_after_midnight(spark):
    expected = {
        parse_utc("2024-03-01 00:09:59.999999"): None,
        parse_utc("2024-03-01 00:10"): date(2024, 2, 29),
        parse_utc("2024-03-01 23:59:59"): date(2024, 2, 29),
        parse_utc("1969-12-31 12:00"): date(1969, 12, 30),
        None: None,
    }
    assert (
        evaluate(spark, last_closed_day(col("value")), expected, "timestamp")
        == expected
    )


def test_undecodable_messages_get_default_category_and_zero_weight(spark):
    malformed = [
        None,
        b"",
        b"ping",
        b"17",
        b"{}",
        b'[{"user_id": "u"}]',
        make_payload("2024-03-03")[:-1],
    ]
    messages_df = create_messages_df(spark, malformed)
    assert collect_in_offset_order(refine.decode(messages_df), *RAW_FIELDS) == [
        (None,) * 7
    ] * len(malformed)
    events_df = refine.messages_to_events(messages_df)
    assert set(collect_in_offset_order(events_df, "category_code", "event_weight")) == {
        ("accessories", 0)
    }


def test_decode_preserves_exact_field_text(spark):
    special_chars = ' a"b\né\U0001f600 '
    long_text = "é\U0001f600" * 20_000
    expected = {
        b'{"user_id": 73100000001047290030001}': "73100000001047290030001",
        json.dumps({"user_id": special_chars}).encode(): special_chars,
        b'{"user_id": ""}': "",
        b'{"user_id": "null"}': "null",
        b'{"user_id": null}': None,
        b'{"User_Id": "a", "more": {"user_id": "b"}}': None,
        f'{{"user_id": "{long_text}"}}'.encode(): long_text,
    }
    decoded_df = refine.decode(create_messages_df(spark, expected))
    assert [
        user_id for (user_id,) in collect_in_offset_order(decoded_df, "user_id")
    ] == list(expected.values())


def test_default_category_applies_only_to_null_or_empty_codes(spark):
    expected = {
        None: "accessories",
        "": "accessories",
        "a.b.c": "a",
        "A": "A",
        ".a": "",
        " ": " ",
    }
    messages_df = create_messages_df(
        spark, [make_payload(None, category=code) for code in expected]
    )
    categories = collect_in_offset_order(
        refine.messages_to_events(messages_df), "category_code"
    )
    assert [category for (category,) in categories] == list(expected.values())


def test_weights_match_exact_event_type_and_can_be_overridden(spark):
    event_types = [
        "view",
        "cart",
        "purchase",
        "remove_from_cart",
        "VIEW",
        "cart ",
        None,
    ]
    raw_df = refine.decode(
        create_messages_df(
            spark, [make_payload(None, event_type) for event_type in event_types]
        )
    )

    def collect_weights(events_df):
        return [
            weight for (weight,) in collect_in_offset_order(events_df, "event_weight")
        ]

    assert collect_weights(refine.enrich(raw_df)) == [1, 3, 10, -3, 0, 0, 0]
    assert collect_weights(refine.enrich(raw_df, {"VIEW": 2})) == [0, 0, 0, 0, 2, 0, 0]


def test_messages_are_accepted_or_quarantined_with_original_payload(spark, tmp_path):
    payloads = [
        make_payload("2024-03-03 01:00:00", kind="wish", category=None, user=" "),
        b"\xff\xfe",
        make_payload("soon", product="", user=None),
        make_payload("soon"),
    ]
    accepted_path = str(tmp_path / "accepted")
    rejected_path = str(tmp_path / "rejected")
    quarantine = validate_and_route_messages(
        create_messages_df(spark, payloads), accepted_path, rejected_path
    )

    assert collect_in_offset_order(
        spark.read.parquet(accepted_path), "event_type", "day"
    ) == [("wish", 3)]
    assert collect_in_offset_order(
        quarantine.read(), "reason", "field_name", "payload"
    ) == [
        ("undecodable", None, payloads[1]),
        ("missing_field", "product_id", payloads[2]),
        ("bad_time", None, payloads[3]),
    ]
