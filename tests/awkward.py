"""Generate small random tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed lines and payloads.
"""

import csv
import io
import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aislepulse import schemas
from aislepulse.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from aislepulse.plans.context import AS_OF
from tests.support import create_arrow_table, parse_utc, event

# The last two ids sort differently in UTF-8 and UTF-16.
PRODUCTS = [
    None,
    "",
    "9",
    "10",
    "11",
    "2",
    "300",
    "41",
    "5",
    "6",
    "77",
    "8",
    "～",
    "\U0001f600",
]
USERS = [None, "", " ", *(f"u{i}" for i in range(12))]
CATEGORIES = ["", " ", "toys", "Toys", "accessories", "a:b", "café", "문구"]
CATEGORY_CODES = [
    None,
    "",
    " ",
    ".a",
    "toys",
    "toys.cars",
    "toys..red",
    "Toys.x",
    "a:b.c.d",
    "é.",
    "문구",
]
EVENT_TYPES = [
    None,
    "",
    "VIEW",
    "cart ",
    "remove_from_cart",
    *["view"] * 6,
    *["cart", "purchase"] * 3,
]
PRICES = [None, "", "free", "-1", "1e3", "0.999", "7", "1.5", "19.99", "999999999.99"]
FRACTIONS = [-0.5, 7.9, 0, -3]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"17",
    b"null",
    b"ping",
    b'[{"user_id": "u1"}]',
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "1709431200",
    "03/03/2024 10:00",
    "2024-02-30 01:00:00 UTC",
    "12:00",
]

# An offset plus a jitter falls on, just before or just after the jobs' time boundaries.
TIME_OFFSETS = [MINUTE * minutes for minutes in (0, 0, 1, 10, 20, 30, 60, 120, 180)]
TIME_JITTERS = [timedelta(0)] * 4 + [MICROSECOND, -MICROSECOND, timedelta(seconds=-1)]


def write_tables(output_dir: Path, seed: int = 0, with_rows: bool = True) -> str:
    """Write all tables to a directory as Parquet files and return its path."""
    rng = random.Random(seed)
    tables = {
        "export_lines": _generate_export_lines(rng),
        "topic_messages": _generate_messages(rng),
        "lake_events": _generate_lake_events(rng),
        "user_score_log": _log(rng, schemas.USER_SCORE_LOG, USERS, CATEGORIES),
        "product_score_log": _log(rng, schemas.PRODUCT_SCORE_LOG, CATEGORIES, PRODUCTS),
        "user_history_store": _generate_store_table(
            rng, schemas.USER_HISTORY, USERS, CATEGORIES, FRACTIONS
        ),
        "product_rank_store": _generate_store_table(
            rng, schemas.PRODUCT_RANKS, CATEGORIES, PRODUCTS, [-3, 0, 4]
        ),
        "status_objects": _generate_status_objects(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _skewed_choice(rng: random.Random, values: list):
    """Pick a random value, forcing the last one a third of the time to create a hot key."""
    return values[-1] if rng.random() < 1 / 3 else rng.choice(values)


def _random_timestamp(rng: random.Random, start_date: str, days: int):
    return (
        parse_utc(start_date)
        + rng.randrange(days) * DAY
        + rng.choice(TIME_OFFSETS)
        + rng.choice(TIME_JITTERS)
    )


def _shuffle_with_duplicates(rng: random.Random, rows: list) -> list:
    return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))


def _generate_raw_event(rng: random.Random, event_time: str | None) -> dict:
    return {
        "event_time": event_time,
        "event_type": rng.choice(EVENT_TYPES),
        "product_id": _skewed_choice(rng, PRODUCTS),
        "category_id": rng.choice([None, "", *map(str, range(20))]),
        "category_code": rng.choice(CATEGORY_CODES),
        "brand": rng.choice(
            ["", " plain ", "a, b", 'say "hi"', "back\\slash", '"' * 9_000]
        ),
        "price": rng.choice(PRICES),
        "user_id": _skewed_choice(rng, USERS),
        "user_session": rng.choice([None, "", "s1", "s2"]),
    }


def _generate_lake_events(rng: random.Random) -> pa.Table:
    rows = []
    for i in range(1_500):
        event_time = _random_timestamp(
            rng, *rng.choice([("2024-02-04", 30), ("2024-02-27", 6)])
        )
        user, product = _skewed_choice(rng, USERS), _skewed_choice(rng, PRODUCTS)
        if i % 2:
            user = f"rare{rng.randrange(150)}"
            product = rng.choice([product, str(rng.randrange(60))])
        if i % 25 == 0:
            user, event_time = (
                "burst",
                parse_utc("2024-03-01 00:59:30") + rng.randrange(7) * MINUTE / 6,
            )
        if i % 40 == 1:
            event_time = None
        user_sessions = [f"{user}-{visit}" for visit in range(3)]
        session = rng.choice(
            [None, "", f"shared{rng.randrange(200)}", *user_sessions * 2]
        )
        date_parts = (
            (event_time.year, event_time.month, event_time.day)
            if event_time
            else (None, None, None)
        )
        ids = (
            product,
            rng.choice([None, "1"]),
            _skewed_choice(rng, CATEGORIES),
            user,
            session,
        )
        rows.append(
            (
                event_time,
                rng.choice(EVENT_TYPES),
                *ids,
                *date_parts,
                rng.choice([1, 1, 3, 10, -3, -7, 0]),
            )
        )
    # Product audience overlaps at, above and below the thresholds of 3 users and 0.4 similarity.
    for audience_size in (2, 3, 4, 10, 11):
        rows += [
            event(None, product=f"kit{audience_size}", user=f"fan{j}")
            for j in range(audience_size)
        ]
    return create_arrow_table(
        _shuffle_with_duplicates(rng, rows), schemas.REFINED_EVENTS
    )


def _generate_messages(rng: random.Random) -> pa.Table:
    messages = []
    for i in range(700):
        received_at = _random_timestamp(rng, "2024-03-03", 4)
        delays = [0, 0, 0, 0, 0, 9, -9, 10, -10, 30, 3_000]
        event_time = (
            received_at - rng.choice(delays) * MINUTE + rng.choice(TIME_JITTERS)
        ).replace(tzinfo=None)
        time_strings = [
            f"{event_time} UTC",
            f" {event_time} ",
            f"{event_time.isoformat()}Z",
            f"{event_time + 2 * HOUR}+02:00",
        ]
        time_string = rng.choice(
            [*time_strings * 3, str(event_time.date()), rng.choice(INVALID_TIMESTAMPS)]
        )
        fields = _generate_raw_event(rng, time_string)
        if i % 4 == 0:
            fields["user_id"] = rng.randrange(40)
        fields["nested"] = {"user_id": "x"}
        payload = json.dumps(fields, ensure_ascii=i % 2).encode()
        if i % 15 == 0:
            truncated = payload[: rng.randrange(len(payload))]
            payload = rng.choice([truncated, rng.choice(MALFORMED_PAYLOADS)])
        messages.append((received_at, payload))
        if i % 6 == 0:
            messages.append((received_at + rng.choice(TIME_OFFSETS), payload))
    rows = [(i % 3, i // 2, *message) for i, message in enumerate(messages)]
    return create_arrow_table(rows, schemas.MESSAGES)


def _generate_export_lines(rng: random.Random) -> pa.Table:
    fields = list(schemas.EXPORT_FIELDS)
    headers = {
        "plain.csv": fields,
        "back to front.csv.gz": fields[::-1],
        "_narrow=1%.csv.gz": ["user_id", "coupon", "event_time", "event_type"],
        "timeless.csv": ["user_id", "Event_Time"],
    }
    files = {
        "only header.csv": [",".join(fields)],
        "headless.csv": ["", "2024-01-22 00:00:00,view"],
    }
    events = []
    for _ in range(80):
        event_time = _random_timestamp(rng, "2024-01-22", 3).replace(
            tzinfo=None, microsecond=0
        )
        edge_case_times = [
            f" {event_time}",
            event_time.isoformat(),
            f"{event_time}junk",
            f"{event_time.date()} 24:00:00",
            *INVALID_TIMESTAMPS,
        ]
        events.append(
            _generate_raw_event(
                rng,
                rng.choice([f"{event_time} UTC"] * 3 + [rng.choice(edge_case_times)]),
            )
        )
    for name, header in headers.items():
        lines = ["", " ", ",", ",".join(header)]
        for record in rng.sample(events, 60):
            values = [*map(record.get, header), "surplus"][
                : rng.choice([3, 9, 9, 9, 10])
            ]
            line, quoting = io.StringIO(), rng.choice(
                [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
            )
            csv.writer(line, quoting=quoting).writerow(values)
            lines.append(line.getvalue().removesuffix("\r\n"))
        files[name] = [",".join(header), *_shuffle_with_duplicates(rng, lines)]
    rows = [
        (name, 7 + 30_000 * line_index, line)
        for name, lines in files.items()
        for line_index, line in enumerate(lines)
    ]
    return create_arrow_table(rng.sample(rows, len(rows)), schemas.EXPORT_LINES)


def _random_write_time(rng: random.Random):
    hours_ago = rng.choice([-60, -1, 0, 1, 24, 30, 48, 54, 72, 96, 100])
    return AS_OF - hours_ago * HOUR + rng.choice(TIME_JITTERS)


def _log(rng: random.Random, schema: str, keys: list, members: list) -> pa.Table:
    rows = [
        (
            _skewed_choice(rng, keys),
            rng.choice(members),
            rng.randrange(-2, 4),
            rng.choice([None, _random_timestamp(rng, "2024-03-01", 2)]),
            rng.randrange(3),
            _random_write_time(rng),
        )
        for _ in range(8 * len(keys))
    ]
    return create_arrow_table(_shuffle_with_duplicates(rng, rows), schema)


def _generate_store_table(
    rng: random.Random, schema: str, keys: list, members: list, scores: list
) -> pa.Table:
    rows = [
        (key, member, rng.choice(scores), _random_write_time(rng))
        for key in keys
        for member in rng.sample(members, rng.randrange(1, 5))
    ]
    return create_arrow_table(rows, schema)


def _generate_status_objects(rng: random.Random) -> pa.Table:
    days = [(AS_OF - days_ago * DAY).date() for days_ago in range(1, 31)]
    keys = [
        "status/",
        "status/streaming_done_2024-02-30.done",
        "status/streaming_done_null.done",
    ]
    for day in days:
        marker = f"status/streaming_done_{day}.done"
        near_misses = [marker.replace("status/", "status/old/"), f"{marker}\n"]
        keys.append(rng.choice([marker] * 8 + near_misses))
    return create_arrow_table(
        [(key, _random_write_time(rng)) for key in keys], schemas.STATUS_OBJECTS
    )
