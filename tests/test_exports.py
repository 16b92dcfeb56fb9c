"""Tests for reading, publishing and backfilling CSV files. The malformed lines are synthetic."""

import csv
import gzip
import json
import random
from datetime import date

import pytest

from aislepulse.jobs.ingestion import backfill_from_exports, publish_exports
from aislepulse.session import temporary_settings
from aislepulse.sources.exports import read_exports, read_records
from aislepulse.sources.topic import FileTopic
from tests.support import (
    event,
    create_events_df,
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
)


@pytest.fixture
def source(tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    return exports_dir


def test_columns_are_resolved_from_each_file_header(spark, source):
    (source / "a.csv").write_bytes(
        "user_id,brand\r\n1,\r\n\r\n2\r\n3, x ,4".encode("utf-8-sig")
    )
    (source / "b.csv.gz").write_bytes(gzip.compress(b'"brand",user_id\n"a, ""b""",5\n'))
    (source / "c.csv").write_text("brand,brand\nfirst,second\nbrand,brand\n")
    (source / "empty.csv").write_text("")

    assert collect_sorted_rows(
        read_exports(spark, str(source)).select("user_id", "brand")
    ) == [
        (None, "brand"),
        (None, "second"),
        ("1", ""),
        ("2", None),
        ("3", " x "),
        ("5", 'a, "b"'),
    ]


def test_multi_partition_read_preserves_text_and_line_numbers(spark, source):
    rng = random.Random(0)
    texts = ["".join(rng.choices('ab ,"\\é', k=rng.randrange(9))) for _ in range(2_000)]
    expected = [
        (line_no, str(line_no), text) for line_no, text in enumerate(texts, start=2)
    ]
    with (source / "long.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("user_id", "brand"), *(row[1:] for row in expected)]
        )

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records_df = read_records(spark, str(source)).select(
            "line_no", "user_id", "brand"
        )
    assert collect_sorted_rows(records_df) == expected
    assert "ShuffleQueryStage" not in get_executed_plan(records_df)


def test_malformed_quoting_does_not_fail_job(spark, source):
    (source / "a.csv").write_text('user_id,brand\n1,"open\n2,"a"b\n3,"\n')
    assert collect_sorted_rows(read_exports(spark, str(source)).select("user_id")) == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_publishes_events_before_cutoff_hour_and_reports_excluded_rows(
    spark, source, tmp_path
):
    before_cutoff = "2024-01-22 02:59:59 UTC"
    lines = [
        "event_time,coupon",
        f"{before_cutoff},",
        f"{before_cutoff},",
        "2024-01-22 03:00:00,x",
        ",y",
        "soon,z",
    ]
    (source / "a.csv").write_text("\n".join(lines))
    topic = FileTopic(spark, str(tmp_path / "topic"))
    rejects_path = str(tmp_path / "rejects")

    daily_counts = publish_exports(spark, str(source), topic, rejects_path)

    assert [tuple(row) for row in daily_counts] == [
        (date(2024, 1, 22), 3, 2, 1, 0),
        (None, 2, 0, 0, 2),
    ]
    published = [
        json.loads(payload)
        for (payload,) in collect_sorted_rows(topic.read().select("payload"))
    ]
    assert published == [{"event_time": before_cutoff, "coupon": ""}] * 2
    assert collect_sorted_rows(spark.read.parquet(rejects_path).drop("file_name")) == [
        (5, "no_time", ",y"),
        (6, "bad_time", "soon,z"),
    ]


@pytest.mark.parametrize(
    ("days", "old_days_left"),
    [([], [21, 22, 23]), ([date(2024, 1, 23)], [21, 22])],
    ids=["merged", "named"],
)
def test_backfill_overwrites_only_specified_days_and_is_idempotent(
    spark, source, warehouse, days, old_days_left
):
    lines = [
        "event_time,user_id",
        *["2024-01-23 18:00:00,new"] * 2,
        "2024-01-22 23:59:59,new",
        "?",
    ]
    (source / "23.csv").write_text("\n".join(lines))
    lake = warehouse.lake
    rejects_path = warehouse.path("rejects")
    lake.append(
        create_events_df(
            spark, [event(f"2024-01-{day}", user="old") for day in (21, 22, 23)]
        )
    )

    for _ in range(2):
        backfill_from_exports(str(source), lake, rejects_path, days)

    expected = [(22, "new"), (23, "new"), *((day, "old") for day in old_days_left)]
    assert collect_sorted_rows(lake.read().select("day", "user_id")) == sort_rows(
        expected
    )
    assert spark.read.parquet(rejects_path).count() == 1
