"""Tests for the nightly job, its backfills, and maintenance of the refined table."""

from datetime import date
from pathlib import Path

import pytest

from aislepulse.functions.times import date_range
from aislepulse.jobs import maintenance
from aislepulse.jobs.ingestion import add_missing_events
from aislepulse.jobs.nightly import NightlyReport, catch_up, due_at, run_nightly
from aislepulse.sources import tables
from aislepulse.storage.table import CompactionResult
from aislepulse.storage.warehouse import Warehouse
from tests.support import (
    parse_utc,
    event,
    create_events_df,
    create_df,
    create_messages_df,
    make_payload,
    collect_sorted_rows,
)

FIRST = date(2024, 2, 28)
UNMARKED = date(2024, 2, 29)
LAST = date(2024, 3, 2)
MARKED_DAYS = [day for day in date_range(FIRST, LAST) if day != UNMARKED]


def read_nightly_entries(warehouse):
    return [
        collect_sorted_rows(store.read(due_at(LAST)))
        for store in warehouse.nightly_stores
    ]


def test_run_scores_three_days_and_compacts_run_date_partition(spark, warehouse):
    days = ["02-27", "02-28", "02-29", "03-01", "03-02"]
    weighted = [
        event(f"2024-{day}", weight=10**power) for power, day in enumerate(days)
    ]
    offsetting = [
        event("2024-02-28", user="z", weight=7),
        event("2024-02-29", user="z", weight=-4),
    ]
    warehouse.lake.append(create_events_df(spark, weighted))
    warehouse.lake.append(
        create_events_df(spark, [*offsetting, event("2024-03-02"), event(None)])
    )

    assert run_nightly(warehouse, LAST, due_at(LAST)) == NightlyReport(
        2, 1, CompactionResult(2, 1)
    )
    preferences, totals = read_nightly_entries(warehouse)
    assert [row[:3] for row in preferences] == [
        ("u", "toys", 1074.0),
        ("z", "toys", 0.0),
    ]
    assert totals == [
        (
            "toys",
            "p",
            1000,
            parse_utc("2024-03-03 02:00"),
            parse_utc("2024-03-05 02:00"),
        )
    ]

    assert run_nightly(warehouse, LAST, due_at(LAST)) == NightlyReport(
        2, 1, CompactionResult()
    )
    assert read_nightly_entries(warehouse) == [preferences, totals]


def test_rerun_includes_late_events_and_backfill_does_not_overwrite_it(
    spark, warehouse
):
    for weight in (1, 10):
        warehouse.lake.append(
            create_events_df(spark, [event("2024-02-29", weight=weight)])
        )
        run_nightly(warehouse, LAST, due_at(LAST))
    warehouse.markers.mark(date(2024, 3, 1))

    assert catch_up(warehouse, FIRST, LAST) == (
        [date(2024, 3, 1)],
        [FIRST, UNMARKED],
        [LAST],
    )
    assert collect_sorted_rows(
        warehouse.user_history.read(due_at(LAST)).select("final_score")
    ) == [(7.7,)]


def test_run_without_events_writes_nothing(warehouse):
    assert run_nightly(warehouse, LAST, due_at(LAST)) == NightlyReport(
        0, 0, CompactionResult()
    )


def prepare_warehouse(spark, root, data_dir):
    warehouse = Warehouse(spark, str(root))
    warehouse.lake.import_events(tables.lake_events(spark, data_dir))
    for day in MARKED_DAYS:
        warehouse.markers.mark(day)
    return warehouse


@pytest.fixture(scope="module")
def entries_on_schedule(spark, tmp_path_factory, awkward_dir):
    warehouse = prepare_warehouse(
        spark, tmp_path_factory.mktemp("on_schedule"), awkward_dir
    )
    for day in MARKED_DAYS:
        run_nightly(warehouse, day, due_at(day))
    return read_nightly_entries(warehouse)


def test_backfill_matches_scheduled_runs(
    spark, tmp_path, awkward_dir, entries_on_schedule
):
    warehouse = prepare_warehouse(spark, tmp_path, awkward_dir)
    assert catch_up(warehouse, FIRST, LAST) == (MARKED_DAYS, [UNMARKED], [])
    assert catch_up(warehouse, FIRST, LAST) == ([], [UNMARKED], MARKED_DAYS)
    assert read_nightly_entries(warehouse) == entries_on_schedule


def test_backfill_resumes_after_failure_between_store_writes(
    spark, tmp_path, awkward_dir, entries_on_schedule, monkeypatch
):
    def failing_upsert(*_):
        raise InterruptedError

    warehouse = prepare_warehouse(spark, tmp_path, awkward_dir)
    catch_up(warehouse, FIRST, FIRST)
    monkeypatch.setattr(warehouse.product_ranks, "upsert", failing_upsert)
    with pytest.raises(InterruptedError):
        catch_up(warehouse, FIRST, LAST, dates_per_pass=1)

    restarted = Warehouse(spark, str(tmp_path))
    assert catch_up(restarted, FIRST, LAST) == (MARKED_DAYS[1:], [UNMARKED], [FIRST])
    assert read_nightly_entries(restarted) == entries_on_schedule


def test_late_marker_produces_same_entries_as_on_time_marker(
    spark, tmp_path, awkward_dir, entries_on_schedule
):
    on_time, backfilled, standalone = (
        prepare_warehouse(spark, tmp_path / n, awkward_dir) for n in "abc"
    )
    on_time.markers.mark(UNMARKED)
    for warehouse in (on_time, backfilled, standalone):
        catch_up(warehouse, FIRST, LAST)
    assert backfilled.run_dates.waiting() == {UNMARKED}

    backfilled.markers.mark(UNMARKED)
    assert catch_up(backfilled, LAST, LAST) == ([UNMARKED], [], [LAST])
    run_nightly(standalone, UNMARKED, due_at(LAST))

    assert (
        read_nightly_entries(backfilled)
        == read_nightly_entries(on_time)
        != entries_on_schedule
    )
    assert read_nightly_entries(standalone) == read_nightly_entries(on_time)
    assert backfilled.run_dates.waiting() == standalone.run_dates.waiting() == set()


def test_anonymisation_preserves_events_and_purges_inactive_ids_from_files(
    spark, warehouse
):
    times = {
        "gone": "2024-02-18 02:00",
        "recent": "2024-02-18 02:00:01",
        "scored": None,
        "": None,
    }
    rows = [event(time, user=user, session=user) for user, time in times.items()]
    warehouse.lake.append(create_events_df(spark, [*rows, event(None, user="gone")]))
    writes_df = create_df(
        spark,
        [("scored", parse_utc("2024-03-01"))],
        "user_id string, written_at timestamp",
    )

    def anonymise():
        return collect_sorted_rows(
            maintenance.anonymise_inactive(
                warehouse.lake, writes_df, parse_utc(times["gone"])
            )
        )

    day = date(2024, 2, 18)
    assert anonymise() == [(None, "toys", 3, 1, 1, 1, 3), (day, "toys", 2, 1, 1, 1, 2)]
    assert anonymise() == [(None, "toys", 3, 0, 1, 1, 3), (day, "toys", 2, 0, 1, 1, 2)]
    files = [
        file for file in Path(warehouse.lake.root.path).rglob("*") if file.is_file()
    ]
    assert not any(b"gone" in file.read_bytes() for file in files)


def test_reweighting_rewrites_only_changed_partitions(spark, warehouse):
    lake = warehouse.lake
    weights = {"view": 1, "cart": 5}
    rows = [event("2024-03-01"), event("2024-03-02", "cart"), event(None, "purchase")]
    lake.append(create_events_df(spark, rows))
    unchanged_files = lake.files([(2024, 3, 1)])

    assert collect_sorted_rows(maintenance.reweight_events(lake, weights)) == [
        (None, "purchase", 1, 1, 10, 0),
        (date(2024, 3, 1), "view", 1, 0, 1, 1),
        (date(2024, 3, 2), "cart", 1, 1, 3, 5),
    ]
    assert collect_sorted_rows(lake.read().select("day", "event_weight")) == [
        (None, 0),
        (1, 1),
        (2, 5),
    ]
    assert lake.files([(2024, 3, 1)]) == unchanged_files

    files = lake.files()
    maintenance.reweight_events(lake, weights)
    assert lake.files() == files


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000])
def test_deduplication_keeps_one_intact_row_per_event(
    spark, warehouse, broadcast_bytes
):
    lake = warehouse.lake
    unique_row = event("2024-03-01")
    null_time_row = event(None, user=None)
    duplicates = [
        event("2024-03-02", category=code, session=session_id)
        for code, session_id in ("az", "za")
    ]
    lake.append(
        create_events_df(spark, [unique_row, *duplicates, *[null_time_row] * 3])
    )
    unchanged_files = lake.files([(2024, 3, 1)])

    report_df = maintenance.deduplicate_events(lake, broadcast_bytes)

    assert collect_sorted_rows(report_df) == [
        (None, None, "p", "view", 2, False),
        ("u", parse_utc("2024-03-02"), "p", "view", 1, True),
    ]
    assert collect_sorted_rows(lake.read()) in (
        [null_time_row, unique_row, row] for row in duplicates
    )
    assert lake.files([(2024, 3, 1)]) == unchanged_files
    assert collect_sorted_rows(maintenance.deduplicate_events(lake)) == []


def test_topic_merge_inserts_each_missing_event_once(spark, warehouse):
    lake = warehouse.lake
    lake.append(create_events_df(spark, [event("2024-03-01", user=None)] * 2))
    payloads = [
        make_payload("2024-03-01", user=None),
        *[make_payload("2020-01-05")] * 2,
        b"ping",
        None,
    ]
    messages_df = create_messages_df(spark, payloads)

    assert collect_sorted_rows(add_missing_events(messages_df, lake).select("day")) == [
        (None,),
        (5,),
    ]
    assert collect_sorted_rows(add_missing_events(messages_df, lake)) == []
    assert collect_sorted_rows(lake.read().select("year")) == [
        (None,),
        (2020,),
        (2024,),
        (2024,),
    ]
