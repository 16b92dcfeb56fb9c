"""The nightly job: decayed user preferences, previous-day product totals and compaction."""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, unix_date

from aislepulse.functions.times import (
    DAY,
    date_range,
    add_duration,
    utc_midnight,
    in_date_range,
    period_start,
    utc_day,
)
from aislepulse.jobs.storefront import refresh_cache
from aislepulse.operators import scores
from aislepulse.operators.expiry import replay_writes
from aislepulse.operators.gate import parse_day_markers
from aislepulse.operators.relational import null_safe_join, get_latest_per_key, stack
from aislepulse.rules import DECAY_FACTORS, NIGHTLY_DELAY
from aislepulse.session import small_tasks
from aislepulse.storage.lake import NULL_DATE_PARTITION
from aislepulse.storage.nights import NightlyStore
from aislepulse.storage.table import CompactionResult
from aislepulse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class NightlyReport(NamedTuple):
    """Output row counts and compaction result of a nightly run."""

    preferences: int
    product_totals: int
    compaction: CompactionResult


class CatchUpReport(NamedTuple):
    """Run dates by outcome: processed, pending a day marker, or skipped as already complete."""

    ran: list[date]
    not_ready: list[date]
    passed: list[date]


def due_at(run_date: date) -> datetime:
    """Return the scheduled time of the run for `run_date`."""
    return utc_midnight(run_date) + NIGHTLY_DELAY


def get_input_days(*run_dates: date) -> list[date]:
    """Return the event dates in the lookback windows of the given run dates."""
    day_offsets = range(1, len(DECAY_FACTORS) + 1)
    return sorted(
        {run_date - offset * DAY for run_date in run_dates for offset in day_offsets}
    )


def run_nightly(warehouse: Warehouse, run_date: date, now: datetime) -> NightlyReport:
    """Update both nightly stores from the days before `run_date`, then compact its partitions.

    Rerunning a date writes the same scores. If later dates have already run, the stores end up in
    the same state as if this date had run on schedule.
    """
    events = warehouse.lake.read_days(get_input_days(run_date))
    preference_count = upsert_preferences(events, warehouse.user_history, run_date, now)
    product_total_count = upsert_product_totals(
        events, warehouse.product_ranks, run_date, now
    )
    warehouse.run_dates.note_finished([run_date])
    refresh_cache(warehouse, warehouse.nightly_stores, now)

    report = NightlyReport(
        preference_count, product_total_count, _compact_partition(warehouse, run_date)
    )
    # Every micro-batch also appends to the null-date partition, which daily compaction misses.
    warehouse.lake.compact(NULL_DATE_PARTITION)
    log.info("nightly run for %s: %s", run_date, report)
    return report


def upsert_preferences(
    events: DataFrame, store: NightlyStore, run_date: date, now: datetime
) -> int:
    """Upsert the decayed preferences for `run_date` and return the row count."""
    return _write(
        store, scores.compute_decayed_preferences(events, run_date), run_date, now
    )


def upsert_product_totals(
    events: DataFrame, store: NightlyStore, run_date: date, now: datetime
) -> int:
    """Upsert the product totals for the day before `run_date` and return the row count."""
    return _write(
        store, scores.compute_previous_day_totals(events, run_date), run_date, now
    )


def catch_up(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    events: DataFrame | None = None,
    marker_listing: DataFrame | None = None,
    dates_per_pass: int = 31,
) -> CatchUpReport:
    """Backfill the closed dates in a range, with the same result as running each on schedule.

    `events` and `marker_listing` default to the warehouse's lake and markers. A date without a
    marker is recorded as pending, and any later catch-up processes it once the marker exists.

    Consecutive runs have overlapping lookback windows, so each pass scores multiple dates from a
    single scan and the stores apply the writes in date order.
    """
    if marker_listing is None:
        marker_listing = warehouse.markers.listing()
    candidate_dates = {
        *date_range(start_date, end_date),
        *warehouse.run_dates.waiting(),
    }
    report = _classify_run_dates(
        candidate_dates, marker_listing, warehouse.run_dates.finished()
    )
    warehouse.run_dates.note_waiting(report.not_ready)
    for day in report.not_ready:
        log.warning("%s is not closed; its nightly run waits", day)

    for run_dates in batched(report.ran, dates_per_pass):
        source = (
            warehouse.lake.read_days(get_input_days(*run_dates))
            if events is None
            else events
        )
        # Each event contributes to one run per decay factor.
        with small_tasks(warehouse.spark, len(DECAY_FACTORS) * source.count()):
            _backfill_scores(source, warehouse, run_dates)
        warehouse.run_dates.note_finished(run_dates)
        log.info("caught up to %s", run_dates[-1])
    refresh_cache(warehouse, warehouse.nightly_stores, due_at(end_date))
    for day in report.passed + report.ran:
        _compact_partition(warehouse, day)
    return report


def union_nightly_stores(
    warehouse: Warehouse, read_fn: Callable[[NightlyStore], DataFrame]
) -> DataFrame:
    """Apply `read_fn` to the 'history' and 'yesterday' stores and union the results.

    `member_id` is the user or product ID, and `run_date` is the latest run date due at write time.
    """
    store_names = ("history", "yesterday")
    store_dfs = [
        read_fn(store).select(
            lit(name).alias("store"),
            col(store.layout.entry[0]).alias("member_id"),
            "category_code",
            col(store.layout.score).cast("double").alias("score"),
            utc_day(add_duration("written_at", -NIGHTLY_DELAY)).alias("run_date"),
        )
        for name, store in zip(store_names, warehouse.nightly_stores, strict=True)
    ]
    return stack(*store_dfs)


def _compact_partition(warehouse: Warehouse, day: date) -> CompactionResult:
    warehouse.user_score_log.compact((day,))
    warehouse.product_score_log.compact((day,))
    return warehouse.lake.compact_day(day)


def _write(
    store: NightlyStore, entries: DataFrame, run_date: date, now: datetime
) -> int:
    is_late = run_date < store.newest_run()
    written_at = due_at(run_date) if is_late else now
    audit_cols = {"run_date": lit(run_date), "written_at": lit(written_at)}
    recorded = store.record(entries.withColumns(audit_cols), [run_date])
    if is_late:
        _merge_late_entries(store, recorded)
    else:
        store.merge(recorded, now)
    return recorded.count()


def _merge_late_entries(store: NightlyStore, late_entries: DataFrame) -> None:
    """Replay all runs chronologically for the keys written by a late run.

    An additional write can only extend a key's TTL, so the store's current entries are retained.
    """
    layout, runs = store.layout, store.runs.read()
    affected_keys = late_entries.select(layout.key).distinct()
    history = replay_writes(
        null_safe_join(runs, affected_keys, [layout.key], "semi"), layout
    )
    versions = stack(store.read(due_at(store.newest_run())), history)
    entries = versions.select(*layout.entry, layout.score, "written_at")
    with small_tasks(runs.sparkSession, runs.count()):
        store.load(get_latest_per_key(entries, layout.entry, ["written_at"]))


def _classify_run_dates(
    candidate_dates: set[date],
    marker_listing: DataFrame,
    finished_dates: Collection[date],
) -> CatchUpReport:
    markers = parse_day_markers(marker_listing).where(
        col("closed_day").isin(*candidate_dates)
    )
    closed_dates = {marker.closed_day for marker in markers.collect()}
    to_run = candidate_dates.difference(finished_dates)
    return CatchUpReport(
        sorted(to_run & closed_dates),
        sorted(to_run - closed_dates),
        sorted(candidate_dates - to_run),
    )


def _backfill_scores(
    events: DataFrame, warehouse: Warehouse, run_dates: Sequence[date]
) -> None:
    input_days = get_input_days(*run_dates)
    events = events.where(in_date_range("event_time", input_days[0], input_days[-1]))
    totals = scores.compute_daily_totals(
        events, "category_code", "product_id"
    ).withColumns({"run_date": date_add("event_day", 1), "daily_score": col("score")})
    written_at = add_duration(period_start(unix_date("run_date"), DAY), NIGHTLY_DELAY)
    for store, entries in (
        (warehouse.user_history, scores.compute_rolling_preferences(events)),
        (warehouse.product_ranks, totals),
    ):
        # An interrupted pass also counts as late, since it may or may not have updated the store.
        is_late = run_dates[0] <= store.newest_run()
        writes = entries.where(col("run_date").isin(*run_dates)).hint(
            "rebalance", "run_date"
        )
        recorded = store.record(writes.withColumn("written_at", written_at), run_dates)
        if is_late:
            _merge_late_entries(store, recorded)
        else:
            store.upsert(recorded)
