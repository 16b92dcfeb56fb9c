"""Tests that tables stay plain Parquet and never lose or duplicate rows on crashes or concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from aislepulse.storage.lake import Lake
from aislepulse.storage.swap import Batch, ConflictError
from aislepulse.storage.table import CompactionResult, Table, save_table
from tests.support import (
    event,
    create_events_df,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

BUSY_DAY = date(2024, 3, 2)
EVENT_BATCH = [
    event("2024-03-02 10:00", user=None, session=""),
    event("2024-03-01"),
    event(None),
]


@pytest.fixture
def lake(spark, warehouse):
    """Return a reopened lake with three small files per partition: two days and the null date."""
    for _ in range(3):
        warehouse.lake.append(create_events_df(spark, EVENT_BATCH))
    return reopen_lake(warehouse.lake)


def reopen_lake(lake):
    return Lake(lake.spark, lake.root.path)


def inject_failure_after_moves(table, num_moves, monkeypatch):
    """Make the table's next write raise InterruptedError after `num_moves` file moves."""
    original_move = table.root.move_if_present
    remaining_moves = iter(range(num_moves))

    def move_or_raise(*paths):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*paths)

    monkeypatch.setattr(table.root, "move_if_present", move_or_raise)


def test_read_days_prunes_other_partitions(lake):
    files = lake.read_days([BUSY_DAY]).inputFiles()
    assert len(files) == 3
    assert all("/year=2024/month=3/day=2/" in file for file in files)


def test_compaction_merges_one_partition_and_preserves_rows_for_all_readers(
    spark, lake
):
    other_partition_files = set(lake.read().inputFiles()) - set(
        lake.read_days([BUSY_DAY]).inputFiles()
    )

    assert lake.compact_day(BUSY_DAY) == CompactionResult(
        files_merged=3, files_written=1
    )
    assert (
        lake.compact_day(BUSY_DAY)
        == lake.compact_day(date(2020, 1, 1))
        == CompactionResult()
    )

    parquet_df = spark.read.parquet(lake.root.path).select(lake.schema.names)
    assert (
        collect_sorted_rows(lake.read())
        == collect_sorted_rows(parquet_df)
        == sort_rows(EVENT_BATCH * 3)
    )
    assert len(duckdb.read_parquet(f"{lake.root.path}/**/*.parquet")) == 9
    assert other_partition_files < set(lake.read().inputFiles())


def test_job_deletes_only_its_own_replaced_files(spark, lake):
    preexisting_files = {Path(name).name for name in lake.files([(2024, 3, 2)])}
    lake.append(create_events_df(spark, EVENT_BATCH))
    lake.compact_day(BUSY_DAY)

    (replaced_dir,) = lake.replaced_folders()
    assert {
        file.stem for file in Path(replaced_dir).rglob("*.replaced")
    } == preexisting_files


def test_compaction_skips_large_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    (large_file,), *_ = [
        table.append(spark.range(num_rows, numPartitions=1))
        for num_rows in (50_000, 1, 1)
    ]

    assert table.compact(file_bytes=100_000) == CompactionResult(
        files_merged=2, files_written=1
    )
    assert large_file in table.files()
    assert table.read().count() == 50_002


def test_rewrite_preserves_concurrently_appended_rows(spark, lake):
    def coalesce_with_concurrent_append(df):
        reopen_lake(lake).append(create_events_df(spark, EVENT_BATCH))
        return df.coalesce(1)

    lake.rewrite(lake.files(), coalesce_with_concurrent_append)
    assert collect_sorted_rows(lake.read()) == sort_rows(EVENT_BATCH * 4)


def test_failed_rewrite_leaves_table_unchanged(lake):
    with pytest.raises(PySparkException, match="disk full"):
        lake.rewrite(
            lake.files(), lambda df: df.where(raise_error("disk full").isNull())
        )
    assert collect_sorted_rows(lake.read()) == sort_rows(EVENT_BATCH * 3)


@pytest.mark.parametrize("moves", [0, 1, 3, 5, 12])
def test_interrupted_rewrite_keeps_reads_consistent_and_completes_on_recovery(
    spark, lake, monkeypatch, moves
):
    inject_failure_after_moves(lake, moves, monkeypatch)
    with pytest.raises(InterruptedError):
        lake.rewrite(lake.files(), lambda df: df.coalesce(1))

    assert collect_sorted_rows(reopen_lake(lake).read()) == sort_rows(EVENT_BATCH * 3)
    assert len(reopen_lake(lake).files()) == 3
    assert spark.read.parquet(lake.root.path).count() == 9


def test_partition_read_is_consistent_after_interrupted_multi_partition_rewrite(
    lake, monkeypatch
):
    inject_failure_after_moves(lake, 4, monkeypatch)
    with pytest.raises(InterruptedError):
        lake.rewrite(lake.files(), lambda df: df.coalesce(1))
    assert [lake.read_days([date(2024, 3, day)]).count() for day in (1, 2)] == [3, 3]


def test_second_rewrite_of_same_files_raises_conflict(spark, lake):
    files = lake.files()
    lake.compact_day(BUSY_DAY)
    with pytest.raises(ConflictError):
        lake.replace(files, create_events_df(spark, EVENT_BATCH))
    assert collect_sorted_rows(lake.read()) == sort_rows(EVENT_BATCH * 3)


def test_concurrent_appends_lose_no_rows(spark, tmp_path):
    def append_row(row_id):
        Table(spark, str(tmp_path), schema).append(spark.range(row_id, row_id + 1))

    schema = spark.range(0).schema
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append_row, range(12)))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (row_id,) for row_id in range(12)
    ]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    for value, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1)]
    ):
        table.append(spark.range(value, value + 1), batch)
    assert collect_sorted_rows(table.read()) == [(0,), (2,), (3,)]


def test_retry_completes_interrupted_batch_without_duplicates(spark, lake, monkeypatch):
    inject_failure_after_moves(lake, 1, monkeypatch)
    with pytest.raises(InterruptedError):
        lake.append(create_events_df(spark, EVENT_BATCH), Batch("stream", 7))
    reopen_lake(lake).append(create_events_df(spark, EVENT_BATCH), Batch("stream", 7))
    assert collect_sorted_rows(lake.read()) == sort_rows(EVENT_BATCH * 4)


def test_overwritten_table_is_readable_as_plain_parquet(spark, tmp_path):
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    path = str(tmp_path / "result")
    for rows in (
        [(1, first_day), (2, second_day), (3, None)],
        [(4, second_day), (5, None)],
    ):
        save_table(
            create_df(spark, rows, "score int, run_date date"), path, ["run_date"]
        )
        assert collect_sorted_rows(spark.read.parquet(path)) == rows


def test_table_is_empty_before_first_write(warehouse):
    assert collect_sorted_rows(warehouse.lake.read()) == []
