"""Nightly runs size their tasks by row count, regardless of the session configuration."""

from datetime import date

from aislepulse import session
from aislepulse.jobs import nightly
from aislepulse.storage.table import Table
from tests.support import event, create_events_df, create_df, collect_sorted_rows

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_on_time_and_late_runs_write_with_small_partitions(
    spark, warehouse, monkeypatch
):
    first, last = date(2024, 3, 1), date(2024, 3, 2)
    events_df = create_events_df(
        spark, [event("2024-02-29", product=n, user=n) for n in "abcdefghijkl"]
    )
    write_settings = []
    original_replace = Table.replace

    def spy_replace(table, *args):
        write_settings.append(
            (
                spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None),
                int(spark.conf.get(INITIAL_PARTITION_NUM_KEY, "1")),
            )
        )
        return original_replace(table, *args)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 1, raising=False)
    monkeypatch.setattr(Table, "replace", spy_replace)
    for day in (last, first):
        warehouse.markers.mark_all(create_df(spark, [(day,)], "closed_day date"))
        assert nightly.catch_up(warehouse, first, last, events_df).ran == [day]

    assert {size for size, _ in write_settings} == {str(8 * 1024**2)}
    assert min(num_partitions for _, num_partitions in write_settings) >= 12
    history_df = warehouse.user_history.read(nightly.due_at(last))
    assert collect_sorted_rows(history_df.select("final_score")) == [(0.7,)] * 12
