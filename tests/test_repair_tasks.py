"""Tests that lake import and deduplication scale by task count rather than task size."""

from pyspark.sql.functions import concat, lit, sha2

from aislepulse import session
from aislepulse.jobs import maintenance
from tests.support import event, create_events_df, collect_sorted_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_import_and_deduplication_split_large_partition_into_small_files(
    spark, warehouse, tmp_path
):
    # Use synthetic session tokens that do not compress.
    session_token = concat(
        *(sha2(concat("user_id", lit(f"/{n}")), 512) for n in range(4))
    )
    users_df = spark.range(0, 140_001, 1, 10).selectExpr(
        "string(id % 140000) AS user_id"
    )
    events_df = users_df.crossJoin(
        create_events_df(spark, [event("2024-03-01")]).drop("user_id")
    )
    events_df.withColumn("user_session", session_token).write.parquet(
        str(tmp_path / "events")
    )
    lake = warehouse.lake

    lake.import_events(spark.read.parquet(str(tmp_path / "events")))
    assert max(lake.files().values()) < 20 * 1024**2
    report_df = maintenance.deduplicate_events(lake)
    assert max(lake.files().values()) < 20 * 1024**2
    assert collect_sorted_rows(report_df.select("user_id", "removed")) == [("0", 1)]
    assert lake.read().count() == 140_000


def test_small_tasks_keeps_lower_limits_and_restores_session_config(spark):
    with session.temporary_settings(spark, {MAX_PARTITION_BYTES_KEY: "1MB"}):
        with session.small_tasks(spark, rows=10**9):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(1024**2)
            assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "2000"
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1MB"
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None
