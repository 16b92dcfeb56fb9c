"""Tests that timeline sorting scales by task count rather than task size."""

from pyspark.sql.functions import count, spark_partition_id

from aislepulse.operators.timelines import with_next_value
from aislepulse.session import temporary_settings


def test_with_next_value_limits_tasks_to_about_500k_rows(spark):
    timeline_df = spark.range(1_500_000).selectExpr(
        "id div 3 AS key", "timestamp(id) AS time", "id"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df = with_next_value(timeline_df, "key", "time", "id")
        partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
            count("*"), count("following")
        )
        _, row_counts, next_value_counts = zip(*partition_counts_df.collect())
    assert (sum(row_counts), sum(next_value_counts)) == (1_500_000, 1_000_000)
    assert max(row_counts) < 550_000
