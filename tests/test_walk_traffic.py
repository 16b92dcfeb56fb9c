"""Tests for shuffling in a random walk iteration when node values are too large to broadcast."""

from pyspark.sql.functions import col, count_distinct, spark_partition_id

from aislepulse.operators import walks
from aislepulse.session import temporary_settings
from tests.support import collect_sorted_rows

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_only_skewed_products_are_aggregated_across_multiple_tasks(spark):
    edges_df = spark.range(50_000).selectExpr(
        "string(id) AS sender", "if(id % 2 = 0, 'busy', string(id % 100)) AS product_id"
    )
    values_df = spark.range(50_000).selectExpr(
        "string(id) AS product_id", "id / 7 AS value"
    )
    with temporary_settings(spark, NO_BROADCAST_CONFIG), walks.Network(
        edges_df, 0
    ) as network:
        messages_df = network.send(values_df).withColumn("task", spark_partition_id())
        task_counts = dict(
            collect_sorted_rows(
                messages_df.groupBy("product_id").agg(count_distinct("task"))
            )
        )
        assert (
            messages_df.where(col("value") == col("sender").cast("long") / 7).count()
            == 50_000
        )
    assert task_counts.pop("busy") > 1
    assert set(task_counts.values()) == {1}
