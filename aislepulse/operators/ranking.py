"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_first,
    monotonically_increasing_id,
    spark_partition_id,
)

from aislepulse.operators.relational import null_safe_join
from aislepulse.scratch import checkpoint


def product_order(score_col: str, product_col: str = "product_id") -> list[Column]:
    """Order by score descending, then string ID descending ('9' before '10'), null IDs first."""
    return [desc(score_col), desc_nulls_first(product_col)]


def category_order(score_col: str) -> list[Column]:
    """Order by score descending, then category code ascending."""
    return [desc(score_col), asc("category_code")]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a task sends at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def rank_all(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "position",
) -> DataFrame:
    """Number all rows of each group from 1, without shuffling a whole group into one task.

    Rows are evenly range-partitioned and sorted. A row's rank is its position within its group in
    that partition plus the group's row count in earlier partitions. Range boundaries are sampled,
    so the checkpoint is needed to keep the partitions stable.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last_row")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (cumulative_count - col("_last_row")).alias("_shift")
    )
    return null_safe_join(indexed_df, offsets, [*keys, "_slice"]).select(
        *df.columns, (col("_row") + col("_shift")).alias(rank_col)
    )
