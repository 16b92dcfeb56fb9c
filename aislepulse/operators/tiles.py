"""Salted joins that distribute a large group's pairwise comparisons across tasks.

Adaptive query execution (AQE) sizes tasks by their input, so it underestimates a group of a few
thousand rows that expands into pairs. Such groups are split into `tiles` (salt buckets) and
repartitioned explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from aislepulse.operators.relational import stack


def assign_tile(member_col: str) -> Column:
    """Hash `member_col` to one of its group's `tiles`."""
    return pmod(xxhash64(member_col), col("tiles"))


def explode_tiles() -> Column:
    """Generate one row for each of the group's `tiles`."""
    return explode(sequence(lit(0), col("tiles") - 1))


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit partition count to prevent AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_by_tile(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], member_col: str
) -> DataFrame:
    """Perform a salted inner join on `join_keys`. Both sides need the group's `tiles` count.

    `member_col` identifies the left rows within a group. Single-tile groups are joined unsalted.
    """
    is_single_tile = col("tiles") == 1
    salted_keys = [*join_keys, "tile"]
    salted_left = repartition_without_coalescing(
        left.where(~is_single_tile).withColumn("tile", assign_tile(member_col)),
        *salted_keys
    )
    replicated_right = (
        right.where(~is_single_tile).withColumn("tile", explode_tiles()).drop("tiles")
    )
    return stack(
        left.where(is_single_tile).join(
            right.where(is_single_tile).drop("tiles"), list(join_keys)
        ),
        salted_left.join(replicated_right.hint("merge"), salted_keys).drop("tile"),
    )
