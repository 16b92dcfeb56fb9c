"""Null-safe, skew-tolerant relational helpers."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    struct,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislepulse.session import ROWS_PER_TASK

# Broadcast threshold: data with a larger measured size is shuffled instead.
BROADCAST_BYTES = 32 * 1024**2

_ROW_OVERHEAD_BYTES = 48


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other.

    Use it wherever `left` may be skewed. A null-safe join key never inherits the partitioning of
    an upstream aggregation, so both sides reach the join directly from a shuffle. Only then can
    adaptive query execution (AQE) split the skewed partition, or broadcast a side that runtime
    statistics show to be small.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by `key` into enough partitions for `row_count` rows, at least one per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), key)


def estimate_memory_bytes(*string_cols: str) -> Column:
    """Return an aggregate estimating memory usage, assuming few columns besides `string_cols`."""
    lengths = [zeroifnull(octet_length(name)) for name in string_cols]
    return zeroifnull(F.sum(sum(lengths, lit(_ROW_OVERHEAD_BYTES))))


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> datetime:
    """Return the latest timestamp in a column, or the Unix epoch if there is none."""
    (micros,) = df.agg(unix_micros(F.max(timestamp_col))).first()
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size. Unlike a list, Arrow needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def filter_by_key(df: DataFrame, key: str, value: str | None) -> DataFrame:
    """Return the rows where `key` equals `value`, or all rows if `value` is None."""
    return df if value is None else df.where(col(key) == value)


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_symmetric_pair(left_col: str, right_col: str) -> Column:
    """Return a generator for `select` that emits two rows: the pair as given and swapped."""
    return F.stack(lit(2), left_col, right_col, right_col, left_col).alias(
        left_col, right_col
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return each key's maximum row by `order_by`, then by the other columns, with nulls lowest.

    Uses an aggregation rather than a window so that hot keys are reduced before the shuffle. The
    aggregation sorts by `keys`, which is fastest when the first key has high cardinality.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order_by, *other_cols)).alias("_last"))
    return latest.select(*keys, "_last.*").select(*df.columns)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but evaluate the expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it.
    Wrapping the expression in a single-row generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))
