"""Skew-resistant window operations over each key's time-ordered rows.

A plain window sorts all rows of a key in one task, and a crawler's session or account can make up a
large part of the table. These operators process short time slices independently, then combine the
slices using one or two rows from each.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    equal_null,
    lag,
    lead,
    xxhash64,
)

from aislepulse.functions.times import MINUTE, period_index
from aislepulse.operators.relational import (
    null_safe_join,
    repartition_by_row_count,
    stack,
)
from aislepulse.scratch import materialize

# Short enough to spread a month of one key's rows over thousands of tasks. Does not affect results.
TIME_SLICE = 10 * MINUTE

# Keys with more rows than this are split across tasks. Does not affect results.
HOT_KEY_THRESHOLD = 100_000

# An aggregate that can merge its own partial results: F.sum, F.min or F.max.
Aggregate = Callable[[str], Column]


def with_next_value(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each distinct (key, time, value) row with the key's next value as `following`.

    Rows are ordered by time, then value. `following` and its timestamp, `following_at`, are null on
    a key's last row. The input must not contain nulls. Only hot keys are sliced; the rest need a
    single sort and a single shuffle, with the partition count derived from the row count.
    """
    df = df.select(key_col, time_col, value_col)
    # Hashes are smaller than keys. A collision with a hot key only causes extra slicing.
    hashed = df.withColumn("_hash", xxhash64(key_col))
    hot_keys = materialize(
        hashed.groupBy("_hash").count().where(col("count") > hot_key_threshold)
    )
    regular_rows, hot_rows = (
        null_safe_join(hashed, hot_keys, ["_hash"], how).drop("_hash")
        for how in ("anti", "semi")
    )
    with_lead = repartition_by_row_count(regular_rows, key_col, df.count()).withColumns(
        _lead_columns([key_col], time_col, value_col)
    )
    # Duplicates sort adjacently. Keep the last one, whose lead is the next distinct row.
    is_duplicate = equal_null("following_at", time_col) & equal_null(
        "following", value_col
    )
    return stack(
        with_lead.where(~is_duplicate),
        _with_next_value_by_slice(hot_rows.distinct(), key_col, time_col, value_col),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    until_now: Mapping[str, Aggregate] | None = None,
    from_now: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Replace columns with their running aggregates per key, ordered by `time_col`.

    Columns in `until_now` are aggregated over the key's rows at or before the row's time, those
    in `from_now` over its rows at or after it. `time_col` must not contain nulls.
    """
    directions = [
        (until_now or {}, asc_nulls_first),
        (from_now or {}, desc_nulls_first),
    ]
    slice_aggs = []
    carryover_aggs = {}
    running_aggs = {}
    for aggregates, sort_order in directions:
        prior_slices_window = (
            Window.partitionBy(*keys)
            .orderBy(sort_order("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(sort_order(time_col))
        for name, aggregate in aggregates.items():
            slice_aggs.append(aggregate(name).alias(name))
            carryover_aggs[name] = aggregate(name).over(prior_slices_window)
            running_aggs[name] = aggregate(name).over(slice_window)

    sliced = df.withColumn("_slice", period_index(time_col, TIME_SLICE))
    # Seed each slice with one carryover row, which sorts first because its timestamp is null.
    carryover_rows = (
        sliced.groupBy(*keys, "_slice").agg(*slice_aggs).withColumns(carryover_aggs)
    )
    accumulated = stack(sliced, carryover_rows).withColumns(running_aggs)
    return accumulated.where(col(time_col).isNotNull()).drop("_slice")


def _with_next_value_by_slice(
    df: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    is_slice_start = (
        lag(value_col)
        .over(Window.partitionBy(key_col, "_slice").orderBy(time_col, value_col))
        .isNull()
    )
    with_lead = (
        df.withColumn("_slice", period_index(time_col, TIME_SLICE))
        .withColumns(
            {
                "_opens": is_slice_start,
                **_lead_columns([key_col, "_slice"], time_col, value_col),
            }
        )
        .withColumn("_closes", col("following").isNull())
    )
    # Among boundary rows, the lead of each slice's last row is the next slice's first row.
    boundary_rows = with_lead.where("_opens OR _closes").withColumns(
        _lead_columns([key_col], time_col, value_col)
    )
    combined = stack(with_lead.where("NOT _closes"), boundary_rows.where("_closes"))
    return combined.drop("_slice", "_opens", "_closes")


def _lead_columns(
    partition_cols: Sequence[str], time_col: str, value_col: str
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(time_col, value_col)
    return {
        "following": lead(value_col).over(window),
        "following_at": lead(time_col).over(window),
    }
