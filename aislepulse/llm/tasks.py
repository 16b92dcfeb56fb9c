"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislepulse.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

# By default, Spark sends Python batches of up to 64 MB and keeps several copies of each off-heap.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

# Vectorized code needs tens of bytes of memory per byte of text, so tasks process bounded slices.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

_MAX_BUFFERED_COUNTS = 1 << 19
_SUM_BLOCK_SIZE = 1 << 15


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields mappings from column name to a list or any array type."""
    _prepare_session(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused and would otherwise retain the peak memory of every operator they run.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows produced by `iter_text_slices`."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_slices(batches, slice_bytes)), schema
    )


def iter_text_slices(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    """Yield slices with at most `slice_bytes` of `text`. A longer text gets its own slice, unsplit."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        end_offsets = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            stop = np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + slice_bytes, "right"
            )
            length = int(np.clip(stop - start, 1, SLICE_ROWS))
            yield batch.slice(start, length)
            start += length


def aggregate_text_counts(
    df: DataFrame,
    count_func: Callable[[pa.RecordBatch], Iterable[Columns]],
    key_schema: str,
) -> DataFrame:
    """Return the total `count` per key, summing the partial counts `count_func` gives per slice.

    Each task pre-aggregates its partial counts in a buffer, and flushes early only when merging no
    longer keeps the buffer small.
    """
    schema = f"{key_schema}, count long"
    arrow_schema = _ddl_to_arrow_schema(schema)
    key_cols = arrow_schema.names[:-1]

    def merge_counts(partials: list[pa.RecordBatch]) -> Columns:
        groups = pa.Table.from_batches(partials, arrow_schema).group_by(
            key_cols, use_threads=False
        )
        sums = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return {name: sums[name].combine_chunks() for name in arrow_schema.names}

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in iter_text_slices(batches):
            buffer += [
                pa.RecordBatch.from_pydict(partial, arrow_schema)
                for partial in count_func(batch)
            ]
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                counts, buffer = merge_counts(buffer), []
                if 2 * len(counts["count"]) > _MAX_BUFFERED_COUNTS:
                    yield counts
                else:
                    buffer.append(pa.RecordBatch.from_pydict(counts, arrow_schema))
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_partitions(df, count_partition, schema)
    return partial_counts.groupBy(*key_cols).agg(F.sum("count").alias("count"))


def sum_over_partitions(
    df: DataFrame,
    accumulate_func: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum per-partition arrays, each zero-initialized and updated in place by `accumulate_func`.

    The arrays are shuffled in blocks and summed on the executors, so the driver collects only one.
    """
    schema = "block int, cells binary"

    def split_into_blocks(array: np.ndarray) -> list[np.ndarray]:
        return np.split(
            array.reshape(-1), range(_SUM_BLOCK_SIZE, array.size, _SUM_BLOCK_SIZE)
        )

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        accumulate_func(partial_sum := np.zeros(shape), batches)
        for block_index, values in enumerate(split_into_blocks(partial_sum)):
            if values.any():
                yield {"block": [block_index], "cells": [values.tobytes()]}

    def merge_blocks(batches: Batches) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for block_index, values in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[block_index] = sums.get(block_index, 0) + np.frombuffer(
                    values.as_buffer()
                )
        for block_index, values in sums.items():
            yield {"block": [block_index], "cells": [values.tobytes()]}

    partial_sums = map_partitions(df, sum_partition, schema).repartition("block")
    blocks = split_into_blocks(result := np.zeros(shape))
    for block_index, values in map_partitions(
        partial_sums, merge_blocks, schema
    ).collect():
        blocks[block_index][:] = np.frombuffer(values)
    return result


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
