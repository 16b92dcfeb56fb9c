"""Deterministic shuffling of rows into evenly sized shards.

Rows are numbered in `doc_id` order, and a keyed Feistel network permutes the row numbers. Its
domain size is a power of two, so out-of-range results are permuted again until they are in range
(cycle walking; see Black and Rogaway, "Ciphers with Arbitrary Finite Domains").
This avoids sorting by a random key and lets a data loader compute which row is in any slot.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)

from aislepulse.llm.arrays import GOLDEN_RATIO_64, mix64
from aislepulse.llm.frames import deduplicate_by_id
from aislepulse.shipping import ship_library

ROUNDS = 8

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of the integers in `[0, size)`."""

    size: int
    seed: int = 0

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, list(self._rounds()))

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, list(self._rounds())[::-1])

    def _rounds(self) -> Iterator[tuple[np.uint64, np.uint64, np.uint64]]:
        """Yield each Feistel round's key and the bitmasks of the halves it reads and writes."""
        num_bits = max(2, (self.size - 1).bit_length())
        low_mask = (1 << num_bits // 2) - 1
        masks = np.uint64(low_mask), np.uint64((1 << num_bits) - 1 - low_mask)
        counters = np.arange(1, ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for round_index, key in enumerate(
            mix64(counters + np.uint64(self.seed % 2**64))
        ):
            yield key, masks[round_index % 2], masks[1 - round_index % 2]

    def _walk(self, indices: np.ndarray, rounds: list[tuple]) -> np.ndarray:
        result = np.asarray(indices).astype(np.uint64)
        if (result >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(result))
        while len(pending):
            values = result[pending]
            for key, read_mask, write_mask in rounds:
                values ^= mix64((values & read_mask) ^ key) & write_mask
            result[pending] = values
            pending = pending[values >= self.size]
        return result.view(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number`, shuffled `position`, `shard` and `slot` columns to the documents.

    Shard sizes differ by at most one row, slots are consecutive from 0, and `position` equals
    `slot * num_shards + shard`. The assignment depends only on the set of ids and the seed, so
    null, empty, long and duplicate texts get no special handling. Rows with a null id are dropped,
    the rest are deduplicated by id, and empty input produces empty output. Other columns pass
    through unchanged, except that the four new columns overwrite any with the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(docs.sparkSession)
    numbered_docs, num_rows = _with_row_numbers(deduplicate_by_id(docs))
    permutation = Permutation(num_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    return numbered_docs.withColumn("position", permute("row_number")).withColumns(
        {
            "shard": (col("position") % num_shards).cast("int"),
            "slot": expr(f"position div {num_shards:d}"),
        }
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard.

    Each file holds a sorted, contiguous range of slots, so many tasks can write in parallel even
    when there are few shards.
    """
    file_index = expr(f"slot div {rows_per_file:d}")
    sorted_docs = sharded_docs.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _with_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based `row_number` in id order and return the result with the total row count.

    Rows are bucketed by id range and each bucket is numbered independently. The bucket bounds are
    approximate, but the bucket counts are exact, so the row numbers are too.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = (num_partitions * _RANGES_PER_PARTITION).bit_length()
    quantiles = _array_literal([i / 2**levels for i in range(1, 2**levels)], "double")
    bounds = docs.select(
        percentile_approx("doc_id", quantiles, 4 * 2**levels)
    ).first()[0] or [0]

    # Binary search the bounds for each row's bucket. The random column name avoids collisions.
    bucket_col = f"range_{uuid.uuid4().hex}"
    bucketed = docs.withColumn(bucket_col, lit(0))
    bounds = _array_literal(bounds, "long")
    for step in (2**level for level in reversed(range(levels))):
        is_above = col("doc_id") > get(bounds, col(bucket_col) + step - 1)
        bucketed = bucketed.withColumn(
            bucket_col, col(bucket_col) + when(is_above, step).otherwise(0)
        )

    bucket_sizes = dict(bucketed.groupBy(bucket_col).count().collect())
    offsets = [
        0,
        *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(2**levels)),
    ]
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket_col).orderBy("doc_id")) - 1
    )
    row_number = get(_array_literal(offsets, "long"), col(bucket_col)) + index_in_bucket
    return bucketed.withColumn("row_number", row_number).drop(bucket_col), offsets[-1]


def _array_literal(values: list[float], element_type: str) -> Column:
    """Build an array literal from a JSON string, using one JVM call instead of one per value."""
    return from_json(lit(str(values)), f"array<{element_type}>")
