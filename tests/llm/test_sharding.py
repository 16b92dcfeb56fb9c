"""Tests for the seeded permutation and the shard assignment derived from it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from aislepulse.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_document,
    create_documents_df,
    get_texts_by_id,
)
from tests.support import collect_sorted_rows

ROWS = [
    *(make_document(i**3 + 10_000, "equal") for i in range(500)),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 64, 65, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-7)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert sorted(positions) == list(indices) == list(permutation.invert(positions))


def test_large_permutation_round_trips_and_rejects_negative_index():
    permutation = Permutation(10**13)
    positions = np.array([0, 1, 10**13 - 1])
    assert (permutation.apply(permutation.invert(positions)) == positions).all()
    with pytest.raises(ValueError, match="only numbers"):
        permutation.apply(np.array([-1]))


def test_positions_are_uncorrelated_with_input_order_and_across_seeds():
    indices = np.arange(20_000)
    first, second = (Permutation(len(indices), seed).apply(indices) for seed in (0, 1))
    correlations = np.corrcoef([indices, first, np.roll(first, 1), second]) - np.eye(4)
    assert abs(correlations).max() < 0.03


def test_shards_are_balanced_contiguous_and_determined_by_doc_ids(spark):
    assignments = collect_by_id(
        assign_shards(create_documents_df(spark, ROWS), 7, seed=3)
    )
    texts = get_texts_by_id(ROWS)

    positions = Permutation(len(texts), 3).apply(np.arange(len(texts)))
    assert [(assignments[i].slot, assignments[i].shard) for i in texts] == [
        divmod(p, 7) for p in positions
    ]
    assert set(Counter(row.shard for row in assignments.values()).values()) == {72, 73}
    assert {i: row.text or "" for i, row in assignments.items()} == texts
    assert {row["score"] for row in assignments.values()} == {"other"}


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(create_documents_df(spark, ROWS[:100]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)

    columns = ("doc_id", "text", "shard", "slot")
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df.select(*columns)) == collect_sorted_rows(
        sharded_df.select(*columns)
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))
