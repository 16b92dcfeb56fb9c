"""Tests that training product embeddings minimizes shuffle volume."""

from aislepulse.learning import vectors
from tests.support import event, create_events_df, collect_sorted_rows


def test_adjacent_views_aggregate_to_one_row_per_unordered_pair(spark):
    rows = [
        event(f"2024-03-01 10:0{n}", product=product)
        for n, product in enumerate("abacc")
    ]
    pairs_df = vectors._count_adjacent_views(create_events_df(spark, rows * 2))
    assert collect_sorted_rows(pairs_df) == [
        ("a", "b", 2),
        ("a", "c", 1),
        ("c", "c", 4),
    ]
