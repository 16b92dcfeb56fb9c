"""Tests for the view graph edges used to rank products."""

from aislepulse.operators import walks
from tests.support import (
    event,
    create_events_df,
    get_executed_plan,
    collect_sorted_rows,
)


def test_rereading_view_edges_requires_no_shuffle(spark):
    rows = [
        event(f"2024-03-01 10:0{n}", product=product)
        for n, product in enumerate("abac")
    ]
    edges_df = walks._build_view_edges(create_events_df(spark, rows))
    assert "Exchange" not in get_executed_plan(edges_df)
    assert collect_sorted_rows(edges_df.where("share > 0")) == [
        ("a", "b", 0.5),
        ("a", "c", 0.5),
        ("b", "a", 1),
    ]
