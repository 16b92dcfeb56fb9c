"""Tests for storefront serving queries, using data small enough to verify by hand."""

import pytest

from aislepulse.functions.times import DAY, HOUR
from aislepulse.jobs import storefront
from aislepulse.storage.warehouse import Warehouse
from tests.support import parse_utc, create_df, collect_sorted_rows

NOW = parse_utc("2024-03-03 02:00")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("shop")))
    score_metadata = (None, 0, NOW - HOUR)
    product_scores = {"10": 5, "9": 5, None: 5, "1": 6, "2": -1, "3": -2}
    rows_by_store = {
        warehouse.user_history: [("ann", "a", 7.9, NOW), ("bo", "a", -0.5, NOW)],
        warehouse.user_scores: [
            *(("ann", category, 1, *score_metadata) for category in "abcd"),
            ("bo", "b", -3, *score_metadata),
        ],
        warehouse.product_scores: [
            *(
                ("toys", product, score, *score_metadata)
                for product, score in product_scores.items()
            ),
            ("a:b", "1", 0, *score_metadata),
        ],
        warehouse.product_ranks: [("toys", "3", 4, NOW)],
    }
    for store, rows in rows_by_store.items():
        store.load(create_df(spark, rows, store.layout.schema))
    return warehouse


def test_favorite_categories_truncates_history_before_summing_and_keeps_low_scores(
    shop,
):
    assert collect_sorted_rows(storefront.favorite_categories(shop, NOW)) == [
        ("ann", 1, "a", 8),
        ("ann", 2, "b", 1),
        ("ann", 3, "c", 1),
        ("bo", 1, "a", 0),
        ("bo", 2, "b", -3),
    ]


def test_history_is_retained_after_running_scores_expire(shop):
    assert collect_sorted_rows(
        storefront.favorite_categories(shop, NOW + DAY, "ann")
    ) == [("ann", 1, "a", 7)]


def test_preference_shares_use_top_three_positive_scores(shop):
    shares_df = storefront.preference_chart(shop, NOW).select(
        "user_id", "category_code", "share"
    )
    assert collect_sorted_rows(shares_df) == [
        ("ann", "a", 0.8),
        ("ann", "b", 0.1),
        ("ann", "c", 0.1),
    ]


def test_popular_products_breaks_ties_by_descending_string_id(shop):
    top_products_df = storefront.popular_products(shop, NOW, "toys").select(
        "position", "product_id"
    )
    assert collect_sorted_rows(top_products_df) == [
        (1, "1"),
        (2, None),
        (3, "9"),
        (4, "10"),
        (5, "2"),
    ]


def test_previous_day_ranking_is_independent_of_running_scores(shop):
    assert collect_sorted_rows(storefront.yesterdays_products(shop, NOW)) == [
        ("toys", 1, "3", 4)
    ]


@pytest.mark.parametrize(
    ("hours_later", "menu"),
    [(22, ["a:b", "toys"]), (23, ["electronics", "appliances"])],
)
def test_live_categories_fall_back_to_defaults_when_all_rankings_expire(
    shop, hours_later, menu
):
    categories_df = storefront.get_live_categories(shop, NOW + hours_later * HOUR).drop(
        "as_of"
    )
    assert collect_sorted_rows(categories_df) == list(enumerate(menu, start=1))
