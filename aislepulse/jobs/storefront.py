"""Storefront queries served from the warehouse's unexpired scores."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from aislepulse.operators import serving
from aislepulse.storage.keyed import ExpiringStore
from aislepulse.storage.warehouse import Warehouse


def favorite_categories(
    warehouse: Warehouse, now: datetime, user_id: str | None = None
) -> DataFrame:
    """Return the top categories for one or all users, from nightly history plus running scores."""
    historical_scores = warehouse.user_history.read(now, user_id)
    running_scores = warehouse.user_scores.read(now, user_id)
    return serving.get_top_categories(
        serving.merge_preferences(historical_scores, running_scores)
    )


def preference_chart(
    warehouse: Warehouse, now: datetime, user_id: str | None = None
) -> DataFrame:
    """Return each top category's preference share for one or all users."""
    return serving.compute_preference_shares(
        favorite_categories(warehouse, now, user_id)
    )


def popular_products(
    warehouse: Warehouse, now: datetime, category: str | None = None
) -> DataFrame:
    """Return the top products by running score for one or all categories."""
    return _get_top_products(warehouse.product_scores, now, category)


def yesterdays_products(
    warehouse: Warehouse, now: datetime, category: str | None = None
) -> DataFrame:
    """Return the top products by the nightly job's daily totals for one or all categories."""
    return _get_top_products(warehouse.product_ranks, now, category)


def get_live_categories(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return the categories with an unexpired ranking, or the fallback list."""
    return serving.build_category_menu(warehouse.product_scores.revisions.read(), [now])


def publish_serving_snapshot(warehouse: Warehouse, now: datetime) -> None:
    """Overwrite the warehouse's serving snapshot with the results as of `now`."""
    stores = warehouse.user_history, warehouse.user_scores, warehouse.product_scores
    warehouse.answers.publish(serving.answers(*(store.read(now) for store in stores)))


def refresh_cache(
    warehouse: Warehouse, stores: Iterable[ExpiringStore], now: datetime
) -> None:
    """Push all unexpired entries in `stores` to the warehouse's cache, if one is configured."""
    if warehouse.cache:
        for store in stores:
            warehouse.cache.push(store.read(now), store.layout)


def _get_top_products(
    store: ExpiringStore, now: datetime, category: str | None
) -> DataFrame:
    return serving.get_top_products(store.read(now, category), store.layout.score)
