"""Verify that each named query with a single correct result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from aislepulse.plans import (
    estimates,
    estimates_sql,
    ingestion,
    ingestion_sql,
    models,
    nightly,
    nightly_sql,
    products,
    products_sql,
    quality,
    quality_sql,
    serving,
    serving_sql,
    shoppers,
    shoppers_sql,
    streams,
    streams_sql,
)
from aislepulse.plans.registry import discover_queries
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingestion.export_rejects: ingestion_sql.EXPORT_REJECTS,
    ingestion.ingest_counts_by_day: ingestion_sql.INGEST_COUNTS,
    ingestion.decode_messages: ingestion_sql.DECODED_MESSAGES,
    ingestion.enrich_events: ingestion_sql.ENRICHED_EVENTS,
    ingestion.quarantine_messages: ingestion_sql.QUARANTINED_MESSAGES,
    ingestion.dedup_events: ingestion_sql.DISTINCT_EVENTS,
    ingestion.merge_topic_into_lake: ingestion_sql.EVENTS_MISSING_FROM_LAKE,
    streams.stream_user_scores: streams_sql.USER_SCORES,
    streams.stream_product_scores: streams_sql.PRODUCT_SCORES,
    streams.stream_day_markers: streams_sql.DAY_MARKERS,
    streams.events_to_user_top3: streams_sql.STREAMED_TOP_CATEGORIES,
    streams.stream_daily_user_scores: streams_sql.DAILY_USER_SCORES,
    streams.stream_daily_top5: streams_sql.DAILY_TOP_PRODUCTS,
    streams.stream_sliding_category_trends: streams_sql.CATEGORY_TRENDS,
    streams.stream_user_visits: streams_sql.USER_VISITS,
    streams.stream_cart_conversions: streams_sql.CART_CONVERSIONS,
    streams.stream_expiring_user_scores: streams_sql.EXPIRING_USER_SCORES,
    streams.stream_lake_daily_totals: streams_sql.DAILY_PRODUCT_TOTALS,
    streams.stream_with_nightly_runs: streams_sql.NIGHTLY_RUNS_DURING_STREAMING,
    streams.stream_scores_from_lake: streams_sql.SCORES_FROM_LAKE,
    streams.stream_product_catalog: streams_sql.PRODUCT_CATALOG,
    nightly.recover_missed_nights: nightly_sql.RECOVERED_NIGHTLY_RUNS,
    nightly.daily_batch_run: nightly_sql.NIGHTLY_ENTRIES,
    nightly.daily_batch_catchup: nightly_sql.BACKFILLED_STORES,
    nightly.closed_day_gate: nightly_sql.RUN_STATES,
    nightly.user_pref_decay: nightly_sql.DECAYED_PREFERENCES,
    nightly.daily_product_ranks: nightly_sql.PRODUCT_RANKS,
    nightly.upsert_user_history: nightly_sql.UPSERTED_USER_HISTORY,
    nightly.upsert_yesterday_ranks: nightly_sql.UPSERTED_PRODUCT_RANKS,
    nightly.decay_backfill: nightly_sql.PREFERENCE_SNAPSHOTS,
    serving.serve_user_top3: serving_sql.USER_TOP_CATEGORIES,
    serving.serve_preference_shares: serving_sql.PREFERENCE_SHARES,
    serving.serve_categories: serving_sql.CATEGORY_MENU,
    serving.serve_category_top5: serving_sql.CATEGORY_TOP_PRODUCTS,
    serving.serve_yesterday_top5: serving_sql.YESTERDAY_TOP_PRODUCTS,
    serving.merge_history_today: serving_sql.MERGED_PREFERENCES,
    serving.restore_user_store: serving_sql.LIVE_USER_SCORES,
    serving.latest_product_scores: serving_sql.LATEST_PRODUCT_SCORES,
    serving.product_score_changes: serving_sql.PRODUCT_SCORE_CHANGES,
    serving.expire_store_keys: serving_sql.KEY_EXPIRIES,
    serving.publish_serving_answers: serving_sql.PUBLISHED_ANSWERS,
    quality.anonymise_inactive_users: quality_sql.ANONYMISED_DAYS,
    quality.lake_quality_by_day: quality_sql.DAILY_PROFILE,
    quality.robot_user_days: quality_sql.BOT_DAYS,
    quality.robot_free_top5: quality_sql.TOP_PRODUCTS_EXCLUDING_BOTS,
    quality.late_messages: quality_sql.LATE_MESSAGES,
    quality.lateness_allowance_losses: quality_sql.WATERMARK_LOSSES,
    quality.topic_partition_health: quality_sql.PARTITION_HEALTH,
    quality.score_log_runs: quality_sql.STREAM_RUNS,
    quality.duplicate_score_inflation: quality_sql.SCORE_INFLATION,
    quality.reweight_lake: quality_sql.WEIGHT_CHANGES,
    quality.repair_lake_duplicates: quality_sql.DUPLICATE_EVENTS,
    products.infer_missing_categories: products_sql.INFERRED_CATEGORIES,
    products.category_tree_scores: products_sql.CATEGORY_TREE_SCORES,
    products.brand_revenue_by_day: products_sql.BRAND_REVENUE,
    products.product_category_history: products_sql.CATEGORY_PERIODS,
    products.daily_rank_moves: products_sql.RANK_CHANGES,
    products.trending_products: products_sql.TRENDING_PRODUCTS,
    products.hourly_leaderboard_history: products_sql.HOURLY_TOP_PRODUCTS,
    products.also_viewed_products: products_sql.COVIEWED_PRODUCTS,
    products.frequent_baskets: products_sql.FREQUENT_ITEMSETS,
    products.approx_similar_products: products_sql.SIMILAR_AUDIENCES,
    products.product_walk_rank: products_sql.RANDOM_WALK_RANKS,
    products.purchase_reach_probability: products_sql.PURCHASE_PROBABILITIES,
    shoppers.favorite_category_shifts: shoppers_sql.TOP_CATEGORY_CHANGES,
    shoppers.personal_product_picks: shoppers_sql.PERSONALIZED_RECOMMENDATIONS,
    shoppers.category_top_users: shoppers_sql.CATEGORY_TOP_USERS,
    shoppers.preference_hit_rate: shoppers_sql.HIT_RATES,
    shoppers.weekly_retention: shoppers_sql.WEEKLY_RETENTION,
    shoppers.linked_user_groups: shoppers_sql.ACCOUNT_GROUPS,
    shoppers.session_summary: shoppers_sql.SESSION_SUMMARIES,
    shoppers.conversion_funnel: shoppers_sql.CONVERSION_FUNNEL,
    shoppers.abandoned_carts: shoppers_sql.ABANDONED_CARTS,
    shoppers.view_to_purchase_lag: shoppers_sql.VIEWS_BEFORE_PURCHASES,
    shoppers.category_transitions: shoppers_sql.CATEGORY_TRANSITIONS,
    estimates.approx_heavy_products: estimates_sql.HEAVY_HITTERS,
}

MAIN_PATH_QUERIES = [
    ingestion.ingest_counts_by_day,
    ingestion.dedup_events,
    streams.events_to_user_top3,
    nightly.daily_batch_catchup,
    serving.serve_user_top3,
    serving.serve_category_top5,
]

# Row counts independent of the input: one row per date, menu entry, watermark delay or model term.
FIXED_ROW_COUNTS = {
    nightly.closed_day_gate: 28,
    serving.serve_categories: 4,
    quality.lateness_allowance_losses: 7,
    models.learn_event_weights: 5,
}


@pytest.fixture(scope="module")
def results(spark, awkward_dir, empty_dir, request):
    """Run the selected tests' queries concurrently, since one small job leaves cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    data_dirs = {
        test_matches_sql_on_awkward_rows: awkward_dir,
        test_takes_empty_tables: empty_dir,
    }
    tests = [item for item in request.session.items if item.function in data_dirs]
    query_args = [
        (item.callspec.params["query"], data_dirs[item.function]) for item in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {args: pool.submit(run_query, *args) for args in query_args}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_awkward_rows(results, awkward_dir, query):
    assert_matches_sql(
        results[query, awkward_dir].result(), awkward_dir, REFERENCE_SQL[query]
    )


@pytest.mark.parametrize("query", MAIN_PATH_QUERIES)
def test_matches_sql_on_realistic_traffic(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", list(discover_queries().values()))
def test_takes_empty_tables(results, empty_dir, query):
    assert results[query, empty_dir].result().num_rows == FIXED_ROW_COUNTS.get(query, 0)


def test_catalog_documents_all_queries():
    catalog = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in discover_queries().items():
        assert f"### {name}\n\n{query.__doc__}\n" in catalog
