"""Models beat their baselines on held-out events, and exact fits match a direct solution."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_distinct, explode, lit

from aislepulse.functions.times import DAY, date_range, utc_midnight
from aislepulse.learning import calibration, forecast, propensity, segments, vectors
from aislepulse.learning.recommendations import Recommender
from aislepulse.plans import models
from aislepulse.plans.context import HOLDOUT_FROM, RUN_DATE
from aislepulse.rules import EVENT_WEIGHTS
from aislepulse.sources import tables
from tests.support import (
    assert_same_rows,
    event,
    create_events_df,
    create_df,
    collect_sorted_rows,
    run_sql,
)


def select(data_dir, columns, condition="user_id <> '' AND event_time NOTNULL"):
    table = run_sql(data_dir, f"SELECT {columns} FROM lake_events WHERE {condition}")
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_interacted_products(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    columns = f"DISTINCT user_id, product_id, event_time < '{HOLDOUT_FROM}'"
    for user, product, is_train in select(data_dir, columns):
        if product:
            (train if is_train else holdout)[user].add(product)
    return train, holdout


def validate_recommendations(recs_df, train):
    """Assert that the recommendations are well-formed and return each user's product set."""
    catalog = set().union(*train.values())
    recs_by_user = defaultdict(list)
    for user, *rec in collect_sorted_rows(recs_df):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() == {
        user for user, seen in train.items() if seen != catalog
    }
    for user, recs in recs_by_user.items():
        positions, products, affinities = zip(*recs, strict=True)
        assert positions == tuple(range(1, min(5, len(catalog) - len(train[user])) + 1))
        assert len((set(products) & catalog) - train[user]) == len(recs)
        assert list(affinities) == sorted(affinities, reverse=True)
    return {
        user: {product for _, product, _ in recs} for user, recs in recs_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sample_dir, caplog):
    train, holdout = get_interacted_products(sample_dir)
    with caplog.at_level("INFO", "aislepulse"):
        recs = validate_recommendations(
            models.learn_product_recommendations(spark, sample_dir), train
        )

    user_counts = Counter(product for seen in train.values() for product in seen)
    ranking = sorted(
        user_counts, key=lambda product: (user_counts[product], product), reverse=True
    )
    relevant = {
        user: holdout[user] - train[user]
        for user in recs
        if holdout[user] - train[user]
    }
    hits = sum(bool(relevant[user] & recs[user]) for user in relevant)
    popular = {
        user: [item for item in ranking if item not in train[user]][:5]
        for user in relevant
    }
    baseline_hits = sum(
        not relevant[user].isdisjoint(popular[user]) for user in relevant
    )
    assert hits >= 1.1 * baseline_hits
    assert (
        f"test_users={len(relevant)}, hits={hits}, popularity_hits={baseline_hits}"
        in caplog.text
    )


def test_recommendations_are_complete_and_ignore_holdout_events(spark, awkward_dir):
    recs_df = models.learn_product_recommendations(spark, awkward_dir)
    validate_recommendations(recs_df, get_interacted_products(awkward_dir)[0])
    train_df = tables.lake_events(spark, awkward_dir).where(
        col("event_time") < HOLDOUT_FROM
    )
    assert collect_sorted_rows(
        Recommender(train_df.repartition(3)).recommend()
    ) == collect_sorted_rows(recs_df)


def test_propensity_separates_buyers_and_is_calibrated(spark, sample_dir):
    predictions_df = models.learn_purchase_propensity(spark, sample_dir)
    _, probabilities, labels = map(
        np.array, zip(*collect_sorted_rows(predictions_df), strict=True)
    )
    auc = (
        np.sign(np.subtract.outer(probabilities[labels], probabilities[~labels])).mean()
        + 1
    ) / 2
    assert auc >= 0.68
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)
    assert propensity.evaluate(predictions_df).auc == pytest.approx(auc, abs=0.005)


def test_saved_propensity_model_has_no_holdout_leakage(spark, awkward_dir, tmp_path):
    predictions_df = models.learn_purchase_propensity(
        spark, awkward_dir, out_dir=str(tmp_path)
    )
    train_df = tables.lake_events(spark, awkward_dir).where(
        col("event_time") < HOLDOUT_FROM
    )
    model = propensity.load(spark, str(tmp_path / "propensity"))

    assert model == pytest.approx(propensity.train(train_df, HOLDOUT_FROM))
    rescored_df = propensity.predict(model, train_df, HOLDOUT_FROM)
    assert_same_rows(
        collect_sorted_rows(rescored_df.drop("bought")),
        collect_sorted_rows(predictions_df.drop("bought")),
    )

    rows = select(awkward_dir, "user_id, event_time::DATE, event_type")
    start = HOLDOUT_FROM.date()
    week = date_range(start, start + 6 * DAY)
    buyers = {
        user
        for user, day, event_type in rows
        if event_type == "purchase" and day in week
    }
    expected = {user: user in buyers for user, day, _ in rows if day < start}
    assert dict(collect_sorted_rows(predictions_df.drop("probability"))) == expected


@pytest.mark.parametrize("tables_fixture", ["awkward_dir", "sample_dir"])
def test_segments_explain_user_profile_variance(
    spark, request, tables_fixture, tmp_path
):
    data_dir = request.getfixturevalue(tables_fixture)
    result_df = models.learn_user_segments(spark, data_dir, str(tmp_path))
    users = result_df.toArrow().to_pandas().set_index("user_id").sort_index()
    events = run_sql(data_dir, "FROM lake_events WHERE user_id <> ''").to_pandas()
    scores = events.pivot_table(
        "event_weight", "user_id", "category_code", "sum", 0
    ).clip(lower=0)
    profiles = scores.div(scores.sum(axis=1), axis=0).dropna()
    centroids = profiles.groupby(users.segment).mean()
    distances = ((profiles - centroids.loc[users.segment].to_numpy()) ** 2).sum(axis=1)

    assert users.main_category.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert set(users.segment) <= set(range(8))
    assert users.distance.to_dict() == pytest.approx(distances.to_dict())
    assert distances.sum() <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    saved_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "segment_profiles"))
    )
    expected = {key: share for key, share in centroids.stack().items() if share}
    assert {row[:2]: row[2] for row in saved_rows} == pytest.approx(expected)


def test_segments_separate_users_by_rare_categories(spark):
    rows = [
        event(None, user=str(user), category=category, weight=weight)
        for user in range(200)
        for category, weight in [
            (f"rare{user % 8}", 64),
            *((f"common{n}", 1) for n in range(64)),
        ]
    ]
    users_df = segments.segment_users(create_events_df(spark, rows)).users
    num_segments, inertia = users_df.agg(
        count_distinct("segment"), F.sum("distance")
    ).first()
    assert (num_segments, inertia) == (8, pytest.approx(0, abs=1e-9))


def test_old_purchase_still_affects_propensity(spark):
    model = {"intercept": 0.0, **dict.fromkeys(propensity.FEATURES, 0.5)}
    rows = [
        event(HOLDOUT_FROM - 18 * DAY, event_type, user=event_type)
        for event_type in ("purchase", "view")
    ]
    buyer, viewer = collect_sorted_rows(
        propensity.predict(model, create_events_df(spark, rows), HOLDOUT_FROM)
    )
    assert buyer[1] > viewer[1]


def test_decay_factors_match_ridge_regression_solution(spark, awkward_dir):
    daily_scores = defaultdict(Counter)
    columns = "category_code, user_id, event_time::DATE, event_weight"
    for category, user, day, weight in select(awkward_dir, columns):
        daily_scores[category, user][day] += weight
    examples = defaultdict(list)
    for (category, _), scores in daily_scores.items():
        for target_day in date_range(date(2024, 2, 11), RUN_DATE):
            if any(target_day - lag * DAY in scores for lag in (1, 2, 3)):
                examples[category].append(
                    [scores[target_day - lag * DAY] for lag in range(4)]
                )

    expected = []
    for category, rows in sorted(examples.items()):
        targets = np.array(rows)[:, 0]
        features = np.array(rows)[:, 1:]
        factors = np.linalg.solve(
            features.T @ features + np.eye(3), features.T @ targets
        )
        expected.append((category, len(rows), *factors.tolist()))
    assert_same_rows(
        collect_sorted_rows(models.learn_decay_factors(spark, awkward_dir)), expected
    )


def test_event_weights_minimize_regularized_log_loss(spark, awkward_dir):
    daily_types = defaultdict(set)
    columns = "user_id, category_code, event_time::DATE, event_type"
    for *key, event_type in select(awkward_dir, columns):
        daily_types[tuple(key)].add(event_type)
    features, labels = [], []
    for (*pair, day), event_types in daily_types.items():
        if day <= date(2024, 2, 28):
            future_types = [
                daily_types.get((*pair, day + lead * DAY), ()) for lead in (1, 2, 3)
            ]
            features.append(
                [*(int(event_type in event_types) for event_type in EVENT_WEIGHTS), 1]
            )
            labels.append(any("purchase" in types for types in future_types))
    features = np.array(features)

    fitted = {
        row[0]: row[1:]
        for row in collect_sorted_rows(models.learn_event_weights(spark, awkward_dir))
    }
    coefficients, counts = np.array(
        [fitted[term] for term in (*EVENT_WEIGHTS, "intercept")]
    ).T

    residuals = 1 / (1 + np.exp(-features @ coefficients)) - labels
    gradient = features.T @ residuals + coefficients * [1, 1, 1, 1, 0]
    assert gradient == pytest.approx(np.zeros(5), abs=1e-8)
    assert list(counts) == list(features.sum(axis=0))


def test_event_weights_are_null_without_purchases(spark, awkward_dir):
    events_df = tables.lake_events(spark, awkward_dir).where("event_type = 'view'")
    weights_df = calibration.fit_event_weights(events_df, RUN_DATE)
    assert collect_sorted_rows(weights_df.select("coefficient")) == [(None,)] * 5


def test_forecast_beats_previous_day_and_zero_baselines(spark, sample_dir):
    forecasts_df = models.learn_product_forecast(spark, sample_dir)
    predicted, actual, previous = np.array(
        [row[2:] for row in collect_sorted_rows(forecasts_df)]
    ).T
    rmses = [
        np.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, previous, 0)
    ]
    assert rmses[0] < min(rmses[1:])
    assert forecast.evaluate(forecasts_df) == pytest.approx(rmses)


def test_forecast_is_robust_to_one_dominant_product(spark, sample_dir):
    days = date_range(RUN_DATE - 9 * DAY, RUN_DATE)
    volumes = [900, 800, 700, 600, 500, 400, 300, 300, 1_500, 1_500]
    outlier_events = [
        event(utc_midnight(day), product="hit")
        for day, volume in zip(days, volumes, strict=True)
        for _ in range(volume)
    ]
    events_df = tables.lake_events(spark, sample_dir).union(
        create_events_df(spark, outlier_events)
    )
    report = forecast.evaluate(forecast.forecast_scores(events_df, RUN_DATE))
    assert report.forecast_error < min(report.previous_day_error, report.zero_error)


@pytest.mark.parametrize("dominance", [1, 500], ids=["even", "one product has a third"])
def test_forecast_beats_baselines_on_high_volume_products(spark, dominance):
    rng = np.random.default_rng(0)
    means = rng.uniform(330, 400, 1_000) * ([dominance] + [1] * 999)
    volumes = [
        (utc_midnight(day), "toys", str(product), int(volume))
        for day in date_range(RUN_DATE - 7 * DAY, RUN_DATE)
        for product, volume in enumerate(rng.poisson(means))
    ]
    schema = "event_time timestamp, category_code string, product_id string, volume int"
    exploded_weights = explode(array_repeat(lit(1), "volume"))
    events_df = create_df(spark, volumes, schema).withColumn(
        "event_weight", exploded_weights
    )
    report = forecast.evaluate(forecast.forecast_scores(events_df, RUN_DATE))
    assert report.forecast_error < 0.95 * min(
        report.previous_day_error, report.zero_error
    )


def test_forecast_covers_known_products_and_ignores_target_day_events(
    spark, awkward_dir
):
    daily_scores = defaultdict(Counter)
    columns = "category_code, product_id, event_time::DATE, event_weight"
    is_valid = "product_id <> '' AND event_time NOTNULL"
    for *key, day, weight in select(awkward_dir, columns, is_valid):
        daily_scores[tuple(key)][day] += weight
    forecasts = collect_sorted_rows(models.learn_product_forecast(spark, awkward_dir))
    assert {row[:2]: row[3:] for row in forecasts} == {
        key: (scores[RUN_DATE], scores[RUN_DATE - DAY])
        for key, scores in daily_scores.items()
        if min(scores) < RUN_DATE
    }

    train_df = tables.lake_events(spark, awkward_dir).where(
        col("event_time") < utc_midnight(RUN_DATE)
    )
    train_only_forecasts = collect_sorted_rows(
        forecast.forecast_scores(train_df, RUN_DATE)
    )
    assert_same_rows(
        [row[:3] for row in train_only_forecasts], [row[:3] for row in forecasts]
    )


def test_embeddings_predict_next_viewed_product(spark, sample_dir):
    train_df = tables.lake_events(spark, sample_dir).where(
        col("event_time") < HOLDOUT_FROM
    )
    embeddings = dict(collect_sorted_rows(vectors.fit_product_vectors(train_df)))
    matrix = np.array(list(embeddings.values()))
    transitions = select(
        sample_dir,
        "product_id, lead(product_id) OVER (PARTITION BY user_session ORDER BY event_time)",
        f"event_type = 'view' AND user_session <> '' AND event_time >= '{HOLDOUT_FROM}'",
    )
    # Fraction of products less similar than the one viewed next; the random baseline is 0.5.
    percentile_ranks = [
        np.mean(
            matrix @ embeddings[source] < np.dot(embeddings[source], embeddings[target])
        )
        for source, target in transitions
        if source != target and source in embeddings and target in embeddings
    ]
    assert np.mean(percentile_ranks) > 0.7


def test_viewed_products_have_unit_vectors_for_nearest_neighbor_search(
    spark, awkward_dir
):
    embeddings_df = models.learn_product_vectors(spark, awkward_dir)
    embeddings = dict(collect_sorted_rows(embeddings_df))
    is_view = "event_type = 'view' AND user_session <> '' AND event_time NOTNULL"
    viewed = {
        product for (product,) in select(awkward_dir, "product_id", is_view) if product
    }
    assert embeddings.keys() == viewed
    assert np.linalg.norm(list(embeddings.values()), axis=1) == pytest.approx(1)

    expected = sorted(
        viewed - {"9"}, key=lambda other: -np.dot(embeddings["9"], embeddings[other])
    )
    nearest = vectors.find_nearest_products(embeddings_df, "9").collect()
    assert [row.product_id for row in nearest] == expected[:5]
