"""Queries that train models and log evaluation metrics on holdout events."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislepulse.functions.times import DAY
from aislepulse.learning import calibration, forecast, propensity, segments, vectors
from aislepulse.learning.recommendations import Recommender
from aislepulse.plans.context import (
    HOLDOUT_FROM,
    RUN_DATE,
    resolve_output_path,
    save_and_reload,
)
from aislepulse.sources import tables

log = logging.getLogger(__name__)


def learn_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_FROM,
    out_dir: str | None = None,
    neighbors: int = 10,
) -> DataFrame:
    """Recommend five previously unseen products to each user."""
    events = tables.lake_events(spark, data_dir)
    is_training = col("event_time") < cutoff
    recommender = Recommender(
        events.where(is_training), neighbors_per_product=neighbors
    )
    recommendations = save_and_reload(
        recommender.recommend(), "recommendations", out_dir
    )
    log.info(
        "recommendations: %s",
        recommender.evaluate(recommendations, events.where(~is_training)),
    )
    return recommendations


def learn_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each user's purchase probability for the next week, and save the model."""
    events = tables.lake_events(spark, data_dir)
    model_path = resolve_output_path(spark, "propensity", out_dir)
    propensity.save(spark, propensity.train(events, cutoff), model_path)
    model = propensity.load(spark, model_path)
    predictions = save_and_reload(
        propensity.predict(model, events, cutoff), "purchase_chances", out_dir
    )
    log.info("purchase propensity: %s", propensity.evaluate(predictions))
    return predictions


def learn_user_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by category mix, and save the mean profiles."""
    segmentation = segments.segment_users(tables.lake_events(spark, data_dir))
    save_and_reload(segmentation.mean_profiles, "segment_profiles", out_dir)
    return segmentation.users


def learn_decay_factors(
    spark: SparkSession, data_dir: str, last: date = RUN_DATE, days: int = 21
) -> DataFrame:
    """Fit per-category decay factors that best predict user scores over the last `days` days."""
    events = tables.lake_events(spark, data_dir)
    return calibration.fit_decay_factors(events, last - (days - 1) * DAY, last)


def learn_event_weights(
    spark: SparkSession, data_dir: str, last: date = RUN_DATE - 3 * DAY
) -> DataFrame:
    """Fit event type weights that predict a same-category purchase within three days."""
    return calibration.fit_event_weights(tables.lake_events(spark, data_dir), last)


def learn_product_forecast(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Forecast each product's score for the given day from the preceding days."""
    forecasts = forecast.forecast_scores(tables.lake_events(spark, data_dir), day)
    log.info("product forecast: %s", forecast.evaluate(forecasts))
    return forecasts


def learn_product_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train product embeddings on session view sequences, and save them."""
    embeddings = vectors.fit_product_vectors(tables.lake_events(spark, data_dir))
    return save_and_reload(embeddings, "product_vectors", out_dir)
