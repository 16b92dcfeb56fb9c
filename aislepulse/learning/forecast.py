"""Forecast each product's next-day score."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    lit,
    sqrt,
    when,
)

from aislepulse.functions.events import event_day
from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import DAY, utc_midnight
from aislepulse.scratch import materialize

# Daily decay factors of the short-term and long-term exponential moving averages.
SMOOTHING_FACTORS = (0.5, 0.85)

# Multiple of the mean traffic at which a product's predicted change is damped by half.
TRAFFIC_SKEW_THRESHOLD = 50

_CATEGORY_PRODUCT_KEY = ("category_code", "product_id")


class ForecastReport(NamedTuple):
    """RMSE of the forecast and of the previous-day and zero baselines."""

    forecast_error: float | None
    previous_day_error: float | None
    zero_error: float | None


def forecast_scores(events: DataFrame, day: date) -> DataFrame:
    """Return the `forecast`, actual and previous score for each product seen before `day`.

    A single linear model, trained on all earlier days, predicts the change from the previous score
    using smoothed scores and event counts. Score variance grows with a product's traffic, so
    examples are inverse-variance weighted. Extremely high-traffic products lie far outside the
    training distribution, so their features, and hence the predicted change, are smoothly damped.
    Traffic is normalized by the shop's mean, which makes the model independent of shop size.
    """
    examples = materialize(_build_examples(events, day))
    traffic = col("daily_events")
    previous_score = col("previous_score")
    (mean_traffic,) = examples.agg(avg(traffic)).first()
    relative_traffic = traffic / (mean_traffic or 1)
    examples = examples.withColumns(
        {
            "features": _build_features(relative_traffic),
            "change": col("actual_score") - previous_score,
            "precision": 1 / (1 + relative_traffic),
        }
    )
    train_df, target_df = (
        examples.where(condition)
        for condition in (examples.day < day, examples.day == day)
    )
    if train_df.where(col("change") != 0).isEmpty():
        forecasts = target_df.withColumn("prediction", lit(0.0))
    else:
        estimator = GeneralizedLinearRegression(
            labelCol="change", weightCol="precision", regParam=1e-4, fitIntercept=False
        )
        forecasts = estimator.fit(train_df).transform(target_df)
    forecast = (previous_score + col("prediction")).alias("forecast")
    return forecasts.select(
        *_CATEGORY_PRODUCT_KEY, forecast, "actual_score", "previous_score"
    )


def evaluate(forecasts: DataFrame) -> ForecastReport:
    """Compute the RMSE of the forecasts and of two naive baselines."""
    predictions = (col("forecast"), col("previous_score"), lit(0))
    errors = [sqrt(avg(F.pow(pred - col("actual_score"), 2))) for pred in predictions]
    return ForecastReport(*forecasts.agg(*errors).first())


def _build_features(relative_traffic: Column) -> Column:
    """Build moving-average differences and levels; levels carry less signal as traffic grows."""
    short_score, long_score, short_events, long_events = (
        col("averages")[i] for i in range(4)
    )
    previous_score = col("previous_score")
    deltas = [
        short_score - previous_score,
        long_score - previous_score,
        short_events - long_events,
    ]
    levels = [
        level / (1 + relative_traffic) for level in (long_score, long_events, lit(1))
    ]
    damping = 1 / (1 + (relative_traffic / TRAFFIC_SKEW_THRESHOLD) ** 2)
    return array_to_vector(array(*(feature * damping for feature in deltas + levels)))


def _build_examples(events: DataFrame, end_date: date) -> DataFrame:
    """Compute moving `averages` and scores per day up to `end_date` for products seen earlier."""
    daily_totals = materialize(
        events.where(
            all_non_empty("product_id")
            & (col("event_time") < utc_midnight(end_date + DAY))
        )
        .groupBy(*_CATEGORY_PRODUCT_KEY, event_day())
        .agg(F.sum("event_weight").alias("score"), count("*").alias("events"))
    )
    days = sorted(
        {
            end_date,
            *(day for (day,) in daily_totals.select("event_day").distinct().collect()),
        }
    )
    age = datediff("day", "event_day")
    history_days = datediff("day", lit(days[0]))
    # Normalize the weights to sum to 1 over the shop's available history.
    weights = [
        (1 - decay) * F.pow(decay, age - 1) / (1 - F.pow(decay, history_days))
        for decay in SMOOTHING_FACTORS
    ]
    averages = [
        F.sum(when(age > 0, col(metric) * weight))
        for metric in ("score", "events")
        for weight in weights
    ]
    return (
        daily_totals.repartition(*_CATEGORY_PRODUCT_KEY)
        .withColumn("day", explode(lit(days)))
        .where((age >= 0) & (history_days > 0))
        .groupBy(*_CATEGORY_PRODUCT_KEY, "day")
        .agg(
            array(*averages).alias("averages"),
            averages[-1].alias("daily_events"),
            F.sum(when(age == 0, col("score")).otherwise(0)).alias("actual_score"),
            F.sum(when(age == 1, col("score")).otherwise(0)).alias("previous_score"),
        )
        .where(col("daily_events").isNotNull())
    )
