"""Calibrate the hand-tuned decay factors and event weights against observed user behavior."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    unix_date,
    when,
)

from aislepulse.functions.events import event_day, has_event_time, is_event_type
from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import DAY, in_date_range
from aislepulse.operators.relational import create_small_dataframe
from aislepulse.operators.scores import compute_daily_totals
from aislepulse.rules import DECAY_FACTORS, EVENT_WEIGHTS

_MAX_NEWTON_STEPS = 200


def fit_decay_factors(
    events: DataFrame, start_date: date, end_date: date, penalty: float = 1.0
) -> DataFrame:
    """Fit per-category decay factors that predict a user's daily score from lagged scores.

    Runs a ridge regression over the target days `start_date` to `end_date`, inclusive. The normal
    equations are sums, so a category of any size aggregates to one row, which is solved in Spark.
    """
    lags = range(1, len(DECAY_FACTORS) + 1)
    valid_events = events.where(
        all_non_empty("user_id")
        & in_date_range("event_time", start_date - len(lags) * DAY, end_date)
    )
    lagged_scores = [
        F.sum(when(col("age") == lag, col("score")).otherwise(0.0)).alias(f"x{lag}")
        for lag in (0, *lags)
    ]
    examples = (
        compute_daily_totals(valid_events, "user_id", "category_code")
        .repartition("user_id", "category_code")
        .withColumn("age", explode(lit([0, *lags])))
        .groupBy(
            "user_id", "category_code", date_add("event_day", "age").alias("target_day")
        )
        .agg(F.max("age").alias("oldest"), *lagged_scores)
        .where(col("target_day").between(start_date, end_date) & (col("oldest") > 0))
    )
    moments = [
        (F.sum(col(f"x{i}") * col(f"x{j}")) + (penalty if i == j else 0)).alias(
            f"m{i}_{j}"
        )
        for i in lags
        for j in (0, *lags)
    ]
    equations = examples.groupBy("category_code").agg(
        count("*").alias("examples"), *moments
    )
    # Gauss-Jordan elimination; the ridge penalty makes every pivot positive.
    for pivot in lags:
        equations = equations.withColumns(
            {
                f"m{i}_{j}": _eliminate_entry(i, j, pivot)
                for i in lags
                for j in (0, *lags)
            }
        )
    factors = [col(f"m{lag}_0").alias(f"factor_{lag}") for lag in lags]
    return equations.select("category_code", "examples", *factors)


def fit_event_weights(
    events: DataFrame, end_date: date, horizon_days: int = 3
) -> DataFrame:
    """Estimate how strongly each event type predicts a same-category purchase within the horizon.

    Fits an L2-regularized logistic regression with one example per user, category and day up to
    `end_date`. The features are binary, so Spark aggregates the examples by feature pattern and
    collects at most 16 rows for the fit. Coefficients are null unless both classes are present.
    """
    event_types = list(EVENT_WEIGHTS)
    horizon_window = (
        Window.partitionBy("user_id", "category_code")
        .orderBy(unix_date("event_day"))
        .rangeBetween(1, horizon_days)
    )
    patterns = (
        events.where(has_event_time() & all_non_empty("user_id"))
        .groupBy("user_id", "category_code", event_day())
        .agg(
            *(
                F.max(when(is_event_type(name), 1).otherwise(0)).alias(name)
                for name in event_types
            )
        )
        .withColumn("bought", F.max("purchase").over(horizon_window) == 1)
        .where(col("event_day") <= end_date)
        .groupBy(*event_types)
        .agg(lit(1).alias("intercept"), count("*"), count_if("bought"))
    )
    counts = np.array(patterns.collect(), dtype=np.int64).reshape(
        -1, len(patterns.columns)
    )
    features = counts[:, :-2]
    example_counts = counts[:, -2]
    positive_counts = counts[:, -1]
    terms = [*event_types, "intercept"]
    coefficients = [None] * len(terms)
    if 0 < positive_counts.sum() < example_counts.sum():
        penalties = np.array([float(term != "intercept") for term in terms])
        coefficients = _fit_logistic(
            features, example_counts, positive_counts, penalties
        ).tolist()
    rows = zip(terms, coefficients, (example_counts @ features).tolist(), strict=True)
    schema = "term string, coefficient double, examples bigint"
    return create_small_dataframe(events.sparkSession, rows, schema)


def _eliminate_entry(row: int, column: int, pivot: int) -> Column:
    scaled = col(f"m{pivot}_{column}") / col(f"m{pivot}_{pivot}")
    return (
        scaled
        if row == pivot
        else col(f"m{row}_{column}") - col(f"m{row}_{pivot}") * scaled
    )


def _fit_logistic(
    features: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit by Newton's method, capping each step's change in log odds at 1 to limit overshoot."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (trials * probs - successes) + penalties * coefficients
        hessian = (features.T * (trials * probs * (1 - probs))) @ features + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(features @ step).max()
        coefficients -= step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-12:
            break
    return coefficients
