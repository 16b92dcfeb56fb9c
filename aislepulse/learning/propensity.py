"""Predict each user's probability of making a purchase in the next week."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log1p,
    signum,
    unix_seconds,
    when,
    zeroifnull,
)

from aislepulse.functions.events import is_event_type
from aislepulse.functions.text import all_non_empty
from aislepulse.functions.times import DAY
from aislepulse.operators.relational import create_small_dataframe
from aislepulse.scratch import checkpoint
from aislepulse.storage.table import save_table

HORIZON = timedelta(days=7)

# Daily exponential decay factor for past activity. The lookback is unbounded.
DECAY_FACTOR = 0.9
FEATURES = ("events", "carts", "purchases", "active_days", "buying_days", "idle_days")

# Logistic regression coefficients by term: 'intercept' and each log1p-transformed feature.
Model = dict[str, float]


class PropensityReport(NamedTuple):
    """Evaluation metrics for the predictions. `auc` is None unless both classes are present."""

    users: int
    buyers: int
    expected_buyers: float
    auc: float | None


def train(events: DataFrame, cutoff: datetime) -> Model:
    """Train a model with labels from the week before `cutoff` and features from earlier events."""
    features = array_to_vector(array(*map(log1p, FEATURES))).alias("features")
    examples = _build_examples(events, cutoff - HORIZON).select(
        features, col("bought").cast("double")
    )
    # Add one all-zero example per class so the coefficients stay finite when there is no history.
    prior = events.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), len(FEATURES))), col("id").cast("double")
    )
    estimator = LogisticRegression(
        labelCol="bought", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = estimator.fit(checkpoint(examples.union(prior)))
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return {"intercept": model.intercept, **dict(weights)}


def save(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model as a table of terms and weights, overwriting any existing model."""
    save_table(
        create_small_dataframe(
            spark, model.items(), "term string, weight double"
        ).coalesce(1),
        path,
    )


def load(spark: SparkSession, path: str) -> Model:
    """Load the model saved at `path`."""
    return dict(spark.read.parquet(path).collect())


def predict(model: Model, events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the purchase `probability` and `bought` label for each user seen before `cutoff`."""
    margin = sum(log1p(name) * model[name] for name in FEATURES) + model["intercept"]
    probability = (1 / (1 + exp(-margin))).alias("probability")
    return _build_examples(events, cutoff).select("user_id", probability, "bought")


def evaluate(predictions: DataFrame) -> PropensityReport:
    """Measure the predictions' calibration and their area under the ROC curve."""
    num_users, num_buyers, expected_buyers = predictions.agg(
        count("*"), count_if("bought"), zeroifnull(F.sum("probability"))
    ).first()
    auc = None
    if 0 < num_buyers < num_users:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(
            predictions.withColumn("label", col("bought").cast("double"))
        )
    return PropensityReport(num_users, num_buyers, expected_buyers, auc)


def _build_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features as of `cutoff` and a next-week `bought` label for each user seen before it."""
    age_days = floor(
        (cutoff.timestamp() - unix_seconds("event_time")) / DAY.total_seconds()
    )
    daily_activity = (
        events.where(all_non_empty("user_id") & (col("event_time") < cutoff + HORIZON))
        .groupBy("user_id", when(col("event_time") < cutoff, age_days).alias("age"))
        .agg(
            count("*").alias("events"),
            count_if(is_event_type("cart")).alias("carts"),
            count_if(is_event_type("purchase")).alias("purchases"),
        )
        .withColumns({"active_days": lit(1), "buying_days": signum("purchases")})
    )
    decayed_sums = [
        F.sum(col(name) * F.pow(DECAY_FACTOR, "age")).alias(name)
        for name in FEATURES[:-1]
    ]
    bought = bool_or(col("age").isNull() & (col("purchases") > 0))
    return (
        daily_activity.groupBy("user_id")
        .agg(*decayed_sums, F.min("age").alias("idle_days"), bought.alias("bought"))
        .where(col("idle_days").isNotNull())
    )
