"""Predict the probability of a launch failing due to insufficient capacity, based on historical launches."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from fleetmeter.functions.periods import as_utc
from fleetmeter.plans.capacity import PLACEMENT_KEYS
from fleetmeter.workspace import MaterializedResult, checkpoint, materialize

# Combining coarse and fine-grained features lets the model generalize to rare or unseen instance types and zones.
_FEATURE_EXPRESSIONS = {
    "in_region": "region",
    "in_zone": "coalesce(availability_zone, 'any')",
    "family": "substring_index(instance_type, '.', 1)",
    "generation": "regexp_extract(instance_type, '^[^.0-9]*([0-9]*)', 1)",
    "size": "substring_index(instance_type, '.', -1)",
    "doublings": "log2(1 + double('0' || regexp_extract(instance_type, '([0-9]{1,4})xl', 1)))",
}
NUM_HASHED_FEATURES = 2**14

# Prior variance of each feature's effect on the log-odds. Regularization weakens as the training set grows.
PRIOR_VARIANCE = 0.15
MIN_RISK = 1e-6


def score_attempts(attempts: DataFrame, train_until: datetime) -> DataFrame:
    """Fit a logistic regression on the attempts before `train_until` and predict `risk` for the rest."""
    attempts = checkpoint(attempts)
    is_training = col("event_time") < as_utc(train_until)
    # Train on one weighted row per placement and outcome, so the row count does not grow with the number of attempts.
    outcome_counts = (
        attempts.filter(is_training)
        .groupBy(*PLACEMENT_KEYS, "failed")
        .agg(expr("count(*) AS weight"))
    )
    training_data = materialize(
        outcome_counts,
        attempts=expr("coalesce(sum(weight), 0)"),
        failures=expr("coalesce(sum(if(failed, weight, 0)), 0)"),
    )
    scored = _with_risk(attempts.filter(~is_training), training_data)
    clipped_risk = least(greatest("risk", lit(MIN_RISK)), lit(1 - MIN_RISK))
    return scored.select(
        "event_id", "instance_type", "failed", clipped_risk.alias("risk")
    )


def _with_risk(attempts: DataFrame, training_data: MaterializedResult) -> DataFrame:
    attempt_count = training_data.measures["attempts"]
    failure_count = training_data.measures["failures"]
    if failure_count in (0, attempt_count):
        # A model needs both classes to distinguish placements, so fall back to the Laplace-smoothed failure rate.
        return attempts.withColumn(
            "risk", lit((failure_count + 1) / (attempt_count + 2))
        )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (PRIOR_VARIANCE * attempt_count),
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(
        _with_features(training_data.frame).withColumn("label", expr("double(failed)"))
    )
    return model.transform(_with_features(attempts)).withColumn(
        "risk", vector_to_array(col("probability"))[1]
    )


def _with_features(placements: DataFrame) -> DataFrame:
    features = placements.withColumns(
        {name: expr(expression) for name, expression in _FEATURE_EXPRESSIONS.items()}
    )
    return FeatureHasher(
        inputCols=list(_FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    ).transform(features)
