"""Predict the probability that a card-paying rider tips, using logistic regression on trip features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.columns import clamp
from tripstrata.models.training import (
    make_column_transformer,
    aggregate_cell_means,
    has_examples,
)
from tripstrata.operators.records import deduplicate_records
from tripstrata.reports.revenue import PAYMENT_TYPES
from tripstrata.sources.workspace import new_workspace

_CATEGORICAL_FEATURES = [
    "vendor_id",
    "ratecodeid",
    "passenger_count",
    "pickup_zone_id",
    "part_of_day",
]
_FEATURES = [*_CATEGORICAL_FEATURES, "whole_miles"]
_NUM_HASHED_FEATURES = 2**13
_MAX_MILES = 25.0

# Shrinks the coefficients of rare zones. The total penalty is fixed, so its effect fades as the training set grows.
_REGULARIZATION_RECORDS = 150


def records(trips: DataFrame) -> DataFrame:
    """Return deduplicated card payments with a fare, a recorded tip and a pickup time. Cash tips are rarely recorded."""
    card_trips = trips.where(F.col("payment_type") == PAYMENT_TYPES["card"])
    valid_trips = card_trips.where(
        "fare_amount > 0 AND tip_amount IS NOT NULL AND pickup_at IS NOT NULL"
    ).withColumns(
        {
            "tipped": F.expr("tip_amount > 0"),
            "part_of_day": F.expr("hour(pickup_at) DIV 3"),
            "whole_miles": F.floor(clamp("trip_distance", 0.0, _MAX_MILES)),
        }
    )
    return deduplicate_records(valid_trips, "pickup_at", "tipped", *_FEATURES)


def train(examples: DataFrame) -> PipelineModel:
    """Fit the tip model. Identical examples are pre-aggregated so the solver iterates over weighted rows only."""
    cells = aggregate_cell_means(
        examples,
        cells={name: name for name in _FEATURES} | {"label": "double(tipped)"},
        means={},
    )
    if not has_examples(cells):
        return PipelineModel([make_column_transformer({"tip_probability": "0.5d"})])
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    penalty = _REGULARIZATION_RECORDS / cells.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=penalty, maxIter=20, tol=1e-4
    )
    return PipelineModel(
        [
            hasher,
            _strip_training_summary(
                regression.fit(hasher.transform(cells)), cells.sparkSession
            ),
        ]
    )


def _strip_training_summary(
    fit: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession, which cannot be serialized to tasks once it has observed a write.
    """
    location = new_workspace(spark, "fit")
    fit.save(location)
    return LogisticRegressionModel.load(location)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    predictions = model.transform(df)
    if "probability" in predictions.columns:
        predictions = predictions.withColumn(
            "tip_probability", vector_to_array("probability")[1]
        )
    return predictions.select("record_id", "tipped", "tip_probability")
