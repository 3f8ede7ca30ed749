"""Compute an anomaly score for every trip record.

The fare, duration and distance models are trained on plausible records to predict each quantity from the others.
A record's three residuals, and the distance of its endpoints from the city centre, are converted to robust
z-scores. These use the median and interquartile range, so outliers do not inflate the scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import clamp, is_finite
from tripstrata.functions.geometry import straight_miles
from tripstrata.models import distance, duration, fare
from tripstrata.models.training import COORDINATE_COLUMNS, apply_model
from tripstrata.operators.records import deduplicate_records
from tripstrata.session import WIDE_EXPRESSION_SETTINGS, session_settings
from tripstrata.sources.workspace import materialize

ANOMALY_THRESHOLD = 6.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Residuals are approximately log ratios. Allow a spread of at least 15%, even where meters are more precise.
_MIN_SCALE = 0.15
_MAX_RESIDUAL = 50.0


def score_trips(trips: DataFrame) -> DataFrame:
    """Return fare, duration, distance and position scores per record, and their Euclidean norm as ``score``.

    ``is_unusual`` flags records for review, and ``reason`` names their highest-scoring component. A component
    with missing inputs is null and does not contribute to ``score``.
    """
    input_cols = [
        "pickup_at",
        "ratecodeid",
        "fare_amount",
        "trip_distance",
        "duration_seconds",
        "straight_miles",
    ]
    records = materialize(
        deduplicate_records(
            distance.with_distance_features(trips), *input_cols, *COORDINATE_COLUMNS
        ),
        "records",
    )
    with session_settings(trips.sparkSession, WIDE_EXPRESSION_SETTINGS):
        residuals = materialize(_compute_residuals(records), "gaps")
    components = residuals.columns[1:]

    quartiles = residuals.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in components)
    ).first()
    scores = {
        name: _robust_z_score(name, *(values or (0, 0, 0)))
        for name, values in zip(components, quartiles, strict=True)
    }
    score_exprs = [f"coalesce({name}_score, 0)" for name in components]
    score_structs = ", ".join(
        f"struct({score} AS score, '{name}' AS part)"
        for name, score in zip(components, score_exprs, strict=True)
    )
    return (
        residuals.select(
            "record_id",
            *(score.alias(f"{name}_score") for name, score in scores.items()),
        )
        .withColumn(
            "score",
            F.expr(f"sqrt({' + '.join(f'pow({score}, 2)' for score in score_exprs)})"),
        )
        .withColumn("is_unusual", F.col("score") >= ANOMALY_THRESHOLD)
        .withColumn(
            "reason", F.expr(f"if(is_unusual, greatest({score_structs}).part, NULL)")
        )
        .select(
            "record_id",
            "score",
            "is_unusual",
            "reason",
            *(f"{name}_score" for name in components),
        )
    )


def _compute_residuals(records: DataFrame) -> DataFrame:
    predictions = records
    for model, output_col in (
        (fare, "predicted_fare"),
        (duration, "predicted_seconds"),
        (distance, "estimated_distance"),
    ):
        predictions = apply_model(
            model.train(records.where(model.is_example())), predictions, output_col
        )
    centre = records.agg(
        *(F.percentile_approx(name, 0.5, 1000) for name in COORDINATE_COLUMNS[:2])
    ).first()

    def miles_from_centre(endpoint: str) -> Column:
        miles = straight_miles(
            F.lit(centre[0]),
            F.lit(centre[1]),
            F.col(f"{endpoint}_longitude"),
            F.col(f"{endpoint}_latitude"),
        )
        return F.when(is_finite(miles), miles)

    def residual(actual: str, predicted: str, required: str) -> Column:
        # Unlike log, asinh is defined for the zero and negative values that meters produce.
        difference = clamp(
            F.expr(f"asinh({actual}) - asinh({predicted})"),
            -_MAX_RESIDUAL,
            _MAX_RESIDUAL,
        )
        return F.when(
            F.expr(f"{actual} IS NOT NULL AND {required} IS NOT NULL"), difference
        )

    residuals = {
        "fare": residual(
            "fare_amount", "predicted_fare", required="trip_distance + duration_seconds"
        ),
        "duration": residual(
            "duration_seconds / 60", "predicted_seconds / 60", required="trip_distance"
        ),
        "distance": residual(
            "trip_distance",
            "estimated_distance",
            required="coalesce(straight_miles, duration_seconds)",
        ),
        "position": F.asinh(
            F.greatest(miles_from_centre("pickup"), miles_from_centre("dropoff"))
        ),
    }
    return predictions.select(
        "record_id", *(value.alias(name) for name, value in residuals.items())
    )


def _robust_z_score(component: str, q1: float, median: float, q3: float) -> Column:
    z_score = (F.col(component) - median) / max((q3 - q1) / _NORMAL_IQR, _MIN_SCALE)
    # The position score is one-sided: being closer to the centre than usual is not an anomaly.
    return (
        F.when(z_score < 0, 0.0).otherwise(z_score)
        if component == "position"
        else F.abs(z_score)
    )
