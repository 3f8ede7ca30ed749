"""Trip duration prediction from distance and hour of the week, with an upper bound.

Traffic has a multiplicative effect on duration, so the model is linear in log duration. The median and 90th
percentile of the training residuals give the point estimate and the upper bound.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_positive_at_most
from tripstrata.functions.trips import (
    MAX_TRIP_MILES,
    MAX_TRIP_SECONDS,
    duration_seconds,
)
from tripstrata.models.training import (
    make_column_transformer,
    aggregate_cell_means,
    fit_linear,
)
from tripstrata.operators.records import deduplicate_records

UPPER_COVERAGE = 0.9

# Model features. A near-zero distance (token_distance) indicates a meter failure rather than a short trip.
_FEATURES = {
    "log_miles": f"ln(least(greatest(trip_distance, 0), {MAX_TRIP_MILES}) + 0.25)",
    "token_distance": "trip_distance < 0.05",
    "weekend": "weekday(to_date(pickup_at)) >= 5",
    "half_hour": "hour(pickup_at) * 2 + minute(pickup_at) DIV 30",
}
_REGRESSION_TERMS = (
    "log_miles",
    "log_miles * log_miles",
    "token_distance",
    "weekend",
    # Fourier terms for daily traffic seasonality: four harmonics each for weekdays and weekends.
    *(
        f"if({day_condition}, {trig_func}({harmonic} * half_hour * pi() / 24), 0)"
        for day_condition in ("NOT weekend", "weekend")
        for trig_func in ("sin", "cos")
        for harmonic in (1, 2, 3, 5)
    ),
)


def is_example() -> Column:
    return is_positive_at_most("trip_distance", MAX_TRIP_MILES) & is_positive_at_most(
        "duration_seconds", MAX_TRIP_SECONDS
    )


def records(trips: DataFrame) -> DataFrame:
    """Return deduplicated records with a plausible distance and duration."""
    valid_df = trips.withColumn("duration_seconds", duration_seconds()).where(
        is_example()
    )
    return deduplicate_records(
        valid_df, "pickup_at", "trip_distance", "duration_seconds"
    )


def train(examples: DataFrame) -> PipelineModel:
    feature_transformer = make_column_transformer(_FEATURES)
    # Also bin by duration (5% wide bins) so that the cells preserve the spread of the residuals, not just the mean.
    cells = aggregate_cell_means(
        feature_transformer.transform(examples),
        cells={name: name for name in _FEATURES if name != "log_miles"}
        | {
            "length": "round(log_miles * 8)",
            "duration": "round(ln(duration_seconds) * 20)",
        },
        means={"log_miles": "log_miles", "label": "ln(duration_seconds)"},
    )
    linear_model = fit_linear(cells, _REGRESSION_TERMS, fallback=math.log(600))
    residual_percentiles = F.percentile(
        F.expr("round(label - prediction, 2)"), [0.5, UPPER_COVERAGE], F.col("weight")
    )
    median_residual, upper_residual = linear_model.transform(cells).agg(
        residual_percentiles
    ).first()[0] or (0.0, 1.0)

    def to_seconds_sql(residual: float) -> str:
        return f"least(greatest(exp(prediction + double({residual})), 1d), {MAX_TRIP_SECONDS}d)"

    return PipelineModel(
        [
            feature_transformer,
            linear_model,
            make_column_transformer(
                {
                    "predicted_seconds": to_seconds_sql(median_residual),
                    "upper_seconds": to_seconds_sql(upper_residual),
                }
            ),
        ]
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        "record_id", "duration_seconds", "predicted_seconds", "upper_seconds"
    )
