"""Imputation of missing trip distances from coordinates and timestamps."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_positive_at_most
from tripstrata.functions.geometry import has_position, straight_miles
from tripstrata.functions.trips import (
    MAX_TRIP_MILES,
    MAX_TRIP_SECONDS,
    duration_seconds,
)
from tripstrata.models.training import (
    COORDINATE_COLUMNS,
    make_column_transformer,
    aggregate_cell_means,
    fit_linear,
)
from tripstrata.operators.records import deduplicate_records

MIN_MILES = 0.05

_DURATION_MINUTES_SQL = f"if(duration_seconds > 0 AND duration_seconds <= {MAX_TRIP_SECONDS}, duration_seconds / 60, NULL)"

# Straight-line distance is the main predictor. Duration is the fallback for missing or implausible coordinates.
_REGRESSION_TERMS = (
    "straight_miles",
    "sqrt(straight_miles)",
    "straight_miles IS NULL",
    f"if(straight_miles IS NULL, {_DURATION_MINUTES_SQL} IS NULL, NULL)",
    f"if(straight_miles IS NULL, {_DURATION_MINUTES_SQL}, NULL)",
)


def is_example() -> Column:
    """True if the metered distance is plausible."""
    return F.coalesce(
        is_positive_at_most("trip_distance", MAX_TRIP_MILES), F.lit(False)
    )


def with_distance_features(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and ``straight_miles``, which is null unless both positions are plausible."""
    straight_distance = straight_miles(*map(F.col, COORDINATE_COLUMNS))
    is_plausible = (
        has_position("pickup")
        & has_position("dropoff")
        & (straight_distance <= MAX_TRIP_MILES)
    )
    return trips.withColumns(
        {
            "duration_seconds": duration_seconds(),
            "straight_miles": F.when(is_plausible, straight_distance),
        }
    )


def records(trips: DataFrame) -> DataFrame:
    """Return deduplicated records that have a pickup time, whether or not their distance is known."""
    features_df = with_distance_features(trips.where(F.isnotnull("pickup_at")))
    return deduplicate_records(
        features_df,
        "pickup_at",
        "duration_seconds",
        "straight_miles",
        "trip_distance",
        "fare_amount",
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model on the ``examples`` that have a known distance."""
    cells = aggregate_cell_means(
        examples.where(is_example()),
        cells={
            "tenths": "round(straight_miles * 10)",
            "minutes": f"if(straight_miles IS NULL, ceil({_DURATION_MINUTES_SQL}), 0)",
        },
        means={
            "straight_miles": "straight_miles",
            "duration_seconds": f"{_DURATION_MINUTES_SQL} * 60",
            "label": "trip_distance",
        },
    )
    clipped_miles_sql = f"least(greatest(prediction, {MIN_MILES}d), {MAX_TRIP_MILES}d)"
    return PipelineModel(
        [
            fit_linear(cells, _REGRESSION_TERMS, fallback=2),
            make_column_transformer({"estimated_distance": clipped_miles_sql}),
        ]
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Estimate distances. ``row_kind`` is ``holdout`` if a metered distance exists for comparison, else ``imputed``."""
    return model.transform(df).select(
        "record_id",
        F.when(is_example(), "holdout").otherwise("imputed").alias("row_kind"),
        "trip_distance",
        "estimated_distance",
        F.expr("fare_amount / estimated_distance AS estimated_fare_per_mile"),
    )
