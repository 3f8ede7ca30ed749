"""Fare prediction from a base fare, per-mile rate and per-minute rate fitted for each rate code."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_positive_at_most
from tripstrata.functions.trips import (
    MAX_TRIP_MILES,
    MAX_TRIP_SECONDS,
    duration_seconds,
)
from tripstrata.models.training import aggregate_cell_means, has_examples
from tripstrata.operators.records import deduplicate_records

MAX_FARE = 300

# Tariffs change, so sample weights decay exponentially with a two-week half-life, down to a minimum.
_HALF_LIFE_WEEKS = 2
_MIN_WEIGHT = 0.01

# Minimum records to fit a rate code separately. Rarer, unseen and null codes fall back to the most common code.
_MIN_RECORDS_PER_CODE = 5
# Large enough to avoid a singular matrix when a code's trips are all alike, small enough not to bias other codes.
_RIDGE_PENALTY = 1e-3

_PRICE_TERMS = (
    "1",
    f"least(greatest(trip_distance, 0), {MAX_TRIP_MILES})",
    f"least(greatest(duration_seconds, 0), {MAX_TRIP_SECONDS}) / 60",
)


def is_example() -> Column:
    return (
        is_positive_at_most("fare_amount", MAX_FARE)
        & is_positive_at_most("trip_distance", MAX_TRIP_MILES)
        & is_positive_at_most("duration_seconds", MAX_TRIP_SECONDS)
    )


def records(trips: DataFrame) -> DataFrame:
    """Return deduplicated records with a plausible fare, distance and duration."""
    valid_df = trips.withColumn("duration_seconds", duration_seconds()).where(
        is_example()
    )
    return deduplicate_records(
        valid_df,
        "pickup_at",
        "ratecodeid",
        "trip_distance",
        "duration_seconds",
        "fare_amount",
    )


def train(examples: DataFrame) -> PipelineModel:
    cells = aggregate_cell_means(
        examples,
        cells={
            "ratecodeid": "ratecodeid",
            "week": "floor(unix_date(to_date(pickup_at)) / 7)",
            "length": "round(sqrt(trip_distance) * 4)",
            "duration": "round(sqrt(duration_seconds) / 4)",
        },
        means={
            "trip_distance": "trip_distance",
            "duration_seconds": "duration_seconds",
            "label": "fare_amount",
        },
    )
    rate_code_stats = (
        _aggregate_by_rate_code(cells).collect() if has_examples(cells) else []
    )
    most_common_code = max(
        rate_code_stats,
        key=lambda code: (code.records, code.ratecodeid or 0),
        default=None,
    )
    default_prices = (
        _fit_price_coefficients(most_common_code)
        if most_common_code
        else "array(10d, 0d, 0d)"
    )
    eligible_codes = [
        code
        for code in rate_code_stats
        if code.ratecodeid is not None and code.records >= _MIN_RECORDS_PER_CODE
    ]
    values_sql = ", ".join(
        [
            f"(bigint(NULL), {default_prices})",
            *(
                f"({code.ratecodeid}L, {_fit_price_coefficients(code)})"
                for code in eligible_codes
            ),
        ]
    )
    fare_components = (
        f"nvl(_prices, {default_prices})[{index}] * {term}"
        for index, term in enumerate(_PRICE_TERMS)
    )
    statement = f"""
        SELECT trips.*, greatest({" + ".join(fare_components)}, 0d) AS predicted_fare
        FROM __THIS__ AS trips LEFT JOIN (VALUES {values_sql}) AS prices(_code, _prices) ON ratecodeid = _code
    """
    return PipelineModel([SQLTransformer(statement=statement)])


def _aggregate_by_rate_code(cells: DataFrame) -> DataFrame:
    """Return each rate code's record count (``records``) and weighted cross products X'WX and X'Wy (``sums``)."""
    latest_week = cells.agg(F.max("week")).scalar()
    age_weeks = F.greatest(latest_week - F.col("week"), F.lit(0))
    decayed_weight = F.col("weight") * F.greatest(
        F.pow(0.5, age_weeks / _HALF_LIFE_WEEKS), F.lit(_MIN_WEIGHT)
    )
    cross_products = (
        F.expr(f"sum(share * {term} * {other_term})")
        for term in _PRICE_TERMS
        for other_term in (*_PRICE_TERMS, "label")
    )
    by_code = cells.withColumn("share", decayed_weight).groupBy(
        F.col("ratecodeid").try_cast("bigint").alias("ratecodeid")
    )
    return by_code.agg(
        F.sum("weight").alias("records"), F.array(*cross_products).alias("sums")
    )


def _fit_price_coefficients(code: Row) -> str:
    """Solve the ridge regression for one rate code and return the coefficients as a SQL array expression."""
    normal_equations = np.reshape(code.sums, (len(_PRICE_TERMS), -1)) / code.sums[0]
    coefficients = np.linalg.solve(
        normal_equations[:, :-1] + np.diag([0, _RIDGE_PENALTY, _RIDGE_PENALTY]),
        normal_equations[:, -1],
    )
    return f"array({', '.join(f'{coefficient}d' for coefficient in coefficients)})"


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select("record_id", "fare_amount", "predicted_fare")
