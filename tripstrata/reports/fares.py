"""Reports on the fare-per-mile distribution by trip distance, zone and route."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_finite
from tripstrata.functions.trips import ROUTE_COLUMNS, fare_per_mile, has_route
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.records import deduplicate_records
from tripstrata.operators.running import get_values_at_ranks
from tripstrata.sources.workspace import materialize

DISTANCE_BAND_EDGES_MILES = (0, 1, 2, 5, 10, 20)
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
MIN_RECORDS_PER_ROUTE = 8
IQR_MULTIPLIER = 3


def filter_valid_fare_per_mile(trips: DataFrame) -> DataFrame:
    """Add ``fare_per_mile`` and keep only the rows where it is finite."""
    return trips.withColumn("fare_per_mile", fare_per_mile()).where(
        is_finite("fare_per_mile")
    )


def _distance_band() -> Column:
    miles = F.col("trip_distance")
    band = F.when(~is_finite(miles), "unknown").when(miles <= 0, "not_positive")
    for low, high in pairwise(DISTANCE_BAND_EDGES_MILES):
        band = band.when(miles <= high, f"{low}-{high}")
    return band.otherwise(f"over_{DISTANCE_BAND_EDGES_MILES[-1]}")


def summarize_fares_by_distance(trips: DataFrame) -> DataFrame:
    """Compute each distance band's share of rows and its mean and pooled (total fare / total miles) fare per mile."""
    has_valid_ratio = (
        is_finite("fare_amount")
        & is_finite("trip_distance")
        & (F.col("trip_distance") > 0)
    )
    band_stats = (
        trips.select(
            _distance_band().alias("distance_band"),
            F.when(has_valid_ratio, F.col("fare_amount")).alias("fare"),
            F.when(has_valid_ratio, F.col("trip_distance")).alias("miles"),
        )
        .groupBy("distance_band")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(miles) AS rated_rows"),
            F.expr("avg(fare / miles) AS mean_fare_per_mile"),
            F.expr("stddev_samp(fare / miles) AS stddev_fare_per_mile"),
            F.expr("sum(fare) / sum(miles) AS pooled_fare_per_mile"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per band.
    row_share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return band_stats.select(
        *band_stats.columns[:2], row_share.alias("row_share"), *band_stats.columns[2:]
    )


def compute_zone_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact fare-per-mile percentiles for each pickup zone, using linear interpolation."""
    positions = {
        name: (F.col("n") - 1) * quantile for name, quantile in PERCENTILES.items()
    }
    ranks = {
        **{
            f"{name}_below": F.floor(position) + 1
            for name, position in positions.items()
        },
        **{
            f"{name}_above": F.ceil(position) + 1
            for name, position in positions.items()
        },
    }

    def interpolate_percentile(name: str) -> Column:
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        return (
            lower + (upper - lower) * (positions[name] - F.floor(positions[name]))
        ).alias(name)

    percentile_bounds = get_values_at_ranks(
        filter_valid_fare_per_mile(trips), ["pickup_zone_id"], "fare_per_mile", ranks
    )
    return percentile_bounds.select(
        "pickup_zone_id",
        F.col("n").alias("rated_rows"),
        *map(interpolate_percentile, PERCENTILES),
    )


def find_route_outliers(trips: DataFrame) -> DataFrame:
    """Return records whose fare per mile is more than three interquartile ranges outside their route's quartiles."""
    valid_trips = filter_valid_fare_per_mile(trips.where(has_route()))
    quartiles = get_values_at_ranks(
        deduplicate_records(valid_trips, *ROUTE_COLUMNS, "fare_per_mile"),
        ROUTE_COLUMNS,
        "fare_per_mile",
        {"q1": F.expr("(n + 3) DIV 4"), "q3": F.expr("(3 * n + 3) DIV 4")},
    )
    fences = quartiles.where(F.col("n") >= MIN_RECORDS_PER_ROUTE).selectExpr(
        *ROUTE_COLUMNS,
        f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS low_fence",
        f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS high_fence",
    )
    # Deduplicate after filtering so that only the outliers are shuffled.
    trips_with_fences = valid_trips.join(
        broadcast_if_small(materialize(fences, "fences")), list(ROUTE_COLUMNS)
    )
    outliers = trips_with_fences.where(
        "fare_per_mile < low_fence OR fare_per_mile > high_fence"
    )
    return deduplicate_records(
        outliers, *ROUTE_COLUMNS, "fare_per_mile", "low_fence", "high_fence"
    )
