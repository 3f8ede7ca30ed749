"""Approximate aggregations based on sketches that are built per task and can be merged in any order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import month_start
from tripstrata.functions.trips import (
    ROUTE_COLUMNS,
    has_route,
    pickup_date,
    pickup_month,
)
from tripstrata.reports.fares import filter_valid_fare_per_mile

QUANTILE_PERCENTS = (1, 25, 50, 75, 95, 99)
RANK_ERROR = 0.0005

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

MIN_ROUTE_SHARE = 0.002


def estimate_fare_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = QUANTILE_PERCENTS,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate fare-per-mile percentiles per vendor and month, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "fare_per_mile",
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    return (
        filter_valid_fare_per_mile(trips)
        .groupBy("vendor_id", pickup_month().alias("pickup_month"))
        .agg(F.expr("count(*) AS rated_rows"), estimates.alias("estimates"))
        .select(
            "*",
            F.posexplode(F.lit(list(percentiles))).alias("position", "quantile_pct"),
        )
        .selectExpr(
            "vendor_id",
            "pickup_month",
            "quantile_pct",
            "rated_rows",
            "estimates[position] AS fare_per_mile",
        )
    )


def build_daily_cab_sketches(trips: DataFrame) -> DataFrame:
    """Return a row count and a HyperLogLog sketch of cab ids per pickup zone and date, mergeable across days."""
    return (
        trips.dropna(subset=["cab_id", "pickup_zone_id", "pickup_at"])
        .groupBy("pickup_zone_id", pickup_date().alias("pickup_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg("cab_id", SKETCH_PRECISION).alias("cab_sketch"),
        )
    )


def estimate_monthly_active_cabs(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into active days, row counts and estimated distinct cabs per pickup zone and month."""
    return daily_sketches.groupBy(
        "pickup_zone_id", month_start("pickup_date").alias("pickup_month")
    ).agg(
        F.expr("count(*) AS active_days"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(cab_sketch)) AS active_cabs"),
    )


def find_frequent_routes(
    trips: DataFrame, min_share: float = MIN_ROUTE_SHARE
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all rows with a route.

    The counts are exact, since each task's partial counts per route are no larger than a sketch would be.
    """
    route_counts = (
        trips.where(has_route())
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.expr("count(*) AS estimated_rows"))
    )
    counts_with_total = route_counts.withColumn(
        "total_rows", route_counts.agg(F.sum("estimated_rows")).scalar()
    )
    return counts_with_total.where(F.expr("estimated_rows / total_rows") >= min_share)
