"""Cab utilization reports: shifts and idle time between trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.times import SECONDS_PER_HOUR, seconds_between, time_bucket
from tripstrata.functions.trips import ROUTE_COLUMNS, duration_seconds
from tripstrata.operators.records import get_current_rides
from tripstrata.operators.running import with_next_row

MAX_BREAK_SECONDS = 2 * SECONDS_PER_HOUR


def sessionize_shifts(
    trips: DataFrame, max_break_seconds: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Sessionize each cab's trips into shifts, with start and end times, trip count, hired time and revenue.

    A gap longer than ``max_break_seconds`` ends a shift. Trips that start in the same time bucket of that width
    always share a shift, so pre-aggregating by bucket limits the window to a few rows per cab and day.
    """
    bucket_totals = (
        get_current_rides(trips, "cab_id", "total_amount")
        .where(F.isnotnull("cab_id"))
        .groupBy("cab_id", time_bucket("pickup_at", max_break_seconds).alias("slot"))
        .agg(
            F.expr("min(pickup_at) AS first_pickup"),
            F.expr("max(dropoff_at) AS last_dropoff"),
            F.expr("count(*) AS trip_count"),
            F.sum(duration_seconds()).alias("hired_seconds"),
            F.expr("sum(total_amount) AS revenue"),
        )
    )
    cab_window = Window.partitionBy("cab_id").orderBy("slot")
    latest_prior_dropoff = F.max("last_dropoff").over(
        cab_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_shift_start = F.coalesce(
        seconds_between(latest_prior_dropoff, "first_pickup") > max_break_seconds,
        F.lit(True),
    )
    return (
        bucket_totals.withColumn("starts_shift", is_shift_start)
        .withColumn("shift_no", F.count_if("starts_shift").over(cab_window).cast("int"))
        .groupBy("cab_id", "shift_no")
        .agg(
            F.expr("min(first_pickup) AS shift_start"),
            F.expr("max(last_dropoff) AS shift_end"),
            F.expr("sum(trip_count) AS trip_count"),
            F.expr("sum(hired_seconds) AS hired_seconds"),
            F.expr("sum(revenue) AS revenue"),
        )
    )


def summarize_waits_by_zone(
    trips: DataFrame, max_break_seconds: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Return dropoff, rehire and same-zone rehire counts and the mean wait, per dropoff zone and six-hour period.

    A cab counts as ``rehired`` if its next trip starts at or after the dropoff and within the same shift.
    """
    rides = get_current_rides(trips, "cab_id", *ROUTE_COLUMNS).where(
        F.isnotnull("cab_id")
    )
    wait_seconds = seconds_between("dropoff_at", "next.pickup_at")
    return (
        with_next_row(rides, ["cab_id"], ["pickup_at", "trip_id"])
        .withColumn(
            "wait", F.when(wait_seconds.between(0, max_break_seconds), wait_seconds)
        )
        .groupBy(
            "dropoff_zone_id",
            F.expr("hour(dropoff_at) - hour(dropoff_at) % 6 AS from_hour"),
        )
        .agg(
            F.expr("count(*) AS dropoffs"),
            F.expr("count(wait) AS rehired"),
            F.expr(
                "count(wait) FILTER (WHERE next.pickup_zone_id = dropoff_zone_id) AS rehired_in_zone"
            ),
            F.expr("avg(wait) AS mean_wait_seconds"),
        )
    )
