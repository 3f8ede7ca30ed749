"""Reports on trip demand by time and zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_positive_at_most
from tripstrata.functions.times import SECONDS_PER_HOUR, hour_start
from tripstrata.functions.trips import (
    MAX_TRIP_MILES,
    MAX_TRIP_SECONDS,
    ROUTE_COLUMNS,
    duration_seconds,
    has_route,
)
from tripstrata.operators.records import get_current_rides, deduplicate_records
from tripstrata.operators.running import with_running_total
from tripstrata.operators.zones import with_zone_columns

TOP_DESTINATIONS = 3


def compute_weekly_demand(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean occupancy and speed for each of the 168 hours of the week. Weekday 1 is Monday."""
    is_plausible = is_positive_at_most(
        "trip_distance", MAX_TRIP_MILES
    ) & is_positive_at_most("seconds", MAX_TRIP_SECONDS)
    total_miles, total_seconds = (
        F.sum(F.when(is_plausible, F.col(name)))
        for name in ("trip_distance", "seconds")
    )
    hourly_stats = (
        trips.where(F.isnotnull("pickup_at"))
        .withColumn("seconds", duration_seconds())
        .groupBy(
            F.expr("weekday(to_date(pickup_at)) * 24 + hour(pickup_at) AS hour_of_week")
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                "avg(if(passenger_count > 0, passenger_count, NULL)) AS mean_passengers"
            ),
            (total_miles / (total_seconds / SECONDS_PER_HOUR)).alias("miles_per_hour"),
        )
    )
    all_hours = trips.sparkSession.range(7 * 24, numPartitions=1).toDF("hour_of_week")
    return all_hours.join(hourly_stats, "hour_of_week", "left").selectExpr(
        "cast(hour_of_week DIV 24 + 1 AS int) AS weekday",
        "cast(hour_of_week % 24 AS int) AS hour_of_day",
        "coalesce(row_count, 0) AS row_count",
        "mean_passengers",
        "miles_per_hour",
    )


def rank_top_destinations(
    trips: DataFrame, zones: DataFrame, top_n: int = TOP_DESTINATIONS
) -> DataFrame:
    """Return the most frequent dropoff zones per pickup zone, with share and mean fare. The lowest id wins ties."""
    routes = trips.where(has_route()).groupBy(*ROUTE_COLUMNS)
    routes = routes.agg(
        F.expr("count(*) AS row_count"), F.expr("avg(fare_amount) AS mean_fare")
    )
    pickup_zone_window = Window.partitionBy("pickup_zone_id")
    top_routes = routes.withColumns(
        {
            "place": F.row_number().over(
                pickup_zone_window.orderBy(F.desc("row_count"), "dropoff_zone_id")
            ),
            "row_share": F.col("row_count")
            / F.sum("row_count").over(pickup_zone_window),
        }
    ).where(F.col("place") <= top_n)
    top_routes = with_zone_columns(
        top_routes, "pickup_zone_id", zones, pickup_zone_name="zone_name"
    )
    top_routes = with_zone_columns(
        top_routes, "dropoff_zone_id", zones, dropoff_zone_name="zone_name"
    )
    return top_routes.select(
        "pickup_zone_id",
        "place",
        "dropoff_zone_id",
        "pickup_zone_name",
        "dropoff_zone_name",
        "row_count",
        "row_share",
        "mean_fare",
    )


def compute_flow_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and hour, with the cumulative net inflow of cabs since midnight."""
    trip_events = deduplicate_records(
        trips, *ROUTE_COLUMNS, "pickup_at", "dropoff_at"
    ).selectExpr(
        "stack(2, pickup_zone_id, pickup_at, true, dropoff_zone_id, dropoff_at, false) AS (zone_id, time, is_pickup)"
    )
    zone_day_window = Window.partitionBy("zone_id", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trip_events.dropna()
        .groupBy("zone_id", hour_start("time").alias("hour_start"))
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .withColumn("net_inflow", F.expr("dropoffs - pickups"))
        .withColumn("net_inflow_today", F.sum("net_inflow").over(zone_day_window))
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute trips started and peak concurrent trips per day, with the first pickup time that reaches the peak.

    Concurrency is the running total of starts minus ends over the whole period; it does not reset each day.
    """
    concurrency_deltas = (
        get_current_rides(trips)
        .selectExpr("stack(2, pickup_at, 1, dropoff_at, -1) AS (time, change)")
        .groupBy("time")
        .agg(F.expr("count_if(change > 0) AS starts"), F.expr("sum(change) AS change"))
    )
    return (
        with_running_total(concurrency_deltas, [], ["time"], F.col("change"))
        .where("starts > 0")
        .groupBy(F.to_date("time").alias("pickup_date"))
        .agg(
            F.expr("sum(starts) AS trips_started"),
            F.expr("max(running_total) AS peak_trips"),
            F.expr("min_by(time, struct(-running_total, time)) AS peak_at"),
        )
    )
