"""Shared definitions of a trip's fare per mile, duration, date and route."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.times import month_start, seconds_between

ROUTE_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")

# Trips above these limits are treated as meter errors when computing speeds or fitting models.
MAX_TRIP_MILES = 100
MAX_TRIP_SECONDS = 10_800


def fare_per_mile() -> Column:
    """Return fare divided by distance, or null if either is null or the distance is 0."""
    return F.try_divide("fare_amount", "trip_distance")


def duration_seconds() -> Column:
    return seconds_between("pickup_at", "dropoff_at")


def pickup_date() -> Column:
    return F.to_date("pickup_at")


def pickup_month() -> Column:
    return month_start("pickup_at")


def has_route() -> Column:
    return F.expr("pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL")


def is_valid_ride() -> Column:
    """Return true if the record has a positive duration and is not a refund."""
    return F.expr(
        "dropoff_at > pickup_at AND (fare_amount IS NULL OR fare_amount >= 0)"
    )
