"""Hourly pickup forecasts per zone, based on the preceding weeks.

The forecast is a zone's historical weekly volume, distributed according to its hour-of-week profile.
Low-volume zones have too few pickups for a reliable profile, so their shares are shrunk toward the citywide profile.
Only hours since the start of the data, or since the zone opened, are used; unobserved hours are treated as average.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_ntz_lit,
    seconds_between,
)
from tripstrata.operators.records import deduplicate_records
from tripstrata.sources.workspace import materialize

TRAINING_WEEKS = 8
FORECAST_WEEKS = 2

# Weight of the citywide prior, as a pseudo-count of zone pickups.
_CITY_PRIOR_PICKUPS = 2_000
# With this many expected pickups, the probability of observing none is below 0.1%.
_MAX_MISSED_PICKUPS = 7
_HOURS_PER_WEEK = 168


def forecast_pickups(
    trips: DataFrame,
    start: datetime | str,
    weeks_back: int = TRAINING_WEEKS,
    weeks_ahead: int = FORECAST_WEEKS,
) -> DataFrame:
    """Return ``expected_pickups`` and actual ``pickups`` per zone and hour from ``start``, fitted on earlier data only.

    Only the hourly count scales with trip volume; the window functions run on one row per zone and hour of the week.
    """
    with_hour_df = trips.withColumn(
        "hour_no",
        F.floor(
            seconds_between(timestamp_ntz_lit(start), "pickup_at") / SECONDS_PER_HOUR
        ),
    )
    in_range = F.col("hour_no").between(
        -weeks_back * _HOURS_PER_WEEK, weeks_ahead * _HOURS_PER_WEEK - 1
    )
    records = deduplicate_records(
        with_hour_df.where(in_range & F.isnotnull("pickup_zone_id")),
        "pickup_zone_id",
        "hour_no",
    )
    hourly_counts = materialize(
        records.groupBy("pickup_zone_id", "hour_no").agg(F.expr("count(*) AS pickups")),
        "hourly",
    )

    forecast_hours = F.sequence(
        "hour_of_week", F.lit(weeks_ahead * _HOURS_PER_WEEK - 1), F.lit(_HOURS_PER_WEEK)
    )
    return (
        _compute_weekly_profile(hourly_counts)
        .withColumn("hour_no", F.explode(forecast_hours))
        .join(hourly_counts, ["pickup_zone_id", "hour_no"], "left")
        .select(
            "pickup_zone_id",
            (timestamp_ntz_lit(start) + F.make_dt_interval(F.lit(0), "hour_no")).alias(
                "hour_start"
            ),
            "expected_pickups",
            F.expr("coalesce(pickups, 0) AS pickups"),
        )
    )


def _compute_weekly_profile(hourly_counts: DataFrame) -> DataFrame:
    """Compute ``expected_pickups`` per zone and hour of the week. ``times`` counts the observations of that hour."""
    history = hourly_counts.where("hour_no < 0")
    by_hour = history.groupBy(
        "pickup_zone_id", F.expr(f"pmod(hour_no, {_HOURS_PER_WEEK}) AS hour_of_week")
    )
    zone_window = Window.partitionBy("pickup_zone_id")
    citywide_window = Window.partitionBy("hour_of_week")
    smoothed_sql = f"(seen + {_CITY_PRIOR_PICKUPS} * city_share) / (times * weekly + {_CITY_PRIOR_PICKUPS}) * weekly"
    return (
        hourly_counts.select("pickup_zone_id")
        .distinct()
        .join(_get_first_observed_hours(history), "pickup_zone_id", "left")
        .withColumn(
            "hour_of_week", F.expr(f"explode(sequence(0, {_HOURS_PER_WEEK - 1}))")
        )
        .join(
            by_hour.agg(F.sum("pickups").alias("seen")),
            ["pickup_zone_id", "hour_of_week"],
            "left",
        )
        .fillna(0, ["seen", "observed_from"])
        .withColumn(
            "times", F.expr(f"(hour_of_week - observed_from) DIV {_HOURS_PER_WEEK}")
        )
        .withColumn(
            "if_even",
            F.col("times")
            * F.try_divide(
                F.sum("seen").over(zone_window), F.sum("times").over(zone_window)
            ),
        )
        .withColumn(
            "city_rate",
            F.try_divide(
                F.sum("seen").over(citywide_window),
                F.sum("if_even").over(citywide_window),
            ),
        )
        .fillna(1, "city_rate")
        .withColumn(
            "city_share",
            F.try_divide("city_rate", F.sum("city_rate").over(zone_window)),
        )
        .withColumn(
            "weekly",
            F.try_divide(
                F.sum("seen").over(zone_window),
                F.sum(F.expr("times * city_share")).over(zone_window),
            ),
        )
        .selectExpr(
            "pickup_zone_id",
            "hour_of_week",
            f"coalesce({smoothed_sql}, 0) AS expected_pickups",
        )
    )


def _get_first_observed_hours(history: DataFrame) -> DataFrame:
    """Return each zone's start hour: the first pickup citywide, or its own if the gap implies it opened later."""
    zone_stats = history.groupBy("pickup_zone_id").agg(
        F.min("hour_no").alias("first"), F.sum("pickups").alias("total")
    )
    expected_in_gap_sql = "(first - city_first) * (total - 1) / -first"
    return zone_stats.withColumn(
        "city_first", history.agg(F.min("hour_no")).scalar()
    ).selectExpr(
        "pickup_zone_id",
        f"if({expected_in_gap_sql} > {_MAX_MISSED_PICKUPS}, first, city_first) AS observed_from",
    )
