"""Audits of meter-reported trip times, fares and totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_finite
from tripstrata.functions.times import seconds_between
from tripstrata.functions.trips import duration_seconds, pickup_month
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.intervals import find_overlapping_pairs
from tripstrata.operators.records import get_current_rides, deduplicate_records

# Meters increment by 0.50, so a fare must exceed the tariff by more than two increments to count as an overcharge.
OVERCHARGE_MARGIN = 1.0001

# The columns that should sum to total_amount.
TOTAL_AMOUNT_COMPONENTS = (
    "fare_amount",
    "extra",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "surcharge",
)
AMOUNT_TOLERANCE = 0.005


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return pairs of current trips by the same cab that overlap in time, with the overlap in seconds."""
    rides = get_current_rides(trips, "cab_id").where(F.isnotnull("cab_id"))
    intervals = rides.selectExpr(
        "cab_id AS owner", "trip_id AS id", "pickup_at AS start", "dropoff_at AS end"
    )
    return find_overlapping_pairs(intervals).select(
        F.least("earlier_id", "later_id").alias("first_trip_id"),
        F.greatest("earlier_id", "later_id").alias("second_trip_id"),
        F.col("owner").alias("cab_id"),
        seconds_between("start", "end").alias("overlap_seconds"),
    )


def add_tariff_validity(tariffs: DataFrame) -> DataFrame:
    """Add ``valid_until``, the start of the next tariff for the same rate code. The highest tariff_id wins ties."""
    rate_code_window = Window.partitionBy("ratecodeid").orderBy(
        "valid_from", "tariff_id"
    )
    return tariffs.withColumn(
        "valid_until", F.lead("valid_from").over(rate_code_window)
    )


def summarize_overcharges_by_cab(bronze: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Count each cab's priceable, unpriced and overcharged records, using the tariff in effect at pickup."""
    has_amounts = is_finite("fare_amount") & is_finite("trip_distance")
    priceable_trips = bronze.where(
        has_amounts
        & F.expr("fare_amount > 0 AND trip_distance > 0 AND dropoff_at > pickup_at")
    )
    tariff_periods = broadcast_if_small(
        add_tariff_validity(tariffs).withColumnRenamed("ratecodeid", "code")
    )
    join_condition = F.expr(
        "ratecodeid = code AND valid_from <= pickup_at AND coalesce(pickup_at < valid_until, true)"
    )
    expected_fare = F.expr("base_fare + per_mile * trip_distance") + F.col(
        "per_minute"
    ) * (duration_seconds() / 60)
    # Price the trips before deduplicating so that only three columns are shuffled.
    priced_trips = priceable_trips.join(
        tariff_periods, join_condition, "left"
    ).withColumn("excess", F.col("fare_amount") - expected_fare)
    is_overcharged = F.col("excess") > OVERCHARGE_MARGIN
    return (
        deduplicate_records(priced_trips, "cab_id", "excess")
        .groupBy("cab_id")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(excess IS NULL) AS unpriced_records"),
            F.count_if(is_overcharged).alias("overcharged_records"),
            F.sum(F.when(is_overcharged, F.col("excess")).otherwise(0.0)).alias(
                "excess_total"
            ),
        )
    )


def summarize_total_mismatches(trips: DataFrame) -> DataFrame:
    """Count totals above or below the sum of their components per vendor and month, with the net difference.

    Records with a null or non-finite amount cannot be checked and are counted separately.
    """
    amount_diff = F.expr(f"total_amount - ({' + '.join(TOTAL_AMOUNT_COMPONENTS)})")
    trips_with_diff = trips.withColumns(
        {
            "pickup_month": pickup_month(),
            "gap": F.when(is_finite(amount_diff), amount_diff),
        }
    )
    return (
        deduplicate_records(trips_with_diff, "vendor_id", "pickup_month", "gap")
        .groupBy("vendor_id", "pickup_month")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(gap IS NULL) AS unchecked_records"),
            F.expr(f"count_if(gap > {AMOUNT_TOLERANCE}) AS over_records"),
            F.expr(f"count_if(gap < -{AMOUNT_TOLERANCE}) AS under_records"),
            F.expr(f"sum(if(abs(gap) > {AMOUNT_TOLERANCE}, gap, 0)) AS net_gap"),
        )
    )
