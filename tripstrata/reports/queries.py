"""Entry points that build the gold tables and reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.times import timestamp_ntz_lit
from tripstrata.ingest.evolving import select_declared_columns
from tripstrata.ingest.multiline import with_assembled_records
from tripstrata.maintenance.upsert import upsert_latest
from tripstrata.plans.queries import prepare_silver
from tripstrata.reports import demand, fares, ratings, revenue
from tripstrata.reports.gold import build_gold, update_gold
from tripstrata.reports.shifts import sessionize_shifts, summarize_waits_by_zone
from tripstrata.reports.star import TRIP_ENDPOINTS, StarSchema
from tripstrata.schema import FEEDBACK_TYPES, PROCESSED_AT_COLUMN, TRIP_FILE_TYPES
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.landing import FEEDBACK, FLEETS, INBOX, LandingArchive
from tripstrata.sources.tables import read_trips, read_zones
from tripstrata.sources.workspace import new_workspace


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of trips and revenue per day and zone from the silver dataset."""
    gold_path = new_workspace(spark, "gold")
    build_gold(
        spark, prepare_silver(spark, data_dir), read_zones(spark, data_dir), gold_path
    )
    return read_dataset(spark, gold_path).drop(PROCESSED_AT_COLUMN)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, first_run_at: str = "2024-03-25"
) -> DataFrame:
    """Build gold as of ``first_run_at``, refresh it incrementally from the changed silver files, and return it."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    *silver_paths, file_sums_path, gold_path = (
        new_workspace(spark, name)
        for name in ("silver", "unkeyed", "file-sums", "gold")
    )
    is_initial_batch = F.col("received_at") < timestamp_ntz_lit(first_run_at)
    for batch_filter in (is_initial_batch, ~is_initial_batch):
        upsert_latest(trips.where(batch_filter), *silver_paths)
        update_gold(spark, silver_paths, zones, file_sums_path, gold_path)
    return read_dataset(spark, gold_path).drop(PROCESSED_AT_COLUMN)


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trip fact table with date and zone dimensions, and return the facts joined to their dimensions."""
    star = StarSchema(spark, new_workspace(spark, "gold"))
    star.build(prepare_silver(spark, data_dir), read_zones(spark, data_dir))
    return star.resolved().selectExpr(
        "record_id",
        "trip_id",
        *(
            f"{endpoint}_{dimension}_key"
            for dimension in ("date", "zone")
            for endpoint in TRIP_ENDPOINTS
        ),
        "pickup_date.date AS pickup_date",
        "pickup_date.weekday AS pickup_weekday",
        "dropoff_date.date AS dropoff_date",
        *(
            f"{endpoint}_zone.{name} AS {endpoint}_{name}"
            for endpoint in TRIP_ENDPOINTS
            for name in ("zone_id", "zone_name", "district")
        ),
        "total_amount",
        "fare_per_mile",
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, vendor and payment type, with all subtotals and the grand total."""
    return revenue.compute_subtotals(read_trips(spark, data_dir))


def payment_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts pivoted by payment type and the card tip rate, per district and month."""
    return revenue.compute_payment_mix(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily revenue with rolling, month-to-date and prior-week values."""
    return revenue.compute_zone_revenue_trend(read_trips(spark, data_dir))


def fare_per_mile_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fare per mile by trip distance."""
    return fares.summarize_fares_by_distance(read_trips(spark, data_dir))


def fare_per_mile_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fare-per-mile percentiles per pickup zone, which are robust to very short distances."""
    return fares.compute_zone_percentiles(read_trips(spark, data_dir))


def fare_per_mile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose fare per mile is an outlier for their route."""
    return fares.find_route_outliers(read_trips(spark, data_dir))


def weekly_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, occupancy and speed for each hour of the week."""
    return demand.compute_weekly_demand(read_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each pickup zone."""
    return demand.rank_top_destinations(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of cabs by zone and time, showing surpluses and shortages."""
    return demand.compute_flow_balance(read_trips(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return demand.compute_daily_peak_concurrency(read_trips(spark, data_dir))


def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cab's shifts with hired time and revenue."""
    return sessionize_shifts(read_trips(spark, data_dir))


def wait_for_next_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cab idle time after a dropoff, by zone and time of day."""
    return summarize_waits_by_zone(read_trips(spark, data_dir))


def rider_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rider ratings per vendor, with the fare, tip and duration of the matching landing-file trips."""
    feedback_records = with_assembled_records(
        LandingArchive.read(spark, data_dir, FEEDBACK).csv_lines()
    )
    trips = select_declared_columns(
        LandingArchive.read(spark, data_dir, INBOX, FLEETS).csv_lines(), TRIP_FILE_TYPES
    )
    return ratings.summarize_feedback_by_vendor_and_rating(
        select_declared_columns(feedback_records, FEEDBACK_TYPES), trips
    )
