"""Queries that replay historical tables through the streaming jobs, restarting each job once from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.times import timestamp_ntz_lit
from tripstrata.functions.trips import fare_per_mile
from tripstrata.plans.bronze import with_processed_at
from tripstrata.plans.checks import reconcile_layers
from tripstrata.plans.queries import create_layer_paths
from tripstrata.plans.silver import prepare_for_export
from tripstrata.schema import PROCESSED_AT_COLUMN
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.landing import INBOX, DeliveryReplay, LandingArchive
from tripstrata.sources.tables import read_trips, read_zones
from tripstrata.sources.workspace import new_workspace
from tripstrata.streaming.corrections import (
    ALERT_INPUT_COLUMNS,
    start_correction_alerts,
)
from tripstrata.streaming.layers import start_bronze_to_silver, start_csv_to_bronze
from tripstrata.streaming.redelivery import start_deduplication
from tripstrata.streaming.replay import replay
from tripstrata.streaming.settings import StreamSettings
from tripstrata.streaming.totals import (
    CAB_STATUS_INPUT_COLUMNS,
    start_cab_status,
    start_hourly_revenue,
    start_sliding_fares,
)


def stream_csv_to_bronze(
    spark: SparkSession, data_dir: str, stopped_at: str = "2024-02-15"
) -> DataFrame:
    """Stream the inbox files into bronze, restarting at ``stopped_at``, and return the bronze table."""
    inbox = DeliveryReplay(LandingArchive.read(spark, data_dir), INBOX)
    bronze_path = create_layer_paths(spark).bronze
    settings = StreamSettings(new_workspace(spark, "progress"))
    for arrival_filter in (
        F.col("arrived_at") < timestamp_ntz_lit(stopped_at),
        F.lit(True),
    ):
        inbox.show(arrival_filter)
        start_csv_to_bronze(spark, inbox.path, bronze_path, settings).awaitTermination()
    return read_dataset(spark, bronze_path).drop(PROCESSED_AT_COLUMN)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver, reconcile their row counts once caught up, and return the silver table."""
    silver_path = create_layer_paths(spark).silver
    bronze_path = replay(
        with_processed_at(read_trips(spark, data_dir)),
        lambda df, settings: start_bronze_to_silver(df, silver_path, settings),
    )
    reconcile_layers(spark, bronze_path, silver_path)
    return prepare_for_export(read_dataset(spark, silver_path))


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deduplication stream and return one row per record."""
    columns = (
        "record_id",
        "trip_id",
        "cab_id",
        "pickup_at",
        "received_at",
        "total_amount",
    )
    records = read_trips(spark, data_dir).select(
        *columns, fare_per_mile().alias("fare_per_mile")
    )
    target_path = new_workspace(spark, "records")
    replay(records, lambda df, settings: start_deduplication(df, target_path, settings))
    return read_dataset(spark, target_path)


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed row counts and revenue per hour and pickup zone, with late rows counted separately."""
    totals_path = new_workspace(spark, "hourly")
    late_rows_path = new_workspace(spark, "late")
    replay(
        read_trips(spark, data_dir),
        lambda df, settings: start_hourly_revenue(
            df, totals_path, late_rows_path, settings
        ),
    )
    return read_dataset(spark, totals_path)


def stream_sliding_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed fare per mile for each district over one-hour sliding windows."""
    trips = read_trips(spark, data_dir).select(
        "pickup_at", "pickup_zone_id", "fare_amount", "trip_distance"
    )
    zones = read_zones(spark, data_dir)
    target_path = new_workspace(spark, "windows")
    replay(
        trips,
        lambda df, settings: start_sliding_fares(df, zones, target_path, settings),
    )
    return read_dataset(spark, target_path)


def stream_cab_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cab status stream and return each cab's revenue and last known location."""
    trips = read_trips(spark, data_dir).select(*CAB_STATUS_INPUT_COLUMNS)
    target_path = new_workspace(spark, "cabs")
    replay(trips, lambda df, settings: start_cab_status(df, target_path, settings))
    return read_dataset(spark, target_path)


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the correction stream and return alerts for trips resent within 72 hours with a different total."""
    trips = read_trips(spark, data_dir).select(*ALERT_INPUT_COLUMNS)
    alerts_path = new_workspace(spark, "alerts")
    history_path = new_workspace(spark, "history")
    replay(
        trips,
        lambda df, settings: start_correction_alerts(
            df, alerts_path, history_path, settings
        ),
    )
    return read_dataset(spark, alerts_path)
