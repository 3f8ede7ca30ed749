"""Entry points that run the data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.plans.queries import create_layer_paths, prepare_layers
from tripstrata.plans.silver import prepare_for_export
from tripstrata.quality import meters, monitors, positions
from tripstrata.quality.profile import profile_columns
from tripstrata.quality.refunds import match_refunds
from tripstrata.quality.validation import VALID, compare_layer_columns, split_by_quality
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.tables import read_table, read_trips, read_zones
from tripstrata.sources.workspace import new_workspace


def silver_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips to silver, quarantine the rest, and return the verdict of every written row."""
    silver_path = create_layer_paths(spark).silver
    quarantine_path = new_workspace(spark, "quarantine")
    split_by_quality(read_trips(spark, data_dir), silver_path, quarantine_path)
    valid_trips = prepare_for_export(read_dataset(spark, silver_path)).select(
        "record_id", F.lit(VALID).alias("verdict"), "fare_per_mile"
    )
    return valid_trips.unionByName(
        read_dataset(spark, quarantine_path).select("record_id", "verdict"),
        allowMissingColumns=True,
    )


def reconcile_layer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are unchanged between bronze and stored silver, using per-column checksums."""
    return compare_layer_columns(
        *(
            read_dataset(spark, layer_path)
            for layer_path in prepare_layers(spark, data_dir)
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, distinct counts and value ranges for every column of the raw trips."""
    return profile_columns(read_trips(spark, data_dir))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays, which show how much late-arriving data a daily run misses."""
    return monitors.compute_arrival_delays(read_trips(spark, data_dir))


def pickup_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quickly each pickup date becomes complete, which determines the lookback for reloads."""
    return monitors.compute_daily_completeness(read_trips(spark, data_dir))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a vendor's row count is far below or above its baseline."""
    return monitors.detect_volume_anomalies(read_trips(spark, data_dir))


def fare_per_mile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month drift in each vendor's fare-per-mile distribution."""
    return monitors.compute_fare_drift(read_trips(spark, data_dir))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips by the same cab that overlap in time, a sign of meter faults."""
    return meters.find_overlapping_trips(read_trips(spark, data_dir))


def tariff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overcharges per cab, based on the tariff in effect at pickup."""
    return meters.summarize_overcharges_by_cab(
        read_trips(spark, data_dir), read_table(spark, data_dir, "tariffs")
    )


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from the sum of their components, per vendor and month."""
    return meters.summarize_total_mismatches(read_trips(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, if any."""
    return match_refunds(read_trips(spark, data_dir))


def pickup_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported pickup zones with the zones that contain the pickup coordinates."""
    return positions.compare_pickup_zones(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def pickup_position_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected position and zone for records with swapped coordinates or an unknown pickup zone."""
    return positions.suggest_position_repairs(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
