"""Entry points that run the approximate aggregations and sampling on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.sketches import estimates
from tripstrata.sketches.sampling import sample_by_zone
from tripstrata.sources.datasets import read_dataset, replace_dataset
from tripstrata.sources.tables import read_trips
from tripstrata.sources.workspace import new_workspace


def approx_fare_per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare-per-mile quantiles per vendor and month, with a bounded rank error."""
    return estimates.estimate_fare_quantiles(read_trips(spark, data_dir))


def approx_active_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per zone and day, then estimate monthly distinct cabs from the stored sketches."""
    sketches_path = new_workspace(spark, "cab-summaries")
    replace_dataset(
        estimates.build_daily_cab_sketches(read_trips(spark, data_dir)), sketches_path
    )
    return estimates.estimate_monthly_active_cabs(read_dataset(spark, sketches_path))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all trips with a route."""
    return estimates.find_frequent_routes(read_trips(spark, data_dir))


def stratified_silver_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return up to 20 random records per pickup zone, with sampling weights."""
    return sample_by_zone(read_trips(spark, data_dir), seed=seed)
