"""Entry points that run the graph jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.graphs.flow_rank import compute_flow_rank
from tripstrata.graphs.hotspots import find_hotspots
from tripstrata.graphs.linked_records import group_linked_records
from tripstrata.graphs.travel_times import compute_travel_times
from tripstrata.sources.tables import read_trips


def linked_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each record with the corrections and refunds for the same ride."""
    return group_linked_records(read_trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense pickup clusters of any shape, regardless of zone boundaries."""
    return find_hotspots(read_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the observed trips."""
    return compute_flow_rank(read_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time for every pair of zones connected by observed trips."""
    return compute_travel_times(read_trips(spark, data_dir))
