"""Gold layer: trip counts and revenue per day and pickup zone, deduplicated by trip."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.trips import pickup_date
from tripstrata.operators.frames import create_local_df, union_all
from tripstrata.operators.records import get_countable_trips
from tripstrata.operators.zones import with_zone_columns
from tripstrata.plans.bronze import with_processed_at
from tripstrata.plans.checks import require_equal_counts
from tripstrata.sources import storage
from tripstrata.sources.datasets import read_dataset, replace_dataset
from tripstrata.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

_ZONE_DAY_KEYS = ("pickup_date", "pickup_zone_id")
_SUM_COLUMNS = {
    "passengers": "passenger_count",
    "miles": "trip_distance",
    "fares": "fare_amount",
    "tips": "tip_amount",
    "revenue": "total_amount",
}
# Additive per-trip measures. The last two are the numerator and denominator of the pooled fare per mile.
_MEASURE_EXPRS = {
    "trip_count": "1",
    **_SUM_COLUMNS,
    "rated_fares": "if(trip_distance > 0, fare_amount, NULL)",
    "rated_miles": "if(trip_distance > 0 AND fare_amount IS NOT NULL, trip_distance, NULL)",
}

_TRIP_COLUMNS = ("pickup_at", "pickup_zone_id", *_SUM_COLUMNS.values())

# Source file columns required to build the gold table.
GOLD_INPUT_COLUMNS = ("trip_id", *_TRIP_COLUMNS)


def build_gold(
    spark: SparkSession, silver_path: str, zones: DataFrame, gold_path: str
) -> int:
    """Rebuild the gold dataset from silver and return the trip count. Fail if the counts do not reconcile.

    Aggregates the latest record of each trip by pickup date and zone into a count, sums and the pooled fare per mile.
    """
    storage.require_source_outside_target(spark, silver_path, gold_path)
    trips = get_countable_trips(read_dataset(spark, silver_path), *_TRIP_COLUMNS)
    observation = Observation()
    gold_count = _write_gold(
        _build_gold_rows(
            _select_measures(trips.observe(observation, F.expr("count(*) AS trips"))),
            zones,
        ),
        gold_path,
    )
    # A task retried after executor loss is observed twice, so confirm any mismatch with a separate count.
    silver_count = (
        gold_count
        if gold_count and gold_count == observation.get["trips"]
        else trips.count()
    )
    return require_equal_counts({"silver trips": silver_count, "gold": gold_count})


def update_gold(
    spark: SparkSession,
    silver_paths: Sequence[str],
    zones: DataFrame,
    file_sums_path: str,
    gold_path: str,
) -> int:
    """Incremental version of ``build_gold`` that reads only the new files in the tables written by ``upsert_latest``.

    Those tables are deduplicated by trip and their files are immutable. The table at ``file_sums_path`` stores partial
    aggregates per file, drops those of removed files, and rolls up to gold without shuffling trips. Runs are idempotent.
    """
    for source in (*silver_paths, file_sums_path):
        storage.require_source_outside_target(spark, source, gold_path)
    tables = [SnapshotTable(spark, location) for location in silver_paths]
    file_sums_table = SnapshotTable(spark, file_sums_path)
    partial_aggregates, processed_files = [], set()
    if file_sums_table.exists:
        active_files = create_local_df(
            spark,
            [(name,) for table in tables for name in table.files],
            "file_name string",
        )
        partial_aggregates.append(
            file_sums_table.read().join(active_files, "file_name", "semi")
        )
        processed_files = {
            name
            for (name,) in file_sums_table.read()
            .select("file_name")
            .distinct()
            .collect()
        }
    for table in tables:
        new_paths = [name for name in table.files if name not in processed_files]
        log.info(
            "Summing %d of the %d files of %s",
            len(new_paths),
            len(table.files),
            table.location,
        )
        trips = table.read_paths(new_paths, table.schema, file_name="file_name")
        partial_aggregates.append(
            _aggregate_measures(_select_measures(trips, "file_name"), "file_name")
        )
    file_sums_table.replace(union_all(partial_aggregates).hint("rebalance"))
    gold_count = _write_gold(_build_gold_rows(file_sums_table.read(), zones), gold_path)
    return require_equal_counts(
        {"silver trips": sum(table.row_count for table in tables), "gold": gold_count}
    )


def _select_measures(trips: DataFrame, *extra_columns: str) -> DataFrame:
    measure_exprs = (f"{expr} AS {name}" for name, expr in _MEASURE_EXPRS.items())
    return trips.withColumn("pickup_date", pickup_date()).selectExpr(
        *extra_columns, *_ZONE_DAY_KEYS, *measure_exprs
    )


def _aggregate_measures(measures_df: DataFrame, *keys: str) -> DataFrame:
    return measures_df.groupBy(*keys, *_ZONE_DAY_KEYS).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_EXPRS)
    )


def _build_gold_rows(measures_df: DataFrame, zones: DataFrame) -> DataFrame:
    totals = _aggregate_measures(measures_df).withColumn(
        "fare_per_mile", F.try_divide("rated_fares", "rated_miles")
    )
    enriched_df = with_zone_columns(
        totals, "pickup_zone_id", zones, zone_name="zone_name", district="district"
    )
    return enriched_df.select(
        *_ZONE_DAY_KEYS,
        "zone_name",
        "district",
        "trip_count",
        *_SUM_COLUMNS,
        "fare_per_mile",
    )


def _write_gold(df: DataFrame, gold_path: str) -> int:
    """Overwrite the gold dataset and return the total trip count read back from it."""
    replace_dataset(with_processed_at(df), gold_path)
    return (
        read_dataset(df.sparkSession, gold_path, df.schema)
        .agg(F.sum("trip_count"))
        .first()[0]
        or 0
    )
