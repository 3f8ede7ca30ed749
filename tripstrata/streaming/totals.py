"""Streaming aggregations by hour, sliding window and cab, each stored in a snapshot table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_start,
    seconds_between,
)
from tripstrata.operators.frames import filter_by_keys
from tripstrata.operators.zones import with_zone_columns
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.streaming.redelivery import deduplicate_records
from tripstrata.streaming.settings import StreamSettings

ALLOWED_LATENESS_SECONDS = SECONDS_PER_DAY

CAB_STATUS_INPUT_COLUMNS = (
    "record_id",
    "cab_id",
    "dropoff_at",
    "dropoff_zone_id",
    "total_amount",
    "received_at",
)

_ZONE_HOUR_KEYS = ("hour_start", "pickup_zone_id")


def start_hourly_revenue(
    trips: DataFrame, totals: str, late_rows: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert row counts and revenue per pickup hour and zone into ``totals``, and append late rows to ``late_rows``.

    A row is late if it was received more than a day after its pickup hour ended. Lateness is computed from the row's
    timestamps rather than a watermark, so it does not depend on micro-batch boundaries. Each micro-batch is added to
    the stored totals exactly once.
    """
    spark = trips.sparkSession
    is_late = (
        seconds_between("hour_start", "received_at")
        > SECONDS_PER_HOUR + ALLOWED_LATENESS_SECONDS
    )

    def sum_by_zone_hour(metrics: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("on_time_rows", "late_rows", "revenue")
        )
        return metrics.groupBy(*_ZONE_HOUR_KEYS).agg(*sums)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        metrics = batch.select(
            *_ZONE_HOUR_KEYS,
            (~is_late).cast("int").alias("on_time_rows"),
            is_late.cast("int").alias("late_rows"),
            F.when(~is_late, F.col("total_amount")).alias("revenue"),
        )
        SnapshotTable(spark, late_rows).append(
            batch.where(is_late).hint("rebalance"), batch_id
        )
        table = SnapshotTable(spark, totals)
        updates = sum_by_zone_hour(metrics)
        if table.exists:
            updates = sum_by_zone_hour(
                updates.unionByName(
                    filter_by_keys(table.read(), updates, _ZONE_HOUR_KEYS, "semi")
                )
            )
        table.upsert(updates, _ZONE_HOUR_KEYS, _ZONE_HOUR_KEYS, batch_id)

    hourly_trips = trips.where(F.isnotnull("pickup_at")).withColumn(
        "hour_start", hour_start("pickup_at")
    )
    return settings.start(spark, hourly_trips.writeStream.foreachBatch(write_batch))


def compute_sliding_fare_per_mile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute row count and distance-weighted fare per mile by district, in one-hour windows with a 15-minute slide."""
    valid_trips = trips.where(
        "pickup_at IS NOT NULL AND fare_amount IS NOT NULL AND trip_distance > 0"
    )
    return (
        with_zone_columns(valid_trips, "pickup_zone_id", zones, district="district")
        .groupBy(F.window("pickup_at", "1 hour", "15 minutes"), "district")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(fare_amount) / sum(trip_distance) AS fare_per_mile"),
        )
        .selectExpr(
            "window.start AS window_start", "district", "row_count", "fare_per_mile"
        )
    )


def start_sliding_fares(
    trips: DataFrame, zones: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that upserts the output of ``compute_sliding_fare_per_mile`` into ``target``.

    Windows are never evicted, so state grows by 96 rows per district per day.
    """
    windowed_fares = compute_sliding_fare_per_mile(trips, zones)
    return _start_upsert_stream(
        windowed_fares, target, ["window_start", "district"], settings
    )


def compute_cab_status(trips: DataFrame) -> DataFrame:
    """Compute each cab's record count, revenue, and latest dropoff time and zone, regardless of arrival order."""
    latest_trip_sql = "max(if(dropoff_at IS NULL, NULL, struct(dropoff_at, received_at, record_id, dropoff_zone_id)))"
    return (
        deduplicate_records(
            trips.where(F.isnotnull("cab_id")).select(*CAB_STATUS_INPUT_COLUMNS)
        )
        .groupBy("cab_id")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("sum(total_amount) AS revenue"),
            F.expr("max(received_at) AS last_received_at"),
            F.expr(f"{latest_trip_sql}.record_id AS last_record_id"),
            F.expr(f"{latest_trip_sql}.dropoff_at AS last_dropoff_at"),
            F.expr(f"{latest_trip_sql}.dropoff_zone_id AS last_zone_id"),
        )
    )


def start_cab_status(
    trips: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that upserts the output of ``compute_cab_status`` into ``target``."""
    return _start_upsert_stream(compute_cab_status(trips), target, ["cab_id"], settings)


def _start_upsert_stream(
    totals: DataFrame, target: str, keys: Sequence[str], settings: StreamSettings
) -> StreamingQuery:
    """Start an update-mode query that upserts each micro-batch's changed rows into ``target``."""
    spark = totals.sparkSession

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        SnapshotTable(spark, target).upsert(updates, keys, keys, batch_id)

    return settings.start(
        spark, totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
