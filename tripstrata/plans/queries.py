"""Run the daily job and its checks on a directory of input tables. Each call writes its layers to a new workspace."""

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.errors import NoInputError
from tripstrata.functions.columns import quoted_col
from tripstrata.functions.times import timestamp_ntz_lit
from tripstrata.ingest.receipt import deliveries
from tripstrata.operators.column_types import conform_to_schema, cast_column
from tripstrata.operators.frames import create_local_df
from tripstrata.plans import adhoc, checks
from tripstrata.plans.bronze import load_bronze, write_bronze
from tripstrata.plans.lakehouse import Lakehouse
from tripstrata.plans.refresh import DailyRefresh
from tripstrata.plans.silver import (
    TAXI_RULE,
    prepare_for_export,
    make_silver,
    write_silver,
)
from tripstrata.schema import FARE_PER_MILE_COLUMN, PROCESSED_AT_COLUMN, TRIP_FILE_TYPES
from tripstrata.sources import storage
from tripstrata.sources.csv_folder import find_csv_files, require_csv_files
from tripstrata.sources.datasets import dataset_path, read_dataset
from tripstrata.sources.landing import INBOX, DeliveryReplay, LandingArchive
from tripstrata.sources.object_store import ObjectStore, require_writable
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.sources.tables import read_trips, read_zones, table_path
from tripstrata.sources.workspace import materialize, new_workspace

INPUT_TABLES = ("trips", "landing_lines", "landing_files", "zones", "tariffs")

# Export schema of the silver layer when it is built from trip files.
SILVER_FILE_TYPES = {
    **{
        name: data_type
        for name, data_type in TRIP_FILE_TYPES.items()
        if name not in map(str.lower, TAXI_RULE.drop)
    },
    "fare_per_mile": "double",
}

PAYMENT_SUMMARY_STATEMENT = """
    SELECT vendor_id,
           payment_type,
           count(*) AS row_count,
           count(`Fare per mile`) AS rated_rows,
           avg(`Fare per mile`) AS mean_fare_per_mile,
           max(`Fare per mile`) AS max_fare_per_mile,
           sum(total_amount) AS revenue
    FROM silver
    GROUP BY vendor_id, payment_type
"""

_PROCESSED_AT_REPORT_SCHEMA = "row_count bigint, null_stamps bigint, distinct_stamps bigint, processed_at timestamp"


class LayerPaths(NamedTuple):
    bronze: str
    silver: str


def create_layer_paths(spark: SparkSession) -> LayerPaths:
    """Return bronze and silver dataset paths in a new workspace."""
    root = new_workspace(spark, "layers")
    return LayerPaths(
        *(dataset_path(storage.child(root, layer)) for layer in LayerPaths._fields)
    )


def restore_landing_folder(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Extract one folder of the landing archive to files and return its path."""
    return storage.child(LandingArchive.read(spark, data_dir, folder).restore(), folder)


def prepare_silver(spark: SparkSession, data_dir: str) -> str:
    """Build silver directly from the trips table and return its path."""
    silver = create_layer_paths(spark).silver
    write_silver(read_trips(spark, data_dir), silver)
    return silver


def prepare_layers(spark: SparkSession, data_dir: str) -> LayerPaths:
    """Write the trips table to bronze, build silver from it, and return both paths."""
    layers = create_layer_paths(spark)
    write_bronze(read_trips(spark, data_dir), layers.bronze)
    make_silver(spark, *layers)
    return layers


def csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's CSV files into bronze with inferred types, and return the stored records."""
    bronze = create_layer_paths(spark).bronze
    load_bronze(spark, restore_landing_folder(spark, data_dir, INBOX), bronze)
    return conform_to_schema(read_dataset(spark, bronze), TRIP_FILE_TYPES)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips table to bronze, build silver from it, and return the silver dataset."""
    return prepare_for_export(
        read_dataset(spark, prepare_layers(spark, data_dir).silver)
    )


def count_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table."""
    return checks.count_datasets(
        spark, {name: table_path(data_dir, name) for name in INPUT_TABLES}
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the inbox and return the silver dataset."""
    layers = create_layer_paths(spark)
    DailyRefresh(
        spark,
        restore_landing_folder(spark, data_dir, INBOX),
        *layers,
        retry_wait_seconds=0,
    ).run()
    return conform_to_schema(
        prepare_for_export(read_dataset(spark, layers.silver)), SILVER_FILE_TYPES
    )


def daily_refresh_rerun(
    spark: SparkSession,
    data_dir: str,
    first_run_at: str = "2024-03-01",
    retained_from: str = "2024-02-01",
) -> DataFrame:
    """Run the daily job three times into the same paths with changing input, and return layer totals per run.

    The first run reads files that arrived before ``first_run_at``; the other two read files that arrived on or
    after ``retained_from``.
    """
    inbox = DeliveryReplay(LandingArchive.read(spark, data_dir), INBOX)
    layers = create_layer_paths(spark)
    is_early = F.col("arrived_at") < timestamp_ntz_lit(first_run_at)
    is_recent = F.col("arrived_at") >= timestamp_ntz_lit(retained_from)
    run_totals = []
    for run_no, file_filter in enumerate([is_early, is_recent, is_recent], start=1):
        inbox.show(file_filter)
        refresh = DailyRefresh(spark, inbox.path, *layers, retry_wait_seconds=0)
        refresh.run()
        counts = [
            refresh.outcomes[step].row_count
            for step in ("count_bronze", "count_silver")
        ]
        silver_df = read_dataset(spark, layers.silver)
        fare_stats = silver_df.agg(
            F.sum(cast_column(silver_df, "fare_amount", "double")),
            F.count(quoted_col(FARE_PER_MILE_COLUMN)),
        ).first()
        run_totals.append(
            (run_no, len(find_csv_files(spark, inbox.path)), *counts, *fare_stats)
        )
    return create_local_df(
        spark,
        run_totals,
        "run_no int, csv_files bigint, bronze_rows bigint, silver_rows bigint, fare_total double, rated_rows bigint",
    )


def object_store_layers(
    spark: SparkSession,
    data_dir: str,
    bronze_bucket: str | None = None,
    silver_bucket: str | None = None,
) -> DataFrame:
    """Verify write access to two buckets, run the daily job into them, and summarize each layer.

    Buckets are URIs such as ``s3a://bronze``. An omitted bucket defaults to a workspace on the cluster's
    shared storage.
    """
    ObjectStore.from_environment(os.environ).connect(spark)
    buckets = [
        bucket or new_workspace(spark, "bucket")
        for bucket in (bronze_bucket, silver_bucket)
    ]
    for bucket in buckets:
        require_writable(spark, bucket)
    layers = LayerPaths(*map(dataset_path, buckets))
    DailyRefresh(
        spark,
        restore_landing_folder(spark, data_dir, INBOX),
        *layers,
        retry_wait_seconds=0,
    ).run()
    report_rows = [
        (
            layer,
            storage.qualify_path(spark, location).partition(":")[0],
            *checks.build_processed_at_report(spark, location).first(),
        )
        for layer, location in layers._asdict().items()
    ]
    return create_local_df(
        spark, report_rows, f"layer string, store string, {_PROCESSED_AT_REPORT_SCHEMA}"
    ).drop("processed_at")


def csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox into bronze, upsert each trip's latest version into silver, and return the resulting gold."""
    source, arrivals_df = _restore_inbox_with_arrivals(spark, data_dir)
    gold = new_workspace(spark, "gold")
    Lakehouse(spark, *create_layer_paths(spark)).run(
        source, read_zones(spark, data_dir), gold, arrivals_df
    )
    return read_dataset(spark, gold).drop(PROCESSED_AT_COLUMN)


def withdraw_delivered_files(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-03-18",
    last_day: str = "2024-03-24",
) -> DataFrame:
    """Load the inbox, roll back the files that arrived in the inclusive date range, and return the silver dataset.

    ``restored`` flags the trips that reverted to an earlier version.
    """
    source, arrivals_df = _restore_inbox_with_arrivals(spark, data_dir)
    lakehouse = Lakehouse(spark, *create_layer_paths(spark))
    lakehouse.load(source, arrivals_df)
    manifest = deliveries(SnapshotTable(spark, lakehouse.bronze))
    file_names = [
        entry.file_name
        for entry in manifest
        if first_day <= entry.arrived_at[:10] <= last_day
    ]
    affected_trips_df = materialize(
        read_dataset(spark, lakehouse.silver)
        .where(F.col("file_name").isin(file_names))
        .select("trip_id")
    )
    lakehouse.withdraw(file_names)
    return (
        prepare_for_export(read_dataset(spark, lakehouse.silver))
        .join(affected_trips_df.withColumn("restored", F.lit(True)), "trip_id", "left")
        .select(
            "trip_id",
            "file_name",
            "pickup_at",
            "total_amount",
            "fare_per_mile",
            "restored",
        )
        .fillna(False, "restored")
    )


def _restore_inbox_with_arrivals(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame]:
    return (
        restore_landing_folder(spark, data_dir, INBOX),
        LandingArchive.read(spark, data_dir, INBOX).files,
    )


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the empty-input check on each landing folder and return its file counts and exit code."""
    archive = LandingArchive.read(spark, data_dir)
    root = archive.without_content().restore()
    results = []
    for (folder,) in archive.files.select("folder").distinct().toLocalIterator():
        source = storage.child(root, folder)
        try:
            csv_file_count, exit_code = len(require_csv_files(spark, source)), 0
        except NoInputError:
            csv_file_count, exit_code = 0, 1
        results.append(
            (folder, len(storage.list_files(spark, source)), csv_file_count, exit_code)
        )
    return create_local_df(
        spark,
        results,
        "folder string, all_files bigint, csv_files bigint, exit_code int",
    )


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the silver dataset."""
    return prepare_for_export(adhoc.preview(spark, prepare_silver(spark, data_dir)))


def adhoc_sql_over_silver(
    spark: SparkSession, data_dir: str, statement: str = PAYMENT_SUMMARY_STATEMENT
) -> DataFrame:
    """Run a SQL statement against the silver dataset. Defaults to a summary by vendor and payment type."""
    return adhoc.run_sql(spark, statement, {"silver": prepare_silver(spark, data_dir)})


def layer_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schemas of the bronze and silver datasets, one row per column."""
    return checks.build_schema_report(spark, prepare_layers(spark, data_dir)._asdict())


def layer_stamp_audit(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Report each layer's processing timestamps after every write, over successive runs into the same paths."""
    trips_df = read_trips(spark, data_dir)
    layers = create_layer_paths(spark)
    report_rows = []
    for run_no in range(1, runs + 1):
        write_bronze(trips_df, layers.bronze)
        report_rows.append(
            (
                run_no,
                "bronze",
                *checks.build_processed_at_report(spark, layers.bronze).first(),
            )
        )
        make_silver(spark, *layers)
        report_rows.append(
            (
                run_no,
                "silver",
                *checks.build_processed_at_report(spark, layers.silver).first(),
            )
        )
    return create_local_df(
        spark, report_rows, f"run_no int, layer string, {_PROCESSED_AT_REPORT_SCHEMA}"
    )
