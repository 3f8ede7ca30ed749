"""Queries that run the ingest audits and loaders against the landing archive in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.times import timestamp_ntz_lit
from tripstrata.ingest import audits, inference
from tripstrata.ingest.evolving import load_with_schema_evolution
from tripstrata.ingest.incremental import load_new_files
from tripstrata.ingest.multiline import load_multiline
from tripstrata.ingest.quarantine import (
    ACCEPTED,
    load_with_quarantine,
    summarize_unparseable_values,
)
from tripstrata.operators.column_types import conform_to_schema
from tripstrata.operators.frames import union_all
from tripstrata.plans.checks import reconcile_layers
from tripstrata.plans.queries import (
    SILVER_FILE_TYPES,
    create_layer_paths,
    restore_landing_folder,
)
from tripstrata.plans.silver import TAXI_RULE, prepare_for_export, make_silver
from tripstrata.schema import FEEDBACK_TYPES, TRIP_FILE_TYPES, TRIP_RECORD_TYPES
from tripstrata.sources import storage
from tripstrata.sources.csv_lines import CsvFolderLines
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.landing import (
    FEEDBACK,
    FLEETS,
    INBOX,
    DeliveryReplay,
    LandingArchive,
)
from tripstrata.sources.workspace import new_workspace

# Export schema of silver built from the fleet files. The two added columns are not declared to the loader.
FLEET_SILVER_TYPES = {
    "file_id": "bigint",
    **{
        name: dtype
        for name, dtype in SILVER_FILE_TYPES.items()
        if name != "fare_per_mile"
    },
    "congestion_fee": "double",
    "shared_ride": "boolean",
    "fare_per_mile": "double",
}


def _restore_deliveries(
    spark: SparkSession, data_dir: str, *folders: str
) -> list[CsvFolderLines]:
    """Restore each archived folder as CSV files, preserving the archive's file_id values."""
    archive = LandingArchive.read(spark, data_dir, *folders)
    root = archive.restore()
    return [
        CsvFolderLines(
            spark,
            storage.child(root, folder),
            register=archive.files.where(F.col("folder") == folder),
        )
        for folder in folders
    ]


def ingest_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded from each trip file, and how many of them are padded or truncated."""
    return union_all(
        map(
            audits.count_records_per_file,
            _restore_deliveries(spark, data_dir, INBOX, FLEETS),
        )
    ).select("file_id", "folder", "file_name", "rows_loaded", "short_rows", "long_rows")


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each fleet file from a full scan."""
    return inference.infer_file_schemas(
        LandingArchive.read(spark, data_dir, FLEETS).csv_lines()
    )


def sampled_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each trip file from a sample, with a bound on each column's type mismatch rate."""
    return union_all(
        map(
            inference.infer_sampled_file_schemas,
            _restore_deliveries(spark, data_dir, INBOX, FLEETS),
        )
    )


def raw_csv_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records of each trip file, with one row per field."""
    return audits.peek(LandingArchive.read(spark, data_dir, INBOX, FLEETS).csv_lines())


def header_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fleet file's header with the earliest delivered header."""
    return audits.detect_header_drift(
        LandingArchive.read(spark, data_dir, FLEETS).csv_lines()
    )


def resent_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of each inbox file duplicate earlier deliveries."""
    return audits.detect_resent_files(
        LandingArchive.read(spark, data_dir, INBOX).csv_lines()
    )


def unreadable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patterns of unparseable values in the fleet files, for follow-up with the data providers."""
    return summarize_unparseable_values(
        LandingArchive.read(spark, data_dir, FLEETS).csv_lines(), TRIP_RECORD_TYPES
    )


def delivery_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly coverage of each vendor's inbox files, including late deliveries and missing weeks."""
    return audits.compute_weekly_coverage(
        LandingArchive.read(spark, data_dir, INBOX).csv_lines()
    )


def ingest_evolving_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fleet files into bronze with schema evolution, then build and return the silver dataset."""
    (fleets,) = _restore_deliveries(spark, data_dir, FLEETS)
    layers = create_layer_paths(spark)
    load_with_schema_evolution(fleets, layers.bronze, TRIP_FILE_TYPES)
    make_silver(spark, *layers)
    reconcile_layers(spark, *layers)
    return conform_to_schema(
        prepare_for_export(read_dataset(spark, layers.silver)), FLEET_SILVER_TYPES
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fleet files with trip schema validation, and return each stored record's raw line and outcome."""
    (fleets,) = _restore_deliveries(spark, data_dir, FLEETS)
    bronze_path = create_layer_paths(spark).bronze
    quarantine_path = new_workspace(spark, "quarantine")
    load_with_quarantine(
        fleets,
        bronze_path,
        quarantine_path,
        TRIP_RECORD_TYPES,
        TAXI_RULE.operands,
        lines_in_bronze=True,
    )
    accepted_df = read_dataset(spark, bronze_path).select(
        "file_id", "line_text", F.lit(ACCEPTED).alias("outcome")
    )
    rejected_df = read_dataset(spark, quarantine_path).select(
        "file_id", "line_text", "outcome", "bad_column"
    )
    return rejected_df.unionByName(accepted_df, allowMissingColumns=True)


def ingest_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the multiline rider feedback files and return the bronze dataset."""
    bronze_path = create_layer_paths(spark).bronze
    load_multiline(
        spark,
        restore_landing_folder(spark, data_dir, FEEDBACK),
        bronze_path,
        FEEDBACK_TYPES,
    )
    return conform_to_schema(read_dataset(spark, bronze_path), FEEDBACK_TYPES)


def incremental_file_ingest(
    spark: SparkSession,
    data_dir: str,
    run_cutoffs: Sequence[str] = ("2024-02-01", "2024-03-01", "2024-03-01"),
) -> DataFrame:
    """Incrementally load the inbox as of each of ``run_cutoffs``, then the rest, and summarize bronze per file."""
    inbox = DeliveryReplay(LandingArchive.read(spark, data_dir), INBOX)
    bronze_path = create_layer_paths(spark).bronze
    for has_arrived in [
        *(F.col("arrived_at") < timestamp_ntz_lit(cutoff) for cutoff in run_cutoffs),
        F.lit(True),
    ]:
        inbox.show(has_arrived)
        load_new_files(spark, inbox.path, bronze_path)
    return (
        read_dataset(spark, bronze_path)
        .groupBy("file_name", F.col("run_no").cast("int").alias("run_no"))
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(fare_amount) AS fare_total"))
    )
