"""CLI commands for irregular CSV deliveries, silver table maintenance and streaming jobs."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from tripstrata.cli.commands import (
    OUTPUT_ARGS,
    SOURCE_ARG,
    TYPES_ARG,
    CommandGroup,
    argument,
    parse_declared_types,
    write_or_show,
    layer,
)
from tripstrata.ingest import audits, inference
from tripstrata.ingest.evolving import load_with_schema_evolution
from tripstrata.ingest.incremental import load_new_files
from tripstrata.ingest.multiline import load_multiline
from tripstrata.ingest.quarantine import (
    load_with_quarantine,
    summarize_unparseable_values,
)
from tripstrata.maintenance import compaction, late_days
from tripstrata.maintenance.diff import diff_snapshots
from tripstrata.maintenance.upsert import read_published_silver, upsert_latest
from tripstrata.operators.records import get_current_trips
from tripstrata.plans.checks import reconcile_layers
from tripstrata.plans.silver import TAXI_RULE
from tripstrata.schema import TRIP_FILE_TYPES
from tripstrata.sources.csv_lines import CsvFolderLines
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.sources.storage import require_source_outside_target
from tripstrata.streaming import corrections, layers, redelivery, totals
from tripstrata.streaming.settings import StreamSettings

COMMANDS = CommandGroup()

_AUDITS = {
    "counts": audits.count_records_per_file,
    "peek": audits.peek,
    "headers": audits.detect_header_drift,
    "resent": audits.detect_resent_files,
    "types": inference.infer_file_schemas,
    "sampled-types": inference.infer_sampled_file_schemas,
    "unreadable": partial(summarize_unparseable_values, declared=TRIP_FILE_TYPES),
    "coverage": audits.compute_weekly_coverage,
}

_TARGET_ARG = argument("target", "table to keep current")
_STREAM_ARGS = (
    argument(
        "--checkpoint",
        "shared folder for the stream's progress; give it again to resume",
        required=True,
    ),
    argument(
        "--every",
        "keep running, with a batch at this interval, such as '1 minute'; by default catch up and end",
    ),
    argument("--files-per-batch", "most files to take into one batch", type=int),
    argument(
        "--state-partitions",
        "partitions of the stream's state, fixed at its first start",
        type=int,
    ),
)


def _resolve_trip_types(options: Namespace) -> dict[str, str]:
    return parse_declared_types(options) or TRIP_FILE_TYPES


def _parse_stream_settings(options: Namespace) -> StreamSettings:
    return StreamSettings(
        options.checkpoint,
        options.every,
        options.files_per_batch,
        options.state_partitions,
    )


@COMMANDS.add(
    "audit",
    argument("audit", "what to report", choices=_AUDITS),
    SOURCE_ARG,
    *OUTPUT_ARGS
)
def audit(spark: SparkSession, options: Namespace) -> None:
    """Audit the CSV files in a folder without loading them."""
    delivery = CsvFolderLines(spark, options.source)
    report = _AUDITS[options.audit](delivery).drop("file_name")
    if "file_id" in report.columns:
        sort_columns = [
            name for name in ("file_id", "row_no", "ordinal") if name in report.columns
        ]
        report = (
            delivery.files.select("file_id", "file_name")
            .join(report, "file_id")
            .orderBy(*sort_columns)
        )
    write_or_show(report, options)


@COMMANDS.add("ingest-evolving", SOURCE_ARG, layer("bronze"), TYPES_ARG)
def ingest_evolving(spark: SparkSession, options: Namespace) -> None:
    """Overwrite bronze from CSV files with differing headers, matching columns by name."""
    print(
        load_with_schema_evolution(
            CsvFolderLines(spark, options.source),
            options.bronze,
            _resolve_trip_types(options),
        )
    )


@COMMANDS.add(
    "ingest-quarantine",
    SOURCE_ARG,
    layer("bronze"),
    argument("quarantine", "dataset for the refused records"),
    TYPES_ARG,
    argument(
        "--require",
        "columns that every header must have",
        nargs="*",
        default=TAXI_RULE.operands,
    ),
)
def ingest_quarantine(spark: SparkSession, options: Namespace) -> None:
    """Overwrite bronze with the valid CSV records and quarantine the rest with a rejection reason."""
    delivery = CsvFolderLines(spark, options.source)
    load_with_quarantine(
        delivery,
        options.bronze,
        options.quarantine,
        _resolve_trip_types(options),
        options.require,
    )


@COMMANDS.add("ingest-multiline", SOURCE_ARG, layer("bronze"), TYPES_ARG)
def ingest_multiline(spark: SparkSession, options: Namespace) -> None:
    """Overwrite bronze from CSV files with multiline quoted fields."""
    print(
        load_multiline(
            spark, options.source, options.bronze, parse_declared_types(options)
        )
    )


@COMMANDS.add("ingest-new", SOURCE_ARG, layer("bronze"), TYPES_ARG)
def ingest_new(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new CSV files into bronze."""
    load_new_files(spark, options.source, options.bronze, _resolve_trip_types(options))


@COMMANDS.add(
    "upsert",
    layer("batch"),
    layer("silver"),
    argument("unkeyed", "table for records without a trip_id"),
)
def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert a batch of records into a silver table of current trips."""
    upsert_latest(read_dataset(spark, options.batch), options.silver, options.unkeyed)


@COMMANDS.add(
    "silver-by-date",
    layer("bronze"),
    layer("silver"),
    argument(
        "--received-since",
        "replace only the dates touched by rows received from this time on",
    ),
)
def silver_by_date(spark: SparkSession, options: Namespace) -> None:
    """Write silver partitioned by pickup date, either in full or only the partitions with late-arriving rows."""
    require_source_outside_target(spark, options.bronze, options.silver)
    bronze = read_dataset(spark, options.bronze)
    if options.received_since:
        late_days.reload_dates(bronze, options.silver, options.received_since)
    else:
        late_days.write_by_date(bronze, options.silver)


@COMMANDS.add(
    "compact",
    layer("silver"),
    argument(
        "--file-megabytes",
        "size to aim for",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
    ),
)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact silver into fewer, larger files, partitioned by pickup month unless it is an upsert target."""
    table = SnapshotTable(spark, options.silver)
    compact_fn = (
        compaction.compact_merged_table
        if table.exists and not table.divided_by
        else compaction.compact
    )
    compact_fn(spark, options.silver, options.file_megabytes * 2**20)


@COMMANDS.add("publish", layer("silver"))
def publish(spark: SparkSession, options: Namespace) -> None:
    """Complete an interrupted merge, verify that the silver folder holds the current rows, and print the row count."""
    print(read_published_silver(spark, options.silver).count())


@COMMANDS.add(
    "superseded", argument("table", "location of a merged or compacted table")
)
def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the files that a table no longer references. Nothing is deleted."""
    for file in SnapshotTable(spark, options.table).superseded_files():
        print(file)


@COMMANDS.add("diff", layer("old"), layer("new"), *OUTPUT_ARGS)
def diff(spark: SparkSession, options: Namespace) -> None:
    """List the trips added, removed or changed between two snapshots."""
    old, new = (
        get_current_trips(read_dataset(spark, location))
        for location in (options.old, options.new)
    )
    write_or_show(diff_snapshots(old, new), options)


@COMMANDS.add("stream-bronze", SOURCE_ARG, layer("bronze"), TYPES_ARG, *_STREAM_ARGS)
def stream_bronze(spark: SparkSession, options: Namespace) -> None:
    """Append each new CSV file to bronze exactly once."""
    query = layers.start_csv_to_bronze(
        spark,
        options.source,
        options.bronze,
        _parse_stream_settings(options),
        _resolve_trip_types(options),
    )
    query.awaitTermination()


def _run_bronze_stream(
    spark: SparkSession, options: Namespace, start_query, *args: object
) -> None:
    settings = _parse_stream_settings(options)
    start_query(
        settings.read_parquet(spark, options.bronze), *args, settings
    ).awaitTermination()


@COMMANDS.add("stream-silver", layer("bronze"), layer("silver"), *_STREAM_ARGS)
def stream_silver(spark: SparkSession, options: Namespace) -> None:
    """Append new bronze rows to silver and reconcile the row counts once caught up."""
    _run_bronze_stream(spark, options, layers.start_bronze_to_silver, options.silver)
    reconcile_layers(spark, options.bronze, options.silver)


@COMMANDS.add("stream-once", layer("bronze"), _TARGET_ARG, *_STREAM_ARGS)
def stream_once(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate redelivered records so that each is stored once."""
    _run_bronze_stream(spark, options, redelivery.start_deduplication, options.target)


@COMMANDS.add(
    "stream-hourly",
    layer("bronze"),
    _TARGET_ARG,
    argument("late", "table for the late rows"),
    *_STREAM_ARGS
)
def stream_hourly(spark: SparkSession, options: Namespace) -> None:
    """Maintain row counts and revenue per hour and pickup zone."""
    _run_bronze_stream(
        spark, options, totals.start_hourly_revenue, options.target, options.late
    )


@COMMANDS.add(
    "stream-fares",
    layer("bronze"),
    argument("zones", "the zones table"),
    _TARGET_ARG,
    *_STREAM_ARGS
)
def stream_fares(spark: SparkSession, options: Namespace) -> None:
    """Maintain each district's fare per mile over sliding one-hour windows."""
    _run_bronze_stream(
        spark,
        options,
        totals.start_sliding_fares,
        read_dataset(spark, options.zones),
        options.target,
    )


@COMMANDS.add("stream-cabs", layer("bronze"), _TARGET_ARG, *_STREAM_ARGS)
def stream_cabs(spark: SparkSession, options: Namespace) -> None:
    """Maintain each cab's revenue and last known location."""
    _run_bronze_stream(spark, options, totals.start_cab_status, options.target)


@COMMANDS.add(
    "stream-alerts",
    layer("bronze"),
    _TARGET_ARG,
    argument("history", "table for the records seen"),
    *_STREAM_ARGS
)
def stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Emit an alert when a trip is resent within three days with a different total."""
    _run_bronze_stream(
        spark,
        options,
        corrections.start_correction_alerts,
        options.target,
        options.history,
    )
