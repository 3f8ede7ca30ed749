"""Commands for running the daily job and inspecting its layers."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tripstrata.cli.commands import (
    OUTPUT_ARGS,
    SILVER_RULE_ARGS,
    SOURCE_ARG,
    TYPES_ARG,
    CommandGroup,
    argument,
    key_value_option,
    parse_declared_types,
    write_or_show,
    layer,
    parse_silver_rule,
)
from tripstrata.ingest.receipt import ingest_files
from tripstrata.plans import adhoc, checks
from tripstrata.plans.bronze import CsvFormat, load_bronze
from tripstrata.plans.lakehouse import Lakehouse
from tripstrata.plans.refresh import RETRY_WAIT_SECONDS, DailyRefresh
from tripstrata.plans.silver import make_silver
from tripstrata.sources import storage
from tripstrata.sources.datasets import count_rows, dataset_path, read_dataset
from tripstrata.sources.object_store import require_writable

COMMANDS = CommandGroup()

_CSV_FORMAT_ARGS = (
    key_value_option(
        "--option",
        "an option of Spark's CSV reader, such as sep=; or multiLine=true",
        "NAME=VALUE",
    ),
    TYPES_ARG,
    argument(
        "--sampling-ratio",
        "share of the records to infer types from",
        type=float,
        default=1.0,
    ),
)


def _parse_csv_format(options: Namespace) -> CsvFormat:
    return CsvFormat(
        dict(options.option), parse_declared_types(options), options.sampling_ratio
    )


@COMMANDS.add(
    "refresh",
    SOURCE_ARG,
    layer("bronze"),
    layer("silver"),
    *_CSV_FORMAT_ARGS,
    *SILVER_RULE_ARGS,
    argument(
        "--write-check",
        "first prove that executors can write beside both datasets",
        action="store_true",
    ),
    argument(
        "--progress",
        "folder for this run's outcomes; give it again to resume after a stop",
    ),
    argument(
        "--retry-wait",
        "seconds before a failed step is tried again",
        type=float,
        default=RETRY_WAIT_SECONDS,
    ),
)
def refresh(spark: SparkSession, options: Namespace) -> None:
    """Run the daily job: load bronze, build silver and reconcile their row counts."""
    if options.write_check:
        for dataset in (options.bronze, options.silver):
            require_writable(spark, storage.parent(spark, dataset))
    DailyRefresh(
        spark,
        options.source,
        options.bronze,
        options.silver,
        rule=parse_silver_rule(options),
        csv_format=_parse_csv_format(options),
        progress=options.progress,
        retry_wait_seconds=options.retry_wait,
    ).run()


@COMMANDS.add("receive", SOURCE_ARG, layer("bronze"))
def receive(spark: SparkSession, options: Namespace) -> None:
    """Append new trip files to bronze, adding a record ID and the file's arrival time to each record."""
    ingest_files(spark, options.source, options.bronze)


@COMMANDS.add(
    "to-gold",
    SOURCE_ARG,
    layer("bronze"),
    layer("silver"),
    argument("zones", "the zones table"),
    layer("gold"),
)
def to_gold(spark: SparkSession, options: Namespace) -> None:
    """Ingest new trip files, merge them into silver and update gold; print the gold trip count."""
    lakehouse = Lakehouse(spark, options.bronze, options.silver)
    print(
        lakehouse.run(options.source, read_dataset(spark, options.zones), options.gold)
    )


@COMMANDS.add(
    "withdraw",
    layer("bronze"),
    layer("silver"),
    argument("files", "names of received files", nargs="+"),
)
def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back ingested files from bronze and silver, restoring the record versions they replaced."""
    Lakehouse(spark, options.bronze, options.silver).withdraw(options.files)


@COMMANDS.add("ingest", SOURCE_ARG, layer("bronze"), *_CSV_FORMAT_ARGS)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Overwrite bronze with the CSV files in a directory."""
    load_bronze(spark, options.source, options.bronze, _parse_csv_format(options))


@COMMANDS.add("silver", layer("bronze"), layer("silver"), *SILVER_RULE_ARGS)
def silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild silver from the stored bronze layer."""
    make_silver(spark, options.bronze, options.silver, parse_silver_rule(options))


@COMMANDS.add(
    "count",
    argument(
        "dataset", "a Parquet file, a folder of them, or a layer's folder or bucket"
    ),
)
def count(spark: SparkSession, options: Namespace) -> None:
    """Print only the row count of a dataset."""
    layer_dataset_path = dataset_path(options.dataset)
    print(
        count_rows(
            spark,
            (
                layer_dataset_path
                if storage.exists(spark, layer_dataset_path)
                else options.dataset
            ),
        )
    )


@COMMANDS.add("reconcile", layer("bronze"), layer("silver"))
def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Print the row count of bronze and silver, or fail if the counts differ."""
    print(checks.reconcile_layers(spark, options.bronze, options.silver))


@COMMANDS.add("write-check", argument("locations", "folders or buckets", nargs="+"))
def write_check(spark: SparkSession, options: Namespace) -> None:
    """Fail within seconds unless executors can write test.parquet to each location and read it back."""
    for location in options.locations:
        require_writable(spark, location)


@COMMANDS.add(
    "preview",
    layer("layer"),
    argument("--rows", "rows to fetch", type=int, default=adhoc.PREVIEW_ROWS),
    argument(
        "--order-by",
        "columns that decide which rows come",
        nargs="+",
        default=(),
        metavar="COLUMN",
    ),
)
def preview(spark: SparkSession, options: Namespace) -> None:
    """Fetch a few rows from a layer; print their count and the first five."""
    preview_df = adhoc.preview(spark, options.layer, options.rows, options.order_by)
    print(f"{preview_df.count()} rows fetched")
    preview_df.show(adhoc.SHOWN_ROWS, truncate=False)


@COMMANDS.add(
    "sql",
    layer("silver"),
    argument("statement", "a Spark SQL query over the table silver"),
    key_value_option("--table", "offer a further dataset as a table", "NAME=DATASET"),
    *OUTPUT_ARGS,
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against the stored silver layer."""
    write_or_show(
        adhoc.run_sql(
            spark, options.statement, {"silver": options.silver, **dict(options.table)}
        ),
        options,
    )


@COMMANDS.add("schema", layer("layer"), *OUTPUT_ARGS)
def schema(spark: SparkSession, options: Namespace) -> None:
    """Show the schema of a layer."""
    write_or_show(
        checks.build_schema_report(spark, {options.layer: options.layer}).drop("layer"),
        options,
    )


@COMMANDS.add("stamps", layer("layer"), *OUTPUT_ARGS)
def stamps(spark: SparkSession, options: Namespace) -> None:
    """Show whether a layer was written by a single run, and that run's processing timestamp."""
    write_or_show(checks.build_processed_at_report(spark, options.layer), options)
