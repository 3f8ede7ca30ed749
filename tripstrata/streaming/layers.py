"""Streaming ingestion into the bronze and silver layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstrata.operators.column_types import conform_to_schema
from tripstrata.plans.bronze import with_processed_at
from tripstrata.plans.silver import TAXI_RULE, SilverRule
from tripstrata.schema import TRIP_FILE_TYPES
from tripstrata.sources import storage
from tripstrata.sources.csv_folder import (
    CSV_DIALECT,
    source_file_name,
    build_string_schema,
)
from tripstrata.streaming.settings import StreamSettings


def start_csv_to_bronze(
    spark: SparkSession,
    source: str,
    bronze: str,
    settings: StreamSettings,
    column_types: Mapping[str, str] = TRIP_FILE_TYPES,
) -> StreamingQuery:
    """Ingest each CSV file directly under ``source`` into bronze exactly once, adding a ``file_name`` column.

    Fields map to ``column_types`` by position, and unparseable values become null. Files must arrive atomically.
    """
    reader = settings.reader(spark, build_string_schema(list(column_types))).options(
        header=True, **CSV_DIALECT
    )
    # Without this, a file name containing a glob character makes Spark read the other files in its batch twice.
    reader = reader.option("recursiveFileLookup", True)
    raw_df = reader.csv(storage.child(storage.escape_glob(source), "*.csv"))
    # The glob also matches subfolders whose names end in .csv, so filter out the files inside them.
    csv_ancestor_count = storage.child(storage.qualify_path(spark, source), "").count(
        ".csv/"
    )
    raw_df = raw_df.where(
        f"regexp_count(_metadata.file_path, '[.]csv/') = {csv_ancestor_count}"
    )
    records = conform_to_schema(
        raw_df.withColumn("file_name", source_file_name()),
        {"file_name": "string", **column_types},
    )
    return settings.start(spark, with_processed_at(records).writeStream, parquet=bronze)


def start_bronze_to_silver(
    bronze: DataFrame,
    silver: str,
    settings: StreamSettings,
    rule: SilverRule = TAXI_RULE,
) -> StreamingQuery:
    """Transform the ``bronze`` stream with the same rule as the daily batch job and append it to ``silver``."""
    return settings.start(
        bronze.sparkSession, rule.apply(bronze).writeStream, parquet=silver
    )
