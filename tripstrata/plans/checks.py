"""Checks on stored layers: row counts, schemas and processing timestamps."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.errors import CountMismatchError
from tripstrata.operators.frames import create_local_df, union_all
from tripstrata.schema import PROCESSED_AT_COLUMN
from tripstrata.sources.datasets import read_dataset, row_count

log = logging.getLogger(__name__)

_SCHEMA_REPORT_SCHEMA = (
    "layer string, ordinal int, column_name string, data_type string, nullable boolean"
)


def require_equal_counts(counts: Mapping[str, int]) -> int:
    """Return the common row count, or raise ``CountMismatchError`` listing every count if they differ."""
    if len(set(counts.values())) > 1:
        raise CountMismatchError(
            "Row counts differ: "
            + ", ".join(f"{name} {count}" for name, count in counts.items())
        )
    common_count = next(iter(counts.values()))
    log.info("%s agree on %d rows", " and ".join(counts), common_count)
    return common_count


def count_datasets(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Return one row with ``dataset`` and ``row_count`` for each named location."""
    return union_all(
        row_count(spark, location).select(F.lit(name).alias("dataset"), "row_count")
        for name, location in locations.items()
    )


def count_layers(spark: SparkSession, bronze: str, silver: str) -> DataFrame:
    """Return a single row with ``bronze_rows``, ``silver_rows`` and ``counts_match``."""
    counts_df = (
        row_count(spark, bronze)
        .toDF("bronze_rows")
        .withColumn("silver_rows", row_count(spark, silver).scalar())
    )
    return counts_df.withColumn("counts_match", F.expr("bronze_rows = silver_rows"))


def reconcile_layers(spark: SparkSession, bronze: str, silver: str) -> int:
    """Return the row count of bronze and silver, or raise ``CountMismatchError`` if they differ."""
    counts = count_layers(spark, bronze, silver).first()
    return require_equal_counts(
        {"bronze": counts.bronze_rows, "silver": counts.silver_rows}
    )


def build_schema_report(spark: SparkSession, layers: Mapping[str, str]) -> DataFrame:
    """Return one row per column of each named layer, in schema order."""
    report_rows = [
        (layer, ordinal, field.name, field.dataType.simpleString(), field.nullable)
        for layer, location in layers.items()
        for ordinal, field in enumerate(read_dataset(spark, location).schema, start=1)
    ]
    return create_local_df(spark, report_rows, _SCHEMA_REPORT_SCHEMA)


def build_processed_at_report(spark: SparkSession, location: str) -> DataFrame:
    """Summarize a layer's processing timestamps in one row. A full overwrite leaves one distinct value and no nulls."""
    timestamp_counts_df = (
        read_dataset(spark, location)
        .groupBy(PROCESSED_AT_COLUMN)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return timestamp_counts_df.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        f"coalesce(sum(rows) FILTER (WHERE {PROCESSED_AT_COLUMN} IS NULL), 0) AS null_stamps",
        f"count({PROCESSED_AT_COLUMN}) AS distinct_stamps",
        f"max({PROCESSED_AT_COLUMN}) AS processed_at",
    )
