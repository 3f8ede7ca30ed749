"""Bronze layer: store all source records as typed Parquet with a processing timestamp and no other changes."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.functions.columns import quoted_col
from tripstrata.functions.csv_text import (
    EXTENDED_FORMAT,
    CsvField,
    parse_fields,
    parse_field,
)
from tripstrata.operators.column_types import infer_types
from tripstrata.schema import PROCESSED_AT_COLUMN
from tripstrata.session import TEXT_CONVERSION_SETTINGS, session_settings
from tripstrata.sources import storage
from tripstrata.sources.csv_folder import (
    SKIPPED_LINE_PATTERN,
    CsvScan,
    translate_header_mismatch_error,
    require_csv_files,
    read_text_lines,
)
from tripstrata.sources.csv_screen import inspect_csv_files
from tripstrata.sources.datasets import replace_dataset
from tripstrata.sources.storage import StoredFile

log = logging.getLogger(__name__)

_TYPE_MISMATCH_PREFIX = "The sample suggested"


@dataclass(frozen=True)
class CsvFormat:
    """Read options and schema inference settings for a CSV source.

    ``options`` are passed to Spark's CSV reader, for example ``sep``, ``multiLine`` or ``mode``.
    ``types`` maps lower-case column names to explicit types; values that fail to parse become null. All other
    columns are inferred as the narrowest type that fits all their values.
    ``sampling_ratio`` below 1 infers types from that fraction of the records. If a value does not match its
    inferred type, the load is retried with inference over all records.
    """

    options: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    sampling_ratio: float = 1.0


DEFAULT_CSV_FORMAT = CsvFormat()


@dataclass(frozen=True)
class LoadReport:
    file_names: tuple[str, ...]
    rows: int
    schema: StructType


def with_processed_at(df: DataFrame) -> DataFrame:
    """Set the processing timestamp to one value for the whole write. An existing column is replaced in place."""
    return df.withColumn(PROCESSED_AT_COLUMN, F.current_timestamp())


def write_bronze(df: DataFrame, bronze: str) -> int:
    """Overwrite the bronze dataset with ``df`` plus a processing timestamp, and return the row count."""
    return replace_dataset(with_processed_at(df), bronze)


def write_converted_bronze(df: DataFrame, bronze: str) -> int:
    """Run ``write_bronze`` with the session settings needed to parse string values during the write."""
    with session_settings(df.sparkSession, TEXT_CONVERSION_SETTINGS):
        return write_bronze(df, bronze)


def load_bronze(
    spark: SparkSession,
    source: str,
    bronze: str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> LoadReport:
    """Overwrite the bronze dataset with the records of all CSV files in ``source`` (non-recursive).

    A lightweight first pass validates the headers and infers the schema before bronze is modified. The second pass
    casts, counts and writes the records without a shuffle.
    """
    files = require_csv_files(spark, source)
    storage.require_source_outside_target(spark, source, bronze)
    with translate_header_mismatch_error():
        typed_df = _read_typed_records(spark, files, csv_format)
        try:
            row_count = write_converted_bronze(typed_df, bronze)
        except (Py4JJavaError, PySparkException) as error:
            if not (
                type_mismatch := re.search(f"{_TYPE_MISMATCH_PREFIX}.*", str(error))
            ):
                raise
            log.warning("%s; inferring from all records instead", type_mismatch[0])
            return load_bronze(
                spark, source, bronze, replace(csv_format, sampling_ratio=1.0)
            )
    report = LoadReport(
        tuple(file.name for file in files),
        row_count,
        with_processed_at(typed_df).schema,
    )
    log.info(
        "Loaded %d rows into %s\n%s", report.rows, bronze, report.schema.treeString()
    )
    return report


def _read_typed_records(
    spark: SparkSession, files: Sequence[StoredFile], csv_format: CsvFormat
) -> DataFrame:
    if csv_format.sampling_ratio < 1:
        df = CsvScan(spark, files, csv_format.options).records()
        sampled_types = infer_types(df.sample(csv_format.sampling_ratio, seed=0))
        cast_exprs = {
            name: _cast_or_fail(name, data_type)
            for name, data_type in sampled_types.items()
        }
    elif csv_format.options:
        # Cast after reading: options such as dateFormat would make the reader expect different formats than inference used.
        df = CsvScan(spark, files, csv_format.options).records()
        cast_exprs = {
            name: quoted_col(name).try_cast(data_type)
            for name, data_type in infer_types(df).items()
        }
    else:
        df, cast_exprs = _read_with_inferred_types(spark, files, csv_format.types), {}
    declared = {
        name: data_type
        for name in df.columns
        if (data_type := csv_format.types.get(name.lower()))
    }
    cast_exprs |= (
        parse_fields(
            {
                name: CsvField(quoted_col(name), data_type)
                for name, data_type in declared.items()
            }
        )
        if declared
        else {}
    )
    if not cast_exprs:
        return df
    return df.select(
        *(cast_exprs.get(name, quoted_col(name)) for name in df.columns)
    ).toDF(*df.columns)


def _read_with_inferred_types(
    spark: SparkSession, files: Sequence[StoredFile], declared: Mapping[str, str]
) -> DataFrame:
    """Read all records with inferred types, leaving the ``declared`` columns as strings."""
    column_names, column_types, has_skipped_lines = inspect_csv_files(
        spark, files, declared
    )
    df = CsvScan(spark, files, names=column_names).records(column_types)
    if has_skipped_lines:
        skipped_df = read_text_lines(spark, files).where(
            F.col("line_text").rlike(SKIPPED_LINE_PATTERN)
        )
        df = df.union(
            skipped_df.select("line_text", *(F.lit(None) for _ in column_names[1:]))
        )
    return df


def _cast_or_fail(name: str, data_type: str) -> Column:
    error_message = F.concat(
        F.lit(f"{_TYPE_MISMATCH_PREFIX} {data_type} for {name}, but it holds: "),
        quoted_col(name),
    )
    return F.coalesce(
        parse_field(quoted_col(name), data_type, EXTENDED_FORMAT),
        F.when(quoted_col(name) != "", F.raise_error(error_message)),
    )
