"""Load CSV files with evolving schemas into a single bronze dataset."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripstrata.errors import HeaderMismatchError
from tripstrata.functions.csv_text import (
    EXTENDED_FORMAT,
    CsvField,
    parse_fields,
    parse_field,
)
from tripstrata.ingest.layouts import AlignedRecords, ColumnKey
from tripstrata.operators.column_types import infer_types
from tripstrata.plans.bronze import write_converted_bronze
from tripstrata.sources import storage
from tripstrata.sources.csv_lines import CsvFolderLines, CsvLines


def select_declared_columns(
    delivery: CsvLines, declared: Mapping[str, str]
) -> DataFrame:
    """Select file_id and the ``declared`` columns of every record. Missing or unparseable values become null."""
    aligned = AlignedRecords(delivery.headers, delivery.records)
    parsed = parse_fields(
        {
            name: CsvField(aligned.field(ColumnKey(name)), dtype)
            for name, dtype in declared.items()
        }
    )
    return aligned.rows.select("file_id", *parsed.values()).toDF("file_id", *parsed)


def union_records_by_name(delivery: CsvLines, declared: Mapping[str, str]) -> DataFrame:
    """Union the records of all files by case-insensitive column name, keeping each record's file_id.

    If a header has duplicate names, the first is used. Columns missing from a file are null. ``declared`` columns
    are cast to their type, and unparseable values become null. Other columns get the narrowest type that fits all
    their values.
    """
    aligned = AlignedRecords(delivery.headers, delivery.records)
    if "file_id" in aligned.names:
        raise HeaderMismatchError(
            "A header uses the name file_id, which is kept for the source file"
        )
    fields = {name: aligned.field(ColumnKey(name)) for name in aligned.names}
    undeclared = [name for name in fields if name not in declared]
    inferred_types = infer_types(
        aligned.rows.select(*(fields[name] for name in undeclared)).toDF(*undeclared)
    )
    parsed = parse_fields(
        {
            name: CsvField(field, declared[name])
            for name, field in fields.items()
            if name in declared
        }
    )
    columns = (
        (
            parsed[name]
            if name in declared
            else parse_field(field, inferred_types.get(name, "string"), EXTENDED_FORMAT)
        )
        for name, field in fields.items()
    )
    return aligned.rows.select("file_id", *columns).toDF("file_id", *fields)


def load_with_schema_evolution(
    delivery: CsvFolderLines, bronze_path: str, declared: Mapping[str, str]
) -> int:
    """Overwrite bronze with the records of all files, parsing each file by its own header. Return the row count."""
    storage.require_source_outside_target(
        delivery.files.sparkSession, delivery.folder, bronze_path
    )
    return write_converted_bronze(
        union_records_by_name(delivery, declared), bronze_path
    )
