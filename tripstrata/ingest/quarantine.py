"""Validate CSV files against a declared schema and quarantine invalid records instead of silently coercing them."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.csv_text import CsvField, parse_fields
from tripstrata.ingest.layouts import AlignedRecords, ColumnKey
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.plans.bronze import with_processed_at, write_bronze
from tripstrata.plans.checks import require_equal_counts
from tripstrata.session import TEXT_CONVERSION_SETTINGS, session_settings
from tripstrata.sources import storage
from tripstrata.sources.csv_lines import CsvFolderLines, CsvLines
from tripstrata.sources.datasets import replace_dataset
from tripstrata.sources.workspace import materialize

log = logging.getLogger(__name__)

ACCEPTED = "accepted"


class SplitCounts(NamedTuple):
    accepted: int
    quarantined: int


def validate_records(
    delivery: CsvLines, declared: Mapping[str, str], required_cols: Sequence[str]
) -> DataFrame:
    """Return each record's file_id, line_text, ``outcome``, ``bad_column`` and typed ``record`` struct.

    The outcome is the first match among missing_column (the header lacks one of ``required_cols``), field_count,
    bad_value (``bad_column`` is the leftmost unparseable column) and accepted. Undeclared columns remain strings.
    """
    aligned = AlignedRecords(delivery.headers, delivery.records)
    is_missing_required = reduce(
        or_,
        (aligned.place(ColumnKey(name)) < 0 for name in required_cols),
        F.lit(False),
    )
    outcome = (
        F.when(is_missing_required, "missing_column")
        .when(F.expr("size(fields) != width"), "field_count")
        .when(F.isnotnull("first_fault"), "bad_value")
        .otherwise(ACCEPTED)
    )
    return (
        _parse_records(aligned, declared)
        .withColumn("first_fault", F.array_min("faults"))
        .withColumn("outcome", outcome)
        .withColumn(
            "bad_column", F.expr("if(outcome = 'bad_value', first_fault.name, NULL)")
        )
        .select("file_id", "line_text", "outcome", "bad_column", "record")
    )


def summarize_unparseable_values(
    delivery: CsvLines, declared: Mapping[str, str]
) -> DataFrame:
    """Group unparseable values by declared column and ``shape``, with value count, file count and an example.

    The shape is the value with each run of digits replaced by 9, so ``$12.50`` and ``$7.00`` are grouped together.
    """
    parsed_df = _parse_records(
        AlignedRecords(delivery.headers, delivery.records), declared
    )
    return (
        parsed_df.select("file_id", F.inline_outer("faults"))
        .where(F.isnotnull("name"))
        .groupBy(
            F.col("name").alias("column_name"),
            F.regexp_replace("text", r"\d+", "9").alias("shape"),
        )
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("count(DISTINCT file_id) AS file_count"),
            F.expr("min(text) AS example"),
        )
    )


def load_with_quarantine(
    delivery: CsvFolderLines,
    bronze_path: str,
    quarantine_path: str,
    declared: Mapping[str, str],
    required_cols: Sequence[str],
    lines_in_bronze: bool = False,
) -> SplitCounts:
    """Overwrite bronze with the accepted records and the quarantine with the rejected ones.

    Rejected records keep their source file, raw line and rejection reason. The files are parsed once and both
    writes read the materialized validation results, so every record goes to exactly one output.
    ``lines_in_bronze`` also keeps the raw line of accepted records, which roughly doubles the size of bronze.
    """
    spark = delivery.files.sparkSession
    for source, target in [
        (delivery.folder, bronze_path),
        (delivery.folder, quarantine_path),
        (bronze_path, quarantine_path),
    ]:
        storage.require_source_outside_target(spark, source, target)
    is_accepted = F.col("outcome") == ACCEPTED
    validated_df = validate_records(delivery, declared, required_cols)
    if not lines_in_bronze:
        validated_df = validated_df.withColumn(
            "line_text", F.when(~is_accepted, F.col("line_text"))
        )
    with session_settings(spark, TEXT_CONVERSION_SETTINGS):
        validated_df = materialize(validated_df, "verdicts")
    accepted_df = validated_df.where(is_accepted).select(
        "file_id", "record.*", *(["line_text"] if lines_in_bronze else [])
    )
    file_names_df = broadcast_if_small(delivery.files.select("file_id", "file_name"))
    rejected_df = (
        validated_df.where(~is_accepted).drop("record").join(file_names_df, "file_id")
    )
    counts = SplitCounts(
        write_bronze(accepted_df, bronze_path),
        replace_dataset(with_processed_at(rejected_df), quarantine_path),
    )
    require_equal_counts(
        {"records": validated_df.count(), "bronze plus quarantine": sum(counts)}
    )
    log.info("Accepted %d records and quarantined %d", *counts)
    return counts


def _parse_records(aligned: AlignedRecords, declared: Mapping[str, str]) -> DataFrame:
    """Add the typed ``record`` struct and the ``faults`` array of parse errors.

    ``faults`` holds the position, name and raw text of each unparseable field, and null for other fields. The array
    itself is null if no parsed value is null.
    """
    keys = list(dict.fromkeys([*map(ColumnKey, declared), *aligned.slots]))
    value_names = {key: f"_value_{i}" for i, key in enumerate(keys)}
    fields = {
        name: CsvField(aligned.field(key), declared.get(key.name, "string"))
        for key, name in value_names.items()
    }
    record = F.struct(
        *(
            F.col(name).alias(key.name)
            for key, name in value_names.items()
            if key.repeat == 0
        )
    )
    null_flags = F.array(*(F.isnull(value_names[key]) for key in aligned.slots)).cast(
        "array<boolean>"
    )
    column_names = F.lit([key.name for key in aligned.slots]).cast("array<string>")

    def build_parse_error(is_null: Column, index: Column) -> Column:
        position = F.get("places", index)
        text = F.get("fields", position)
        error = F.struct(
            position.alias("place"),
            F.get(column_names, index).alias("name"),
            text.alias("text"),
        )
        return F.when(is_null & (text != ""), error)

    parse_errors = F.when(
        F.array_contains(null_flags, True), F.transform(null_flags, build_parse_error)
    )
    return aligned.rows.withColumns(parse_fields(fields)).withColumns(
        {"record": record, "faults": parse_errors}
    )
