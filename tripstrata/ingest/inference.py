"""Infer a separate schema for each CSV file, processing all files in one job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.csv_text import TypeFlags, resolve_type, split_fields
from tripstrata.operators.column_types import infer_types_by_position
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources.csv_lines import CsvFolderLines, CsvLines

SAMPLE_RECORDS = 500

_REPORT_COLUMNS = ("file_id", "ordinal", "column_name", "data_type")


def infer_file_schemas(delivery: CsvLines) -> DataFrame:
    """Return the column name and inferred type for each file and header position.

    The type is the first of int, bigint, double, date, timestamp, boolean and string that fits all values. Empty
    columns default to string, and duplicate names are suffixed with their position.
    """
    return _infer_schemas(delivery.headers, delivery.records).select(*_REPORT_COLUMNS)


def infer_sampled_file_schemas(
    delivery: CsvFolderLines, records_per_file: int = SAMPLE_RECORDS
) -> DataFrame:
    """Infer schemas like ``infer_file_schemas``, but read only about ``records_per_file`` records per file.

    The sample is spread across the file, so it also detects types that change partway through. ``judged_values``
    is the number of sampled values in the column; if a partially read file yields none, the type is null.
    ``misfit_share`` is a 95% upper confidence bound on the fraction of values that do not match the type, assuming
    mismatches are randomly distributed. It is 0 for string columns and for files that were read in full.
    """
    sample_df = delivery.sample(records_per_file)
    headers_df = sample_df.where("is_header").select(
        "file_id", split_fields("line_text").alias("names")
    )
    coverage_df = sample_df.groupBy("file_id").agg(
        F.bool_and("is_whole").alias("is_whole")
    )
    return (
        _infer_schemas(headers_df, sample_df.where("NOT is_header"))
        .join(coverage_df, "file_id")
        .withColumn(
            "data_type", F.expr("if(is_whole OR value_count > 0, data_type, NULL)")
        )
        .selectExpr(
            *_REPORT_COLUMNS,
            "value_count AS judged_values",
            """CASE WHEN is_whole OR data_type = 'string' THEN 0
                    WHEN value_count > 0 THEN least(3 / value_count, 1) END AS misfit_share""",
        )
    )


def _infer_schemas(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    widths_df = broadcast_if_small(
        headers_df.select("file_id", F.size("names").alias("width"))
    )
    fields = F.slice(split_fields("line_text"), 1, F.col("width"))
    type_flags_df = infer_types_by_position(
        records_df.join(widths_df, "file_id"), fields, "file_id"
    )
    columns_df = headers_df.select(
        "file_id", "names", F.posexplode("names").alias("position", "name")
    )
    is_duplicate = "size(filter(names, other -> lower(other) = lower(name))) > 1"
    return columns_df.join(type_flags_df, ["file_id", "position"], "left").select(
        "file_id",
        F.expr("position + 1 AS ordinal"),
        F.expr(f"if({is_duplicate}, name || position, name) AS column_name"),
        F.replace(resolve_type("fits", among=~TypeFlags.DECIMAL), F.lit("_ntz")).alias(
            "data_type"
        ),
        F.expr("coalesce(value_count, 0) AS value_count"),
    )
