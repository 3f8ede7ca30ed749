"""Load CSV files with multiline quoted fields.

Spark's ``multiLine`` option reads each file in a single task. This module keeps files splittable by tracking quote
parity: a line starts inside a quoted field if and only if an odd number of quotes precede it in the file. Quotes
are counted per block and then accumulated across blocks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.errors import RecordTooLongError
from tripstrata.functions.csv_text import is_blank
from tripstrata.ingest.evolving import union_records_by_name
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.plans.bronze import write_converted_bronze
from tripstrata.session import use_fixed_splits
from tripstrata.sources import storage
from tripstrata.sources.csv_lines import CsvFolderLines, CsvLines
from tripstrata.sources.workspace import materialize

# A record this large indicates an unclosed quote. Fail the load instead of letting a task run out of memory.
MAX_RECORD_BYTES = 256 * 2**20


def assemble_records(
    delivery: CsvLines, longest_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Merge physical lines into records. The schema matches the input lines, with a full record in line_text."""
    quote_count = F.expr(
        """octet_length(line_text) - octet_length(replace(line_text, '"'))"""
    )
    lines_df = delivery.lines.withColumn("quotes", quote_count)
    preceding_blocks = (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = (
        lines_df.groupBy("file_id", "block")
        .agg(F.sum("quotes").alias("quotes"))
        .select(
            "file_id",
            "block",
            F.coalesce(F.sum("quotes").over(preceding_blocks), F.lit(0)).alias(
                "carried"
            ),
        )
    )

    running_window = (
        Window.partitionBy("file_id", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fragments_df = (
        lines_df.withColumn("quotes_in_block", F.sum("quotes").over(running_window))
        .join(
            broadcast_if_small(materialize(blocks_df, "blocks")), ["file_id", "block"]
        )
        .withColumn("opens", F.expr("(carried + quotes_in_block - quotes) % 2 = 0"))
        .withColumn("closes", F.expr("(carried + quotes_in_block) % 2 = 0"))
        .withColumn("piece", F.count_if("opens").over(running_window))
        .groupBy("file_id", "block", "piece")
        .agg(
            F.min("line_no").alias("line_no"),
            _concat_lines("line_no").alias("line_text"),
            F.bool_or("opens").alias("opens"),
            F.bool_or("closes").alias("closes"),
        )
    )

    output_cols = ["file_id", "block", "line_no", "line_text"]
    fragments_df = materialize(fragments_df, "pieces")
    merged_df = materialize(
        _merge_across_blocks(
            fragments_df.where("NOT (opens AND closes)"), longest_record_bytes
        ),
        "joined",
    )
    if (
        oversized := merged_df.where(F.col("size") > longest_record_bytes)
        .select("file_id", "size")
        .first()
    ):
        file_name = (
            delivery.files.where(F.col("file_id") == oversized.file_id)
            .first()
            .file_name
        )
        raise RecordTooLongError(
            f"A record of {file_name} runs over {oversized.size} bytes; is a quote left open?"
        )
    records_df = (
        fragments_df.where("opens AND closes")
        .select(*output_cols)
        .unionByName(merged_df.select(*output_cols))
    )
    return records_df.withColumn(
        "line_text", F.expr(r"trim(TRAILING '\r' FROM line_text)")
    ).where(~is_blank("line_text"))


def with_assembled_records(delivery: CsvLines) -> CsvLines:
    """Return a ``CsvLines`` over the same files in which each line is a complete record."""
    with use_fixed_splits(delivery.files.sparkSession):
        return CsvLines(delivery.files, assemble_records(delivery))


def load_multiline(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    declared: Mapping[str, str],
    manifest_df: DataFrame | None = None,
) -> int:
    """Overwrite bronze with the records of the multiline CSV files in ``source_path``. Return the row count."""
    delivery = CsvFolderLines(spark, source_path, manifest_df, line_end="\n")
    storage.require_source_outside_target(spark, source_path, bronze_path)
    return write_converted_bronze(
        union_records_by_name(with_assembled_records(delivery), declared), bronze_path
    )


def _concat_lines(*order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "line_text")))["line_text"],
        "\n",
    )


def _merge_across_blocks(
    fragments_df: DataFrame, longest_record_bytes: int
) -> DataFrame:
    """Merge record fragments split by block boundaries. Only a block's first and last fragments can be incomplete.

    The text of an oversized record is never collected; callers can detect such records by their ``size``.
    """
    running_window = (
        Window.partitionBy("file_id")
        .orderBy("block", "line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_size = F.sum(F.octet_length("line_text")).over(
        Window.partitionBy("file_id", "record")
    )
    return (
        fragments_df.withColumn("record", F.count_if("opens").over(running_window))
        .withColumn("size", record_size)
        .withColumn(
            "line_text",
            F.when(F.col("size") <= longest_record_bytes, F.col("line_text")),
        )
        .groupBy("file_id", "record", "size")
        .agg(
            F.min(F.struct("block", "line_no")).alias("start"),
            _concat_lines("block", "line_no").alias("line_text"),
        )
        .select("file_id", "start.*", "line_text", "size")
    )
