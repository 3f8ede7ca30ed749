"""Header validation and schema inference for CSV files, run as the first pass of a load.

Candidate types are inferred from the first lines of each file. One regex match per line then confirms that nearly all
lines fit those types, and only the rest are parsed and checked. A poor sample affects runtime but never the result.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.csv_text import (
    infer_type_flags,
    is_blank,
    resolve_type_name,
    split_fields,
    build_fast_path_pattern,
)
from tripstrata.operators.column_types import infer_types_by_position
from tripstrata.operators.frames import create_local_df
from tripstrata.sources.csv_folder import (
    SKIPPED_LINE_PATTERN,
    read_first_lines,
    parse_csv_fields,
    get_reader_paths,
    resolve_common_header,
)
from tripstrata.sources.storage import StoredFile

# Approximate total number of records sampled from the starts of the files to infer candidate types.
INFERENCE_SAMPLE_SIZE = 200


class CsvInspection(NamedTuple):
    """The column names and inferred types of a set of CSV files.

    ``types`` omits columns with no values. ``has_skipped_lines`` is true if any line matches ``SKIPPED_LINE_PATTERN``.
    """

    names: list[str]
    types: dict[str, str]
    has_skipped_lines: bool


def inspect_csv_files(
    spark: SparkSession, files: Sequence[StoredFile], declared: Collection[str] = ()
) -> CsvInspection:
    """Validate that all headers match, and infer types for columns whose lowercase names are not in ``declared``."""
    first_lines = read_first_lines(
        spark, files, INFERENCE_SAMPLE_SIZE // len(files) + 2
    )
    headers = {line.file_name: line for line in reversed(first_lines)}
    header_counts = Counter(line.line_text for line in headers.values())
    sample_lines = [
        line.line_text for line in first_lines if line != headers[line.file_name]
    ][:INFERENCE_SAMPLE_SIZE]
    sample_df = create_local_df(
        spark, [(text,) for text in [*header_counts, *sample_lines]], "line string"
    )
    fields_df = sample_df.select("line", split_fields("line").alias("fields"))
    parsed_by_line = {
        row.line: row
        for row in fields_df.withColumn(
            "fits", F.transform("fields", infer_type_flags)
        ).collect()
    }

    names = resolve_common_header(
        {name: parsed_by_line[line.line_text].fields for name, line in headers.items()}
    )
    type_flags = {
        position: 0 for position, name in enumerate(names) if name.lower() in declared
    }

    def intersect_type_flags(position: int, flags: int | None) -> None:
        if flags is not None:
            type_flags[position] = flags & type_flags.get(position, flags)

    for text in sample_lines:
        for position, flags in enumerate(parsed_by_line[text].fits[: len(names)]):
            intersect_type_flags(position, flags)

    line = F.col("value")
    # A line identical to a header counts as data only if it occurs more often than there are files with that header.
    group_cols = F.when(line.isin(list(header_counts)), line).alias(
        "header"
    ), line.rlike(SKIPPED_LINE_PATTERN).alias("skipped")
    matches_fast_path = line.rlike(
        build_fast_path_pattern(
            [type_flags.get(position) for position in range(len(names))]
        )
    )
    slow_path_df = spark.read.text(get_reader_paths(files)).where(
        (~matches_fast_path | (line < "!")) & ~is_blank(line)
    )
    records_df = slow_path_df.select(
        *group_cols, parse_csv_fields(line, names).alias("fields")
    )
    type_stats = infer_types_by_position(
        records_df, F.array("fields.*"), "header", "skipped"
    ).collect()
    for row in type_stats:
        if row.value_count > header_counts[row.header]:
            intersect_type_flags(row.position, row.fits)

    types = {
        names[position]: resolve_type_name(flags)
        for position, flags in type_flags.items()
    }
    inferred_types = {
        name: data_type
        for name, data_type in types.items()
        if name.lower() not in declared
    }
    return CsvInspection(names, inferred_types, any(row.skipped for row in type_stats))
