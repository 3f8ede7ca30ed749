"""Read CSV files as raw lines, for jobs that validate each file against its own header.

All files are read in a single scan regardless of how their headers differ, and large files are split across tasks.
Headers are extracted once, materialized as a table with one row per file, and joined to the records.
"""

import math
from collections import defaultdict
from collections.abc import Collection
from datetime import datetime, timedelta
from functools import cached_property
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.csv_text import is_blank, split_fields
from tripstrata.operators.frames import broadcast_if_small, create_local_df, union_all
from tripstrata.sources.csv_folder import (
    SKIPPED_LINE_PATTERN,
    RAW_LINE_OPTIONS,
    read_first_lines,
    get_reader_paths,
    require_csv_files,
    source_file_name,
    read_text_lines,
)
from tripstrata.sources.workspace import materialize

_LINE_SCHEMA = "file_name string, block bigint, line_no bigint, line_text string"

# Approximate number of byte offsets sampled per file, and the minimum spacing between them.
_NUM_SAMPLE_OFFSETS = 16
_MIN_SAMPLE_SPACING_BYTES = 2**15
_SAMPLE_FILE_BATCH_SIZE = 256


class CsvLines:
    """A set of CSV files and their physical lines.

    ``files``: file_id, file_name and arrived_at.
    ``lines``: file_id, line_text, and the line's position in its file as (block, line_no). A block is a range of
    consecutive lines that is small enough for one task.
    """

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        self.files = files
        self.lines = lines

    @property
    def filled_lines(self) -> DataFrame:
        return self.lines.where(~is_blank("line_text"))

    def leading_lines(self, num_lines: int) -> DataFrame:
        """Return non-blank lines, including at least the first ``num_lines`` of each file."""
        return self.filled_lines

    @cached_property
    def headers(self) -> DataFrame:
        """The file_id, file_name, header_line_no and column ``names`` of each file that has a non-blank line."""
        first_line = F.min(F.struct("block", "line_no", "line_text")).alias("first")
        first_lines_df = self.leading_lines(1).groupBy("file_id").agg(first_line)
        headers_df = first_lines_df.join(
            broadcast_if_small(self.files.select("file_id", "file_name")), "file_id"
        ).select(
            "file_id",
            "file_name",
            F.col("first.line_no").alias("header_line_no"),
            split_fields("first.line_text").alias("names"),
        )
        return materialize(headers_df, "headers")

    @property
    def records(self) -> DataFrame:
        """The file_id and line_text of each line, excluding blank lines and headers."""
        header_positions_df = broadcast_if_small(
            self.headers.select("file_id", "header_line_no")
        )
        records_df = self.filled_lines.join(header_positions_df, "file_id").where(
            "line_no != header_line_no"
        )
        return records_df.select("file_id", "line_text")


class CsvFolderLines(CsvLines):
    """The CSV files in a folder, excluding subfolders.

    ``register`` maps each file_name to its file_id and arrived_at. If omitted, files are numbered in name order and
    arrived_at is the modification time. ``only`` restricts the read to the given file names. Line positions depend on
    a query's input splits, so they order lines within that query only and must not be reused across queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        register: DataFrame | None = None,
        line_end: str | None = None,
        only: Collection[str] | None = None,
    ) -> None:
        self.folder = folder
        self._spark = spark
        self._found = [
            file
            for file in require_csv_files(spark, folder)
            if only is None or file.name in only
        ]
        listing_df = create_local_df(
            spark,
            [
                (
                    file_id,
                    file.name,
                    datetime(1970, 1, 1) + timedelta(milliseconds=file.modified_ms),
                )
                for file_id, file in enumerate(self._found, start=1)
            ],
            "file_id bigint, file_name string, arrived_at timestamp_ntz",
        )
        files = (
            listing_df
            if register is None
            else _lookup_registered_files(listing_df, register)
        )
        super().__init__(
            files, _with_file_id(read_text_lines(spark, self._found, line_end), files)
        )

    def leading_lines(self, num_lines: int) -> DataFrame:
        return _with_file_id(
            create_local_df(
                self._spark,
                read_first_lines(self._spark, self._found, num_lines),
                _LINE_SCHEMA,
            ),
            self.files,
        )

    @property
    def records(self) -> DataFrame:
        reader = self._spark.read.options(**RAW_LINE_OPTIONS).schema("line_text string")
        records_df = reader.csv(get_reader_paths(self._found)).select(
            source_file_name().alias("file_name"), "line_text"
        )
        return _with_file_id(records_df, self.files).unionByName(self._skipped_records)

    @cached_property
    def _skipped_records(self) -> DataFrame:
        skipped_df = self.lines.where(F.col("line_text").rlike(SKIPPED_LINE_PATTERN))
        return materialize(skipped_df.select("file_id", "line_text"), "skipped")

    def sample(self, records_per_file: int) -> DataFrame:
        """Return each file's header and about ``records_per_file`` of its records, without reading the rest.

        Records are read at evenly spaced byte offsets, with the spacing derived from the file size. Columns: file_id,
        line_text, ``is_header``, and ``is_whole``, which is true if every line up to the next offset was sampled.
        """
        files_by_sample_params = defaultdict(list)
        sample_dfs = []
        for file in self._found:
            spacing = max(
                2 ** (file.size // _NUM_SAMPLE_OFFSETS).bit_length(),
                _MIN_SAMPLE_SPACING_BYTES,
            )
            num_offsets = 2 ** round(math.log2(file.size // spacing + 1))
            files_by_sample_params[
                spacing, math.ceil(records_per_file / num_offsets) + 1
            ].append(file)
        for (spacing, lines_per_offset), files in files_by_sample_params.items():
            for batch in batched(files, _SAMPLE_FILE_BATCH_SIZE):
                lines, rows = (
                    read_first_lines(self._spark, batch, lines_per_offset, spacing),
                    [],
                )
                headers = {line.file_name: line for line in reversed(lines)}
                for (name, _), group in groupby(lines, key=lambda line: line[:2]):
                    block_lines = list(group)
                    rows += [
                        (
                            name,
                            line.line_text,
                            line == headers[name],
                            len(block_lines) < lines_per_offset,
                        )
                        for line in block_lines
                    ]
                schema = "file_name string, line_text string, is_header boolean, is_whole boolean"
                sample_dfs.append(
                    materialize(create_local_df(self._spark, rows, schema), "sample")
                )
        return _with_file_id(union_all(sample_dfs), self.files)


def _with_file_id(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.join(
        broadcast_if_small(files.select("file_name", "file_id")), "file_name"
    ).drop("file_name")


def _lookup_registered_files(listing_df: DataFrame, register: DataFrame) -> DataFrame:
    """Look up the listed files in ``register``. An unregistered file fails the job instead of being skipped."""
    unregistered_error = F.raise_error(
        F.concat(F.lit("Not in the register of deliveries: "), "file_name")
    )
    files = listing_df.select("file_name").join(register, "file_name", "left")
    return materialize(
        files.withColumn("file_id", F.coalesce("file_id", unregistered_error)), "files"
    )
