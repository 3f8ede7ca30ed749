"""Discover the CSV files in a source folder and read files that share a header in a single scan."""

import json
import logging
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripstrata.errors import HeaderMismatchError, NoInputError
from tripstrata.functions.columns import quote_identifier
from tripstrata.functions.csv_text import is_blank
from tripstrata.session import session_settings
from tripstrata.sources import storage
from tripstrata.sources.storage import StoredFile

log = logging.getLogger(__name__)

# Names of files to load. A leading dot or underscore marks a hidden file or an upload in progress.
CSV_FILE_NAME_PATTERN = r"(?s)[^._].*\.csv"

# Spark's default escape character is the backslash; in CSV a quote is escaped by doubling it.
CSV_DIALECT = {"escape": '"'}

# Disable field splitting and unquoting, so the CSV reader skips headers and blank lines and returns the rest intact.
RAW_LINE_OPTIONS = {"header": True, "sep": "\n", "quote": "", "escape": ""}

# Lines of tabs or other control characters. They are not blank, but Spark's CSV reader skips them as if they were.
SKIPPED_LINE_PATTERN = r"\A *+[\x00-\x1f][\x00-\x20]*+\z"

_WHOLE_FILE_SPLIT_BYTES = 2**50


class Line(NamedTuple):
    """A line of a file, ordered by ``block`` and ``line_no``. Both values depend on the query's file splits."""

    file_name: str
    block: int
    line_no: int
    line_text: str


def find_csv_files(spark: SparkSession, folder: str) -> list[StoredFile]:
    """List the CSV files to load from ``folder`` non-recursively, including empty files."""
    return [
        file
        for file in storage.list_files(spark, folder)
        if re.fullmatch(CSV_FILE_NAME_PATTERN, file.name)
    ]


def require_csv_files(spark: SparkSession, folder: str) -> list[StoredFile]:
    """Validate the input of a load: log and return the CSV files, or raise ``NoInputError`` if there are none."""
    files = find_csv_files(spark, folder)
    if not files:
        raise NoInputError(f"No CSV file in {folder}")
    log.info(
        "%d CSV file(s) in %s: %s",
        len(files),
        folder,
        ", ".join(file.name for file in files),
    )
    return files


def get_reader_paths(files: Sequence[StoredFile]) -> list[str]:
    return [storage.escape_glob(file.path) for file in files]


def source_file_name() -> Column:
    """Return the decoded name of each row's source file, which Spark reports percent-encoded."""
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


class CsvScan:
    """A single scan over CSV files that share a header. ``options`` are passed to Spark's CSV reader.

    Pass ``names`` if all files are already known to have that header. Otherwise each header is validated against the
    first, case-insensitively, by the task that reads the file's first split, which avoids an extra pass. Run actions
    on ``records`` inside ``translate_header_mismatch_error``.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[StoredFile],
        options: Mapping[str, str] | None = None,
        names: Sequence[str] | None = None,
    ) -> None:
        self.files = files
        self.dialect = {**CSV_DIALECT, **(options or {})}
        self._spark = spark
        self.names, self._is_checked = names, True
        if names is None:
            header = _read_first_header(spark, files, self.dialect)
            self.names = normalize_column_names(header)
            self._is_checked = self.names != header
            if self._is_checked:
                _require_matching_headers(spark, files, self.dialect, len(header))

    def records(self, column_types: Mapping[str, str] | None = None) -> DataFrame:
        """Read all columns as strings except those in ``column_types``, whose values must be known to parse."""
        schema_ddl = ", ".join(
            f"{quote_identifier(name)} {(column_types or {}).get(name, 'string')}"
            for name in self.names
        )
        reader = self._spark.read.options(
            **{"header": True, "enforceSchema": self._is_checked, **self.dialect}
        )
        return reader.schema(schema_ddl or StructType()).csv(
            get_reader_paths(self.files)
        )


def parse_csv_fields(line: Column | str, names: Sequence[str]) -> Column:
    """Parse a line into a struct of string fields ``names``, padded or truncated as in Spark's CSV reader."""
    schema_ddl = ", ".join(
        f"{quote_identifier(name)} string" for name in names or ["_c0"]
    )
    return F.from_csv(line, F.lit(schema_ddl), CSV_DIALECT)


def resolve_common_header(headers_by_file: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the normalized column names of the shared header. Fail if any two headers differ other than by case."""
    header_variants = {
        tuple(map(str.lower, headers_by_file[name])): name
        for name in sorted(headers_by_file, reverse=True)
    }
    if len(example_files := sorted(header_variants.values())) > 1:
        raise HeaderMismatchError(
            f"The header of {example_files[1]} differs from that of {example_files[0]}"
        )
    return (
        normalize_column_names(headers_by_file[example_files[0]])
        if example_files
        else []
    )


def aggregate_leading_rows(
    scan_df: DataFrame,
    rows_per_split: int,
    *aggregates: Column,
    split_bytes: int = _WHOLE_FILE_SPLIT_BYTES,
) -> dict[str, object]:
    """Compute the named ``aggregates`` over the first rows that ``scan_df`` reads from each file or split.

    The remaining rows are never read. A limit stops every task early but keeps only one task's rows, so the
    aggregates are collected by an observation upstream of the limit.
    """
    observation = Observation()
    one_split_per_task = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 2**31 - 1,
        # Adaptive execution would drop the observation when it prunes an empty stage.
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(scan_df.sparkSession, one_split_per_task):
        scan_df.observe(observation, *aggregates).limit(rows_per_split).write.format(
            "noop"
        ).mode("overwrite").save()
    return observation.get


def read_first_lines(
    spark: SparkSession,
    files: Sequence[StoredFile],
    num_lines: int,
    split_bytes: int = _WHOLE_FILE_SPLIT_BYTES,
) -> list[Line]:
    """Return the first ``num_lines`` non-blank lines of each file or split, in order."""
    non_blank_lines = read_text_lines(spark, files).where(~is_blank("line_text"))
    lines_agg = F.to_json(
        F.collect_list(F.array(*(F.col(name).cast("string") for name in Line._fields)))
    )
    lines_json = aggregate_leading_rows(
        non_blank_lines, num_lines, lines_agg.alias("lines"), split_bytes=split_bytes
    )["lines"]
    return sorted(
        {
            Line(name, int(block), int(line_no), text)
            for name, block, line_no, text in json.loads(lines_json)
        }
    )


def read_text_lines(
    spark: SparkSession, files: Sequence[StoredFile], line_sep: str | None = None
) -> DataFrame:
    """Read every physical line into a DataFrame with the columns of ``Line``."""
    return spark.read.text(get_reader_paths(files), lineSep=line_sep).select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )


def normalize_column_names(header: Sequence[str | None]) -> list[str]:
    """Return column names for a header, suffixing duplicates with their position and naming empty ones ``_c<position>``."""
    name_counts = Counter(name.lower() for name in header if name)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{position}"
        for position, name in enumerate(header)
    ]


@contextmanager
def translate_header_mismatch_error() -> Iterator[None]:
    """Re-raise a task failure caused by a mismatched header as a ``HeaderMismatchError`` that names the file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        file_match = re.search(r"CSV header.*?CSV file: (\S+)", str(error), re.DOTALL)
        if file_match is None:
            raise
        raise HeaderMismatchError(
            f"The header of {unquote(file_match[1])} differs from the first file's"
        ) from error


def _read_first_header(
    spark: SparkSession, files: Sequence[StoredFile], dialect: Mapping[str, str]
) -> list[str | None]:
    """Read the header row of the first non-blank file."""
    for path in get_reader_paths([file for file in files if file.size]):
        lines = spark.read.options(**{**dialect, "header": False}).csv(path)
        if lines.columns:
            return list(lines.first())
    return []


def _require_matching_headers(
    spark: SparkSession,
    files: Sequence[StoredFile],
    dialect: Mapping[str, str],
    num_columns: int,
) -> None:
    """Validate headers in a separate pass, since Spark's check rejects any header with a duplicate or empty name."""
    positional_columns = [f"_c{position}" for position in range(num_columns + 1)]
    reader = spark.read.options(
        **{**dialect, "header": False, "mode": "PERMISSIVE"}
    ).schema(build_string_schema(positional_columns))
    first_splits = reader.csv(get_reader_paths(files)).where(
        "_metadata.file_block_start = 0"
    )
    lines = first_splits.select(
        source_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.array(*positional_columns).alias("fields"),
    )
    headers = lines.groupBy("file_name").agg(
        F.min_by("fields", "line_no").alias("names")
    )
    header_variants = headers.groupBy(
        F.expr("transform(names, name -> lower(name))")
    ).agg(F.min("file_name").alias("example"))
    example_files = sorted(row.example for row in header_variants.take(2))
    if len(example_files) > 1:
        raise HeaderMismatchError(
            f"The header of {example_files[1]} differs from that of {example_files[0]}"
        )
