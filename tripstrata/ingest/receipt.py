"""Ingest delivered files into a bronze table in which every record has a ``record_id`` and ``received_at``.

Merges, the gold layer, record-level checks and the models depend on these two columns. The table is partitioned by
file. Its file manifest is stored in the same journal as its commits, so the two are always consistent.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.errors import MissingColumnError, StorageError
from tripstrata.functions.csv_text import is_blank
from tripstrata.operators.column_types import conform_to_schema
from tripstrata.operators.frames import broadcast_if_small, create_local_df
from tripstrata.plans.bronze import with_processed_at
from tripstrata.plans.checks import require_equal_counts
from tripstrata.schema import TRIP_FILE_TYPES
from tripstrata.session import (
    TEXT_CONVERSION_SETTINGS,
    session_settings,
    use_fixed_splits,
)
from tripstrata.sources import storage
from tripstrata.sources.csv_folder import parse_csv_fields, resolve_common_header
from tripstrata.sources.csv_lines import CsvFolderLines
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.sources.workspace import materialize

log = logging.getLogger(__name__)

PARTITION_COLUMN = "file_no"

# record_id = file number * _RECORDS_PER_FILE + row number within the file.
_RECORDS_PER_FILE = 10**11
_FILE_METADATA_TYPES = {
    "received_at": "timestamp_ntz",
    "file_name": "string",
    PARTITION_COLUMN: "bigint",
}


class ManifestEntry(NamedTuple):
    """A file in the manifest. Files are numbered from 1 as they are loaded, ordered by arrival time and then name."""

    file_no: int
    file_name: str
    arrived_at: str
    withdrawn: bool = False


def deliveries(table: SnapshotTable) -> list[ManifestEntry]:
    if table.paths and "deliveries" not in table.notes:
        raise StorageError(
            f"{table.location} holds a dataset that another kind of job maintains"
        )
    return [ManifestEntry(*entry) for entry in table.notes.get("deliveries", [])]


def ingest_files(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    arrivals_df: DataFrame | None = None,
    needed: Collection[str] = (),
    types: Mapping[str, str] = TRIP_FILE_TYPES,
) -> list[ManifestEntry]:
    """Append the CSV files in ``source_path`` whose names are not in the manifest, and return the full manifest.

    Each record gets ``file_name``, its file's arrival time as ``received_at``, and a ``record_id`` that increases
    monotonically across lines and files, regardless of input splits. ``arrivals_df`` has file_id, file_name and
    arrived_at; if omitted, the arrival time is the file's modification time. A withdrawn file is re-ingested only
    if it has a later arrival time. Nothing is written if the headers differ or lack a ``needed`` column.
    """
    folder = CsvFolderLines(spark, source_path, arrivals_df)
    table = SnapshotTable(spark, bronze_path)
    storage.require_source_outside_target(spark, source_path, bronze_path)
    manifest = deliveries(table)
    new_files = _find_new_files(folder.files, manifest)
    if not new_files:
        return manifest

    delivery = CsvFolderLines(
        spark,
        source_path,
        _manifest_to_df(spark, new_files),
        only={entry.file_name for entry in new_files},
    )
    header = resolve_common_header(
        dict(delivery.headers.select("file_name", "names").collect())
    )
    if header and (
        missing_cols := [name for name in needed if name not in map(str.lower, header)]
    ):
        raise MissingColumnError(
            f"The files in {source_path} have no column {' or '.join(missing_cols)}"
        )
    with session_settings(spark, TEXT_CONVERSION_SETTINGS), use_fixed_splits(spark):
        lines_df, expected_rows = _add_row_numbers(delivery)
        raw_df = lines_df.select(
            F.inline(F.array(parse_csv_fields("line_text", header))),
            F.struct("*").alias("_line"),
        )
        metadata_cols = {
            "record_id": F.expr(f"_line.file_id * {_RECORDS_PER_FILE} + _line.row_no"),
            "received_at": F.col("_line.arrived_at"),
            "file_name": F.col("_line.file_name"),
            PARTITION_COLUMN: F.col("_line.file_id"),
        }
        records_df = conform_to_schema(
            raw_df.withColumns(metadata_cols),
            {"record_id": "bigint", **types, **_FILE_METADATA_TYPES},
        )
        staged = table.stage(with_processed_at(records_df), [PARTITION_COLUMN])
    require_equal_counts(
        {"records counted": expected_rows, "records written": staged.rows}
    )
    table.publish(staged, notes={"deliveries": manifest + new_files})
    log.info(
        "Received %d rows from %d new file(s) into %s",
        staged.rows,
        len(new_files),
        bronze_path,
    )
    return manifest + new_files


def remove_files_from_bronze(
    spark: SparkSession, bronze_path: str, file_names: Collection[str]
) -> list[ManifestEntry]:
    """Drop the given files' partitions from bronze without rewriting other data, and return the updated manifest."""
    table = SnapshotTable(spark, bronze_path)
    names = set(file_names)
    old_manifest = deliveries(table)
    if unknown_files := sorted(names - {entry.file_name for entry in old_manifest}):
        raise StorageError(
            f"{bronze_path} has never received {', '.join(unknown_files)}"
        )
    manifest = [
        entry._replace(withdrawn=entry.withdrawn or entry.file_name in names)
        for entry in old_manifest
    ]
    if manifest != old_manifest:
        partitions = {
            f"{PARTITION_COLUMN}={entry.file_no}"
            for entry in manifest
            if entry.withdrawn
        }
        paths_to_remove = [
            path for path in table.paths if path.partition("/")[0] in partitions
        ]
        table.publish(
            table.stage(table.read().limit(0), [PARTITION_COLUMN]),
            paths_to_remove,
            {"deliveries": manifest},
        )
    return manifest


def _find_new_files(
    files_df: DataFrame, manifest: Sequence[ManifestEntry]
) -> list[ManifestEntry]:
    latest_by_name = {entry.file_name: entry for entry in manifest}
    new_files = []
    for arrived_at, name in sorted(
        files_df.select("arrived_at", "file_name").collect()
    ):
        existing = latest_by_name.get(name)
        if existing is None or (
            existing.withdrawn
            and arrived_at > datetime.fromisoformat(existing.arrived_at)
        ):
            new_files.append(
                ManifestEntry(
                    len(manifest) + len(new_files) + 1, name, arrived_at.isoformat()
                )
            )
    return new_files


def _manifest_to_df(spark: SparkSession, entries: Sequence[ManifestEntry]) -> DataFrame:
    rows = [
        (entry.file_no, entry.file_name, datetime.fromisoformat(entry.arrived_at))
        for entry in entries
    ]
    return create_local_df(
        spark, rows, "file_id bigint, file_name string, arrived_at timestamp_ntz"
    )


def _add_row_numbers(delivery: CsvFolderLines) -> tuple[DataFrame, int]:
    """Return the data lines (excluding headers) with a per-file ``row_no``, and their total count.

    The first pass counts the lines in each block, so the second can assign row numbers without a shuffle.
    """
    non_blank_df = delivery.lines.where(~is_blank("line_text")).withColumn(
        "place", F.monotonically_increasing_id()
    )
    running_window = Window.partitionBy("file_id").orderBy("block")
    blocks_df = materialize(
        non_blank_df.groupBy("file_id", "block")
        .agg(F.min("place").alias("first"), F.expr("count(*) AS lines"))
        .withColumn("before", F.sum("lines").over(running_window) - F.col("lines"))
        .join(broadcast_if_small(delivery.files), "file_id"),
        "blocks",
    )
    with_offsets_df = non_blank_df.join(
        broadcast_if_small(blocks_df), ["file_id", "block"]
    )
    records_df = with_offsets_df.withColumn(
        "row_no", F.expr("before + place - first")
    ).where("row_no > 0")
    return (
        records_df,
        blocks_df.agg(F.expr("coalesce(sum(lines), 0) - count_if(before = 0)")).first()[
            0
        ],
    )
