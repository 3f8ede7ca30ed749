"""The landing archive, which stores every delivered file in the ``landing_files`` and ``landing_lines`` tables.

Audits query the archive directly. To replay past deliveries, the archive is restored to physical files.
"""

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.errors import StorageError
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources import storage
from tripstrata.sources.csv_folder import CSV_FILE_NAME_PATTERN
from tripstrata.sources.csv_lines import CsvLines
from tripstrata.sources.tables import read_table
from tripstrata.sources.workspace import materialize, new_workspace

# Landing folders for vendor trip files, fleet trip files with fleet-specific headers, and rider comments.
INBOX = "inbox"
FLEETS = "fleets"
FEEDBACK = "feedback"

# line_no is unique within a file, so this bounds the number of lines collected into a single group.
LINES_PER_BLOCK = 4096


@dataclass(frozen=True)
class LandingArchive:
    """Archived files and their contents.

    ``files``: file_id, folder, file_name and arrived_at. ``lines``: file_id, line_no and line_text.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *folders: str
    ) -> "LandingArchive":
        """Read the archived files in ``folders``, excluding subfolders, or all files if no folder is given."""
        archive = cls(
            read_table(spark, data_dir, "landing_files"),
            read_table(spark, data_dir, "landing_lines"),
        )
        return archive.where(F.col("folder").isin(*folders)) if folders else archive

    def where(self, condition: Column) -> "LandingArchive":
        return LandingArchive(self.files.where(condition), self.lines)

    def without_content(self) -> "LandingArchive":
        """Return the same files with no lines, for checks that only need file names."""
        return LandingArchive(self.files, self.lines.where(F.lit(False)))

    def csv_lines(self) -> CsvLines:
        """Return the CSV files that a load would ingest, read directly from the archive."""
        files = self.files.where(
            F.col("file_name").rlike(rf"\A{CSV_FILE_NAME_PATTERN}\z")
        )
        return CsvLines(files, _select_file_lines(files, self.lines))

    def restore(self, root: str | None = None) -> str:
        """Write each file to ``root/folder/file_name`` and return ``root``, which defaults to a new workspace.

        Lines are sorted per block, so sorting a large file is spread across tasks. Fails if the size of a restored
        file differs from the total size of its lines.
        """
        spark = self.files.sparkSession
        root = root or new_workspace(spark, "landing")
        paths_df = self.files.select("file_id", _relative_path().alias("path"))
        grouped_by_block = _select_file_lines(self.files, self.lines).groupBy(
            "file_id", "block"
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
            "line_text"
        ]
        blocks_df = grouped_by_block.agg(F.array_join(sorted_lines, "\n").alias("text"))
        block_sizes_df = materialize(
            grouped_by_block.agg(F.sum(F.octet_length("line_text") + 1).alias("size")),
            "blocks",
        )
        expected_files = (
            paths_df.join(block_sizes_df, "file_id", "left")
            .groupBy("file_id", "path")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        if storage.qualify_path(spark, root).startswith("file:"):
            _restore_in_place(paths_df, blocks_df, block_sizes_df, root)
        else:
            _restore_files_sequentially(expected_files, blocks_df, root)
        _verify_restored_sizes(spark, root, expected_files)
        return root


class DeliveryReplay:
    """Simulates deliveries by moving one folder's archived files into and out of the source folder ``path``."""

    def __init__(self, archive: LandingArchive, folder: str) -> None:
        archive = archive.where(F.col("folder") == folder)
        self._spark = archive.files.sparkSession
        self._files = archive.files
        self._waiting = storage.child(archive.restore(), folder)
        self._shown: set[str] = set()
        self.path = new_workspace(self._spark, "source")
        storage.make_folder(self._spark, self.path)

    def show(self, condition: Column) -> None:
        """Sync the source folder to exactly the files that match ``condition``, moving them in arrival order."""
        for _, name, is_selected in sorted(
            self._files.select("arrived_at", "file_name", condition).collect()
        ):
            if is_selected != (name in self._shown):
                src_dir, dst_dir = (
                    (self._waiting, self.path)
                    if is_selected
                    else (self.path, self._waiting)
                )
                storage.move(
                    self._spark,
                    storage.child(src_dir, name),
                    storage.child(dst_dir, name),
                )
                self._shown ^= {name}


def _select_file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    matched_df = lines.join(
        broadcast_if_small(files.select("file_id")), "file_id", "left_semi"
    )
    return matched_df.withColumn("block", F.expr(f"line_no DIV {LINES_PER_BLOCK}"))


def _relative_path() -> Column:
    path = F.concat_ws("/", "folder", "file_name")
    has_path_traversal = F.array_contains(F.split(path, "/"), "..")
    return F.when(
        has_path_traversal,
        F.raise_error(F.concat(F.lit("Path leaves the landing area: "), path)),
    ).otherwise(path)


def _restore_in_place(
    paths_df: DataFrame, blocks_df: DataFrame, block_sizes_df: DataFrame, root: str
) -> None:
    """Restore files on a shared mount, where tasks write a file's blocks concurrently at their byte offsets."""
    spark = paths_df.sparkSession
    cumulative_size = F.sum("size").over(Window.partitionBy("file_id").orderBy("block"))
    offsets_df = broadcast_if_small(
        block_sizes_df.withColumn("offset", cumulative_size - F.col("size"))
    )
    chunks_df = blocks_df.join(offsets_df, ["file_id", "block"]).join(
        broadcast_if_small(paths_df), "file_id"
    )
    chunks_df = chunks_df.select(
        "path", "offset", F.concat("text", F.lit("\n")).cast("binary").alias("content")
    )
    empty_chunks_df = paths_df.select(
        "path", F.lit(0).alias("offset"), F.lit(b"").alias("content")
    )
    with storage.temporary_folder(spark, root, "_restoring") as marker_dir:
        local_marker_dir = storage.qualify_path(spark, marker_dir).removeprefix("file:")
        chunks_df.unionByName(empty_chunks_df).foreachPartition(
            lambda rows: _write_chunks(local_marker_dir, rows)
        )


def _write_chunks(marker_dir: str, chunks: Iterable[Row]) -> None:
    """Write chunks under the parent of ``marker_dir``. Idempotent: retries write the same bytes at the same offsets."""
    root = os.path.dirname(marker_dir)
    if not os.path.isdir(marker_dir):
        raise OSError(f"{root} is not shared by all machines")
    for path, offset, content in chunks:
        target_path = f"{root}/{path}"
        os.makedirs(os.path.dirname(target_path), exist_ok=True)
        with open(os.open(target_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.seek(offset)
            file.write(content)


def _restore_files_sequentially(
    files: Iterable[Row], blocks_df: DataFrame, root: str
) -> None:
    """Write each file's blocks in order from one task, since HDFS and object stores allow one writer per file."""
    spark = blocks_df.sparkSession
    sorted_df = (
        blocks_df.repartition("file_id")
        .sortWithinPartitions("file_id", "block")
        .drop("block")
    )
    with storage.temporary_folder(spark, root, "_restoring") as folder:
        parts_dir = storage.child(folder, "parts")
        sorted_df.write.partitionBy("file_id").options(
            maxRecordsPerFile=0, compression="none"
        ).text(parts_dir)
        part_file_by_partition = {
            path.partition("/")[0]: path
            for path in storage.list_data_files(spark, parts_dir)
        }
        for file in files:
            if part_file := part_file_by_partition.get(f"file_id={file.file_id}"):
                storage.move(
                    spark,
                    storage.child(parts_dir, part_file),
                    storage.child(root, file.path),
                )
            else:
                storage.write_text(spark, storage.child(root, file.path), "")


def _verify_restored_sizes(
    spark: SparkSession, root: str, files: Iterable[Row]
) -> None:
    expected_sizes = {storage.child(root, file.path): file.size or 0 for file in files}
    folders = {path.rpartition("/")[0] for path in expected_sizes}
    actual_sizes = {
        (folder, file.name): file.size
        for folder in folders
        for file in storage.list_files(spark, folder)
    }
    for path, expected_size in expected_sizes.items():
        if (
            actual_size := actual_sizes.get(tuple(path.rsplit("/", 1)))
        ) != expected_size:
            raise StorageError(
                f"{path} was restored with {actual_size} bytes instead of {expected_size}"
            )
