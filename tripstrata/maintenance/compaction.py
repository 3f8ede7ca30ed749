"""Small-file compaction for silver datasets."""

import logging
import math
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.errors import StorageError
from tripstrata.functions.times import hour_start
from tripstrata.functions.trips import pickup_month
from tripstrata.operators.frames import (
    broadcast_if_small,
    estimate_size_bytes,
    create_local_df,
    union_all,
)
from tripstrata.operators.records import RECENCY_COLUMNS
from tripstrata.plans.checks import require_equal_counts
from tripstrata.session import UNION_PARTITIONING_SETTINGS, session_settings
from tripstrata.sources import storage
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.snapshots import SnapshotTable, StagedWrite
from tripstrata.sources.workspace import materialize

log = logging.getLogger(__name__)

PARTITION_COLUMN = "pickup_month"
TARGET_FILE_BYTES = 128 * 2**20

_SIZE_SAMPLE_ROWS = 200_000
# Each file group is a separate scan, and query planning is slow with thousands of scans.
_RUNS_PER_WRITE = 256
_STREAM_METADATA_DIR = "_spark_metadata"


class CompactionResult(NamedTuple):
    rows: int
    files_before: int
    files_after: int


def compact(
    spark: SparkSession, silver: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite the dataset partitioned by pickup month, preserving all rows and values.

    Each new file covers a contiguous range of hours, so time-range queries can skip the other files. The new files
    replace the old ones for all readers, but only after their row counts are verified to match.
    """
    if storage.exists(spark, storage.child(silver, _STREAM_METADATA_DIR)):
        raise StorageError(
            f"{silver} is the output of a stream, whose log names its files"
        )
    table = SnapshotTable(spark, silver)
    table.finish_moves()
    old_paths = table.paths
    source_df = (
        table.read_paths(old_paths, read_dataset(spark, silver).schema)
        if old_paths
        else read_dataset(spark, silver)
    )
    with_month_df = source_df.withColumn(PARTITION_COLUMN, pickup_month())
    hourly_counts = materialize(
        with_month_df.groupBy(
            PARTITION_COLUMN, hour_start("pickup_at").alias("hour")
        ).count(),
        "hours",
    )
    monthly_counts = dict(
        hourly_counts.groupBy(PARTITION_COLUMN).sum("count").collect()
    )
    total_rows = sum(monthly_counts.values())

    rows_per_file = _estimate_rows_per_file(source_df, total_rows, target_file_bytes)
    staged = table.stage(
        _one_task_per_file(with_month_df, hourly_counts, monthly_counts, rows_per_file),
        [PARTITION_COLUMN],
    )
    return _swap_files(table, old_paths, total_rows, staged)


def compact_merged_table(
    spark: SparkSession, silver: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a merged table's files that are under half the target size, keeping the layout that upserts need.

    As with an upsert, new files are written to the table root and sorted by ``received_at``. Larger files are left
    untouched. Files adjacent in time are coalesced with one task per output file. A shuffle is only needed when
    files with overlapping time ranges together exceed the target size.
    """
    table = SnapshotTable(spark, silver)
    table.finish_moves()
    small_file_sizes = {
        name: size
        for name, size in table.file_sizes.items()
        if size < target_file_bytes / 2
    }
    small_files_df = table.read_paths(small_file_sizes, table.schema, file_name="_file")
    if len(small_file_sizes) < 2:
        return CompactionResult(0, len(table.files), len(table.files))

    def compact_group(file_group: list[str]) -> DataFrame:
        group_df = table.read_paths(file_group, table.schema)
        num_files = math.ceil(
            sum(map(small_file_sizes.get, file_group)) / target_file_bytes
        )
        return (
            group_df.repartitionByRange(num_files, *RECENCY_COLUMNS)
            if num_files > 1
            else group_df.coalesce(1)
        )

    min_max_exprs = (
        F.expr(f"coalesce(string({agg_func}(received_at)), '')")
        for agg_func in ("min", "max")
    )
    file_stats = (
        small_files_df.groupBy("_file")
        .agg(*min_max_exprs, F.expr("count(*) AS rows"))
        .collect()
    )
    time_ranges = dict.fromkeys(small_file_sizes, ("", "")) | {
        name: (start, end) for name, start, end, _ in file_stats
    }
    staged = None
    with session_settings(spark, UNION_PARTITIONING_SETTINGS):
        for file_groups in batched(
            _group_files_by_time(time_ranges, small_file_sizes, target_file_bytes),
            _RUNS_PER_WRITE,
        ):
            staged = table.stage(
                union_all(map(compact_group, file_groups)).sortWithinPartitions(
                    *RECENCY_COLUMNS
                ),
                beside=staged,
            )
    return _swap_files(
        table, list(small_file_sizes), sum(stats.rows for stats in file_stats), staged
    )


def _group_files_by_time(
    spans: dict[str, tuple[str, str]],
    file_sizes: dict[str, int],
    target_file_bytes: int,
) -> list[list[str]]:
    """Bin-pack files in ``received_at`` order into groups of up to the target size, never splitting overlapping files."""
    overlap_groups, max_end = [], ""
    for name in sorted(spans, key=spans.get):
        start, end = spans[name]
        if start >= max_end:
            overlap_groups.append([])
        overlap_groups[-1].append(name)
        max_end = max(max_end, end)

    file_groups, remaining_bytes = [], 0
    for names in overlap_groups:
        group_bytes = sum(map(file_sizes.get, names))
        if group_bytes > remaining_bytes:
            file_groups.append([])
            remaining_bytes = target_file_bytes
        file_groups[-1] += names
        remaining_bytes -= group_bytes
    return file_groups


def _swap_files(
    table: SnapshotTable, old_paths: list[str], old_row_count: int, staged: StagedWrite
) -> CompactionResult:
    require_equal_counts({"old files": old_row_count, "new files": staged.rows})
    files_before = len(table.paths)
    table.publish(staged, old_paths, replaced_rows=old_row_count)
    result = CompactionResult(old_row_count, files_before, len(table.paths))
    log.info("Rewrote %d rows; %d files became %d", *result)
    return result


def build_monthly_report(silver: DataFrame) -> DataFrame:
    """Return the row, distinct record and file counts and the fare total per pickup month of a compacted dataset."""
    return (
        silver.withColumn("file_name", F.col("_metadata.file_name"))
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT record_id) AS distinct_records"),
            F.expr("sum(fare_amount) AS fare_total"),
            F.expr("count(DISTINCT file_name) AS file_count"),
        )
    )


def _estimate_rows_per_file(
    source_df: DataFrame, total_rows: int, target_file_bytes: int
) -> int:
    """Estimate rows per file by writing a sample, since small files compress poorly and overstate the row size."""
    if total_rows == 0 or estimate_size_bytes(source_df) <= target_file_bytes:
        return max(total_rows, 1)
    sample_df = materialize(
        source_df.sample(min(1.0, _SIZE_SAMPLE_ROWS / total_rows), seed=0).repartition(
            1
        ),
        "trial",
    )
    return max(
        1, target_file_bytes * sample_df.count() // estimate_size_bytes(sample_df)
    )


def _one_task_per_file(
    rows: DataFrame, hours: DataFrame, monthly_counts: dict, rows_per_file: int
) -> DataFrame:
    """Repartition to one task per output file, distributing each month's rows evenly in hour order.

    Within an hour, rows are assigned by a hash of their file path and row index, so even a large number of
    duplicate rows does not cause skew.
    """
    month_allocations, num_tasks = [], 0
    for month, row_count in monthly_counts.items():
        num_files = math.ceil(row_count / rows_per_file)
        month_allocations.append((month, num_tasks, math.ceil(row_count / num_files)))
        num_tasks += num_files
    cumulative_count = F.sum("count").over(
        Window.partitionBy(PARTITION_COLUMN).orderBy("hour")
    )
    partition_plan = hours.withColumn("before", cumulative_count - F.col("count")).join(
        create_local_df(
            rows.sparkSession,
            month_allocations,
            "month date, first_task int, file_rows bigint",
        ),
        F.col(PARTITION_COLUMN).eqNullSafe(F.col("month")),
    )
    partition_plan = broadcast_if_small(
        materialize(partition_plan.select(F.struct("*").alias("_plan")), "plan")
    )
    task_id = F.expr(
        "cast(_plan.first_task + (_plan.before + pmod(_hash, _plan.count)) DIV _plan.file_rows AS int)"
    )
    return (
        rows.withColumn(
            "_hash", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        .join(partition_plan, hour_start("pickup_at").eqNullSafe(F.col("_plan.hour")))
        .withColumn("_task", task_id)
        .repartitionById(max(num_tasks, 1), "_task")
        .drop("_hash", "_plan", "_task")
        .sortWithinPartitions(PARTITION_COLUMN, "pickup_at")
    )
