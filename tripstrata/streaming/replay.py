"""Replay stored records through a streaming job, for backfills and testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstrata.operators.frames import estimate_size_bytes
from tripstrata.sources import storage
from tripstrata.sources.workspace import new_workspace
from tripstrata.streaming.settings import StreamSettings

StreamJob = Callable[[DataFrame, StreamSettings], StreamingQuery]

# Target size range for a state partition. Below the minimum, the per-partition overhead outweighs the benefit.
_MIN_PARTITION_BYTES = 2**19
_MAX_PARTITION_BYTES = 2**30


def replay(
    records: DataFrame, job: StreamJob, batches_per_run: Sequence[int] = (2, 1)
) -> str:
    """Split ``records`` into micro-batches and feed them to ``job``, restarting it from its checkpoint between runs.

    Rows are assigned round-robin, so they arrive out of order and duplicates are spread across batches. Returns a
    glob path that matches all delivered data.
    """
    spark = records.sparkSession
    root = new_workspace(spark, "replay")
    staging_dir = storage.child(root, "waiting")
    source_dir = storage.child(root, "feed")
    source_glob = storage.child(source_dir, "*")

    batch_index = F.monotonically_increasing_id() % sum(batches_per_run)
    records.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        staging_dir
    )
    batch_dirs = [
        storage.child(staging_dir, f"delivery={index}")
        for index in range(sum(batches_per_run))
    ]
    for batch_dir in batch_dirs:
        if not storage.exists(spark, batch_dir):
            records.limit(0).write.parquet(batch_dir)

    settings = StreamSettings(
        checkpoint=storage.child(root, "progress"),
        files_per_batch=max(
            len(storage.list_files(spark, batch_dir)) for batch_dir in batch_dirs
        ),
        state_partitions=_estimate_state_partitions(records),
    )
    for num_batches in batches_per_run:
        for _ in range(num_batches):
            storage.move(
                spark,
                batch_dirs.pop(),
                storage.child(source_dir, f"delivery-{len(batch_dirs)}"),
            )
        job(
            settings.reader(spark, records.schema).parquet(source_glob), settings
        ).awaitTermination()
    return source_glob


def _estimate_state_partitions(records: DataFrame) -> int:
    size_bytes = estimate_size_bytes(records)
    cores = records.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, size_bytes // _MIN_PARTITION_BYTES),
        size_bytes // _MAX_PARTITION_BYTES,
    )
