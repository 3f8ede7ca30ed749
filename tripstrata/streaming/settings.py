"""Trigger, checkpoint and state store configuration for streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripstrata.errors import StorageError
from tripstrata.session import session_settings
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.snapshots import SnapshotTable

# RocksDB keeps state on executor disks rather than the heap; changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add an extra lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Run configuration for a streaming query.

    ``checkpoint`` is the shared folder that stores the query's offsets and state.
    ``every`` is the trigger interval, such as ``1 minute``. If set, the query runs until stopped; otherwise it
    processes the available data and terminates.
    ``state_partitions`` applies only on the first start and defaults to the session's shuffle partitions.
    """

    checkpoint: str
    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession, schema: StructType) -> DataStreamReader:
        # By default, Spark ignores new files whose modification time is over a week older than the newest file's.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def read_parquet(self, spark: SparkSession, location: str) -> DataFrame:
        """Read an append-only Parquet dataset as a stream, using its current schema.

        Raises if the table has been merged or compacted, since the stream would reprocess the rewritten rows.
        """
        if SnapshotTable(spark, location).is_rewritten:
            raise StorageError(
                f"Cannot follow {location} as a stream: its files are merged or compacted"
            )
        return self.reader(spark, read_dataset(spark, location).schema).parquet(
            location
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, parquet: str | None = None
    ) -> StreamingQuery:
        """Start the query. If ``parquet`` is set, append to that path; the file sink log commits each batch once."""
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        writer = writer.option("checkpointLocation", self.checkpoint)
        partition_conf = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        # A streaming query copies the session config at startup, so the overrides are only needed until then.
        with session_settings(spark, {**_STATE_STORE_SETTINGS, **partition_conf}):
            return writer.start(parquet, "parquet") if parquet else writer.start()
