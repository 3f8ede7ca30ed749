"""Streaming alerts for trips that are resent with a different total amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstrata.functions.times import SECONDS_PER_HOUR, seconds_between, time_bucket
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources import storage
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.sources.workspace import temporary_table
from tripstrata.streaming.settings import StreamSettings

ALERT_WINDOW_HOURS = 72

ALERT_INPUT_COLUMNS = ("record_id", "trip_id", "received_at", "total_amount")

_ALERT_WINDOW_INTERVAL = f"INTERVAL {ALERT_WINDOW_HOURS} HOURS"


def start_correction_alerts(
    trips: DataFrame, alerts: str, history: str, settings: StreamSettings
) -> StreamingQuery:
    """Append to ``alerts`` each pair of a trip's records that were received within 72 hours with different totals.

    The two records can arrive in either order and arbitrarily late, so a stream-stream join could never evict state.
    Instead, past records are stored in the ``history`` dataset, partitioned into 72-hour buckets (``slot``). Each
    micro-batch reads only its own partitions and the adjacent ones, so one very late record costs three partitions.
    A redelivered duplicate has the same timestamp as its original and is deduplicated against the history, so no
    streaming state is needed. For the same reason, it is safe for a retried batch to append its records twice.
    """
    spark = trips.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        slot = time_bucket("received_at", ALERT_WINDOW_HOURS * SECONDS_PER_HOUR)
        bucketed_df = batch.withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "slot": slot}
        )
        with temporary_table(bucketed_df.distinct(), "batch") as new_df:
            new_df.hint("rebalance", "slot").write.partitionBy("slot").mode(
                "append"
            ).parquet(history)
            with temporary_table(
                _find_conflicting_records(history_in_reach(history, new_df), new_df),
                "disputed",
            ) as conflicts_df:
                SnapshotTable(spark, alerts).append(
                    _build_new_alerts(conflicts_df, batch_id), batch_id
                )

    records = trips.where(F.isnotnull("trip_id")).select(*ALERT_INPUT_COLUMNS)
    return settings.start(spark, records.writeStream.foreachBatch(process_batch))


def history_in_reach(history: str, batch: DataFrame) -> DataFrame:
    """Read the history partitions for the batch's slots and the adjacent ones, without listing any others."""
    spark = batch.sparkSession
    slots = (
        batch.select(F.expr("explode(sequence(slot - 1, slot + 1))"))
        .distinct()
        .collect()
    )
    partition_paths = (storage.child(history, f"slot={slot}") for (slot,) in slots)
    existing_paths = [
        storage.escape_glob(path)
        for path in partition_paths
        if storage.exists(spark, path)
    ]
    return (
        spark.read.schema(batch.schema)
        .option("basePath", history)
        .parquet(*existing_paths)
        if existing_paths
        else batch
    )


def _find_conflicting_records(history_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the records in ``history_df`` for trips that appear in the batch and have more than one distinct total.

    Records are deduplicated, keeping the earliest ``batch_id``.
    """
    matched_df = history_df.join(
        broadcast_if_small(batch.select("trip_id").distinct().hint("rebalance")),
        "trip_id",
        "semi",
    )
    totals_differ = "min(total_amount) != max(total_amount) OR count(total_amount) NOT IN (0, count(*))"
    trips = matched_df.groupBy("trip_id").agg(F.expr(f"{totals_differ} AS disputed"))
    # The rebalance hints make both sides of each join plain shuffles, which AQE needs to split a skewed trip_id.
    conflicts_df = history_df.join(
        trips.where("disputed").select("trip_id").hint("rebalance"), "trip_id", "semi"
    )
    return conflicts_df.groupBy(*ALERT_INPUT_COLUMNS, "slot").agg(
        F.min("batch_id").alias("batch_id")
    )


def _build_new_alerts(records: DataFrame, batch_id: int) -> DataFrame:
    """Build alerts for the record pairs completed by this batch.

    Each new record is first joined to its trip's distinct totals in the same and adjacent 72-hour slots, and only
    then to the records with those totals. This avoids pairing records that have equal totals or are far apart in time.
    """
    version = F.struct("received_at", "record_id", "total_amount")
    totals_df = (
        records.groupBy(
            "trip_id",
            F.col("slot").alias("other_slot"),
            F.array("total_amount").alias("other_total"),
        )
        .agg(
            F.expr(f"min(received_at) - {_ALERT_WINDOW_INTERVAL} AS reach_from"),
            F.expr(f"max(received_at) + {_ALERT_WINDOW_INTERVAL} AS reach_to"),
        )
        .withColumn("slot", F.expr("explode(sequence(other_slot - 1, other_slot + 1))"))
    )
    candidates_df = records.select(
        "trip_id",
        F.col("slot").alias("other_slot"),
        F.array("total_amount").alias("other_total"),
        F.col("batch_id").alias("other_batch_id"),
        version.alias("other"),
    )
    return (
        records.where(F.col("batch_id") == batch_id)
        .join(totals_df, ["trip_id", "slot"])
        .where(
            "NOT total_amount <=> other_total[0] AND received_at BETWEEN reach_from AND reach_to"
        )
        .join(candidates_df, ["trip_id", "other_slot", "other_total"])
        .where("other_batch_id < batch_id OR record_id < other.record_id")
        .select(
            "trip_id",
            F.least(version, "other").alias("earlier"),
            F.greatest(version, "other").alias("later"),
        )
        .select(
            F.col("earlier.record_id").alias("earlier_record_id"),
            F.col("later.record_id").alias("later_record_id"),
            "trip_id",
            seconds_between("earlier.received_at", "later.received_at").alias(
                "gap_seconds"
            ),
            F.col("earlier.total_amount").alias("earlier_total"),
            F.col("later.total_amount").alias("later_total"),
        )
        .where(F.col("gap_seconds") <= ALERT_WINDOW_HOURS * SECONDS_PER_HOUR)
    )
