"""Upserts into a silver table that stores the latest version of each trip as plain Parquet files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.records import RECENCY_COLUMNS, require_columns
from tripstrata.plans.checks import require_equal_counts
from tripstrata.plans.silver import TAXI_RULE, SilverRule
from tripstrata.sources import storage
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.sources.workspace import materialize


def upsert_latest(
    batch: DataFrame, silver: str, unkeyed_path: str, rule: SilverRule = TAXI_RULE
) -> None:
    """Upsert a batch of records into the snapshot table ``silver``, keyed by trip_id.

    A newer record replaces the entire stored row. Older and duplicate records are ignored, so batches can arrive
    out of order or be replayed. Records without a trip_id are deduplicated and appended to ``unkeyed_path``.

    Corrections arrive within weeks of a trip, so files clustered by ``received_at`` are rarely rewritten after that.
    The batch is scanned several times and must be deterministic, as a read of stored files is.
    """
    require_columns(batch, "trip_id", *RECENCY_COLUMNS)
    spark = batch.sparkSession
    updates_df = rule.apply(batch)
    append_unkeyed = partial(
        _append_new_records, table=SnapshotTable(spark, unkeyed_path)
    )
    SnapshotTable(spark, silver).upsert(
        updates_df,
        ["trip_id"],
        cluster_by=RECENCY_COLUMNS,
        newer_by=RECENCY_COLUMNS,
        set_aside=append_unkeyed,
    )


def read_published_silver(
    spark: SparkSession,
    silver: str,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the ``*.parquet`` files in the root of a merged table, as an external reader would.

    File moves left pending by an interrupted upsert are completed first. Fails if the row count of the files then
    differs from the row count tracked by the table.

    If ``summarize`` is given, its result is materialized and returned instead. It must assign every row to exactly
    one group and return each group's ``row_count``. The summary is unaffected by later upserts and avoids a
    separate scan to count rows.
    """
    table = SnapshotTable(spark, silver)
    table.finish_moves()
    reader = spark.read.schema(table.schema)
    published_df = reader.parquet(
        storage.child(storage.escape_glob(silver), "*.parquet")
    )
    if summarize is None:
        result = published_df
        row_count = published_df.count()
    else:
        observation = Observation()
        summary = summarize(published_df).observe(
            observation, F.expr("coalesce(sum(row_count), 0) AS rows")
        )
        result = materialize(summary, "figures")
        row_count = observation.get["rows"]
    require_equal_counts({"published": row_count, "current": table.row_count})
    return result


def _append_new_records(rows: DataFrame, table: SnapshotTable) -> None:
    deduplicated_df = rows.dropDuplicates(["record_id"])
    table.append(
        deduplicated_df.join(table.read(), "record_id", "anti")
        if table.exists
        else deduplicated_df
    )
