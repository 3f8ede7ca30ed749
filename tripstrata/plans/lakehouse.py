"""Incremental pipeline from CSV files to gold, with rollback of files that were delivered in error.

Each step checkpoints its progress and processes only the remaining work, so an interrupted run is safe to rerun.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.ingest.receipt import (
    PARTITION_COLUMN,
    ManifestEntry,
    ingest_files,
    remove_files_from_bronze,
)
from tripstrata.maintenance.upsert import read_published_silver, upsert_latest
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.records import RECENCY_COLUMNS, get_latest_per_key
from tripstrata.plans.silver import TAXI_RULE
from tripstrata.reports.gold import GOLD_INPUT_COLUMNS, update_gold
from tripstrata.sources import storage
from tripstrata.sources.journal import Journal
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lakehouse:
    """A lakehouse where ``bronze`` holds every ingested record and ``silver`` the latest version of each trip.

    Records with a null trip_id and the partial aggregates for gold are stored in hidden subdirectories of silver.
    """

    spark: SparkSession
    bronze: str
    silver: str

    @property
    def unkeyed(self) -> str:
        return storage.child(self.silver, "_beside", "unkeyed")

    def run(
        self,
        source: str,
        zones: DataFrame,
        gold: str,
        arrivals_df: DataFrame | None = None,
    ) -> int:
        """Ingest new files from ``source``, upsert them into silver and update gold. Return gold's trip count."""
        self.load(source, arrivals_df)
        return self.update_gold(zones, gold)

    def load(self, source: str, arrivals_df: DataFrame | None = None) -> None:
        """Ingest new files from ``source`` into bronze with ``ingest_files``, and upsert them into silver."""
        storage.require_source_outside_target(self.spark, self.bronze, self.silver)
        self._bring_silver_up_to(
            ingest_files(
                self.spark, source, self.bronze, arrivals_df, needed=GOLD_INPUT_COLUMNS
            )
        )

    def withdraw(self, file_names: Collection[str]) -> None:
        """Roll back the named files from bronze and silver without reading any CSV files.

        A trip whose current record came from one of these files reverts to its latest remaining version, or is
        deleted from silver if it has none. Call ``update_gold`` afterwards to propagate the change to gold.
        """
        self._bring_silver_up_to(
            remove_files_from_bronze(self.spark, self.bronze, file_names)
        )

    def update_gold(self, zones: DataFrame, gold: str) -> int:
        file_aggregates_path = storage.child(self.silver, "_beside", "file-sums")
        return update_gold(
            self.spark, [self.silver, self.unkeyed], zones, file_aggregates_path, gold
        )

    def _bring_silver_up_to(self, register: list[ManifestEntry]) -> None:
        checkpoint = Journal(
            self.spark, storage.child(self.silver, "_beside", "progress")
        )
        bronze_df = SnapshotTable(self.spark, self.bronze).read()
        target_state = {
            "merged": len(register),
            "withdrawn": [entry.file_no for entry in register if entry.withdrawn],
        }
        if pending_withdrawals := set(target_state["withdrawn"]) - set(
            checkpoint.entry.get("withdrawn", [])
        ):
            for location in (self.unkeyed, self.silver):
                _take_back(
                    SnapshotTable(self.spark, location),
                    F.col(PARTITION_COLUMN).isin(pending_withdrawals),
                    bronze_df,
                )
        if (last_merged_file_no := checkpoint.entry.get("merged", 0)) < len(register):
            upsert_latest(
                bronze_df.where(F.col(PARTITION_COLUMN) > last_merged_file_no),
                self.silver,
                self.unkeyed,
            )
        read_published_silver(self.spark, self.silver)
        if target_state != checkpoint.entry:
            checkpoint.append(target_state)


def _take_back(
    table: SnapshotTable, is_withdrawn: Column, remaining_df: DataFrame
) -> None:
    """Rewrite files containing withdrawn rows, restoring each affected trip's latest record from ``remaining_df``."""
    if not table.exists:
        return
    table_df = table.read_paths(table.files, table.schema, file_name="stored_in")
    withdrawn_df = materialize(
        table_df.where(is_withdrawn).select("trip_id", "stored_in"), "withdrawn"
    )
    if affected_files := [
        name for (name,) in withdrawn_df.select("stored_in").distinct().collect()
    ]:
        versions_df = remaining_df.join(
            broadcast_if_small(withdrawn_df.select("trip_id").dropna()),
            "trip_id",
            "semi",
        )
        restored_df = TAXI_RULE.apply(get_latest_per_key(versions_df, ["trip_id"]))
        rewritten_df = (
            table.read_paths(affected_files, table.schema)
            .where(~is_withdrawn)
            .unionByName(restored_df)
        )
        table.publish(
            table.stage(rewritten_df.repartitionByRange(*RECENCY_COLUMNS)),
            affected_files,
        )
        log.info("Rewrote %d file(s) of %s", len(affected_files), table.location)
