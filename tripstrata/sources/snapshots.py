"""Parquet tables that support atomic file replacement through a commit journal.

The table directory contains only the current rows, so any Parquet reader can read it. A write first stages new files
under ``_staged``, then commits by appending a journal entry that references them and the files they replace. Finally,
the old files move to ``_superseded`` and the new ones into the table directory. A failure before the commit leaves the
table unchanged. After a failure past the commit, this class still reads the correct rows, and the next writer
completes the pending moves.

Files are never deleted here; ``superseded_files`` lists those a retention policy may expire. Concurrent writers are
not supported.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.errors import StorageError
from tripstrata.operators.frames import (
    broadcast_if_small,
    fits_broadcast,
    filter_by_keys,
    union_all,
)
from tripstrata.operators.records import (
    get_latest_versions,
    bloom_filter_by_keys,
    get_rows_for_versions,
)
from tripstrata.session import disable_file_packing
from tripstrata.sources import storage
from tripstrata.sources.journal import Journal
from tripstrata.sources.repeated_scan import RepeatedScan
from tripstrata.sources.workspace import temporary_table

_STAGED_FOLDER = "_staged"
_SUPERSEDED_FOLDER = "_superseded"
_JOURNAL_FOLDER = "_snapshots"

# Rewritten files averaging at most this size are compacted with the new rows, so upserts don't accumulate small files.
_KEPT_APART_FROM_BYTES = 2**20


class StagedWrite(NamedTuple):
    """An uncommitted write, stored in a staging ``folder`` under the table location."""

    folder: str
    rows: int
    schema: StructType
    divided_by: Sequence[str]


class SnapshotTable:
    """The latest committed snapshot of the table at ``location``. File paths are relative to that location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._journal = Journal(spark, storage.child(location, _JOURNAL_FOLDER))
        self._found: dict[str, str] | None = None

    @property
    def exists(self) -> bool:
        """Whether the table has any commits. False for a plain Parquet dataset until its first commit."""
        return self._journal.number > 0

    @property
    def paths(self) -> list[str]:
        """Relative paths of the data files in the current snapshot."""
        return sorted(self._folder_of_path())

    @property
    def files(self) -> list[str]:
        """Names of the current data files. Raises if the dataset is partitioned or has data but no journal."""
        if self.divided_by or (self.paths and not self.exists):
            raise StorageError(
                f"{self.location} holds a dataset that another kind of job maintains"
            )
        return self.paths

    @property
    def file_sizes(self) -> dict[str, int]:
        """Size in bytes of each data file, keyed by file name."""
        folder_by_path = self._folder_of_path()
        listing = (
            file
            for folder in set(folder_by_path.values())
            for file in storage.list_files(self.spark, folder)
        )
        sizes = {file.name: file.size for file in listing}
        return {name: sizes[name] for name in self.files}

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise StorageError(f"No merged or compacted table at {self.location}")
        return StructType.fromJson(self._journal.entry["schema"])

    @property
    def divided_by(self) -> list[str]:
        return self._journal.entry.get("divided_by", [])

    @property
    def is_rewritten(self) -> bool:
        """Whether any commit has replaced files or come from an ``upsert``."""
        return self.notes.get("rewritten", False)

    @property
    def row_count(self) -> int:
        """Row count recorded in the journal, regardless of the files present. Without a journal, counts the rows."""
        return self._journal.entry["rows"] if self.exists else self._count(self.paths)

    @property
    def notes(self) -> dict:
        """Metadata that writers have stored with their commits."""
        return self._journal.entry.get("notes", {})

    def read(self) -> DataFrame:
        if self._journal.entry.get("moves"):
            return self.read_paths(self.paths, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            storage.escape_glob(self.location)
        )

    def read_paths(
        self, paths: Collection[str], schema: StructType, file_name: str | None = None
    ) -> DataFrame:
        """Read ``paths``. If ``file_name`` is set, add a column of that name containing each row's source file."""
        if not paths:
            df = self.spark.createDataFrame([], schema).limit(0)
            return df.withColumn(file_name, F.lit("")) if file_name else df
        folder_by_path, dfs = self._folder_of_path(), []
        for folder in {folder_by_path[path] for path in paths}:
            files = [
                storage.child(folder, path)
                for path in paths
                if folder_by_path[path] == folder
            ]
            reader = self.spark.read.schema(schema).option("basePath", folder)
            df = reader.parquet(*map(storage.escape_glob, files))
            dfs.append(
                df.withColumn(file_name, F.col("_metadata.file_name"))
                if file_name
                else df
            )
        return union_all(dfs)

    def stage(
        self,
        rows: DataFrame,
        divided_by: Sequence[str] = (),
        beside: StagedWrite | None = None,
    ) -> StagedWrite:
        """Write ``rows`` to a staging folder that is hidden from readers, partitioned by ``divided_by``.

        If ``beside`` is given, append to that staged write, which must have the same schema.
        """
        folder = (
            beside.folder if beside else storage.child(_STAGED_FOLDER, uuid.uuid4().hex)
        )
        metrics = Observation()
        writer = rows.observe(
            metrics, F.count(F.lit(1)).alias("rows")
        ).write.partitionBy(*divided_by)
        writer.mode("append" if beside else "error").parquet(
            storage.child(self.location, folder)
        )
        return StagedWrite(
            folder,
            metrics.get["rows"] + (beside.rows if beside else 0),
            rows.schema,
            divided_by,
        )

    def publish(
        self,
        staged: StagedWrite,
        replaced: Collection[str] = (),
        notes: Mapping | None = None,
        replaced_rows: int | None = None,
    ) -> None:
        """Atomically commit the ``staged`` files in place of the ``replaced`` ones, with ``notes`` as metadata.

        Pass ``replaced_rows`` if it is already known, to avoid counting the rows in the replaced files.
        """
        self.finish_moves()
        if replaced_rows is None:
            replaced_rows = self._count(replaced)
        self._journal.append(
            {
                "schema": staged.schema.jsonValue(),
                "divided_by": list(staged.divided_by),
                "rows": self.row_count - replaced_rows + staged.rows,
                "notes": {
                    **self.notes,
                    "rewritten": self.is_rewritten or bool(replaced),
                    **(notes or {}),
                },
                "moves": {"staged": staged.folder, "replaced": sorted(replaced)},
            }
        )
        self.finish_moves()

    def finish_moves(self) -> None:
        """Complete pending file moves so that all readers see the last commit. Safe to interrupt and retry."""
        if not (moves := self._journal.entry.get("moves")):
            return
        self._found = None
        staging_dir = storage.child(self.location, moves["staged"])
        superseded_dir = storage.child(
            self.location, _SUPERSEDED_FOLDER, str(self._journal.number)
        )
        storage.move_files(self.spark, moves["replaced"], self.location, superseded_dir)
        storage.move_files(
            self.spark,
            storage.list_data_files(self.spark, staging_dir),
            staging_dir,
            self.location,
        )
        self._journal.append({**self._journal.entry, "moves": None})

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.publish(self.stage(rows), self.files)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows``, skipping a micro-batch that is already committed."""
        if not self._skips(rows, batch_id):
            staged = self.stage(self._with_stored_columns(rows))
            if staged.rows or not self.exists:
                self.publish(staged, notes={"batch_id": batch_id})

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        cluster_by: Sequence[str],
        batch_id: int | None = None,
        newer_by: Sequence[str] = (),
        set_aside: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert ``changes``, which must have one row per key, matching on ``keys`` with null-safe equality.

        If ``newer_by`` is set, duplicate keys are allowed: the latest row per key by those columns is applied, and
        only if it is newer than the stored row. The comparison reads just the key and version columns. Full rows are
        then re-read from only the source files that contain ``changes``, so it must be deterministic.

        If ``set_aside`` is given, rows with a null in any key column are excluded and passed to it before the commit.

        Stored keys are scanned once, and only those that may match ``changes`` are shuffled. New rows are
        range-partitioned by ``cluster_by`` and only files with a replaced row are rewritten, so older rows end up
        in files that later upserts do not touch.
        """
        if self._skips(changes, batch_id):
            return
        notes = {"batch_id": batch_id, "rewritten": True}
        metrics = Observation()
        is_valid = reduce(and_, map(F.isnotnull, keys)) if set_aside else F.lit(True)
        with (
            nullcontext(changes) if newer_by else temporary_table(changes, "changes")
        ) as deterministic_df:
            scan = RepeatedScan(deterministic_df)
            compared_df = self._compared(
                self._with_stored_columns(scan.first.where(is_valid)), keys, newer_by
            )
            versions_df = compared_df.observe(
                metrics,
                F.expr("count(*) AS offered"),
                F.count_if("_wins").alias("wins"),
            )
            with temporary_table(
                versions_df.where("_repeated OR _file IS NOT NULL"), "contested"
            ) as conflicts_df:
                source_df = scan.later() if metrics.get["offered"] else deterministic_df
                if set_aside:
                    set_aside(source_df.where(~is_valid))
                valid_df = self._with_stored_columns(source_df.where(is_valid))
                new_df = (
                    get_rows_for_versions(valid_df, conflicts_df, keys, newer_by)
                    if newer_by
                    else valid_df
                )
                if not self.files:
                    self.publish(
                        self.stage(new_df.repartitionByRange(*cluster_by)), notes=notes
                    )
                elif metrics.get["wins"]:
                    self._merge(new_df, conflicts_df, keys, cluster_by, notes)

    def superseded_files(self) -> list[str]:
        """Return the full paths of data files that have been replaced or were staged but never committed."""
        active_files = {
            storage.child(folder, path)
            for path, folder in self._folder_of_path().items()
        }
        folders = (
            storage.child(self.location, name)
            for name in (_STAGED_FOLDER, _SUPERSEDED_FOLDER)
        )
        candidates = {
            storage.child(folder, path)
            for folder in folders
            for path in storage.list_data_files(self.spark, folder)
        }
        return sorted(candidates - active_files)

    def _folder_of_path(self) -> dict[str, str]:
        """Map each current file to its folder: the table location, or the staging folder if its move is pending."""
        if self._found is None:
            moves = self._journal.entry.get("moves") or {}
            folders = (
                [storage.child(self.location, moves["staged"]), self.location]
                if moves
                else [self.location]
            )
            self._found = {
                path: folder
                for folder in folders
                for path in storage.list_data_files(self.spark, folder)
            }
            for path in moves.get("replaced", ()):
                self._found.pop(path, None)
        return self._found

    def _count(self, paths: Collection[str]) -> int:
        return self.read_paths(paths, StructType()).count() if paths else 0

    def _with_stored_columns(self, rows: DataFrame) -> DataFrame:
        return (
            self.read_paths([], self.schema).unionByName(rows, allowMissingColumns=True)
            if self.files
            else rows
        )

    def _compared(
        self, source_df: DataFrame, keys: Sequence[str], newer_by: Sequence[str]
    ) -> DataFrame:
        """Compare the latest version of each source key with the stored row.

        Returns the keys with ``_repeated`` (duplicated in the source), ``_file`` (the stored file containing the key,
        if any) and ``_wins`` (whether the source row should be applied).
        """
        versions_df = get_latest_versions(source_df, keys, newer_by)
        if not self.files:
            return versions_df.select(
                *keys,
                "_repeated",
                F.expr("string(NULL) AS _file"),
                F.lit(True).alias("_wins"),
            )
        # Cast stored keys to the source types: equal values only hash the same if their types match.
        key_casts = {
            key.name: F.col(key.name).cast(key.dataType)
            for key in source_df.select(*keys).schema
        }
        target_df = self.read_paths(
            self.files, self.schema, file_name="_file"
        ).withColumns(key_casts)
        candidates_df = bloom_filter_by_keys(target_df, source_df, keys, "semi").select(
            F.struct(*keys).alias("_key"), F.struct(*newer_by).alias("_stored"), "_file"
        )
        should_apply = (
            F.expr("_file IS NULL OR _latest > _stored") if newer_by else F.lit(True)
        )
        # Never broadcast: Parquet file size is a poor size estimate once every row carries a file name.
        compared_df = versions_df.join(candidates_df.hint("merge"), "_key", "left")
        return compared_df.select(
            *keys, "_repeated", "_file", should_apply.alias("_wins")
        )

    def _merge(
        self,
        new_df: DataFrame,
        conflicts_df: DataFrame,
        keys: Sequence[str],
        cluster_by: Sequence[str],
        notes: Mapping,
    ) -> None:
        """Merge ``new_df`` into the table and commit, skipping keys that ``conflicts_df`` marks as stale."""
        observation = Observation()
        observed_df = conflicts_df.where(F.isnotnull("_file")).observe(
            observation,
            F.expr("collect_set(if(_wins, _file, NULL)) AS touched"),
            F.expr("count_if(_wins) AS beaten"),
            F.expr("count_if(NOT _wins) AS outdated"),
        )
        with temporary_table(observed_df, "matches") as matches_df:
            metrics = observation.get
            updated_keys, stale_keys = (
                matches_df.where(condition) for condition in ("_wins", "NOT _wins")
            )
            upserts_df = (
                filter_by_keys(new_df, broadcast_if_small(stale_keys), keys, "anti")
                if metrics["outdated"]
                else new_df
            )
            staged, copied_rows = self._stage_merged(
                upserts_df, metrics["touched"], updated_keys, keys, cluster_by
            )
            replaced_rows = (
                None if copied_rows is None else copied_rows + metrics["beaten"]
            )
            self.publish(staged, metrics["touched"], notes, replaced_rows)

    def _stage_merged(
        self,
        new_df: DataFrame,
        touched_files: Sequence[str],
        updated_keys: DataFrame,
        keys: Sequence[str],
        cluster_by: Sequence[str],
    ) -> tuple[StagedWrite, int | None]:
        """Stage ``new_df`` together with the rows of ``touched_files`` whose keys are not in ``updated_keys``.

        Those files are already range-clustered, so each is rewritten individually, without a shuffle. They are
        repartitioned only if they are small or ``updated_keys`` is too large to broadcast. ``new_df`` must contain
        every stored column.

        Returns the staged write and the number of rows copied, which is None if the files were repartitioned.
        """
        unchanged_df = filter_by_keys(
            self.read_paths(touched_files, self.schema),
            broadcast_if_small(updated_keys),
            keys,
            "anti",
        )
        has_small_files = (
            sum(map(self.file_sizes.get, touched_files))
            <= len(touched_files) * _KEPT_APART_FROM_BYTES
        )
        if has_small_files or not fits_broadcast(updated_keys):
            merged_df = unchanged_df.unionByName(new_df, allowMissingColumns=True)
            return self.stage(merged_df.repartitionByRange(*cluster_by)), None
        staged = self.stage(new_df.repartitionByRange(*cluster_by))
        aligned_df = unchanged_df.unionByName(
            self.read_paths([], staged.schema), allowMissingColumns=True
        )
        with disable_file_packing(self.spark):
            staged_with_copies = self.stage(aligned_df, beside=staged)
        return staged_with_copies, staged_with_copies.rows - staged.rows

    def _skips(self, rows: DataFrame, batch_id: int | None) -> bool:
        """Return True if this micro-batch is already committed. It is still evaluated, to update streaming state."""
        last_batch_id = self.notes.get("batch_id")
        if batch_id is None or last_batch_id is None or batch_id > last_batch_id:
            return False
        if batch_id < last_batch_id:
            raise StorageError(
                f"{self.location} is ahead of the stream; it was written with another checkpoint"
            )
        rows.write.format("noop").mode("overwrite").save()
        return True
