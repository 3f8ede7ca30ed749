"""Tests for upserts, partition reloads, compaction, version history and snapshot diffs."""

from contextlib import contextmanager
from datetime import date
from itertools import pairwise

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import (
    after_noon,
    list_parquet_files,
    collect_sorted_rows,
    make_trip,
    make_trips_df,
)
from tripstrata.errors import CountMismatchError, StorageError
from tripstrata.maintenance import compaction, late_days
from tripstrata.maintenance.diff import diff_snapshots
from tripstrata.maintenance.history import get_versions_as_of, build_trip_history
from tripstrata.maintenance.upsert import read_published_silver, upsert_latest
from tripstrata.operators.frames import create_local_df
from tripstrata.plans.silver import write_silver
from tripstrata.reports.gold import update_gold
from tripstrata.session import session_settings
from tripstrata.sources import storage
from tripstrata.sources.datasets import count_rows, read_dataset
from tripstrata.sources.journal import Journal
from tripstrata.sources.snapshots import SnapshotTable
from tripstrata.sources.tables import read_trips
from tripstrata.streaming.settings import StreamSettings


def raise_interrupt(*_):
    raise KeyboardInterrupt


@contextmanager
def expect_interrupt_after_moves(monkeypatch, moves):
    """Allow ``moves`` file moves into or out of a table, then interrupt the block and expect KeyboardInterrupt."""
    original_move_files = storage.move_files
    remaining_moves = iter(range(moves))

    def move_files_until_interrupt(spark, paths, source, target):
        for path in paths:
            if next(remaining_moves, None) is None:
                raise_interrupt()
            original_move_files(spark, [path], source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "move_files", move_files_until_interrupt)
        yield


def read_ids_with_duckdb(silver_path):
    return [
        record_id
        for (record_id,) in sorted(
            duckdb.sql(f"SELECT record_id FROM '{silver_path}/*.parquet'").fetchall()
        )
    ]


def test_external_readers_see_current_rows_after_upserts_and_compaction(
    spark, other_store, monkeypatch
):
    silver_path = f"{other_store.address}/a b"
    unkeyed_path = f"{other_store.address}/unkeyed"
    local_dir = other_store.folder / "a b"
    upsert_latest(
        make_trips_df(spark, map(make_trip, range(6))), silver_path, unkeyed_path
    )
    with pytest.raises(StorageError, match="as a stream"):
        StreamSettings(unkeyed_path).read_parquet(spark, silver_path)
    upsert_latest(
        make_trips_df(spark, [make_trip(10, trip_id=0)]), silver_path, unkeyed_path
    )
    assert read_ids_with_duckdb(local_dir) == [1, 2, 3, 4, 5, 10]
    assert compaction.compact_merged_table(spark, silver_path).files_after == 1
    assert read_ids_with_duckdb(local_dir) == [1, 2, 3, 4, 5, 10]

    with expect_interrupt_after_moves(monkeypatch, 2):
        upsert_latest(
            make_trips_df(spark, [make_trip(11, trip_id=1)]), silver_path, unkeyed_path
        )
    assert collect_sorted_rows(read_dataset(spark, silver_path), "record_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (10,),
        (11,),
    ]
    assert read_published_silver(spark, silver_path).count() == 6
    assert read_ids_with_duckdb(local_dir) == [2, 3, 4, 5, 10, 11]

    spark.read.parquet(silver_path).limit(1).write.mode("append").parquet(silver_path)
    with pytest.raises(CountMismatchError, match="published 7, current 6"):
        read_published_silver(spark, silver_path)


def test_daily_upsert_rewrites_only_affected_days(spark, tmp_path, caplog):
    def make_batch(first_day, num_days, corrected_days_back=0):
        df = make_trips_df(spark, [make_trip(0)]).select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(100 * num_days - 1)))
        )
        record_id = F.col("col").cast("bigint") + 100 * first_day
        trip_id = F.xxhash64(
            record_id
            - F.when(record_id % 10 == 0, 100 * corrected_days_back).otherwise(0)
        )
        received_at = F.col("received_at") + F.make_dt_interval(
            F.floor(record_id / 100)
        )
        return df.withColumns(
            {"record_id": record_id, "trip_id": trip_id, "received_at": received_at}
        ).drop("col")

    *silver_paths, file_sums_path, gold_path = (
        str(tmp_path / name) for name in ("silver", "unkeyed", "sums", "gold")
    )
    zones_df = create_local_df(
        spark, [], "zone_id bigint, zone_name string, district string"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 15}):
        for batch_df in (make_batch(0, 10), make_batch(10, 60)):
            upsert_latest(batch_df, *silver_paths)
    update_gold(spark, silver_paths, zones_df, file_sums_path, gold_path)
    files_before = set(SnapshotTable(spark, silver_paths[0]).files)

    caplog.set_level("INFO", "tripstrata")
    caplog.clear()
    upsert_latest(make_batch(70, 1, corrected_days_back=2), *silver_paths)
    assert update_gold(spark, silver_paths, zones_df, file_sums_path, gold_path) == 7090
    table = SnapshotTable(spark, silver_paths[0])
    assert table.read_paths(set(table.files) - files_before, table.schema).count() < 700
    aggregated_file_count, total_file_count, _ = next(
        record.args for record in caplog.records if record.msg.startswith("Summing")
    )
    assert aggregated_file_count <= 3 < 30 < total_file_count


def test_upsert_rewrites_only_files_with_updated_trips(spark, tmp_path, monkeypatch):
    silver_path = str(tmp_path / "silver")
    unkeyed_path = str(tmp_path / "unkeyed")
    initial_df = make_trips_df(
        spark,
        [
            *(make_trip(i) for i in range(9)),
            make_trip(50, trip_id=None),
            make_trip(50, trip_id=None),
        ],
    )
    updates_df = make_trips_df(
        spark,
        [
            make_trip(20, trip_id=8, fare_amount=None),
            make_trip(21, trip_id=0, received_at=after_noon(days=-1)),
            make_trip(22),
            make_trip(50, trip_id=None),
        ],
    )
    upsert_latest(initial_df, silver_path, unkeyed_path)
    files_before = set(SnapshotTable(spark, silver_path).paths)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SnapshotTable, "publish", raise_interrupt)
        upsert_latest(updates_df, silver_path, unkeyed_path)
    assert collect_sorted_rows(read_dataset(spark, silver_path), "record_id") == [
        (i,) for i in range(9)
    ]

    upsert_latest(updates_df, silver_path, unkeyed_path)
    table = SnapshotTable(spark, silver_path)
    silver_rows = collect_sorted_rows(
        table.read(), "trip_id", "record_id", "fare_amount"
    )
    assert silver_rows == [
        *((i, i, 10.0) for i in range(8)),
        (8, 20, None),
        (22, 22, 10.0),
    ]
    assert len(files_before) > 1
    assert len(files_before - set(table.paths)) == 1
    assert len(table.superseded_files()) == len(list_parquet_files(silver_path)) - len(
        table.paths
    )
    assert count_rows(spark, unkeyed_path) == 1

    upsert_latest(initial_df, silver_path, unkeyed_path)
    assert SnapshotTable(spark, silver_path).paths == table.paths


def test_gold_update_handles_pickup_date_change_without_reading_unchanged_files(
    spark, tmp_path, caplog
):
    *silver_paths, file_sums_path, gold_path = (
        str(tmp_path / name) for name in ("silver", "unkeyed", "sums", "gold")
    )
    zones_df = create_local_df(
        spark, [], "zone_id bigint, zone_name string, district string"
    )
    initial_batch = [
        *(make_trip(i) for i in range(8)),
        make_trip(8, pickup_at=after_noon(days=1)),
        make_trip(50, trip_id=None),
    ]
    caplog.set_level("INFO", "tripstrata")
    for batch in (
        initial_batch,
        [make_trip(20, trip_id=8, pickup_at=after_noon(days=2), total_amount=5.0)],
    ):
        caplog.clear()
        upsert_latest(make_trips_df(spark, batch), *silver_paths)
        assert (
            update_gold(spark, silver_paths, zones_df, file_sums_path, gold_path) == 10
        )
    gold_rows = collect_sorted_rows(
        read_dataset(spark, gold_path), "pickup_date", "trip_count", "revenue"
    )
    assert gold_rows == [(date(2024, 1, 15), 9, 108.0), (date(2024, 1, 17), 1, 5.0)]
    aggregated_file_count, total_file_count, _ = next(
        record.args for record in caplog.records if record.msg.startswith("Summing")
    )
    assert 0 < aggregated_file_count < total_file_count


def test_snapshot_table_rejects_existing_plain_parquet_dataset(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(StorageError, match="another kind of job"):
        SnapshotTable(spark, str(tmp_path / "plain")).append(spark.range(1))


def test_replayed_micro_batch_is_skipped(spark, tmp_path):
    for batch_id in (0, 1, 1):
        SnapshotTable(spark, str(tmp_path / "table")).append(spark.range(2), batch_id)
    assert count_rows(spark, str(tmp_path / "table")) == 4
    with pytest.raises(StorageError, match="another checkpoint"):
        SnapshotTable(spark, str(tmp_path / "table")).append(spark.range(2), batch_id=0)


def test_journal_rejects_conflicting_concurrent_write(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.append({"by": "one"})
    with pytest.raises(StorageError):
        second_writer.append({"by": "other"})
    assert Journal(spark, str(tmp_path)).entry == {"by": "one"}


def test_reload_overwrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    silver_path = tmp_path / "silver"
    cutoff = after_noon(days=5)
    initial_trips = [
        make_trip(1),
        make_trip(1),
        make_trip(2, pickup_at=after_noon(days=1)),
        make_trip(3, pickup_at=None),
    ]
    late_trips = [
        make_trip(4, received_at=cutoff),
        make_trip(4, received_at=cutoff),
        make_trip(5, pickup_at=None, received_at=cutoff),
    ]
    late_days.write_by_date(make_trips_df(spark, initial_trips), str(silver_path))
    unaffected_files = list_parquet_files(silver_path / "pickup_date=2024-01-16")

    for _ in range(2):
        replaced_dates = late_days.reload_dates(
            make_trips_df(spark, initial_trips + late_trips), str(silver_path), cutoff
        )
        assert set(replaced_dates) == {date(2024, 1, 15), None}
        assert collect_sorted_rows(
            read_dataset(spark, str(silver_path)), "record_id"
        ) == [(1,), (1,), (2,), (3,), (4,), (4,), (5,)]
    assert (
        list_parquet_files(silver_path / "pickup_date=2024-01-16")
        == unaffected_files
        != set()
    )
    assert (
        late_days.reload_dates(
            make_trips_df(spark, initial_trips), str(silver_path), cutoff
        )
        == []
    )


def test_reload_interrupted_between_file_moves_loses_no_rows(
    spark, tmp_path, monkeypatch
):
    silver_path = str(tmp_path / "silver")
    cutoff = after_noon(days=5)
    late_df = make_trips_df(spark, [make_trip(3, received_at=cutoff)])
    late_days.write_by_date(
        make_trips_df(spark, [make_trip(1), make_trip(2)]), silver_path
    )
    with expect_interrupt_after_moves(monkeypatch, 1):
        late_days.reload_dates(late_df, silver_path, cutoff)
    late_days.reload_dates(late_df, silver_path, cutoff)
    assert collect_sorted_rows(spark.read.parquet(silver_path), "record_id") == [
        (1,),
        (2,),
        (3,),
    ]

    compaction.compact(spark, silver_path)
    with pytest.raises(StorageError, match="not divided by pickup_date"):
        late_days.reload_dates(late_df, silver_path, cutoff)
    assert (
        collect_sorted_rows(spark.read.parquet(silver_path), "pickup_date")
        == [(date(2024, 1, 15),)] * 3
    )


def test_compaction_preserves_data_and_sizes_files_by_month(spark, data_root, tmp_path):
    silver_path = str(tmp_path / "silver")
    target_file_bytes = 200_000
    write_silver(
        read_trips(spark, str(data_root / "sf0.01")).repartition(20), silver_path
    )
    original_table = read_dataset(spark, silver_path).toArrow()

    result = compaction.compact(spark, silver_path, target_file_bytes)
    compacted_df = spark.read.parquet(silver_path)
    assert collect_sorted_rows(
        compacted_df, *original_table.column_names
    ) == collect_sorted_rows(original_table)
    file_counts = dict(
        collect_sorted_rows(
            compaction.build_monthly_report(compacted_df), "pickup_month", "file_count"
        )
    )
    assert file_counts[None] == file_counts[date(2023, 1, 1)] == 1
    assert 2 <= file_counts[date(2024, 1, 1)] <= 3
    assert result == (20_000, 20, sum(file_counts.values()))
    assert (
        max(
            file.stat().st_size
            for file in tmp_path.glob("silver/pickup_month=*/*.parquet")
        )
        < 1.3 * target_file_bytes
    )


def test_compacted_files_are_time_ordered_and_balanced_under_skew(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    skewed_pickup_expr = "timestamp_ntz'2024-01-01' + make_dt_interval(0, if(id % 2 = 0, 700, id % 600)) AS pickup_at"
    spark.range(30_000, numPartitions=9).selectExpr(
        "xxhash64(id) AS record_id", skewed_pickup_expr
    ).write.parquet(silver_path)
    compaction.compact(spark, silver_path, target_file_bytes=50_000)

    grouped_by_file = read_dataset(spark, silver_path).groupBy("_metadata.file_name")
    file_stats = collect_sorted_rows(
        grouped_by_file.agg(
            F.min("pickup_at"), F.max("pickup_at"), F.count("record_id")
        ).drop("file_name")
    )
    row_counts = [row_count for *_, row_count in file_stats]
    assert len(file_stats) > 4
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(file_stats))
    assert max(row_counts) < 1.1 * min(row_counts)


def test_compaction_that_loses_rows_is_not_published(spark, tmp_path, monkeypatch):
    silver_path = str(tmp_path / "silver")
    write_silver(make_trips_df(spark, [make_trip(1), make_trip(2)]), silver_path)
    monkeypatch.setattr(compaction, "_one_task_per_file", lambda df, *_: df.limit(1))
    with pytest.raises(CountMismatchError):
        compaction.compact(spark, silver_path)
    assert collect_sorted_rows(read_dataset(spark, silver_path), "record_id") == [
        (1,),
        (2,),
    ]


def test_history_returns_version_valid_as_of_timestamp(spark):
    versions = [
        make_trip(3, trip_id=1),
        *(
            make_trip(record_id, trip_id=1, received_at=after_noon(days=1))
            for record_id in (1, 2)
        ),
    ]
    history_df = build_trip_history(make_trips_df(spark, versions))
    assert collect_sorted_rows(
        get_versions_as_of(history_df, after_noon(hours=1)), "record_id"
    ) == [(3,)]
    assert collect_sorted_rows(
        get_versions_as_of(history_df, after_noon(days=1)), "record_id", "version_no"
    ) == [(2, 3)]


def test_diff_lists_changed_columns(spark):
    old_df = make_trips_df(
        spark, [make_trip(1), make_trip(2), make_trip(3), make_trip(4)]
    )
    updated_trips = [
        make_trip(12, trip_id=2, ratecodeid=5),
        make_trip(13, trip_id=3, fare_amount=None, cab_id=2),
    ]
    new_df = make_trips_df(spark, [*updated_trips, make_trip(4), make_trip(5)])
    new_df = new_df.withColumn("new fee", F.when(F.col("trip_id") == 4, 1.0))
    assert collect_sorted_rows(diff_snapshots(old_df, new_df)) == [
        (1, "removed", 1, None, None),
        (3, "changed", 3, 13, "cab_id,fare_amount"),
        (4, "changed", 4, 4, "new fee"),
        (5, "added", None, 5, None),
    ]
