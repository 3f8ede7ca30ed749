"""Tests for the shuffle and write costs of upserts and compaction, and the resulting file ordering."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import capture_io_metrics, list_parquet_files, collect_sorted_rows
from tripstrata.maintenance import compaction
from tripstrata.maintenance.upsert import read_published_silver, upsert_latest
from tripstrata.operators import frames, records
from tripstrata.session import session_settings
from tripstrata.sources.snapshots import SnapshotTable


@pytest.fixture
def tables(tmp_path):
    return str(tmp_path / "silver"), str(tmp_path / "unkeyed")


def make_wide_trips(spark, start, end, step=1, trip_id="id"):
    """Generate trips whose id is their received_at offset in seconds, with a synthetic incompressible 512-character payload."""
    return spark.range(start, end, step, 2).selectExpr(
        "id AS record_id",
        f"{trip_id} AS trip_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id) AS received_at",
        "10D AS fare_amount",
        "2D AS trip_distance",
        "array_join(transform(sequence(1, 4), part -> sha2(concat(id, '-', part), 512)), '') AS payload",
    )


def get_table_size_bytes(silver_path):
    return sum(
        file.stat().st_size
        for file in list_parquet_files(silver_path)
        if str(file.parent) == silver_path
    )


def assert_file_ranges_disjoint(spark, silver_path):
    by_file = spark.read.parquet(silver_path).groupBy("_metadata.file_name")
    time_ranges = collect_sorted_rows(
        by_file.agg(F.min("received_at"), F.max("received_at")).drop("file_name")
    )
    assert len(time_ranges) > 1
    assert all(earlier[1] < later[0] for earlier, later in pairwise(time_ranges))


def test_small_upsert_does_not_shuffle_unchanged_rows(spark, tables):
    upsert_latest(make_wide_trips(spark, 0, 12_000), *tables)
    updates_df = make_wide_trips(
        spark, 12_000, 12_012, trip_id="id % 12 * 1000"
    ).withColumn("new fee", F.lit(1.5))
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": 1}
    ), capture_io_metrics(spark) as metrics:
        upsert_latest(updates_df, *tables)

    assert metrics.shuffled < 0.1 * get_table_size_bytes(tables[0])
    assert collect_sorted_rows(
        read_published_silver(spark, tables[0]), "trip_id", "record_id", "new fee"
    ) == [
        (
            (trip_id, trip_id, None)
            if trip_id % 1000
            else (trip_id, 12_000 + trip_id // 1000, 1.5)
        )
        for trip_id in range(12_000)
    ]
    assert len(SnapshotTable(spark, tables[0]).files) == 6
    assert_file_ranges_disjoint(spark, tables[0])


def test_upsert_merges_updates_too_large_to_broadcast(spark, tables, monkeypatch):
    upsert_latest(make_wide_trips(spark, 0, 12_000), *tables)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        upsert_latest(
            make_wide_trips(
                spark, 3_000, 18_000, trip_id="if(id < 12000, id, id - 6000)"
            ),
            *tables,
        )
    expected = [(record_id,) for record_id in (*range(6_000), *range(12_000, 18_000))]
    assert (
        collect_sorted_rows(read_published_silver(spark, tables[0]), "record_id")
        == expected
    )
    assert_file_ranges_disjoint(spark, tables[0])


def test_compaction_merges_time_adjacent_files_without_shuffle(spark, tables):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 12}):
        upsert_latest(make_wide_trips(spark, 0, 6_000), *tables)
    rows_before = collect_sorted_rows(read_published_silver(spark, tables[0]))
    table_bytes = get_table_size_bytes(tables[0])
    with capture_io_metrics(spark) as metrics:
        result = compaction.compact_merged_table(
            spark, tables[0], int(0.4 * table_bytes)
        )

    assert metrics.shuffled < 0.1 * table_bytes
    assert result == (6_000, 12, 3)
    assert collect_sorted_rows(read_published_silver(spark, tables[0])) == rows_before
    assert_file_ranges_disjoint(spark, tables[0])


def test_compaction_sorts_overlapping_files_into_disjoint_ranges(
    spark, tables, monkeypatch
):
    for id_range in ((0, 2_000, 2), (1, 2_000, 2), (2_000, 3_000)):
        upsert_latest(make_wide_trips(spark, *id_range), *tables)
    rows_before = collect_sorted_rows(read_published_silver(spark, tables[0]))
    target_bytes = int(0.4 * get_table_size_bytes(tables[0]))
    monkeypatch.setattr(compaction, "_RUNS_PER_WRITE", 1)

    assert compaction.compact_merged_table(spark, tables[0], target_bytes) == (
        3_000,
        9,
        3,
    )
    assert collect_sorted_rows(read_published_silver(spark, tables[0])) == rows_before
    assert_file_ranges_disjoint(spark, tables[0])


def test_latest_row_per_key_is_correct_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(records, "_MARK_WORDS", 1)
    df = spark.range(530).selectExpr(
        "nullif(id % 500, 7) AS key", "nullif(id % 3, 0) AS sent", "id", "-id AS value"
    )
    df = df.union(df.where("id % 100 = 50"))
    key_cols = ["key"]
    order_cols = ["sent", "id"]
    latest_df = records.get_rows_for_versions(
        df, records.get_latest_versions(df, key_cols, order_cols), key_cols, order_cols
    )
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        records.get_latest_per_key(df, key_cols, order_cols)
    )


def test_upsert_shuffles_and_writes_full_rows_once_and_not_on_replay(spark, tables):
    batch_df = make_wide_trips(spark, 0, 6_100, trip_id="id % 6000").union(
        make_wide_trips(spark, 50, 150)
    )
    with capture_io_metrics(spark) as upsert_metrics:
        upsert_latest(batch_df, *tables)
    files = SnapshotTable(spark, tables[0]).files
    table_bytes = get_table_size_bytes(tables[0])
    with capture_io_metrics(spark) as replay_metrics:
        upsert_latest(batch_df, *tables)

    assert upsert_metrics.shuffled < 1.3 * table_bytes
    assert table_bytes <= upsert_metrics.written < 1.3 * table_bytes
    assert replay_metrics.shuffled + replay_metrics.written < 0.3 * table_bytes
    assert SnapshotTable(spark, tables[0]).files == files
    assert collect_sorted_rows(
        read_published_silver(spark, tables[0]), "record_id"
    ) == [(record_id,) for record_id in range(100, 6_100)]


def test_non_broadcast_upsert_cost_does_not_grow_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    batch_df = make_wide_trips(spark, 100_000, 102_000).drop("payload")
    io_costs = []
    for existing_count in (2_000, 60_000):
        silver_path, unkeyed_path = (
            str(tmp_path / f"{name}-{existing_count}") for name in ("silver", "unkeyed")
        )
        upsert_latest(
            make_wide_trips(spark, 0, existing_count).drop("payload"),
            silver_path,
            unkeyed_path,
        )
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
        ), capture_io_metrics(spark) as metrics:
            upsert_latest(batch_df, silver_path, unkeyed_path)
        assert (
            read_published_silver(spark, silver_path).count() == existing_count + 2_000
        )
        io_costs.append(metrics.shuffled + metrics.written)
    assert io_costs[1] < 1.1 * io_costs[0]


def test_inserting_new_keys_avoids_write_amplification(spark, tables):
    with capture_io_metrics(spark) as metrics:
        for start in (0, 30_000):
            upsert_latest(
                make_wide_trips(spark, start, start + 30_000).drop("payload"), *tables
            )
    assert metrics.written < 1.1 * get_table_size_bytes(tables[0])


@pytest.mark.parametrize("words", [1, 2**20])
@pytest.mark.parametrize("key_types", [("int", "bigint"), ("bigint", "int")])
def test_upsert_matches_existing_keys_despite_type_changes_and_hash_collisions(
    spark, tables, monkeypatch, key_types, words
):
    monkeypatch.setattr(records, "_MARK_WORDS", words)
    key_cols = ["key", "part"]
    order_cols = ["sent", "id"]
    batches = [
        spark.range(*id_range).selectExpr(
            f"{key_type}(nullif(id % 600, 7)) AS key",
            "nullif(id % 2, 1) AS part",
            "nullif(id % 7, 0) AS sent",
            "id",
        )
        for id_range, key_type in zip([(0, 500), (450, 1_100)], key_types, strict=True)
    ]
    for batch_df in (*batches, batches[1].where("id < 0")):
        SnapshotTable(spark, tables[0]).upsert(
            batch_df, key_cols, order_cols, newer_by=order_cols
        )
    expected_df = records.get_latest_per_key(
        frames.union_all(batches), key_cols, order_cols
    )
    assert collect_sorted_rows(
        SnapshotTable(spark, tables[0]).read()
    ) == collect_sorted_rows(expected_df)
