"""Tests for how many rows upserts, compaction and publishing read, and for row count accuracy in edge cases."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    after_noon,
    capture_io_metrics,
    collect_sorted_rows,
    make_trip,
    make_trips_df,
)
from tripstrata.errors import CountMismatchError
from tripstrata.functions.times import timestamp_ntz_lit
from tripstrata.maintenance import compaction
from tripstrata.maintenance.upsert import read_published_silver, upsert_latest
from tripstrata.plans.silver import TAXI_RULE
from tripstrata.sources import snapshots
from tripstrata.sources.repeated_scan import RepeatedScan
from tripstrata.sources.snapshots import SnapshotTable


@pytest.fixture
def tables(tmp_path):
    return str(tmp_path / "silver"), str(tmp_path / "unkeyed")


def count_rows_per_cab(silver):
    return silver.groupBy("cab_id").agg(F.expr("count(*) AS row_count"))


def write_and_read_parquet(spark, path, records_per_file):
    for records in records_per_file:
        make_trips_df(spark, records).coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def is_received_on(day):
    return F.col("received_at") == timestamp_ntz_lit(after_noon(days=day))


def test_published_silver_summary_validates_row_count_in_one_scan(spark, tables):
    upsert_latest(
        make_trips_df(spark, [make_trip(i, cab_id=i % 2 or None) for i in range(100)]),
        *tables,
    )
    with capture_io_metrics(spark) as metrics:
        summary_df = read_published_silver(spark, tables[0], count_rows_per_cab)
    assert metrics.rows_read == 100

    spark.read.parquet(tables[0]).limit(1).write.mode("append").parquet(tables[0])
    assert collect_sorted_rows(summary_df) == [(None, 50), (1, 50)]
    with pytest.raises(CountMismatchError, match="published 101, current 100"):
        read_published_silver(spark, tables[0], count_rows_per_cab)


def test_empty_silver_has_an_empty_summary(spark, tables):
    upsert_latest(make_trips_df(spark, [make_trip(1, trip_id=None)]), *tables)
    assert (
        collect_sorted_rows(read_published_silver(spark, tables[0], count_rows_per_cab))
        == []
    )


def test_compaction_scans_files_once_to_plan_and_once_to_rewrite(spark, tables):
    upsert_latest(make_trips_df(spark, map(make_trip, range(100))), *tables)
    with capture_io_metrics(spark) as metrics:
        assert compaction.compact_merged_table(spark, tables[0]) == (100, 3, 1)
    assert metrics.rows_read == 200
    assert SnapshotTable(spark, tables[0]).row_count == 100


def test_upsert_does_not_rescan_rewritten_files_to_count_rows(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(snapshots, "_KEPT_APART_FROM_BYTES", 0)
    upsert_latest(make_trips_df(spark, map(make_trip, range(300))), *tables)
    with capture_io_metrics(spark) as metrics:
        upsert_latest(
            make_trips_df(
                spark,
                [
                    make_trip(300 + trip_id, trip_id=trip_id)
                    for trip_id in (0, 150, 299)
                ],
            ),
            *tables,
        )
    assert 2 * 300 <= metrics.rows_read < 2.2 * 300


@pytest.mark.parametrize("kept_apart_from", [0, 2**20])
def test_row_count_is_correct_after_duplicate_stale_null_key_and_empty_batches(
    spark, tables, monkeypatch, kept_apart_from
):
    monkeypatch.setattr(snapshots, "_KEPT_APART_FROM_BYTES", kept_apart_from)
    stale_trip = make_trip(11, trip_id=1, received_at=after_noon(days=-1))
    null_key_trip = make_trip(12, trip_id=None)
    batches_and_expected_ids = [
        (
            [make_trip(0), make_trip(1), make_trip(1), make_trip(2, pickup_at=None)],
            [0, 1, 2],
        ),
        (
            [
                make_trip(10, trip_id=0),
                make_trip(10, trip_id=0),
                stale_trip,
                null_key_trip,
                make_trip(3),
            ],
            [1, 2, 3, 10],
        ),
        ([], [1, 2, 3, 10]),
        (
            [make_trip(20 + trip_id, trip_id=trip_id) for trip_id in range(4)],
            [20, 21, 22, 23],
        ),
    ]
    for batch, expected_ids in batches_and_expected_ids:
        upsert_latest(make_trips_df(spark, batch), *tables)
        assert SnapshotTable(spark, tables[0]).row_count == len(expected_ids)
        assert collect_sorted_rows(spark.read.parquet(tables[0]), "record_id") == [
            (record_id,) for record_id in expected_ids
        ]


def test_upsert_reads_full_rows_only_from_files_containing_the_batch(
    spark, tables, other_store
):
    trips_by_day = [
        [make_trip(100 * day + i, received_at=after_noon(days=day)) for i in range(100)]
        for day in range(8)
    ]
    source_df = write_and_read_parquet(
        spark, f"{other_store.address}/a b+100%", trips_by_day
    )
    with capture_io_metrics(spark) as metrics:
        upsert_latest(source_df.where(is_received_on(3)), *tables)
    assert metrics.rows_read < 2 * 800
    assert collect_sorted_rows(
        read_published_silver(spark, tables[0]), "record_id"
    ) == [(record_id,) for record_id in range(300, 400)]


def test_file_pruning_keeps_files_with_only_null_key_or_duplicate_batch_rows(
    spark, tables, tmp_path
):
    def make_received_trip(day, record_id, trip_id):
        return make_trip(record_id, trip_id=trip_id, received_at=after_noon(days=day))

    records_per_file = [
        [
            make_received_trip(0, 1, 1),
            make_received_trip(0, 2, 2),
            make_received_trip(1, 3, 1),
        ],
        [make_received_trip(0, 2, 2), make_received_trip(1, 4, None)],
        [make_received_trip(0, 5, None), make_received_trip(0, 5, None)],
        [make_received_trip(2, 6, None)],
    ]
    source_df = write_and_read_parquet(
        spark, str(tmp_path / "a b%20c"), records_per_file
    )
    for day in (9, 0, 1, 2, 9, 0):
        upsert_latest(source_df.where(is_received_on(day)), *tables)
    silver_df, unkeyed_df = (read_published_silver(spark, table) for table in tables)
    assert collect_sorted_rows(silver_df, "trip_id", "record_id") == [(1, 3), (2, 2)]
    assert collect_sorted_rows(unkeyed_df, "record_id") == [(4,), (5,), (6,)]
    assert silver_df.columns == unkeyed_df.columns == TAXI_RULE.apply(source_df).columns


def test_repeated_scan_returns_input_unchanged_when_rows_lack_a_fixed_source_file(
    spark, tmp_path
):
    source_df = write_and_read_parquet(
        spark, str(tmp_path), [[make_trip(1)], [make_trip(1)]]
    )
    for df in (
        source_df.dropDuplicates(["record_id"]),
        source_df.union(source_df),
        make_trips_df(spark, [make_trip(1)]),
    ):
        batch_df = df.where("cab_id = 1")
        scan = RepeatedScan(batch_df)
        assert scan.first is scan.later() is batch_df
