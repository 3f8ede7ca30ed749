"""Test streaming jobs across restarts, including micro-batch replay."""

import os
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    after_noon,
    collect_sorted_rows,
    make_trip,
    make_trips_df,
    write_files,
)
from tripstrata.schema import FARE_PER_MILE_COLUMN
from tripstrata.sources.datasets import read_dataset
from tripstrata.streaming import corrections
from tripstrata.streaming.corrections import start_correction_alerts
from tripstrata.streaming.layers import start_bronze_to_silver, start_csv_to_bronze
from tripstrata.streaming.settings import StreamSettings
from tripstrata.streaming.totals import start_cab_status, start_hourly_revenue


@pytest.fixture
def feed(spark, tmp_path):
    """Append each batch to bronze and run the stream, then delete the commit so a restart replays it as after a crash."""

    def run_batches(start_stream, output_names, *batches):
        bronze_path = str(tmp_path / "bronze")
        checkpoint_dir = tmp_path / "progress"
        settings = StreamSettings(str(checkpoint_dir), state_partitions=2)
        output_paths = [str(tmp_path / name) for name in output_names]
        for batch_id, batch in enumerate(batches):
            make_trips_df(spark, batch).write.mode("append").parquet(bronze_path)
            start_stream(
                settings.read_parquet(spark, bronze_path), *output_paths, settings
            ).awaitTermination()
            delete_checkpoint_commit(checkpoint_dir, batch_id)
        return [read_dataset(spark, path) for path in output_paths]

    return run_batches


def delete_checkpoint_commit(checkpoint_dir: Path, batch_id: int) -> None:
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_csv_files_stream_through_bronze_to_silver(spark, tmp_path):
    source_path, bronze_path, silver_path = (
        str(tmp_path / name) for name in ("in", "bronze", "silver")
    )
    bronze_settings = StreamSettings(str(tmp_path / "first"))
    silver_settings = StreamSettings(str(tmp_path / "second"))
    column_types = {"fare_amount": "double", "trip_distance": "double"}
    for name, text in {"a b.csv": "f,d\n10,2\n10,2\n", "c.csv": "\nf,d\n3,0\n"}.items():
        write_files(tmp_path / "in", {name: text})
        start_csv_to_bronze(
            spark, source_path, bronze_path, bronze_settings, column_types
        ).awaitTermination()
        start_bronze_to_silver(
            silver_settings.read_parquet(spark, bronze_path),
            silver_path,
            silver_settings,
        ).awaitTermination()
    silver_rows = collect_sorted_rows(
        read_dataset(spark, silver_path), "file_name", FARE_PER_MILE_COLUMN
    )
    assert silver_rows == [("a b.csv", 5.0), ("a b.csv", 5.0), ("c.csv", None)]


def test_late_file_with_old_modification_time_is_loaded(spark, tmp_path):
    source_dir = tmp_path / "in"
    bronze_path = str(tmp_path / "bronze")
    settings = StreamSettings(str(tmp_path / "progress"))
    for name, modified_at in {"new.csv": after_noon(days=60), "old.csv": NOON}.items():
        write_files(source_dir, {name: "n\n1\n"})
        os.utime(source_dir / name, (modified_at.timestamp(), modified_at.timestamp()))
        start_csv_to_bronze(
            spark, str(source_dir), bronze_path, settings, {"n": "int"}
        ).awaitTermination()
    assert collect_sorted_rows(read_dataset(spark, bronze_path), "file_name") == [
        ("new.csv",),
        ("old.csv",),
    ]


def test_hourly_totals_are_idempotent_on_batch_replay(feed):
    at_cutoff = after_noon(hours=25)
    after_cutoff = after_noon(hours=25, microseconds=1)
    batches = [make_trip(1), make_trip(2, received_at=after_cutoff)], [
        make_trip(3, received_at=at_cutoff),
        make_trip(4, pickup_at=None),
    ]
    totals_df, late_df = feed(start_hourly_revenue, ["totals", "late"], *batches)
    assert collect_sorted_rows(totals_df) == [(NOON, None, 2, 1, 24.0)]
    assert collect_sorted_rows(late_df, "record_id") == [(2,)]


def test_out_of_order_trip_does_not_update_cab_location(feed):
    latest_trip = make_trip(1, dropoff_at=after_noon(hours=2), dropoff_zone_id=None)
    earlier_trip = make_trip(2, dropoff_zone_id=7, received_at=after_noon(days=9))
    (status_df,) = feed(
        start_cab_status, ["cabs"], [latest_trip], [latest_trip, earlier_trip]
    )
    assert collect_sorted_rows(status_df) == [
        (1, 2, 24.0, after_noon(days=9), 1, after_noon(hours=2), None)
    ]


def test_each_alert_is_emitted_once_regardless_of_arrival_order(feed):
    def make_version(record_id, hours, total):
        return make_trip(
            record_id,
            trip_id=1,
            received_at=after_noon(hours=hours),
            total_amount=total,
        )

    first_batch = [make_version(2, 72, None), make_version(3, 73, 9.0)]
    second_batch = [
        make_version(1, 0, 5.0),
        make_version(2, 72, None),
        make_version(4, 73, 9.0),
    ]
    alerts_df, _ = feed(
        start_correction_alerts, ["alerts", "history"], first_batch, second_batch
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, 2, 1, 259_200.0, 5.0, None),
        (2, 3, 1, 3600.0, None, 9.0),
        (2, 4, 1, 3600.0, None, 9.0),
    ]


def test_old_duplicate_does_not_trigger_full_history_scan(feed, monkeypatch):
    rows_read = []
    original_history_in_reach = corrections.history_in_reach

    def spy_history_in_reach(history, batch):
        filtered_history_df = original_history_in_reach(history, batch)
        rows_read.append(filtered_history_df.distinct().count())
        return filtered_history_df

    monkeypatch.setattr(corrections, "history_in_reach", spy_history_in_reach)
    daily_trips = [
        make_trip(day, received_at=after_noon(days=day)) for day in range(150)
    ]
    second_batch = [
        daily_trips[0],
        make_trip(200, trip_id=149, received_at=after_noon(days=150), total_amount=1.0),
    ]
    alerts_df, _ = feed(
        start_correction_alerts, ["alerts", "history"], daily_trips, second_batch
    )
    assert collect_sorted_rows(alerts_df) == [(149, 200, 149, 86_400.0, 12.0, 1.0)]
    assert rows_read[-1] <= 14
