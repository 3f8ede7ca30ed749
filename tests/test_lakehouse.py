"""End-to-end tests from source files to the gold layer, including file rollback. All input files are synthetic."""

import os
from datetime import UTC, date

import duckdb
import pytest

from tests.support import (
    after_noon,
    list_parquet_files,
    collect_sorted_rows,
    make_trip,
    make_trips_df,
    write_files,
)
from tripstrata.errors import CountMismatchError, MissingColumnError, StorageError
from tripstrata.ingest.receipt import ingest_files
from tripstrata.operators.frames import create_local_df
from tripstrata.plans import lakehouse
from tripstrata.plans.lakehouse import Lakehouse
from tripstrata.plans.silver import write_silver
from tripstrata.reports.star import StarSchema
from tripstrata.session import session_settings
from tripstrata.sources.datasets import read_dataset

HEADER = "trip_id,total_amount,pickup_at,pickup_zone_id,passenger_count,trip_distance,fare_amount,tip_amount\n"


def write_trip_csv(folder, file_name, day_offset, records, header=HEADER):
    write_files(folder, {file_name: header + records})
    mtime = after_noon(days=day_offset).replace(tzinfo=UTC).timestamp()
    os.utime(folder / file_name, (mtime, mtime))
    return str(folder)


@pytest.fixture
def zones(spark):
    return create_local_df(
        spark,
        [(1, "Docks", "South")],
        "zone_id bigint, zone_name string, district string",
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "bronze"), str(tmp_path / "silver"))


def read_silver_with_duckdb(lake):
    return duckdb.sql(
        f"SELECT trip_id, total_amount FROM '{lake.silver}/*.parquet' ORDER BY ALL"
    ).fetchall()


def test_record_ids_follow_arrival_and_line_order_regardless_of_split_size(
    spark, tmp_path
):
    write_trip_csv(tmp_path / "in", "a.csv", 2, "\t\n\n700\n")
    source = write_trip_csv(
        tmp_path / "in",
        "b.csv",
        1,
        "".join(f"{n}\n \n" for n in range(600)),
        "\n" * 900 + HEADER,
    )
    expected = [
        (10**11 + 1 + trip_id, trip_id, after_noon(days=1)) for trip_id in range(600)
    ]
    expected += [
        (2 * 10**11 + 1, None, after_noon(days=2)),
        (2 * 10**11 + 2, 700, after_noon(days=2)),
    ]
    for split_bytes in (700, 2**27):
        bronze_path = str(tmp_path / str(split_bytes))
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            ingest_files(spark, source, bronze_path)
        assert (
            collect_sorted_rows(
                spark.read.parquet(bronze_path), "record_id", "trip_id", "received_at"
            )
            == expected
        )


def test_files_can_be_ingested_rolled_back_and_reingested(
    spark, lake, zones, tmp_path, monkeypatch
):
    def read_gold_totals():
        return collect_sorted_rows(
            read_dataset(spark, gold_path), "trip_count", "revenue"
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    landing_dir = tmp_path / "in"
    gold_path = str(tmp_path / "gold")
    source = write_trip_csv(landing_dir, "first.csv", 1, "1,99\n1,10\n2,20\n,1\n,1\n")
    assert lake.run(source, zones, gold_path) == 4
    first_partition_files = list_parquet_files(tmp_path / "bronze/file_no=1")

    write_trip_csv(landing_dir, "a wrong one.csv", 2, "1,500\n3,500\n,500\n")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(lakehouse, "upsert_latest", raise_interrupt)
        lake.run(source, zones, gold_path)
    assert lake.run(source, zones, gold_path) == 6
    assert read_silver_with_duckdb(lake) == [(1, 500.0), (2, 20.0), (3, 500.0)]

    landing_dir.rename(tmp_path / "out of reach")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(lakehouse, "_take_back", raise_interrupt)
        lake.withdraw(["a wrong one.csv"])
    lake.withdraw(["a wrong one.csv"])
    assert read_silver_with_duckdb(lake) == [(1, 10.0), (2, 20.0)]
    assert (
        collect_sorted_rows(spark.read.parquet(lake.bronze), "file_name")
        == [("first.csv",)] * 5
    )
    assert list_parquet_files(tmp_path / "bronze/file_no=1") == first_partition_files

    (tmp_path / "out of reach").rename(landing_dir)
    files_before = list_parquet_files(lake.bronze) | list_parquet_files(lake.silver)
    lake.withdraw(["a wrong one.csv"])
    lake.load(source)
    assert (
        list_parquet_files(lake.bronze) | list_parquet_files(lake.silver)
        == files_before
    )

    write_trip_csv(landing_dir, "a wrong one.csv", 3, "2,25\n")
    lake.run(source, zones, gold_path)
    assert read_gold_totals() == [(4, 37.0)]
    with pytest.raises(StorageError, match="never received other.csv"):
        lake.withdraw(["other.csv"])


def test_load_rejects_files_missing_a_required_column(lake, tmp_path):
    with pytest.raises(MissingColumnError, match="no column trip_id"):
        lake.load(
            write_trip_csv(
                tmp_path / "in", "a.csv", 1, "1\n", HEADER.replace("trip_id", "number")
            )
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_star_schema_enforces_referential_integrity(spark, zones, tmp_path):
    trips = [
        make_trip(1),
        make_trip(2, trip_id=1, pickup_zone_id=1, dropoff_zone_id=-5),
        make_trip(3, trip_id=None, pickup_at=None),
    ]
    write_silver(make_trips_df(spark, trips * 2), str(tmp_path / "silver"))
    star_schema = StarSchema(spark, str(tmp_path / "gold"))
    assert star_schema.build(str(tmp_path / "silver"), zones) == 2
    dimension_columns = (
        "pickup_date.date",
        "pickup_date.weekday",
        "pickup_zone.zone_name",
        "dropoff_zone.zone_id",
    )
    assert collect_sorted_rows(
        star_schema.resolved().select(
            "record_id", "pickup_date_key", *dimension_columns
        )
    ) == [
        (2, 20240115, date(2024, 1, 15), 1, "Docks", -5),
        (3, 0, None, None, None, None),
    ]

    star_schema.read("dim_zone").where("zone_id = 1").write.mode("append").parquet(
        star_schema.location("dim_zone")
    )
    with pytest.raises(CountMismatchError, match="zone key 3 finds 2 members"):
        star_schema.require_sound_references()
