"""Tests for the data quality checks that compare or write persisted layers."""

import pytest

from tests.support import collect_sorted_rows, make_trip, make_trips_df
from tripstrata.errors import CountMismatchError
from tripstrata.operators.frames import create_local_df
from tripstrata.plans.silver import write_silver
from tripstrata.quality import validation
from tripstrata.quality.profile import profile_columns
from tripstrata.quality.refunds import match_refunds
from tripstrata.reports import gold
from tripstrata.sources.datasets import read_dataset


def test_silver_validation_detects_mismatches_hidden_by_row_counts(spark):
    bronze_df = make_trips_df(
        spark, [*map(make_trip, [1, 2, 3, 4, 4, 6, 6]), make_trip(5, trip_distance=0.0)]
    )
    silver_rows = [
        (1, 5.0),
        (3, 5.0),
        (3, 5.0),
        (4, 5.0),
        (4, 6.0),
        (5, 0.0),
        (6, 5.0),
        (6, None),
        (7, 1.0),
    ]
    silver_df = create_local_df(
        spark, silver_rows, "record_id bigint, `Fare per mile` double"
    )
    assert collect_sorted_rows(
        validation.validate_silver_values(bronze_df, silver_df)
    ) == [
        (2, "missing", 1, 0, 5.0, None),
        (3, "count_differs", 1, 2, 5.0, 5.0),
        (4, "wrong_ratio", 2, 2, 5.0, 6.0),
        (5, "wrong_ratio", 1, 1, None, 0.0),
        (6, "wrong_ratio", 2, 2, 5.0, None),
        (7, "count_differs", 0, 1, None, 1.0),
    ]


def test_checksums_detect_changed_values_swapped_values_and_type_changes(spark):
    bronze_rows = [(1, 5, 5, 5, 5, None), (2, 6, 6, 6, 6, 6)]
    bronze_df = create_local_df(
        spark, bronze_rows, "record_id int, a int, b int, c int, d int, e int"
    )
    silver_df = create_local_df(
        spark,
        [(2, 6, 5, 7, 6), (1, 5, 6, 5, 5)],
        "record_id int, a int, b int, c int, d bigint",
    )
    assert collect_sorted_rows(
        validation.compare_layer_columns(bronze_df, silver_df),
        "column_name",
        "status",
        "bronze_values",
    ) == [
        ("a", "same", 2),
        ("b", "changed", 2),
        ("c", "changed", 2),
        ("d", "changed", 2),
        ("e", "dropped", 1),
        ("record_id", "same", 2),
    ]
    duplicates_comparison_df = validation.compare_layer_columns(
        bronze_df, bronze_df.union(bronze_df).union(bronze_df)
    )
    assert set(collect_sorted_rows(duplicates_comparison_df, "status")) == {
        ("changed",)
    }
    assert set(
        collect_sorted_rows(
            validation.compare_layer_columns(bronze_df.limit(0), bronze_df.limit(0)),
            "status",
        )
    ) == {("same",)}


def test_quarantine_preserves_columns_and_reconciles_row_counts(
    spark, tmp_path, monkeypatch
):
    bronze_df = make_trips_df(
        spark, [make_trip(1), make_trip(2, fare_amount=-1.0, ratecodeid=4)]
    )
    silver_path = str(tmp_path / "silver")
    quarantine_path = str(tmp_path / "quarantine")
    assert validation.split_by_quality(bronze_df, silver_path, quarantine_path) == 2
    assert collect_sorted_rows(
        read_dataset(spark, quarantine_path), "record_id", "ratecodeid", "verdict"
    ) == [(2, 4, "negative_fare")]

    monkeypatch.setattr(
        validation,
        "write_silver",
        lambda df, location: write_silver(df.limit(0), location),
    )
    with pytest.raises(CountMismatchError, match="input 2, silver plus quarantine 1"):
        validation.split_by_quality(bronze_df, silver_path, quarantine_path)


def test_gold_fails_when_duplicate_zone_key_causes_join_fan_out(spark, tmp_path):
    write_silver(
        make_trips_df(spark, [make_trip(1, pickup_zone_id=1)]), str(tmp_path / "silver")
    )
    zones_df = create_local_df(
        spark,
        [(1, "Old", "A"), (1, "New", "A")],
        "zone_id bigint, zone_name string, district string",
    )
    with pytest.raises(CountMismatchError, match="silver trips 1, gold 2"):
        gold.build_gold(
            spark, str(tmp_path / "silver"), zones_df, str(tmp_path / "gold")
        )


def test_profile_supports_arbitrary_column_names_and_types(spark):
    df = spark.sql(
        "VALUES (true, 1.5BD), (true, -1.5BD), (NULL, 0BD) AS t(`shared ride`, `fee.net`)"
    )
    profile = collect_sorted_rows(
        profile_columns(df),
        "column_name",
        "null_count",
        "distinct_count",
        "min_number",
        "zero_count",
    )
    assert profile == [("fee.net", 0, 3, -1.5, 1), ("shared ride", 1, 1, None, None)]


def test_refunds_on_a_hot_key_are_matched_to_charges_in_order(spark):
    trips_df = spark.range(90_000).selectExpr(
        "id AS record_id",
        "1L AS cab_id",
        "timestamp_ntz'2024-01-01' AS pickup_at",
        "timestamp_ntz'2024-01-02' AS received_at",
        "if(id < 40000, 9d, -9d) AS total_amount",
    )
    offset_counts_df = (
        match_refunds(trips_df)
        .selectExpr("refund_record_id - charge_record_id AS offset")
        .groupBy("offset")
        .count()
    )
    assert collect_sorted_rows(offset_counts_df) == [(None, 10_000), (40_000, 40_000)]
