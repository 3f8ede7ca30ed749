"""Test the bronze-to-silver transformation and the checks on stored layers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_executed_plan,
    list_parquet_files,
    collect_sorted_rows,
    run_duckdb,
    make_trip,
    make_trips_df,
)
from tripstrata.errors import CountMismatchError, JobError, StorageError
from tripstrata.plans import adhoc, checks, duckdb_sql, queries
from tripstrata.plans.bronze import write_bronze
from tripstrata.plans.silver import TAXI_RULE, SilverRule, make_silver
from tripstrata.schema import FARE_PER_MILE_COLUMN, PROCESSED_AT_COLUMN
from tripstrata.session import session_settings
from tripstrata.sources.datasets import count_rows, read_dataset

FARES_AND_MILES = [
    (12.0, 1.59),
    (14.5, 0.0),
    (0.0, 0.0),
    (5.5, None),
    (None, 2.0),
    (-6.0, 2.0),
]


@pytest.fixture(scope="module")
def layers(spark):
    layer_paths = queries.create_layer_paths(spark)
    trips = [
        make_trip(record_id, fare_amount=fare, trip_distance=miles)
        for record_id, (fare, miles) in enumerate(FARES_AND_MILES)
    ]
    write_bronze(make_trips_df(spark, trips), layer_paths.bronze)
    bronze_files = list_parquet_files(layer_paths.bronze.removeprefix("file:"))
    make_silver(spark, *layer_paths)
    assert list_parquet_files(layer_paths.bronze.removeprefix("file:")) == bronze_files
    return layer_paths


def test_ratio_is_null_for_null_operand_or_zero_distance(spark, layers):
    ratios = collect_sorted_rows(
        read_dataset(spark, layers.silver), "record_id", FARE_PER_MILE_COLUMN
    )
    assert [ratio for _, ratio in ratios] == [12.0 / 1.59, None, None, None, None, -3.0]


def test_processed_at_is_updated_and_keeps_column_position(spark, layers):
    bronze_report, silver_report = (
        checks.build_processed_at_report(spark, path).first() for path in layers
    )
    assert read_dataset(spark, layers.silver).columns[-2:] == [
        PROCESSED_AT_COLUMN,
        FARE_PER_MILE_COLUMN,
    ]
    assert bronze_report[:3] == silver_report[:3] == (6, 0, 1)
    assert bronze_report.processed_at < silver_report.processed_at


def test_silver_plan_avoids_shuffle_and_prunes_dropped_columns(spark, layers):
    with session_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 9999,
            "spark.sql.debug.maxToStringFields": 99,
        },
    ):
        plan = get_executed_plan(TAXI_RULE.apply(read_dataset(spark, layers.bronze)))
    assert "surcharge" in plan
    assert not any(
        token in plan for token in ("Exchange", "ratecodeid", "store_and_fwd_flag")
    )


def test_rule_can_drop_operand_column_and_divide_string_values(spark):
    bronze_df = spark.sql("VALUES ('3', 2), ('n/a', 2) AS t(Price, units)")
    silver_df = SilverRule(("PRICE", "absent"), "each", "price", "units").apply(
        bronze_df
    )
    assert collect_sorted_rows(silver_df.drop(PROCESSED_AT_COLUMN)) == [
        (2, None),
        (2, 1.5),
    ]


def test_missing_operand_column_raises(spark):
    with pytest.raises(JobError, match="trip_distance"):
        TAXI_RULE.apply(spark.range(1).toDF("fare_amount"))


def test_silver_cannot_overwrite_bronze(spark, layers):
    with pytest.raises(StorageError):
        make_silver(spark, layers.bronze, layers.bronze + "/")
    assert count_rows(spark, layers.bronze) == 6


def test_reconciliation_error_reports_both_row_counts(spark, layers, tmp_path):
    assert checks.reconcile_layers(spark, *layers) == 6
    with pytest.raises(CountMismatchError, match="bronze 6, silver 0"):
        checks.reconcile_layers(spark, layers.bronze, str(tmp_path))


def test_count_rows_raises_for_missing_dataset(spark, tmp_path):
    with pytest.raises(StorageError, match="No dataset"):
        count_rows(spark, str(tmp_path / "absent"))


def test_preview_returns_rows_up_to_limit(spark, layers):
    assert adhoc.preview(spark, layers.silver).count() == 6
    assert collect_sorted_rows(
        adhoc.preview(spark, layers.silver, 2, order_by=["record_id"]), "record_id"
    ) == [(0,), (1,)]


def test_sql_reads_part_files_by_glob_and_pushes_down_filters(spark, layers):
    statement = "SELECT max(`Fare per mile`) FROM silver WHERE record_id = 5"
    result_df = adhoc.run_sql(
        spark, statement, {"silver": f"{layers.silver}/*.parquet"}
    )
    assert collect_sorted_rows(result_df) == [(-3.0,)]
    assert "EqualTo(record_id,5)" in get_executed_plan(result_df)


def test_preview_is_subset_of_silver(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    preview_counts = Counter(
        collect_sorted_rows(queries.silver_preview(spark, data_dir))
    )
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        collect_sorted_rows(run_duckdb(duckdb_sql.BRONZE_TO_SILVER, data_dir))
    )


def test_each_run_writes_one_increasing_timestamp_per_layer(spark, data_root):
    audit_df = queries.layer_stamp_audit(spark, str(data_root / "sf0.001"))
    assert collect_sorted_rows(audit_df, "run_no", "layer") == [
        (1, "bronze"),
        (1, "silver"),
        (2, "bronze"),
        (2, "silver"),
    ]
    assert set(
        collect_sorted_rows(audit_df, "row_count", "null_stamps", "distinct_stamps")
    ) == {(2000, 0, 1)}
    timestamps = [
        row[-1]
        for row in collect_sorted_rows(
            audit_df.withColumn("processed_at", F.unix_micros("processed_at"))
        )
    ]
    assert timestamps == sorted(set(timestamps))
