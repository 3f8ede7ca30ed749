"""Test approximate queries against exact results, and stratified sampling for uniformity."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import get_executed_plan, collect_sorted_rows, run_duckdb
from tripstrata.sketches import queries
from tripstrata.sketches.sampling import sample_by_zone
from tripstrata.sources.duckdb_sql import PICKUP_MONTH_EXPR, FARE_PER_MILE_EXPR
from tripstrata.sources.tables import read_trips


@pytest.fixture
def large_tables(data_root):
    return str(data_root / "sf0.1")


def test_approx_quantiles_are_within_rank_error(spark, large_tables):
    sql = f"""
        SELECT vendor_id, {PICKUP_MONTH_EXPR} AS m, list_sort(list({FARE_PER_MILE_EXPR})) AS v FROM trips WHERE isfinite({FARE_PER_MILE_EXPR}) GROUP BY ALL
    """
    values_by_group = {
        (vendor, month): values
        for vendor, month, values in collect_sorted_rows(run_duckdb(sql, large_tables))
    }
    estimates = collect_sorted_rows(
        queries.approx_fare_per_mile_quantiles(spark, large_tables)
    )
    assert len(estimates) == 6 * len(values_by_group)
    for vendor, month, percentile, row_count, estimate in estimates:
        values, tolerance = values_by_group[vendor, month], 0.001 * row_count + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert row_count == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= row_count * percentile / 100 <= max_rank + tolerance
        )


def test_approx_active_cabs_is_within_tolerance_and_other_counts_are_exact(
    spark, large_tables
):
    sql = f"""
        SELECT pickup_zone_id, {PICKUP_MONTH_EXPR} AS m, count(DISTINCT pickup_at::DATE) AS d, count(*) AS n, count(DISTINCT cab_id)
        FROM trips WHERE cab_id IS NOT NULL AND pickup_zone_id IS NOT NULL AND pickup_at IS NOT NULL GROUP BY ALL
    """
    estimates = collect_sorted_rows(queries.approx_active_cabs(spark, large_tables))
    for estimate, exact in zip(
        estimates, collect_sorted_rows(run_duckdb(sql, large_tables)), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4] == pytest.approx(exact[4], rel=0.05, abs=2)


def test_frequent_routes_match_exact_routes_meeting_min_support(spark, data_dir):
    sql = """
        SELECT pickup_zone_id, dropoff_zone_id, count(*) AS n, sum(count(*)) OVER () AS total FROM trips
        WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY 1, 2 QUALIFY n * 500 >= total
    """
    assert collect_sorted_rows(
        queries.approx_frequent_routes(spark, data_dir)
    ) == collect_sorted_rows(run_duckdb(sql, data_dir))


def test_sample_covers_every_zone_regardless_of_partitioning(spark, data_dir):
    zone_by_record_id = dict(
        collect_sorted_rows(
            run_duckdb("SELECT record_id, pickup_zone_id FROM trips", data_dir)
        )
    )
    zone_sizes = Counter(zone_by_record_id.values())
    columns = ("pickup_zone_id", "draw_no", "zone_records", "weight", "record_id")
    sample = collect_sorted_rows(
        queries.stratified_silver_sample(spark, data_dir), *columns
    )

    expected = {
        (zone, draw + 1, size, size / min(size, 20))
        for zone, size in zone_sizes.items()
        for draw in range(min(size, 20))
    }
    assert {row[:4] for row in sample} == expected
    assert len({row[4] for row in sample}) == len(sample) == len(expected)
    assert all(zone_by_record_id[row[4]] == row[0] for row in sample)
    assert (
        collect_sorted_rows(
            sample_by_zone(read_trips(spark, data_dir).repartition(5)), *columns
        )
        == sample
    )


def test_sample_is_uniform_and_limits_rows_per_zone_before_shuffle(spark):
    trips_df = spark.range(40_000).selectExpr(
        "id AS record_id",
        "id DIV 100 AS pickup_zone_id",
        "NULL AS pickup_at",
        "1d AS trip_distance",
        "1d AS fare_amount",
    )
    sample_df = sample_by_zone(trips_df, seed=1).select("record_id")
    sampled_rows = collect_sorted_rows(sample_df)
    decile_counts = Counter(record_id % 100 // 10 for (record_id,) in sampled_rows)
    assert all(
        decile_counts[decile] == pytest.approx(800, abs=100) for decile in range(10)
    )
    assert sampled_rows != collect_sorted_rows(
        sample_by_zone(trips_df, seed=2).select("record_id")
    )
    assert "row_number(), 20, Partial" in get_executed_plan(sample_df)
