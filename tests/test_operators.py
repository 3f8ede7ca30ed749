"""Tests that compare the operators with brute-force results on skewed data."""

import random
import time
from itertools import accumulate, combinations, groupby, pairwise

from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_rows
from tripstrata.operators import frames, running
from tripstrata.operators.components import connected_components
from tripstrata.operators.frames import broadcast_if_small, create_local_df
from tripstrata.operators.intervals import find_overlapping_pairs
from tripstrata.operators.polygons import ZoneGrid
from tripstrata.session import session_settings
from tripstrata.sources.workspace import materialize


def test_running_total_splits_hot_key_across_partitions(spark, monkeypatch):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 2, 2, 2, 2, 2, 2, 3]), position, rng.randint(-3, 5))
        for position in range(600)
    ]
    df = create_local_df(spark, rows, "key int, position int, amount int")
    materialized = []
    monkeypatch.setattr(
        running,
        "materialize",
        lambda *args: materialized.append(materialize(*args)) or materialized[0],
    )

    expected = []
    for _, group in groupby(collect_sorted_rows(df), key=lambda row: row[0]):
        group_rows = list(group)
        totals = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, total, totals[-1])
            for row, total in zip(group_rows, totals, strict=True)
        ]
    assert (
        collect_sorted_rows(
            running.with_running_total(df, ["key"], ["position"], F.col("amount"))
        )
        == expected
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                materialized[0].groupBy("_slice").count()
            )
        )
        < 300
    )


def test_row_numbers_and_next_rows_are_correct_across_partition_boundaries(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, 1, 2, 2, 2, 2, 2, 2, 3]), position)
        for position in rng.sample(range(900), 300)
    ]
    df = create_local_df(spark, rows, "key int, position int")
    sorted_rows = collect_sorted_rows(df)
    assert collect_sorted_rows(
        running.with_global_row_number(df, ["key", "position"])
    ) == [(*row, n) for n, row in enumerate(sorted_rows, 1)]

    lead_df = running.with_next_row(df, ["key"], ["position"]).selectExpr(
        "key", "position", "next.position AS next"
    )
    expected = [
        (*row, next_row[1] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*sorted_rows, (4, 0)])
    ]
    assert collect_sorted_rows(lead_df) == expected


def test_values_at_ranks_count_duplicates(spark):
    values = [1.0] * 50 + [float(i) for i in range(-20, 30)]
    df = create_local_df(
        spark, [(None, value) for value in values], "key int, value double"
    )
    ranks = {
        "first": F.lit(1),
        "middle": F.expr("n DIV 2"),
        "after_copies": F.lit(73),
        "last": F.col("n"),
    }
    assert collect_sorted_rows(
        running.get_values_at_ranks(df, ["key"], "value", ranks)
    ) == [(None, 100, -20.0, 1.0, 2.0, 29.0)]


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(2)
    starts = [rng.randrange(300) for _ in range(250)]
    intervals = [
        (
            rng.choice([1, 1, 2]),
            interval_id,
            start,
            start + rng.choice([1, 1, 2, 5, 400 * (interval_id % 50 == 0) + 1]),
        )
        for interval_id, start in enumerate(starts)
    ]
    expected = [
        (a[0], a[1], b[1], b[2], min(a[3], b[3]))
        for a, b in combinations(sorted(intervals, key=lambda row: (row[2], row[1])), 2)
        if a[0] == b[0] and b[2] < a[3]
    ]
    pairs_df = find_overlapping_pairs(
        create_local_df(spark, intervals, "owner int, id int, start int, end int")
    )
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_hot_key_with_adjacent_intervals_has_no_overlapping_pairs(spark):
    adjacent_df = spark.range(200_000).selectExpr(
        "1 AS owner", "id", "id AS start", "id + 1 AS end"
    )
    assert find_overlapping_pairs(adjacent_df).count() == 0


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(3).sample(range(-100, 300), 400)
    star_edges = [(5000, leaf) for leaf in range(1000, 1400)]
    edges_df = create_local_df(
        spark,
        [*pairwise(chain_nodes), *star_edges, *star_edges[:9], (7000, 7000)],
        "a bigint, b bigint",
    )
    expected = [
        *((node, -100) for node in range(-100, 300)),
        *((node, 1000) for node in [*range(1000, 1400), 5000]),
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_point_in_polygon_handles_boundaries_and_concave_zones(spark):
    polygons = [
        (2, [(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)]),
        (1, [(4, 0), (5, 0), (4, 4)]),
        (3, [(-99, -99), (99, -99), (0, -9)]),
    ]
    zones_df = create_local_df(
        spark,
        polygons,
        "zone_id bigint, outline array<struct<lon: double, lat: double>>",
    )
    inside_points = [(0.0, -50.0, 3), (1.0, 1.0, 2), (2.0, 1.0, 2), (4.0, 2.0, 1)]
    expected = [*inside_points, (2.0, 2.0, None), (2.0, 4.0, None), (1e300, 0.0, None)]
    points_df = create_local_df(
        spark, [row[:2] for row in expected], "x double, y double"
    )
    assert set(
        collect_sorted_rows(
            ZoneGrid(zones_df).locate(points_df, F.col("x"), F.col("y"), "zone")
        )
    ) == set(expected)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, monkeypatch):
    facts_df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    lookup_df = materialize(facts_df.groupBy("key").agg(F.min("id").alias("first_id")))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        assert "BroadcastHashJoin" in get_executed_plan(
            facts_df.join(broadcast_if_small(lookup_df), "key").agg(F.sum("id"))
        )
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 100)
        assert "skew=true" in get_executed_plan(
            facts_df.join(broadcast_if_small(lookup_df), "key").agg(F.sum("id"))
        )


def test_collected_timestamp_round_trips_in_non_utc_timezone(spark, monkeypatch):
    timestamp_df = spark.sql("SELECT timestamp_seconds(1700000000) AS instant")
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "XYZ-9")
        time.tzset()
        round_trip_df = create_local_df(
            spark, timestamp_df.collect(), "instant timestamp"
        )
    time.tzset()
    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(timestamp_df)
