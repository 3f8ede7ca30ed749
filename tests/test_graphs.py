"""Tests that compare the graph jobs with brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.support import (
    after_noon,
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb,
    make_trip,
    make_trips_df,
)
from tripstrata.graphs import queries
from tripstrata.graphs.flow_rank import compute_flow_rank
from tripstrata.graphs.travel_times import compute_travel_times


def records(data_dir, columns, condition):
    return collect_sorted_rows(
        run_duckdb(
            f"SELECT {columns} FROM (SELECT DISTINCT * FROM trips) WHERE {condition}",
            data_dir,
        )
    )


def test_hotspots_match_flood_fill(spark, data_dir):
    valid_coordinates_filter = "abs(x) <= 180 AND abs(y) <= 90 AND (x != 0 OR y != 0)"
    positions = records(
        data_dir,
        "pickup_longitude AS x, pickup_latitude AS y",
        valid_coordinates_filter,
    )
    positions_by_cell = defaultdict(list)
    for x, y in positions:
        positions_by_cell[math.floor(x * 1024), math.floor(y * 1024)].append((x, y))
    dense_cells = {
        cell
        for cell, cell_positions in positions_by_cell.items()
        if len(cell_positions) >= max(3, len(positions) / 20_000)
    }

    expected = []
    while dense_cells:
        component = [min(dense_cells)]
        dense_cells.remove(component[0])
        for x, y in component:
            neighbors = dense_cells & set(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
            dense_cells -= neighbors
            component += neighbors
        component_positions = [
            position for cell in component for position in positions_by_cell[cell]
        ]
        expected.append(
            (
                *component[0],
                len(component),
                len(component_positions),
                *np.mean(component_positions, axis=0),
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.pickup_hotspots(spark, data_dir)), expected
    )


def reference_flow_rank(routes):
    zones = sorted({zone for route in routes for zone in route})
    pickups, dropoffs = (
        Counter(route[endpoint] for route in routes) for endpoint in (0, 1)
    )
    transition_matrix = np.array(
        [[0.0 if pickups[zone] else 1 / len(zones)] * len(zones) for zone in zones]
    )
    for origin, destination in routes:
        transition_matrix[zones.index(origin), zones.index(destination)] += (
            1 / pickups[origin]
        )
    scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transition_matrix.T,
        np.full(len(zones), 0.15) / len(zones),
    )
    return [
        (zone, pickups[zone], dropoffs[zone], score)
        for zone, score in zip(zones, scores, strict=True)
    ]


def test_flow_rank_matches_exact_pagerank_solution(spark, data_dir):
    routes = records(
        data_dir,
        "pickup_zone_id, dropoff_zone_id",
        "pickup_zone_id + dropoff_zone_id IS NOT NULL",
    )
    assert_same_rows(
        collect_sorted_rows(queries.zone_flow_rank(spark, data_dir)),
        reference_flow_rank(routes),
    )


@pytest.mark.parametrize(
    "routes",
    [
        [(1, 1), (1, 2), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)],
        # Cycles with no exit give the random walk its worst-case convergence rate.
        [
            (1, 2),
            (2, 3),
            (3, 2),
            (4, 4),
            *((0, destination) for destination in range(1, 40)),
        ],
        # Exact convergence after one iteration, and a directed path longer than the iterations run per job.
        [(1, 2)],
        [(7, 7)],
        [*((zone, zone + 1) for zone in range(25)), (25, 20)],
    ],
)
def test_flow_rank_converges_on_edge_case_graphs(spark, routes):
    rows = [
        make_trip(record_id, pickup_zone_id=a, dropoff_zone_id=b)
        for record_id, (a, b) in enumerate(routes)
    ]
    assert_same_rows(
        collect_sorted_rows(compute_flow_rank(make_trips_df(spark, rows))),
        reference_flow_rank(routes),
    )


def test_flow_rank_handles_empty_input(spark):
    assert compute_flow_rank(make_trips_df(spark, [])).count() == 0


def test_travel_times_match_floyd_warshall(spark, data_dir):
    columns = "pickup_zone_id AS a, dropoff_zone_id AS b, floor(epoch(dropoff_at - pickup_at))::BIGINT AS seconds"
    durations = defaultdict(list)
    for origin, destination, seconds in records(
        data_dir, columns, "a != b AND seconds BETWEEN 1 AND 10800"
    ):
        durations[origin, destination].append(seconds)
    edge_weights = {
        pair: samples[(len(samples) - 1) // 2]
        for pair, samples in durations.items()
        if len(samples) >= 3
    }
    zones = sorted({zone for pair in edge_weights for zone in pair})

    # Encode each edge cost as seconds * 1000 + 1, so a single value orders paths by duration and then by hop count.
    cost = np.array(
        [[edge_weights.get((a, b), np.inf) * 1000 + 1 for b in zones] for a in zones]
    )
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    expected = [
        (a, b, *divmod(int(cost[i, j]), 1000), edge_weights.get((a, b)))
        for (i, a), (j, b) in product(enumerate(zones), repeat=2)
        if i != j and cost[i, j] < np.inf
    ]
    assert collect_sorted_rows(queries.zone_travel_times(spark, data_dir)) == expected


def test_travel_times_minimize_duration_then_hop_count(spark):
    edges = [(1, 2, 60), (2, 3, 60), (1, 3, 120), (3, 1, 30), (3, 4, 10), (1, 4, 900)]
    trips = [
        make_trip(
            record_id,
            pickup_zone_id=a,
            dropoff_zone_id=b,
            dropoff_at=after_noon(seconds=seconds),
        )
        for record_id, (a, b, seconds) in enumerate(edges * 3 + [(4, 1, 5)] * 2)
    ]
    travel_times = collect_sorted_rows(
        compute_travel_times(make_trips_df(spark, trips))
    )
    assert travel_times[:3] == [
        (1, 2, 60, 1, 60),
        (1, 3, 120, 1, 120),
        (1, 4, 130, 2, 900),
    ]
    assert travel_times[3:] == [
        (2, 1, 90, 2, None),
        (2, 3, 60, 1, 60),
        (2, 4, 70, 2, None),
        (3, 1, 30, 1, 30),
        (3, 2, 90, 2, None),
        (3, 4, 10, 1, 10),
    ]
