"""PageRank over zones: the stationary distribution of cabs that follow the observed trips.

Trips are first aggregated to one row per route. If one random walk starts in every zone and runs until it first
teleports, the expected visits per zone are proportional to the stationary distribution. Each iteration is therefore
one join and one aggregation, with no global total to collect in between, so many iterations run in a single job.
The next job starts from the linear combination of those iterates that minimizes the residual (reduced rank
extrapolation), which greatly reduces the number of iterations needed.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.errors import JobError
from tripstrata.functions.trips import ROUTE_COLUMNS, has_route
from tripstrata.operators.records import deduplicate_records
from tripstrata.session import session_settings
from tripstrata.sources.workspace import materialize

DAMPING_FACTOR = 0.85
TOLERANCE = 1e-12

_ITERATIONS_PER_JOB = 8
_MAX_JOBS = 100
_TRANSITIONS_PER_TASK = 500_000
_VISIT_COLUMNS = [f"visits_{step}" for step in range(_ITERATIONS_PER_JOB + 1)]
_LATEST_VISIT_COLUMN = _VISIT_COLUMNS[-1]


def compute_flow_rank(trips: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the pickups, dropoffs and ``flow_score`` of each zone. The scores sum to 1.

    Iteration stops once the total (L1) change in scores is within ``tolerance``.
    """
    routes = (
        deduplicate_records(trips.where(has_route()), *ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.expr("count(*) AS records"))
    )
    routes = materialize(routes, "routes")
    zones = materialize(
        routes.selectExpr(
            "stack(2, pickup_zone_id, records, 0L, dropoff_zone_id, 0L, records) AS (zone_id, out, in)"
        )
        .groupBy("zone_id")
        .agg(
            F.sum("out").alias("pickups"),
            F.sum("in").alias("dropoffs"),
            F.expr("count_if(out > 0) AS routes"),
        ),
        "zones",
    )
    route_count, avg_dropoffs = zones.agg(F.sum("routes"), F.avg("dropoffs")).first()
    zones = zones.drop("routes")
    if not route_count:
        return zones.withColumn("flow_score", F.lit(0.0))
    # The initial estimate assumes that the walks' steps are distributed like the observed dropoffs.
    expected_walk_length = DAMPING_FACTOR / (1 - DAMPING_FACTOR)
    initial_visits = zones.select(
        "zone_id",
        (1 + expected_walk_length * F.col("dropoffs") / avg_dropoffs).alias("visits"),
    )
    # Every iteration has the same size and plan, so replanning and recompiling each one only adds overhead.
    iteration_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.shuffle.partitions": route_count // _TRANSITIONS_PER_TASK + 2,
    }
    with session_settings(trips.sparkSession, iteration_conf):
        scores = _run_power_iteration(
            _build_transitions(routes, zones), initial_visits, tolerance
        )
    return zones.join(scores, "zone_id")


def _build_transitions(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the damped transition probability (``chance``) from each zone to the ``next``.

    Each zone also gets a self-loop, marked by ``stays``, that carries earlier iterates forward.
    """
    route_transitions = routes.join(
        zones, F.expr("pickup_zone_id = zone_id")
    ).selectExpr(
        "zone_id",
        "dropoff_zone_id AS next",
        f"{DAMPING_FACTOR}d * records / pickups AS chance",
        "0d AS stays",
    )
    return materialize(
        route_transitions.union(zones.selectExpr("zone_id", "zone_id", "0d", "1d")),
        "moves",
    )


def _run_power_iteration(
    transitions: DataFrame, visits: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate from any initial ``visits`` until convergence and return the ``flow_score`` of each ``zone_id``."""
    for _ in range(_MAX_JOBS):
        iterates = materialize(_run_iteration_batch(transitions, visits), "visits")
        weights, total_visits, residual_bound = _compute_extrapolation_weights(iterates)
        weighted_sum_sql = " + ".join(
            f"{weight}d * {name}"
            for weight, name in zip(weights, _VISIT_COLUMNS[1:], strict=True)
        )
        visits = iterates.selectExpr("zone_id", f"{weighted_sum_sql} AS visits")
        if residual_bound <= tolerance * total_visits:
            return visits.select(
                "zone_id", (F.col("visits") / total_visits).alias("flow_score")
            )
    raise JobError(f"The flow scores do not settle to within {tolerance}")


def _run_iteration_batch(
    transitions: DataFrame, initial_visits: DataFrame
) -> DataFrame:
    """Return each zone's initial visits and its visits after every iteration of one job.

    Each iteration shifts the earlier iterates left by one column.
    """
    shifted_columns_sql = ", ".join(
        f"sum(stays * {after}) AS {before}"
        for before, after in pairwise(_VISIT_COLUMNS)
    )
    query = (
        "SELECT zone_id, "
        + ", ".join(f"visits AS {name}" for name in _VISIT_COLUMNS)
        + " FROM {start}"
    )
    for _ in range(_ITERATIONS_PER_JOB):
        query = f"""
            SELECT /*+ SHUFFLE_HASH(earlier) */ next AS zone_id, {shifted_columns_sql}, 1 + sum(chance * {_LATEST_VISIT_COLUMN}) AS {_LATEST_VISIT_COLUMN}
            FROM {{moves}} JOIN ({query}) AS earlier USING (zone_id) GROUP BY next"""
    return transitions.sparkSession.sql(query, moves=transitions, start=initial_visits)


def _compute_extrapolation_weights(
    iterates: DataFrame,
) -> tuple[list[float], float, float]:
    """Return the iterates' weights, the total extrapolated visits and an upper bound on the residual.

    The weights sum to 1 and minimize the sum of squared residuals, each divided by its zone's visits.
    """
    residuals = [f"({after} - {before})" for before, after in pairwise(_VISIT_COLUMNS)]
    stack_args = ", ".join(
        f"{step}, {residual}, {_VISIT_COLUMNS[step]}"
        for step, residual in enumerate(residuals, 1)
    )
    inner_products_sql = ", ".join(
        f"sum(change * {residual} / size)" for residual in residuals
    )
    step_sums = (
        iterates.selectExpr("*", f"greatest({_LATEST_VISIT_COLUMN}, 1) AS size")
        .selectExpr(
            "*", f"stack({_ITERATIONS_PER_JOB}, {stack_args}) AS (step, change, visits)"
        )
        .groupBy("step")
        .agg(F.expr(f"array({inner_products_sql})"), F.sum("visits"), F.sum("size"))
        .collect()
    )
    _, gram, visit_totals, size_totals = map(
        np.array, zip(*sorted(step_sums), strict=True)
    )
    # Successive residuals are nearly collinear or zero. Regularize so that rounding errors don't dominate the weights.
    gram += np.diag(1e-14 * np.diag(gram) + 1e-40)
    weights = np.linalg.solve(gram, np.ones(_ITERATIONS_PER_JOB))
    weights /= weights.sum()
    return (
        weights.tolist(),
        float(weights @ visit_totals),
        math.sqrt(abs(weights @ gram @ weights) * size_totals[0]),
    )
