"""All-pairs shortest travel times between zones, including pairs without direct trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.trips import MAX_TRIP_SECONDS, duration_seconds
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.records import deduplicate_records
from tripstrata.sources.workspace import materialize

MIN_RECORDS_PER_LEG = 3

_ZONE_PAIR_COLUMNS = ["from_zone_id", "to_zone_id"]

# A leg costs seconds * _COST_PER_SECOND + 1, so a single value orders paths by travel time and then by leg count.
_COST_PER_SECOND = 2**24


def compute_direct_legs(trips: DataFrame) -> DataFrame:
    """Compute the lower median duration (``direct_seconds``) for each ordered zone pair with at least three records.

    Durations are pre-aggregated by whole second, so each window partition has at most 10,800 rows.
    """
    durations = trips.select(
        "record_id",
        F.col("pickup_zone_id").alias("from_zone_id"),
        F.col("dropoff_zone_id").alias("to_zone_id"),
        F.floor(duration_seconds()).alias("seconds"),
    ).where(f"from_zone_id != to_zone_id AND seconds BETWEEN 1 AND {MAX_TRIP_SECONDS}")
    cumulative_window = Window.partitionBy(*_ZONE_PAIR_COLUMNS).orderBy("seconds")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deduplicate_records(durations, *_ZONE_PAIR_COLUMNS, "seconds")
        .groupBy(*_ZONE_PAIR_COLUMNS, "seconds")
        .agg(F.expr("count(*) AS records"))
        .withColumns(
            {
                "so_far": F.sum("records").over(cumulative_window),
                "n": F.sum("records").over(full_window),
            }
        )
        .where(
            f"n >= {MIN_RECORDS_PER_LEG} AND (n + 1) DIV 2 BETWEEN so_far - records + 1 AND so_far"
        )
        .select(*_ZONE_PAIR_COLUMNS, F.col("seconds").alias("direct_seconds"))
    )


def compute_travel_times(trips: DataFrame) -> DataFrame:
    """Return the shortest travel time for each connected zone pair, and the fewest legs that achieve it."""
    legs = materialize(compute_direct_legs(trips), "legs")
    return _compute_shortest_paths(legs).join(legs, _ZONE_PAIR_COLUMNS, "left")


def _compute_shortest_paths(legs: DataFrame) -> DataFrame:
    """Extend the paths that improved in the previous iteration by one leg, until none improves (Bellman-Ford)."""
    best_paths = legs.selectExpr(
        *_ZONE_PAIR_COLUMNS, f"direct_seconds * {_COST_PER_SECOND} + 1 AS cost"
    )
    edges = broadcast_if_small(best_paths.toDF("via", "next_zone_id", "leg_cost"))
    leg_count = (F.col("cost") % _COST_PER_SECOND).cast("int")
    iteration = 1
    while not (frontier := best_paths.where(leg_count == iteration)).isEmpty():
        iteration += 1
        extended_paths = frontier.join(
            edges, F.expr("to_zone_id = via AND next_zone_id != from_zone_id")
        )
        candidate_paths = best_paths.union(
            extended_paths.selectExpr("from_zone_id", "next_zone_id", "cost + leg_cost")
        )
        best_paths = materialize(
            candidate_paths.groupBy(*_ZONE_PAIR_COLUMNS).agg(
                F.min("cost").alias("cost")
            ),
            "chains",
        )
    return best_paths.select(
        *_ZONE_PAIR_COLUMNS,
        F.expr(f"cost DIV {_COST_PER_SECOND} AS travel_seconds"),
        leg_count.alias("legs"),
    )
