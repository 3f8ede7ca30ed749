"""Pickup hotspot detection using connected components of dense grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.geometry import has_position
from tripstrata.operators.components import connected_components
from tripstrata.operators.records import deduplicate_records
from tripstrata.sources.workspace import materialize

CELLS_PER_DEGREE = 1024
MIN_PICKUPS_PER_CELL = 3
MAX_DENSE_CELLS = 20_000

# A cell's id is x * stride + y. The stride exceeds the range of y, so ids sort by x and then y.
_COLUMN_STRIDE = 2**20

# Id offsets of the northern neighbour and the three eastern ones; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = [1, _COLUMN_STRIDE - 1, _COLUMN_STRIDE, _COLUMN_STRIDE + 1]


def find_hotspots(trips: DataFrame) -> DataFrame:
    """Return one row per cluster of dense grid cells sharing a side or corner, identified by its lowest-id cell.

    A cell is dense if it has at least three records and 1/20,000 of the total, so at most 20,000 cells qualify.
    """
    cells = (
        deduplicate_records(
            trips.where(has_position("pickup")), "pickup_longitude", "pickup_latitude"
        )
        .groupBy(
            F.expr(f"floor(pickup_longitude * {CELLS_PER_DEGREE}) AS x"),
            F.expr(f"floor(pickup_latitude * {CELLS_PER_DEGREE}) AS y"),
        )
        .agg(
            F.expr("count(*) AS pickups"),
            F.expr("sum(pickup_longitude) AS longitude_sum"),
            F.expr("sum(pickup_latitude) AS latitude_sum"),
        )
    )
    pickups = F.col("pickups")
    total_pickups = cells.agg(F.sum("pickups")).scalar()
    dense_cells = cells.where(
        (pickups >= MIN_PICKUPS_PER_CELL) & (pickups * MAX_DENSE_CELLS >= total_pickups)
    )
    dense_cells = materialize(
        dense_cells.withColumn("node", F.expr(f"x * {_COLUMN_STRIDE} + y")),
        "dense-cells",
    )

    neighbours = dense_cells.select(
        "node", F.explode(F.lit(_NEIGHBOUR_OFFSETS)).alias("step")
    )
    edges = neighbours.selectExpr("node AS cell", "node + step AS node").join(
        dense_cells, "node", "semi"
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("hotspot"))
        .agg(
            F.expr("min_by(x, node) AS cell_x"),
            F.expr("min_by(y, node) AS cell_y"),
            F.expr("count(*) AS cells"),
            F.expr("sum(pickups) AS pickups"),
            F.expr("sum(longitude_sum) / sum(pickups) AS centre_longitude"),
            F.expr("sum(latitude_sum) / sum(pickups) AS centre_latitude"),
        )
        .drop("hotspot")
    )
