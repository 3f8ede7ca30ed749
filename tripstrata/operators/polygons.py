"""Point-in-polygon lookup using a grid index, without shuffling the points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import clamp, is_finite
from tripstrata.functions.geometry import polygon_contains, polygon_edges
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources.workspace import materialize

# Grid resolution: the target width of the median zone and the maximum width of any zone, in cells.
_CELLS_PER_TYPICAL_ZONE = 8
_CELLS_PER_WIDEST_ZONE = 256


class ZoneGrid:
    """Spatial index that divides the polygons of ``zones`` into square grid cells.

    A point is tested only against the edges relevant to its cell. Cells fully inside a zone need no edge tests.
    """

    def __init__(self, zones: DataFrame) -> None:
        polygons = _build_polygons(zones)
        self._size = _choose_cell_size(polygons)
        self._cells = materialize(_build_grid(polygons, self._size), "grid")

    def locate(
        self, points: DataFrame, lon: Column, lat: Column, output_col: str
    ) -> DataFrame:
        """Add the lowest zone_id whose polygon contains (lon, lat), boundary included, or null if there is none."""
        containing_zones = F.filter(
            "_bordering", lambda zone: polygon_contains(zone.edges, lon, lat)
        )
        min_zone_id = F.least("_covering", F.array_min(containing_zones.zone_id))
        return (
            points.withColumns(
                {
                    "_cell_x": _cell_index(lon, self._size),
                    "_cell_y": _cell_index(lat, self._size),
                }
            )
            .join(broadcast_if_small(self._cells), ["_cell_x", "_cell_y"], "left")
            .withColumn(
                output_col, F.when(is_finite(lon) & is_finite(lat), min_zone_id)
            )
            .drop(*self._cells.columns)
        )


def _cell_index(coordinate: Column, cell_size: float) -> Column:
    return F.floor(clamp(coordinate / cell_size, -(2.0**60), 2.0**60))


def _build_grid(polygons: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per grid cell.

    ``_covering`` is the lowest zone_id that covers the whole cell. ``_bordering`` lists the zones whose boundary
    may cross the cell, with their relevant edges.
    """
    x, y = F.col("_cell_x"), F.col("_cell_y")

    def explode_cell_range(min_col: str, max_col: str) -> Column:
        return F.explode(
            F.sequence(
                _cell_index(F.col(min_col), cell_size),
                _cell_index(F.col(max_col), cell_size),
            )
        )

    def may_intersect_eastward_ray(edge: Column) -> Column:
        spans_row = y.between(
            _cell_index(F.least(edge.y1, edge.y2), cell_size),
            _cell_index(F.greatest(edge.y1, edge.y2), cell_size),
        )
        return spans_row & (_cell_index(F.greatest(edge.x1, edge.x2), cell_size) >= x)

    is_boundary_cell = F.exists(
        "edges", lambda edge: _cell_index(F.least(edge.x1, edge.x2), cell_size) <= x
    )
    is_interior_cell = ~is_boundary_cell & polygon_contains(
        F.col("edges"), (x + 0.5) * cell_size, (y + 0.5) * cell_size
    )
    return (
        polygons.withColumn("_cell_x", explode_cell_range("west", "east"))
        .withColumn("_cell_y", explode_cell_range("south", "north"))
        .withColumn("edges", F.filter("edges", may_intersect_eastward_ray))
        .groupBy(x, y)
        .agg(
            F.min(F.when(is_interior_cell, F.col("zone_id"))).alias("_covering"),
            F.collect_list(
                F.when(is_boundary_cell, F.struct("zone_id", "edges"))
            ).alias("_bordering"),
        )
    )


def _build_polygons(zones: DataFrame) -> DataFrame:
    """Return the edges and bounding box of each outline that has at least three vertices, all of them finite."""
    has_finite_vertices = F.forall(
        "outline", lambda vertex: is_finite(vertex.lon) & is_finite(vertex.lat)
    )
    return zones.where((F.size("outline") >= 3) & has_finite_vertices).select(
        "zone_id",
        polygon_edges(F.col("outline")).alias("edges"),
        F.array_min("outline.lon").alias("west"),
        F.array_max("outline.lon").alias("east"),
        F.array_min("outline.lat").alias("south"),
        F.array_max("outline.lat").alias("north"),
    )


def _choose_cell_size(polygons: DataFrame) -> float:
    extent = F.expr("greatest(east - west, north - south)")
    cell_size = F.greatest(
        F.percentile_approx(extent, 0.5) / _CELLS_PER_TYPICAL_ZONE,
        F.max(extent) / _CELLS_PER_WIDEST_ZONE,
    )
    return polygons.agg(cell_size).first()[0] or 1.0
