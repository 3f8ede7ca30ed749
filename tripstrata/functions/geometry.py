"""Expressions on coordinates in degrees: validation, distances and point-in-polygon tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILES_PER_DEGREE = 69.09


def has_position(endpoint: str) -> Column:
    """Return true if the ``pickup`` or ``dropoff`` coordinates are in range and not (0, 0), which means no GPS fix."""
    return F.expr(
        f"{endpoint}_longitude BETWEEN -180 AND 180 AND {endpoint}_latitude BETWEEN -90 AND 90"
        f" AND ({endpoint}_longitude != 0 OR {endpoint}_latitude != 0)"
    )


def straight_miles(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the straight-line distance in miles. The equirectangular approximation is accurate at city scale."""
    return (
        F.hypot((lon_b - lon_a) * F.cos(F.radians(lat_a)), lat_b - lat_a)
        * MILES_PER_DEGREE
    )


def polygon_edges(vertices: Column) -> Column:
    """Convert an array of (lon, lat) vertices to edges (x1, y1, x2, y2), including the closing edge."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = F.get(vertices, (index + 1) % F.size(vertices))
        return F.struct(
            vertex.lon.alias("x1"),
            vertex.lat.alias("y1"),
            next_vertex.lon.alias("x2"),
            next_vertex.lat.alias("y2"),
        )

    return F.transform(vertices, build_edge)


def polygon_contains(edges: Column, x: Column, y: Column) -> Column:
    """Return true if the point is on the polygon's boundary or inside it, using ray casting (even-odd rule)."""
    boundary_sentinel = -1

    def count_crossings(crossings: Column, edge: Column) -> Column:
        cross_product = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (
            x - edge.x1
        )
        in_y_range = y.between(F.least(edge.y1, edge.y2), F.greatest(edge.y1, edge.y2))
        is_on_edge = x.between(
            F.least(edge.x1, edge.x2), F.greatest(edge.x1, edge.x2)
        ) & (cross_product == 0)
        ray_crosses_edge = ((edge.y1 > y) != (edge.y2 > y)) & (
            (cross_product > 0) == (edge.y2 > edge.y1)
        )
        return (
            F.when((crossings == boundary_sentinel) | ~in_y_range, crossings)
            .when(is_on_edge, boundary_sentinel)
            .otherwise(crossings + ray_crosses_edge.cast("int"))
        )

    return F.aggregate(edges, F.lit(0), count_crossings) % 2 != 0
