"""Validation and repair of pickup coordinates using zone polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_finite
from tripstrata.operators.frames import repartition_if_small
from tripstrata.operators.polygons import ZoneGrid
from tripstrata.operators.records import deduplicate_records
from tripstrata.operators.zones import with_zone_columns


def compare_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rows by reported pickup zone and the zone that contains the pickup coordinates.

    ``status`` is the first match among no_position, outside, unreported, agrees and differs.
    """
    status = F.expr("""
        CASE WHEN lon IS NULL THEN 'no_position'
             WHEN located_zone_id IS NULL THEN 'outside'
             WHEN pickup_zone_id IS NULL THEN 'unreported'
             WHEN pickup_zone_id = located_zone_id THEN 'agrees'
             ELSE 'differs' END
    """)
    return (
        ZoneGrid(zones)
        .locate(
            _select_pickup_positions(trips),
            F.col("lon"),
            F.col("lat"),
            "located_zone_id",
        )
        .groupBy("pickup_zone_id", "located_zone_id", status.alias("status"))
        .agg(F.expr("count(*) AS row_count"))
    )


def suggest_position_repairs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per repairable record, with the corrected pickup coordinates and zone.

    ``repair`` is swapped if the point falls in a zone only after swapping longitude and latitude, and
    zone_filled if it falls in a zone but the reported zone is null or missing from ``zones``.
    """
    grid = ZoneGrid(zones)
    lon = F.col("lon")
    lat = F.col("lat")
    located_pickups = grid.locate(
        _select_pickup_positions(trips, "record_id"), lon, lat, "as_sent"
    )
    candidates = with_zone_columns(
        located_pickups, "pickup_zone_id", zones, listed="zone_id"
    )
    repairs = (
        grid.locate(
            candidates.where("as_sent IS NULL OR listed IS NULL"),
            lat,
            lon,
            "if_swapped",
        )
        .where("as_sent IS NOT NULL OR if_swapped IS NOT NULL")
        .selectExpr(
            "record_id",
            "if(as_sent IS NULL, 'swapped', 'zone_filled') AS repair",
            "if(as_sent IS NULL, lat, lon) AS pickup_longitude",
            "if(as_sent IS NULL, lon, lat) AS pickup_latitude",
            "coalesce(as_sent, if_swapped) AS pickup_zone_id",
        )
    )
    return deduplicate_records(repairs, *repairs.columns[1:])


def _select_pickup_positions(trips: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, pickup_zone_id, ``lon`` and ``lat``. ``lon`` is null if the record has no valid position."""
    lon = F.col("pickup_longitude")
    lat = F.col("pickup_latitude")
    has_position = is_finite(lon) & is_finite(lat) & ((lon != 0) | (lat != 0))
    return repartition_if_small(
        trips.select(
            *columns,
            "pickup_zone_id",
            F.when(has_position, lon).alias("lon"),
            lat.alias("lat")
        )
    )
