"""Propose taxi stand locations by k-means clustering of pickup coordinates, in unprojected degrees."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_finite
from tripstrata.operators.frames import create_local_df
from tripstrata.operators.records import deduplicate_records
from tripstrata.sources.workspace import materialize

NUM_STANDS = 20

# K-means converges once no centroid moves by more than this fraction of the city's extent.
_RELATIVE_TOLERANCE = 0.002
_RESULT_SCHEMA = "stand_no int, centre_longitude double, centre_latitude double, pickups bigint, squared_distance double"

Position = tuple[float, float]


def propose_stands(
    trips: DataFrame, zones: DataFrame, stands: int = NUM_STANDS, seed: int = 0
) -> DataFrame:
    """Return one row per stand with its centroid, pickup count and sum of squared distances.

    Pickups within the city's bounding box are assigned to the nearest stand. Centroids are fitted on the distinct
    positions, weighted by pickup count. Every stand has at least one pickup, so fewer stands are returned if there
    are fewer distinct positions than ``stands``.
    """
    spark = trips.sparkSession
    bbox = _get_city_bounding_box(zones)
    if bbox.west is None:
        return create_local_df(spark, [], _RESULT_SCHEMA)
    pickups = trips.selectExpr(
        "record_id", "pickup_longitude AS x", "pickup_latitude AS y"
    )
    city_pickups = pickups.where(
        F.col("x").between(bbox.west, bbox.east)
        & F.col("y").between(bbox.south, bbox.north)
    )
    positions = materialize(
        deduplicate_records(city_pickups, "x", "y").drop("record_id"), "positions"
    )

    centroids = _fit_centroids(positions, bbox, stands, seed)
    clusters = _summarize_clusters(positions, centroids) if centroids else []
    # K-means occasionally leaves a cluster empty. Reseed it with the position farthest from its nearest centroid.
    while 0 < len(clusters) < stands and (
        farthest := _find_farthest_position(positions, centroids)
    ):
        centroids = sorted(
            [*(centroids[row.nearest - 1] for row in clusters), farthest]
        )
        clusters = _summarize_clusters(positions, centroids)
    rows = [
        (stand_no, *centroids[row.nearest - 1], row.pickups, row.squared_distance)
        for stand_no, row in enumerate(clusters, start=1)
    ]
    return create_local_df(spark, rows, _RESULT_SCHEMA)


def _get_city_bounding_box(zones: DataFrame) -> Row:
    vertices = zones.select(F.inline("outline")).where(
        is_finite("lon") & is_finite("lat")
    )
    return vertices.selectExpr(
        "min(lon) AS west", "max(lon) AS east", "min(lat) AS south", "max(lat) AS north"
    ).first()


def _fit_centroids(
    positions: DataFrame, bbox: Row, stands: int, seed: int
) -> list[Position]:
    points = materialize(
        positions.groupBy("x", "y").agg(F.expr("count(*) AS weight")), "points"
    )
    first_points = points.select("x", "y").take(stands + 1)
    if len(first_points) <= stands:
        return sorted(map(tuple, first_points))
    vectors = points.select(
        array_to_vector(F.array("x", "y")).alias("features"), "weight"
    )
    tolerance = (
        max(bbox.east - bbox.west, bbox.north - bbox.south) * _RELATIVE_TOLERANCE
    )
    model = KMeans(
        k=stands, weightCol="weight", seed=seed, maxIter=20, tol=tolerance
    ).fit(vectors)
    return sorted({(float(x), float(y)) for x, y in model.clusterCenters()})


def _with_nearest_centroid(
    positions: DataFrame, centroids: list[Position]
) -> DataFrame:
    """Add the 1-based index of the ``nearest`` centroid and its ``squared_distance``. Ties go to the lowest index."""
    deltas = [
        (f"(x - double('{x!r}'))", f"(y - double('{y!r}'))") for x, y in centroids
    ]
    distances = F.expr(
        f"array({', '.join(f'{dx} * {dx} + {dy} * {dy}' for dx, dy in deltas)})"
    )
    return positions.withColumn("distances", distances).selectExpr(
        "x",
        "y",
        "array_position(distances, array_min(distances)) AS nearest",
        "array_min(distances) AS squared_distance",
    )


def _summarize_clusters(positions: DataFrame, centroids: list[Position]) -> list[Row]:
    """Return one summary row per non-empty cluster, in the order of ``centroids``."""
    by_centroid = _with_nearest_centroid(positions, centroids).groupBy("nearest")
    totals = by_centroid.agg(
        F.expr("count(*) AS pickups"),
        F.expr("sum(squared_distance) AS squared_distance"),
    )
    return sorted(totals.collect())


def _find_farthest_position(
    positions: DataFrame, centroids: list[Position]
) -> Position | None:
    candidates = _with_nearest_centroid(positions, centroids).where(
        "squared_distance > 0"
    )
    row = candidates.orderBy(F.desc("squared_distance"), "x", "y").first()
    return row and (row.x, row.y)
