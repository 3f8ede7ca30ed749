"""Record linkage: grouping all records that belong to the same ride."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.components import connected_components
from tripstrata.operators.frames import broadcast_if_small, union_all
from tripstrata.operators.records import deduplicate_records
from tripstrata.sources.workspace import materialize

# Corrections share a trip_id with their ride; refunds share its cab and pickup time.
LINK_KEYS = (["trip_id"], ["cab_id", "pickup_at"])


def group_linked_records(trips: DataFrame) -> DataFrame:
    """Label each record with its connected component's smallest record_id, record count and distinct trip_id count."""
    edges = union_all(
        _build_edges_by_key(trips, key_columns) for key_columns in LINK_KEYS
    )

    # Most records have no edges and are never part of the graph.
    components = connected_components(edges).toDF("record_id", "group_id")
    group_counts = (
        deduplicate_records(
            trips.join(broadcast_if_small(components), "record_id"),
            "group_id",
            "trip_id",
        )
        .groupBy("group_id")
        .agg(
            F.expr("count(*) AS group_records"),
            F.expr("count(DISTINCT trip_id) AS group_trip_ids"),
        )
    )
    return (
        deduplicate_records(trips, "trip_id")
        .join(
            components.join(
                broadcast_if_small(materialize(group_counts, "groups")), "group_id"
            ),
            "record_id",
            "left",
        )
        .selectExpr(
            "record_id",
            "coalesce(group_id, record_id) AS group_id",
            "coalesce(group_records, 1) AS group_records",
            "coalesce(group_trip_ids, if(trip_id IS NULL, 0, 1)) AS group_trip_ids",
        )
    )


def _build_edges_by_key(trips: DataFrame, key_columns: list[str]) -> DataFrame:
    """Link each record to the smallest record_id with the same key, giving one edge per row rather than per pair."""
    keyed_trips = trips.dropna(subset=key_columns)
    id_ranges = keyed_trips.groupBy(*key_columns).agg(
        F.expr("min(record_id) AS first_id"), F.expr("max(record_id) AS last_id")
    )
    shared_keys = materialize(
        id_ranges.where("first_id < last_id").drop("last_id"), "shared-keys"
    )
    return keyed_trips.join(broadcast_if_small(shared_keys), key_columns).select(
        "record_id", "first_id"
    )
