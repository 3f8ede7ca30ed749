"""Small, reproducible stratified samples for notebook analysis."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.trips import fare_per_mile
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.records import deduplicate_records
from tripstrata.sources.workspace import materialize

RECORDS_PER_ZONE = 20

_SAMPLED_COLUMNS = ("pickup_at", "trip_distance", "fare_amount")
_UNDERSAMPLING_PROBABILITY = 1e-18


def sample_by_zone(
    trips: DataFrame, records_per_zone: int = RECORDS_PER_ZONE, seed: int = 0
) -> DataFrame:
    """Sample up to ``records_per_zone`` distinct records per pickup zone; ``weight`` is how many each represents.

    Selects the records with the lowest seeded hashes, so the result is independent of row order and partitioning.
    Candidates are prefiltered by a hash threshold based on zone size, so only about a hundred records are ranked even
    in the largest zone (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    zone_counts = deduplicate_records(trips, "pickup_zone_id").groupBy(
        F.col("pickup_zone_id").alias("zone_id")
    )
    zone_counts = materialize(
        zone_counts.agg(F.expr("count(*) AS zone_records")), "zone-sizes"
    )
    candidates = (
        trips.withColumn("ticket", F.xxhash64(F.lit(seed), "record_id") / 2.0**64 + 0.5)
        .join(broadcast_if_small(zone_counts), F.expr("pickup_zone_id <=> zone_id"))
        .where(
            F.col("ticket")
            <= _compute_oversample_size(records_per_zone) / F.col("zone_records")
        )
    )
    zone_window = Window.partitionBy("pickup_zone_id").orderBy("ticket", "record_id")
    records = deduplicate_records(
        candidates, "pickup_zone_id", "zone_records", "ticket", *_SAMPLED_COLUMNS
    )
    sampled_df = records.withColumn("draw_no", F.row_number().over(zone_window)).where(
        F.col("draw_no") <= records_per_zone
    )
    return sampled_df.select(
        "pickup_zone_id",
        "draw_no",
        "zone_records",
        (
            F.col("zone_records") / F.least("zone_records", F.lit(records_per_zone))
        ).alias("weight"),
        "record_id",
        *_SAMPLED_COLUMNS,
        fare_per_mile().alias("fare_per_mile"),
    )


def _compute_oversample_size(sample_size: int) -> float:
    """Return the expected candidate count needed for ``sample_size`` records with high probability (Chernoff bound)."""
    margin = -math.log(_UNDERSAMPLING_PROBABILITY)
    return sample_size + margin + math.sqrt(margin**2 + 2 * margin * sample_size)
