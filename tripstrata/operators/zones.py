"""Zone name and district lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.frames import broadcast_if_small


def with_zone_columns(
    df: DataFrame, zone_id_col: str, zones: DataFrame, **columns: str
) -> DataFrame:
    """Left-join zone columns, given as ``alias="source_column"``, on ``zone_id_col``. Unmatched rows get nulls."""
    lookup = zones.select(
        F.col("zone_id").alias(zone_id_col),
        *(F.col(source).alias(alias) for alias, source in columns.items())
    )
    return df.join(broadcast_if_small(lookup), zone_id_col, "left")
