"""Quarantining of invalid trips and reconciliation of silver against bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_finite, quoted_col
from tripstrata.functions.trips import fare_per_mile
from tripstrata.operators.frames import create_local_df
from tripstrata.operators.records import require_columns
from tripstrata.plans.bronze import with_processed_at
from tripstrata.plans.checks import require_equal_counts
from tripstrata.plans.silver import write_silver
from tripstrata.schema import FARE_PER_MILE_COLUMN, PROCESSED_AT_COLUMN
from tripstrata.sources import storage
from tripstrata.sources.datasets import count_rows, replace_dataset

VALID = "valid"

# Each 64-bit hash is summed as three chunks of this width, so the sums cannot overflow below 2**42 rows.
_CHECKSUM_BITS = 21


def verdict() -> Column:
    """Classify a row as the first match among missing_value, bad_time, bad_distance, negative_fare and valid."""
    has_timestamps = F.expr("pickup_at IS NOT NULL AND dropoff_at IS NOT NULL")
    return (
        F.when(
            ~(has_timestamps & is_finite("trip_distance") & is_finite("fare_amount")),
            "missing_value",
        )
        .when(F.expr("dropoff_at <= pickup_at"), "bad_time")
        .when(F.expr("trip_distance <= 0"), "bad_distance")
        .when(F.expr("fare_amount < 0"), "negative_fare")
        .otherwise(VALID)
    )


def split_by_quality(bronze: DataFrame, silver: str, quarantine_path: str) -> int:
    """Overwrite silver with the valid rows and the quarantine with the invalid rows.

    Quarantined rows keep all their columns and gain a ``verdict``. Returns the input row count, and fails if the
    row counts of the two written datasets do not add up to it.
    """
    spark = bronze.sparkSession
    storage.require_source_outside_target(spark, silver, quarantine_path)
    write_silver(bronze.where(verdict() == VALID), silver)
    replace_dataset(
        with_processed_at(bronze)
        .withColumn("verdict", verdict())
        .where(F.col("verdict") != VALID),
        quarantine_path,
    )
    written_count = count_rows(spark, silver) + count_rows(spark, quarantine_path)
    return require_equal_counts(
        {"input": bronze.count(), "silver plus quarantine": written_count}
    )


def validate_silver_values(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row per record that is absent from silver (missing), has a different row count there
    (count_differs) or has a fare per mile that differs from the one computed from bronze (wrong_ratio).

    The layers are unioned and aggregated per record, which avoids join fan-out on duplicates.
    """
    for df in (bronze, silver):
        require_columns(df, "record_id")
    bronze_ratios = bronze.select(
        "record_id", F.lit(False).alias("in_silver"), fare_per_mile().alias("ratio")
    )
    silver_ratios = silver.select(
        "record_id",
        F.lit(True).alias("in_silver"),
        quoted_col(FARE_PER_MILE_COLUMN).alias("ratio"),
    )
    record_stats = (
        bronze_ratios.unionByName(silver_ratios)
        .groupBy("record_id")
        .agg(
            F.expr("count_if(NOT in_silver) AS bronze_rows"),
            F.expr("count_if(in_silver) AS silver_rows"),
            F.expr("max(if(in_silver, NULL, ratio)) AS expected_ratio"),
            F.expr("min(if(in_silver, ratio, NULL)) AS lowest"),
            F.expr("max(if(in_silver, ratio, NULL)) AS highest"),
            F.expr("bool_or(in_silver AND ratio IS NULL) AS some_null"),
        )
    )
    # If a record's duplicates in silver have conflicting ratios, report an incorrect one.
    stored_ratio = F.expr("""
        CASE WHEN some_null AND expected_ratio IS NOT NULL THEN NULL
             WHEN lowest <=> expected_ratio THEN highest
             ELSE lowest END
    """)
    finding = F.expr("""
        CASE WHEN silver_rows = 0 THEN 'missing'
             WHEN silver_rows != bronze_rows THEN 'count_differs'
             WHEN NOT stored_ratio <=> expected_ratio THEN 'wrong_ratio' END
    """)
    return (
        record_stats.withColumn("stored_ratio", stored_ratio)
        .select(
            "record_id",
            finding.alias("finding"),
            "bronze_rows",
            "silver_rows",
            "expected_ratio",
            "stored_ratio",
        )
        .where(F.isnotnull("finding"))
    )


def compare_layer_columns(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify each column of either layer, except the processing timestamp, as same, changed, dropped or added.

    Each layer is scanned once and reduced to an order-independent checksum per column, so no records are shuffled.
    If both layers have a record_id, it is hashed with each value, so values that move between records are detected.
    """
    key_columns = [
        name
        for name in ["record_id"]
        if name in bronze.columns and name in silver.columns
    ]
    status = F.expr("""
        CASE WHEN silver_values IS NULL THEN 'dropped'
             WHEN bronze_values IS NULL THEN 'added'
             WHEN bronze_checksum <=> silver_checksum THEN 'same'
             ELSE 'changed' END
    """)
    return (
        _compute_column_checksums(bronze, key_columns, "bronze")
        .join(
            _compute_column_checksums(silver, key_columns, "silver"),
            "column_name",
            "full",
        )
        .select("column_name", status.alias("status"), "bronze_values", "silver_values")
    )


def _compute_column_checksums(
    df: DataFrame, key_columns: list[str], label: str
) -> DataFrame:
    column_names = df.drop(PROCESSED_AT_COLUMN).columns
    hashes = F.array(
        *(
            F.when(
                F.isnotnull(quoted_col(name)),
                F.xxhash64(*key_columns, quoted_col(name)),
            )
            for name in column_names
        )
    )
    hash_chunks = (
        F.shiftright("hash", i * _CHECKSUM_BITS).bitwiseAND(2**_CHECKSUM_BITS - 1)
        for i in range(3)
    )
    checksums = (
        df.select(F.posexplode(hashes).alias("position", "hash"))
        .groupBy("position")
        .agg(
            F.count("hash").alias("values"),
            F.array(F.count(F.lit(1)), *map(F.sum, hash_chunks)).alias("checksum"),
        )
    )
    column_metadata = create_local_df(
        df.sparkSession, enumerate(column_names), "position int, column_name string"
    )
    return column_metadata.join(checksums, "position", "left").selectExpr(
        "column_name",
        f"coalesce(values, 0) AS {label}_values",
        f"checksum AS {label}_checksum",
    )
