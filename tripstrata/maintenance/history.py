"""Trip version history (SCD Type 2), point-in-time lookups and correction impact analysis."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import quoted_col
from tripstrata.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_ntz_lit,
    seconds_between,
)
from tripstrata.maintenance.diff import DIFF_IGNORED_COLUMNS, changed_columns
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.operators.records import RECENCY_COLUMNS, deduplicate_records
from tripstrata.operators.running import with_next_row, with_row_number
from tripstrata.sources.workspace import materialize


def build_trip_history(trips: DataFrame, *columns: str) -> DataFrame:
    """Return one row per record that has a trip_id, with its ``version_no``, validity interval and ``columns``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive, null for the current version).
    """
    keyed_trips = trips.where(F.isnotnull("trip_id"))
    corrected_ids = _get_corrected_trip_ids(keyed_trips)
    corrected_df, uncorrected_df = (
        deduplicate_records(
            keyed_trips.join(corrected_ids, "trip_id", join_type),
            "trip_id",
            "received_at",
            *columns
        )
        for join_type in ("semi", "anti")
    )
    versions = with_row_number(corrected_df, ["trip_id"], RECENCY_COLUMNS, "version_no")
    version_end_times = versions.selectExpr(
        "trip_id", "version_no - 1 AS version_no", "received_at AS valid_until"
    )
    return (
        versions.join(version_end_times, ["trip_id", "version_no"], "left")
        .unionByName(
            uncorrected_df.withColumn("version_no", F.lit(1)), allowMissingColumns=True
        )
        .withColumnRenamed("received_at", "valid_from")
        .select(
            "trip_id", "version_no", "record_id", "valid_from", "valid_until", *columns
        )
    )


def get_versions_as_of(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return the version of each trip that was current at ``as_of``."""
    as_of_ts = timestamp_ntz_lit(as_of)
    return history.where(
        (F.col("valid_from") <= as_of_ts)
        & (F.isnull("valid_until") | (as_of_ts < F.col("valid_until")))
    )


def summarize_correction_impact(trips: DataFrame) -> DataFrame:
    """Return the correction count, net change in total amount and mean delay per vendor and set of changed columns.

    Each correction is compared with the previous version of the trip.
    """
    versions = trips.join(_get_corrected_trip_ids(trips), "trip_id", "semi")
    old_values = {name: quoted_col(name) for name in trips.columns}
    new_values = {name: F.col("next")[name] for name in trips.columns}
    return (
        with_next_row(
            versions.dropDuplicates(["record_id"]), ["trip_id"], RECENCY_COLUMNS
        )
        .where(F.isnotnull("next"))
        .withColumn(
            "changed_columns",
            changed_columns(old_values, new_values, DIFF_IGNORED_COLUMNS),
        )
        .groupBy(F.col("next.vendor_id").alias("vendor_id"), "changed_columns")
        .agg(
            F.expr("count(*) AS corrections"),
            F.expr("sum(next.total_amount - total_amount) AS total_change"),
            F.avg(
                seconds_between("received_at", "next.received_at") / SECONDS_PER_HOUR
            ).alias("mean_hours_later"),
        )
    )


def _get_corrected_trip_ids(trips: DataFrame) -> DataFrame:
    """Return the IDs of trips with multiple distinct records, broadcast if small. Only these few trips need sorting."""
    correction_flags = trips.groupBy("trip_id").agg(
        F.expr("min(record_id) < max(record_id) AS corrected")
    )
    return broadcast_if_small(
        materialize(correction_flags.where("corrected").select("trip_id"), "corrected")
    )
