"""Change detection between two snapshots of the current trips."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import quote_identifier

# Ingestion metadata and columns dropped in silver. Differences in these alone do not count as a change.
DIFF_IGNORED_COLUMNS = (
    "record_id",
    "received_at",
    "ratecodeid",
    "store_and_fwd_flag",
    "etl_processed_at",
)


def changed_columns(
    old_values: Mapping[str, Column],
    new_values: Mapping[str, Column],
    ignored_columns: Collection[str],
) -> Column:
    """Return the sorted, comma-separated names of columns that differ. Null-safe; a missing column counts as null."""
    compared_columns = sorted(
        name
        for name in {*old_values, *new_values}
        if name.lower() not in ignored_columns
    )
    null = F.lit(None)
    return F.concat_ws(
        ",",
        *(
            F.when(
                ~old_values.get(name, null).eqNullSafe(new_values.get(name, null)), name
            )
            for name in compared_columns
        ),
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    ignored_columns: Collection[str] = DIFF_IGNORED_COLUMNS,
) -> DataFrame:
    """Return one row per added, removed or changed trip, with the names of the columns that differ.

    Each snapshot has one record per trip_id, so the join is not skewed.
    """
    old_values = {
        name: F.col(f"old.{quote_identifier(name)}") for name in old_df.columns
    }
    new_values = {
        name: F.col(f"new.{quote_identifier(name)}") for name in new_df.columns
    }
    keys_match = F.expr("old.trip_id = new.trip_id")
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), keys_match, "full")
        .select(
            F.expr("coalesce(old.trip_id, new.trip_id) AS trip_id"),
            F.when(keys_match, "changed")
            .when(F.isnull("old.trip_id"), "added")
            .otherwise("removed")
            .alias("change_type"),
            F.expr("old.record_id AS old_record_id"),
            F.expr("new.record_id AS new_record_id"),
            F.when(
                keys_match, changed_columns(old_values, new_values, ignored_columns)
            ).alias("changed_columns"),
        )
        .where("change_type != 'changed' OR changed_columns != ''")
    )
