"""Record-level and trip-level deduplication.

Both are implemented as aggregations, so duplicates are combined map-side and a hot key contributes only one row
per task to the shuffle.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.errors import MissingColumnError
from tripstrata.functions.columns import quote_identifier
from tripstrata.functions.trips import is_valid_ride

# Sort order for the records of a trip: the record with the greatest values is the latest.
RECENCY_COLUMNS = ("received_at", "record_id")

# Maximum Bloom filter size in 64-bit words, which bounds the broadcast regardless of the number of keys.
_MARK_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 3


def require_columns(rows: DataFrame, *names: str) -> None:
    """Raise ``MissingColumnError`` listing any of ``names`` that ``rows`` lacks (case-insensitive)."""
    existing_cols = {name.lower() for name in rows.columns}
    if missing := [name for name in names if name.lower() not in existing_cols]:
        hint = (
            "; the receive command adds record_id and received_at"
            if set(missing) & set(RECENCY_COLUMNS)
            else ""
        )
        raise MissingColumnError(
            f"The records have no column {' or '.join(missing)}{hint}"
        )


def deduplicate_records(trips: DataFrame, *columns: str) -> DataFrame:
    """Select record_id and ``columns``, deduplicated by record_id. Redelivered records are exact duplicates."""
    require_columns(trips, "record_id")
    return trips.select("record_id", *columns).dropDuplicates(["record_id"])


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Null is treated as a regular key value."""
    value_cols = [quote_identifier(name) for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(
        *map(quote_identifier, rows.columns)
    )


def get_latest_versions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key with its ``_latest`` values of ``order_by`` and a ``_repeated`` flag for duplicate keys.

    The result is partitioned by ``_key``, a struct of the keys, so a join on that column does not reshuffle it.
    """
    by_key = rows.groupBy(F.struct(*keys).alias("_key"))
    versions = by_key.agg(
        F.max(F.struct(*order_by)).alias("_latest"), F.expr("count(*) > 1 AS _repeated")
    )
    return versions.select("_key.*", "*")


def bloom_filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: Literal["semi", "anti"]
) -> DataFrame:
    """Keep the ``rows`` whose keys are possibly (semi) or definitely not (anti) in ``other``, without shuffling them.

    Uses a broadcast Bloom filter of the keys in ``other``. False positives are possible and become more likely as
    the filter fills up. The keys must have the same types on both sides. Matching is null-safe.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), F.lit(_MARK_WORDS)
    )
    bitmask = F.lit(0)
    for i in range(_BLOOM_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    return rows.join(
        bloom_filter,
        (word_index == F.col("_word"))
        & (bitmask.bitwiseAND(F.col("_bits")) == bitmask),
        how,
    )


def get_rows_for_versions(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``get_latest_per_key``, shuffling only those with duplicate keys.

    ``versions`` comes from ``get_latest_versions`` on ``rows`` and must include every duplicate key. Bloom filter
    false positives are shuffled unnecessarily but do not change the result.
    """
    duplicate_keys = versions.where("_repeated")
    deduplicated = get_latest_per_key(
        bloom_filter_by_keys(rows, duplicate_keys, keys, "semi"), keys, order_by
    )
    return bloom_filter_by_keys(rows, duplicate_keys, keys, "anti").unionByName(
        deduplicated
    )


def get_current_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per trip_id, with ``columns`` (default: all). Records without a trip_id are dropped."""
    require_columns(trips, "trip_id", *RECENCY_COLUMNS)
    keyed_trips = trips.where(F.isnotnull("trip_id"))
    return get_latest_per_key(
        (
            keyed_trips.select("trip_id", *RECENCY_COLUMNS, *columns)
            if columns
            else keyed_trips
        ),
        ["trip_id"],
    )


def get_countable_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Like ``get_current_trips`` with ``columns``, but treat each record without a trip_id as a separate trip."""
    require_columns(trips, "trip_id", *RECENCY_COLUMNS, *columns)
    fallback_key = F.expr("if(trip_id IS NULL, record_id, NULL) AS _unkeyed")
    records = trips.select(
        "trip_id", fallback_key, *RECENCY_COLUMNS, *map(quote_identifier, columns)
    )
    return get_latest_per_key(records, ["trip_id", "_unkeyed"]).drop("_unkeyed")


def get_current_rides(trips: DataFrame, *columns: str) -> DataFrame:
    """Return trip_id, pickup_at, dropoff_at and ``columns`` for trips whose latest record is a valid ride."""
    current_trips = get_current_trips(
        trips, "pickup_at", "dropoff_at", "fare_amount", *columns
    )
    return current_trips.where(is_valid_ride()).select(
        "trip_id", "pickup_at", "dropoff_at", *columns
    )
