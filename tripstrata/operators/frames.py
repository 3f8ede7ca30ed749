"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampType

BROADCAST_LIMIT_BYTES = 32 * 2**20

# Input in this size range may have fewer partitions than there are cores, yet enough work to use them all.
_REPARTITION_MIN_BYTES = 2**20
_REPARTITION_MAX_BYTES = 32 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(lookup: DataFrame) -> bool:
    return estimate_size_bytes(lookup) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is small enough. Otherwise it is shuffled, and Spark splits skewed keys."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large input is left unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_in_size_range = (
        _REPARTITION_MIN_BYTES <= estimate_size_bytes(rows) <= _REPARTITION_MAX_BYTES
    )
    return (
        rows.repartition(num_cores)
        if is_in_size_range and rows.rdd.getNumPartitions() < num_cores
        else rows
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as counts. It is embedded in the plan, so its size is known."""
    struct_type = StructType.fromDDL(schema)

    def to_arrow_value(field: StructField, value: object) -> object:
        # Spark returns timestamps as naive local datetimes, which Arrow would interpret as UTC.
        return (
            value.astimezone() if value and field.dataType == TimestampType() else value
        )

    records = [
        {
            field.name: to_arrow_value(field, value)
            for field, value in zip(struct_type, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: Literal["semi", "anti"]
) -> DataFrame:
    """Semi-join or anti-join ``rows`` with ``other`` on ``keys``, using null-safe equality."""
    other_keys = other.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return rows.join(
        other_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that Spark does not inline it into every filter that uses it."""
    return F.explode(F.array(value))
