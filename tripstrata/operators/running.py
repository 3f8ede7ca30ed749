"""Skew-resistant running totals, exact ranks and next-row lookups for groups of any size.

A window function sends each group to a single task. These operators instead range-partition by (group, order_by),
so a large group spans many partitions. Each partition is processed independently and then corrected using a summary
table with one or two rows per partition, which is the only data broadcast. Rows must be unique on
(group, order_by), since range partitioning cannot split ties.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.columns import quoted_col
from tripstrata.sources.workspace import materialize


def with_running_total(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``group_total`` of the integer column ``amount`` within each group.

    ``group`` may be empty.
    """
    partitioned = _materialize_range_partitions(
        rows.withColumns({"_amount": amount, "_all": F.lit(0)}), [*group, *order_by]
    )
    group = list(group) or ["_all"]

    group_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only the first and last group of a partition can span multiple partitions.
    offsets = (
        partitioned.groupBy(*group, "_slice")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            F.struct(*group, "_slice").alias("_place"),
            F.sum("_sum").over(preceding_partitions).alias("_before"),
            F.sum("_sum").over(all_partitions).alias("_total"),
            F.count("_sum").over(all_partitions).alias("_slices"),
        )
        .where("_slices > 1")
    )

    partition_window = Window.partitionBy(*group, "_slice").orderBy("_row")
    running_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = partitioned.withColumns(
        {
            "_so_far": F.sum("_amount").over(running_frame),
            "_whole": F.sum("_amount").over(full_frame),
        }
    )
    return local_sums.join(
        F.broadcast(offsets), _matches_struct("_place", [*group, "_slice"]), "left"
    ).select(
        *map(quoted_col, rows.columns),
        F.expr("_so_far + coalesce(_before, 0) AS running_total"),
        F.expr("coalesce(_total, _whole) AS group_total"),
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = with_running_total(rows, group, order_by, F.lit(1))
    return numbered.withColumnRenamed("running_total", output_col).drop("group_total")


def with_global_row_number(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort all rows and add a 1-based row number, ``place``. The result can be reused without another shuffle."""
    partitioned = _materialize_range_partitions(rows, order_by)
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("_row").alias("_rows"), F.max("_row").alias("_last"))
        .select(
            "_slice",
            (F.sum("_rows").over(Window.orderBy("_slice")) - F.col("_last")).alias(
                "_shift"
            ),
        )
    )
    joined = partitioned.join(F.broadcast(offsets), "_slice")
    return joined.select(
        *map(quoted_col, rows.columns), F.expr("_row + _shift AS place")
    )


def with_next_row(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct holding the following row in the group, or null for the group's last row."""
    partitioned = _materialize_range_partitions(rows, [*group, *order_by])
    row_struct = F.struct(*map(quoted_col, rows.columns))
    boundary_rows = (
        partitioned.groupBy("_slice")
        .agg(F.min_by(row_struct, "_row").alias("_first"))
        .select(
            "_slice", F.lead("_first").over(Window.orderBy("_slice")).alias("_beyond")
        )
    )
    next_in_partition = F.lead(row_struct).over(
        Window.partitionBy(*group, "_slice").orderBy("_row")
    )
    next_row = F.coalesce(
        "_in_slice", F.when(_matches_struct("_beyond", group), F.col("_beyond"))
    )
    joined = partitioned.withColumn("_in_slice", next_in_partition).join(
        F.broadcast(boundary_rows), "_slice"
    )
    return joined.select(*map(quoted_col, rows.columns), next_row.alias("next"))


def get_values_at_ranks(
    rows: DataFrame, group: Sequence[str], value: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's row count ``n`` and its values at the given 1-based ``ranks``, in ascending order.

    Each rank is an expression in terms of ``n``. Duplicate values are aggregated into counts before sorting.
    """
    value_counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = with_running_total(
        value_counts, group, [value], F.col("_copies")
    ).withColumnRenamed("group_total", "n")
    first_rank = F.expr("running_total - _copies + 1")
    last_rank = F.col("running_total")
    rank_conditions = {
        name: rank.between(first_rank, last_rank) for name, rank in ranks.items()
    }
    return (
        ranked.where(reduce(or_, rank_conditions.values()))
        .groupBy(*group, "n")
        .agg(
            *(
                F.max(F.when(condition, F.col(value))).alias(name)
                for name, condition in rank_conditions.items()
            )
        )
    )


def _materialize_range_partitions(
    rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort ``rows``, adding the partition ID ``_slice`` and the row ID ``_row``.

    Row IDs increase with ``order_by`` and are consecutive within a partition. Range boundaries are sampled, so the
    result is materialized to ensure that every consumer sees the same partitions.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_cols), "slices")


def _matches_struct(struct_col: str, columns: Sequence[str]) -> Column:
    return reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(struct_col)[name]) for name in columns),
        F.lit(True),
    )
