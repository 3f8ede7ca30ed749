"""Single-scan profiling of every column in a dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_finite, quote_identifier
from tripstrata.operators.column_types import (
    is_numeric_type,
    is_temporal_type,
    is_integral_type,
)
from tripstrata.operators.frames import create_local_df, repartition_if_small


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus type-specific statistics.

    Numeric columns get min, max, mean, and zero and negative counts; temporal columns get min and max.

    All metrics are derived from counts per (column, value). This avoids skew: a frequent value is shuffled only
    once per task, and the distinct values of a column are distributed across all tasks.
    """
    stack_args = ", ".join(
        _typed_value_expr(position, name, data_type)
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    value_counts = (
        repartition_if_small(df)
        .selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, whole, number, time, text)"
        )
        .groupBy("position", "whole", "number", "time", "text")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("finite", F.when(is_finite("number"), F.col("number")))
        .withColumn(
            "is_null", F.expr("number IS NULL AND time IS NULL AND text IS NULL")
        )
    )
    metrics = value_counts.groupBy("position").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(if(is_null, copies, 0)) AS null_count"),
        F.expr("count_if(NOT is_null) AS distinct_count"),
        F.expr("min(finite) AS min_number"),
        F.expr("max(finite) AS max_number"),
        F.expr(
            "try_divide(sum(finite * copies), sum(if(finite IS NULL, 0, copies))) AS mean_number"
        ),
        F.expr("sum(if(number = 0, copies, 0)) AS zeros"),
        F.expr("sum(if(number < 0, copies, 0)) AS negatives"),
        F.expr("min(time) AS min_time"),
        F.expr("max(time) AS max_time"),
    )
    column_metadata = create_local_df(
        df.sparkSession,
        [
            (position, name, is_numeric_type(data_type))
            for position, (name, data_type) in enumerate(df.dtypes)
        ],
        "position int, column_name string, is_number boolean",
    )
    return column_metadata.join(metrics, "position", "left").selectExpr(
        "column_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(null_count, 0) AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "min_number",
        "max_number",
        "mean_number",
        "if(is_number, coalesce(zeros, 0), NULL) AS zero_count",
        "if(is_number, coalesce(negatives, 0), NULL) AS negative_count",
        "min_time",
        "max_time",
    )


def _typed_value_expr(position: int, name: str, data_type: str) -> str:
    """Build the ``stack`` arguments for one column: its position, then its value cast to each applicable type.

    Integers and decimals keep an exact representation alongside the double, so large ids do not lose precision.
    """
    is_numeric = is_numeric_type(data_type)
    is_temporal = is_temporal_type(data_type)
    applies_by_type = {
        "bigint": is_integral_type(data_type),
        "double": is_numeric,
        "timestamp_ntz": is_temporal,
        "string": data_type.startswith("decimal") or not (is_numeric or is_temporal),
    }
    cast_exprs = (
        f"cast({quote_identifier(name) if applies else 'NULL'} AS {target_type})"
        for target_type, applies in applies_by_type.items()
    )
    return ", ".join([str(position), *cast_exprs])
