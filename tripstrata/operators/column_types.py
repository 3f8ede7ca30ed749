"""Type inference and casting for columns ingested as strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import quoted_col
from tripstrata.functions.csv_text import (
    MAX_SAFE_INTEGER,
    CsvField,
    infer_type_flags,
    resolve_type_name,
    parse_fields,
    parse_field,
)

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGRAL_TYPES, "float", "double", "decimal")
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")


def is_integral_type(data_type: str) -> bool:
    return data_type in _INTEGRAL_TYPES


def is_numeric_type(data_type: str) -> bool:
    return data_type.partition("(")[0] in _NUMERIC_TYPES


def is_temporal_type(data_type: str) -> bool:
    return data_type in _TEMPORAL_TYPES


def infer_types_by_position(df: DataFrame, fields: Column, *keys: str) -> DataFrame:
    """Return the compatible-type bitmask and the value count per ``keys`` and ``position`` in the ``fields`` array."""
    values = df.select(*keys, F.posexplode(fields).alias("position", "field"))
    type_flags = values.select(
        *keys, "position", infer_type_flags(F.col("field")).alias("fit")
    )
    return type_flags.groupBy(*keys, "position").agg(
        F.bit_and("fit").alias("fits"), F.count("fit").alias("value_count")
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column. Columns with no values are omitted.

    Scans the data once and collects one row per column.
    """
    if not df.columns:
        return {}
    type_flags = infer_types_by_position(
        df, F.array(*map(quoted_col, df.columns))
    ).where("value_count > 0")
    return {
        df.columns[row.position]: resolve_type_name(row.fits)
        for row in type_flags.collect()
    }


def cast_column(df: DataFrame, name: str, data_type: str) -> Column:
    """Cast column ``name`` (case-insensitive) to ``data_type``. Missing columns and invalid values become null."""
    source_field = next(
        (field for field in df.dtypes if field[0].lower() == name.lower()), None
    )
    if source_field is None:
        return F.lit(None).cast(data_type)
    value = quoted_col(source_field[0])
    source_type = source_field[1]
    if source_type == data_type:
        return value
    if is_numeric_type(source_type) and is_numeric_type(data_type):
        converted = value.try_cast(data_type)
        if not is_integral_type(data_type) or is_integral_type(source_type):
            return converted
        # Above MAX_SAFE_INTEGER, a double no longer identifies a unique integer.
        is_exact = (
            F.abs(value) <= MAX_SAFE_INTEGER
            if source_type in ("float", "double")
            else F.lit(True)
        )
        return F.when((converted == value) & is_exact, converted)
    if is_temporal_type(source_type) and is_temporal_type(data_type):
        return value.cast(data_type)
    return parse_field(
        value if source_type == "string" else value.cast("string"), data_type
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``schema``, with its names and types, following the rules of ``cast_column``."""
    string_cols = {
        name.lower(): quoted_col(name) for name, dtype in df.dtypes if dtype == "string"
    }
    parsed = parse_fields(
        {
            name: CsvField(string_cols[name.lower()], dtype)
            for name, dtype in schema.items()
            if name.lower() in string_cols
        }
    )
    columns = (
        parsed[name] if name in parsed else cast_column(df, name, dtype)
        for name, dtype in schema.items()
    )
    return df.select(*columns).toDF(*schema)
