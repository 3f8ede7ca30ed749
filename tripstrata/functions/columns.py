"""Helpers for quoting column names taken from file headers, and basic numeric checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column named ``name``, treating special characters literally."""
    return F.col(quote_identifier(name))


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number and false for null, NaN or infinity. Spark sorts NaN above infinity."""
    number = as_column(value)
    return F.isnotnull(number) & (F.abs(number) < float("inf"))


def is_positive_at_most(value: Column | str, limit: float) -> Column:
    """Return true if 0 < value <= limit."""
    number = as_column(value)
    return (number > 0) & (number <= limit)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``. Null becomes ``low``."""
    return F.least(F.greatest(as_column(value), F.lit(low)), F.lit(high))
