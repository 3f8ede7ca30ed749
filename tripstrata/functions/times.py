"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert through the session time zone, which shifts
timestamps around daylight saving transitions. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.columns import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(value: object) -> Column:
    """Create a ``timestamp_ntz`` literal from a ``datetime`` or a string such as ``2024-03-01``."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def time_bucket(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    midnight_seconds = (
        F.unix_date(F.to_date(timestamp)).cast("bigint") * SECONDS_PER_DAY
    )
    return F.floor(
        (
            midnight_seconds
            + F.hour(timestamp) * SECONDS_PER_HOUR
            + F.minute(timestamp) * 60
            + F.second(timestamp)
        )
        / width_seconds
    )
