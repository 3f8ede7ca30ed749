"""DuckDB reference SQL that gives the expected results of this package's queries in tests."""

from tripstrata.schema import TRIP_FILE_TYPES
from tripstrata.sources.duckdb_sql import (
    IS_LATEST_TRIP_RECORD,
    DISTINCT_RECORDS,
    SILVER,
    seconds,
)

SILVER_UPSERT_LATEST = (
    f"SELECT * FROM {SILVER} WHERE trip_id IS NOT NULL QUALIFY {IS_LATEST_TRIP_RECORD}"
)

PUBLISH_CURRENT_SILVER = " UNION ALL ".join(
    f"""
    SELECT {stage_no} AS stage_no, pickup_at::DATE AS pickup_date, count(*) AS row_count,
           count(DISTINCT trip_id) AS trip_count, sum(total_amount) AS revenue, count(fare_per_mile) AS rated_rows,
           max(received_at) AS last_received_at
    FROM (SELECT * FROM {SILVER} WHERE trip_id IS NOT NULL AND received_at < '{cutoff}' QUALIFY {IS_LATEST_TRIP_RECORD})
    GROUP BY pickup_date
    """
    for stage_no, cutoff in enumerate(
        ["2024-03-01", "2024-03-25", "2024-03-25", "infinity"], start=1
    )
)

SILVER_LATE_DAY_RELOAD = """
    SELECT pickup_at::DATE AS pickup_date, count(*) FILTER (received_at < '2024-03-25') AS rows_before,
           count(*) AS rows_after, bool_or(received_at >= '2024-03-25') AS rewritten, sum(fare_amount) AS fare_total
    FROM trips GROUP BY ALL
"""

SILVER_TRIP_HISTORY = f"""
    SELECT trip_id, row_number() OVER versions AS version_no, record_id, received_at AS valid_from,
           lead(received_at) OVER versions AS valid_until, fare_amount, total_amount, fare_per_mile
    FROM (SELECT DISTINCT * FROM {SILVER}) WHERE trip_id IS NOT NULL
    WINDOW versions AS (PARTITION BY trip_id ORDER BY received_at, record_id)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in sorted(set(TRIP_FILE_TYPES) - {"ratecodeid", "store_and_fwd_flag"})
)

CORRECTION_IMPACT_REPORT = f"""
    WITH versions AS (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at, record_id) AS version_no FROM {DISTINCT_RECORDS}
    )
    SELECT b.vendor_id, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns, count(*) AS corrections,
           sum(b.total_amount - a.total_amount) AS total_change,
           avg({seconds("a.received_at", "b.received_at")} / 3600) AS mean_hours_later
    FROM versions a JOIN versions b ON b.trip_id = a.trip_id AND b.version_no = a.version_no + 1
    GROUP BY ALL
"""
