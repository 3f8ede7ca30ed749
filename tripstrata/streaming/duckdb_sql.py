"""DuckDB reference SQL that gives the expected results of this package's queries in tests."""

from tripstrata.schema import TRIP_FILE_TYPES
from tripstrata.sources.duckdb_sql import (
    FARE_PER_MILE_EXPR,
    DISTINCT_RECORDS,
    SILVER,
    build_csv_ctes,
    build_safe_cast_sql,
    seconds,
)

_COLUMNS_BY_POSITION = ", ".join(
    f"{build_safe_cast_sql(f'fields[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(TRIP_FILE_TYPES.items(), start=1)
)

STREAM_CSV_TO_BRONZE = (
    f"{build_csv_ctes('inbox')} SELECT file_name, {_COLUMNS_BY_POSITION} FROM records"
)

STREAM_BRONZE_TO_SILVER = f"SELECT * FROM {SILVER}"

STREAM_DROP_REDELIVERED = f"""
    SELECT record_id, trip_id, cab_id, pickup_at, received_at, total_amount, {FARE_PER_MILE_EXPR} AS fare_per_mile FROM {DISTINCT_RECORDS}
"""

STREAM_HOURLY_ZONE_REVENUE = """
    SELECT hour_start, pickup_zone_id, count(*) FILTER (NOT late) AS on_time_rows, count(*) FILTER (late) AS late_rows,
           sum(total_amount) FILTER (NOT late) AS revenue
    FROM (SELECT *, date_trunc('hour', pickup_at) AS hour_start, received_at > hour_start + INTERVAL 25 HOUR AS late
          FROM trips WHERE pickup_at IS NOT NULL)
    GROUP BY ALL
"""

STREAM_SLIDING_FARE_PER_MILE = """
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_at) - to_minutes(earlier) AS window_start, district,
           count(*) AS row_count, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM trips) LEFT JOIN zones ON zone_id = pickup_zone_id
    WHERE pickup_at IS NOT NULL AND fare_amount IS NOT NULL AND trip_distance > 0
    GROUP BY ALL
"""

STREAM_CAB_STATUS = f"""
    SELECT * FROM (
        SELECT cab_id, count(*) AS records, sum(total_amount) AS revenue, max(received_at) AS last_received_at
        FROM {DISTINCT_RECORDS} WHERE cab_id IS NOT NULL GROUP BY ALL
    ) LEFT JOIN (
        SELECT cab_id, record_id AS last_record_id, dropoff_at AS last_dropoff_at, dropoff_zone_id AS last_zone_id
        FROM trips WHERE dropoff_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cab_id ORDER BY dropoff_at DESC, received_at DESC, record_id DESC) = 1
    ) USING (cab_id)
"""

STREAM_CORRECTION_ALERTS = f"""
    SELECT a.record_id AS earlier_record_id, b.record_id AS later_record_id, trip_id,
           {seconds("a.received_at", "b.received_at")} AS gap_seconds,
           a.total_amount AS earlier_total, b.total_amount AS later_total
    FROM {DISTINCT_RECORDS} a JOIN {DISTINCT_RECORDS} b USING (trip_id)
    WHERE (a.received_at, a.record_id) < (b.received_at, b.record_id)
      AND b.received_at <= a.received_at + INTERVAL 72 HOUR AND a.total_amount IS DISTINCT FROM b.total_amount
"""
