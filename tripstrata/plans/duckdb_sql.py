"""DuckDB reference SQL that the tests use to compute the expected results of this package's queries."""

from tripstrata.schema import TRIP_FILE_TYPES
from tripstrata.sources.duckdb_sql import (
    FARE_PER_MILE_EXPR,
    SILVER,
    build_columns_by_name_sql,
    build_daily_revenue_sql,
    build_csv_ctes,
)

CSV_TO_BRONZE = f"{build_csv_ctes('inbox')} SELECT {build_columns_by_name_sql(TRIP_FILE_TYPES)} FROM records"

BRONZE_TO_SILVER = f"SELECT * FROM {SILVER}"

COUNT_DATASET_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS dataset, count(*) AS row_count FROM {table}"
    for table in ("trips", "landing_lines", "landing_files", "zones", "tariffs")
)

DAILY_REFRESH = f"SELECT * EXCLUDE (ratecodeid, store_and_fwd_flag), {FARE_PER_MILE_EXPR} AS fare_per_mile FROM ({CSV_TO_BRONZE})"

DAILY_REFRESH_RERUN = f"""
    {build_csv_ctes("inbox")}, found AS (
        SELECT 1 AS run_no, file_id FROM files WHERE arrived_at < '2024-03-01'
        UNION ALL SELECT unnest([2, 3]), file_id FROM files WHERE arrived_at >= '2024-02-01'
    )
    SELECT run_no, count(DISTINCT file_id) AS csv_files, count(row_no) AS bronze_rows, count(row_no) AS silver_rows,
           sum(fare_amount) AS fare_total, count({FARE_PER_MILE_EXPR}) AS rated_rows
    FROM found LEFT JOIN (SELECT file_id, row_no, {build_columns_by_name_sql(TRIP_FILE_TYPES)} FROM records) USING (file_id)
    GROUP BY run_no
"""

_RECEIVED_RECORDS_SQL = f"(SELECT arrived_at, file_name, row_no, {build_columns_by_name_sql(TRIP_FILE_TYPES)} FROM records)"
_IS_LATEST_DELIVERY = "row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at DESC, file_name DESC, row_no DESC) = 1"

CSV_TO_GOLD = build_csv_ctes("inbox") + build_daily_revenue_sql(
    f"(FROM {_RECEIVED_RECORDS_SQL} QUALIFY trip_id IS NULL OR {_IS_LATEST_DELIVERY})"
)

WITHDRAW_DELIVERED_FILES = f"""
    {build_csv_ctes("inbox")}
    SELECT trip_id, file_name, pickup_at, total_amount, {FARE_PER_MILE_EXPR} AS fare_per_mile, NOT was_current AS restored
    FROM (SELECT *, {_IS_LATEST_DELIVERY} AS was_current FROM {_RECEIVED_RECORDS_SQL} WHERE trip_id IS NOT NULL)
    WHERE arrived_at::DATE NOT BETWEEN '2024-03-18' AND '2024-03-24'
    QUALIFY {_IS_LATEST_DELIVERY}
"""

ADHOC_SQL_OVER_SILVER = f"""
    SELECT vendor_id, payment_type, count(*) AS row_count, count(fare_per_mile) AS rated_rows,
           avg(fare_per_mile) AS mean_fare_per_mile, max(fare_per_mile) AS max_fare_per_mile,
           sum(total_amount) AS revenue
    FROM {SILVER} GROUP BY ALL
"""

EMPTY_INPUT_GUARD = """
    SELECT folder, count(*) AS all_files,
           count(*) FILTER (suffix(file_name, '.csv') AND left(file_name, 1) NOT IN ('_', '.')) AS csv_files,
           if(csv_files = 0, 1, 0) AS exit_code
    FROM landing_files GROUP BY folder
"""

LAYER_SCHEMA_REPORT = """
    WITH bronze AS (
        SELECT row_number() OVER () AS place, column_name,
               CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE trips)
        UNION ALL SELECT 1000, 'etl_processed_at', 'timestamp'
    ), layers AS (
        SELECT 'bronze' AS layer, * FROM bronze
        UNION ALL SELECT 'silver', * FROM bronze WHERE column_name NOT IN ('ratecodeid', 'store_and_fwd_flag')
        UNION ALL SELECT 'silver', 1001, 'Fare per mile', 'double'
    )
    SELECT layer, (row_number() OVER (PARTITION BY layer ORDER BY place))::INTEGER AS ordinal, column_name, data_type,
           true AS nullable
    FROM layers
"""
