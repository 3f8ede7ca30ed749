"""Pieces shared by the DuckDB statements that the tests compare the queries with.

Each package keeps such statements in its own ``duckdb_sql`` module. They state a result as plainly as possible,
with no regard for scale, over the input tables as views. No job uses them.
"""

from collections.abc import Mapping

FARE_PER_MILE_EXPR = "fare_amount / nullif(trip_distance, 0)"
PICKUP_MONTH_EXPR = "date_trunc('month', pickup_at)::DATE"

DISTINCT_RECORDS = "(SELECT DISTINCT * FROM trips)"
SILVER = f"(SELECT * EXCLUDE (ratecodeid, store_and_fwd_flag), {FARE_PER_MILE_EXPR} AS fare_per_mile FROM trips)"
IS_LATEST_TRIP_RECORD = "row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, record_id DESC) = 1"
RIDES = f"""(
    SELECT * FROM (SELECT * FROM trips WHERE trip_id IS NOT NULL QUALIFY {IS_LATEST_TRIP_RECORD})
    WHERE dropoff_at > pickup_at AND (fare_amount IS NULL OR fare_amount >= 0)
)"""

# DuckDB's name for each declared type, and the text that is readable as it.
_CAST_RULES = {
    "int": ("INTEGER", r"[+-]?\d+"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
    "boolean": ("BOOLEAN", r"(?i)true|false"),
    "string": ("VARCHAR", r"(?s).+"),
}


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def build_daily_revenue_sql(counted_trips: str) -> str:
    return f"""
        SELECT pickup_at::DATE AS pickup_date, pickup_zone_id, zone_name, district, count(*) AS trip_count,
               sum(passenger_count)::BIGINT AS passengers, sum(trip_distance) AS miles, sum(fare_amount) AS fares,
               sum(tip_amount) AS tips, sum(total_amount) AS revenue,
               sum(fare_amount) FILTER (trip_distance > 0)
                   / sum(trip_distance) FILTER (trip_distance > 0 AND fare_amount IS NOT NULL) AS fare_per_mile
        FROM {counted_trips} LEFT JOIN zones ON zone_id = pickup_zone_id
        GROUP BY ALL
    """


def build_safe_cast_sql(field: str, data_type: str) -> str:
    name, pattern = _CAST_RULES[data_type]
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {name}) END"


def build_columns_by_name_sql(types: Mapping[str, str]) -> str:
    """A select list that reads each column from a record's ``fields`` at the place of its name in ``names``."""
    return ", ".join(
        build_safe_cast_sql(
            f"fields[list_position([lower(n) FOR n IN names], '{name}')]", kind
        )
        + f" AS {name}"
        for name, kind in types.items()
    )


def build_csv_ctes(*folders: str, spanning_lines: bool = False) -> str:
    """A WITH clause that defines ``files``, ``headers`` and ``records`` of the CSV files in ``folders``."""
    whole_records = """(
        SELECT file_id, min(line_no) AS line_no, string_agg(line_text, chr(10) ORDER BY line_no) AS line_text
        FROM (
            SELECT *, count_if((quotes_so_far - quotes) % 2 = 0) OVER (PARTITION BY file_id ORDER BY line_no) AS record
            FROM (
                SELECT *, len(regexp_extract_all(line_text, '"')) AS quotes,
                       sum(len(regexp_extract_all(line_text, '"'))) OVER (PARTITION BY file_id ORDER BY line_no)
                           AS quotes_so_far
                FROM landing_lines))
        GROUP BY file_id, record
    )"""
    return f"""
        WITH files AS (
            SELECT * FROM landing_files
            WHERE folder IN {list(folders)} AND suffix(file_name, '.csv') AND left(file_name, 1) NOT IN ('_', '.')
        ), lines AS (
            SELECT file_id, line_text, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
                   [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                    FOR f IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS fields
            FROM {whole_records if spanning_lines else "landing_lines"} SEMI JOIN files USING (file_id)
            WHERE trim(line_text, ' ') != ''
        ), headers AS (
            SELECT file_id, fields AS names FROM lines WHERE row_no = 0
        ), records AS (
            SELECT * FROM lines JOIN headers USING (file_id) JOIN files USING (file_id) WHERE row_no > 0
        )
    """
