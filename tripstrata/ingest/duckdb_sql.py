"""DuckDB reference SQL that gives the expected results of this package's queries in tests."""

from tripstrata.schema import FEEDBACK_TYPES, TRIP_FILE_TYPES, TRIP_RECORD_TYPES
from tripstrata.sources.duckdb_sql import (
    FARE_PER_MILE_EXPR,
    build_columns_by_name_sql,
    build_csv_ctes,
    build_safe_cast_sql,
)

INGEST_FILE_COUNTS = f"""
    {build_csv_ctes("inbox", "fleets")}
    SELECT file_id, files.folder, files.file_name, count(row_no) AS rows_loaded,
           count(*) FILTER (len(fields) < len(names)) AS short_rows,
           count(*) FILTER (len(fields) > len(names)) AS long_rows
    FROM files LEFT JOIN records USING (file_id) GROUP BY ALL
"""

INFER_CSV_SCHEMAS = f"""
    {build_csv_ctes("fleets")}, positions AS (
        SELECT file_id, names, unnest(names) AS name, generate_subscripts(names, 1)::INTEGER AS ordinal FROM headers
    ), types AS (
        SELECT file_id, ordinal, CASE
            WHEN bool_and({build_safe_cast_sql("v", "int")} IS NOT NULL) THEN 'int'
            WHEN bool_and({build_safe_cast_sql("v", "bigint")} IS NOT NULL) THEN 'bigint'
            WHEN bool_and({build_safe_cast_sql("v", "double")} IS NOT NULL) THEN 'double'
            WHEN bool_and({build_safe_cast_sql("v", "date")} IS NOT NULL) THEN 'date'
            WHEN bool_and(coalesce({build_safe_cast_sql("v", "date")}, {build_safe_cast_sql("v", "timestamp_ntz")}) IS NOT NULL)
                THEN 'timestamp'
            WHEN bool_and({build_safe_cast_sql("v", "boolean")} IS NOT NULL) THEN 'boolean' END AS data_type
        FROM (SELECT file_id, unnest(fields) AS v, generate_subscripts(fields, 1) AS ordinal FROM records)
        WHERE v != '' GROUP BY ALL
    )
    SELECT file_id, positions.ordinal,
           if(count(*) OVER (PARTITION BY file_id, lower(name)) > 1, name || (ordinal - 1), name) AS column_name,
           coalesce(data_type, 'string') AS data_type
    FROM positions LEFT JOIN types USING (file_id, ordinal)
"""

RAW_CSV_PEEK = f"""
    {build_csv_ctes("inbox", "fleets")}
    SELECT file_id, row_no::INTEGER AS row_no, ordinal, names[ordinal] AS column_name,
           nullif(fields[ordinal], '') AS field_text
    FROM (SELECT *, generate_subscripts(names, 1)::INTEGER AS ordinal FROM records WHERE row_no <= 5)
"""

HEADER_DRIFT_AUDIT = f"""
    {build_csv_ctes("fleets")}, compared AS (
        SELECT *, [lower(n) FOR n IN names] AS own, [lower(n) FOR n IN baseline] AS base
        FROM (
            SELECT file_id, names,
                   (SELECT names FROM headers JOIN files USING (file_id) ORDER BY arrived_at, file_id LIMIT 1) baseline
            FROM files LEFT JOIN headers USING (file_id))
    ), listed AS (
        SELECT *, [n FOR n IN own IF NOT list_contains(base, n)] AS added,
               [n FOR n IN base IF NOT list_contains(own, n)] AS missing,
               [n FOR n IN own IF len([m FOR m IN own IF m = n]) > 1] AS repeated
        FROM compared
    )
    SELECT file_id,
           CASE WHEN names IS NULL THEN 'empty' WHEN names = baseline THEN 'same' WHEN own = base THEN 'case_only'
                WHEN list_sort(own) = list_sort(base) THEN 'reordered' ELSE 'changed' END AS status,
           coalesce(array_to_string(list_sort(list_distinct(added)), ','), '') AS added_names,
           coalesce(array_to_string(list_sort(list_distinct(missing)), ','), '') AS missing_names,
           coalesce(array_to_string(list_sort(list_distinct(repeated)), ','), '') AS repeated_names
    FROM listed
"""

RESENT_FILE_REPORT = f"""
    {build_csv_ctes("inbox")}, contents AS (
        SELECT file_id, (arrived_at, file_id) AS arrival, count(*) AS row_count,
               list(line_text ORDER BY line_text) AS content,
               count(*) FILTER (EXISTS (
                   SELECT 1 FROM records earlier
                   WHERE earlier.line_text = own.line_text
                     AND (earlier.arrived_at, earlier.file_id) < (own.arrived_at, own.file_id))) AS seen_rows
        FROM records own GROUP BY file_id, arrived_at
    )
    SELECT file_id, coalesce(row_count, 0) AS row_count, coalesce(seen_rows, 0) AS seen_rows,
           (SELECT first(earlier.file_id ORDER BY earlier.arrival) FROM contents earlier
            WHERE earlier.content = own.content AND earlier.arrival < own.arrival) AS copy_of_file_id
    FROM files LEFT JOIN contents own USING (file_id)
"""

INGEST_EVOLVING_COLUMNS = f"""
    {build_csv_ctes("fleets")}
    SELECT * EXCLUDE (ratecodeid, store_and_fwd_flag), {FARE_PER_MILE_EXPR} AS fare_per_mile
    FROM (
        SELECT file_id, {build_columns_by_name_sql({**TRIP_FILE_TYPES, "congestion_fee": "double", "shared_ride": "boolean"})}
        FROM records)
"""

_IS_UNPARSEABLE = " ".join(
    f"WHEN '{name}' THEN {build_safe_cast_sql('fields[i]', dtype)} IS NULL"
    for name, dtype in TRIP_RECORD_TYPES.items()
)

INGEST_WITH_QUARANTINE = f"""
    {build_csv_ctes("fleets")}, judged AS (
        SELECT *, [lower(names[i]) FOR i IN range(1, len(names) + 1)
                   IF fields[i] != '' AND CASE lower(names[i]) {_IS_UNPARSEABLE} END][1] AS unreadable
        FROM records
    )
    SELECT file_id, line_text,
           CASE WHEN NOT list_has_all([lower(n) FOR n IN names], ['fare_amount', 'trip_distance']) THEN 'missing_column'
                WHEN len(fields) != len(names) THEN 'field_count'
                WHEN unreadable IS NOT NULL THEN 'bad_value' ELSE 'accepted' END AS outcome,
           if(outcome = 'bad_value', unreadable, NULL) AS bad_column
    FROM judged
"""

UNREADABLE_VALUE_REPORT = f"""
    {build_csv_ctes("fleets")}
    SELECT lower(names[i]) AS column_name, regexp_replace(fields[i], '[0-9]+', '9', 'g') AS shape,
           count(*) AS value_count, count(DISTINCT file_id) AS file_count, min(fields[i]) AS example
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM records)
    WHERE fields[i] != '' AND CASE lower(names[i]) {_IS_UNPARSEABLE} END GROUP BY ALL
"""

DELIVERY_COVERAGE_REPORT = f"""
    {build_csv_ctes("inbox")}, shares AS (
        SELECT vendor_id, date_trunc('week', pickup_at)::DATE AS week_start, file_id, arrived_at, count(*) AS n
        FROM (SELECT file_id, arrived_at, {build_columns_by_name_sql(TRIP_FILE_TYPES)} FROM records)
        WHERE vendor_id IS NOT NULL AND pickup_at IS NOT NULL GROUP BY ALL
    )
    SELECT vendor_id, week_start, sum(n)::BIGINT AS records, count(*) AS file_count,
           first(file_id ORDER BY n DESC, arrived_at, file_id) AS main_file_id,
           (first(arrived_at ORDER BY n DESC, arrived_at)::DATE - week_start - 7)::INTEGER AS days_late,
           ((week_start - lag(week_start) OVER (PARTITION BY vendor_id ORDER BY week_start)) // 7 - 1)::INTEGER
               AS weeks_missing_before
    FROM shares GROUP BY vendor_id, week_start
"""

INGEST_MULTILINE_CSV = f"""
    {build_csv_ctes("feedback", spanning_lines=True)} SELECT {build_columns_by_name_sql(FEEDBACK_TYPES)} FROM records
"""

INCREMENTAL_FILE_INGEST = f"""
    {build_csv_ctes("inbox")}
    SELECT file_name,
           CASE WHEN arrived_at < '2024-02-01' THEN 1 WHEN arrived_at < '2024-03-01' THEN 2 ELSE 4 END AS run_no,
           count(*) AS row_count, sum(fare_amount) AS fare_total
    FROM (SELECT file_name, arrived_at, {build_columns_by_name_sql({"fare_amount": "double"})} FROM records) GROUP BY ALL
"""
