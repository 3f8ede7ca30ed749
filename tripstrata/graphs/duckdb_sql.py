"""DuckDB reference SQL that defines the expected results of this package's queries in tests."""

from tripstrata.sources.duckdb_sql import DISTINCT_RECORDS

LINKED_RECORD_GROUPS = f"""
    WITH RECURSIVE links AS (
        SELECT a.record_id AS one, b.record_id AS other FROM {DISTINCT_RECORDS} a JOIN {DISTINCT_RECORDS} b USING (trip_id)
        UNION SELECT a.record_id, b.record_id FROM {DISTINCT_RECORDS} a JOIN {DISTINCT_RECORDS} b USING (cab_id, pickup_at)
    ), reached(record_id, other) AS (
        SELECT record_id, record_id FROM trips
        UNION SELECT record_id, links.other FROM reached JOIN links ON links.one = reached.other
    )
    SELECT record_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_records,
           count(DISTINCT trip_id) OVER (PARTITION BY group_id) AS group_trip_ids
    FROM {DISTINCT_RECORDS} JOIN (SELECT record_id, min(other) AS group_id FROM reached GROUP BY ALL) USING (record_id)
"""
