"""DuckDB reference SQL that the tests use to compute the expected results of this package's queries."""

from tripstrata.schema import TRIP_RECORD_TYPES
from tripstrata.sources.duckdb_sql import (
    PICKUP_MONTH_EXPR,
    FARE_PER_MILE_EXPR,
    DISTINCT_RECORDS,
    RIDES,
    SILVER,
    seconds,
)

SILVER_QUALITY_SPLIT = f"""
    SELECT record_id,
           CASE WHEN pickup_at IS NULL OR dropoff_at IS NULL
                     OR (isfinite(trip_distance) AND isfinite(fare_amount)) IS NOT TRUE THEN 'missing_value'
                WHEN dropoff_at <= pickup_at THEN 'bad_time'
                WHEN trip_distance <= 0 THEN 'bad_distance'
                WHEN fare_amount < 0 THEN 'negative_fare' ELSE 'valid' END AS verdict,
           if(verdict = 'valid', {FARE_PER_MILE_EXPR}, NULL) AS fare_per_mile
    FROM trips
"""


def _build_profile_sql(name: str, data_type: str) -> str:
    is_numeric = data_type in ("int", "bigint", "double")
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
               count(DISTINCT v) AS distinct_count, min(n) FILTER (isfinite(n)) AS min_number,
               max(n) FILTER (isfinite(n)) AS max_number, avg(n) FILTER (isfinite(n)) AS mean_number,
               if({is_numeric}, count(*) FILTER (n = 0), NULL) AS zero_count,
               if({is_numeric}, count(*) FILTER (n < 0), NULL) AS negative_count, min(t) AS min_time, max(t) AS max_time
        FROM (SELECT {name} AS v, {name if is_numeric else "NULL"}::DOUBLE AS n,
                     {name if data_type == "timestamp_ntz" else "NULL"}::TIMESTAMP AS t FROM trips)
    """


COLUMN_PROFILE = " UNION ALL ".join(
    _build_profile_sql(name, data_type) for name, data_type in TRIP_RECORD_TYPES.items()
)

ARRIVAL_DELAY_REPORT = f"""
    SELECT vendor_id, if(flag IN ('Y', 'N'), flag, NULL) AS forward_flag, count(*) AS records,
           count(*) FILTER (delay < 0) AS early_records, count(*) FILTER (delay > 3600) AS over_hour_records,
           count(*) FILTER (delay > 86400) AS over_day_records, avg(delay) AS mean_delay_seconds,
           max(delay) AS max_delay_seconds
    FROM (SELECT vendor_id, upper(trim(store_and_fwd_flag, ' ')) AS flag,
                 {seconds("dropoff_at", "received_at")} AS delay
          FROM {DISTINCT_RECORDS} WHERE dropoff_at IS NOT NULL)
    GROUP BY ALL
"""

PICKUP_DAY_COMPLETENESS = f"""
    SELECT pickup_date, count(*) AS records, avg((wait <= 0)::INTEGER) AS share_after_0_days,
           avg((wait <= 1)::INTEGER) AS share_after_1_days, avg((wait <= 7)::INTEGER) AS share_after_7_days,
           greatest(list(wait ORDER BY wait)[(count(*) * 99 + 99) // 100], 0)::INTEGER AS settled_after_days
    FROM (SELECT pickup_at::DATE AS pickup_date, received_at::DATE - pickup_date AS wait FROM {DISTINCT_RECORDS})
    WHERE pickup_date IS NOT NULL GROUP BY pickup_date
"""

DAILY_VOLUME_ALERTS = """
    WITH calendar AS (
        SELECT vendor_id, unnest((
            SELECT generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY) FROM trips
        ))::DATE AS received_date
        FROM (SELECT DISTINCT vendor_id FROM trips WHERE vendor_id IS NOT NULL)
    ), counts AS (
        SELECT calendar.vendor_id, received_date, count(record_id) AS row_count
        FROM calendar LEFT JOIN trips ON trips.vendor_id = calendar.vendor_id AND received_at::DATE = received_date
        GROUP BY ALL
    )
    SELECT *, CASE WHEN baseline IS NULL THEN NULL WHEN row_count < baseline / 2 THEN 'low'
                   WHEN row_count > baseline * 2 THEN 'high' ELSE 'ok' END AS alert
    FROM (SELECT *, if(count(*) OVER before = 7, median(row_count) OVER before, NULL)::BIGINT AS baseline FROM counts
          WINDOW before AS (PARTITION BY vendor_id ORDER BY received_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
"""

FARE_PER_MILE_DRIFT = f"""
    WITH binned AS (
        SELECT vendor_id, {PICKUP_MONTH_EXPR} AS pickup_month,
               CASE WHEN isfinite({FARE_PER_MILE_EXPR}) IS NOT TRUE THEN -2 WHEN {FARE_PER_MILE_EXPR} < 0 THEN -1
                    WHEN {FARE_PER_MILE_EXPR} >= 20 THEN 20 ELSE floor({FARE_PER_MILE_EXPR}) END AS bin
        FROM trips WHERE vendor_id IS NOT NULL AND pickup_at IS NOT NULL
    ), shares AS (
        SELECT vendor_id, pickup_month, bin, row_count, (coalesce(bin_rows, 0) + 0.5) / (row_count + 11.5) AS share
        FROM (SELECT vendor_id, pickup_month, count(*) AS row_count, unnest(range(-2, 21)) AS bin
              FROM binned GROUP BY vendor_id, pickup_month)
        LEFT JOIN (SELECT *, count(*) AS bin_rows FROM binned GROUP BY ALL) USING (vendor_id, pickup_month, bin)
    )
    SELECT p.vendor_id, p.pickup_month, p.row_count, sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
    FROM shares p LEFT JOIN shares q
        ON q.vendor_id = p.vendor_id AND q.bin = p.bin AND q.pickup_month + INTERVAL 1 MONTH = p.pickup_month
    GROUP BY ALL
"""

OVERLAPPING_TRIPS = f"""
    SELECT a.trip_id AS first_trip_id, b.trip_id AS second_trip_id, a.cab_id,
           {seconds("greatest(a.pickup_at, b.pickup_at)", "least(a.dropoff_at, b.dropoff_at)")} AS overlap_seconds
    FROM {RIDES} a JOIN {RIDES} b
        ON a.cab_id = b.cab_id AND a.trip_id < b.trip_id AND a.pickup_at < b.dropoff_at AND b.pickup_at < a.dropoff_at
"""

TARIFF_AUDIT = f"""
    WITH priced AS (
        SELECT cab_id,
               fare_amount - (base_fare + per_mile * trip_distance
                              + per_minute * ({seconds("pickup_at", "dropoff_at")} / 60)) AS excess
        FROM {DISTINCT_RECORDS} r LEFT JOIN tariffs t ON t.ratecodeid = r.ratecodeid AND valid_from <= pickup_at
        WHERE isfinite(fare_amount) AND fare_amount > 0 AND isfinite(trip_distance) AND trip_distance > 0
          AND dropoff_at > pickup_at
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, tariff_id DESC) = 1
    )
    SELECT cab_id, count(*) AS records, count(*) - count(excess) AS unpriced_records,
           count(*) FILTER (excess > 1.0001) AS overcharged_records,
           coalesce(sum(excess) FILTER (excess > 1.0001), 0) AS excess_total
    FROM priced GROUP BY cab_id
"""

TOTAL_AMOUNT_AUDIT = f"""
    SELECT vendor_id, {PICKUP_MONTH_EXPR} AS pickup_month, count(*) AS records,
           count(*) FILTER (isfinite(gap) IS NOT TRUE) AS unchecked_records,
           count(*) FILTER (isfinite(gap) AND gap > 0.005) AS over_records,
           count(*) FILTER (isfinite(gap) AND gap < -0.005) AS under_records,
           coalesce(sum(gap) FILTER (isfinite(gap) AND abs(gap) > 0.005), 0) AS net_gap
    FROM (SELECT *, total_amount - (fare_amount + extra + tax_amount + tip_amount + tolls_amount + surcharge) AS gap
          FROM {DISTINCT_RECORDS})
    GROUP BY ALL
"""

REFUND_MATCHING = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY cab_id, pickup_at, total_amount ORDER BY received_at, record_id) AS n
        FROM {DISTINCT_RECORDS}
    )
    SELECT r.record_id AS refund_record_id, r.cab_id, r.total_amount AS refund_amount,
           c.record_id AS charge_record_id, {seconds("c.received_at", "r.received_at")} AS wait_seconds
    FROM numbered r LEFT JOIN numbered c
        ON c.cab_id = r.cab_id AND c.pickup_at = r.pickup_at AND c.total_amount = -r.total_amount AND c.n = r.n
    WHERE r.total_amount < 0
"""

# Defines the ``pickups`` and ``located`` CTEs. ``located`` maps each pickup position to its zone, both as reported
# and with longitude and latitude swapped.
_LOCATED_PICKUPS_CTE = """
    WITH pickups AS (
        SELECT record_id, pickup_zone_id, pickup_longitude AS x, pickup_latitude AS y,
               coalesce(isfinite(x) AND isfinite(y) AND (x != 0 OR y != 0), false) AS has_position
        FROM trips
    ), edges AS (
        SELECT zone_id, outline[i].lon AS x1, outline[i].lat AS y1,
               outline[i % len(outline) + 1].lon AS x2, outline[i % len(outline) + 1].lat AS y2
        FROM (SELECT *, generate_subscripts(outline, 1) AS i FROM zones
              WHERE len(outline) >= 3 AND len([c FOR c IN outline IF c.lon + c.lat IS NULL]) = 0)
    ), containing AS (
        SELECT x, y, zone_id
        FROM (SELECT x, y FROM pickups WHERE has_position UNION SELECT y, x FROM pickups WHERE has_position)
        JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY ALL
        HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
            OR count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
    ), located AS (
        SELECT x, y, min(zone_id) AS located_zone_id FROM containing GROUP BY ALL
    )
"""

PICKUP_ZONE_AUDIT = f"""
    {_LOCATED_PICKUPS_CTE}
    SELECT pickup_zone_id, located_zone_id,
           CASE WHEN NOT has_position THEN 'no_position' WHEN located_zone_id IS NULL THEN 'outside'
                WHEN pickup_zone_id IS NULL THEN 'unreported'
                WHEN pickup_zone_id = located_zone_id THEN 'agrees' ELSE 'differs' END AS status,
           count(*) AS row_count
    FROM pickups LEFT JOIN located USING (x, y)
    GROUP BY ALL
"""

PICKUP_POSITION_REPAIR = f"""
    {_LOCATED_PICKUPS_CTE}
    SELECT record_id, 'zone_filled' AS repair, x AS pickup_longitude, y AS pickup_latitude,
           located_zone_id AS pickup_zone_id
    FROM pickups JOIN located USING (x, y) ANTI JOIN zones ON zone_id = pickups.pickup_zone_id
    UNION
    SELECT record_id, 'swapped', mirror.*
    FROM (SELECT * FROM pickups ANTI JOIN located USING (x, y)) lost
    JOIN located mirror ON mirror.x = lost.y AND mirror.y = lost.x
"""

RECONCILE_LAYER_COLUMNS = f"""
    SELECT replace(column_name, 'fare_per_mile', 'Fare per mile') AS column_name,
           CASE WHEN silver_values IS NULL THEN 'dropped' WHEN bronze_values IS NULL THEN 'added' ELSE 'same' END
               AS status,
           bronze_values, silver_values
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM trips) ON * INTO NAME column_name VALUE bronze_values)
    FULL JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {SILVER}) ON * INTO NAME column_name VALUE silver_values)
    USING (column_name)
"""
