"""DuckDB reference SQL that gives the tests the expected results of this package's queries."""

from tripstrata.schema import FEEDBACK_TYPES, TRIP_FILE_TYPES
from tripstrata.sources.duckdb_sql import (
    PICKUP_MONTH_EXPR,
    IS_LATEST_TRIP_RECORD,
    FARE_PER_MILE_EXPR,
    DISTINCT_RECORDS,
    RIDES,
    SILVER,
    build_columns_by_name_sql,
    build_daily_revenue_sql,
    build_csv_ctes,
    seconds,
)

_DEDUPLICATED_TRIPS = f"(SELECT * FROM {DISTINCT_RECORDS} QUALIFY trip_id IS NULL OR {IS_LATEST_TRIP_RECORD})"

GOLD_DAILY_REVENUE = build_daily_revenue_sql(_DEDUPLICATED_TRIPS)

GOLD_INCREMENTAL_REFRESH = GOLD_DAILY_REVENUE

GOLD_STAR_SCHEMA = f"""
    WITH members AS (
        SELECT row_number() OVER (ORDER BY zone_id NULLS FIRST) AS zone_key, zone_id, zone_name, district
        FROM (SELECT zone_id FROM zones UNION SELECT unnest([pickup_zone_id, dropoff_zone_id, NULL]) FROM trips)
        LEFT JOIN zones USING (zone_id)
    )
    SELECT record_id, trip_id, coalesce(strftime(pickup_at, '%Y%m%d')::BIGINT, 0) AS pickup_date_key,
           coalesce(strftime(dropoff_at, '%Y%m%d')::BIGINT, 0) AS dropoff_date_key,
           a.zone_key AS pickup_zone_key, b.zone_key AS dropoff_zone_key, pickup_at::DATE AS pickup_date,
           isodow(pickup_at)::INTEGER AS pickup_weekday, dropoff_at::DATE AS dropoff_date,
           pickup_zone_id, a.zone_name AS pickup_zone_name, a.district AS pickup_district,
           dropoff_zone_id, b.zone_name AS dropoff_zone_name, b.district AS dropoff_district,
           total_amount, {FARE_PER_MILE_EXPR} AS fare_per_mile
    FROM {_DEDUPLICATED_TRIPS}
    JOIN members a ON a.zone_id IS NOT DISTINCT FROM pickup_zone_id
    JOIN members b ON b.zone_id IS NOT DISTINCT FROM dropoff_zone_id
"""

REVENUE_SUBTOTALS = f"""
    SELECT grouping(pickup_month, vendor_id, payment_type)::INTEGER AS total_level, pickup_month, vendor_id,
           payment_type, count(*) AS row_count, count(DISTINCT cab_id) AS cabs, sum(total_amount) AS revenue,
           avg({FARE_PER_MILE_EXPR}) AS mean_fare_per_mile
    FROM (SELECT *, {PICKUP_MONTH_EXPR} AS pickup_month FROM trips)
    GROUP BY CUBE (pickup_month, vendor_id, payment_type) HAVING count(*) > 0
"""

PAYMENT_MIX_BY_DISTRICT = f"""
    SELECT district, {PICKUP_MONTH_EXPR} AS pickup_month,
           count(*) FILTER (payment_type = 1) AS card_rows, count(*) FILTER (payment_type = 2) AS cash_rows,
           count(*) FILTER (payment_type = 3) AS no_charge_rows, count(*) FILTER (payment_type = 4) AS disputed_rows,
           count(*) FILTER ((payment_type BETWEEN 1 AND 4) IS NOT TRUE) AS other_rows,
           sum(tip_amount) FILTER (payment_type = 1 AND fare_amount > 0)
               / sum(fare_amount) FILTER (payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL)
               AS card_tip_rate
    FROM trips LEFT JOIN zones ON zone_id = pickup_zone_id GROUP BY ALL
"""

ZONE_REVENUE_TREND = """
    WITH daily AS (
        SELECT pickup_zone_id, pickup_at::DATE AS pickup_date, sum(total_amount) AS revenue
        FROM trips WHERE pickup_zone_id IS NOT NULL AND pickup_at IS NOT NULL AND isfinite(total_amount) GROUP BY ALL
    )
    SELECT d.pickup_zone_id, d.pickup_date, d.revenue,
           sum(e.revenue) FILTER (d.pickup_date - e.pickup_date < 7) AS revenue_7_days,
           sum(e.revenue) FILTER (e.pickup_date >= date_trunc('month', d.pickup_date)) AS revenue_month_to_date,
           sum(e.revenue) FILTER (d.pickup_date - e.pickup_date = 7) AS revenue_week_before
    FROM daily d JOIN daily e ON e.pickup_zone_id = d.pickup_zone_id AND e.pickup_date <= d.pickup_date
    GROUP BY ALL
"""

FARE_PER_MILE_BY_DISTANCE = f"""
    WITH banded AS (
        SELECT *, trip_distance AS d, isfinite(fare_amount) AND isfinite(d) AND d > 0 AS rated,
               CASE WHEN isfinite(d) IS NOT TRUE THEN 'unknown' WHEN d <= 0 THEN 'not_positive' WHEN d <= 1 THEN '0-1'
                    WHEN d <= 2 THEN '1-2' WHEN d <= 5 THEN '2-5' WHEN d <= 10 THEN '5-10'
                    WHEN d <= 20 THEN '10-20' ELSE 'over_20' END AS distance_band
        FROM {SILVER}
    )
    SELECT distance_band, count(*) AS row_count, count(*) / (SELECT count(*) FROM trips) AS row_share,
           count(*) FILTER (rated) AS rated_rows, avg(fare_per_mile) FILTER (rated) AS mean_fare_per_mile,
           stddev_samp(fare_per_mile) FILTER (rated) AS stddev_fare_per_mile,
           sum(fare_amount) FILTER (rated) / sum(d) FILTER (rated) AS pooled_fare_per_mile
    FROM banded GROUP BY distance_band
"""

FARE_PER_MILE_PERCENTILES = f"""
    SELECT pickup_zone_id, count(*) AS rated_rows, quantile_cont(fare_per_mile, 0.25) AS p25,
           quantile_cont(fare_per_mile, 0.5) AS p50, quantile_cont(fare_per_mile, 0.75) AS p75,
           quantile_cont(fare_per_mile, 0.99) AS p99
    FROM {SILVER} WHERE isfinite(fare_per_mile) GROUP BY ALL
"""

FARE_PER_MILE_OUTLIERS = f"""
    WITH rated AS (
        SELECT record_id, pickup_zone_id, dropoff_zone_id, {FARE_PER_MILE_EXPR} AS fare_per_mile
        FROM {DISTINCT_RECORDS} WHERE isfinite({FARE_PER_MILE_EXPR})
    ), fences AS (
        SELECT pickup_zone_id, dropoff_zone_id, sorted[ceil(n / 4)::BIGINT] AS q1,
               sorted[ceil(3 * n / 4)::BIGINT] AS q3, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
        FROM (SELECT pickup_zone_id, dropoff_zone_id, count(*) AS n, list_sort(list(fare_per_mile)) AS sorted
              FROM rated GROUP BY ALL HAVING n >= 8)
    )
    SELECT rated.*, low_fence, high_fence FROM rated JOIN fences USING (pickup_zone_id, dropoff_zone_id)
    WHERE fare_per_mile < low_fence OR fare_per_mile > high_fence
"""

WEEKLY_DEMAND_GRID = f"""
    WITH timed AS (
        SELECT *, {seconds("pickup_at", "dropoff_at")} / 3600 AS hours,
               trip_distance > 0 AND trip_distance <= 100 AND hours > 0 AND hours <= 3 AS plausible
        FROM trips
    )
    SELECT weekday, hour_of_day, count(record_id) AS row_count,
           avg(passenger_count) FILTER (passenger_count > 0) AS mean_passengers,
           sum(trip_distance) FILTER (plausible) / sum(hours) FILTER (plausible) AS miles_per_hour
    FROM (SELECT (range // 24 + 1)::INTEGER AS weekday, (range % 24)::INTEGER AS hour_of_day FROM range(168))
    LEFT JOIN timed ON isodow(pickup_at) = weekday AND hour(pickup_at) = hour_of_day
    GROUP BY ALL
"""

TOP_ROUTES = """
    WITH routes AS (
        SELECT pickup_zone_id, dropoff_zone_id, count(*) AS row_count, avg(fare_amount) AS mean_fare
        FROM trips WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY ALL
    )
    SELECT pickup_zone_id,
           (row_number() OVER (PARTITION BY pickup_zone_id ORDER BY row_count DESC, dropoff_zone_id))::INTEGER AS place,
           dropoff_zone_id, a.zone_name AS pickup_zone_name, b.zone_name AS dropoff_zone_name, row_count,
           row_count / sum(row_count) OVER (PARTITION BY pickup_zone_id) AS row_share, mean_fare
    FROM routes LEFT JOIN zones a ON a.zone_id = pickup_zone_id LEFT JOIN zones b ON b.zone_id = dropoff_zone_id
    QUALIFY place <= 3
"""

ZONE_FLOW_BALANCE = f"""
    WITH ends AS (
        SELECT pickup_zone_id AS zone_id, date_trunc('hour', pickup_at) AS hour_start, -1 AS cabs FROM {DISTINCT_RECORDS}
        UNION ALL SELECT dropoff_zone_id, date_trunc('hour', dropoff_at), 1 FROM {DISTINCT_RECORDS}
    )
    SELECT *, (sum(net_inflow) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS net_inflow_today
    FROM (SELECT zone_id, hour_start, count(*) FILTER (cabs < 0) AS pickups, count(*) FILTER (cabs > 0) AS dropoffs,
                 sum(cabs)::BIGINT AS net_inflow
          FROM ends WHERE zone_id IS NOT NULL AND hour_start IS NOT NULL GROUP BY ALL)
"""

PEAK_TRIPS_UNDER_WAY = f"""
    WITH events AS (
        SELECT pickup_at AS instant, 1 AS change FROM {RIDES} UNION ALL SELECT dropoff_at, -1 FROM {RIDES}
    )
    SELECT instant::DATE AS pickup_date, count(*) AS trips_started, max(under_way)::BIGINT AS peak_trips,
           first(instant ORDER BY under_way DESC, instant) AS peak_at
    FROM (SELECT *, sum(change) OVER (ORDER BY instant) AS under_way FROM events) WHERE change = 1 GROUP BY ALL
"""

CAB_SHIFTS = f"""
    WITH marked AS (
        SELECT *, coalesce(pickup_at > max(dropoff_at) OVER earlier + INTERVAL 2 HOUR, true) AS starts_shift
        FROM {RIDES} WHERE cab_id IS NOT NULL
        WINDOW earlier AS (
            PARTITION BY cab_id ORDER BY pickup_at, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT cab_id, shift_no, min(pickup_at) AS shift_start, max(dropoff_at) AS shift_end, count(*) AS trip_count,
           sum({seconds("pickup_at", "dropoff_at")}) AS hired_seconds, sum(total_amount) AS revenue
    FROM (SELECT *, (count_if(starts_shift) OVER (PARTITION BY cab_id ORDER BY pickup_at, trip_id))::INTEGER AS shift_no
          FROM marked)
    GROUP BY ALL
"""

WAIT_FOR_NEXT_FARE = f"""
    WITH followed AS (
        SELECT *, {seconds("dropoff_at", "lead(pickup_at) OVER in_order")} AS wait,
               lead(pickup_zone_id) OVER in_order AS next_zone_id
        FROM {RIDES} WHERE cab_id IS NOT NULL WINDOW in_order AS (PARTITION BY cab_id ORDER BY pickup_at, trip_id)
    )
    SELECT dropoff_zone_id, (hour(dropoff_at) // 6 * 6)::INTEGER AS from_hour, count(*) AS dropoffs,
           count(*) FILTER (wait BETWEEN 0 AND 7200) AS rehired,
           count(*) FILTER (wait BETWEEN 0 AND 7200 AND next_zone_id = dropoff_zone_id) AS rehired_in_zone,
           avg(wait) FILTER (wait BETWEEN 0 AND 7200) AS mean_wait_seconds
    FROM followed GROUP BY ALL
"""

RIDER_RATING_REPORT = f"""
    SELECT vendor_id, rating, count(*) AS comments, count(*) FILTER (wants_reply) AS replies_wanted,
           avg(fare) AS mean_fare, avg(tip) AS mean_tip, avg(minutes) AS mean_minutes
    FROM (
        {build_csv_ctes("feedback", spanning_lines=True)}
        SELECT DISTINCT feedback_id, trip_id, rating, wants_reply
        FROM (SELECT {build_columns_by_name_sql(FEEDBACK_TYPES)} FROM records)
    ) LEFT JOIN (
        {build_csv_ctes("inbox", "fleets")}
        SELECT trip_id, min(vendor_id) AS vendor_id, avg(fare_amount) AS fare, avg(tip_amount) AS tip,
               avg(epoch(dropoff_at - pickup_at) / 60) FILTER (epoch(dropoff_at - pickup_at) BETWEEN 1 AND 10800)
                   AS minutes
        FROM (SELECT {build_columns_by_name_sql(TRIP_FILE_TYPES)} FROM records) GROUP BY trip_id
    ) USING (trip_id)
    GROUP BY ALL
"""
