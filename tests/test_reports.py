"""Test reports and monitors on small inputs against hand-calculated values. All input files are synthetic."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    NOON,
    after_noon,
    assert_same_rows,
    collect_sorted_rows,
    make_trip,
)
from tripstrata.catalog import discover_queries
from tripstrata.schema import TRIP_RECORD_TYPES

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MONDAY = NOON.date()
ZONES = [
    (1, "Docks", "South", [(10, 0), (12, 0), (12, 2), (10, 2)]),
    (2, "Docks", None, None),
]


@pytest.fixture
def check(spark, tmp_path):
    """Assert a query's result for the given trips, tariffs and files. Files are {path: (arrival day, text)}."""

    def assert_query_result(
        query_name, expected, trips=(), files=None, tariffs=(), where="true"
    ):
        numbered_files = list(enumerate((files or {}).items(), start=1))
        tables = {
            "trips": [[row[name] for name in TRIP_RECORD_TYPES] for row in trips],
            "zones": ZONES,
            "tariffs": tariffs,
            "landing_files": [
                (file_id, *path.split("/"), after_noon(days=day))
                for file_id, (path, (day, _)) in numbered_files
            ],
            "landing_lines": [
                (file_id, *line)
                for file_id, (_, (_, text)) in numbered_files
                for line in enumerate(text.splitlines())
            ],
        }
        for name, rows in tables.items():
            pq.write_table(
                awkward.build_arrow_table(name, rows),
                tmp_path / f"{name}.parquet",
                write_statistics=False,
            )
        assert_same_rows(
            collect_sorted_rows(
                discover_queries()[query_name](spark, str(tmp_path)).where(where)
            ),
            expected,
        )

    return assert_query_result


def make_route_trip(record_id, origin, destination, **overrides):
    return make_trip(
        record_id, pickup_zone_id=origin, dropoff_zone_id=destination, **overrides
    )


def make_timed_trip(record_id, start_minute, end_minute, **overrides):
    return make_trip(
        record_id,
        pickup_at=after_noon(minutes=start_minute),
        dropoff_at=after_noon(minutes=end_minute),
        **overrides,
    )


def test_subtotals_are_distinguished_from_null_grouping_keys(check):
    trips = [
        *[make_trip(1, vendor_id=7)] * 2,
        make_trip(2, cab_id=None, trip_distance=0.0, total_amount=-4.0),
    ]
    per_vendor = [(None, None, 1, 0, -4.0, None), (7, None, 2, 1, 24.0, 5.0)]
    expected = [
        (grouping_id, None if grouping_id & 4 else JANUARY, *values)
        for grouping_id in range(8)
        for values in (
            [(None, None, 3, 1, 20.0, 5.0)] if grouping_id & 2 else per_vendor
        )
    ]
    check("revenue_subtotals", expected, trips)


def test_tip_rate_uses_positive_card_fares_with_non_null_tip(check):
    card_payments = [(10.0, 3.0), (30.0, 1.0), (50.0, None), (0.0, 9.0)]
    trips = [
        make_route_trip(n, 1, 1, payment_type=1, fare_amount=fare, tip_amount=tip)
        for n, (fare, tip) in enumerate(card_payments)
    ]
    trips += [
        make_route_trip(5, 2, 1, payment_type=2, tip_amount=1.0),
        make_route_trip(6, 99, 1, payment_type=4),
        make_route_trip(7, None, 1),
    ]
    expected = [
        (None, JANUARY, 0, 1, 0, 1, 1, None),
        ("South", JANUARY, 4, 0, 0, 0, 0, 0.1),
    ]
    check("payment_mix_by_district", expected, trips)


def test_revenue_trend_window_spans_calendar_days_not_rows(check):
    totals = [(10, 1.0), (11, 2.0), (17, 4.0), (17, math.inf), (25, 8.0)]
    trips = [
        make_route_trip(n, 1, 1, pickup_at=after_noon(days=day), total_amount=total)
        for n, (day, total) in enumerate(totals)
    ]
    expected = [
        (1, date(2024, 1, 25), 1.0, 1.0, 1.0, None),
        (1, date(2024, 1, 26), 2.0, 3.0, 3.0, None),
        (1, date(2024, 2, 1), 4.0, 6.0, 4.0, 1.0),
        (1, date(2024, 2, 9), 8.0, 8.0, 12.0, None),
    ]
    check("zone_revenue_trend", expected, trips)


def test_distance_band_upper_bound_is_inclusive(check):
    trips = [
        make_trip(n, trip_distance=miles)
        for n, miles in enumerate([0.0, 0.5, 1.0, 1.25, 20.0, 25.0, None, math.nan])
    ]
    expected = [
        ("0-1", 2, 0.25, 2, 15.0, math.sqrt(50), 20 / 1.5),
        ("1-2", 1, 0.125, 1, 8.0, None, 8.0),
        ("10-20", 1, 0.125, 1, 0.5, None, 0.5),
        ("not_positive", 1, 0.125, 0, None, None, None),
        ("over_20", 1, 0.125, 1, 0.4, None, 0.4),
        ("unknown", 2, 0.25, 0, None, None, None),
    ]
    check("fare_per_mile_by_distance", expected, trips)


def test_percentiles_interpolate_and_count_duplicate_values(check):
    trips = [
        make_route_trip(n, 1, 1, fare_amount=fare)
        for n, fare in enumerate([-4.0, 4.0, 4.0, 24.0, None])
    ] + [make_trip(9)]
    check(
        "fare_per_mile_percentiles",
        [(None, 1, 5.0, 5.0, 5.0, 5.0), (1, 4, 1.0, 2.0, 4.5, 11.7)],
        trips,
    )


def test_outliers_exclude_boundary_values_and_routes_below_min_records(check):
    ratios = [-2.5, 4, 4, 5, 5, 6, 12, 12.5]
    trips = [
        make_route_trip(n, 1, 2, fare_amount=2.0 * ratio)
        for n, ratio in enumerate(ratios)
    ]
    trips += [
        make_route_trip(10 + n, 2, 1, fare_amount=900.0 if n == 0 else 10.0)
        for n in (0, 1, 2, 3, 4, 5, 6, 6)
    ]
    check(
        "fare_per_mile_outliers",
        [(0, 1, 2, -2.5, -2.0, 12.0), (7, 1, 2, 12.5, -2.0, 12.0)],
        trips,
    )


def test_demand_grid_computes_speed_from_plausible_trips_only(check):
    trips = [
        make_timed_trip(1, 59, 239, trip_distance=100.0, passenger_count=1),
        make_timed_trip(2, 0, 60, trip_distance=20.0, passenger_count=4),
        make_timed_trip(3, 0, 180.5, passenger_count=0),
        make_timed_trip(4, 0, 0),
    ]
    expected = [(1, 12, 4, 2.5, 30.0), (1, 13, 0, None, None)]
    check(
        "weekly_demand_grid",
        expected,
        trips,
        where="row_count > 0 OR (weekday = 1 AND hour_of_day = 13)",
    )


def test_top_routes_break_ties_by_destination_id(check):
    trips = [
        make_route_trip(n, 1, destination)
        for n, destination in enumerate([9, 9, 5, 2, None])
    ] + [make_route_trip(7, 1, 1, fare_amount=None)]
    expected = [
        (1, 1, 9, "Docks", None, 2, 0.4, 10.0),
        (1, 2, 1, "Docks", "Docks", 1, 0.2, None),
        (1, 3, 2, "Docks", "Docks", 1, 0.2, 10.0),
    ]
    check("top_routes", expected, trips)


def test_flow_balance_resets_at_midnight(check):
    trips = [
        *[make_route_trip(1, 1, None)] * 2,
        make_timed_trip(2, 719, 720, pickup_zone_id=1, dropoff_zone_id=1),
    ]
    expected = [
        (1, NOON, 1, 0, -1, -1),
        (1, after_noon(hours=11), 1, 0, -1, -2),
        (1, after_noon(hours=12), 0, 1, 1, 1),
    ]
    check("zone_flow_balance", expected, trips)


def test_concurrent_trips_end_at_dropoff_and_carry_over_to_later_days(check):
    trips = [
        make_timed_trip(1, 0, 10),
        make_timed_trip(2, 10, 2000),
        make_timed_trip(3, 20, 30),
        make_timed_trip(4, 30, 40),
        make_timed_trip(5, 1440, 1441),
    ]
    trips += [
        make_timed_trip(6, 20, 30, fare_amount=-10.0),
        make_timed_trip(0, 20, 30, trip_id=1),
    ]
    expected = [
        (MONDAY, 4, 2, after_noon(minutes=20)),
        (date(2024, 1, 16), 1, 2, after_noon(days=1)),
    ]
    check("peak_trips_under_way", expected, trips)


def test_gap_of_exactly_two_hours_does_not_end_shift(check):
    trips = [
        make_timed_trip(1, 0, 100),
        make_timed_trip(2, 10, 20),
        make_timed_trip(3, 220, 230),
        make_timed_trip(4, 350.5, 360, total_amount=None),
    ]
    expected = [
        (1, 1, NOON, after_noon(minutes=230), 3, 7200.0, 36.0),
        (1, 2, after_noon(minutes=350.5), after_noon(minutes=360), 1, 570.0, None),
    ]
    check("cab_shifts", expected, trips)


def test_next_fare_is_matched_within_same_shift_only(check):
    trip_specs = [(0, 10, 1), (10, 20, 1), (140, 150, 2), (145, 155, 1), (276, 360, 1)]
    trips = [
        make_timed_trip(n, start, end, pickup_zone_id=zone, dropoff_zone_id=1)
        for n, (start, end, zone) in enumerate(trip_specs)
    ]
    check(
        "wait_for_next_fare", [(1, 12, 4, 2, 1, 3600.0), (1, 18, 1, 0, 0, None)], trips
    )


def test_rating_report_deduplicates_feedback_and_trips(check):
    files = {
        "inbox/a.csv": (
            0,
            "trip_id,vendor_id,fare_amount,tip_amount\n1,7,10,1\n1,7,20,1\n2,7,45,\n",
        ),
        "feedback/a.csv": (
            0,
            'feedback_id,trip_id,rating,wants_reply,t\n1,1,5,true,"a\n9"\n1,1,5,true\n2,2,5\n3,8,1',
        ),
    }
    check(
        "rider_rating_report",
        [(None, 1, 1, 0, None, None, None), (7, 5, 2, 1, 30.0, 1.0, None)],
        files=files,
    )


def test_later_tariff_applies_when_effective_times_are_equal(check):
    # Under tariff 2, a two-mile, ten-minute trip costs 1 + 2 * 2 + 10 * 0.5 = 10.
    tariffs = [
        (1, 1, NOON, 50.0, 0.0, 0.0),
        (2, 1, NOON, 1.0, 2.0, 0.5),
        (3, 2, NOON, 1.0, None, 0.0),
    ]
    trips = [
        make_trip(1, ratecodeid=1, fare_amount=11.0),
        *[make_trip(2, ratecodeid=1, fare_amount=11.5)] * 2,
    ]
    trips += [
        make_timed_trip(3, -1, 9, ratecodeid=1, fare_amount=99.0),
        make_trip(4, ratecodeid=2),
        make_trip(5, fare_amount=0.0),
    ]
    check("tariff_audit", [(1, 4, 2, 1, 1.5)], trips, tariffs=tariffs)


def test_total_amount_audit_tolerates_difference_under_half_a_cent(check):
    extra_charges = dict.fromkeys(awkward.EXTRA_CHARGE_COLUMNS, 0.5)
    trips = [
        make_trip(n, total_amount=total, **extra_charges)
        for n, total in enumerate([12.5, 12.504, 13.5, 12.25, None])
    ]
    check("total_amount_audit", [(None, JANUARY, 5, 1, 1, 1, 0.75)], trips)


def test_arrival_delay_hour_and_day_thresholds_are_exclusive(check):
    delays = [(" y ", -2), ("Y", 3600), ("y", 86_400), ("Y", 86_402), ("yes", 0)]
    trips = [
        make_trip(
            n,
            store_and_fwd_flag=flag,
            received_at=after_noon(minutes=10, seconds=delay),
        )
        for n, (flag, delay) in enumerate(delays)
    ]
    expected = [
        (None, None, 1, 0, 0, 0, 0.0, 0.0),
        (None, "Y", 4, 1, 2, 1, 44_100.0, 86_402.0),
    ]
    check("arrival_delay_report", expected, trips + trips[:1])


def test_pickup_day_is_complete_at_99_percent_of_records(check):
    delay_days = [-1, *[0] * 89, *[1] * 8, 7, 30]
    trips = [
        make_trip(n, received_at=after_noon(days=delay))
        for n, delay in enumerate(delay_days)
    ]
    check("pickup_day_completeness", [(MONDAY, 100, 0.9, 0.98, 0.99, 7)], trips)


def test_volume_alerts_flag_empty_day_and_accept_half_or_double_baseline(check):
    daily_counts = [2] * 7 + [1, 4, 0, 5]
    trips = [
        make_trip(day, vendor_id=7, received_at=after_noon(days=day))
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    baselines_and_statuses = [(None, None)] * 7 + [
        (2, "ok"),
        (2, "ok"),
        (2, "low"),
        (2, "high"),
    ]
    expected = [
        (7, after_noon(days=day).date(), row_count, *baselines_and_statuses[day])
        for day, row_count in enumerate(daily_counts)
    ]
    check("daily_volume_alerts", expected, trips)


def test_drift_is_measured_against_previous_calendar_month(check):
    # A fare per mile of 20 is in the top bin and 19.5 in the one below, so the two bins swap shares of 1.5/12.5 and 0.5/12.5.
    fares = [(1, 40.0), (2, 39.0), (4, 39.0)]
    trips = [
        make_trip(
            month, vendor_id=7, pickup_at=datetime(2024, month, 9), fare_amount=fare
        )
        for month, fare in fares
    ]
    expected = [
        (7, JANUARY, 1, None),
        (7, FEBRUARY, 1, 2 / 12.5 * math.log(3)),
        (7, date(2024, 4, 1), 1, None),
    ]
    check("fare_per_mile_drift", expected, trips)


def test_swapped_coordinates_and_unknown_zones_are_repaired(check):
    pickups = [
        (1, 11.0, 1.0),
        (1, 1.0, 11.0),
        (99, 11.0, 1.5),
        (None, 50.0, 50.0),
        (2, 11.0, 1.0),
    ]
    trips = [
        make_route_trip(n, zone, 1, pickup_longitude=lon, pickup_latitude=lat)
        for n, (zone, lon, lat) in enumerate(pickups)
    ]
    check(
        "pickup_position_repair",
        [(1, "swapped", 11.0, 1.0, 1), (2, "zone_filled", 11.0, 1.5, 1)],
        trips * 2,
    )


def test_header_drift_uses_earliest_header_as_baseline(check):
    headers = [
        (0, " "),
        (2, "a,b"),
        (1, '"b",a'),
        (1, "B,a"),
        (3, "\nb,a"),
        (3, "a, b,c,C"),
    ]
    expected = [
        (1, "empty", "", "", ""),
        (2, "reordered", "", "", ""),
        (3, "same", "", "", ""),
        (4, "case_only", "", "", ""),
        (5, "same", "", "", ""),
        (6, "changed", " b,c", "b", "c"),
    ]
    check(
        "header_drift_audit",
        expected,
        files={f"fleets/{n}.csv": file for n, file in enumerate(headers)},
    )


def test_duplicate_file_requires_same_records_with_same_counts(check):
    file_specs = [
        (1, "H\ny\nx\nx"),
        (0, "h\nx\nx\n\ny"),
        (2, "h\nx\ny\nY\nx "),
        (3, "h"),
        (4, "h"),
    ]
    expected = [
        (1, 3, 3, 2),
        (2, 3, 0, None),
        (3, 4, 2, None),
        (4, 0, 0, None),
        (5, 0, 0, None),
    ]
    check(
        "resent_file_report",
        expected,
        files={f"inbox/{n}.csv": file for n, file in enumerate(file_specs)},
    )


def test_schema_inference_picks_first_type_that_fits_all_values(check):
    columns = [
        ("a", "2147483647", '"-1"', "a0", "int"),
        ("A", "2147483648", "1", "A1", "bigint"),
        ("b", ".80", "12", "b", "double"),
        ("c", "2024-02-29", "", "c", "date"),
        ("d", "2024-02-29", "2024-02-29 23:59:59", "d", "timestamp"),
        ("e", "2023-02-29", "2023-02-28", "e", "string"),
        ("f", "TRUE", "false", "f", "boolean"),
        ("g", "", '""', "g", "string"),
    ]
    csv_text = "\n".join(
        ",".join(column[line] for column in columns) for line in range(3)
    )
    expected = [
        (1, ordinal, *column[3:]) for ordinal, column in enumerate(columns, start=1)
    ]
    check(
        "infer_csv_schemas",
        expected,
        files={"fleets/a.csv": (0, csv_text), "fleets/b.csv": (0, "")},
    )


def test_coverage_shows_late_and_missing_weeks(check):
    def make_file(arrival_day, *pickup_days):
        return arrival_day, "vendor_id,pickup_at\n" + "".join(
            f"7,2024-01-{pickup:02} 23:59:59\n" for pickup in pickup_days
        )

    files = {
        "inbox/a.csv": make_file(-7, 1),
        "inbox/b.csv": make_file(0, 2, 7),
        "inbox/c.csv": make_file(14, 22),
    }
    expected = [(7, JANUARY, 3, 2, 2, 7, None), (7, date(2024, 1, 22), 1, 1, 3, 0, 2)]
    check("delivery_coverage_report", expected, files=files)


def test_correction_is_compared_with_previous_version(check):
    def make_version(record_id, hours, **overrides):
        return make_trip(
            record_id, trip_id=1, received_at=after_noon(hours=hours), **overrides
        )

    trips = [
        make_version(9, 0),
        *[make_version(1, 2, total_amount=15.0)] * 2,
        make_version(2, 8, total_amount=14.0, cab_id=None),
    ]
    expected = [
        (None, "cab_id,total_amount", 1, -1.0, 6.0),
        (None, "total_amount", 1, 3.0, 2.0),
    ]
    check("correction_impact_report", expected, trips)


def test_sliding_window_includes_start_and_excludes_end(check):
    trips = [
        make_timed_trip(1, 0, 9),
        make_timed_trip(2, 45, 50, fare_amount=2.0, trip_distance=1.0),
        make_timed_trip(3, 0, 9, trip_distance=0.0),
    ]
    windows = [*[(1, 5.0)] * 3, (2, 4.0), *[(1, 2.0)] * 3]
    expected = [
        (after_noon(minutes=15 * step), None, *metrics)
        for step, metrics in enumerate(windows, start=-3)
    ]
    check("stream_sliding_fare_per_mile", expected, trips)
