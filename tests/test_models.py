"""Tests for model accuracy on held-out trips and model behaviour on edge-case input."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    after_noon,
    collect_sorted_rows,
    run_duckdb,
    make_trip,
    make_trips_df,
)
from tripstrata.models import distance, duration, fare, queries, tips
from tripstrata.models.demand import forecast_pickups
from tripstrata.models.stands import propose_stands
from tripstrata.models.training import save_model
from tripstrata.models.unusual import score_trips
from tripstrata.operators.frames import create_local_df
from tripstrata.plans.bronze import write_bronze
from tripstrata.sources.tables import read_trips

CUTOFF = queries.SCORING_START_DATE


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def records(tables):
    sql = "SELECT DISTINCT *, epoch(dropoff_at - pickup_at) AS seconds FROM trips"
    return run_duckdb(sql, tables).to_pandas().set_index("record_id").sort_index()


def validate_and_index_scores(scores_df, expected):
    """Return the scores as a pandas DataFrame indexed by record_id, asserting that the index matches ``expected``."""
    scores_pdf = scores_df.toArrow().to_pandas().set_index("record_id").sort_index()
    assert scores_pdf.index.equals(expected.index)
    return scores_pdf


def mae_relative_to_baseline(actual, predicted, train_labels):
    return (actual - predicted).abs().mean() / (
        actual - train_labels.median()
    ).abs().mean()


def test_fare_model_beats_median_baseline(spark, tables, records):
    valid = records.query(
        "0 < fare_amount <= 300 and 0 < trip_distance <= 100 and 0 < seconds <= 10800"
    )
    train = valid[valid.pickup_at < CUTOFF]
    holdout = valid[valid.pickup_at >= CUTOFF]
    result = validate_and_index_scores(queries.fare_model(spark, tables), holdout)
    assert (
        mae_relative_to_baseline(
            holdout.fare_amount, result.predicted_fare, train.fare_amount
        )
        < 0.15
    )


def test_duration_model_beats_median_baseline_with_calibrated_upper_bound(
    spark, tables, records
):
    valid = records.query("0 < trip_distance <= 100 and 0 < seconds <= 10800")
    train = valid[valid.pickup_at < CUTOFF]
    holdout = valid[valid.pickup_at >= CUTOFF]
    result = validate_and_index_scores(
        queries.trip_duration_model(spark, tables), holdout
    )
    assert (
        mae_relative_to_baseline(
            holdout.seconds, result.predicted_seconds, train.seconds
        )
        < 0.45
    )
    assert (holdout.seconds <= result.upper_seconds).mean() == pytest.approx(
        0.9, abs=0.03
    )
    assert (result.predicted_seconds <= result.upper_seconds).all()


def test_distance_imputation_beats_median_baseline(spark, tables, records):
    timed_trips = records[records.pickup_at.notna()]
    has_valid_distance = timed_trips.eval("0 < trip_distance <= 100")
    is_training = has_valid_distance & (timed_trips.pickup_at < CUTOFF)
    result = validate_and_index_scores(
        queries.distance_imputation(spark, tables), timed_trips[~is_training]
    )
    assert (result.row_kind == "holdout").equals(has_valid_distance[~is_training])
    holdout = result[result.row_kind == "holdout"]
    train_labels = timed_trips.trip_distance[is_training]
    assert (
        mae_relative_to_baseline(
            holdout.trip_distance, holdout.estimated_distance, train_labels
        )
        < 0.25
    )


def test_tip_model_auc_and_calibration(spark, tables, records):
    holdout = records.query(
        "payment_type == 1 and fare_amount > 0 and tip_amount.notna() and pickup_at >= @CUTOFF"
    )
    result = validate_and_index_scores(queries.tip_model(spark, tables), holdout)
    tipped_probs, untipped_probs = (
        result.tip_probability[result.tipped == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(tipped_probs[:, None] - untipped_probs).mean() + 1) / 2 > 0.7
    assert result.tip_probability.mean() == pytest.approx(
        (holdout.tip_amount > 0).mean(), abs=0.03
    )


def test_demand_forecast_beats_previous_week_and_zone_mean_baselines(
    spark, tables, records
):
    hourly_counts = records.groupby(
        ["pickup_zone_id", records.pickup_at.dt.floor("h")]
    ).size()
    forecast = queries.zone_demand_forecast(spark, tables).toArrow().to_pandas()

    def get_lagged_counts(lag_weeks):
        zone_hours = zip(
            forecast.pickup_zone_id,
            forecast.hour_start - timedelta(weeks=lag_weeks),
            strict=True,
        )
        return hourly_counts.reindex(list(zone_hours), fill_value=0).to_numpy()

    def mse(predicted):
        return ((forecast.pickups - predicted) ** 2).mean()

    assert (forecast.pickups == get_lagged_counts(0)).all()
    assert mse(forecast.expected_pickups) < 0.6 * mse(get_lagged_counts(1))
    assert mse(forecast.expected_pickups) < mse(
        forecast.groupby("pickup_zone_id").pickups.transform("mean")
    )


def test_demand_forecast_uses_deduplicated_historical_records(spark):
    history = [
        make_trip(1, pickup_zone_id=1),
        make_trip(1, pickup_zone_id=1),
        make_trip(2),
        make_trip(3, pickup_zone_id=1, pickup_at=None),
    ]
    holdout = [make_trip(4, pickup_zone_id=2, pickup_at=after_noon(days=7, minutes=59))]
    forecast_df = forecast_pickups(
        make_trips_df(spark, history + holdout),
        after_noon(days=7),
        weeks_back=2,
        weeks_ahead=1,
    )
    assert forecast_df.count() == 2 * 168
    nonzero_hours = collect_sorted_rows(
        forecast_df.where("expected_pickups + pickups > 0")
    )
    assert nonzero_hours == [
        (1, after_noon(days=7), 1.0, 0),
        (2, after_noon(days=7), 0.0, 1),
    ]


def test_demand_is_not_underestimated_for_short_history_or_new_zone(spark):
    # Zone 1 has had a pickup every hour for four and a half weeks, zone 2 for the last three days.
    zone_hours = [(1, hour) for hour in range(-756, 0)] + [
        (2, hour) for hour in range(-72, 0)
    ]
    trips = [
        make_trip(i, pickup_zone_id=zone, pickup_at=after_noon(hours=hour))
        for i, (zone, hour) in enumerate(zone_hours)
    ]
    forecast = collect_sorted_rows(
        forecast_pickups(make_trips_df(spark, trips), after_noon(), weeks_ahead=1),
        "expected_pickups",
    )
    assert [predicted for (predicted,) in forecast] == pytest.approx([1.0] * 2 * 168)


def test_fare_model_fits_each_rate_code_with_enough_records(spark):
    def make_fare_trip(code, miles):
        return make_trip(
            100 * code + miles,
            ratecodeid=code,
            trip_distance=float(miles),
            fare_amount=3.0 + code * miles,
        )

    train_trips = [
        make_fare_trip(code, miles)
        for code in range(1, 41)
        for miles in range(1, 6 + (code == 2))
    ] + [make_fare_trip(50, 1)]
    model = fare.train(fare.records(make_trips_df(spark, train_trips)))
    scoring_df = fare.records(
        make_trips_df(
            spark, [make_fare_trip(code, 4) for code in (*range(1, 41), 50, 60)]
        )
    )
    fares = [
        predicted
        for _, predicted in collect_sorted_rows(
            fare.score(model, scoring_df), "record_id", "predicted_fare"
        )
    ]
    assert fares == pytest.approx(
        [*(3 + 4 * code for code in range(1, 41)), 11, 11], rel=1e-3
    )


def test_holdout_fares_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    doubled_fare = F.expr(
        f"if(pickup_at >= '{CUTOFF}' AND fare_amount < 100, 2 * fare_amount, fare_amount)"
    )
    read_trips(spark, data_dir).withColumn("fare_amount", doubled_fare).write.parquet(
        str(tmp_path / "trips.parquet")
    )
    results = (
        queries.fare_model(spark, input_dir) for input_dir in (data_dir, str(tmp_path))
    )
    baseline, perturbed = (
        dict(collect_sorted_rows(result, "record_id", "predicted_fare"))
        for result in results
    )
    assert perturbed == pytest.approx(baseline)


@pytest.mark.parametrize(
    ("kind", "output", "low", "high"),
    [
        (fare, "predicted_fare", 0, 1000),
        (duration, "upper_seconds", 1, 10_800),
        (distance, "estimated_distance", 0.01, 100),
        (tips, "tip_probability", 0, 1),
    ],
)
def test_trained_reloaded_and_untrained_models_score_edge_cases(
    spark, tmp_path, kind, output, low, high
):
    write_bronze(
        read_trips(spark, awkward.write_tables(tmp_path)), str(tmp_path / "bronze")
    )
    edge_cases_df = kind.records(spark.read.parquet(str(tmp_path / "bronze")))
    trained_model = kind.train(edge_cases_df.where("record_id % 2 = 0"))
    save_model(trained_model, str(tmp_path / "model"))
    trained_scores, reloaded_scores, untrained_scores = (
        dict(collect_sorted_rows(kind.score(model, edge_cases_df), "record_id", output))
        for model in (
            trained_model,
            PipelineModel.load(str(tmp_path / "model")),
            kind.train(edge_cases_df.limit(0)),
        )
    )
    assert trained_scores == reloaded_scores
    assert len(trained_scores) == len(untrained_scores) == edge_cases_df.count()
    assert all(
        low <= value <= high
        for value in [*trained_scores.values(), *untrained_scores.values()]
    )


def test_pickups_are_assigned_to_the_nearest_stand(spark, tables, records):
    vertices = (
        run_duckdb("SELECT unnest(outline, recursive := true) FROM zones", tables)
        .to_pandas()
        .to_numpy()
    )
    positions = records[["pickup_longitude", "pickup_latitude"]].to_numpy()
    positions = positions[
        ((positions >= vertices.min(axis=0)) & (positions <= vertices.max(axis=0))).all(
            axis=1
        )
    ]

    stands = collect_sorted_rows(queries.pickup_stand_clusters(spark, tables))
    centroids = [row[1:3] for row in stands]
    squared_distances = ((positions[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert [row[0] for row in stands] == list(range(1, 21))
    assert centroids == sorted(set(centroids))
    assert [row[3] for row in stands] == np.bincount(
        squared_distances.argmin(axis=1)
    ).tolist()
    assert sum(row[4] for row in stands) == pytest.approx(
        squared_distances.min(axis=1).sum()
    )
    assert (
        squared_distances.min(axis=1).sum()
        < 0.08 * ((positions - positions.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(("places", "expected"), [(0, 0), (2, 2), (6, 4)])
def test_stand_count_is_capped_by_distinct_positions(spark, places, expected):
    zones_df = create_local_df(
        spark, [([(0, 0), (9, 9)],)], "outline array<struct<lon: double, lat: double>>"
    )
    longitudes = [50.0, *(1 + i * 1e-9 for i in range(places)), *[1.0] * places * 20]
    trips = [
        make_trip(i, pickup_longitude=lon, pickup_latitude=9.0)
        for i, lon in enumerate(longitudes)
    ]
    pickup_counts = [
        count
        for (count,) in collect_sorted_rows(
            propose_stands(make_trips_df(spark, trips), zones_df, stands=4), "pickups"
        )
    ]
    assert len(pickup_counts) == expected
    assert sum(pickup_counts) == len(longitudes) - 1


def test_injected_anomalies_are_flagged_with_the_correct_reason(spark, tables, records):
    lon = records.pickup_longitude.median()
    lat = records.pickup_latitude.median()
    defaults = {
        "pickup_longitude": lon,
        "pickup_latitude": lat,
        "dropoff_longitude": lon,
        "dropoff_latitude": lat + 0.022,
    }
    # Synthetic anomalies, keyed by the expected reason.
    anomalies = {
        None: {},
        "fare": {"fare_amount": 900.0},
        "duration": {"dropoff_at": after_noon(hours=20)},
        "distance": {"dropoff_latitude": lat + 0.4},
        "position": {"pickup_longitude": 0.0, "pickup_latitude": 0.0},
    }
    injected_df = make_trips_df(
        spark,
        [
            make_trip(-i, **defaults | overrides)
            for i, overrides in enumerate(anomalies.values())
        ],
    )
    scores = collect_sorted_rows(
        score_trips(read_trips(spark, tables).unionByName(injected_df)),
        "record_id",
        "reason",
        "score",
    )
    assert len(scores) == len(records) + len(anomalies)
    assert [reason for _, reason, _ in scores[: len(anomalies)]] == list(
        reversed(anomalies)
    )
    assert np.isfinite([score for *_, score in scores]).all()
    assert np.mean([reason is not None for _, reason, _ in scores]) < 0.06
