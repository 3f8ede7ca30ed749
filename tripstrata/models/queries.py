"""Entry points that train models on the earlier trips in a data directory and score the later ones."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tripstrata.models import distance, duration, fare, tips
from tripstrata.models.demand import forecast_pickups
from tripstrata.models.stands import propose_stands
from tripstrata.models.training import split_by_pickup, save_model
from tripstrata.models.unusual import score_trips
from tripstrata.sources.tables import read_trips, read_zones
from tripstrata.sources.workspace import new_workspace

SCORING_START_DATE = "2024-03-01"


def _train_save_and_score(
    model_module: ModuleType, trips: DataFrame, scoring_start: str
) -> DataFrame:
    train_df, test_df = (
        model_module.records(split_df)
        for split_df in split_by_pickup(trips, scoring_start)
    )
    model = model_module.train(train_df)
    save_model(model, new_workspace(trips.sparkSession, "model"))
    return model_module.score(model, test_df)


def fare_model(
    spark: SparkSession, data_dir: str, scoring_start: str = SCORING_START_DATE
) -> DataFrame:
    """Predict the fare of each trip in the scoring period."""
    return _train_save_and_score(fare, read_trips(spark, data_dir), scoring_start)


def trip_duration_model(
    spark: SparkSession, data_dir: str, scoring_start: str = SCORING_START_DATE
) -> DataFrame:
    """Predict the duration of each trip in the scoring period, with a 90th percentile upper bound."""
    return _train_save_and_score(duration, read_trips(spark, data_dir), scoring_start)


def tip_model(
    spark: SparkSession, data_dir: str, scoring_start: str = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability of a tip for each card payment in the scoring period."""
    return _train_save_and_score(tips, read_trips(spark, data_dir), scoring_start)


def distance_imputation(
    spark: SparkSession, data_dir: str, scoring_start: str = SCORING_START_DATE
) -> DataFrame:
    """Estimate the distance and fare per mile for every record not used in training."""
    train_df, test_df = split_by_pickup(read_trips(spark, data_dir), scoring_start)
    model = distance.train(distance.records(train_df))
    return distance.score(
        model,
        distance.records(test_df.unionByName(train_df.where(~distance.is_example()))),
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, scoring_start: str = SCORING_START_DATE
) -> DataFrame:
    """Forecast two weeks of pickups per zone and hour, alongside the actual counts."""
    return forecast_pickups(read_trips(spark, data_dir), scoring_start)


def pickup_stand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose twenty taxi stands by clustering pickup locations."""
    return propose_stands(read_trips(spark, data_dir), read_zones(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every record from its fare, duration, distance and location."""
    return score_trips(read_trips(spark, data_dir))
