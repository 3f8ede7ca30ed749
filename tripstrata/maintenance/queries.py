"""Entry points that run the maintenance jobs on the trip records in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.columns import quoted_col
from tripstrata.functions.times import timestamp_ntz_lit
from tripstrata.functions.trips import fare_per_mile, pickup_date
from tripstrata.maintenance import late_days
from tripstrata.maintenance.compaction import compact_merged_table
from tripstrata.maintenance.history import (
    summarize_correction_impact,
    build_trip_history,
)
from tripstrata.maintenance.upsert import read_published_silver, upsert_latest
from tripstrata.operators.frames import create_local_df, union_all
from tripstrata.plans.queries import create_layer_paths
from tripstrata.plans.silver import prepare_for_export
from tripstrata.schema import FARE_PER_MILE_COLUMN
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.tables import read_trips
from tripstrata.sources.workspace import new_workspace


def silver_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, str] = ("2024-02-01", "2024-03-01"),
) -> DataFrame:
    """Upsert the trips received before, between and after ``cutoffs``, then replay the middle batch.

    Returns the stored table, which contains the latest record for each trip.
    """
    trips = read_trips(spark, data_dir)
    silver = create_layer_paths(spark).silver
    unkeyed_path = new_workspace(spark, "unkeyed")
    is_before = F.col("received_at") < timestamp_ntz_lit(cutoffs[0])
    is_after = F.col("received_at") >= timestamp_ntz_lit(cutoffs[1])
    is_between = ~is_before & ~is_after
    for batch_filter in (is_before, is_between, is_after, is_between):
        upsert_latest(trips.where(batch_filter), silver, unkeyed_path)
    return prepare_for_export(read_dataset(spark, silver))


def publish_current_silver(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, str] = ("2024-03-01", "2024-03-25"),
) -> DataFrame:
    """Summarize silver by pickup date, as seen by a plain Parquet reader, after each of four stages.

    The stages upsert the trips received before ``cutoffs``, upsert those between, compact, and upsert the rest.
    """
    trips = read_trips(spark, data_dir)
    silver = create_layer_paths(spark).silver
    unkeyed_path = new_workspace(spark, "unkeyed")
    is_before = F.col("received_at") < timestamp_ntz_lit(cutoffs[0])
    is_after = F.col("received_at") >= timestamp_ntz_lit(cutoffs[1])
    stage_summaries = []
    for stage_no, batch_filter in enumerate(
        [is_before, ~is_before & ~is_after, None, is_after], start=1
    ):
        if batch_filter is None:
            compact_merged_table(spark, silver)
        else:
            upsert_latest(trips.where(batch_filter), silver, unkeyed_path)
        summary = read_published_silver(spark, silver, summarize=_summarize_by_date)
        stage_summaries.append(summary.select(F.lit(stage_no).alias("stage_no"), "*"))
    return union_all(stage_summaries)


def _summarize_by_date(silver: DataFrame) -> DataFrame:
    by_date = silver.groupBy(pickup_date().alias("pickup_date"))
    totals = by_date.agg(
        F.expr("count(*) AS row_count"),
        F.expr("sum(total_amount) AS revenue"),
        F.count(quoted_col(FARE_PER_MILE_COLUMN)).alias("rated_rows"),
        F.expr("max(received_at) AS last_received_at"),
    )
    # Compute the distinct count separately; a single aggregation would shuffle all partial totals once per trip.
    trip_counts = by_date.agg(F.count_distinct("trip_id")).toDF("day", "trip_count")
    return totals.join(trip_counts, F.expr("day <=> pickup_date")).select(
        "pickup_date",
        "row_count",
        "trip_count",
        "revenue",
        "rated_rows",
        "last_received_at",
    )


def silver_late_day_reload(
    spark: SparkSession, data_dir: str, first_load_at: str = "2024-03-25"
) -> DataFrame:
    """Write date-partitioned silver as of ``first_load_at``, load later arrivals, and report each date before and after."""
    trips = read_trips(spark, data_dir)
    silver = create_layer_paths(spark).silver
    schema = late_days.build_silver_with_date(trips).schema

    late_days.write_by_date(
        trips.where(F.col("received_at") < timestamp_ntz_lit(first_load_at)), silver
    )
    counts_before = dict(
        read_dataset(spark, silver, schema).groupBy("pickup_date").count().collect()
    )
    rewritten_dates = set(late_days.reload_dates(trips, silver, first_load_at))
    reload_stats = [
        (day, counts_before.get(day, 0), day in rewritten_dates)
        for day in {*counts_before, *rewritten_dates}
    ]
    reload_stats_df = create_local_df(
        spark, reload_stats, "day date, rows_before bigint, rewritten boolean"
    )

    return (
        read_dataset(spark, silver, schema)
        .groupBy("pickup_date")
        .agg(F.expr("count(*) AS rows_after"), F.expr("sum(fare_amount) AS fare_total"))
        .join(reload_stats_df, F.expr("day <=> pickup_date"))
        .select("pickup_date", "rows_before", "rows_after", "rewritten", "fare_total")
    )


def silver_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's original and corrected amounts, with the validity interval of each version."""
    trips = read_trips(spark, data_dir).withColumn("fare_per_mile", fare_per_mile())
    return build_trip_history(trips, "fare_amount", "total_amount", "fare_per_mile")


def correction_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns each vendor's corrections change and by how much they restate revenue."""
    return summarize_correction_impact(read_trips(spark, data_dir))
