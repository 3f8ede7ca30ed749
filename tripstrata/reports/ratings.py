"""Rider ratings joined to trip metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_positive_at_most
from tripstrata.functions.trips import MAX_TRIP_SECONDS, duration_seconds


def summarize_feedback_by_vendor_and_rating(
    feedback: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return distinct comment counts, reply requests and mean trip metrics per vendor and rating.

    Duplicate records of a trip are averaged, and comments with no matching trip have a null vendor.
    Both sides are pre-aggregated by trip, so duplicate trips cannot cause join fan-out.
    """
    seconds = duration_seconds()
    measures = {
        "fare": F.col("fare_amount"),
        "tip": F.col("tip_amount"),
        "minutes": F.when(is_positive_at_most(seconds, MAX_TRIP_SECONDS), seconds / 60),
    }
    trip_metrics = trips.groupBy("trip_id").agg(
        F.min("vendor_id").alias("vendor_id"),
        *(F.avg(value).alias(name) for name, value in measures.items()),
    )
    return (
        feedback.select("feedback_id", "trip_id", "rating", "wants_reply")
        .distinct()
        .groupBy("trip_id", "rating")
        .agg(
            F.expr("count(*) AS comments"),
            F.expr("count_if(wants_reply) AS replies_wanted"),
        )
        .join(trip_metrics, "trip_id", "left")
        .groupBy("vendor_id", "rating")
        .agg(
            F.expr("sum(comments) AS comments"),
            F.expr("sum(replies_wanted) AS replies_wanted"),
            *(
                F.expr(
                    f"sum({name} * comments) / sum(comments) FILTER (WHERE {name} IS NOT NULL) AS mean_{name}"
                )
                for name in measures
            ),
        )
    )
