"""Monitors for vendor feeds: arrival delay, completeness, volume and distribution drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.columns import clamp, is_finite
from tripstrata.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
)
from tripstrata.functions.trips import fare_per_mile, pickup_date, pickup_month
from tripstrata.operators.records import deduplicate_records
from tripstrata.sources.workspace import materialize

BASELINE_DAYS = 7
COMPLETENESS_THRESHOLD_PERCENT = 99

# Fare per mile uses bins of width 1 up to this value. Three extra bins hold unknown, negative and higher values.
_MAX_BIN = 20
_UNKNOWN_BIN = -2
_BINS = range(_UNKNOWN_BIN, _MAX_BIN + 1)
_BIN_SMOOTHING_COUNT = 0.5


def compute_arrival_delays(trips: DataFrame) -> DataFrame:
    """Summarize the delay between dropoff and record arrival per vendor and store-and-forward flag."""
    # A boolean flag is fixed-width, which lets deduplication use hash aggregation instead of a sort.
    flag = F.trim("store_and_fwd_flag")
    is_store_and_forward = F.when(flag.isin("Y", "y"), True).when(
        flag.isin("N", "n"), False
    )
    delays = trips.where(F.isnotnull("dropoff_at")).withColumns(
        {
            "held": is_store_and_forward,
            "delay": seconds_between("dropoff_at", "received_at"),
        }
    )
    return (
        deduplicate_records(delays, "vendor_id", "held", "delay")
        .groupBy(
            "vendor_id",
            F.expr(
                "CASE held WHEN true THEN 'Y' WHEN false THEN 'N' END AS forward_flag"
            ),
        )
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(delay < 0) AS early_records"),
            F.expr(f"count_if(delay > {SECONDS_PER_HOUR}) AS over_hour_records"),
            F.expr(f"count_if(delay > {SECONDS_PER_DAY}) AS over_day_records"),
            F.expr("avg(delay) AS mean_delay_seconds"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )


def compute_daily_completeness(trips: DataFrame) -> DataFrame:
    """Compute the share of each pickup date's records received within 0, 1 and 7 days of that date.

    ``settled_after_days`` is the number of days needed to reach 99% completeness, i.e. the lookback for reloads.
    """
    delay_days = F.greatest(
        F.datediff(F.to_date("received_at"), pickup_date()), F.lit(0)
    )
    delays = trips.where(F.isnotnull("pickup_at")).withColumns(
        {"pickup_date": pickup_date(), "wait": delay_days}
    )
    share_exprs = (
        f"sum(if(wait <= {days}, arrived, 0)) / records AS share_after_{days}_days"
        for days in (0, 1, 7)
    )
    date_window = Window.partitionBy("pickup_date")
    return (
        deduplicate_records(delays, "pickup_date", "wait")
        .groupBy("pickup_date", "wait")
        .agg(F.expr("count(*) AS arrived"))
        .withColumns(
            {
                "so_far": F.sum("arrived").over(date_window.orderBy("wait")),
                "records": F.sum("arrived").over(date_window),
            }
        )
        .groupBy("pickup_date", "records")
        .agg(
            *map(F.expr, share_exprs),
            F.expr(
                f"min(wait) FILTER (WHERE so_far * 100 >= records * {COMPLETENESS_THRESHOLD_PERCENT}) AS settled_after_days"
            ),
        )
    )


def detect_volume_anomalies(trips: DataFrame) -> DataFrame:
    """Compare each vendor's row count per received date with the median of the previous seven days.

    Days with no rows are included. ``alert`` is low below half the baseline, high above twice the baseline, else ok.
    """
    daily_counts = trips.groupBy(
        "vendor_id", F.to_date("received_at").alias("received_date")
    ).count()
    daily_counts = materialize(daily_counts, "volumes")
    date_range = daily_counts.agg(
        F.sequence(F.min("received_date"), F.max("received_date"))
    ).scalar()
    vendor_dates = (
        daily_counts.select("vendor_id")
        .dropna()
        .distinct()
        .withColumn("calendar", date_range)
    )
    baseline_window = (
        Window.partitionBy("vendor_id")
        .orderBy("received_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    return (
        vendor_dates.select("vendor_id", F.explode("calendar").alias("received_date"))
        .join(daily_counts, ["vendor_id", "received_date"], "left")
        .withColumn("row_count", F.coalesce("count", F.lit(0)))
        .withColumn(
            "recent", F.sort_array(F.collect_list("row_count").over(baseline_window))
        )
        .withColumn(
            "baseline",
            F.when(
                F.size("recent") == BASELINE_DAYS, F.get("recent", BASELINE_DAYS // 2)
            ),
        )
        .selectExpr(
            "vendor_id",
            "received_date",
            "row_count",
            "baseline",
            """CASE WHEN 2 * row_count < baseline THEN 'low'
                    WHEN row_count > 2 * baseline THEN 'high'
                    WHEN baseline IS NOT NULL THEN 'ok' END AS alert""",
        )
    )


def compute_fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of fare per mile for each vendor."""
    ratio = fare_per_mile()
    fare_bin = F.when(
        is_finite(ratio), F.floor(clamp(ratio, -1.0, float(_MAX_BIN)))
    ).otherwise(_UNKNOWN_BIN)
    histograms = (
        trips.dropna(subset=["vendor_id", "pickup_at"])
        .groupBy(
            "vendor_id",
            pickup_month().alias("pickup_month"),
            fare_bin.cast("int").alias("bin"),
        )
        .agg(F.expr("count(*) AS bin_rows"))
        .groupBy("vendor_id", "pickup_month")
        .agg(
            F.expr("sum(bin_rows) AS row_count"),
            F.expr("map_from_entries(collect_list((bin, bin_rows))) AS bins"),
        )
    )
    bin_shares = F.transform(
        F.lit(list(_BINS)),
        lambda bin_id: (
            F.coalesce(F.col("bins")[bin_id], F.lit(0)) + _BIN_SMOOTHING_COUNT
        )
        / (F.col("row_count") + _BIN_SMOOTHING_COUNT * len(_BINS)),
    )
    month_index = F.expr("year(pickup_month) * 12 + month(pickup_month)")
    previous_month_window = (
        Window.partitionBy("vendor_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    psi = F.expr(
        "aggregate(zip_with(shares, earlier, (p, q) -> (p - q) * ln(p / q)), 0d, (sum, term) -> sum + term)"
    )
    return (
        histograms.withColumn("shares", bin_shares)
        .withColumn("earlier", F.first("shares").over(previous_month_window))
        .select("vendor_id", "pickup_month", "row_count", psi.alias("stability_index"))
    )
