"""Revenue by month, vendor, payment type, district and zone. Duplicates and refunds are included as is."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.columns import is_finite
from tripstrata.functions.times import month_start
from tripstrata.functions.trips import fare_per_mile, pickup_date, pickup_month
from tripstrata.operators.zones import with_zone_columns

# Codes used in the payment_type column.
PAYMENT_TYPES = {"card": 1, "cash": 2, "no_charge": 3, "disputed": 4}


def compute_subtotals(trips: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of month, vendor and payment type.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for vendor and 1 for payment type.
    Rows are pre-aggregated per cab before the cube expands them eightfold.
    """
    dimensions = ["pickup_month", "vendor_id", "payment_type"]
    cab_totals = (
        trips.withColumns({"pickup_month": pickup_month(), "ratio": fare_per_mile()})
        .groupBy(*dimensions, "cab_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(total_amount) AS revenue"),
            F.expr("sum(ratio) AS ratio_sum"),
            F.expr("count(ratio) AS rated_rows"),
        )
    )
    totals = cab_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("count(DISTINCT cab_id) AS cabs"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("try_divide(sum(ratio_sum), sum(rated_rows)) AS mean_fare_per_mile"),
    )
    return totals.select(
        "total_level", *dimensions, "row_count", "cabs", "revenue", "mean_fare_per_mile"
    )


def compute_payment_mix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute row counts by payment type and the ratio of card tips to card fares, per pickup district and month."""
    payment_codes = ", ".join(map(str, PAYMENT_TYPES.values()))
    card_tip_filter = f"FILTER (WHERE payment_type = {PAYMENT_TYPES['card']} AND tip_amount IS NOT NULL AND fare_amount > 0)"
    return (
        with_zone_columns(trips, "pickup_zone_id", zones, district="district")
        .groupBy("district", pickup_month().alias("pickup_month"))
        .agg(
            *(
                F.expr(f"count_if(payment_type = {code}) AS {name}_rows")
                for name, code in PAYMENT_TYPES.items()
            ),
            F.expr(
                f"count_if(payment_type IS NULL OR payment_type NOT IN ({payment_codes})) AS other_rows"
            ),
            F.expr(
                f"try_divide(sum(tip_amount) {card_tip_filter}, sum(fare_amount) {card_tip_filter}) AS card_tip_rate"
            ),
        )
    )


def compute_zone_revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute daily revenue per zone, with rolling seven-day and month-to-date totals and the value a week earlier.

    Days without revenue data are omitted. The windows run over daily totals, so even the busiest zone has one row per day.
    """
    daily_revenue = (
        trips.dropna(subset=["pickup_zone_id", "pickup_at"])
        .where(is_finite("total_amount"))
        .groupBy("pickup_zone_id", pickup_date().alias("pickup_date"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("day", F.unix_date("pickup_date"))
    )
    zone_window = Window.partitionBy("pickup_zone_id").orderBy("day")
    zone_month_window = Window.partitionBy(
        "pickup_zone_id", month_start("pickup_date")
    ).orderBy("day")
    return daily_revenue.withColumns(
        {
            "revenue_7_days": F.sum("revenue").over(zone_window.rangeBetween(-6, 0)),
            "revenue_month_to_date": F.sum("revenue").over(zone_month_window),
            "revenue_week_before": F.sum("revenue").over(
                zone_window.rangeBetween(-7, -7)
            ),
        }
    ).drop("day")
