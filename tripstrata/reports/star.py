"""Gold star schema for reporting tools: a trip fact table with date and zone dimensions.

Both are role-playing dimensions, used for pickup and dropoff. They include members for null and for zone ids missing
from the lookup table, so foreign keys are never null and inner joins drop no trips.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.errors import CountMismatchError
from tripstrata.functions.columns import quoted_col
from tripstrata.operators.frames import broadcast_if_small, create_local_df, union_all
from tripstrata.operators.records import get_countable_trips
from tripstrata.operators.running import with_global_row_number
from tripstrata.plans.bronze import with_processed_at
from tripstrata.schema import FARE_PER_MILE_COLUMN
from tripstrata.sources import storage
from tripstrata.sources.datasets import read_dataset, replace_dataset

TRIP_ENDPOINTS = ("pickup", "dropoff")
MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


@dataclass(frozen=True)
class StarSchema:
    """The ``fact_trips``, ``dim_date`` and ``dim_zone`` datasets stored under the directory or bucket ``gold``."""

    spark: SparkSession
    gold: str

    def location(self, dataset: str) -> str:
        return storage.child(self.gold, f"{dataset}.parquet")

    def read(self, dataset: str) -> DataFrame:
        return read_dataset(self.spark, self.location(dataset))

    def build(self, silver_path: str, zones: DataFrame) -> int:
        """Rebuild all three datasets from silver, using each trip's latest record, and return the fact row count.

        Date keys have the format yyyymmdd, with 0 for a null date. Zone surrogate keys are assigned from 1 in zone id
        order, nulls first, so they are not stable across builds.
        """
        storage.require_source_outside_target(self.spark, silver_path, self.gold)
        records = read_dataset(self.spark, silver_path)
        trips = get_countable_trips(
            records,
            *_format_for_endpoints("{}_at"),
            *_format_for_endpoints("{}_zone_id"),
            *MEASURES,
            FARE_PER_MILE_COLUMN,
        )
        replace_dataset(
            with_processed_at(_build_date_dimension(records)), self.location("dim_date")
        )
        replace_dataset(
            with_processed_at(_build_zone_dimension(records, zones)),
            self.location("dim_zone"),
        )

        zone_keys = broadcast_if_small(
            self.read("dim_zone").select("zone_id", "zone_key")
        )
        for endpoint in TRIP_ENDPOINTS:
            trips = trips.join(
                zone_keys.alias(endpoint),
                F.expr(f"{endpoint}_zone_id <=> {endpoint}.zone_id"),
                "left",
            )
        facts = trips.select(
            "record_id",
            "trip_id",
            *(
                _date_key(F.to_date(f"{endpoint}_at")).alias(f"{endpoint}_date_key")
                for endpoint in TRIP_ENDPOINTS
            ),
            *(
                F.col(f"{endpoint}.zone_key").alias(f"{endpoint}_zone_key")
                for endpoint in TRIP_ENDPOINTS
            ),
            *MEASURES,
            quoted_col(FARE_PER_MILE_COLUMN).alias("fare_per_mile"),
        )
        fact_count = replace_dataset(
            with_processed_at(facts), self.location("fact_trips")
        )
        self.require_sound_references()
        return fact_count

    def require_sound_references(self) -> None:
        """Check referential integrity: fail unless every foreign key matches exactly one dimension row."""
        key_dfs = []
        for dimension in ("date", "zone"):
            foreign_key = F.explode(
                F.array(*_format_for_endpoints(f"{{}}_{dimension}_key"))
            ).alias("key")
            fact_keys = self.read("fact_trips").select(
                foreign_key, F.expr("0 AS members")
            )
            dimension_keys = self.read(f"dim_{dimension}").selectExpr(
                f"{dimension}_key", "1"
            )
            key_dfs.append(
                fact_keys.union(dimension_keys).withColumn(
                    "dimension", F.lit(dimension)
                )
            )
        match_counts = (
            union_all(key_dfs)
            .groupBy("dimension", "key")
            .agg(F.sum("members").alias("members"))
        )
        if violation := match_counts.where("members != 1 OR key IS NULL").first():
            raise CountMismatchError(
                f"The {violation.dimension} key {violation.key} finds {violation.members} members"
            )

    def resolved(self) -> DataFrame:
        """Return the facts joined to their dimension rows, as struct columns ``pickup_date``, ``pickup_zone``, etc."""
        facts = self.read("fact_trips")
        for dimension in ("date", "zone"):
            dimension_df = broadcast_if_small(
                self.read(f"dim_{dimension}").select(F.struct("*").alias("member"))
            )
            for role in _format_for_endpoints(f"{{}}_{dimension}"):
                facts = facts.join(
                    dimension_df.toDF(role),
                    F.expr(f"{role}_key = {role}.{dimension}_key"),
                )
        return facts


def _format_for_endpoints(template: str) -> list[str]:
    return [template.format(endpoint) for endpoint in TRIP_ENDPOINTS]


def _date_key(date_col: Column) -> Column:
    return F.coalesce(
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col),
        F.lit(0),
    )


def _distinct_values_with_null(
    records: DataFrame, expr_template: str, schema: str
) -> DataFrame:
    """Return the distinct pickup and dropoff values of an expression, plus null, with the single-column ``schema``."""
    values = records.select(
        F.explode(F.array(*map(F.expr, _format_for_endpoints(expr_template))))
    )
    return (
        create_local_df(records.sparkSession, [(None,)], schema)
        .union(values)
        .distinct()
    )


def _build_date_dimension(records: DataFrame) -> DataFrame:
    date_col = F.col("date")
    return _distinct_values_with_null(records, "to_date({}_at)", "date date").select(
        _date_key(date_col).alias("date_key"),
        date_col,
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        (F.weekday(date_col) + 1).alias("weekday"),
    )


def _build_zone_dimension(records: DataFrame, zones: DataFrame) -> DataFrame:
    referenced_zones = _distinct_values_with_null(
        records, "{}_zone_id", "zone_id bigint"
    )
    all_zones = referenced_zones.join(
        zones.select("zone_id", "zone_name", "district"), "zone_id", "full"
    )
    return with_global_row_number(all_zones, ["zone_id"]).withColumnRenamed(
        "place", "zone_key"
    )
