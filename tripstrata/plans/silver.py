"""Silver layer: drop the bronze columns that analysts do not need and add a derived ratio. No rows are filtered."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.errors import JobError
from tripstrata.operators.column_types import cast_column
from tripstrata.plans.bronze import with_processed_at
from tripstrata.schema import FARE_PER_MILE_COLUMN, PROCESSED_AT_COLUMN
from tripstrata.sources import storage
from tripstrata.sources.datasets import read_dataset, replace_dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverRule:
    """The columns to drop and the ratio to add. Names are case-insensitive; missing ``drop`` columns are ignored."""

    drop: tuple[str, ...]
    ratio_name: str
    numerator: str
    denominator: str

    @property
    def operands(self) -> tuple[str, str]:
        return self.numerator, self.denominator

    def apply(self, bronze: DataFrame) -> DataFrame:
        """Transform a batch or streaming bronze DataFrame to silver in a single projection, without a shuffle.

        The ratio is null if an operand is null or cannot be cast to double, or if the denominator is 0.
        """
        available_columns = {name.lower() for name in bronze.columns} - {
            PROCESSED_AT_COLUMN
        }
        missing_columns = [
            name for name in self.operands if name.lower() not in available_columns
        ]
        # Bronze has no data columns if all source files were empty, which is not a rule error.
        if available_columns and missing_columns:
            raise JobError(
                f"Cannot compute {self.ratio_name}: bronze has no column {' or '.join(missing_columns)}"
            )
        ratio = F.try_divide(
            *(cast_column(bronze, name, "double") for name in self.operands)
        )
        columns_to_drop = {name.lower() for name in self.drop}
        silver_df = with_processed_at(bronze).withColumn(self.ratio_name, ratio)
        return silver_df.drop(
            *(name for name in bronze.columns if name.lower() in columns_to_drop)
        )


TAXI_RULE = SilverRule(
    drop=("RateCodeID", "store_and_fwd_flag"),
    ratio_name=FARE_PER_MILE_COLUMN,
    numerator="fare_amount",
    denominator="trip_distance",
)


def write_silver(bronze: DataFrame, silver: str, rule: SilverRule = TAXI_RULE) -> int:
    """Apply ``rule`` to ``bronze``, overwrite the silver dataset, and return the row count."""
    row_count = replace_dataset(rule.apply(bronze), silver)
    log.info("Wrote %d rows to %s", row_count, silver)
    return row_count


def make_silver(
    spark: SparkSession, bronze: str, silver: str, rule: SilverRule = TAXI_RULE
) -> int:
    """Rebuild the silver dataset from the stored bronze dataset, leaving bronze unchanged."""
    storage.require_source_outside_target(spark, bronze, silver)
    return write_silver(read_dataset(spark, bronze), silver, rule)


def prepare_for_export(silver: DataFrame) -> DataFrame:
    """Drop the processing timestamp and rename the ratio column so downstream tools need not quote it."""
    return silver.drop(PROCESSED_AT_COLUMN).withColumnRenamed(
        FARE_PER_MILE_COLUMN, "fare_per_mile"
    )
