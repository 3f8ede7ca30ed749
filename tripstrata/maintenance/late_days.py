"""Silver partitioned by pickup date, so that late-arriving data only rewrites the affected partitions."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.errors import StorageError
from tripstrata.functions.times import timestamp_ntz_lit
from tripstrata.functions.trips import pickup_date
from tripstrata.operators.records import require_columns
from tripstrata.plans.silver import TAXI_RULE, SilverRule
from tripstrata.sources import storage
from tripstrata.sources.datasets import replace_dataset
from tripstrata.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

PARTITION_COLUMN = "pickup_date"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def build_silver_with_date(
    bronze: DataFrame, rule: SilverRule = TAXI_RULE
) -> DataFrame:
    return rule.apply(bronze).withColumn(PARTITION_COLUMN, pickup_date())


def write_by_date(bronze: DataFrame, silver: str, rule: SilverRule = TAXI_RULE) -> int:
    """Overwrite the whole dataset. Rows without a pickup time go to the null partition."""
    return replace_dataset(
        _rebalance_by_date(build_silver_with_date(bronze, rule)),
        silver,
        [PARTITION_COLUMN],
    )


def reload_dates(
    bronze: DataFrame,
    silver: str,
    received_since: datetime | str,
    rule: SilverRule = TAXI_RULE,
) -> list[date | None]:
    """Load the ``bronze`` rows received at or after ``received_since`` and return the dates that were overwritten.

    Each affected partition is rebuilt from its existing rows received before the cutoff plus the new rows, so the
    reload is idempotent. Old files are replaced only once the new ones are fully written, so an interrupted reload
    loses no data. Other partitions are neither read nor written. Raises ``StorageError`` if the dataset is not
    partitioned by pickup date.
    """
    require_columns(bronze, "received_at")
    table = SnapshotTable(bronze.sparkSession, silver)
    is_new = F.col("received_at") >= timestamp_ntz_lit(received_since)
    if not storage.exists(table.spark, silver) or any(
        not path.startswith(f"{PARTITION_COLUMN}=") for path in table.paths
    ):
        raise StorageError(
            f"{silver} is not divided by {PARTITION_COLUMN}; write it by date in full first"
        )
    new_df = build_silver_with_date(bronze.where(is_new), rule)
    affected_dates = (
        new_df.select(
            PARTITION_COLUMN,
            F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit(_NULL_PARTITION)),
        )
        .distinct()
        .collect()
    )
    if affected_dates:
        partition_dirs = {
            f"{PARTITION_COLUMN}={partition_value}"
            for _, partition_value in affected_dates
        }
        affected_paths = [
            path for path in table.paths if path.partition("/")[0] in partition_dirs
        ]
        existing_df = table.read_paths(affected_paths, new_df.schema).where(~is_new)
        table.publish(
            table.stage(
                _rebalance_by_date(existing_df.unionByName(new_df)), [PARTITION_COLUMN]
            ),
            affected_paths,
        )
        log.info("Replaced %d date(s) of %s", len(affected_dates), silver)
    return [day for day, _ in affected_dates]


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance to write few files per date. Spark coalesces small partitions and splits skewed ones across tasks."""
    return df.hint("rebalance", PARTITION_COLUMN)
