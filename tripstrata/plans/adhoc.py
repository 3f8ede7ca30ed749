"""Ad hoc queries on stored layers from a notebook or a shell."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripstrata.functions.columns import quoted_col
from tripstrata.session import session_settings
from tripstrata.sources.datasets import read_dataset

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
SHOWN_ROWS = 5

# Without these settings, Spark would parse "Fare per mile" as a string literal rather than a column name.
_ANSI_QUOTING_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def preview(
    spark: SparkSession,
    location: str,
    num_rows: int = PREVIEW_ROWS,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Fetch up to ``num_rows`` rows of a dataset with all columns, and log the row count and the first five rows.

    Without ``order_by``, arbitrary rows are returned and the scan stops as soon as the limit is reached.
    """
    dataset = read_dataset(spark, location)
    arrow_table = (
        (dataset.orderBy(*map(quoted_col, order_by)) if order_by else dataset)
        .limit(num_rows)
        .toArrow()
    )
    log.info(
        "Fetched %d rows of %s\n%s",
        arrow_table.num_rows,
        location,
        arrow_table[:SHOWN_ROWS].to_pandas().to_string(),
    )
    return spark.createDataFrame(arrow_table, dataset.schema)


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, str]
) -> DataFrame:
    """Register ``tables`` (view name to dataset location) as temporary views and run a Spark SQL statement.

    Quote identifiers that contain spaces with double quotes or backticks, as in
    ``SELECT avg("Fare per mile") FROM silver``. Use single quotes for string literals.
    """
    for name, location in tables.items():
        read_dataset(spark, location).createOrReplaceTempView(name)
    with session_settings(spark, _ANSI_QUOTING_CONF):
        return spark.sql(statement)
