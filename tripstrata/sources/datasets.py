"""Read, overwrite and count Parquet datasets."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.errors import StorageError
from tripstrata.schema import DATASET_NAME
from tripstrata.session import COUNT_PUSHDOWN_SETTINGS, session_settings
from tripstrata.sources import storage
from tripstrata.sources.snapshots import SnapshotTable


def dataset_path(layer: str, name: str = DATASET_NAME) -> str:
    """Return the path of dataset ``name`` in a layer's folder or bucket, or ``layer`` if it ends in ``.parquet``."""
    return (
        layer if layer.rstrip("/").endswith(".parquet") else storage.child(layer, name)
    )


def read_dataset(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file, a Parquet folder, a glob such as ``folder/*.parquet`` or a snapshot table."""
    table = SnapshotTable(spark, location)
    if table.exists:
        return table.read()
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(
            location
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise StorageError(f"No dataset at {location}") from error
        raise


def replace_dataset(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> int:
    """Overwrite the entire dataset with ``df`` and return the row count observed during the write."""
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.partitionBy(
        *partition_by
    )
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
        location
    )
    return observation.get["rows"]


def row_count(spark: SparkSession, location: str) -> DataFrame:
    """Return a single-row DataFrame with the dataset's ``row_count``. Only Parquet footers are read."""
    return read_dataset(spark, location, StructType()).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def count_rows(spark: SparkSession, location: str) -> int:
    """Count the dataset's rows by summing the row counts in its Parquet footers."""
    with session_settings(spark, COUNT_PUSHDOWN_SETTINGS):
        return read_dataset(spark, location, StructType()).count()
