"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripstrata.errors import StorageError
from tripstrata.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured in ``spark.checkpoint.dir``. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise StorageError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        storage.require_shared_storage(spark, shared_folder)
        _application_folders[cache_key] = storage.make_application_folder(
            spark, shared_folder, "tripstrata"
        )
    return _application_folders[cache_key]


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application's scratch folder, which is deleted when the application exits."""
    return storage.child(
        _get_application_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage, and the result survives executor loss. Its size is known, so Spark broadcasts it in
    a join only if it is small; otherwise both sides are plain shuffles, which lets AQE split skewed partitions.
    """
    return _stored(rows, new_workspace(rows.sparkSession, label))


@contextmanager
def temporary_table(rows: DataFrame, label: str = "rows") -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits, so it is safe to use in every micro-batch."""
    spark = rows.sparkSession
    with storage.temporary_folder(
        spark, _get_application_folder(spark), label
    ) as folder:
        yield _stored(rows, storage.child(folder, "rows"))


def _stored(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
