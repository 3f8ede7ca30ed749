"""Connect to an S3-compatible object store and verify that executors can write to a location."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tripstrata.errors import StorageError
from tripstrata.operators.frames import create_local_df
from tripstrata.sources import storage

log = logging.getLogger(__name__)

PROBE_DATASET = "test.parquet"
PROBE_ROWS = (("test", 1), ("data", 2))

# Hadoop settings for no retries and five-second timeouts. Client caching is disabled so other jobs are unaffected.
FAIL_FAST_SETTINGS = {
    "fs.s3a.impl.disable.cache": "true",
    "fs.s3a.attempts.maximum": "0",
    "fs.s3a.retry.limit": "0",
    "fs.s3a.retry.throttle.limit": "0",
    "fs.s3a.connection.establish.timeout": "5000",
    "fs.s3a.connection.timeout": "5000",
    "fs.s3a.connection.request.timeout": "5000",
    "fs.hdfs.impl.disable.cache": "true",
    "ipc.client.connect.max.retries": "0",
    "ipc.client.connect.max.retries.on.timeouts": "0",
    "ipc.client.connect.timeout": "5000",
    "ipc.client.rpc-timeout.ms": "5000",
}


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for ``s3a://`` locations. Credentials come from the environment, never the command line."""

    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "ObjectStore":
        """Read the standard AWS environment variables. Unset values fall back to the cluster configuration."""
        store = cls(
            endpoint=environment.get("AWS_ENDPOINT_URL"),
            region=environment.get("AWS_REGION"),
            access_key=environment.get("AWS_ACCESS_KEY_ID"),
            secret_key=environment.get("AWS_SECRET_ACCESS_KEY"),
            session_token=environment.get("AWS_SESSION_TOKEN"),
        )
        if bool(store.access_key) != bool(store.secret_key):
            raise StorageError(
                "Set both AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY, or neither"
            )
        return store

    def hadoop_settings(self) -> dict[str, str]:
        settings = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.endpoint.region": self.region,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.session.token": self.session_token,
        }
        if self.endpoint:
            # Self-hosted stores have no per-bucket hostnames, so use path-style access. The URL scheme determines TLS.
            settings["fs.s3a.path.style.access"] = "true"
            settings["fs.s3a.connection.ssl.enabled"] = str(
                not self.endpoint.startswith("http://")
            ).lower()
        return {name: value for name, value in settings.items() if value}

    def connect(self, spark: SparkSession) -> None:
        """Apply the settings to the Hadoop configuration, which event logs do not record per query."""
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        for name, value in self.hadoop_settings().items():
            hadoop_conf.set(name, value)


class WriteCheckResult(NamedTuple):
    """The result of a write check.

    ``probe_rows`` is the number of rows read back. ``failure_reason`` is None if and only if the location is writable.
    """

    writable: bool
    attempts: int
    probe_rows: int | None
    failure_reason: str | None


def check_write_access(
    spark: SparkSession, layer: str, store: ObjectStore = ObjectStore()
) -> WriteCheckResult:
    """Have an executor replace the two-row dataset ``test.parquet`` in ``layer``, once, and read it back.

    The check has a client of its own, with the settings of ``store`` over the session's and with ``IMPATIENT``, so
    a dead endpoint fails within seconds while other jobs keep their retries. Nothing else in the layer is touched.
    """
    probe_path = storage.child(layer, PROBE_DATASET)
    options = store.hadoop_settings() | FAIL_FAST_SETTINGS
    probe_df = create_local_df(spark, PROBE_ROWS, "col1 string, col2 bigint")
    try:
        probe_df.coalesce(1).write.options(**options).mode("overwrite").parquet(
            probe_path
        )
        reader = spark.read.options(**options).schema(probe_df.schema)
        actual_rows = reader.parquet(storage.escape_glob(probe_path)).collect()
    except Py4JJavaError as error:
        return WriteCheckResult(
            False, 1, None, error.java_exception.toString().partition("\n")[0]
        )
    except PySparkException as error:
        return WriteCheckResult(
            False, 1, None, f"{type(error).__name__}: {error}".partition("\n")[0]
        )
    if sorted(actual_rows) != sorted(PROBE_ROWS):
        return WriteCheckResult(
            False,
            1,
            None,
            f"Read back {len(actual_rows)} rows other than those written",
        )
    return WriteCheckResult(True, 1, len(actual_rows), None)


def require_writable(spark: SparkSession, layer: str) -> None:
    """Raise ``StorageError`` with the failure reason if ``check_write_access`` fails."""
    result = check_write_access(spark, layer)
    if not result.writable:
        raise StorageError(f"Cannot write to {layer}: {result.failure_reason}")
    log.info("Write check passed for %s", layer)
