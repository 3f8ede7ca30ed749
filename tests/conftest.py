"""Shared fixtures: the Spark session and the input table directories used for query comparisons."""

import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import awkward
from tripstrata.session import get_session

# "awkward" and "empty" are generated by the tests; any other name is a subdirectory of TEST_DATA_DIR.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "sf0.001,awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "tests",
        {
            "spark.master": "local[4]",
            # Tests run many short jobs, which do not benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            # Disable partition coalescing so that even small inputs span multiple tasks.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # A time zone with daylight saving time exposes unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=TABLE_SETS)
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param in ("awkward", "empty"):
        return awkward.write_tables(
            tmp_path_factory.mktemp(request.param), with_rows=request.param == "awkward"
        )
    return str(data_root / request.param)


@pytest.fixture
def other_store(spark, tmp_path):
    """Simulate an object store bucket with a local directory mounted through Hadoop ViewFs."""
    mount_table = f"store-{uuid.uuid4().hex}"
    store_dir = tmp_path / "store"
    store_dir.mkdir()
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", store_dir.as_uri()
    )
    return SimpleNamespace(address=f"viewfs://{mount_table}/data", folder=store_dir)
