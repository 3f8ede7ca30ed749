"""Tests for the daily refresh job: step ordering, retries, restarts and object store access."""

import pytest

from tests.support import collect_sorted_rows, run_duckdb, write_files
from tripstrata.errors import NoInputError, RefreshFailedError, StorageError
from tripstrata.plans import duckdb_sql, queries, refresh
from tripstrata.plans.refresh import DailyRefresh
from tripstrata.sources.object_store import (
    FAIL_FAST_SETTINGS,
    ObjectStore,
    check_write_access,
    require_writable,
)
from tripstrata.sources.storage import require_reachable

TRIP_FILES = {"a.csv": "fare_amount,trip_distance\n10,2\n10,2\n7,0\n"}


@pytest.fixture
def job(spark, tmp_path):
    source_path = write_files(tmp_path / "source", TRIP_FILES)
    bronze_path, silver_path, progress_path = (
        str(tmp_path / name) for name in ("bronze", "silver", "progress")
    )
    return DailyRefresh(
        spark,
        source_path,
        bronze_path,
        silver_path,
        progress=progress_path,
        retry_wait_seconds=0,
    )


def inject_silver_failures(monkeypatch, times):
    """Patch ``make_silver`` so that its first ``times`` calls write partial output and then raise."""
    original_make_silver = refresh.make_silver
    pending_errors = [OSError("disk gone")] * times

    def flaky_make_silver(spark, bronze, silver, rule):
        if pending_errors:
            spark.range(9).write.mode("append").parquet(silver)
            raise pending_errors.pop()
        return original_make_silver(spark, bronze, silver, rule)

    monkeypatch.setattr(refresh, "make_silver", flaky_make_silver)


def get_step_outcomes(job):
    return [outcome[1:] for outcome in job.outcomes.values()]


def test_failed_step_is_retried_once_after_delay(job, monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(refresh, "sleep", sleep_calls.append)
    inject_silver_failures(monkeypatch, times=1)
    job.retry_wait_seconds = refresh.RETRY_WAIT_SECONDS
    assert job.run() == 3
    assert sleep_calls == [300]
    assert [attempts for attempts, *_ in get_step_outcomes(job)] == [1, 1, 2, 1, 1]


def test_restart_skips_completed_steps(spark, job, monkeypatch):
    inject_silver_failures(monkeypatch, times=2)
    with pytest.raises(
        RefreshFailedError, match="make_silver failed 2 time.*disk gone"
    ):
        job.run()
    assert get_step_outcomes(job) == [
        (1, "success", None),
        (1, "success", 3),
        (2, "failed", None),
        *[(0, "blocked", None)] * 2,
    ]

    restarted_job = DailyRefresh(
        spark, job.source, job.bronze, job.silver, progress=job.progress
    )
    assert restarted_job.run() == 3
    assert get_step_outcomes(restarted_job)[:3] == [
        (0, "kept", None),
        (0, "kept", 3),
        (1, "success", None),
    ]

    with pytest.raises(RefreshFailedError, match="other locations"):
        DailyRefresh(
            spark, job.source, job.bronze, job.silver + "2", progress=job.progress
        ).run()


def test_row_count_mismatch_fails_the_run(job, monkeypatch):
    monkeypatch.setattr(
        refresh,
        "make_silver",
        lambda spark, _, silver, rule: spark.range(2).write.parquet(silver),
    )
    with pytest.raises(RefreshFailedError, match="bronze 3, silver 2"):
        job.run()


@pytest.mark.parametrize(
    ("part", "location", "error"),
    [
        ("source", "{folder}/nothing", NoInputError),
        ("silver", "{folder}/source/a.csv/silver", StorageError),
        ("silver", "unknown://bucket/silver", StorageError),
        ("silver", "{folder}", StorageError),
    ],
)
def test_invalid_location_fails_before_any_write(job, tmp_path, part, location, error):
    setattr(job, part, location.format(folder=tmp_path))
    with pytest.raises(error):
        job.run()
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


def test_object_store_settings_are_read_from_environment():
    # The endpoint and credentials are dummy values.
    environment = {
        "AWS_ENDPOINT_URL": "http://store.test",
        "AWS_ACCESS_KEY_ID": "id-1",
        "AWS_SECRET_ACCESS_KEY": "key-1",
    }
    store = ObjectStore.from_environment(environment)
    assert store.hadoop_settings() == {
        "fs.s3a.endpoint": "http://store.test",
        "fs.s3a.access.key": "id-1",
        "fs.s3a.secret.key": "key-1",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    assert "key-1" not in repr(store)
    assert ObjectStore.from_environment({}).hadoop_settings() == {}
    with pytest.raises(StorageError):
        ObjectStore.from_environment({"AWS_ACCESS_KEY_ID": "id-1"})


def test_write_check_fails_on_unwritable_location(spark, tmp_path):
    (tmp_path / "file").write_text("")
    with pytest.raises(StorageError, match="Cannot write"):
        require_writable(spark, str(tmp_path / "file"))


def test_write_check_overwrites_only_its_own_dataset(spark, tmp_path):
    write_files(tmp_path, {"test.parquet/stale": "", "other.parquet/kept": ""})
    assert check_write_access(spark, str(tmp_path)) == (True, 1, 2, None)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "test.parquet")), "col1", "col2"
    ) == [("data", 2), ("test", 1)]
    assert (tmp_path / "other.parquet/kept").exists()


def test_write_check_applies_fail_fast_settings_to_a_dedicated_client(
    spark, tmp_path, monkeypatch
):
    assert {
        value
        for name, value in FAIL_FAST_SETTINGS.items()
        if "retr" in name or "attempts" in name
    } == {"0"}
    assert {
        value
        for name, value in FAIL_FAST_SETTINGS.items()
        if name.endswith(("timeout", "timeout.ms"))
    } == {"5000"}
    # This ViewFs mount is visible only to a client created with FAIL_FAST_SETTINGS.
    monkeypatch.setitem(
        FAIL_FAST_SETTINGS,
        "fs.viewfs.mounttable.impatient.link./data",
        tmp_path.as_uri(),
    )
    monkeypatch.setitem(FAIL_FAST_SETTINGS, "fs.viewfs.impl.disable.cache", "true")
    assert check_write_access(spark, "viewfs://impatient/data").writable
    with pytest.raises(StorageError, match="unreachable"):
        require_reachable(spark, "viewfs://impatient/data")


def test_layers_are_written_to_buckets_on_non_default_filesystem(
    spark, data_root, other_store
):
    data_dir = str(data_root / "sf0.001")
    buckets = (f"{other_store.address}/{name}" for name in ("bronze", "silver"))
    expected_count = run_duckdb(duckdb_sql.CSV_TO_BRONZE, data_dir).num_rows
    assert collect_sorted_rows(
        queries.object_store_layers(spark, data_dir, *buckets)
    ) == [
        ("bronze", "viewfs", expected_count, 0, 1),
        ("silver", "viewfs", expected_count, 0, 1),
    ]
    assert {path.name for path in (other_store.folder / "silver").iterdir()} == {
        "taxi_data.parquet",
        "test.parquet",
    }
