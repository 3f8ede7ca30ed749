"""Tests for counting dataset rows from Parquet footer metadata."""

from tests.support import capture_io_metrics, list_parquet_files, write_files
from tripstrata.plans.refresh import DailyRefresh
from tripstrata.session import COUNT_PUSHDOWN_SETTINGS, session_settings
from tripstrata.sources.datasets import count_rows
from tripstrata.sources.snapshots import SnapshotTable


def test_daily_job_counts_layers_without_full_scans(spark, tmp_path):
    source = write_files(
        tmp_path / "source",
        {"a.csv": "fare_amount,trip_distance\n" + "10,2\n,\n" * 2_500},
    )
    job = DailyRefresh(
        spark, source, str(tmp_path / "bronze"), str(tmp_path / "silver"), retries=0
    )
    original_settings = list(map(spark.conf.get, COUNT_PUSHDOWN_SETTINGS))
    with capture_io_metrics(spark) as io_metrics:
        assert job.run() == 5_000
    assert io_metrics.rows_read < 3.1 * 5_000
    assert list(map(spark.conf.get, COUNT_PUSHDOWN_SETTINGS)) == original_settings


def test_null_and_duplicate_rows_are_counted_in_every_layout(spark, tmp_path):
    df = spark.range(0, 3_000, 1, 1).selectExpr(
        "nullif(id % 3, 0) AS part", "nullif(id % 2, 0) AS value"
    )
    plain_path, partitioned_path, snapshot_path, empty_path = (
        str(tmp_path / name) for name in ("a b", "divided", "merged [1]", "empty")
    )
    df.write.option("parquet.block.size", 1_024).parquet(plain_path)
    df.write.partitionBy("part").parquet(partitioned_path)
    df.limit(0).write.parquet(empty_path)
    for _ in range(2):
        SnapshotTable(spark, snapshot_path).replace(df)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        for location in (
            plain_path,
            f"{plain_path}/*.parquet",
            *map(str, list_parquet_files(plain_path)),
            partitioned_path,
            snapshot_path,
        ):
            assert count_rows(spark, location) == 3_000
    assert (
        count_rows(spark, empty_path)
        == count_rows(spark, write_files(tmp_path / "bare", {}))
        == 0
    )


def test_uncommitted_files_in_streaming_sink_are_not_counted(spark, tmp_path):
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("source", "target", "checkpoint")
    )
    spark.range(5).write.parquet(source)
    writer = (
        spark.readStream.schema("id bigint")
        .parquet(source)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(target, checkpointLocation=checkpoint).awaitTermination()
    spark.range(2).write.mode("append").parquet(target)
    assert count_rows(spark, target) == 5
