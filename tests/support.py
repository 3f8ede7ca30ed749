"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from types import ModuleType, SimpleNamespace

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.frames import create_local_df
from tripstrata.schema import TRIP_RECORD_TYPES

TRIP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_RECORD_TYPES.items()
)
NOON = datetime(2024, 1, 15, 12)


def after_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def make_trip(record_id: int, **changes) -> dict:
    """Return a default record for a two-mile trip at noon, with fields overridden by ``changes``."""
    defaults = {
        "record_id": record_id,
        "trip_id": record_id,
        "cab_id": 1,
        "pickup_at": NOON,
        "dropoff_at": after_noon(minutes=10),
        "received_at": after_noon(minutes=11),
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 12.0,
    }
    return dict.fromkeys(TRIP_RECORD_TYPES) | defaults | changes


def make_trips_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    return create_local_df(
        spark, [[row[name] for name in TRIP_RECORD_TYPES] for row in trips], TRIP_SCHEMA
    )


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def list_parquet_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(list(columns)) if columns else table
    is_float = [pa.types.is_floating(column.type) for column in table.schema]

    def sort_key(row: tuple) -> list:
        keys = [
            (0, 0) if value is None else (2, 0) if value != value else (1, value)
            for value in row
        ]
        return [
            key
            for _, key in sorted(
                zip(is_float, keys, strict=True), key=lambda pair: pair[0]
            )
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order. Floats use a 1e-9 tolerance because sums depend on summation order."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                left != left and right != right
            )
        return left == right

    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_duckdb(sql, data_dir)
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_query_sql_params(query_module: ModuleType, sql_module: ModuleType) -> list:
    """Return (query, sql) pytest params, pairing each uppercase SQL constant with the query of the same name."""
    return [
        pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
        for name, sql in vars(sql_module).items()
        if name.isupper() and hasattr(query_module, name.lower())
    ]


@contextmanager
def capture_io_metrics(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Capture I/O metrics for jobs run in the block. ``shuffled`` and ``written`` (bytes) and ``rows_read`` are set on exit."""
    metrics = SimpleNamespace()
    job_tag = uuid.uuid4().hex
    spark_context = spark.sparkContext
    spark_context.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        spark_context.removeJobTag(job_tag)
    scala_context = spark_context._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark_context.statusTracker().getJobInfo,
        scala_context.statusTracker().getJobIdsForTag(job_tag),
    )
    # In a long session Spark evicts skipped stages first, even recent ones. They did no I/O, so ignore them.
    retained_stage_ids = filter(
        spark_context.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = list(map(scala_context.statusStore().lastStageAttempt, retained_stage_ids))
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written = sum(stage.outputBytes() for stage in stages)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return get_physical_plan(df)


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
