"""Tests for the CLI commands, invoked as a scheduler or a shell would invoke them."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, make_trip, make_trips_df, write_files
from tripstrata.catalog import discover_queries
from tripstrata.cli import main
from tripstrata.schema import TRIP_FILE_TYPES

PROJECT_ROOT = Path(__file__).parent.parent


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command, expanding ``@`` to ``tmp_path``, and returns its stdout."""

    def run_command(line, *extra_args, exit_code=0):
        assert (
            main(
                [
                    *(arg.replace("@", f"{tmp_path}/") for arg in line.split()),
                    *extra_args,
                ]
            )
            == exit_code
        )
        return capsys.readouterr().out

    write_files(
        tmp_path / "in",
        {"a.csv": "RateCodeID,fare_amount,trip_distance\n1,9,2\n1,5,0\n"},
    )
    return run_command


def test_daily_job_runs_as_individual_commands(run):
    run("write-check @bronze")
    run("ingest @in @bronze")
    run("silver @bronze @silver")
    assert (
        run("count @silver/taxi_data.parquet")
        == run("reconcile @bronze @silver")
        == "2\n"
    )
    assert run("count @silver") == "2\n"
    assert "4.5" in run("sql @silver", "SELECT max(`Fare per mile`) FROM silver")
    assert "4.5" in run("sql @silver", 'SELECT max("Fare per mile") FROM silver')
    assert run("preview @silver").startswith("2 rows fetched")
    assert "RateCodeID" in run("schema @bronze")
    assert "distinct_stamps" in run("stamps @silver")


def test_refresh_with_custom_options(spark, run, tmp_path):
    transform_options = "--drop FARE_AMOUNT --ratio pace trip_distance fare_amount"
    run(
        f"refresh @in @b.parquet @s.parquet {transform_options} --type RateCodeID=string --write-check"
    )
    silver_df = spark.read.parquet(str(tmp_path / "s.parquet")).drop("etl_processed_at")
    assert collect_sorted_rows(silver_df) == [("1", 0, 0.0), ("1", 2, 2 / 9)]


@pytest.mark.parametrize(
    "line",
    [
        "ingest @none @bronze",
        "refresh @none @bronze @silver",
        "count @none",
        "silver @a @a",
    ],
)
def test_invalid_job_exits_with_code_one(run, tmp_path, line):
    assert run(line, exit_code=1) == ""
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize(
    "line",
    [
        "ingest-evolving @in @out.parquet",
        "ingest-quarantine @in @out.parquet @refused",
        "ingest-multiline @in @out.parquet",
        "ingest-new @in @out.parquet",
        "stream-bronze @in @out.parquet --checkpoint @progress",
    ],
)
def test_every_loader_writes_all_records(run, line):
    run(line)
    assert run("count @out.parquet") == "2\n"


def test_command_preserves_active_session_config(spark, run):
    run("refresh @in @bronze @silver")
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_audit_lists_file_names(run):
    assert "a.csv" in run("audit headers @in")


def test_audit_lists_unparseable_values(run, tmp_path):
    # The malformed fare is synthetic test data.
    write_files(tmp_path / "in", {"b.csv": "fare_amount\n$12.50\n"})
    assert "$9.9" in run("audit unreadable @in")


def test_gold_update_after_upsert(spark, run, tmp_path):
    make_trips_df(spark, [make_trip(1), make_trip(1), make_trip(2)]).write.parquet(
        str(tmp_path / "batch.parquet")
    )
    spark.sql(
        "SELECT 1L AS zone_id, 'Docks' AS zone_name, 'South' AS district"
    ).write.parquet(str(tmp_path / "zones"))
    run("upsert @batch.parquet @silver @unkeyed")
    run("gold-update @silver @unkeyed @zones @sums @gold")
    assert "24.0" in run("preview @gold")
    assert "dropped" in run("compare-columns @batch.parquet @silver")


def test_csv_to_gold_pipeline_with_file_rollback(spark, run, tmp_path):
    header = ",".join(TRIP_FILE_TYPES)
    write_files(
        tmp_path / "trips",
        {
            "1.csv": f"{header}\n1{',' * 22}10\n",
            "2.csv": f"{header}\n1{',' * 22}77\n2\n",
        },
    )
    spark.sql(
        "SELECT 1L AS zone_id, 'Docks' AS zone_name, 'South' AS district"
    ).write.parquet(str(tmp_path / "zones"))
    assert (
        run("to-gold @trips @bronze @silver @zones @gold")
        == run("star @silver @zones @gold")
        == "2\n"
    )
    assert "77.0" in run("preview @gold")
    run("withdraw @bronze @silver 2.csv")
    run("compact @silver")
    assert run("publish @silver") == "1\n"

    run("receive @trips @other")
    run("upsert @other @merged @unkeyed")
    run("gold @merged @zones @gold")
    run("train fare @other @model")
    assert "77.0" in run("preview @gold")


@pytest.mark.parametrize(
    ("line", "column"),
    [
        ("upsert @bronze @merged @unkeyed", "record_id"),
        ("gold @silver @bronze/taxi_data.parquet @gold", "record_id"),
        ("compare-values @bronze @silver", "record_id"),
        ("train fare @bronze @model", "dropoff_at"),
    ],
)
def test_missing_column_is_logged_and_exits_with_code_one(run, caplog, line, column):
    run("refresh @in @bronze @silver")
    caplog.clear()
    run(line, exit_code=1)
    assert "no column" in caplog.text
    assert column in caplog.text


def test_commands_on_parquet_input(spark, run, tmp_path):
    make_trips_df(
        spark, [make_trip(1), make_trip(1), make_trip(2, trip_distance=0.0)]
    ).write.parquet(str(tmp_path / "trips.parquet"))
    run("silver-valid @trips.parquet @valid.parquet @refused")
    run("compact @valid.parquet")
    assert "valid.parquet/_superseded/1/part-" in run("superseded @valid.parquet")
    assert "missing" in run("compare-values @trips.parquet @valid.parquet")
    run("silver-by-date @trips.parquet @dated")
    assert "removed" in run("diff @dated @valid.parquet")
    run("stream-once @trips.parquet @once --checkpoint @progress")
    run("query fare_per_mile_by_distance @ --output @bands")
    run("train distance @trips.parquet @model")
    run("score distance @trips.parquet @model --output @scores")
    assert run("count @once") == run("count @bands") == run("count @scores") == "2\n"


def test_count_prints_only_the_row_count(data_root):
    command = [
        sys.executable,
        "-m",
        "tripstrata",
        "count",
        str(data_root / "sf0.001" / "trips.parquet"),
    ]
    result = subprocess.run(
        command,
        cwd=PROJECT_ROOT,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert result.stdout == "2000\n"


def test_readme_lists_every_query():
    readme = (PROJECT_ROOT / "README.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []
