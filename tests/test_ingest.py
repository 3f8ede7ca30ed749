"""Tests for the audits and specialized loaders, using files on disk. Comment text and malformed values are synthetic."""

from contextlib import nullcontext
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, run_duckdb, write_files
from tripstrata.errors import HeaderMismatchError, RecordTooLongError, StorageError
from tripstrata.ingest import audits, duckdb_sql, inference, queries
from tripstrata.ingest.evolving import load_with_schema_evolution
from tripstrata.ingest.incremental import load_new_files
from tripstrata.ingest.multiline import load_multiline, assemble_records
from tripstrata.ingest.quarantine import load_with_quarantine
from tripstrata.operators.frames import create_local_df
from tripstrata.schema import PROCESSED_AT_COLUMN
from tripstrata.session import session_settings
from tripstrata.sources import landing
from tripstrata.sources.csv_folder import aggregate_leading_rows
from tripstrata.sources.csv_lines import CsvFolderLines
from tripstrata.sources.datasets import read_dataset
from tripstrata.sources.journal import Journal
from tripstrata.sources.landing import LINES_PER_BLOCK, LandingArchive

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": 400}


def make_archive(spark, files):
    """Build a LandingArchive from {(folder, name): [lines]}, spacing the line numbers to span multiple blocks."""
    file_rows = [
        (file_id, *path, datetime(2024, 1, 1)) for file_id, path in enumerate(files)
    ]
    line_rows = [
        (file_id, index * LINES_PER_BLOCK // 3, text)
        for file_id, lines in enumerate(files.values())
        for index, text in enumerate(lines)
    ]
    return LandingArchive(
        create_local_df(
            spark,
            file_rows,
            "file_id bigint, folder string, file_name string, arrived_at timestamp_ntz",
        ),
        create_local_df(
            spark, line_rows[::-1], "file_id bigint, line_no bigint, line_text string"
        ),
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_restored_files_match_originals(spark, other_store, mounted):
    files = {
        ("in", "a b.csv"): [f"ロ{'x' * length}" for length in range(40)],
        ("in/k=1", "_e"): [],
        ("in", "z"): ["", " "],
    }
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        make_archive(spark, files).restore(
            str(other_store.folder) if mounted else other_store.address
        )
    for (folder, name), lines in files.items():
        assert (other_store.folder / folder / name).read_text() == "".join(
            f"{line}\n" for line in lines
        )


def test_restore_fails_on_truncated_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        landing,
        "_restore_in_place",
        lambda *_: write_files(tmp_path / "in", {"a.csv": "x\n"}),
    )
    with pytest.raises(
        StorageError, match="a.csv was restored with 2 bytes instead of 4"
    ):
        make_archive(spark, {("in", "a.csv"): ["x", "y"]}).restore(str(tmp_path))


def test_restore_fails_when_folder_is_not_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    archive = make_archive(spark, {("in", "a.csv"): ["x"]})
    monkeypatch.setattr(
        landing.storage,
        "temporary_folder",
        lambda *_: nullcontext(str(tmp_path / "made elsewhere")),
    )
    with pytest.raises(Exception, match="not shared by all machines"):
        archive.restore(str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leaves the landing area"):
        make_archive(spark, {("..", "a.csv"): ["x"]}).restore(str(tmp_path / "root"))
    assert not (tmp_path / "a.csv").exists()


def test_audits_handle_file_split_across_tasks(spark, tmp_path):
    records = "".join(f'{i},"x,{i}"\n' for i in range(150))
    source = write_files(
        tmp_path, {"big.csv": f"\na,b\n{records}a,b\n1\n1,2,\n", "empty.csv": ""}
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        csv_lines = CsvFolderLines(spark, source)
        assert collect_sorted_rows(audits.count_records_per_file(csv_lines)) == [
            (1, "big.csv", 153, 1, 1),
            (2, "empty.csv", 0, 0, 0),
        ]
        assert [row[-1] for row in collect_sorted_rows(audits.peek(csv_lines, 2))] == [
            "0",
            "x,0",
            "1",
            "x,1",
        ]


def test_aggregate_leading_rows_reads_only_the_start_of_each_file(spark, tmp_path):
    source = write_files(
        tmp_path, {f"{i}.csv": f"{i}\n" * 3 + "unread\n" * 500 for i in range(9)}
    )
    numbers_df = spark.read.text(source).select(
        F.col("value").cast("int").alias("number")
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert aggregate_leading_rows(
            numbers_df, 3, F.sum("number").alias("total")
        ) == {"total": 3 * sum(range(9))}
    with pytest.raises(Exception, match="unread"):
        aggregate_leading_rows(numbers_df, 4, F.sum("number").alias("total"))


def test_sampling_limits_bytes_read_and_detects_late_type_change(spark, tmp_path):
    def get_bytes_read():
        return sum(
            fs_stats.getBytesRead()
            for fs_stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    records = "".join(
        f"{i},{i if i < 900_000 else i + 0.5},\n" for i in range(1_000_000)
    )
    csv_lines = CsvFolderLines(
        spark,
        write_files(
            tmp_path, {"big.csv": "a,b,c\n" + records, "small.csv": "d\ntrue\n"}
        ),
    )
    bytes_before = get_bytes_read()
    int_column, double_column, empty_column, small_file_column = collect_sorted_rows(
        inference.infer_sampled_file_schemas(csv_lines, records_per_file=200)
    )
    assert 0 < get_bytes_read() - bytes_before < len(records) / 10
    assert (int_column[3], double_column[3]) == ("int", "double")
    assert 150 < int_column[4] < 250
    assert int_column[5] == 3 / int_column[4]
    assert empty_column == (1, 3, "c", None, 0, None)
    assert small_file_column == (2, 1, "d", "boolean", 1, 0.0)


def test_sampling_handles_low_cardinality_file(spark, tmp_path):
    source = write_files(
        tmp_path,
        {"a.csv": "a,b\n" + "".join(f"{n % 20},{n % 20}.5\n" for n in range(200_000))},
    )
    inferred_columns = collect_sorted_rows(
        inference.infer_sampled_file_schemas(CsvFolderLines(spark, source))
    )
    assert [(row[3], 250 < row[4] < 1000) for row in inferred_columns] == [
        ("int", True),
        ("double", True),
    ]


def test_inferred_types_are_exact_for_files_below_sample_size(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    report_df = queries.sampled_schema_inference(spark, data_dir)
    inferred_columns = collect_sorted_rows(
        report_df, "file_id", "ordinal", "column_name", "data_type"
    )
    assert set(
        collect_sorted_rows(run_duckdb(duckdb_sql.INFER_CSV_SCHEMAS, data_dir))
    ) <= set(inferred_columns)


def test_schema_evolution_adds_new_columns_with_inferred_types(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"1.csv": "id,Fee\n1,.5\nx,2\n", "2.csv": "shared,ID,id\nTRUE,3,4\n"},
    )
    assert (
        load_with_schema_evolution(
            CsvFolderLines(spark, source), str(tmp_path / "bronze"), {"id": "bigint"}
        )
        == 3
    )
    bronze_df = read_dataset(spark, str(tmp_path / "bronze"))
    assert bronze_df.columns == ["file_id", "id", "fee", "shared", PROCESSED_AT_COLUMN]
    assert collect_sorted_rows(bronze_df.drop(PROCESSED_AT_COLUMN)) == [
        (1, None, 2.0, None),
        (1, 1, 0.5, None),
        (2, 3, None, True),
    ]


def test_quarantine_records_file_line_and_reason(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"1.csv": 'fare,ID,note\n2.5,1,"a,b"\n$2,x,\n1,2\n', "2.csv": "id\n1\n"},
    )
    bronze_path = str(tmp_path / "bronze")
    quarantine_path = str(tmp_path / "quarantine")
    declared_types = {"id": "int", "fare": "double"}
    assert load_with_quarantine(
        CsvFolderLines(spark, source),
        bronze_path,
        quarantine_path,
        declared_types,
        ["fare"],
    ) == (1, 3)
    assert collect_sorted_rows(
        read_dataset(spark, bronze_path), "id", "fare", "note"
    ) == [(1, 2.5, "a,b")]
    assert collect_sorted_rows(
        read_dataset(spark, quarantine_path),
        "file_name",
        "line_text",
        "outcome",
        "bad_column",
    ) == [
        ("1.csv", "$2,x,", "bad_value", "fare"),
        ("1.csv", "1,2", "field_count", None),
        ("2.csv", "1", "missing_column", None),
    ]


def test_multiline_records_are_preserved_across_split_boundaries(spark, tmp_path):
    comments = [f'say "{i}",\r\n\n  \n' + "line\\\n" * (i % 4) for i in range(40)] + [
        "long\n" * 300
    ]
    escaped_comments = [text.replace('"', '""') for text in comments]
    records = "".join(
        f'{i},"{text}"\r\n \r\n' for i, text in enumerate(escaped_comments)
    )
    source = write_files(
        tmp_path / "in",
        {"a.csv": f"id,text\r\n{records}", "stray.csv": 'id,text\n-2,ok\n-1,"open\n'},
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        load_multiline(
            spark, source, str(tmp_path / "bronze"), {"id": "int", "text": "string"}
        )
    bronze_rows = collect_sorted_rows(
        read_dataset(spark, str(tmp_path / "bronze")), "id", "text"
    )
    assert bronze_rows[0] == (-2, "ok")
    assert bronze_rows[2:] == list(enumerate(comments))


def test_oversized_record_raises_error_with_file_name(spark):
    lines = ['"open', *["plain"] * 8]
    csv_lines = make_archive(
        spark, {("in", "sound.csv"): ["a"], ("in", "stray.csv"): lines}
    ).csv_lines()
    assert collect_sorted_rows(
        assemble_records(csv_lines, longest_record_bytes=60), "line_text"
    ) == [("\n".join(lines),), ("a",)]
    with pytest.raises(RecordTooLongError, match="stray.csv"):
        assemble_records(csv_lines, longest_record_bytes=20)


def test_interrupted_incremental_load_ingests_each_file_exactly_once(
    spark, tmp_path, monkeypatch
):
    source = write_files(tmp_path / "in", {"a.csv": "n\n1\n"})
    bronze_path = str(tmp_path / "bronze")
    column_types = {"n": "int"}
    assert load_new_files(spark, source, bronze_path, column_types) == (1, ["a.csv"], 1)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    write_files(tmp_path / "in", {"a.csv": "n\n9\n", "b.csv": "N\n2\n2\n"})
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "append", raise_interrupt)
        load_new_files(spark, source, bronze_path, column_types)
    assert load_new_files(spark, source, bronze_path, column_types) == (2, ["b.csv"], 2)
    assert load_new_files(spark, source, bronze_path, column_types) == (3, [], 0)

    write_files(tmp_path / "in", {"c.csv": "n\n3\n", "d.csv": "m\n4\n"})
    with pytest.raises(HeaderMismatchError):
        load_new_files(spark, source, bronze_path, column_types)
    bronze_rows = collect_sorted_rows(
        read_dataset(spark, bronze_path), "file_name", "run_no", "n"
    )
    assert bronze_rows == [("a.csv", 1, 1), ("b.csv", 2, 2), ("b.csv", 2, 2)]
