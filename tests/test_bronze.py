"""Tests for loading a directory of CSV files into the bronze layer. Malformed values and headers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import list_parquet_files, collect_sorted_rows, write_files
from tripstrata.errors import HeaderMismatchError, NoInputError, StorageError
from tripstrata.ingest import audits
from tripstrata.operators.column_types import conform_to_schema
from tripstrata.plans.bronze import CsvFormat, load_bronze
from tripstrata.schema import PROCESSED_AT_COLUMN
from tripstrata.session import session_settings
from tripstrata.sources.csv_lines import CsvFolderLines
from tripstrata.sources.csv_screen import INFERENCE_SAMPLE_SIZE
from tripstrata.sources.datasets import read_dataset


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that loads the given files and returns the bronze table without its processing timestamp."""

    def load_files(files, folder="source", **csv_format):
        bronze_path = str(tmp_path / "bronze")
        load_bronze(
            spark,
            write_files(tmp_path / folder, files),
            bronze_path,
            CsvFormat(**csv_format),
        )
        return read_dataset(spark, bronze_path).drop(PROCESSED_AT_COLUMN)

    return load_files


def test_infers_schema_from_all_values_in_all_files(load):
    header = "small,large,huge,mixed,day,time,flag,text,none\n"
    bronze_df = load(
        {
            "a.csv": header + "1,1,1,1,2024-01-31,2024-01-31,true,1,\n",
            "b.csv": header.upper()
            + '-2,3000000000,99999999999999999999,2.5e1,,2024-03-10 02:30:00,FALSE, NA ,""\n',
        }
    )
    assert [data_type for _, data_type in bronze_df.dtypes] == (
        "int bigint decimal(38,0) double date timestamp_ntz boolean string string".split()
    )
    assert collect_sorted_rows(bronze_df) == [
        (
            -2,
            3000000000,
            Decimal(10**20 - 1),
            25.0,
            None,
            datetime(2024, 3, 10, 2, 30),
            False,
            " NA ",
            None,
        ),
        (
            1,
            1,
            Decimal(1),
            1.0,
            date(2024, 1, 31),
            datetime(2024, 1, 31),
            True,
            "1",
            None,
        ),
    ]


@pytest.mark.parametrize(
    ("usual", "late", "data_type", "expected"),
    [
        ("1", "2.5", "double", [1.0, 2.5]),
        ("1", "3000000000", "bigint", [1, 3000000000]),
        ("1", " 2", "string", [" 2", "1"]),
        (".5", "12d", "string", [".5", "12d"]),
        ("9" * 20, "1.5", "double", [1.5, 1e20]),
        ("9007199254740993", "1.5", "string", ["1.5", "9007199254740993"]),
        ("1.5", "9007199254740993", "string", ["1.5", "9007199254740993"]),
        ("true", "y", "string", ["true", "y"]),
        ("2024-01-31 23:59:59", "2024", "string", ["2024", "2024-01-31 23:59:59"]),
        ("2024-01-31", "2024-02-30", "string", ["2024-01-31", "2024-02-30"]),
        ("", "7", "int", [None, 7]),
        ("1", '"2,5",surplus', "string", ["1", "2,5"]),
    ],
)
def test_value_outside_inference_sample_affects_inferred_type(
    load, usual, late, data_type, expected
):
    bronze_df = load(
        {"a.csv": "id,value\n" + f"1,{usual}\n" * INFERENCE_SAMPLE_SIZE + f"2,{late}\n"}
    )
    assert bronze_df.dtypes == [("id", "int"), ("value", data_type)]
    assert bronze_df.count() == INFERENCE_SAMPLE_SIZE + 1
    assert [
        value for (value,) in collect_sorted_rows(bronze_df.select("value").distinct())
    ] == expected


def test_schema_inference_uses_both_small_and_large_files(load):
    records = "".join(
        f"{number},{number}.5e1,2024-01-31 23:59:59,x,\n"
        for number in range(2 * INFERENCE_SAMPLE_SIZE)
    )
    bronze_df = load(
        {
            "a.csv": "a,b,c,d,e,f\n" + records,
            "b.csv": "a,b,c,d,e,f\n3000000000,1,,,,7\n",
        }
    )
    assert [data_type for _, data_type in bronze_df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
        "string",
        "int",
    ]


def test_inferred_number_and_timestamp_formats_parse_without_nulls(load):
    numbers = ["+3", "5.", ".80", "-1E2", "NaN", "Inf", "-Inf", "+Infinity", '"7"']
    timestamps = ["2024-02-29", "0001-01-01 00:00:00", "2024-03-10T02:30:00.000001"] * 3
    records = "".join(
        f"{number},{timestamp},+7\n"
        for number, timestamp in zip(numbers, timestamps, strict=True)
    )
    bronze_df = load({"a.csv": "number,`at`,whole\n" + records})
    assert [data_type for _, data_type in bronze_df.dtypes] == [
        "double",
        "timestamp_ntz",
        "int",
    ]
    assert [row for row in collect_sorted_rows(bronze_df) if None in row] == []


def test_loads_only_non_hidden_top_level_csv_files(spark, tmp_path):
    skipped_files = [
        "_a.csv",
        ".a.csv",
        "A.CSV",
        "a.csv.tmp",
        "k=1/a.csv",
        "folder.csv/a.csv",
    ]
    files = {
        "one.csv": "n\n1\n",
        "two [2].csv": "\n  \nn\n2\n2",
        "empty.csv": "",
        **dict.fromkeys(skipped_files, "n\n9\n"),
    }
    bronze_path = str(tmp_path / "bronze")
    report = load_bronze(spark, write_files(tmp_path / "source", files), bronze_path)
    assert (report.file_names, report.rows) == (
        ("empty.csv", "one.csv", "two [2].csv"),
        3,
    )
    assert report.schema.names == ["n", PROCESSED_AT_COLUMN]
    stored_rows = collect_sorted_rows(read_dataset(spark, bronze_path))
    assert [number for number, _ in stored_rows] == [1, 2, 2]
    assert len({processed_at for _, processed_at in stored_rows if processed_at}) == 1


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        ({"a.csv": "a,b\n1,2\n", "b.csv": "b,a\n1,2\n"}, HeaderMismatchError, "b.csv"),
        ({"a.csv": "a,b\n1,2\n", "b.csv": "a,b,c\n"}, HeaderMismatchError, "b.csv"),
        ({"a.csv": "a,a\n1,2\n", "b.csv": "a,b\n1,2\n"}, HeaderMismatchError, "b.csv"),
        (
            {f"{n}.csv": "a\n" + "1\n" * 1500 for n in range(9)} | {"b.csv": "b\n1\n"},
            HeaderMismatchError,
            "b.csv",
        ),
        ({"a.txt": "a\n1\n"}, NoInputError, "No CSV file"),
    ],
)
def test_failed_load_leaves_bronze_unchanged(
    spark, load, tmp_path, files, error, message
):
    spark.range(1).write.parquet(str(tmp_path / "bronze"))
    files_before = list_parquet_files(tmp_path / "bronze")
    with pytest.raises(error, match=message):
        load(files)
    assert list_parquet_files(tmp_path / "bronze") == files_before


def test_rejects_source_inside_bronze_path(load, tmp_path):
    with pytest.raises(StorageError, match="Refusing"):
        load({"a.csv": "a\n1\n"}, folder="bronze/source")
    assert (tmp_path / "bronze/source/a.csv").exists()


def test_duplicate_and_empty_column_names_get_positional_suffixes(load):
    bronze_df = load({"a.csv": "a,A,,b.c\n1,2,3,4\n", "b.csv": "A,a,,b.c\n5\n"})
    assert bronze_df.columns == ["a0", "A1", "_c2", "b.c"]
    assert collect_sorted_rows(bronze_df) == [(1, 2, 3, 4), (5, None, None, None)]


def test_empty_files_produce_empty_table(load):
    assert load({"a.csv": "", "b.csv": "\n \n"}).count() == 0


def test_header_only_file_produces_string_columns(load):
    bronze_df = load({"a.csv": "a,b\n"})
    assert (bronze_df.dtypes, bronze_df.count()) == (
        [("a", "string"), ("b", "string")],
        0,
    )


def test_applies_reader_options_and_declared_types(load):
    files = {"a.csv": 'Code;note\r\n007;"two\nlines"\r\nx;a\\\r\n'}
    bronze_df = load(
        files, options={"sep": ";", "multiLine": "true"}, types={"code": "bigint"}
    )
    assert collect_sorted_rows(bronze_df) == [(None, "a\\"), (7, "two\nlines")]


def test_failfast_mode_raises_on_malformed_records(load):
    with pytest.raises(Exception, match="MALFORMED"):
        load({"a.csv": "a,b\n1\n"}, options={"mode": "FAILFAST"})


def test_falls_back_to_full_inference_when_sampled_type_is_wrong(load, caplog):
    csv_text = "n\n" + "1\n" * 2000
    assert load({"a.csv": csv_text}, sampling_ratio=0.01).dtypes == [("n", "int")]
    assert collect_sorted_rows(
        load({"a.csv": csv_text + "2.5\n"}, sampling_ratio=0.01)
    ) == [(1.0,)] * 2000 + [(2.5,)]
    assert "suggested int for n, but it holds: 2.5" in caplog.text


def test_repeated_header_is_loaded_as_data(load):
    bronze_df = load(
        {"a.csv": "n\n" + "1\n" * 2 * INFERENCE_SAMPLE_SIZE + "n\n", "b.csv": "n\n2\n"}
    )
    assert collect_sorted_rows(bronze_df.distinct()) == [("1",), ("2",), ("n",)]


def test_load_and_audits_parse_tabs_and_embedded_quotes_consistently(
    spark, load, tmp_path
):
    bronze_df = load(
        {"a.csv": 'a,b,c\n\t\n1,5" x,3\n' + "x,y,1\n" * INFERENCE_SAMPLE_SIZE + " \t\n"}
    )
    assert collect_sorted_rows(bronze_df.distinct()) == [
        ("\t", None, None),
        (" \t", None, None),
        ("1", '5" x', 3),
        ("x", "y", 1),
    ]
    csv_lines = CsvFolderLines(spark, str(tmp_path / "source"))
    assert collect_sorted_rows(audits.count_records_per_file(csv_lines)) == [
        (1, "a.csv", bronze_df.count(), 2, 0)
    ]
    assert [row[-1] for row in collect_sorted_rows(audits.peek(csv_lines, 2))] == [
        "\t",
        None,
        None,
        "1",
        '5" x',
        "3",
    ]


def test_large_file_is_split_across_partitions(spark, load, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        bronze_df = load(
            {"a.csv": "n\n" + "".join(f"{number}\n" for number in range(3000))}
        )
    assert collect_sorted_rows(bronze_df) == [(number,) for number in range(3000)]
    assert len(list_parquet_files(tmp_path / "bronze")) > 2


def test_conform_to_schema_returns_null_for_lossy_casts(load):
    bronze_df = load({"a.csv": "Count,id,fare\n2,1,12\n2.5,99999999999999999999,12d\n"})
    target_types = {"count": "int", "id": "bigint", "fare": "double", "absent": "date"}
    assert collect_sorted_rows(conform_to_schema(bronze_df, target_types)) == [
        (None, None, None, None),
        (2, 1, 12.0, None),
    ]


def test_large_id_keeps_precision_in_column_with_fractional_values(load):
    bronze_df = load(
        {"a.csv": "id,rounded\n9007199254740993,9007199254740993.0\n1.5,7.0\n"}
    )
    assert collect_sorted_rows(
        conform_to_schema(bronze_df, {"id": "bigint", "rounded": "bigint"})
    ) == [(None, 7), (9007199254740993, None)]
