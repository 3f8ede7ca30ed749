"""Tests that the CSV parsing fast paths match the general rules. All inputs are synthetic and most are malformed."""

import csv
import io
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tripstrata.functions.csv_text import (
    CsvField,
    TypeFlags,
    infer_type_flags,
    parse_fields,
    parse_field,
    split_fields,
    build_fast_path_pattern,
)
from tripstrata.operators.frames import create_local_df

FIELD_FRAGMENTS = [
    *"07+-. \tdefxyTZ",
    *("2147483648", "9" * 19, "0x1p3", "NaN", "nan", "Inf", "Infinity", "true"),
    '"',
    *("2024", "2024-01-31", "2024-02-29", "2023-02-29", "23:59:59", "24:00:00"),
]
FLAGS_BY_TYPE = {
    "int": TypeFlags.INT
    | TypeFlags.BIGINT
    | TypeFlags.DECIMAL
    | TypeFlags.DOUBLE
    | TypeFlags.EXACT,
    "bigint": TypeFlags.BIGINT | TypeFlags.DECIMAL | TypeFlags.DOUBLE | TypeFlags.EXACT,
    "long id": TypeFlags.BIGINT | TypeFlags.DECIMAL | TypeFlags.DOUBLE,
    "decimal": TypeFlags.DECIMAL | TypeFlags.DOUBLE | TypeFlags.EXACT,
    "double": TypeFlags.DOUBLE | TypeFlags.EXACT,
    "date": TypeFlags.DATE | TypeFlags.TIMESTAMP,
    "timestamp_ntz": TypeFlags.TIMESTAMP,
    "boolean": TypeFlags.BOOLEAN,
}


@pytest.fixture(scope="module")
def texts(spark):
    """Return a DataFrame of every concatenation of one to three field fragments."""
    all_texts = {
        first + second + third
        for first in FIELD_FRAGMENTS
        for second in ["", *FIELD_FRAGMENTS]
        for third in ["", *FIELD_FRAGMENTS]
    }
    return create_local_df(
        spark, [(text,) for text in sorted(all_texts)], "text string"
    ).repartition(4)


@pytest.mark.parametrize("data_type", FLAGS_BY_TYPE)
def test_fast_path_matches_only_type_compatible_fields(texts, data_type):
    field = split_fields("text")[0]
    flags = int(FLAGS_BY_TYPE[data_type])
    matches_type = F.coalesce(
        infer_type_flags(field).bitwiseAND(flags) == flags, field == ""
    )
    matches_fast_path = F.col("text").rlike(build_fast_path_pattern([flags]))
    matched_rows = collect_sorted_rows(
        texts.where(matches_fast_path).select("text", matches_type.alias("fits"))
    )
    assert len(matched_rows) > 1
    assert [text for text, is_compatible in matched_rows if not is_compatible] == []


def test_fast_path_matches_exactly_the_valid_dates_of_a_non_leap_year(spark):
    candidates_df = spark.range(14 * 33).selectExpr(
        "format_string('2023-%02d-%02d', id DIV 33, id % 33) AS text"
    )
    valid_dates = [
        (str(date(2023, 1, 1) + timedelta(days=offset)),) for offset in range(365)
    ]
    assert (
        collect_sorted_rows(
            candidates_df.where(
                F.col("text").rlike(build_fast_path_pattern([TypeFlags.DATE]))
            )
        )
        == valid_dates
    )


def test_fast_path_matches_typical_lines_but_not_irregular_ones(spark):
    typical_lines = ["-7,.80,2024-01-31 23:59:59, N,", '"7","12","","a,b",""', ",,,,"]
    irregular_lines = [
        "1,1,,,x",
        "2,1",
        "3,1,,,,",
        "4.5,1,,,",
        "5,9007199254740993,,,",
        "a,b,c,d,e",
    ]
    lines_df = create_local_df(
        spark, [(line,) for line in typical_lines + irregular_lines], "line string"
    )
    pattern = build_fast_path_pattern(
        [
            TypeFlags.INT,
            TypeFlags.DOUBLE | TypeFlags.EXACT,
            TypeFlags.TIMESTAMP,
            0,
            None,
        ]
    )
    assert collect_sorted_rows(lines_df.where(~F.col("line").rlike(pattern))) == [
        (line,) for line in irregular_lines
    ]


@pytest.mark.parametrize("data_type", ["int", "bigint", "double"])
def test_parse_fields_matches_parse_field(texts, data_type):
    parsed_fields = parse_fields(
        {
            "value": CsvField(F.col("text"), data_type),
            "other": CsvField(F.lit("-1"), data_type),
        }
    )
    assert (
        collect_sorted_rows(
            texts.where(
                ~parsed_fields["value"].eqNullSafe(
                    parse_field(F.col("text"), data_type)
                )
            )
        )
        == []
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = create_local_df(
        spark, enumerate(buffer.getvalue().splitlines()), "number int, line string"
    )
    assert collect_sorted_rows(
        lines_df.select("number", split_fields("line").alias("fields"))
    ) == list(enumerate(records))
