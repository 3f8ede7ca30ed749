"""Incrementally load new CSV files into bronze, each exactly once."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from tripstrata.operators.column_types import conform_to_schema
from tripstrata.operators.frames import create_local_df
from tripstrata.plans.bronze import write_converted_bronze
from tripstrata.schema import TRIP_FILE_TYPES
from tripstrata.sources import storage
from tripstrata.sources.csv_folder import (
    CsvScan,
    find_csv_files,
    translate_header_mismatch_error,
    source_file_name,
)
from tripstrata.sources.journal import Journal

log = logging.getLogger(__name__)

_LEDGER_FOLDER = "_loaded"


class IncrementalRun(NamedTuple):
    run_no: int
    file_names: list[str]
    rows: int


def load_new_files(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    types: Mapping[str, str] = TRIP_FILE_TYPES,
) -> IncrementalRun:
    """Append the CSV files in ``source_path`` that have not been loaded yet. Files are identified by name.

    Each run writes the bronze partition ``run_no=<n>`` and then records its files in the ledger. If it fails
    between the two steps, the next run reuses the run number and overwrites that partition, so no file is loaded
    twice. Types are declared because per-run inference could produce partitions with incompatible schemas.
    """
    ledger = Journal(spark, storage.child(bronze_path, _LEDGER_FOLDER))
    loaded_files = ledger.entry.get("run_of_file", {})
    new_files = [
        file
        for file in find_csv_files(spark, source_path)
        if file.name not in loaded_files
    ]
    run_no = ledger.number + 1

    with translate_header_mismatch_error():
        if new_files:
            raw_df = (
                CsvScan(spark, new_files)
                .records()
                .withColumn("file_name", source_file_name())
            )
        else:
            raw_df = create_local_df(spark, [], "file_name string")
        records_df = conform_to_schema(raw_df, {"file_name": "string", **types})
        row_count = write_converted_bronze(
            records_df, storage.child(bronze_path, f"run_no={run_no}")
        )

    file_names = [file.name for file in new_files]
    ledger.append(
        {"run_of_file": {**loaded_files, **dict.fromkeys(file_names, run_no)}}
    )
    log.info(
        "Run %d added %d rows from %d new file(s) to %s",
        run_no,
        row_count,
        len(file_names),
        bronze_path,
    )
    return IncrementalRun(run_no, file_names, row_count)
