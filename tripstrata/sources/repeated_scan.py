"""File pruning for repeated reads of a filtered dataset."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RepeatedScan:
    """Tracks which files contain ``rows`` during the ``first`` read, and prunes ``later`` reads to those files.

    Spark does not push ``timestamp_ntz`` filters down to Parquet, so every read of one day's records would decode the
    whole dataset. If ``rows`` is not a filtered scan of multiple files, it is returned unchanged.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows, self._seen = rows, Observation()
        self._file = (
            rows.metadataColumn("_metadata")["file_path"]
            if _is_filtered_scan(rows)
            else None
        )
        self.first = (
            rows
            if self._file is None
            else rows.observe(self._seen, F.collect_set(self._file).alias("files"))
        )

    def later(self) -> DataFrame:
        """Return ``rows`` restricted to the files observed during the first read.

        Call this only after a query has fully read ``first`` and retained at least one row, because Spark discards
        the observed metrics of empty stages.
        """
        return (
            self._rows
            if self._file is None
            else self._rows.where(self._file.isin(self._seen.get["files"]))
        )


def _is_filtered_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a filtered scan of multiple files, with only projections and filters applied.

    Only then is each row's source file deterministic. After deduplication, for example, it may vary between reads.
    """
    plan = rows._jdf.queryExecution().withCachedData()
    is_filtered = False
    while plan.nodeName() in ("Project", "Filter"):
        is_filtered |= plan.nodeName() == "Filter"
        plan = plan.child()
    return (
        is_filtered
        and plan.nodeName() == "LogicalRelation"
        and len(rows.inputFiles()) > 1
    )
