"""Align records by column name across files whose headers differ in case, order or columns."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.errors import HeaderMismatchError
from tripstrata.functions.csv_text import split_fields
from tripstrata.operators.frames import broadcast_if_small, evaluate_once

# More distinct column names than this indicates that data rows are being parsed as headers.
MAX_COLUMNS = 20_000

# Maps a header to (lowercase name, occurrence index) pairs. Empty names become _c<position>.
_COLUMN_KEYS_SQL = """
    transform(names, (name, position) -> struct(
        if(name = '', '_c' || position, lower(name)) AS name,
        size(filter(slice(names, 1, position), earlier -> earlier != '' AND lower(earlier) = lower(name))) AS repeat))
"""


class ColumnKey(NamedTuple):
    """Identifies a column by its lowercase name and the zero-based occurrence of that name in the header."""

    name: str
    repeat: int = 0


class AlignedRecords:
    """Records whose fields can be accessed by column name, regardless of each file's header layout.

    ``rows`` has file_id, line_text, ``fields``, the header's ``width``, and ``places``: the header position of each
    column key in ``slots``. This lets a single query plan handle any number of header variants.
    """

    def __init__(self, headers: DataFrame, records: DataFrame) -> None:
        headers = headers.select(
            "file_id",
            F.size("names").alias("width"),
            F.expr(_COLUMN_KEYS_SQL).alias("slots"),
        )
        self.slots = _collect_column_keys(headers)
        all_keys = F.arrays_zip(
            F.lit([key.name for key in self.slots]).cast("array<string>").alias("name"),
            F.lit([key.repeat for key in self.slots])
            .cast("array<int>")
            .alias("repeat"),
        )
        positions = F.transform(
            all_keys, lambda key: F.array_position("slots", key).cast("int") - 1
        )
        layouts_df = headers.select("file_id", "width", positions.alias("places"))
        split_df = records.withColumn(
            "fields", evaluate_once(split_fields("line_text"))
        )
        self.rows = split_df.join(broadcast_if_small(layouts_df), "file_id")

    @property
    def names(self) -> list[str]:
        """The distinct column names across all files."""
        return [key.name for key in self.slots if key.repeat == 0]

    def place(self, key: ColumnKey) -> Column:
        """Return the column's zero-based position in the record's header, or -1 if it is missing."""
        return (
            F.get("places", self.slots.index(key)) if key in self.slots else F.lit(-1)
        )

    def field(self, key: ColumnKey) -> Column:
        """Return the column's raw value, or null if it is missing from the header or the record is too short."""
        return F.get("fields", self.place(key))


def _collect_column_keys(headers_df: DataFrame) -> list[ColumnKey]:
    """Collect the distinct column keys of all headers, in order of first appearance."""
    key_rows = (
        headers_df.select("file_id", F.posexplode("slots").alias("position", "slot"))
        .groupBy("slot")
        .agg(F.min(F.struct("file_id", "position")).alias("first_seen"))
        .take(MAX_COLUMNS + 1)
    )
    if len(key_rows) > MAX_COLUMNS:
        raise HeaderMismatchError(
            f"The headers hold more than {MAX_COLUMNS} different names"
        )
    return [
        ColumnKey(*row.slot) for row in sorted(key_rows, key=lambda row: row.first_seen)
    ]
