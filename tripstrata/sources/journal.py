"""Persistent job state, stored as numbered JSON entries in a folder. The latest entry is the current state."""

import json
import re
import uuid

from pyspark.sql import SparkSession

from tripstrata.sources import storage

_ENTRY_NAME_PATTERN = re.compile(r"(\d+)\.json")


class Journal:
    """An append-only log of immutable entries, each committed atomically.

    ``number`` and ``entry`` hold the latest entry as of construction or the last ``append``. For an empty journal,
    they are 0 and an empty dict.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        matches = (
            _ENTRY_NAME_PATTERN.fullmatch(file.name)
            for file in storage.list_files(spark, folder)
        )
        self.number: int = max((int(match[1]) for match in matches if match), default=0)
        self.entry: dict = (
            json.loads(storage.read_text(spark, self._location(self.number)))
            if self.number
            else {}
        )

    def append(self, entry: dict) -> None:
        """Commit the next entry. Raises ``StorageError`` if a concurrent run has already committed it."""
        temp_path = storage.child(self._folder, f"draft-{uuid.uuid4().hex}")
        storage.write_text(self._spark, temp_path, json.dumps(entry))
        storage.move(self._spark, temp_path, self._location(self.number + 1))
        self.number += 1
        self.entry = entry

    def _location(self, number: int) -> str:
        return storage.child(self._folder, f"{number:08d}.json")
