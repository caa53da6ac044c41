"""A single-writer, append-only log on shared storage, intended for a modest number of small records."""

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession

from cartflow.sources import files


class Journal:
    """A directory of sequentially numbered JSON files. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def __len__(self) -> int:
        return len(self._names())

    def append(self, **entry: object) -> None:
        files.write_text(
            self._spark, f"{self._folder}/{len(self):010}.json", json.dumps(entry)
        )

    def newest_first(self) -> Iterator[dict]:
        return (
            json.loads(files.read_text(self._spark, f"{self._folder}/{name}"))
            for name in reversed(self._names())
        )

    def latest(self) -> dict | None:
        return next(self.newest_first(), None)

    def _names(self) -> list[str]:
        return files.list_names(self._spark, self._folder, "*.json")
