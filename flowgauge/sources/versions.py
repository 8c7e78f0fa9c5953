"""Versioned outputs, stored as numbered subdirectories that are visible to readers only once committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from flowgauge.sources import files

_SUCCESS_MARKER = "_SUCCESS"


class VersionStore:
    """Manages the numbered version directories of one output. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.folder)
            if name[:8].isdigit()
        ]

    def begun(self) -> bool:
        """Return whether the directory contains any versions, as opposed to date-named files or subdirectories."""
        return bool(
            files.find_existing_paths(self.spark, self.folder, ["0" + "[0-9]" * 7])
        )

    def newest_first(self) -> Iterator[str]:
        """Iterate over the paths of committed versions, newest first."""
        paths = (f"{self.folder}/{name}" for name in reversed(self._names()))
        return (
            path
            for path in paths
            if files.exists(self.spark, f"{path}/{_SUCCESS_MARKER}")
        )

    def newest(self) -> str | None:
        return next(self.newest_first(), None)

    @contextmanager
    def adding(self, suffix: str = "") -> Iterator[str]:
        """Yield the next version's path, then commit it with a ``_SUCCESS`` marker unless the block raises."""
        next_version = max((int(name[:8]) for name in self._names()), default=0) + 1
        path = f"{self.folder}/{next_version:08d}{suffix}"
        yield path
        if not files.exists(self.spark, f"{path}/{_SUCCESS_MARKER}"):
            files.write_bytes(self.spark, f"{path}/{_SUCCESS_MARKER}", b"")
