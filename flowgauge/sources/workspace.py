"""Versioned storage for a job's output tables and reports.

Every write goes to a new numbered subdirectory, which is committed once its ``_SUCCESS`` marker exists.
An interrupted job therefore leaves the previous state readable, even on object stores, and nothing is
ever overwritten. Cleanup of superseded versions is left to the storage retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flowgauge.operators.latest import latest_per_key
from flowgauge.session import concurrently, fresh_folder
from flowgauge.sources import files
from flowgauge.sources.versions import VersionStore

_MERGE_CONFIG_FILE = "_keys_and_order.json"
_SCHEMA_FILE = "_schema.json"
_PARTITION = "partition"
_CHANGES_SUFFIX = "-changes"
# Marks a compacted change set, which supersedes all earlier ones since the last full snapshot.
_ALL_CHANGES_SUFFIX = "-all-changes"
_MOST_CHANGE_SETS = 32
_REWRITE_AT_SHARE = 0.25


class Table:
    """A merge-on-read Parquet table, made up of the latest full snapshot and subsequent change sets.

    With ``keys``, a new row replaces the existing row with the same key, unless the existing row ranks
    higher by ``order``. Such writes are idempotent, and their cost is proportional to the size of the change.

    ``partition`` is an integer expression that must be equal for all rows with the same key. When set,
    each version has one directory per value, which lets readers prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.order = list(order)
        self.partition = partition
        self.versions = VersionStore(spark, folder)
        self._schema = None

    def exists(self) -> bool:
        return self.versions.newest() is not None

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as a full snapshot and return them as read back from storage."""
        return self._write(rows, "", partition_by)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` as one change set and return them as read back from storage."""
        return self._write(rows, _CHANGES_SUFFIX)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, creating the table if it does not exist."""
        base_path, change_paths = self._live_paths()
        if len(change_paths) >= _MOST_CHANGE_SETS:
            # Compact to keep reads fast. Rewrite the snapshot only once changes are a significant fraction of its size.
            changed_bytes = sum(files.size(self.spark, path) for path in change_paths)
            if base_path and changed_bytes < _REWRITE_AT_SHARE * files.size(
                self.spark, base_path
            ):
                self._write(
                    self._winners(self._in_sequence(change_paths)), _ALL_CHANGES_SUFFIX
                )
            else:
                self.replace(self.read())
        return self.append(rows)

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return [value for (value,) in rows.select(self.partition).distinct().collect()]

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally pruned to ``partitions``. ``key_filter`` filters by key before merging."""
        base_path, change_paths = self._live_paths()
        paths = [base_path, *change_paths] if base_path else change_paths
        if not paths:
            raise FileNotFoundError(f"No finished table in {self.versions.folder}")
        if len(paths) == 1 or not self.keys:
            return key_filter(self._scan(paths, partitions))

        changes_df = key_filter(self._in_sequence(change_paths, partitions))
        if base_path is None:
            return self._winners(changes_df)
        # Snapshot rows with no matching change bypass the merge.
        base_df = key_filter(self._scan([base_path], partitions))
        changed_keys = changes_df.select(*self.keys)
        if self.order:
            matched_df = base_df.join(changed_keys, self.keys, "left_semi")
            changes_df = changes_df.unionByName(
                matched_df.withColumn("_sequence", lit(-1))
            )
        unchanged_df = base_df.join(changed_keys, self.keys, "left_anti")
        return self._winners(changes_df).unionByName(unchanged_df)

    def _in_sequence(
        self, change_paths: Sequence[str], partitions: Collection[int] | None = None
    ) -> DataFrame:
        scans = enumerate(self._scan([path], partitions) for path in change_paths)
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("_sequence", lit(index)) for index, df in scans),
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, [*self.order, "_sequence"]).drop(
            "_sequence"
        )

    def _live_paths(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest full snapshot, if any, and of its active change sets, oldest first."""
        change_paths: list[str] = []
        for path in self.versions.newest_first():
            if not path.endswith(_CHANGES_SUFFIX):
                return path, change_paths
            if not (change_paths and change_paths[0].endswith(_ALL_CHANGES_SUFFIX)):
                change_paths.insert(0, path)
        return None, change_paths

    def _write(
        self, rows: DataFrame, suffix: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self._schema = rows.schema
        if partition_by:
            # Rebalance to avoid small files while still splitting a skewed partition across many tasks.
            rows = rows.hint("rebalance", *partition_by)
        elif self.partition is not None:
            rows = rows.withColumn(_PARTITION, self.partition)
            partition_by = [_PARTITION]
        with self.versions.adding(suffix) as path:
            files.write_bytes(
                self.spark,
                f"{path}/{_MERGE_CONFIG_FILE}",
                json.dumps([self.keys, self.order]).encode(),
            )
            files.write_bytes(
                self.spark, f"{path}/{_SCHEMA_FILE}", self._schema.json().encode()
            )
            rows.write.parquet(path, mode="append", partitionBy=list(partition_by))
        return self._scan([path])

    def _scan(
        self, paths: Sequence[str], partitions: Collection[int] | None = None
    ) -> DataFrame:
        if self._schema is None:
            self._schema = StructType.fromJson(
                json.loads(files.read_bytes(self.spark, f"{paths[0]}/{_SCHEMA_FILE}"))
            )
        if partitions is not None:
            partition_dirs = [f"{_PARTITION}={value}" for value in partitions]
            paths = [
                match
                for path in paths
                for match in files.find_existing_paths(self.spark, path, partition_dirs)
            ]
        df = self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=len(paths) > 1
        )
        return df.select(*self._schema.names)


class Workspace:
    """A job's output directory, with data under ``tables/NAME`` and reports under ``reports/NAME.FORMAT``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Use ``root`` as the output directory, defaulting to a new one under the cluster's shared directory."""
        self.spark = spark
        self.root = str(root).rstrip("/") if root else fresh_folder(spark, "job")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        partition: Column | None = None,
    ) -> Table:
        return Table(self.spark, self.path(f"tables/{name}"), keys, order, partition)

    def read_table(self, name: str) -> DataFrame:
        """Read a table's current rows, using the merge keys and ordering that it was written with."""
        latest_path = self.table(name).versions.newest()
        merge_config = (
            json.loads(
                files.read_bytes(self.spark, f"{latest_path}/{_MERGE_CONFIG_FILE}")
            )
            if latest_path
            else ()
        )
        return self.table(name, *merge_config).read()

    def report(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self.path(f"reports/{name}"))

    def write_report(self, name: str, rows: DataFrame) -> None:
        """Write rows in the format given by the extension of ``name``: ``.json`` (JSON Lines), ``.csv`` or ``.txt``."""
        formats = {
            "json": ("json", {"ignoreNullFields": False}),
            "csv": ("csv", {"header": True, "escape": '"'}),
            "txt": ("text", {}),
        }
        file_format, options = formats[name.rpartition(".")[2]]
        with self.report(name).adding() as path:
            rows.write.save(path, file_format, **options)

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        concurrently(
            self.spark,
            *(partial(self.write_report, *report) for report in reports.items()),
        )

    def write_document(self, name: str, content: Mapping[str, Any]) -> None:
        """Write one small JSON document, such as settings or a summary."""
        text = json.dumps(content, indent=2, sort_keys=True, default=str)
        with self.report(name).adding() as path:
            files.write_bytes(self.spark, f"{path}/document.json", text.encode())

    def read_document(self, name: str) -> dict[str, Any] | None:
        """Return the latest version of the JSON document ``name``, or None if it does not exist."""
        path = self.report(name).newest()
        return (
            json.loads(files.read_bytes(self.spark, f"{path}/document.json"))
            if path
            else None
        )
