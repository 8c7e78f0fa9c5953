"""Helpers to read an input table as a stream and process all available data.

On restart, Spark replays any uncommitted micro-batch from the checkpoint. Every streaming job
upserts by key, so replays are idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowgauge.sources import files
from flowgauge.sources.tables import declared_schema, read_table, table_path
from flowgauge.sources.workspace import Workspace

BATCHES = 3

_MAX_FILES_PER_BATCH = 1000
_MIN_FILE_BYTES = 1 << 18
_MAX_FILE_BYTES = 128 << 20


def _split_into_files(
    df: DataFrame, path: str, table_name: str, workspace: Workspace, num_batches: int
) -> str:
    """Split a single-file table into multiple files, once per workspace, and return the staging directory."""
    spark = workspace.spark
    staging_table = workspace.table(f"inbox/{table_name}")
    source_fingerprint = {"file": files.get_path_fingerprint(spark, path)}
    if not staging_table.exists():
        workspace.write_document(f"inbox/{table_name}.json", source_fingerprint)
        batch_bytes = files.size(spark, path) / num_batches
        parallelism = min(
            spark.sparkContext.defaultParallelism, batch_bytes / _MIN_FILE_BYTES
        )
        staging_table.replace(
            df.repartition(
                num_batches * math.ceil(max(parallelism, batch_bytes / _MAX_FILE_BYTES))
            )
        )
    elif workspace.read_document(f"inbox/{table_name}.json") != source_fingerprint:
        raise ValueError(
            f"{path} has changed since its stream began. Keep a table that grows as a folder of files."
        )
    return staging_table.versions.newest()


def read_table_stream(
    workspace: Workspace, data_dir: str, table_name: str, num_batches: int = BATCHES
) -> DataFrame:
    """Stream a table with its declared schema, splitting existing files into about ``num_batches`` micro-batches.

    A directory is read in place, and later runs pick up newly added files. A single-file table is first
    split into multiple files, because Spark would otherwise process it in one micro-batch.
    """
    spark = workspace.spark
    path = table_path(data_dir, table_name)
    schema = declared_schema(table_name)
    df = read_table(spark, data_dir, table_name)
    source_dir = (
        path
        if files.is_folder(spark, path)
        else _split_into_files(df, path, table_name, workspace, num_batches)
    )
    num_files = files.count_input_files(spark.read.schema(schema).parquet(source_dir))
    files_per_batch = min(math.ceil(num_files / num_batches), _MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit state partitions for a low-cardinality stream, as each writes a file per batch."""
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_available_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], object],
    settings: Mapping[str, str] | None = None,
) -> None:
    """Resume from ``checkpoint_name``, call ``process_batch`` on each available micro-batch, then stop.

    For a streaming aggregation, each micro-batch contains only the updated groups. ``settings`` apply
    only to this query, which copies the session configuration when it starts.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", workspace.path(f"checkpoints/{checkpoint_name}")
    )
    with _override_spark_conf(workspace.spark, settings or {}):
        query = (
            writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
