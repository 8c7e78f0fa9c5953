"""Small-file I/O and directory listing on any Hadoop-compatible file system. Nothing here deletes or overwrites."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint for change detection, made of the qualified path, size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return f"{qualify_path(spark, path)} {size(spark, path)} {fs.getFileStatus(hadoop_path).getModificationTime()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, as reported by Spark's file sources."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_existing_paths(
    spark: SparkSession, directory: str, patterns: Sequence[str]
) -> list[str]:
    """Return the paths in ``directory`` that match any of ``patterns``, which may be names or globs."""
    if not patterns:
        return []
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    fs, glob_path = _resolve_hadoop_path(
        spark, f"{escaped_dir}/{{{','.join(patterns)}}}"
    )
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df``, avoiding the Py4J call per path that ``DataFrame.inputFiles`` makes."""
    return len(df._jdf.inputFiles())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def concatenate(
    spark: SparkSession, path: str, part_paths: Sequence[str], header: bytes = b""
) -> None:
    """Concatenate ``header`` and the files in ``part_paths`` into a new file, using a 1 MiB buffer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(header)
        for part_fs, part_path in (
            _resolve_hadoop_path(spark, part_path) for part_path in part_paths
        ):
            with closing(part_fs.open(part_path)) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, 1 << 20
                )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
