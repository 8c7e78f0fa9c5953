"""Spark session setup and session utilities shared by jobs."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flowgauge.sources import files

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce query planning overhead, which adds up in jobs that run many queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("flowgauge").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flowgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/flowgauge-{spark.sparkContext.applicationId}"


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the application directory."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def folder_for_input(spark: SparkSession, prefix: str, path: str) -> str:
    """Return a path under the application directory that is stable until the input at ``path`` changes."""
    digest = hashlib.sha256(
        files.get_path_fingerprint(spark, path).encode()
    ).hexdigest()
    return f"{application_folder(spark)}/{prefix}-{digest[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even on executors that don't have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    with _ship_lock:
        # If the package is not a directory, it was submitted as a --py-files archive and executors already have it.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        if _is_local(spark):
            search_path = filter(
                None, [sc.environment.get("PYTHONPATH"), str(package_dir.parent)]
            )
            sc.environment["PYTHONPATH"] = os.pathsep.join(search_path)
        else:
            zip_path = f"{fresh_folder(spark, 'code')}/flowgauge-tasks.zip"
            files.write_bytes(spark, zip_path, _zipped(package_dir))
            sc.addPyFile(zip_path)
        _shipped_to.add(sc.applicationId)


def _zipped(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
