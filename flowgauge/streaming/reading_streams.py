"""Streaming jobs that update tables from traffic readings, including late and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from flowgauge.domain import HISTORY_FEATURES, TARGET
from flowgauge.readings.features import (
    ARRIVAL_ORDER,
    STATION_HOUR,
    deduplicate_readings,
    is_high_traffic,
)
from flowgauge.readings.next_hour import RECENT_FIELDS, build_next_hour_state
from flowgauge.readings.validation import find_invalid_readings, is_valid
from flowgauge.session import concurrently
from flowgauge.sources.workspace import Workspace
from flowgauge.streaming.runner import BATCHES, run_available_batches, read_table_stream


def stream_hourly_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the latest valid reading per station and hour as readings and corrections arrive.

    The target table deduplicates by arrival order, so the stream is stateless and needs no watermark.
    """
    workspace = Workspace(spark, out_dir)
    hourly_table = workspace.table("live_hourly_readings", STATION_HOUR, ARRIVAL_ORDER)
    quarantine_table = workspace.table("live_quarantined_readings", ["reading_id"])

    def upsert_batch(batch_df: DataFrame) -> None:
        concurrently(
            spark,
            lambda: hourly_table.upsert(deduplicate_readings(batch_df)),
            lambda: quarantine_table.upsert(find_invalid_readings(batch_df)),
        )

    run_available_batches(
        read_table_stream(workspace, data_dir, "traffic_readings", batches),
        workspace,
        "hourly_readings",
        upsert_batch,
    )
    columns = ("reading_id", "received_at", "temp", "weather_main", "traffic_volume")
    return hourly_table.read().select(
        *STATION_HOUR, *columns, is_high_traffic().cast("int").alias(TARGET)
    )


def stream_next_hour_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the lag and rolling features used to score each station's next hour."""
    workspace = Workspace(spark, out_dir)
    features_table = workspace.table("next_hour_features", ["station_id"])

    def upsert_batch(batch_df: DataFrame) -> None:
        volumes_df = batch_df
        if features_table.exists():
            affected_stations = batch_df.select("station_id").distinct()
            existing_df = features_table.read(
                lambda df: df.join(affected_stations, "station_id", "left_semi")
            )
            volumes_df = volumes_df.unionByName(
                existing_df.select("station_id", inline("recent"))
            )
        features_table.upsert(build_next_hour_state(volumes_df))

    readings_df = read_table_stream(workspace, data_dir, "traffic_readings", batches)
    valid_df = readings_df.filter(is_valid(readings_df)).select(
        "station_id", *RECENT_FIELDS
    )
    run_available_batches(valid_df, workspace, "next_hour_features", upsert_batch)
    return features_table.read().select("station_id", "next_hour", *HISTORY_FEATURES)
