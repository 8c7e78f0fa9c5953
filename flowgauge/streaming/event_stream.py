"""Hourly aggregation of an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, timestamp_micros

from flowgauge.functions.clock import MICROS_PER_HOUR, epoch_micros, truncate_to_hour
from flowgauge.functions.columns import finite
from flowgauge.sources.workspace import Workspace
from flowgauge.streaming.runner import (
    BATCHES,
    run_available_batches,
    small_state_settings,
    read_table_stream,
)


def aggregate_hourly_events(
    events_df: DataFrame, close_after: str | None = None
) -> DataFrame:
    """Compute the event count and the sum and maximum of finite values per hour and event type."""
    hour_start = truncate_to_hour(col("ts"))
    value = finite(col("value"))
    windowed_df = events_df.filter(col("ts").isNotNull()).select(
        hour_start.alias("hour_start"),
        # Watermarks require a TIMESTAMP column, so interpret the TIMESTAMP_NTZ value as UTC.
        timestamp_micros(epoch_micros(hour_start) + MICROS_PER_HOUR).alias("hour_end"),
        coalesce("event_type", lit("unknown")).alias("event_type"),
        "value",
    )
    if close_after:
        windowed_df = windowed_df.withWatermark("hour_end", close_after)
    return (
        windowed_df.groupBy("hour_start", "hour_end", "event_type")
        .agg(
            count("*").alias("event_count"),
            F.sum(value).alias("value_sum"),
            F.max(value).alias("value_max"),
        )
        .drop("hour_end")
    )


def stream_hourly_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
    close_after: str | None = None,
) -> DataFrame:
    """Incrementally update hourly counts and totals per event type.

    By default there is no watermark: late events are always accepted, and the state store retains three
    aggregates per hour and type indefinitely. ``close_after`` sets a watermark delay, such as "3 days".
    Hours that far behind the latest one are evicted from state, and their late events are dropped.
    """
    workspace = Workspace(spark, out_dir)
    totals_table = workspace.table("hourly_events", ["hour_start", "event_type"])
    events_df = read_table_stream(workspace, data_dir, "events", batches)
    run_available_batches(
        aggregate_hourly_events(events_df, close_after),
        workspace,
        "hourly_events",
        totals_table.upsert,
        small_state_settings(spark),
    )
    return totals_table.read()
