"""Streaming jobs for the scoring service: request scoring, latency SLA monitoring and timeout alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    make_dt_interval,
    pmod,
    sort_array,
    struct,
    when,
)

from flowgauge.functions.clock import epoch_day, truncate_to_hour
from flowgauge.functions.columns import first_matching_name
from flowgauge.learners.store import SavedModel
from flowgauge.modeling.training import load_or_train
from flowgauge.monitoring.latency import LATENCY_LIMIT_MS, latency_samples
from flowgauge.monitoring.logs import (
    TERMINAL_EVENTS,
    RESPONDED,
    STARTED,
    is_terminal_event,
    parse_logs,
)
from flowgauge.serving.requests import rejected_requests, screen
from flowgauge.serving.scoring import answer_requests
from flowgauge.session import materialize
from flowgauge.sources.workspace import Workspace
from flowgauge.streaming.runner import BATCHES, run_available_batches, read_table_stream

CLIENT_TIMEOUT_SECONDS = 10
REQUEST_BUCKETS = 16


def build_responses(model: SavedModel, validated_df: DataFrame) -> DataFrame:
    """Build one response per request, accepted or rejected, with predictions ordered by record index."""
    sorted_predictions = sort_array(
        collect_list(struct("record_index", "prediction", "confidence"))
    )
    predictions_df = (
        answer_requests(model, validated_df)
        .groupBy("payload_id")
        .agg(sorted_predictions.alias("answers"))
    )
    return validated_df.join(predictions_df, "payload_id", "left").select(
        "payload_id",
        "received_at",
        "accepted",
        "error_code",
        coalesce(array_size("answers"), lit(0)).alias("prediction_count"),
        coalesce("answers.prediction", array()).alias("predictions"),
        coalesce("answers.confidence", array()).alias("confidences"),
    )


def aggregate_hourly_latency(
    samples_df: DataFrame, limit_ms: float = LATENCY_LIMIT_MS
) -> DataFrame:
    """Compute hourly latency statistics and whether p99 latency is below the limit.

    No sort is needed: p99 is below the limit exactly when more than 99% of the samples are.
    """
    hourly_df = samples_df.groupBy("hour_start").agg(
        count("*").alias("samples"),
        count_if(col("latency_ms") >= limit_ms).alias("slow_count"),
        avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    return hourly_df.withColumn(
        "sla_met", expr("samples - slow_count > samples * 99 div 100")
    )


def aggregate_request_times(logs_df: DataFrame) -> DataFrame:
    """Return the earliest start and end timestamps for each request in the parsed logs."""
    is_start = col("event") == STARTED
    logged_at = col("logged_at")
    return (
        logs_df.filter(col("request_id").isNotNull() & (is_start | is_terminal_event()))
        .groupBy("request_id")
        .agg(
            F.min(when(is_start, logged_at)).alias("started_at"),
            F.min(when(is_terminal_event(), logged_at)).alias("ended_at"),
        )
    )


def classify_request_alert(timeout_seconds: int = CLIENT_TIMEOUT_SECONDS) -> Column:
    """Return the alert type for a row of :func:`aggregate_request_times`, or null if none applies."""
    started_at = col("started_at")
    ended_at = col("ended_at")
    alert_conditions = {
        "no_answer": started_at.isNotNull() & ended_at.isNull(),
        "late_answer": ended_at - started_at
        > make_dt_interval(secs=lit(timeout_seconds)),
    }
    return first_matching_name(alert_conditions)


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Validate and score streaming requests, responding to each exactly once.

    The response table tracks which requests have been processed, so it is written last in each micro-batch.
    """
    model = load_or_train(spark, data_dir, out_dir)
    workspace = Workspace(spark, out_dir)
    responses_table = workspace.table(
        "responses", ["payload_id"], partition=epoch_day(col("received_at"))
    )
    quarantine_table = workspace.table("live_quarantined_requests", ["payload_id"])

    def score_batch(batch_df: DataFrame) -> None:
        requests_df = batch_df.distinct()
        if responses_table.exists():
            existing_df = responses_table.read(
                partitions=responses_table.partitions_of(batch_df)
            )
            requests_df = requests_df.join(existing_df, "payload_id", "left_anti")
        validated_df = materialize(screen(requests_df))
        quarantine_table.upsert(rejected_requests(validated_df))
        responses_table.upsert(build_responses(model, validated_df))

    run_available_batches(
        read_table_stream(workspace, data_dir, "predict_requests", batches),
        workspace,
        "responses",
        score_batch,
    )
    return responses_table.read().drop("received_at")


def stream_latency_sla(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the hourly latency SLA on the service's log stream.

    Duplicate log lines can arrive arbitrarily late. To avoid holding every log ID in streaming state, samples
    are upserted by ID, and the hours affected by a micro-batch are recomputed from their daily partitions only.
    """
    workspace = Workspace(spark, out_dir)
    samples_table = workspace.table(
        "latency_samples", ["log_id"], partition=epoch_day(col("hour_start"))
    )
    hourly_table = workspace.table("hourly_latency", ["hour_start"])

    def update_hourly_latency(batch_df: DataFrame) -> None:
        hour_start = truncate_to_hour(col("logged_at")).alias("hour_start")
        incoming_df = samples_table.upsert(
            latency_samples(parse_logs(batch_df, RESPONDED), hour_start)
        )
        # Safe to broadcast: there is at most one row per calendar hour.
        hours_df = broadcast(incoming_df.select("hour_start").distinct())
        samples_df = samples_table.read(
            lambda df: df.join(hours_df, "hour_start", "left_semi"),
            samples_table.partitions_of(incoming_df),
        )
        hourly_table.upsert(aggregate_hourly_latency(samples_df))

    run_available_batches(
        read_table_stream(workspace, data_dir, "service_logs", batches),
        workspace,
        "hourly_latency",
        update_hourly_latency,
    )
    return hourly_table.read()


def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Flag requests that did not end within the client timeout, and retract alerts resolved by late-arriving logs.

    Lateness is unbounded, so the stream is stateless. Start and end timestamps are stored in a table
    bucketed by request ID, and each micro-batch merges only the requests it contains.
    """
    workspace = Workspace(spark, out_dir)
    alerts_table = workspace.table("request_alerts", ["request_id"])
    times_table = workspace.table(
        "request_times",
        ["request_id"],
        partition=pmod(F.hash("request_id"), REQUEST_BUCKETS),
    )

    def update_alerts(batch_df: DataFrame) -> None:
        merged_df = incoming_df = materialize(
            aggregate_request_times(batch_df).withColumn("had_alert", lit(False))
        )
        if times_table.exists():
            buckets = times_table.partitions_of(incoming_df)
            existing_df = times_table.read(
                lambda df: df.join(incoming_df, "request_id", "left_semi"), buckets
            )
            union_df = incoming_df.unionByName(
                existing_df.withColumn(
                    "had_alert", classify_request_alert().isNotNull()
                )
            )
            min_timestamps = (
                F.min(name).alias(name) for name in ("started_at", "ended_at")
            )
            merged_df = materialize(
                union_df.groupBy("request_id").agg(
                    *min_timestamps, bool_or("had_alert").alias("had_alert")
                )
            )
        # A null alert is written only to retract a previous alert for that request.
        alerts_table.upsert(
            merged_df.withColumn("alert", classify_request_alert())
            .filter("had_alert OR alert IS NOT NULL")
            .drop("had_alert")
        )
        times_table.upsert(merged_df.drop("had_alert"))

    logs_df = parse_logs(
        read_table_stream(workspace, data_dir, "service_logs", batches),
        STARTED,
        *TERMINAL_EVENTS,
    )
    run_available_batches(logs_df, workspace, "request_alerts", update_alerts)
    return alerts_table.read().dropna(subset="alert")
