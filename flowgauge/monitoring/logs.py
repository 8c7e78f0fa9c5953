"""Log parsing, request tracing and error rates for the scoring service."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from flowgauge.functions.columns import first_matching_name, alias_columns
from flowgauge.functions.json_values import (
    integer_at,
    number_at,
    string_at,
    with_json_object,
)
from flowgauge.operators.joins import skew_aware_join
from flowgauge.session import materialize
from flowgauge.sources.tables import read_table, repartition_small_input
from flowgauge.sources.workspace import Workspace

STARTED = "prediction_request_started"
COMPUTED = "predictions_computed"
RESPONDED = "response_sent"
# Maps each event that ends a request to its outcome.
TERMINAL_EVENTS = {
    RESPONDED: "ok",
    "validation_error": "invalid",
    "prediction_failed": "failed",
}

_TERMINAL_FIELDS = ("latency_ms", "prediction_count", "model_version", "error_type")


def parse_logs(logs: DataFrame, *events: str) -> DataFrame:
    """Extract JSON message fields into columns, using null for missing fields or type mismatches.

    Pass ``events`` to skip parsing lines that cannot match them. Duplicate lines are retained;
    deduplicate after selecting columns to avoid shuffling the message text.
    """
    if events:
        # The event name appears verbatim in the message unless it is written with Unicode escapes.
        logs = logs.filter(
            reduce(
                operator.or_,
                (col("message").contains(text) for text in (*events, r"\u")),
            )
        )
    fields = col("fields")
    string_fields = ("event", "request_id", "model_version", "error_type")
    columns = {
        **{name: string_at(fields, f"$.{name}") for name in string_fields},
        **{
            name: number_at(fields, f"$.{name}")
            for name in ("latency_ms", "execution_time_ms")
        },
        "prediction_count": integer_at(fields, "$.prediction_count"),
    }
    return with_json_object(logs, "fields", col("message")).select(
        *logs.columns, *alias_columns(columns)
    )


def read_parsed_logs(spark: SparkSession, data_dir: str, *events: str) -> DataFrame:
    return parse_logs(
        repartition_small_input(read_table(spark, data_dir, "service_logs")), *events
    )


def is_request_event() -> Column:
    return col("event").isNotNull() & col("request_id").isNotNull()


def is_terminal_event() -> Column:
    return col("event").isin(*TERMINAL_EVENTS)


def trace_requests(parsed_logs: DataFrame) -> DataFrame:
    """Return one row per request with its start time, execution time and outcome."""
    event = col("event")

    def get_latest_event(condition: Column, *fields: str) -> Column:
        return F.max(when(condition, struct("logged_at", "log_id", *fields)))

    events = parsed_logs.filter(is_request_event()).select(
        "request_id",
        "log_id",
        "logged_at",
        "event",
        "execution_time_ms",
        *_TERMINAL_FIELDS,
    )
    requests = (
        events.distinct()
        .groupBy("request_id")
        .agg(
            count("*").alias("event_count"),
            F.min(when(event == STARTED, col("logged_at"))).alias("started_at"),
            get_latest_event(event == COMPUTED, "execution_time_ms").alias("computed"),
            get_latest_event(is_terminal_event(), "event", *_TERMINAL_FIELDS).alias(
                "closing"
            ),
        )
    )
    outcomes = {
        outcome: col("closing.event") == name
        for name, outcome in TERMINAL_EVENTS.items()
    }
    return requests.select(
        "request_id",
        "event_count",
        "started_at",
        "computed.execution_time_ms",
        first_matching_name(outcomes, "open").alias("outcome"),
        col("closing.logged_at").alias("ended_at"),
        *(f"closing.{name}" for name in _TERMINAL_FIELDS),
    )


def count_daily_outcomes(parsed_logs: DataFrame) -> DataFrame:
    """Count terminal events by day, event and error type, with each group's share of the daily total."""
    terminal_events = parsed_logs.filter(is_terminal_event()).select(
        "log_id",
        col("logged_at").cast("date").alias("log_date"),
        "event",
        coalesce("error_type", lit("none")).alias("error_type"),
    )
    counts = materialize(
        terminal_events.distinct()
        .groupBy("log_date", "event", "error_type")
        .agg(count("*").alias("event_count"))
    )
    daily_totals = counts.groupBy("log_date").agg(
        F.sum("event_count").alias("day_total")
    )
    share = col("event_count") / col("day_total")
    return skew_aware_join(counts, daily_totals, ["log_date"]).select(
        *counts.columns, share.alias("day_share")
    )


def request_traces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build request traces from the logs, and write lines that aren't request events to a separate table."""
    non_event_message = when(~is_request_event(), col("message"))
    parsed_logs = materialize(
        read_parsed_logs(spark, data_dir).withColumn("message", non_event_message)
    )
    other_lines = parsed_logs.dropna(subset="message").select(
        "log_id", "pod", "logged_at", "message"
    )
    Workspace(spark, out_dir).table("other_log_lines").replace(other_lines.distinct())
    return trace_requests(parsed_logs)


def service_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts and rates of completed requests by outcome and error type."""
    return count_daily_outcomes(read_parsed_logs(spark, data_dir, *TERMINAL_EVENTS))
