"""Validate recorded responses from the health and prediction endpoints of deployed services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, nullif

from flowgauge.domain import CLASS_NAMES, FEATURES, TARGET, TASK_TYPE
from flowgauge.functions.columns import if_else, first_matching_name, is_true
from flowgauge.functions.json_values import (
    boolean_at,
    number_at,
    string_at,
    value_at,
    with_json_object,
)
from flowgauge.session import materialize
from flowgauge.sources.tables import read_table, repartition_small_input
from flowgauge.sources.workspace import Workspace

_HTTP_OK = 200


def _parse_responses(probes: DataFrame) -> DataFrame:
    with_health = with_json_object(
        repartition_small_input(probes), "health", col("health_body")
    )
    return with_json_object(with_health, "answer", col("predict_body"))


def _extract_model_version(response_col: str) -> Column:
    return nullif(string_at(col(response_col), "$.model_version"), lit(""))


def evaluate_probes(probes: DataFrame) -> DataFrame:
    """Check each probe for two HTTP 200 responses, a numeric prediction and a model version."""
    version = coalesce(
        _extract_model_version("answer"), _extract_model_version("health")
    )
    has_prediction = number_at(col("answer"), "$.prediction").isNotNull()
    is_http_ok = (col("health_status") == _HTTP_OK) & (
        col("predict_status") == _HTTP_OK
    )
    passed = is_true(is_http_ok & col("schema_valid"))
    return (
        _parse_responses(probes)
        .withColumn("model_version", version)
        .withColumn("schema_valid", has_prediction & col("model_version").isNotNull())
        .select(
            "probe_id",
            expr("trim(TRAILING '/' FROM api_url) AS base_url"),
            "model_version",
            "schema_valid",
            if_else(passed, "passed", "failed").alias("response_status"),
            (~passed).alias("retraining_required"),
            expr("model_version = expected_version AS version_matches"),
        )
    )


def _response_rules() -> dict[str, Column]:
    """Return the validation rules for the health and prediction responses, in evaluation order."""
    health_json = col("health")
    predict_json = col("answer")
    return {
        "health_call": (col("health_status") == _HTTP_OK) & health_json.isNotNull(),
        "health_state": (string_at(health_json, "$.status") == "healthy")
        & boolean_at(health_json, "$.model_loaded"),
        "task_type": string_at(health_json, "$.task_type") == TASK_TYPE,
        "health_version": _extract_model_version("health").isNotNull(),
        "feature_count": number_at(health_json, "$.feature_count") == len(FEATURES),
        "predict_call": (col("predict_status") == _HTTP_OK) & predict_json.isNotNull(),
        "prediction": number_at(predict_json, "$.prediction").isin(0, 1),
        "prediction_label": string_at(predict_json, "$.prediction_label").isin(
            *CLASS_NAMES
        ),
        "predict_version": _extract_model_version("answer").isNotNull(),
        "target": string_at(predict_json, "$.target") == TARGET,
        "confidence": value_at(predict_json, "$.confidence").isNotNull(),
    }


def audit_responses(probes: DataFrame) -> DataFrame:
    """Count probes by expected version and outcome, which is the first failed rule or ``passed``."""
    violations = {name: ~is_true(rule) for name, rule in _response_rules().items()}
    outcomes = _parse_responses(probes).select(
        coalesce("expected_version", lit("unknown")).alias("expected_version"),
        first_matching_name(violations, "passed").alias("outcome"),
    )
    counts = outcomes.groupBy("expected_version", "outcome").agg(
        count("*").alias("probes")
    )
    # Window partitions stay small: each version has at most one row per outcome.
    version_total = F.sum("probes").over(Window.partitionBy("expected_version"))
    return counts.withColumn("version_share", col("probes") / version_total)


def api_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate every recorded API probe and compare the served model version with the expected one."""
    results = materialize(evaluate_probes(read_table(spark, data_dir, "api_probes")))
    report = results.withColumn("status", col("response_status"))
    Workspace(spark, out_dir).write_report("api_monitoring_report.json", report)
    return results


def smoke_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate recorded responses against the API contract and report failure rates per version."""
    return audit_responses(read_table(spark, data_dir, "api_probes"))
