"""Model registry: maps each model version to its accepted run and tracks the current version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    isnull,
    lit,
    sort_array,
)

from flowgauge.domain import FEATURES, FIRST_VERSION, TASK_TYPE
from flowgauge.functions.clock import wall_time
from flowgauge.functions.columns import if_else, first_matching_name, is_true
from flowgauge.functions.json_values import boolean_at
from flowgauge.operators.latest import latest_per_key, mark_latest
from flowgauge.operators.ordering import with_cumulative_weight
from flowgauge.session import concurrently, materialize
from flowgauge.sources.tables import SCHEMAS, read_table, create_small_dataframe
from flowgauge.sources.workspace import Table, Workspace

ENTRY_KEY = ("model_name", "model_version")
ENTRY_COLUMNS = (*ENTRY_KEY, "run_id", "trained_at", "data_hash", "metrics")

_HISTORY_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "f1_macro",
    "f1_weighted",
    "roc_auc",
)


def build_promotion_log(decisions: DataFrame) -> DataFrame:
    """Return the promotion decision and its source for each run in the output of :func:`decide_promotions`."""
    return decisions.select(
        "run_id",
        *ENTRY_KEY,
        "metrics.accuracy",
        if_else(isnull("reported"), "embedded", "report").alias("gate_source"),
        if_else(col("accepted"), "accepted", "rejected").alias("promotion_decision"),
        is_true(col("reported") != col("gate_passed")).alias("sources_disagree"),
    )


def find_entry(entries: DataFrame, model_name: str, model_version: str) -> DataFrame:
    """Return the registry entry for a model version, or an empty DataFrame if it is not registered."""
    return entries.filter(
        (col("model_name") == model_name) & (col("model_version") == model_version)
    )


def check_servable(runs: DataFrame) -> DataFrame:
    """Check that each run's features, feature order and task type exactly match the serving contract."""
    expected_features = lit(list(FEATURES))
    actual_features = array_compact(coalesce("feature_columns", array()))
    mismatches = {
        "feature_mismatch": ~col("feature_columns").eqNullSafe(expected_features),
        "task_mismatch": ~col("task_type").eqNullSafe(TASK_TYPE),
    }
    return runs.select(
        "run_id",
        first_matching_name(mismatches, "servable").alias("verdict"),
        array_except(expected_features, actual_features).alias("missing_features"),
        sort_array(array_except(actual_features, expected_features)).alias(
            "extra_features"
        ),
    )


def model_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag saved models whose feature list or task type violates the serving contract."""
    return check_servable(read_table(spark, data_dir, "model_runs"))
