"""Checks for train/test overlap and target leakage, which inflate a run's test metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, bool_or, col, count_if, expr, lit

from flowgauge.domain import TARGET, TARGET_SOURCE
from flowgauge.functions.columns import is_true
from flowgauge.sources.tables import read_table


def detect_leakage(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each run's test records that also appear in another split, and flag use of the target as a feature."""
    is_test = col("split_name") == "test"
    overlap = (
        predictions.groupBy("run_id", "record_id")
        .agg(bool_or(is_test).alias("tested"), bool_or(~is_test).alias("seen"))
        .groupBy("run_id")
        .agg(
            count_if("tested").alias("test_records"),
            count_if(col("tested") & col("seen")).alias("leaked_records"),
        )
    )
    uses_target = arrays_overlap("feature_columns", lit([TARGET_SOURCE, TARGET]))
    return (
        overlap.join(
            runs.select("run_id", uses_target.alias("target_in_features")),
            "run_id",
            "left",
        )
        .withColumn("target_in_features", is_true(col("target_in_features")))
        .withColumn("passed", expr("leaked_records = 0 AND NOT target_in_features"))
    )


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that used test records for training or model selection, or used the target as a feature."""
    return detect_leakage(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "model_runs"),
    )
