"""Per-run classification metrics, computed from logged predictions.

Predictions are aggregated into outcome counts (TP, FP, TN, FN) in one scan, and reports are derived from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from flowgauge.domain import CLASS_NAMES
from flowgauge.functions.columns import (
    at_least,
    is_below,
    if_else,
    is_true,
    alias_columns,
    unpivot_rows,
    safe_divide,
)
from flowgauge.operators.joins import skew_aware_join
from flowgauge.operators.metrics import (
    CLASS_METRICS,
    COUNT_METRICS,
    HEADLINE_METRICS,
    OUTCOMES,
    ConfusionMatrix,
    approximate_auc,
    count_outcomes,
    outcomes_with_auc,
)
from flowgauge.session import materialize
from flowgauge.sources.tables import read_table
from flowgauge.sources.workspace import Workspace

QUALITY_TARGET = 0.975
CLASS_GAP_LIMIT = 0.05


def filter_valid_predictions(
    predictions: DataFrame, split_name: str | None = None
) -> DataFrame:
    """Keep rows whose label and prediction are both 0 or 1, optionally restricted to one split."""
    valid_df = predictions.filter("label IN (0, 1) AND prediction IN (0, 1)")
    return valid_df.filter(col("split_name") == split_name) if split_name else valid_df


def read_valid_predictions(
    spark: SparkSession, data_dir: str, split_name: str | None = None
) -> DataFrame:
    return filter_valid_predictions(
        read_table(spark, data_dir, "predictions"), split_name
    )


def read_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's TP, FP, TN and FN counts on its test split."""
    return count_outcomes(read_valid_predictions(spark, data_dir, "test"), ["run_id"])


def compute_summary_metrics(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Compute the nine summary metrics as columns, from outcome counts and ROC AUC."""
    return outcomes.select(*keys, *ConfusionMatrix().metrics(*COUNT_METRICS), "roc_auc")


def unpivot_metrics(metrics: DataFrame, target: float = QUALITY_TARGET) -> DataFrame:
    """Unpivot to one row per run and summary metric, and flag whether each value meets ``target``."""
    long_df = metrics.unpivot(
        "run_id", list(HEADLINE_METRICS), "metric", "metric_value"
    )
    return long_df.withColumn("passes", at_least(col("metric_value"), target))


def summarize_fold_metrics(fold_outcomes: DataFrame) -> DataFrame:
    """Return one row per run, summary metric and fold, with the mean and standard deviation across folds."""
    # Predictions are already aggregated, so each window partition has only one row per fold.
    metric_window = Window.partitionBy("run_id", "metric")
    return (
        compute_summary_metrics(fold_outcomes, "run_id", "fold")
        .unpivot(["run_id", "fold"], list(HEADLINE_METRICS), "metric", "fold_value")
        .select(
            "run_id",
            "metric",
            "fold",
            "fold_value",
            avg("fold_value").over(metric_window).alias("fold_mean"),
            stddev_pop("fold_value").over(metric_window).alias("fold_std"),
        )
    )


def build_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Return the four cells of each run's confusion matrix, as counts and normalized by true label."""
    matrix = ConfusionMatrix()
    cells = (
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(name).alias("cell_count"),
            safe_divide(
                col(name), matrix.positives if label else matrix.negatives
            ).alias("label_share"),
        )
        for name, (label, prediction) in OUTCOMES.items()
    )
    return outcomes.select("run_id", inline(array(*cells)))


def build_classification_report(outcomes: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    matrix = ConfusionMatrix()
    rows = {
        name: {metric: class_matrix.metric(metric) for metric in CLASS_METRICS}
        | {"support": class_matrix.positives}
        for name, class_matrix in zip(CLASS_NAMES, matrix.classes())
    }
    total_support = {"support": matrix.rows}
    rows["macro avg"] = {
        metric: sum(matrix.per_class(metric)) / 2 for metric in CLASS_METRICS
    } | total_support
    rows["weighted avg"] = {
        metric: matrix.weighted(metric) for metric in CLASS_METRICS
    } | total_support
    return outcomes.select(
        "run_id", unpivot_rows("row_name", rows), *matrix.metrics("accuracy")
    )


def min_class_metric(matrix: ConfusionMatrix) -> Column:
    """Return the lowest precision, recall or F1 across both classes."""
    return least(
        *(value for metric in CLASS_METRICS for value in matrix.per_class(metric))
    )


def compute_class_gaps(
    outcomes: DataFrame, limit: float = CLASS_GAP_LIMIT
) -> DataFrame:
    """Compute each run's lowest per-class metric and the absolute metric gaps between the two classes."""
    matrix = ConfusionMatrix()
    normal, high = matrix.classes()
    gaps = {
        f"{metric}_gap": F.abs(normal.metric(metric) - high.metric(metric))
        for metric in CLASS_METRICS
    }
    return outcomes.select(
        "run_id", min_class_metric(matrix).alias("weakest_value"), *alias_columns(gaps)
    ).withColumns(
        {
            "is_balanced": is_below(greatest(*gaps), limit),
            "f1_warning": at_least(col("f1_gap"), limit),
        }
    )


def holdout_and_majority_aggs(training_split: str | None = None) -> list[Column]:
    """Build expressions that aggregate a run's per-split outcomes into test counts and ``majority_class``.

    The majority class is the most frequent label in ``training_split``, or in all non-test splits by default.
    """
    is_test = col("split_name") == "test"
    matrix = ConfusionMatrix()
    is_training = col("split_name") == training_split if training_split else ~is_test
    class_count_diff = F.sum(when(is_training, matrix.positives - matrix.negatives))
    test_counts = (F.sum(when(is_test, col(name))).alias(name) for name in OUTCOMES)
    return [
        *test_counts,
        is_true(class_count_diff > 0).cast("int").alias("majority_class"),
    ]


def compare_to_baseline(
    split_outcomes: DataFrame, training_split: str | None = None
) -> DataFrame:
    """Compare each run's test metrics with a baseline that always predicts the majority training class."""
    model = ConfusionMatrix()
    baseline = model.if_always(col("majority_class"))
    metric_names = ("accuracy", "f1_weighted")
    runs = (
        split_outcomes.groupBy("run_id")
        .agg(*holdout_and_majority_aggs(training_split))
        .dropna(subset="tp")
    )
    return runs.select(
        "run_id",
        "majority_class",
        *model.metrics(*metric_names),
        *(baseline.metric(name).alias(f"baseline_{name}") for name in metric_names),
    ).withColumns(
        {f"{name}_gain": col(name) - col(f"baseline_{name}") for name in metric_names}
    )


def find_misclassifications(test_predictions: DataFrame) -> DataFrame:
    """Return misclassified rows, each with the per-run count and rate of its error type."""
    is_error = col("label") != col("prediction")
    error_rates = test_predictions.groupBy("run_id", "label").agg(
        count_if(is_error).alias("kind_count"),
        avg(is_error.cast("int")).alias("kind_rate"),
    )
    error_kind = if_else(col("label") == 0, "false_positive", "false_negative").alias(
        "error_kind"
    )
    return skew_aware_join(
        test_predictions.filter(is_error), error_rates, ["run_id", "label"]
    ).select(
        "prediction_id",
        "run_id",
        "record_id",
        "score",
        error_kind,
        "kind_count",
        "kind_rate",
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: float = QUALITY_TARGET,
) -> DataFrame:
    """Compute each run's nine summary test metrics, including exact ROC AUC, and check them against a target."""
    outcomes = outcomes_with_auc(
        read_valid_predictions(spark, data_dir, "test"), ["run_id"]
    )
    metrics = materialize(compute_summary_metrics(outcomes, "run_id"))
    long_df = unpivot_metrics(metrics, target)
    reports = {
        "metrics.json": metrics,
        "metrics.csv": long_df.withColumn("threshold", lit(target)),
    }
    Workspace(spark, out_dir).write_reports(reports)
    return long_df


def cross_validation_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute summary metrics for each cross-validation fold, with their mean and standard deviation."""
    out_of_fold = read_valid_predictions(spark, data_dir, "cv").filter(
        col("fold").isNotNull()
    )
    fold_metrics = materialize(
        summarize_fold_metrics(outcomes_with_auc(out_of_fold, ["run_id", "fold"]))
    )
    Workspace(spark, out_dir).write_report("cross_validation_results.csv", fold_metrics)
    return fold_metrics


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test confusion matrix, as counts and normalized by true label."""
    return build_confusion_matrix(read_test_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's test precision, recall, F1 and support by class, with macro and weighted averages."""
    return build_classification_report(read_test_outcomes(spark, data_dir))


def class_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has similar precision, recall and F1 for both classes."""
    return compute_class_gaps(read_test_outcomes(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's improvement over a baseline that always predicts the majority training class."""
    return compare_to_baseline(
        count_outcomes(
            read_valid_predictions(spark, data_dir), ["run_id", "split_name"]
        )
    )


def misclassified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's false positives and false negatives on its test split."""
    return find_misclassifications(read_valid_predictions(spark, data_dir, "test"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of every run and split to within 0.004, without sorting the scores."""
    labeled_df = read_table(spark, data_dir, "predictions").filter("label IN (0, 1)")
    return approximate_auc(labeled_df, ["run_id", "split_name"])
