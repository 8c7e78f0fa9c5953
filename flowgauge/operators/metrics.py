"""Exact binary classification metrics, computed for any number of groups at once.

Inputs have ``label`` and ``prediction`` (0 or 1) and, for ROC AUC, ``score``: the probability of class 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count_if,
    expr,
    lit,
    percentile_approx,
    signum,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from flowgauge.functions.columns import finite, is_finite, safe_divide
from flowgauge.operators.ordering import RANGE_ID, with_range_id, exclusive_cumsum

# Maps each confusion matrix cell to its (label, prediction) pair.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

COUNT_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "precision_weighted",
    "recall_weighted",
    "f1_weighted",
)
HEADLINE_METRICS = (*COUNT_METRICS, "roc_auc")
CLASS_METRICS = ("precision", "recall", "f1")


class ConfusionMatrix:
    """Metrics as column expressions over the four outcome counts. A rate with a zero denominator is 0."""

    def __init__(self, *counts: Column):
        """Initialize from the tn, fp, fn and tp counts, defaulting to the columns with those names."""
        self.tn, self.fp, self.fn, self.tp = counts or map(col, OUTCOMES)
        self.negatives = self.tn + self.fp
        self.positives = self.fn + self.tp
        self.rows = self.negatives + self.positives

    def classes(self) -> tuple[ConfusionMatrix, ConfusionMatrix]:
        """Return the matrices that treat class 0 and class 1, respectively, as the positive class."""
        return ConfusionMatrix(self.tp, self.fn, self.fp, self.tn), self

    def if_always(self, prediction: Column) -> ConfusionMatrix:
        """Return the matrix of a constant classifier that always predicts ``prediction``."""
        complement = 1 - prediction
        return ConfusionMatrix(
            self.negatives * complement,
            self.negatives * prediction,
            self.positives * complement,
            self.positives * prediction,
        )

    def accuracy(self) -> Column:
        return safe_divide(self.tn + self.tp, self.rows)

    def precision(self) -> Column:
        return safe_divide(self.tp, self.tp + self.fp)

    def recall(self) -> Column:
        return safe_divide(self.tp, self.positives)

    def f1(self) -> Column:
        return safe_divide(2 * self.tp, self.positives + self.tp + self.fp)

    def false_positive_rate(self) -> Column:
        return safe_divide(self.fp, self.negatives)

    def false_negative_rate(self) -> Column:
        return safe_divide(self.fn, self.positives)

    def per_class(self, metric: str) -> list[Column]:
        """Return one of ``CLASS_METRICS`` for class 0 and for class 1."""
        return [matrix.metric(metric) for matrix in self.classes()]

    def balanced_accuracy(self) -> Column:
        """Return the mean recall over the classes present in the labels."""
        normal, high = self.per_class("recall")
        return safe_divide(
            normal + high, signum(self.negatives) + signum(self.positives)
        )

    def macro(self, metric: str) -> Column:
        """Return the unweighted mean over the classes present in the labels or predictions."""
        normal, high = self.per_class(metric)
        return safe_divide(
            normal + high, signum(self.rows - self.tp) + signum(self.rows - self.tn)
        )

    def weighted(self, metric: str) -> Column:
        """Return the mean over the classes, weighted by support (label count)."""
        normal, high = self.per_class(metric)
        return safe_divide(normal * self.negatives + high * self.positives, self.rows)

    def metric(self, name: str) -> Column:
        """Look up a metric by the name used in reports, such as ``recall`` or ``f1_macro``."""
        base_name, _, average = name.rpartition("_")
        return (
            getattr(self, average)(base_name)
            if average in ("macro", "weighted")
            else getattr(self, name)()
        )

    def metrics(self, *names: str) -> list[Column]:
        """Return the requested metrics, each aliased to its name."""
        return [self.metric(name).alias(name) for name in names]


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count predictions as ``tn``, ``fp``, ``fn`` and ``tp``."""
    cells = OUTCOMES.items()
    return [
        expr(f"count_if(label = {label} AND prediction = {pred}) AS {name}")
        for name, (label, pred) in cells
    ]


def count_outcomes(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*keys).agg(*outcome_counts())


def outcome_sums() -> list[Column]:
    """Return aggregate expressions that sum each outcome count column."""
    return [F.sum(name).alias(name) for name in OUTCOMES]


def outcomes_with_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the four outcome counts and the exact ``roc_auc`` per key in a single scan.

    AUC is the fraction of (positive, negative) pairs with finite scores in which the positive scores
    higher, with ties counting half. To avoid a cross join, rows are aggregated and range-partitioned by score.
    Concordant pairs are counted within each range, then against all negatives in the lower ranges.
    """
    score_counts_df = count_outcomes(
        scored_df.withColumn("score", finite(col("score"))), [*keys, "score"]
    )
    matrix = ConfusionMatrix()
    # Use doubles because the number of pairs can overflow a 64-bit integer.
    has_score = col("score").isNotNull().cast("double")
    class_counts = {
        "pos": matrix.positives * has_score,
        "neg": matrix.negatives * has_score,
    }
    pos = col("pos")
    neg = col("neg")
    concordant_pairs = col("wins")
    range_keys = [*keys, RANGE_ID]
    return (
        with_range_id(score_counts_df, keys, ["score"])
        .withColumns(class_counts)
        .withColumn(
            "wins", pos * (exclusive_cumsum(neg, range_keys, ["score"]) + neg / 2)
        )
        .groupBy(*range_keys)
        .agg(
            *outcome_sums(),
            *(F.sum(name).alias(name) for name in ("pos", "neg", "wins")),
        )
        .withColumn(
            "wins", concordant_pairs + pos * exclusive_cumsum(neg, keys, [RANGE_ID])
        )
        .groupBy(*keys)
        .agg(
            *outcome_sums(),
            try_divide(F.sum(concordant_pairs), F.sum(pos) * F.sum(neg)).alias(
                "roc_auc"
            ),
        )
    )


def approximate_auc(
    scored_df: DataFrame, keys: Sequence[str], num_quantiles: int = 400
) -> DataFrame:
    """Count ``positives`` and ``negatives`` and estimate ``roc_auc`` per key, shuffling only sketches.

    Each class is approximated by ``num_quantiles`` evenly spaced quantiles of its scores. The error in
    each CDF is at most ``0.75 / num_quantiles``, so the AUC error is at most ``1.5 / num_quantiles``,
    no matter how tightly the scores are clustered.
    """
    percentiles = expr(
        f"array({', '.join(f'{(index + 0.5) / num_quantiles!r}D' for index in range(num_quantiles))})"
    )
    score, label = col("score"), col("label")
    sketches_df = (
        scored_df.filter(is_finite(score))
        .groupBy(*keys)
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
            percentile_approx(
                when(label == 1, score), percentiles, 4 * num_quantiles
            ).alias("pos"),
            percentile_approx(
                when(label == 0, score), percentiles, 4 * num_quantiles
            ).alias("neg"),
        )
    )

    def u_statistic(sample_col: str, other_col: str) -> Column:
        """Compute the Mann-Whitney U of ``sample_col`` from its rank sum, counting ties as 1 rather than 0.5."""

        def tag_quantiles(name: str, tag: int) -> Column:
            return transform(
                name, lambda point: struct(point.alias("point"), lit(tag).alias("own"))
            )

        merged = sort_array(
            concat(tag_quantiles(sample_col, 1), tag_quantiles(other_col, 0))
        )
        ranks = transform(merged, lambda entry, rank: entry["own"] * rank)
        return (
            aggregate(ranks, lit(0.0), lambda acc, rank: acc + rank)
            - num_quantiles * (num_quantiles - 1) / 2
        )

    gini = (u_statistic("pos", "neg") - u_statistic("neg", "pos")) / num_quantiles**2
    return sketches_df.select(
        *keys, "positives", "negatives", (0.5 + gini / 2).alias("roc_auc")
    )
