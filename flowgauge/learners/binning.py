"""Compute bin edges for tree training from exact quantiles, independent of record order."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, count_if, explode

from flowgauge.learners.encoding import NoTrainingRecordsError, learn_encoders
from flowgauge.learners.trees import BinGrid
from flowgauge.operators.feature_values import unpivot_features
from flowgauge.operators.ordering import with_cumulative_weight
from flowgauge.session import concurrently, materialize

MAX_BINS = 255


def fit_bin_grids(
    df: DataFrame, num_samples: int, max_bins: int = MAX_BINS
) -> list[tuple[BinGrid, list[int]]]:
    """Return each sample's bin grid and class counts. Each labelled row lists its sample IDs in ``samples``."""
    exploded_df = df.withColumn("sample", explode("samples"))
    encoders, counts_by_sample, edges = concurrently(
        df.sparkSession,
        lambda: learn_encoders(exploded_df),
        exploded_df.groupBy("sample")
        .agg(array(*(count_if(col("label") == label) for label in (0, 1))))
        .collect,
        lambda: _compute_bin_upper_bounds(df, max_bins),
    )
    if len(encoders) < num_samples:
        raise NoTrainingRecordsError("There are too few usable records to fit on.")
    results = []
    for sample, class_counts in sorted(counts_by_sample):
        scaling_params = enumerate(
            zip(encoders[sample].means, encoders[sample].deviations)
        )
        upper_bounds = [
            ((np.sort(edges[sample, i])[:-1] - mean) / std).tolist()
            for i, (mean, std) in scaling_params
        ]
        results.append((BinGrid(encoders[sample], upper_bounds), class_counts))
    return results


def _compute_bin_upper_bounds(
    df: DataFrame, max_bins: int
) -> dict[tuple[int, int], list[float]]:
    """Return the upper bounds of equal-frequency bins per sample and feature.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Values are counted
    once for all samples that share a record, and the sort is split into ranges.
    """
    keys = ["sample", "feature_no"]
    shared_counts_df = (
        unpivot_features(df, ["samples"])
        .groupBy("samples", "feature_no", "value")
        .count()
    )
    counts_df = shared_counts_df.select(
        explode("samples").alias("sample"), "feature_no", "value", "count"
    )
    weights_df = materialize(
        counts_df.groupBy(*keys, "value").agg(F.sum("count").alias("weight"))
    )
    # One row per sample and feature, so it is safe to broadcast.
    cardinality_df = weights_df.groupBy(*keys).agg(count("*").alias("variety"))
    is_bin_edge = f"variety <= {max_bins} OR before * {max_bins} div total < (before + weight) * {max_bins} div total"
    edges_df = (
        with_cumulative_weight(weights_df, keys, ["value"], "weight")
        .join(broadcast(cardinality_df), keys)
        .filter(is_bin_edge)
    )
    edges = defaultdict(list)
    for sample, feature_idx, value in edges_df.select(*keys, "value").collect():
        edges[sample, feature_idx].append(value)
    return edges
