"""Exact Shapley values of boosted trees (Lundberg et al., 2020), on the log-odds scale.

A feature outside the coalition sends a record down both branches, weighted by training cover.
A leaf's contribution to a feature's value then depends only on which of the record's features
satisfy the leaf's path, so it is computed once per distinct pattern in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowgauge.domain import FEATURES
from flowgauge.learners.trees import GRID_FEATURES, SplitOutcomes, BinGrid, TreeModel
from flowgauge.session import ship_package


@cache
def _quadrature(players: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1].

    The Shapley weighted sum over coalitions is the integral of a polynomial, for which this rule is exact.
    """
    points, weights = np.polynomial.legendre.leggauss((players + 1) // 2)
    return (points[:, None, None] + 1) / 2, weights[:, None, None] / 2


def _add_leaf_contributions(
    shap_values: np.ndarray,
    path: list[tuple],
    leaf_value: float,
    grid: BinGrid,
    outcomes: SplitOutcomes,
) -> None:
    """Add one leaf's contributions to ``shap_values`` in place.

    A feature with several splits on the path is one player, which matches only if all its splits do.
    """
    split_ids, directions, cover_fractions = map(np.array, zip(*path))
    features, player_indices = np.unique(
        grid.features_of(split_ids), return_inverse=True
    )
    zero_fractions = np.exp(np.bincount(player_indices, np.log(cover_fractions)))
    mismatch_masks = np.bitwise_or.reduce(
        (outcomes.to_all(split_ids) != directions[:, None]) << player_indices[:, None]
    )
    patterns, pattern_indices = np.unique(mismatch_masks, return_inverse=True)
    difference = (
        1 - (patterns[:, None] >> np.arange(len(features)) & 1) - zero_fractions
    )

    points, weights = _quadrature(len(features))
    factors = zero_fractions + difference * points
    coalition_sums = (weights * factors.prod(axis=2, keepdims=True) / factors).sum(
        axis=0
    )
    model_indices = [FEATURES.index(GRID_FEATURES[feature]) for feature in features]
    shap_values[model_indices] += (leaf_value * difference * coalition_sums).T[
        :, pattern_indices
    ]


def expected_log_odds(model: TreeModel) -> float:
    """Return the base value: the model's mean log-odds over the training records."""
    return model.offset + float(
        sum(np.average(tree.values, weights=tree.covers) for tree in model.forest.trees)
    )


def compute_shapley_values(model: TreeModel, df: DataFrame) -> DataFrame:
    """Return each record's ``probability`` and its array of Shapley ``values`` in model feature order.

    A record's values and :func:`expected_log_odds` add up to the log-odds of its probability.
    """
    if not (isinstance(model, TreeModel) and model.gives_log_odds):
        raise TypeError("Shapley values are computed for boosted trees only.")
    ship_package(df.sparkSession)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = [
            leaf
            for tree in model.forest.trees
            for leaf in zip(tree.paths(), tree.values)
        ]
        for batch in batches:
            outcomes = SplitOutcomes(
                model.grid, model.grid.cells(batch.select(GRID_FEATURES).columns)
            )
            shap_values = np.zeros((len(FEATURES), len(batch)))
            for path, leaf_value in leaves:
                _add_leaf_contributions(
                    shap_values, path, leaf_value, model.grid, outcomes
                )
            shap_lists = pa.FixedSizeListArray.from_arrays(
                shap_values.T.ravel(), len(FEATURES)
            ).cast(pa.list_(pa.float64()))
            probabilities = model.chance(outcomes)
            yield pa.record_batch(
                {
                    "record_id": batch["record_id"],
                    "probability": probabilities,
                    "values": shap_lists,
                }
            )

    features_df = df.select("record_id", *GRID_FEATURES)
    return features_df.mapInArrow(
        explain_batches, "record_id BIGINT, probability DOUBLE, values ARRAY<DOUBLE>"
    )
