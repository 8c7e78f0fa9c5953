"""Histogram gradient boosting for log loss: per-task statistics and the model updates computed from them.

Every split is chosen using all training records and features. Trees grow leaf-wise, with no depth
limit, until they reach their leaf budget. Training them sequentially would take one pass over the
data per level per tree, thousands for the default model. Two optimizations cut this to about forty:

* Trees are pipelined: each pass starts one, expands all unfinished ones and finalizes one.
* A finished tree's structure is reused for several rounds, each with its own Newton step. With a
  small learning rate, the trees of consecutive rounds would differ little.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from flowgauge.domain import BOOSTING_PARAMS
from flowgauge.learners.histograms import build_leaf_histograms
from flowgauge.learners.trees import (
    NO_SPLIT,
    SplitOutcomes,
    Block,
    Forest,
    BinGrid,
    Tree,
    TreeModel,
    balanced_class_weights,
    round_for_exact_sum,
    sigmoid,
)

ROUNDS_PER_STRUCTURE = 10

# Gradients are summed as integer multiples of 1 / _FIXED_POINT_SCALE, so the model doesn't depend on partitioning.
_FIXED_POINT_SCALE = 2.0**20
# Minimum Hessian (sum of second derivatives) required in a leaf.
_MIN_HESSIAN = 1.0
# Gains below this threshold are rounding noise.
_MIN_SPLIT_GAIN = 1e-6
# A leaf's records are aggregated into weights at these log-odds, so its loss can be evaluated for any step.
_KNOTS = np.linspace(-16, 16, 1025)


@dataclass(frozen=True)
class BoostedTrees:
    """Boosting hyperparameters. With ``rounds_per_shape=1``, every round grows its own tree and costs a pass."""

    max_iter: int = BOOSTING_PARAMS["max_iter"]
    learning_rate: float = BOOSTING_PARAMS["learning_rate"]
    max_leaf_nodes: int = BOOSTING_PARAMS["max_leaf_nodes"]
    l2_regularization: float = BOOSTING_PARAMS["l2_regularization"]
    class_weight: str | None = BOOSTING_PARAMS["class_weight"]
    rounds_per_shape: int = ROUNDS_PER_STRUCTURE

    def __post_init__(self) -> None:
        if not 2 <= self.max_leaf_nodes <= 256 or self.class_weight not in (
            None,
            "balanced",
        ):
            raise ValueError(
                "Boosted trees take 2 to 256 leaves, and a class weight of 'balanced' or none."
            )
        if min(self.max_iter, self.rounds_per_shape) < 1:
            raise ValueError(
                "Boosted trees need at least one round, in all and per shape."
            )

    def start(self, fit: int, grid: BinGrid, class_counts: list[int]) -> Booster:
        return Booster(self, fit, grid, class_counts)


class Booster:
    """Training state of a boosted model. Trees move from ``growing`` to ``grown`` and, with leaf values, to ``forest``."""

    def __init__(
        self, settings: BoostedTrees, fit: int, grid: BinGrid, class_counts: list[int]
    ):
        self.settings = settings
        self.fit = fit
        self.grid = grid
        self.weights = (
            balanced_class_weights(class_counts)
            if settings.class_weight
            else np.ones(2)
        )
        negative_weight, positive_weight = np.maximum(self.weights * class_counts, 0.5)
        self.offset = math.log(positive_weight / negative_weight)
        self.growing = [Tree()]
        self.grown = []
        self.forest = Forest()
        self.unstarted = math.ceil(settings.max_iter / settings.rounds_per_shape) - 1

    @property
    def done(self) -> bool:
        return not self.growing and not self.grown

    def model(self) -> TreeModel:
        return TreeModel(self.grid, self.forest, self.offset, gives_log_odds=True)

    def finished_trees(self) -> Forest | None:
        return self.forest if self.forest.trees else None

    def summarize(self, block: Block, outcomes: SplitOutcomes) -> list[np.ndarray]:
        """Compute histograms for every growing tree and leaf statistics for the first fully grown tree."""
        log_odds = self.offset + block.total(self.fit, self.forest, outcomes)
        prob = sigmoid(log_odds)
        weight = (self.weights * _FIXED_POINT_SCALE).take(block.labels)
        # Pack the gradient and Hessian into one complex number to halve the number of scatter-adds.
        grad_hess = np.empty(outcomes.records, complex)
        grad_hess.real = np.rint(weight * (prob - block.labels))
        grad_hess.imag = np.rint(weight * prob * (1 - prob))
        stats = [
            hist.view(float).reshape(-1, 2)
            for hist in build_leaf_histograms(self.growing, outcomes, grad_hess)
        ]
        if self.grown:
            stats += _compute_leaf_stats(
                self.grown[0], outcomes, log_odds, weight, block.labels
            )
        return stats

    def advance(self, stats: list[np.ndarray]) -> None:
        """Use the statistics summed over all blocks to finalize one tree, expand the others and start a new one."""
        if self.grown:
            self.forest = Forest(
                [*self.forest.trees, self._finished(self.grown.pop(0), *stats[-2:])]
            )
        trees, self.growing = self.growing, []
        for tree, histograms in zip(trees, stats):
            expanded = self._deepened(
                tree, np.divide(histograms.T, _FIXED_POINT_SCALE, order="C")
            )
            if tree.leaves < expanded.leaves < self.settings.max_leaf_nodes:
                self.growing.append(expanded)
            elif expanded.splits:
                self.grown.append(expanded)
            else:
                self.unstarted = 0
        if self.unstarted:
            self.growing.append(Tree())
            self.unstarted -= 1

    def _deepened(self, tree: Tree, histograms: np.ndarray) -> Tree:
        """Split the highest-gain leaves, reserving half of the remaining leaf budget for deeper splits."""
        true_sums = self.grid.yes_totals(
            histograms.reshape(2, tree.leaves, self.grid.size)
        )
        parent_sums = true_sums[..., NO_SPLIT, None]
        false_sums = parent_sums - true_sums

        def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
            return gradient * gradient / self._stiffness(hessian)

        gains = (
            score_leaf(*true_sums) + score_leaf(*false_sums) - score_leaf(*parent_sums)
        ) * (np.minimum(true_sums[1], false_sums[1]) >= _MIN_HESSIAN)
        split_ids, gains = gains.argmax(axis=1).tolist(), gains.max(axis=1)
        best_leaves = np.argsort(-gains, stable=True)[
            : math.ceil((self.settings.max_leaf_nodes - tree.leaves) / 2)
        ]
        return Tree(
            [
                *tree.splits,
                *(
                    (leaf, split_ids[leaf])
                    for leaf in best_leaves.tolist()
                    if gains[leaf] > _MIN_SPLIT_GAIN
                ),
            ]
        )

    def _finished(
        self, tree: Tree, class_counts: np.ndarray, knot_weights: np.ndarray
    ) -> Tree:
        """Compute each leaf value as the sum of its Newton steps over the rounds that reuse this tree structure."""
        rounds_left = (
            self.settings.max_iter
            - len(self.forest.trees) * self.settings.rounds_per_shape
        )
        leaves, knots = np.nonzero(knot_weights)
        weight = knot_weights[leaves, knots] / _FIXED_POINT_SCALE
        values = np.zeros(tree.leaves)
        for _ in range(min(rounds_left, self.settings.rounds_per_shape)):
            prob = sigmoid(_KNOTS[knots] + values[leaves])
            gradient = (
                np.bincount(leaves, weight * prob, tree.leaves)
                - class_counts[:, 1] * self.weights[1]
            )
            hessian = np.bincount(leaves, weight * prob * (1 - prob), tree.leaves)
            values -= self.settings.learning_rate * gradient / self._stiffness(hessian)
        return Tree(
            tree.splits,
            round_for_exact_sum(values).tolist(),
            class_counts.sum(axis=1).tolist(),
        )

    def _stiffness(self, hessian: np.ndarray) -> np.ndarray:
        return np.maximum(hessian, _MIN_HESSIAN) + self.settings.l2_regularization


def _compute_leaf_stats(
    tree: Tree,
    outcomes: SplitOutcomes,
    log_odds: np.ndarray,
    weight: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Return per-leaf class counts and record weights, interpolated between the two knots around each log-odds."""
    leaf_ids = tree.leaves_reached(outcomes)
    size = tree.leaves * len(_KNOTS)
    position = np.clip(
        (log_odds - _KNOTS[0]) / (_KNOTS[1] - _KNOTS[0]), 0, len(_KNOTS) - 2
    )
    knot = position.astype(np.intp)
    lower_idx = leaf_ids * len(_KNOTS) + knot
    upper_weight = np.rint(weight * (position - knot))
    knot_weights = np.bincount(
        lower_idx, np.rint(weight) - upper_weight, size
    ) + np.bincount(lower_idx + 1, upper_weight, size)
    class_counts = np.bincount(2 * leaf_ids + labels, minlength=2 * tree.leaves)
    return [
        class_counts.reshape(tree.leaves, -1),
        knot_weights.reshape(tree.leaves, -1),
    ]
