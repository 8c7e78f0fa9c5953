"""Extremely randomized trees (Geurts, Ernst and Wehenkel, 2006), which MLlib does not offer.

All trees grow one level per pass. Every open node samples a few candidate splits, tasks count the
split outcomes per class, and the node keeps the split that reduces Gini impurity most.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np

from flowgauge.domain import SEED
from flowgauge.learners.parties import NodeMasks
from flowgauge.learners.trees import (
    NO_SPLIT,
    SplitOutcomes,
    Block,
    BinGrid,
    LevelForest,
    TreeModel,
    balanced_class_weights,
    round_for_exact_sum,
)

# Traverse all trees a few 64-record words at a time, so that a batch of about this many node masks stays in CPU cache.
_NODE_MASKS_PER_BATCH = 6144


@dataclass(frozen=True)
class ExtraTrees:
    """Hyperparameters for a class-balanced ensemble in which every tree is trained on all records."""

    trees: int = 240
    max_depth: int = 12
    features_per_split: int = 4

    def start(
        self, fit: int, grid: BinGrid, class_counts: list[int]
    ) -> ExtraTreesGrower:
        return ExtraTreesGrower(self, grid, class_counts)


class ExtraTreesGrower:
    """Training state of one ensemble. The ``open_*`` arrays describe the nodes that still contain both classes."""

    def __init__(self, settings: ExtraTrees, grid: BinGrid, class_counts: list[int]):
        self.settings, self.grid = settings, grid
        self.weights = balanced_class_weights(class_counts)
        self.random = np.random.default_rng(SEED)
        self.levels: list[np.ndarray] = []
        self.open_nodes = np.arange(settings.trees)
        self.open_rows = np.tile(class_counts, (settings.trees, 1))
        self.chances = self._chance(self.open_rows).astype(np.float32)
        self._draw_questions()

    def model(self) -> TreeModel:
        values = round_for_exact_sum(self.chances.astype(float) / self.settings.trees)
        return TreeModel(
            self.grid, LevelForest(self.levels, values), 0.0, gives_log_odds=False
        )

    def finished_trees(self) -> None:
        """Return ``None``, because no tree depends on another."""

    def summarize(self, block: Block, outcomes: SplitOutcomes) -> list[np.ndarray]:
        """Count the block's records that take the true branch, by candidate split, open node and class."""
        words = outcomes.bits.view(np.uint64)
        class_masks = np.zeros((2, 64 * words.shape[1]), bool)
        class_masks[block.labels, np.arange(outcomes.records)] = True
        root_masks = np.packbits(class_masks, axis=1).view(np.uint64)
        open_node_index = np.full(len(self.chances), -1)
        open_node_index[self.open_nodes] = np.arange(len(self.open_nodes))
        counts = np.zeros((2, *self.questions.shape), np.int32)
        words_per_batch = max(_NODE_MASKS_PER_BATCH // self.settings.trees, 1)
        for root_mask, class_counts in zip(root_masks, counts):
            for word_indices in map(
                list, batched(np.flatnonzero(root_mask), words_per_batch)
            ):
                batch_outcomes = words.take(word_indices, axis=1)
                node_masks = NodeMasks.at_roots(
                    np.tile(root_mask[word_indices], (self.settings.trees, 1))
                )
                for split_ids in self.levels:
                    node_masks = node_masks.divided(split_ids, batch_outcomes)
                node_masks = node_masks.renumbered(open_node_index)
                for split_ids, true_counts in zip(self.questions, class_counts):
                    node_masks.count_yes(split_ids, batch_outcomes, true_counts)
        return [np.stack(counts, axis=-1).reshape(len(self.questions), -1)]

    def advance(self, stats: list[np.ndarray]) -> None:
        """Split the open nodes using the counts over all blocks. Nodes with no valid split sample new candidates."""
        true_counts = stats[0].reshape(len(self.questions), -1, 2)
        false_counts = self.open_rows - true_counts
        is_valid = true_counts.any(axis=-1) & false_counts.any(axis=-1)
        node_indices = np.arange(len(self.open_nodes))
        best = (
            np.where(
                is_valid,
                self._impurity(true_counts) + self._impurity(false_counts),
                np.inf,
            ).argmin(axis=0),
            node_indices,
        )
        has_split = is_valid[best]
        split_ids = self.questions[best]

        self.levels.append(np.full(len(self.chances), NO_SPLIT, split_ids.dtype))
        self.levels[-1][self.open_nodes[has_split]] = split_ids[has_split]
        best_false_counts = false_counts[best] * has_split[:, None]
        child_counts = np.stack(
            [best_false_counts, self.open_rows - best_false_counts], axis=1
        )
        child_nodes = 2 * self.open_nodes[:, None] + [0, 1]

        self.chances = np.repeat(self.chances, 2)
        self.chances[child_nodes] = self._chance(child_counts)
        is_impure = child_counts.all(axis=-1)
        self.open_nodes, self.open_rows = (
            child_nodes[is_impure],
            child_counts[is_impure],
        )
        self._draw_questions()

    def _undecided(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of split IDs not ruled out by ancestor splits, per open node and feature."""
        node_indices = np.arange(len(self.open_nodes))
        depth = len(self.levels)
        weather_idx = len(self.grid.widths) - 1
        is_weather = np.arange(len(self.grid.widths)) == weather_idx
        bounds = (
            np.stack([self.grid.starts + self.grid.widths, self.grid.starts + 1])
            - is_weather
        )
        ranges = np.tile(bounds.astype(np.int32)[:, None], (1, len(node_indices), 1))
        for level, split_ids in enumerate(self.levels):
            ancestor_splits = split_ids[self.open_nodes >> (depth - level)]
            branches = self.open_nodes >> (depth - level - 1) & 1
            features = self.grid.features_of(ancestor_splits)
            is_numeric = (ancestor_splits != NO_SPLIT) & (features != weather_idx)
            ranges[
                branches[is_numeric], node_indices[is_numeric], features[is_numeric]
            ] = (ancestor_splits + branches)[is_numeric]
        return ranges[1], ranges[0]

    def _draw_questions(self) -> None:
        """For each open node, sample a few features that can still be split, and one candidate split per feature."""
        self.done = len(self.levels) == self.settings.max_depth or not len(
            self.open_nodes
        )
        if self.done:
            return
        start, end = self._undecided()
        priority = self.random.random(start.shape, np.float32) + (start == end)
        features = np.argsort(priority, axis=1, stable=True)[
            :, : self.settings.features_per_split
        ]
        start, end = (
            np.take_along_axis(bound, features, axis=1) for bound in (start, end)
        )
        candidates = start + self.random.random(start.shape) * (end - start)
        self.questions = np.where(start < end, candidates, NO_SPLIT).T.astype(
            np.min_scalar_type(self.grid.size), order="C"
        )

    def _chance(self, class_counts: np.ndarray) -> np.ndarray:
        weighted = class_counts * self.weights
        return weighted[..., 1] / np.maximum(
            weighted.sum(axis=-1), np.finfo(float).tiny
        )

    def _impurity(self, class_counts: np.ndarray) -> np.ndarray:
        """Return the weighted Gini impurity, up to a constant factor."""
        return class_counts[..., 0] * self._chance(class_counts)
