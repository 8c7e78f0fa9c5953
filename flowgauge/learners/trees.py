"""Decision trees over binned features, evaluated inside Spark tasks during training and scoring."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import DoubleType, StructField, StructType

from flowgauge.domain import NUMERIC_FEATURES, WEATHER
from flowgauge.learners.encoding import Encoder
from flowgauge.session import ship_package

# The features in the order of a grid's columns.
GRID_FEATURES = (*NUMERIC_FEATURES, WEATHER)

# Split id whose condition is true for every record. Marks a node that does not split.
NO_SPLIT = 0

# Traverse trees in small batches so that the paths stay in the CPU cache.
_TREES_PER_BATCH = 8
# Down to this depth, evaluating all nodes on packed bitmaps is cheaper than per-record traversal.
_BITWISE_LEVELS = 7
# This many bit-packed outcomes take 128 MB.
_MAX_SPLIT_OUTCOMES = 1 << 30


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the entries at ``indices``, which must be in range. Skipping NumPy's bounds check halves the time."""
    return array.take(indices, mode="clip")


@dataclass
class BinGrid:
    """The bins (cells) of all features, numbered in one sequence.

    Each bin index is also a split id. A numeric split tests whether the standardized value falls
    in that bin or above. A weather split tests whether that category's indicator is set. The last
    bin holds weather categories unseen by the encoder.
    """

    encoder: Encoder
    upper_edges: list[list[float]]

    @cached_property
    def widths(self) -> np.ndarray:
        return np.array(
            [len(values) + 1 for values in (*self.upper_edges, self.encoder.categories)]
        )

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.widths) - self.widths

    @cached_property
    def size(self) -> int:
        return int(self.widths.sum())

    @property
    def records_at_once(self) -> int:
        """Batch size in records, reduced for large grids so that all split outcomes fit in memory."""
        return min(max(_MAX_SPLIT_OUTCOMES // self.size, 10_000), 200_000)

    def features_of(self, split_ids: np.ndarray) -> np.ndarray:
        """Return the index in ``GRID_FEATURES`` of the feature that each split tests."""
        return self.starts.searchsorted(split_ids, side="right") - 1

    def cells(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Convert the ``GRID_FEATURES`` columns to bin indices of shape (features, records)."""
        return np.stack(
            [self.cells_of(feature, values) for feature, values in enumerate(columns)]
        )

    def cells_of(self, feature: int, values: pa.Array) -> np.ndarray:
        """Return the bin index of each value. ``feature`` is an index into ``GRID_FEATURES``."""
        if feature == len(NUMERIC_FEATURES):
            category_indices = pc.index_in(
                values, pa.array(self.encoder.categories, values.type)
            )
            bins = category_indices.fill_null(len(self.encoder.categories)).to_numpy()
        else:
            mean = self.encoder.means[feature]
            stddev = self.encoder.deviations[feature]
            bins = np.searchsorted(
                self.upper_edges[feature], (np.asarray(values, float) - mean) / stddev
            )
        return (bins + self.starts[feature]).astype(np.min_scalar_type(self.size))

    def yes_totals(self, histogram: np.ndarray) -> np.ndarray:
        """Convert per-bin sums along the last axis to sums over the records that satisfy each split."""
        totals = histogram.copy()
        for start, width in zip(self.starts[:-1], self.widths):
            reversed_view = totals[..., start : start + width][..., ::-1]
            np.cumsum(reversed_view, axis=-1, out=reversed_view)
        return totals


class SplitOutcomes:
    """Lazily computed outcomes of a grid's splits for a batch of records, stored as one bit each."""

    def __init__(self, grid: BinGrid, cells: np.ndarray):
        self.grid = grid
        self.cells = cells
        self.records = cells.shape[1]
        self._known: dict[int, np.ndarray] = {}

    def to(self, split_id: int) -> np.ndarray:
        """Return the outcomes of one split, packed eight records per byte."""
        if split_id not in self._known:
            feature = self.grid.features_of(split_id)
            compare = np.equal if feature == len(NUMERIC_FEATURES) else np.greater_equal
            self._known[split_id] = np.packbits(compare(self.cells[feature], split_id))
        return self._known[split_id]

    @cached_property
    def _byte(self) -> np.ndarray:
        return np.arange(self.records) >> 3

    @cached_property
    def _mask(self) -> np.ndarray:
        return (128 >> (np.arange(self.records) & 7)).astype(np.uint8)

    @cached_property
    def bits(self) -> np.ndarray:
        """Bitmap of all outcomes, with one row per split, padded to whole 64-bit words."""
        words = np.zeros((self.grid.size, self.records // 64 + 1), np.uint64)
        bits = words.view(np.uint8)
        for feature_bins in self.cells:
            np.add.at(
                bits.reshape(-1),
                feature_bins.astype(np.intp) * bits.shape[1] + self._byte,
                self._mask,
            )
        for start, width in zip(self.grid.starts[:-1], self.grid.widths):
            reversed_view = words[start : start + width][::-1]
            np.bitwise_or.accumulate(reversed_view, out=reversed_view)
        return bits

    def to_all(self, split_ids: np.ndarray) -> np.ndarray:
        """Return every record's unpacked outcome, 1 or 0, for each of ``split_ids``."""
        return np.unpackbits(self.bits[split_ids], axis=-1, count=self.records)

    def at(self, split_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each record's split outcome at its current node. Records are the last axis of ``nodes``."""
        byte_offsets = take_unchecked(
            split_ids.astype(np.intp) * self.bits.shape[1], nodes
        )
        byte_offsets += self._byte
        return take_unchecked(self.bits, byte_offsets) & self._mask != 0

    def descend(self, levels: Sequence[np.ndarray], num_trees: int) -> np.ndarray:
        """Traverse ``levels`` and return the node that each record reaches, with shape (trees, records).

        A level concatenates the split ids of all trees at that depth. The children of node ``n`` in
        the next level are ``2n`` for false and ``2n + 1`` for true.
        """
        num_bytes = self.bits.shape[1]
        node_masks = np.full((num_trees, num_bytes), 255, np.uint8)
        path_bits = np.zeros((num_trees, self.records), np.uint8)
        for split_ids in levels[:_BITWISE_LEVELS]:
            child_masks = np.empty((len(node_masks), 2, num_bytes), np.uint8)
            true_masks = np.bitwise_and(
                node_masks, self.bits[split_ids], out=child_masks[:, 1]
            )
            np.bitwise_xor(node_masks, true_masks, out=child_masks[:, 0])
            any_true = np.bitwise_or.reduce(
                true_masks.reshape(num_trees, -1, num_bytes), axis=1
            )
            path_bits += path_bits + np.unpackbits(any_true, axis=1, count=self.records)
            node_masks = child_masks.reshape(-1, num_bytes)
        nodes = (
            path_bits + (np.arange(num_trees) << len(levels[:_BITWISE_LEVELS]))[:, None]
        )
        for split_ids in levels[_BITWISE_LEVELS:]:
            true_masks = self.at(split_ids, nodes)
            nodes += nodes
            nodes += true_masks
        return nodes


def iter_tree_batches(num_trees: int) -> Iterator[tuple[int, int]]:
    """Yield the start and stop index of each batch of trees that is traversed together."""
    return (
        (start, min(start + _TREES_PER_BATCH, num_trees))
        for start in range(0, num_trees, _TREES_PER_BATCH)
    )


def slice_levels(
    levels: Sequence[np.ndarray], start: int, stop: int
) -> list[np.ndarray]:
    """Slice ``levels`` to the trees in the range ``[start, stop)``."""
    return [
        split_ids[start << depth : stop << depth]
        for depth, split_ids in enumerate(levels)
    ]


def round_for_exact_sum(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-44. Sums of these are exact, so scores don't depend on summation order."""
    return np.ldexp(np.rint(np.ldexp(values, 44)), -44)


@dataclass
class LevelForest:
    """An additive ensemble of complete binary trees, stored level by level with their leaf ``values``."""

    levels: list[np.ndarray]
    values: np.ndarray

    @property
    def trees(self) -> int:
        return len(self.values) >> len(self.levels)

    def total(self, outcomes: SplitOutcomes) -> np.ndarray:
        """Return each record's sum of leaf values across all trees."""
        totals = np.zeros(outcomes.records)
        for start, stop in iter_tree_batches(self.trees):
            leaves = outcomes.descend(
                slice_levels(self.levels, start, stop), stop - start
            )
            totals += take_unchecked(
                self.values[start << len(self.levels) :], leaves
            ).sum(axis=0)
        return totals


class Tree(NamedTuple):
    """A tree of any depth, stored as ordered splits. Each moves a leaf's matching records to a new leaf.

    ``covers`` counts each leaf's training records.
    """

    splits: Sequence[tuple[int, int]] = ()
    values: Sequence[float] = ()
    covers: Sequence[int] = ()

    @property
    def leaves(self) -> int:
        return len(self.splits) + 1

    def leaves_reached(
        self, outcomes: SplitOutcomes, dtype: type = np.intp
    ) -> np.ndarray:
        """Return each record's leaf index, computed on packed bitmaps. Supports at most 256 leaves."""
        leaf_masks = np.empty((self.leaves, (outcomes.records + 7) // 8), np.uint8)
        leaf_masks[0], mask_rows = 255, list(leaf_masks)
        for new_leaf_mask, (leaf, split_id) in zip(mask_rows[1:], self.splits):
            mask_rows[leaf] ^= np.bitwise_and(
                mask_rows[leaf], outcomes.to(split_id), out=new_leaf_mask
            )
        leaf_indices = np.zeros(outcomes.records, np.uint8)
        for bit in reversed(range(len(self.splits).bit_length())):
            leaf_masks, masks_with_bit = leaf_masks[: 1 << bit], leaf_masks[1 << bit :]
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(
                np.bitwise_or.reduce(masks_with_bit), count=outcomes.records
            )
            leaf_masks[: len(masks_with_bit)] |= masks_with_bit
        return leaf_indices.astype(dtype, copy=False)

    def paths(self) -> list[list[tuple[int, bool, float]]]:
        """Return each leaf's decision path as (split id, outcome, fraction of the parent's cover) tuples."""
        subtree_covers = list(self.covers)
        cover_fractions = {}
        for new_leaf, (leaf, _) in reversed(list(enumerate(self.splits, start=1))):
            subtree_covers[leaf] += subtree_covers[new_leaf]
            cover_fractions[new_leaf] = subtree_covers[new_leaf] / subtree_covers[leaf]
        paths = [[]]
        for new_leaf, (leaf, split_id) in enumerate(self.splits, start=1):
            paths.append([*paths[leaf], (split_id, True, cover_fractions[new_leaf])])
            paths[leaf].append((split_id, False, 1 - cover_fractions[new_leaf]))
        return paths


@dataclass
class Forest:
    """An additive ensemble of trees of any shape."""

    trees: Sequence[Tree] = ()

    def total(self, outcomes: SplitOutcomes, skip: int = 0) -> np.ndarray:
        """Return each record's sum of leaf values, excluding the first ``skip`` trees."""
        totals = np.zeros(outcomes.records)
        for tree in self.trees[skip:]:
            totals += take_unchecked(
                np.asarray(tree.values), tree.leaves_reached(outcomes)
            )
        return totals


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass
class TreeModel:
    """A fitted ensemble. ``offset`` plus the leaf values gives the probability of class 1, or its log-odds."""

    grid: BinGrid
    forest: Forest | LevelForest
    offset: float
    gives_log_odds: bool

    def chance(self, outcomes: SplitOutcomes) -> np.ndarray:
        raw_scores = self.offset + self.forest.total(outcomes)
        return sigmoid(raw_scores) if self.gives_log_odds else np.clip(raw_scores, 0, 1)

    def score(
        self, df: DataFrame, outputs: Mapping[str, Mapping[str, Column]]
    ) -> DataFrame:
        """Add a probability column per output, each with its own feature overrides. Records are binned only once."""
        ship_package(df.sparkSession)
        override_indices = [
            [GRID_FEATURES.index(name) for name in overrides]
            for overrides in outputs.values()
        ]
        field_names = [f"output_{i}" for i in range(len(outputs))]

        @arrow_udf(
            StructType([StructField(name, DoubleType()) for name in field_names])
        )
        def predict_probabilities(
            features: pa.Array, *override_values: pa.Array
        ) -> pa.Array:
            base_bins = self.grid.cells(
                [features.field(name) for name in GRID_FEATURES]
            )
            override_iter = iter(override_values)
            probabilities = []
            for output_batch in batched(
                override_indices,
                max(self.grid.records_at_once // max(len(features), 1), 1),
            ):
                bins = np.repeat(base_bins[:, None], len(output_batch), axis=1)
                for output, overridden_features in enumerate(output_batch):
                    for feature in overridden_features:
                        bins[feature, output] = self.grid.cells_of(
                            feature, next(override_iter)
                        )
                probabilities += np.split(
                    self.chance(SplitOutcomes(self.grid, bins.reshape(len(bins), -1))),
                    len(output_batch),
                )
            return pa.StructArray.from_arrays(probabilities, field_names)

        feature_struct = expr(f"struct({', '.join(GRID_FEATURES)})")
        predictions = predict_probabilities(
            feature_struct,
            *(value for overrides in outputs.values() for value in overrides.values()),
        )
        columns = {
            name: col("_chances")[field_name]
            for name, field_name in zip(outputs, field_names)
        }
        return (
            df.withColumn("_chances", predictions).withColumns(columns).drop("_chances")
        )


@dataclass
class Block:
    """Thousands of binned training records held by a task, with the ids of the ``fits`` that use them.

    ``settled`` caches, per fit, the number of trees already scored and each record's total score,
    so that earlier trees aren't traversed in every pass.
    """

    fits: Sequence[int]
    cells: np.ndarray
    labels: np.ndarray
    settled: dict[int, tuple[int, np.ndarray]] = field(default_factory=dict)

    def total(self, fit_id: int, forest: Forest, outcomes: SplitOutcomes) -> np.ndarray:
        num_cached_trees, cached_scores = self.settled.get(fit_id, (0, 0.0))
        return cached_scores + forest.total(outcomes, num_cached_trees)

    def settle(self, fit_id: int, forest: Forest, outcomes: SplitOutcomes) -> None:
        self.settled[fit_id] = len(forest.trees), self.total(fit_id, forest, outcomes)


def balanced_class_weights(class_counts: Sequence[int]) -> np.ndarray:
    """Return per-class sample weights that give every class present the same total weight."""
    return sum(class_counts) / (
        np.count_nonzero(class_counts) * np.maximum(class_counts, 1)
    )
