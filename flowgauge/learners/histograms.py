"""Aggregate a block's gradients by leaf and bin for all trees growing in the same pass.

Trees grown concurrently route most records alike. Records that share a leaf in every tree form a
cohort, which is aggregated once for all trees. Only the remaining records are aggregated per tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import zip_longest

import numpy as np

from flowgauge.learners.trees import SplitOutcomes, BinGrid, Tree, take_unchecked

# A separate cohort histogram is worthwhile from about one record per this many bins.
_BINS_PER_RECORD = 12
_MIN_COHORT_SIZE = 32
# Records are counted by leaf across several trees at once, up to this many leaf combinations.
_MAX_COMBINATIONS = 1 << 17
# Once one bin holds this fraction of the records (e.g. no rain or no holiday), it is faster to sum only the others.
_DOMINANT_BIN_FRACTION = 0.7
_DOMINANT_BIN_SAMPLE_SIZE = 256


def build_leaf_histograms(
    trees: Sequence[Tree], outcomes: SplitOutcomes, gradient: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's ``gradient`` sums by leaf and bin. Gradients are integer-valued, so order doesn't matter."""
    if not trees:
        return
    grid = outcomes.grid
    leaves_by_tree = [tree.leaves_reached(outcomes, np.uint8) for tree in trees]
    cohorts, cohort_leaves = _assign_cohorts(
        trees, leaves_by_tree, max(grid.size // _BINS_PER_RECORD, _MIN_COHORT_SIZE)
    )
    unassigned = np.flatnonzero(cohorts == 0)
    dominant_bins = _estimate_dominant_bins(outcomes.cells)
    cohort_histograms = (
        _sum_up(
            cohorts, len(cohort_leaves), grid, outcomes.cells, gradient, dominant_bins
        )
        if cohorts.any()
        else ()
    )
    cells = outcomes.cells.take(unassigned, axis=1, mode="clip").astype(np.intp)
    gradient = take_unchecked(gradient, unassigned)
    for tree, leaves, leaf_by_cohort in zip(
        trees, leaves_by_tree, cohort_leaves.T.tolist()
    ):
        histograms = _sum_up(
            take_unchecked(leaves, unassigned),
            tree.leaves,
            grid,
            cells,
            gradient,
            dominant_bins,
        )
        for leaf, histogram in zip(leaf_by_cohort[1:], cohort_histograms[1:]):
            histograms[leaf] += histogram
        yield histograms.ravel()


def _assign_cohorts(
    trees: Sequence[Tree], leaves_by_tree: Sequence[np.ndarray], min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's cohort ID and each cohort's leaf per tree. Cohorts below ``min_size`` all map to ID 0."""
    cohorts = np.ones(len(leaves_by_tree[0]), np.int32)
    cohort_leaves = np.zeros((2, 0), np.intp)
    pending_leaf_counts = []
    for tree, leaves, next_tree in zip_longest(trees, leaves_by_tree, trees[1:]):
        cohorts *= tree.leaves
        cohorts += leaves
        pending_leaf_counts.append(tree.leaves)
        num_combinations = math.prod(pending_leaf_counts)
        if (
            next_tree
            and len(cohort_leaves) * num_combinations * next_tree.leaves
            <= _MAX_COMBINATIONS
        ):
            continue
        keys = cohorts.astype(np.intp)
        sizes = np.bincount(keys)
        retained_keys = np.append(
            0, num_combinations + np.flatnonzero(sizes[num_combinations:] >= min_size)
        )
        key_to_cohort = np.zeros(len(sizes), np.int32)
        key_to_cohort[retained_keys] = np.arange(len(retained_keys))
        parent_cohorts, *new_leaves = np.unravel_index(
            retained_keys, (len(cohort_leaves), *pending_leaf_counts)
        )
        cohorts = take_unchecked(key_to_cohort, keys)
        cohort_leaves = np.column_stack([cohort_leaves[parent_cohorts], *new_leaves])
        pending_leaf_counts = []
    return cohorts, cohort_leaves


def _estimate_dominant_bins(cells: np.ndarray) -> dict[int, int]:
    """Estimate the dominant bin, if any, of each feature after the first. A wrong estimate only affects speed."""
    sampled_bins = np.sort(cells[:, :: cells.shape[1] // _DOMINANT_BIN_SAMPLE_SIZE + 1])
    medians = sampled_bins[:, sampled_bins.shape[1] // 2]
    fractions = (sampled_bins == medians[:, None]).mean(axis=1)
    return {
        feature: int(medians[feature])
        for feature in range(1, len(cells))
        if fractions[feature] >= _DOMINANT_BIN_FRACTION
    }


def _sum_up(
    groups: np.ndarray,
    count: int,
    grid: BinGrid,
    cells: np.ndarray,
    gradient: np.ndarray,
    usual: Mapping[int, int],
) -> np.ndarray:
    """Sum gradients by group and bin. Dominant bins (``usual``) are derived by subtraction from the group total."""
    flat = np.zeros(count * grid.size, complex)
    offsets = np.multiply(groups, grid.size, dtype=np.intp)
    histograms = flat.reshape(count, grid.size)
    flat_indices = np.empty_like(offsets)
    for feature, feature_bins in enumerate(cells):
        if feature in usual:
            non_dominant = np.flatnonzero(feature_bins != usual[feature])
            np.add.at(
                flat,
                take_unchecked(offsets, non_dominant)
                + take_unchecked(feature_bins, non_dominant),
                take_unchecked(gradient, non_dominant),
            )
        else:
            np.add.at(flat, np.add(offsets, feature_bins, out=flat_indices), gradient)
    totals = histograms[:, : grid.widths[0]].sum(axis=1)
    for feature, dominant_bin in usual.items():
        start = grid.starts[feature]
        histograms[:, dominant_bin] = totals - histograms[
            :, start : start + grid.widths[feature]
        ].sum(axis=1)
    return histograms
