"""Tests that boosting's storage and aggregation optimizations preserve exact results."""

import numpy as np

from flowgauge.learners import histograms, passes
from flowgauge.learners.encoding import Encoder
from flowgauge.learners.trees import SplitOutcomes, Block, BinGrid, Tree

NUM_RECORDS = 6001
GRID = BinGrid(
    Encoder([0.0] * 14, [1.0] * 14, ["Clear", "Rain"]), [list(range(199))] * 14
)


def generate_binned_features(rng: np.random.Generator) -> np.ndarray:
    return (rng.integers(GRID.widths, size=(NUM_RECORDS, 15)) + GRID.starts).T.astype(
        np.uint16, order="C"
    )


def test_serialized_block_uses_one_byte_per_value():
    block = Block(
        [0],
        generate_binned_features(np.random.default_rng(1)),
        np.zeros(NUM_RECORDS, np.uint8),
    )
    serialized = passes.serialize_block(block)
    (restored,) = passes._deserialize_blocks([serialized])
    assert len(serialized["content"][0].as_py()) < 16 * NUM_RECORDS
    assert (
        np.array_equal(restored.cells, block.cells)
        and restored.cells.dtype == block.cells.dtype
    )


def test_histograms_match_naive_sums_with_dominant_bins_and_many_large_trees():
    rng = np.random.default_rng(2)
    bins = generate_binned_features(rng)
    bins[:, :2000] = bins[:, rng.integers(4, size=2000)]
    dominant_bins = {1: GRID.starts[1], 2: GRID.starts[2] + 7, 14: GRID.size - 1}
    for (feature, bin_index), fraction in zip(dominant_bins.items(), (0.9, 1.0, 0.85)):
        bins[feature, rng.random(NUM_RECORDS) < fraction] = bin_index
    assert histograms._estimate_dominant_bins(bins) == dominant_bins

    leaf_counts = (256, 256, 200, 63, 31, 5, 2, 1)
    trees = [
        Tree(
            [
                (int(rng.integers(new_leaf)), int(rng.integers(GRID.size)))
                for new_leaf in range(1, n)
            ]
        )
        for n in leaf_counts
    ]
    gradient = rng.integers(-999, 999, NUM_RECORDS) + 1j * rng.integers(
        999, size=NUM_RECORDS
    )
    for tree, actual in zip(
        trees,
        histograms.build_leaf_histograms(trees, SplitOutcomes(GRID, bins), gradient),
        strict=True,
    ):
        leaf_ids = np.zeros(NUM_RECORDS, int)
        expected = np.zeros(tree.leaves * GRID.size, complex)
        for new_leaf, (leaf, split_bin) in enumerate(tree.splits, start=1):
            feature = GRID.features_of(split_bin)
            leaf_ids[
                (leaf_ids == leaf)
                & (
                    bins[14] == split_bin
                    if feature == 14
                    else bins[feature] >= split_bin
                )
            ] = new_leaf
        for feature_bins in bins:
            np.add.at(expected, leaf_ids * GRID.size + feature_bins, gradient)
        assert np.array_equal(actual, expected)
