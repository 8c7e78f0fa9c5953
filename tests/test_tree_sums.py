"""Test that the optimized per-block aggregations match naive results while doing less work."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flowgauge.learners import histograms
from flowgauge.learners.encoding import Encoder
from flowgauge.learners.extra_trees import ExtraTrees
from flowgauge.learners.parties import NodeMasks, order_by_similarity
from flowgauge.learners.trees import (
    SplitOutcomes,
    Block,
    Forest,
    BinGrid,
    Tree,
    TreeModel,
)
from tests.support import make_feature_record, create_table

NUM_RECORDS = 5003
GRID = BinGrid(
    Encoder([0.0] * 14, [1.0] * 14, ["Clear", "Rain"]), [list(range(9))] * 14
)


@pytest.fixture(scope="module")
def block():
    rng = np.random.default_rng(3)
    bins = (rng.integers(GRID.widths, size=(NUM_RECORDS, 15)) + GRID.starts).T.astype(
        np.uint8
    )
    return Block(
        [0], bins, (bins[0] + rng.normal(0, 1, NUM_RECORDS) > 4.5).astype(np.uint8)
    )


def test_single_split_outcomes_match_full_bit_matrix(block):
    outcomes = SplitOutcomes(GRID, block.cells)
    per_split = [outcomes.to(split) for split in range(GRID.size)]
    assert "bits" not in vars(outcomes)
    assert np.array_equal(per_split, outcomes.bits[:, : len(per_split[0])])


def test_records_are_aggregated_once_when_all_trees_agree(block, monkeypatch):
    original_fn, row_counts = histograms._sum_up, []
    monkeypatch.setattr(
        histograms,
        "_sum_up",
        lambda *args: row_counts.append(len(args[0])) or original_fn(*args),
    )
    trees = [
        Tree(),
        Tree([(0, 9), (1, 19), (2, 140)]),
        *(Tree([(0, split)]) for split in range(2, 8)),
    ]
    outcomes = SplitOutcomes(GRID, block.cells)
    gradient = np.arange(NUM_RECORDS) + 1j
    for tree, actual in zip(
        trees, histograms.build_leaf_histograms(trees, outcomes, gradient), strict=True
    ):
        expected = np.zeros(tree.leaves * GRID.size, complex)
        for bins in block.cells:
            np.add.at(
                expected, tree.leaves_reached(outcomes) * GRID.size + bins, gradient
            )
        assert np.array_equal(actual, expected)
    assert NUM_RECORDS < sum(row_counts) < 2 * NUM_RECORDS


def test_extra_trees_counts_match_per_record_traversal(block):
    grower = ExtraTrees(30, 9).start(0, GRID, np.bincount(block.labels).tolist())
    outcomes = SplitOutcomes(GRID, block.cells)
    while not grower.done:
        (split_counts,), nodes = grower.summarize(block, outcomes), outcomes.descend(
            grower.levels, 30
        )
        for counts, candidate_splits in zip(
            split_counts, grower.questions, strict=True
        ):
            splits = np.zeros(len(grower.chances), int)
            splits[grower.open_nodes] = candidate_splits
            expected = np.bincount(
                (2 * nodes + block.labels)[outcomes.at(splits, nodes)],
                minlength=2 * len(splits),
            )
            assert np.array_equal(
                counts, expected.reshape(-1, 2)[grower.open_nodes].ravel()
            )
        grower.advance([split_counts.astype(int)])


def test_similarity_ordering_reduces_node_mask_count(block):
    def count_node_masks(bins):
        words = SplitOutcomes(GRID, bins).bits.view(np.uint64)
        return len(NodeMasks.at_roots(words[:1]).divided(np.array([5]), words).nodes)

    order = order_by_similarity(block.cells, block.labels)
    assert sorted(order) == list(range(NUM_RECORDS))
    assert count_node_masks(block.cells[:, order]) < 0.7 * count_node_masks(block.cells)


def test_all_outputs_are_scored_in_one_udf_call(spark, tmp_path, capsys):
    model = TreeModel(
        GRID, Forest([Tree([(0, 5)], [0.25, 0.75])]), 0.0, gives_log_odds=False
    )
    records_df = create_table(
        spark, tmp_path, "feature_records", [make_feature_record(1, temp=8.0)]
    )
    outputs = {
        "own": {},
        "cold": {"temp": lit(1.0)},
        "wet": {"weather_main": lit("Rain")},
    }
    scored_df = model.score(records_df, outputs).select(*outputs)
    scored_df.explain()
    assert capsys.readouterr().out.count("of_high(") == 1
    assert tuple(scored_df.first()) == (0.75, 0.25, 0.75)


def test_extra_trees_count_only_records_at_open_nodes(block, monkeypatch):
    grower = ExtraTrees(200, 7).start(0, GRID, np.bincount(block.labels).tolist())
    outcomes = SplitOutcomes(GRID, block.cells)
    original_fn, masks = NodeMasks.count_yes, []
    monkeypatch.setattr(
        NodeMasks,
        "count_yes",
        lambda self, *args: masks.append(self.members) or original_fn(self, *args),
    )
    while not grower.done:
        masks.clear()
        (split_counts,) = grower.summarize(block, outcomes)
        assert (
            np.bitwise_count(np.concatenate(masks)).sum()
            == len(split_counts) * grower.open_rows.sum()
        )
        grower.advance([split_counts.astype(int)])
    assert grower.open_rows.sum() < 200 * NUM_RECORDS
