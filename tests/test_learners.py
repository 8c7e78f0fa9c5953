"""Tests that compare the learners against independent reference calculations on synthetic records."""

import math
import pickle
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, explode, expr, lit, sequence

from flowgauge.domain import FEATURES, NUMERIC_FEATURES, TASK_TYPE
from flowgauge.learners import growing, mllib, passes
from flowgauge.learners.boosting import BoostedTrees
from flowgauge.learners.classifiers import fit, predict
from flowgauge.learners.encoding import NoTrainingRecordsError
from flowgauge.learners.extra_trees import ExtraTrees
from flowgauge.learners.mllib import RandomForest
from flowgauge.learners.shapley import expected_log_odds, compute_shapley_values
from flowgauge.learners.trees import GRID_FEATURES
from flowgauge.modeling.records import filter_labeled_records
from tests.support import collect_by_key, make_feature_record, create_table, write_table

MODEL_CARD = {
    "feature_schema": list(FEATURES),
    "task_type": TASK_TYPE,
    "model_version": "1.0.0",
}


@pytest.fixture(scope="module")
def rows():
    """Traffic is high after a busy hour unless it snows. One rainfall value is an extreme outlier; most features are constant."""
    rng, generated_rows = np.random.default_rng(5), []
    for record_id in range(1500):
        volume = rng.uniform(0, 7000)
        weather = str(rng.choice(["Clear", "Rain", "Snow"]))
        label = int(volume + rng.normal(0, 100) > 3800 and weather != "Snow")
        noise = {
            "hour": int(rng.integers(24)),
            "temp": rng.normal(280, 10),
            "rain_1h": 9000.0 * (record_id == 1),
        }
        generated_rows.append(
            make_feature_record(
                record_id,
                lag_1h_volume=volume,
                weather_main=weather,
                high_traffic=label,
                **noise,
            )
        )
    return generated_rows


@pytest.fixture(scope="module")
def records(spark, rows, tmp_path_factory):
    return filter_labeled_records(
        create_table(spark, tmp_path_factory.mktemp("records"), "feature_records", rows)
    )


LEARNERS = [
    BoostedTrees(max_iter=40, learning_rate=0.2, max_leaf_nodes=6, rounds_per_shape=2),
    ExtraTrees(20, 9),
]


def sample_filters():
    return [col("record_id") < 1000, col("record_id") >= 300]


@pytest.fixture(scope="module")
def models(records):
    return growing.fit_tree_models(records, sample_filters(), LEARNERS)


def evaluate_split(model, bins, split_bin: int) -> tuple[str, bool]:
    """Return the split's feature and whether the record satisfies the split condition."""
    feature_index = np.searchsorted(model.grid.starts, split_bin, side="right") - 1
    feature = GRID_FEATURES[feature_index]
    return feature, bool(
        bins[feature_index] == split_bin
        if feature == "weather_main"
        else bins[feature_index] >= split_bin
    )


def traverse_boosted_tree(
    model, bins, tree, known_features=GRID_FEATURES, leaf: int = 0, split_index: int = 0
) -> tuple[float, int]:
    """Return a boosted tree's value for one record, and its cover. Splits on unknown features use a cover-weighted average."""
    split_index = next(
        (i for i in range(split_index, len(tree.splits)) if tree.splits[i][0] == leaf),
        None,
    )
    if split_index is None:
        return tree.values[leaf], tree.covers[leaf]
    values, covers = zip(
        *(
            traverse_boosted_tree(
                model, bins, tree, known_features, child, split_index + 1
            )
            for child in (leaf, split_index + 1)
        )
    )
    feature, goes_right = evaluate_split(model, bins, tree.splits[split_index][1])
    return (
        values[goes_right]
        if feature in known_features
        else np.average(values, weights=covers)
    ), sum(covers)


def traverse_tree_levels(model, bins, node: int) -> float:
    for split_bins in model.forest.levels:
        node = 2 * node + evaluate_split(model, bins, split_bins[node])[1]
    return model.forest.values[node]


def cells_of(model, row: dict) -> np.ndarray:
    return model.grid.cells([pa.array([row[name]]) for name in GRID_FEATURES])[:, 0]


def compute_model_output(model, row: dict, known_features=GRID_FEATURES) -> float:
    bins = cells_of(model, row)
    if not model.gives_log_odds:
        return sum(
            traverse_tree_levels(model, bins, tree)
            for tree in range(model.forest.trees)
        )
    return model.offset + sum(
        traverse_boosted_tree(model, bins, tree, known_features)[0]
        for tree in model.forest.trees
    )


def test_trees_are_accurate_on_held_out_records_and_match_reference_traversal(
    records, rows, models
):
    for model in models[0]:
        scored = collect_by_key(
            predict(model, records.filter("record_id >= 1000")), "record_id"
        )
        assert np.mean([row.prediction == row.label for row in scored.values()]) > 0.96
        for row in rows[1000:1020]:
            output = compute_model_output(model, row)
            probability = (
                1 / (1 + math.exp(-output)) if model.gives_log_odds else output
            )
            assert scored[row["record_id"]].probability == pytest.approx(
                probability, abs=1e-12
            )


def test_respects_tree_and_leaf_limits(models):
    trees = models[0][0].forest.trees
    assert len(trees) == 40 / 2 and max(tree.leaves for tree in trees) == 6
    assert max(len(path) for tree in trees for path in tree.paths()) > math.ceil(
        math.log2(6)
    )
    assert models[0][1].forest.trees == 20


def test_leaf_covers_sum_to_training_record_count(models):
    assert [
        {sum(tree.covers) for tree in boosted.forest.trees} for boosted, _ in models
    ] == [{1000}, {1200}]


def test_bins_have_equal_frequency_or_one_distinct_value(records, rows):
    grid = fit(BoostedTrees(max_iter=1, max_leaf_nodes=2), records, max_bins=30).grid
    bins = dict(
        zip(
            GRID_FEATURES,
            grid.cells(
                [pa.array([row[name] for row in rows]) for name in GRID_FEATURES]
            ),
        )
    )
    assert np.unique(bins["lag_1h_volume"], return_counts=True)[1].tolist() == [50] * 30
    assert (len(set(bins["hour"])), len(set(bins["rain_1h"]))) == (24, 2)


def test_pass_payload_size_is_bounded_with_high_cardinality_weather(
    records, monkeypatch
):
    original_pass = passes._one_pass
    payload_stats = []

    def measure_and_run_pass(blocks, tasks, group):
        payload_stats.append((len(group), len(pickle.dumps(group))))
        return original_pass(blocks, tasks, group)

    monkeypatch.setattr(passes, "_one_pass", measure_and_run_pass)
    monkeypatch.setattr(passes, "_MOST_BYTES_SENT", 2_000_000)
    expanded_df = records.withColumn("copy", explode(sequence(lit(1), lit(50))))
    expanded_df = expanded_df.withColumn(
        "weather_main",
        expr("if(label = 1 AND copy = 1, 'zenith', record_id || '-' || copy)"),
    )
    learners = [BoostedTrees(1, max_leaf_nodes=2), ExtraTrees(9, 3), ExtraTrees(8, 3)]
    constant_features = {name: lit(0.0) for name in NUMERIC_FEATURES}
    ((model, *_),) = growing.fit_tree_models(
        expanded_df.withColumns(constant_features), [lit(True)], learners
    )
    assert (
        max(size for _, size in payload_stats) <= 2_000_000 and payload_stats[0][0] == 2
    )
    assert (
        model.forest.trees[0].splits == [(0, model.grid.size - 2)]
        and model.grid.size > 2**16
    )


def test_random_forest_is_independent_of_core_count(records, monkeypatch):
    monkeypatch.setattr(mllib, "_LEAST_RECORDS_PER_TASK", 300)
    probabilities = []
    for cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forest = fit(RandomForest(5, 3), records.repartition(cores))
        probabilities.append(
            dict(predict(forest, records).select("record_id", "probability").collect())
        )
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-12)


@pytest.mark.parametrize("dealt_records", [0, 1000])
def test_models_are_unaffected_by_partitioning_and_cache_loss(
    spark, records, models, monkeypatch, dealt_records
):
    original_pass = passes._one_pass
    pass_counter = count(1)

    def run_pass_with_simulated_executor_loss(*args):
        if next(pass_counter) == 8:
            spark.catalog.clearCache()
        return original_pass(*args)

    monkeypatch.setattr(passes, "_one_pass", run_pass_with_simulated_executor_loss)
    monkeypatch.setattr(passes, "_FAN_IN", 3)
    monkeypatch.setattr(growing, "_LEAST_WORK_PER_TASK", 1500)
    repartitioned_models = growing.fit_tree_models(
        records.repartition(5), sample_filters(), LEARNERS, 100, dealt_records
    )
    assert next(pass_counter) > 8
    for (boosted, extra), (repartitioned_boosted, repartitioned_extra) in zip(
        models, repartitioned_models
    ):
        assert boosted.forest == repartitioned_boosted.forest
        assert np.array_equal(extra.forest.values, repartitioned_extra.forest.values)
        assert np.array_equal(
            np.concatenate(extra.forest.levels),
            np.concatenate(repartitioned_extra.forest.levels),
        )


@pytest.mark.parametrize(("rounds", "tolerance"), [([1] * 8, 1e-5), ([3, 3, 2], 3e-5)])
def test_leaf_values_match_sequential_newton_steps(records, rows, rounds, tolerance):
    learner = BoostedTrees(
        8, 0.06, max_leaf_nodes=4, l2_regularization=2.0, rounds_per_shape=rounds[0]
    )
    model = fit(learner, records.filter("record_id < 190"))
    labels = np.array([row["high_traffic"] for row in rows[:190]])
    binned_rows = [cells_of(model, row) for row in rows[:190]]
    weights = (190 / (2 * np.bincount(labels)))[labels]
    log_odds = np.zeros(190)
    for tree, num_rounds in zip(model.forest.trees, rounds, strict=True):
        values, previous_log_odds = (
            np.array(
                [traverse_boosted_tree(model, bins, tree)[0] for bins in binned_rows]
            ),
            log_odds.copy(),
        )
        for leaf_mask in [values == value for value in np.unique(values)] * num_rounds:
            probability = 1 / (1 + np.exp(-log_odds))
            gradient, hessian = (
                (weights * g)[leaf_mask].sum()
                for g in (probability - labels, probability * (1 - probability))
            )
            log_odds[leaf_mask] -= 0.06 * gradient / (max(hessian, 1) + 2)
        assert values == pytest.approx(log_odds - previous_log_odds, abs=tolerance)


def test_handles_single_class_unseen_category_and_empty_input(records):
    (boosted, extra), *_ = growing.fit_tree_models(
        records, [expr("label = 1 AND record_id < 20")], LEARNERS
    )
    unseen_weather_df = records.limit(5).withColumn("weather_main", lit("Hail"))
    assert all(
        row.prediction == 1
        for model in (boosted, extra)
        for row in predict(model, unseen_weather_df).collect()
    )
    negative_only_model = fit(RandomForest(2, 2), records.filter("label = 0"))
    assert {
        row.probability
        for row in predict(negative_only_model, unseen_weather_df).collect()
    } == {0.0}
    with pytest.raises(NoTrainingRecordsError):
        fit(BoostedTrees(), records.filter("record_id < 0"))


def test_shapley_values_match_brute_force_coalition_sum(records, rows, models):
    model = models[0][0]
    varying_features = ("temp", "rain_1h", "hour", "weather_main", "lag_1h_volume")
    explanations = collect_by_key(
        compute_shapley_values(model, records.filter("record_id < 3")), "record_id"
    )
    for row in rows[:3]:
        coalitions = (
            frozenset(c)
            for size in range(len(varying_features) + 1)
            for c in combinations(varying_features, size)
        )
        coalition_values = {
            coalition: compute_model_output(model, row, coalition)
            for coalition in coalitions
        }
        expected = dict.fromkeys(FEATURES, 0.0)
        for coalition in coalition_values:
            for name in set(varying_features) - coalition:
                inverse_weight = len(varying_features) * math.comb(
                    len(varying_features) - 1, len(coalition)
                )
                expected[name] += (
                    coalition_values[coalition | {name}] - coalition_values[coalition]
                ) / inverse_weight
        assert explanations[row["record_id"]]["values"] == pytest.approx(
            list(expected.values()), abs=1e-9
        )
        assert expected_log_odds(model) == pytest.approx(coalition_values[frozenset()])


def test_random_forest_partition_count_scales_with_tree_count(records, monkeypatch):
    partition_counts = []
    monkeypatch.setattr(mllib, "_MOST_DRAWS_PER_TASK", 3000)
    monkeypatch.setattr(
        mllib.RandomForestClassifier,
        "fit",
        lambda _, df: partition_counts.append(df.rdd.getNumPartitions()),
    )
    for num_trees in (10, 30):
        RandomForest(num_trees).fit(records)
    assert partition_counts == [5, 15]
