"""Tests for splitting, encoding, model selection and training, checking held-out accuracy and exact metadata."""

import json
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from flowgauge.domain import (
    BASELINE_MODEL,
    DEFAULT_MODEL,
    KNOWN_WEATHER,
    TUNED_MODEL,
    VOTING_MODEL,
)
from flowgauge.learners.boosting import BoostedTrees
from flowgauge.learners.classifiers import SoftVoting
from flowgauge.modeling import records, splits, training
from flowgauge.sources.tables import read_table
from flowgauge.sources.workspace import Table, Workspace
from flowgauge.streaming.service_streams import stream_request_scoring
from tests.support import (
    collect_by_key,
    hours_after_start,
    load_pandas,
    make_feature_record,
    write_table,
)


def accuracy(rows) -> float:
    return float(np.mean([row.prediction == row.label for row in rows]))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write records whose volume follows a daily cycle, plus some invalid records and outliers."""
    rng, rows = np.random.default_rng(7), []

    def sample_volume(hour: int) -> float:
        return float(
            3800 + 2500 * np.sin((hour % 24 - 6.5) * np.pi / 12) + rng.normal(0, 100)
        )

    for n in range(800):
        lag_features = {
            "lag_1h_volume": sample_volume(n - 1),
            "lag_24h_volume": sample_volume(n),
            "lag_168h_volume": sample_volume(n),
        }
        weather = {
            "temp": rng.normal(280, 8),
            "weather_main": str(rng.choice(KNOWN_WEATHER[:4])),
        }
        label = int(sample_volume(n) >= 3800)
        rows.append(
            make_feature_record(
                n,
                f"batch {n % 3}",
                hour=n % 24,
                high_traffic=label,
                **lag_features,
                **weather,
            )
        )
    edge_cases = [
        {"temp": math.nan},
        {"rain_1h": math.inf},
        {"hour": None},
        {"weather_main": None},
        {"high_traffic": None},
    ]
    edge_cases += [
        {"high_traffic": 2},
        {"weather_main": ""},
        {"weather_main": "Grésil"},
        {"temp": 0.0},
        {"snow_1h": 1e12},
    ]
    rows += [
        rows[n] | {"record_id": -1 - n} | overrides
        for n, overrides in enumerate(edge_cases)
    ]
    return write_table(tmp_path_factory.mktemp("records"), "feature_records", rows)


@pytest.fixture(scope="module")
def table(data_dir):
    return (
        load_pandas(data_dir, "feature_records")
        .replace(math.inf, math.nan)
        .set_index("record_id", drop=False)
    )


@pytest.fixture(scope="module")
def rule_accuracy(table) -> float:
    """Return the accuracy of the persistence baseline (predict the previous hour's class), which a model must beat."""
    labeled = table.dropna()
    return ((labeled.lag_1h_volume >= 3800) == labeled.high_traffic).mean()


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


@pytest.fixture(scope="module")
def trained(spark, data_dir, out_dir):
    return collect_by_key(training.train_model(spark, data_dir, out_dir), "record_id")


@pytest.mark.parametrize(
    ("normal", "high"),
    [(0, 0), (1, 0), (0, 7), (5, 5), (3, 1), (21842, 18565), (10**15, 3)],
)
def test_split_sizes_are_exact(normal, high):
    sizes = splits.split_sizes(normal, high)
    assert [sum(class_sizes) for class_sizes in sizes] == [normal, high] and min(
        map(min, sizes)
    ) >= 0
    num_rows, (_, validation_size, test_size) = normal + high, map(sum, zip(*sizes))
    assert (test_size, validation_size) == (
        math.ceil(Fraction(num_rows, 5)),
        math.ceil(Fraction(num_rows - test_size, 4)),
    )
    assert sizes[1][2] == math.floor(
        Fraction(test_size * high, num_rows or 1) + Fraction(1, 2)
    )


def test_folds_are_balanced_overall_and_by_class(spark, tmp_path):
    rows = [make_feature_record(n, high_traffic=int(n < 13)) for n in range(31)]
    rows += [
        make_feature_record(99, high_traffic=2),
        make_feature_record(98, hour=None),
    ]
    folds = splits.stratified_folds(
        spark, write_table(tmp_path, "feature_records", rows)
    ).collect()
    for labels, expected in [
        ((0,), [3, 3, 4, 4, 4]),
        ((1,), [2, 2, 3, 3, 3]),
        ((0, 1), [6, 6, 6, 6, 7]),
    ]:
        assert (
            sorted(Counter(row.fold for row in folds if row.label in labels).values())
            == expected
        )


def test_saved_encoder_encodes_new_records(spark, tmp_path):
    rows = [
        make_feature_record(1, temp=270.0),
        make_feature_record(2, temp=280.0, weather_main="Clear"),
        make_feature_record(3, "new", weather_main="Hail"),
    ]
    data_dir = write_table(tmp_path, "feature_records", rows)
    encoded = records.encode_features(spark, data_dir, tmp_path / "out").collect()
    expected = [(-1.0, 0.0, [0, 1]), (1.0, 0.0, [1, 0]), (1.3, 0.0, [0, 0])]
    assert [
        (row.temp, row.rain_1h, row.weather_indicators) for row in encoded
    ] == expected
    encoder = records.load_encoder(Workspace(spark, tmp_path / "out"))
    assert (
        records.encode(
            read_table(spark, data_dir, "feature_records"), encoder
        ).collect()
        == encoded
    )
    assert records.encode_features(
        spark, write_table(tmp_path / "none", "feature_records", rows[2:])
    ).isEmpty()


def test_model_beats_persistence_baseline_and_saves_split_metadata(
    spark, data_dir, out_dir, trained, rule_accuracy
):
    assert len(trained) == 804
    assert (
        accuracy(row for row in trained.values() if row.split_name == "test")
        > rule_accuracy
    )
    assert {row[:3] for row in trained.values()} == set(
        map(tuple, splits.stratified_split(spark, data_dir).collect())
    )
    model_card = Workspace(spark, out_dir).read_document("train_metadata.json")
    sizes = {
        name: split_stats["rows"] for name, split_stats in model_card["split"].items()
    }
    assert sizes == Counter(row.split_name for row in trained.values())


def test_training_is_independent_of_test_split_and_row_order(
    spark, table, trained, tmp_path
):
    perturbed = table[::-1].copy()
    test_ids = [key for key, row in trained.items() if row.split_name == "test"]
    perturbed.loc[test_ids, ["temp", "lag_1h_volume", "weather_main"]] = [
        1e6,
        -5.0,
        "Frogs",
    ]
    perturbed.to_parquet(tmp_path / "feature_records.parquet", index=False)
    retrained_rows = (
        training.train_model(spark, str(tmp_path))
        .where("split_name <> 'test'")
        .collect()
    )
    assert retrained_rows and all(
        row == trained[row.record_id] for row in retrained_rows
    )


def test_saved_selection_resolves_to_expected_model():
    hyperparameters = {
        "classifier": {
            "max_iter": 7,
            "learning_rate": None,
            "class_weight": None,
            "unheard_of": 1,
        }
    }
    tuned = BoostedTrees(max_iter=7, class_weight=None)
    assert training.resolve_model_selection(
        {"model_name": TUNED_MODEL, "hyperparameters": hyperparameters}
    ) == (TUNED_MODEL, tuned)
    assert training.resolve_model_selection({"model_name": TUNED_MODEL}) == (
        TUNED_MODEL,
        BoostedTrees(),
    )
    assert training.resolve_model_selection({"model_name": VOTING_MODEL}) == (
        VOTING_MODEL,
        SoftVoting(),
    )
    for selection in (
        None,
        {"model_name": BASELINE_MODEL, "hyperparameters": hyperparameters},
    ):
        assert training.resolve_model_selection(selection) == (
            DEFAULT_MODEL,
            BoostedTrees(),
        )


def test_training_uses_model_selection_from_workspace(spark, data_dir, tmp_path):
    workspace = Workspace(spark, tmp_path)
    selection = training.serialize_model_selection(
        TUNED_MODEL, BoostedTrees(max_iter=7, max_leaf_nodes=4)
    )
    workspace.write_document(training.SELECTION_REPORT, {"selected_model": selection})
    model = training.train(
        records.read_labeled_records(spark, data_dir), workspace, rounds_per_shape=1
    )
    assert [tree.leaves <= 4 for tree in model.classifier.forest.trees] == [True] * 7
    assert (model.card["trained_model"]["model_name"], model.card["config_source"]) == (
        TUNED_MODEL,
        "selection",
    )


def test_encodes_high_cardinality_weather_without_codegen_fallback(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.fallback", "false")
    session.conf.set("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")
    data_dir = write_table(
        tmp_path,
        "feature_records",
        [make_feature_record(n, weather_main=f"{n:05}é") for n in range(10_001)],
    )
    encoded = (
        records.encode_features(session, data_dir)
        .where("record_id IN (0, 10000)")
        .collect()
    )
    assert [row.weather_indicators for row in encoded] == [
        [1] + [0] * 10_000,
        [0] * 10_000 + [1],
    ]
