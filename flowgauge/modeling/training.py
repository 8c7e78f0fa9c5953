"""Train the final model on the train and validation sets, save it and load it."""

from __future__ import annotations

import json
import logging
import threading
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from flowgauge.domain import (
    BOOSTING_PARAMS,
    CLASS_NAMES,
    DEFAULT_MODEL,
    FEATURES,
    FIRST_VERSION,
    HIGH_TRAFFIC_VOLUME,
    TARGET,
    TASK_TYPE,
    TUNED_MODEL,
    VOTING_MODEL,
)
from flowgauge.functions.clock import utc_now
from flowgauge.learners.binning import MAX_BINS
from flowgauge.learners.boosting import ROUNDS_PER_STRUCTURE, BoostedTrees
from flowgauge.learners.classifiers import (
    Classifier,
    ConstantModel,
    ModelSpec,
    SoftVoting,
    fit,
    predict,
)
from flowgauge.learners.encoding import NoTrainingRecordsError
from flowgauge.learners.store import SavedModel, load_model, save_model
from flowgauge.modeling.records import read_labeled_records
from flowgauge.modeling.splits import (
    compute_stratified_split,
    is_test,
    split_counts,
    with_split,
)
from flowgauge.operators.fingerprint import fingerprints
from flowgauge.operators.strata import StratifiedSplit
from flowgauge.session import concurrently, folder_for_input
from flowgauge.sources.tables import repartition_small_input, table_path
from flowgauge.sources.workspace import Workspace

SELECTION_REPORT = "hyperparameter_search_results.json"

_log = logging.getLogger(__name__)
# Jobs in different threads of one application may share a workspace, which does not support concurrent writes.
_save_lock = threading.Lock()


def serialize_model_selection(model_name: str, spec: ModelSpec) -> dict:
    """Serialize a model name and its hyperparameters for selection reports and model cards."""
    return {"model_name": model_name, "hyperparameters": {"classifier": asdict(spec)}}


def resolve_model_selection(selection: dict | None) -> tuple[str, ModelSpec]:
    """Return the model name and spec to train. Only a tuned or voting model overrides the default."""
    match selection:
        case {
            "model_name": name,
            "hyperparameters": {"classifier": dict(saved_params)},
        } if (
            name == TUNED_MODEL
        ):
            params = {
                key: saved_params[key]
                for key in BOOSTING_PARAMS
                if saved_params.get(key) is not None
            }
            return name, BoostedTrees(**{"class_weight": None, **params})
        case {"model_name": name} if name == TUNED_MODEL:
            return name, BoostedTrees()
        case {"model_name": name} if name == VOTING_MODEL:
            return name, SoftVoting()
    return DEFAULT_MODEL, BoostedTrees()


def _load_model_selection(workspace: Workspace) -> dict | None:
    try:
        report = workspace.read_document(SELECTION_REPORT)
    except json.JSONDecodeError:
        return None
    return report.get("selected_model") if isinstance(report, dict) else None


def train(
    records: DataFrame,
    workspace: Workspace,
    split: StratifiedSplit | None = None,
    version: str = FIRST_VERSION,
    rounds_per_shape: int = ROUNDS_PER_STRUCTURE,
    max_bins: int = MAX_BINS,
) -> SavedModel:
    """Fit on all valid ``records`` outside the test set, and save the model with its model card.

    Uses the model selection saved in the workspace, if any. The card records both the selected
    model and the trained model, which differ when a baseline was selected.
    """
    split = split or compute_stratified_split(records)
    selection = _load_model_selection(workspace)
    model_name, spec = resolve_model_selection(selection)
    selected_name = selection.get("model_name") if isinstance(selection, dict) else None
    if selected_name not in (None, model_name):
        _log.warning(
            "%s was selected, but is only a yardstick; training %s.",
            selected_name,
            model_name,
        )
    if isinstance(spec, BoostedTrees):
        spec = replace(spec, rounds_per_shape=rounds_per_shape)
    classifier, fingerprint_row = concurrently(
        workspace.spark,
        lambda: fit(spec, with_split(records, split).filter(~is_test()), max_bins),
        fingerprints(records.select("record_id", *FEATURES, "label")).first,
    )
    card = {
        "model_version": version,
        "task_type": TASK_TYPE,
        "feature_schema": list(FEATURES),
        "target": TARGET,
        "high_traffic_volume": HIGH_TRAFFIC_VOLUME,
        "class_names": list(CLASS_NAMES),
        "data_hash": fingerprint_row["fingerprint"],
        "trained_at": utc_now().isoformat(),
        "selection_winner": selected_name,
        "trained_model": serialize_model_selection(model_name, spec),
        "config_source": "default" if model_name == DEFAULT_MODEL else "selection",
        "max_bins": max_bins,
        "split": split_counts(split),
        "split_rule": asdict(split),
    }
    with _save_lock:
        model = save_model(workspace, classifier, card)
        workspace.write_document(
            "train_metadata.json",
            {"status": "trained", "model_path": model.path, **card},
        )
    return model


def with_training_split(model: SavedModel, records: DataFrame) -> DataFrame:
    """Add the ``split_name`` that each record had when the model was trained."""
    return with_split(records, StratifiedSplit(**model.card["split_rule"]))


def model_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Workspace:
    """Return the model workspace: ``out_dir`` if set, else a directory specific to this application and input."""
    return Workspace(
        spark,
        out_dir
        or folder_for_input(spark, "model", table_path(data_dir, "feature_records")),
    )


def load_or_train(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> SavedModel:
    """Load the saved model, or train a new one if it is missing or unreadable."""
    workspace = model_workspace(spark, data_dir, out_dir)
    return load_model(workspace) or train(
        read_labeled_records(spark, data_dir), workspace
    )


def predict_by_split(classifier: Classifier, split_df: DataFrame) -> DataFrame:
    """Return each record's probability and prediction along with its label and split."""
    return predict(classifier, repartition_small_input(split_df)).select(
        "record_id", "label", "split_name", "probability", "prediction"
    )


def train_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = FIRST_VERSION,
    rounds_per_shape: int = ROUNDS_PER_STRUCTURE,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Fit the final classifier on the train and validation sets, save it, and score every record with it.

    Each tree structure requires one pass over the data and is reused for ``rounds_per_shape`` boosting
    rounds. If both sets are empty, no model is saved and every record is predicted as class 0.
    """
    records = read_labeled_records(spark, data_dir)
    workspace = model_workspace(spark, data_dir, out_dir)
    split = compute_stratified_split(records)
    try:
        classifier = train(
            records, workspace, split, version, rounds_per_shape, max_bins
        ).classifier
    except NoTrainingRecordsError:
        classifier = ConstantModel(0)
    return predict_by_split(classifier, with_split(records, split))
