import json
import math
from itertools import count

import pytest

from flowgauge.evaluation import scores
from tests.support import collect_by_key, make_feature_record, write_table

_ids = count()


def make_predictions(
    run_id: int, split_name: str, tn=0, fp=0, fn=0, tp=0, **overrides
) -> list[dict]:
    outcomes = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    common_fields = {"run_id": run_id, "split_name": split_name}
    return [
        {
            "prediction_id": next(_ids),
            "record_id": n % 50,
            "label": label,
            "prediction": prediction,
            "score": prediction,
        }
        | common_fields
        | overrides
        for n, (label, prediction) in enumerate(outcomes)
    ]


@pytest.fixture(scope="module")
def runs_dir(spark, tmp_path_factory):
    """Run 1 is accurate, 2 exactly meets the target, 3 has one class, 4 is always wrong and 5 has no valid test rows."""
    rows = make_predictions(1, "test", 4287, 82, 90, 3623) + make_predictions(
        2, "test", 39, 1, 1, 39
    )
    for run_id in (1, 2, 5):
        rows += make_predictions(run_id, "validation", 39, 1, 1, 39, fold=run_id)
        rows += [
            row
            for fold in (1, 2)
            for row in make_predictions(run_id, "cv", 39, 1, 1, 39, fold=fold)
        ]
    rows += make_predictions(2, "cv", fp=30) + make_predictions(
        3, "test", tp=5, score=math.nan
    )
    rows += make_predictions(4, "test", fp=3, score=None) + make_predictions(
        4, "train", tp=1
    )
    rows += make_predictions(4, "test", tp=2, label=None) + make_predictions(
        5, "test", tp=2, prediction=2
    )
    data_dir = tmp_path_factory.mktemp("runs")
    weather = ["Clear", "clear", None]
    records = [
        make_feature_record(
            n, hour=n - 2 or None, weather_main=weather[n % 3], temp=n % 9 or math.inf
        )
        for n in range(45)
    ]
    write_table(data_dir, "feature_records", records)
    return write_table(data_dir, "predictions", rows)


def test_approx_auc_equals_balanced_accuracy_when_scores_equal_predictions(
    spark, runs_dir
):
    estimates = collect_by_key(
        scores.approx_roc_auc(spark, runs_dir), "run_id", "split_name"
    )
    assert estimates[1, "test"][2:] == (3713, 4369, pytest.approx(0.978496, abs=0.004))
    assert estimates[5, "test"][2:] == (2, 0, None) and (3, "test") not in estimates
