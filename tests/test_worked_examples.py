"""Check hand-computed results for small inputs with ties, nulls and boundary values."""

import json

import pytest

from flowgauge.evaluation import leakage, scores
from flowgauge.modeling import splits
from flowgauge.monitoring import probes
from flowgauge.release import readiness
from flowgauge.scans import rules, security
from tests.support import (
    assert_same_rows,
    collect_by_key,
    hours_after_start,
    make_feature_record,
    write_table,
)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_predictions(data_dir, columns: str, *values: tuple, **overrides) -> str:
    defaults = {"run_id": 1, "record_id": 1, "split_name": "test"} | overrides
    rows = [
        defaults | {"prediction_id": n} | row
        for n, row in enumerate(make_rows(columns, *values))
    ]
    return write_table(data_dir, "predictions", rows)


def test_split_report(spark, tmp_path):
    """Check a stratified split of 11 valid records, 2 of them positive.

    Test gets 3 records (0.55 positives, rounded to 1) and validation gets 2 (0.25, rounded to 0).
    """
    rows = [make_feature_record(n, high_traffic=int(n < 2)) for n in range(11)] + [
        make_feature_record(11, temp=None)
    ]
    assert_same_rows(
        splits.split_report(
            spark, write_table(tmp_path, "feature_records", rows)
        ).collect(),
        [
            ("test", 0, 2, 3, 2 / 3, 0.75),
            ("test", 1, 1, 3, 1 / 3, 1.5),
            ("validation", 0, 2, 2, 1.0, 1.0),
            ("train", 0, 5, 6, 5 / 6, 0.6),
            ("train", 1, 1, 6, 1 / 6, 3.0),
            ("train_plus_validation", 0, 7, 8, 7 / 8, 4 / 7),
            ("train_plus_validation", 1, 1, 8, 1 / 8, 4.0),
        ],
    )


def test_time_split(spark, tmp_path):
    """With 15 timestamps, the split cutoffs are the 9th (hour 100) and the 12th (hour 1000)."""
    hours = [0] * 7 + [100, 100, 268, 269, 1000, 1000, 1168, 1169]
    rows = [
        make_feature_record(n, date_time=hours_after_start(hour))
        for n, hour in enumerate(hours)
    ] + [make_feature_record(99, high_traffic=None)]
    actual = sorted(
        splits.time_split(
            spark, write_table(tmp_path, "feature_records", rows)
        ).collect()
    )
    assert [row.split_name for row in actual] == ["train"] * 9 + ["gap"] + [
        "validation"
    ] * 3 + ["gap", "test"]


def test_leakage_check(spark, tmp_path):
    runs = make_rows(
        "run_id feature_columns", (1, ["temp", None]), (2, ["high_traffic"]), (3, None)
    )
    write_table(tmp_path, "model_runs", runs)
    leaky = [(1, 1, "test"), (1, 1, "test"), (1, 1, "cv"), (1, 2, "test")]
    others = [
        (2, 2, "cv"),
        (3, 1, "test"),
        (3, 2, "cv"),
        (3, 2, "validation"),
        (4, 1, "test"),
    ]
    actual_df = leakage.leakage_check(
        spark,
        write_predictions(tmp_path, "run_id record_id split_name", *leaky, *others),
    )
    expected = [
        (1, 2, 1, False, False),
        (2, 0, 0, True, False),
        (3, 1, 0, False, True),
        (4, 1, 0, False, True),
    ]
    assert sorted(actual_df.collect()) == expected


def test_cross_validation_summary(spark, tmp_path):
    first_fold = [(1, 1, 1, 0.9), (1, 1, 0, 0.4), (1, 0, 0, 0.4), (1, 0, 0, 0.1)]
    others = [(2, 1, 1, 0.8), (2, None, 1, 0.8), (None, 0, 1, 0.8)]
    data_dir = write_predictions(
        tmp_path, "fold label prediction score", *first_fold, *others, split_name="cv"
    )
    actual = collect_by_key(
        scores.cross_validation_summary(spark, data_dir), "metric", "fold"
    )
    assert len(actual) == 18
    assert actual["accuracy", 1][3:] == (0.75, 0.875, 0.125)
    assert actual["f1_macro", 1].fold_value == pytest.approx((2 / 3 + 4 / 5) / 2)
    assert (actual["roc_auc", 1][3:], actual["roc_auc", 2][3:]) == (
        (0.875, 0.875, 0.0),
        (None, 0.875, 0.0),
    )


def test_misclassified_records(spark, tmp_path):
    rows = [
        (1, 0, 1, 0.7),
        (1, 0, 1, 0.7),
        (1, 0, 0, 0.1),
        (1, 1, 0, None),
        (1, 1, 1, 0.9),
        (1, 0, 2, 0.9),
    ]
    data_dir = write_predictions(
        tmp_path,
        "run_id label prediction score",
        *rows,
        (1, None, 1, 0.9),
        (2, 1, 1, 0.9),
    )
    assert sorted(scores.misclassified_records(spark, data_dir).collect()) == [
        (0, 1, 1, 0.7, "false_positive", 2, 2 / 3),
        (1, 1, 1, 0.7, "false_positive", 2, 2 / 3),
        (3, 1, 1, None, "false_negative", 1, 0.5),
    ]


def make_probe(
    probe_id: int, health: dict | None = None, answer: dict | None = None, **overrides
) -> dict:
    """Build a synthetic probe with valid health and predict responses, then apply the given overrides."""
    health_body = {
        "status": "healthy",
        "model_loaded": True,
        "task_type": "classification",
        "feature_count": 15,
    }
    predict_body = {
        "prediction": 1,
        "prediction_label": "high traffic",
        "target": "high_traffic",
        "confidence": None,
    }
    return {
        "probe_id": probe_id,
        "api_url": "http://service//",
        "expected_version": "1.0.0",
        "health_status": 200,
        "health_body": json.dumps(
            health_body | {"model_version": "0.9.0"} | (health or {})
        ),
        "predict_status": 200,
        "predict_body": json.dumps(
            predict_body | {"model_version": "1.0.0"} | (answer or {})
        ),
    } | overrides


PROBES = [
    make_probe(1),
    make_probe(2, answer={"model_version": ""}),
    make_probe(3, answer={"prediction": "1"}),
    make_probe(4, health={"feature_count": "15"}, predict_status=None),
    make_probe(5, health_body="<html>", predict_body=None, expected_version=None),
]


def test_api_monitor(spark, tmp_path):
    assert sorted(
        probes.api_monitor(spark, write_table(tmp_path, "api_probes", PROBES)).collect()
    ) == [
        (1, "http://service", "1.0.0", True, "passed", False, True),
        (2, "http://service", "0.9.0", True, "passed", False, False),
        (3, "http://service", "1.0.0", False, "failed", True, True),
        (4, "http://service", "1.0.0", True, "failed", True, True),
        (5, "http://service", None, False, "failed", True, None),
    ]


def test_smoke_response_audit(spark, tmp_path):
    data_dir = write_table(tmp_path, "api_probes", [*PROBES, make_probe(6)])
    assert sorted(probes.smoke_response_audit(spark, data_dir).collect()) == [
        ("1.0.0", "feature_count", 1, 0.2),
        ("1.0.0", "passed", 2, 0.4),
        ("1.0.0", "predict_version", 1, 0.2),
        ("1.0.0", "prediction", 1, 0.2),
        ("unknown", "health_call", 1, 1.0),
    ]


def test_deployment_readiness(spark, tmp_path):
    runs = make_rows(
        "run_id commit_sha local_tools_ready",
        (1, "a", None),
        (2, "b", False),
        (3, None, True),
    )
    write_table(tmp_path, "model_runs", runs)
    build, deploy = "Docker Build", "Deploy Kind"
    workflows = make_rows(
        "workflow_run_id commit_sha workflow_name run_status conclusion created_at",
        (1, "a", build, "completed", "failure", hours_after_start(1)),
        (2, "a", build, "completed", "success", hours_after_start(1)),
        (3, "a", deploy, "completed", "success", hours_after_start(2)),
        (4, "a", deploy, "completed", "failure", hours_after_start(1)),
        (5, "b", deploy, "in_progress", "success", hours_after_start(1)),
    )
    data_dir = write_table(tmp_path, "workflow_runs", workflows)
    assert sorted(readiness.deployment_readiness(spark, data_dir).collect()) == [
        (1, [], [], "PASS", "github_actions_current_sha"),
        (
            2,
            [build],
            [deploy],
            "BLOCKED_BY_LOCAL_SETUP",
            "insufficient_deployment_evidence",
        ),
        (3, [build, deploy], [], "PASS", "local_tools_ready"),
    ]


def write_runs(data_dir, gate_results: list[bool | None], reports: list[tuple]) -> str:
    """Write evaluated runs with IDs starting at 0, one unevaluated run, and their report files."""
    runs = [
        {"run_id": n, "metrics": {"accuracy": 0.5}, "gate_passed": passed}
        for n, passed in enumerate(gate_results)
    ]
    write_table(data_dir, "model_runs", [*runs, {"run_id": 99}])
    return write_table(
        data_dir, "report_files", make_rows("run_id report_name body", *reports)
    )


def test_path_rule_scan(spark, tmp_path):
    planning_file = rules.PLANNING_FILES[-1]
    expected = {
        "app/.env.local": (True, True, False),
        ".env.example": (True, False, False),
        "venv/.env": (False, False, False),
        "Makefile": (False, False, False),
        "docs/Makefile": (True, False, False),
        f"venvs/{planning_file}": (True, False, True),
        f"a/.git/{planning_file}": (False, False, False),
        planning_file.lower(): (True, False, False),
    }
    data_dir = write_table(
        tmp_path,
        "repo_files",
        [{"commit_sha": "a", "file_path": path} for path in expected],
    )
    assert {
        row.file_path: row[2:]
        for row in security.path_rule_scan(spark, data_dir).collect()
    } == expected
