"""DuckDB reference queries for the release jobs. Tests compare each job's output against its query."""

from flowgauge.domain import FEATURES
from flowgauge.functions.expected_sql import (
    flag_at,
    integer_at,
    json_object,
    number_at,
    text_at,
)
from flowgauge.operators.metrics import COUNT_METRICS
from flowgauge.release.readiness import DEPLOYMENT_WORKFLOWS, EXPECTED_WORKFLOWS
from flowgauge.release.reports import REQUIRED_REPORTS


def _with_report(name: str, alias: str) -> str:
    """Build a LEFT JOIN clause that adds the parsed report as ``alias`` and an existence flag as ``has_ALIAS``."""
    return f"""LEFT JOIN (
        SELECT run_id, {json_object("body")} AS {alias}, true AS has_{alias}
        FROM report_files WHERE report_name = '{name}') USING (run_id)"""


_PROMOTION_DECISIONS = f"""(
    SELECT *, {flag_at("gate", "passed")} AS reported, coalesce(reported, gate_passed, false) AS accepted
    FROM model_runs {_with_report("quality_gate_report", "gate")} WHERE metrics IS NOT NULL)"""

_ENTRIES = f"""(
    SELECT * FROM {_PROMOTION_DECISIONS} WHERE accepted AND model_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY trained_at DESC, run_id DESC) = 1)"""

_IS_LATEST = "row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, run_id DESC) = 1"

PROMOTION_RECORDS = f"""
SELECT run_id, model_name, model_version, metrics.accuracy, if(reported IS NULL, 'embedded', 'report') AS gate_source,
    if(accepted, 'accepted', 'rejected') AS promotion_decision, (reported <> gate_passed) IS TRUE AS sources_disagree
FROM {_PROMOTION_DECISIONS}"""

REGISTER_MODELS = f"""
SELECT model_name, model_version, run_id, trained_at, data_hash, metrics.accuracy, metrics.f1_macro,
    {_IS_LATEST} AS is_current
FROM {_ENTRIES}"""

REGISTRY_HISTORY = f"""
SELECT model_name, model_version, row_number() OVER w::INT AS history_no, trained_at, metrics.accuracy,
    metrics.balanced_accuracy, metrics.f1_macro, metrics.f1_weighted, metrics.roc_auc,
    lag(model_version) OVER w AS previous_version, metrics.accuracy - lag(metrics.accuracy) OVER w AS accuracy_change
FROM {_ENTRIES} WINDOW w AS (PARTITION BY model_name ORDER BY trained_at, run_id)"""

REGISTRY_CURRENT_VERSIONS = f"""
WITH models AS (
    SELECT model_name, coalesce(versions[-1], '1.0.0') AS current_version,
        coalesce(versions, []) AS rollback_candidates,
        regexp_full_match(current_version, '[0-9]{{1,18}}([.][0-9]{{1,18}}){{2}}') AS version_valid,
        CASE WHEN version_valid THEN TRY_CAST(string_split(current_version, '.') AS BIGINT[]) END AS parts
    FROM (SELECT DISTINCT model_name FROM model_runs)
    LEFT JOIN (SELECT model_name, list(model_version ORDER BY trained_at, run_id) AS versions
               FROM {_ENTRIES} GROUP BY model_name) USING (model_name))
SELECT * EXCLUDE parts, parts[1] || '.' || parts[2] || '.' || (parts[3] + 1) AS next_patch,
    parts[1] || '.' || (parts[2] + 1) || '.0' AS next_minor, (parts[1] + 1) || '.0.0' AS next_major
FROM models"""

MODEL_CONTRACT_CHECK = f"""
SELECT run_id,
    CASE WHEN feature_columns IS DISTINCT FROM {list(FEATURES)} THEN 'feature_mismatch'
         WHEN task_type IS DISTINCT FROM 'classification' THEN 'task_mismatch' ELSE 'servable' END AS verdict,
    list_filter({list(FEATURES)}, lambda f: list_contains(feature_columns, f) IS NOT TRUE) AS missing_features,
    list_sort(list_distinct(list_filter(coalesce(feature_columns, []), lambda f: f NOT IN {FEATURES})))
        AS extra_features
FROM model_runs"""

REPORT_INVENTORY = f"""
SELECT run_id, report_name,
    CASE WHEN body IS NULL THEN 'missing' WHEN {json_object("body")} IS NULL THEN 'invalid_json' ELSE 'ok' END AS state,
    bool_and(state = 'ok') OVER (PARTITION BY run_id) AS run_complete
FROM (SELECT run_id, unnest({list(REQUIRED_REPORTS)}) AS report_name FROM model_runs WHERE metrics IS NOT NULL)
LEFT JOIN report_files USING (run_id, report_name)"""


def _raw_json_field(document: str, field: str) -> str:
    return f"coalesce(({document} -> '$.{field}')::VARCHAR, 'null')"


_LACKS_METRIC = " OR ".join(
    f"{number_at('latest', f'metric_summary.{name}')} IS NULL" for name in COUNT_METRICS
)

REPORT_CONSISTENCY = f"""
SELECT *, len(problems) = 0 AS consistent FROM (
    SELECT run_id, if(latest IS NULL OR meta IS NULL OR gate IS NULL, ['unreadable_report'], list_filter([
        CASE WHEN {_raw_json_field("latest", "model_version")} <> {_raw_json_field("meta", "model_version")}
            THEN 'version_mismatch' END,
        CASE WHEN {_raw_json_field("gate", "model_version")} NOT IN ('null', {_raw_json_field("latest", "model_version")})
            THEN 'gate_version_mismatch' END,
        CASE WHEN {_raw_json_field("latest", "feature_schema")} <> {_raw_json_field("meta", "feature_schema")}
            THEN 'schema_mismatch' END,
        CASE WHEN {_LACKS_METRIC} THEN 'missing_metric' END,
        CASE WHEN {text_at("gate", "decision")} IS DISTINCT FROM
            if({flag_at("gate", "passed")}, 'accept_candidate_model', 'reject_candidate_model')
            THEN 'decision_mismatch' END], lambda p: p IS NOT NULL)) AS problems
    FROM (SELECT DISTINCT run_id FROM report_files) {_with_report("latest_metrics", "latest")}
    {_with_report("model_metadata", "meta")} {_with_report("quality_gate_report", "gate")})"""

DASHBOARD_METRICS = f"""
SELECT run_id, model_name, {_IS_LATEST} AS is_latest, {number_at("latest", "metric_summary.accuracy")} AS accuracy,
    {number_at("sla", "p99_ms")} AS p99_ms, {flag_at("sla", "sla_met")} AS sla_met,
    coalesce({flag_at("drift", "current_batch.drift_detected")}, {flag_at("drift", "drift_detected")})
        AS drift_detected,
    coalesce({number_at("drift", "current_batch.max_psi")}, {number_at("drift", "max_psi")},
             {number_at("drift", "drift_score")}) AS max_psi,
    coalesce({number_at("fair", 'per_class_metrics."normal traffic".f1_score')},
             {number_at("fair", "per_class_metrics.class_0.f1_score")}) AS normal_f1,
    coalesce({number_at("fair", 'per_class_metrics."high traffic".f1_score')},
             {number_at("fair", "per_class_metrics.class_1.f1_score")}) AS high_f1
FROM model_runs {_with_report("latest_metrics", "latest")} {_with_report("api_sla_report", "sla")}
{_with_report("drift_report", "drift")} {_with_report("fairness_analysis", "fair")}
WHERE metrics IS NOT NULL"""


def _workflow_gaps(relation: str, group_key: str, workflows: tuple[str, ...]) -> str:
    return f"""(
        SELECT {group_key},
            coalesce(list(workflow_name ORDER BY place) FILTER (ok IS NULL), []) AS missing_workflows,
            coalesce(list(workflow_name ORDER BY place) FILTER (NOT ok), []) AS unsuccessful_workflows,
            bool_and(ok IS TRUE) AS all_successful
        FROM (SELECT *, unnest({list(workflows)}) AS workflow_name, unnest(range({len(workflows)})) AS place
              FROM {relation})
        LEFT JOIN (
            SELECT DISTINCT ON (commit_sha, workflow_name) commit_sha, workflow_name,
                (run_status = 'completed' AND conclusion = 'success') IS TRUE AS ok
            FROM workflow_runs ORDER BY created_at DESC, workflow_run_id DESC) USING (commit_sha, workflow_name)
        GROUP BY {group_key})"""


WORKFLOW_COVERAGE = f"""
SELECT * FROM {_workflow_gaps("(SELECT DISTINCT commit_sha FROM workflow_runs)", "commit_sha", EXPECTED_WORKFLOWS)}"""

DEPLOYMENT_READINESS = f"""
SELECT run_id, missing_workflows, unsuccessful_workflows,
    if(local_tools_ready OR all_successful, 'PASS', 'BLOCKED_BY_LOCAL_SETUP') AS status,
    CASE WHEN local_tools_ready THEN 'local_tools_ready' WHEN all_successful THEN 'github_actions_current_sha'
         ELSE 'insufficient_deployment_evidence' END AS verification_source
FROM model_runs JOIN {_workflow_gaps("model_runs", "run_id", DEPLOYMENT_WORKFLOWS)} USING (run_id)"""


def _status(alias: str) -> str:
    return f"""CASE WHEN has_{alias} IS NULL THEN 'missing' WHEN {alias} IS NULL THEN 'invalid_json'
        ELSE {text_at(alias, "status")} END"""


FINAL_READINESS_REPORT = f"""
SELECT run_id, all_successful IS TRUE AS workflows_ok, status AS deployment_status,
    {_status("latest")} AS metrics_status, {_status("watch")} AS monitoring_status, {_status("api")} AS api_status,
    {_status("drift")} AS drift_status, {flag_at("gate", "passed")} AS gate_passed,
    {text_at("gate", "decision")} AS gate_decision, {text_at("meta", "model_version")} AS model_version,
    {flag_at("drift", "retraining_required")} AS retraining_required
FROM model_runs JOIN ({DEPLOYMENT_READINESS}) USING (run_id) LEFT JOIN ({WORKFLOW_COVERAGE}) USING (commit_sha)
{_with_report("latest_metrics", "latest")} {_with_report("monitoring_report", "watch")}
{_with_report("api_monitoring_report", "api")} {_with_report("drift_report", "drift")}
{_with_report("quality_gate_report", "gate")} {_with_report("model_metadata", "meta")}"""

_SETTINGS = {
    "max_iter": (integer_at("saved", "max_iter", "INT"), "320"),
    "learning_rate": (number_at("saved", "learning_rate"), "0.06"),
    "max_leaf_nodes": (integer_at("saved", "max_leaf_nodes", "INT"), "31"),
    "l2_regularization": (number_at("saved", "l2_regularization"), "0"),
    "class_weight": (text_at("saved", "class_weight"), "'balanced'"),
}
_RESOLVED = ", ".join(
    f"CASE WHEN voting THEN NULL WHEN tuned AND json_type(saved) = 'OBJECT' THEN {saved} ELSE {default} END AS {name}"
    for name, (saved, default) in _SETTINGS.items()
)

RESOLVE_TRAINING_CONFIG = f"""
SELECT run_id, if(tuned OR voting, picked, 'hist_gradient_boosting_default') AS chosen_model,
    if(tuned OR voting, 'selection', 'default') AS config_source, {_RESOLVED}
FROM (
    SELECT run_id, {text_at("doc", "selected_model.model_name")} AS picked,
        picked = 'hist_gradient_boosting_tuned' AS tuned, picked = 'soft_voting_ensemble' AS voting,
        doc -> '$.selected_model.hyperparameters.classifier' AS saved
    FROM model_runs {_with_report("hyperparameter_search_results", "doc")})"""
