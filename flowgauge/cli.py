"""Command-line interface: ``python -m flowgauge JOB DATA_DIR [options]``.

Each job's options are generated from its function's keyword parameters, and its help text from the docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowgauge.evaluation import gate, leakage, scores, subgroups, trials, value
from flowgauge.modeling import (
    alternatives,
    assessment,
    explanation,
    holdouts,
    records,
    selection,
    splits,
    training,
)
from flowgauge.monitoring import category_drift, drift, latency, logs, probes, quality
from flowgauge.plans import continuous, dashboard, end_to_end
from flowgauge.readings import (
    admission,
    audits,
    deliveries,
    features,
    profiles,
    refresh,
    validation,
)
from flowgauge.release import readiness, registry, reports, retraining
from flowgauge.scans import builds, evidence, security
from flowgauge.serving import requests, scoring
from flowgauge.session import build_session
from flowgauge.sources.workspace import Table
from flowgauge.streaming import (
    drift_stream,
    event_stream,
    reading_streams,
    service_streams,
)

JOBS: Sequence[Callable[..., DataFrame]] = (
    audits.preprocess_report,
    audits.lag_alignment_audit,
    deliveries.ingest_raw_files,
    deliveries.delivered_features,
    deliveries.read_raw_csv,
    deliveries.load_csv,
    deliveries.csv_schema_check,
    features.preprocess_features,
    features.clock_lag_features,
    features.network_series_features,
    profiles.raw_target_profile,
    profiles.approx_raw_profile,
    profiles.hourly_event_buckets,
    refresh.incremental_feature_refresh,
    validation.raw_data_checks,
    validation.quarantine_readings,
    admission.admit_readings,
    admission.validation_gate,
    alternatives.train_random_forest,
    alternatives.train_extra_trees,
    alternatives.soft_voting_ensemble,
    alternatives.impurity_importance,
    alternatives.train_logistic,
    assessment.evaluate_saved_model,
    explanation.explain_model,
    explanation.local_contributions,
    explanation.mean_abs_contributions,
    explanation.shapley_contributions,
    holdouts.cross_validate_model,
    holdouts.time_split_backtest,
    records.encode_features,
    selection.hyperparameter_search,
    selection.select_model,
    splits.stratified_split,
    splits.split_report,
    splits.stratified_folds,
    splits.time_split,
    training.train_model,
    requests.parse_requests,
    requests.request_record_errors,
    requests.request_quarantine,
    scoring.score_batches,
    scoring.score_requests,
    scoring.forecast_next_hour,
    gate.quality_gate,
    leakage.leakage_check,
    scores.evaluation_report,
    scores.cross_validation_summary,
    scores.confusion_matrix,
    scores.classification_report,
    scores.class_balance_check,
    scores.baseline_comparison,
    scores.misclassified_records,
    scores.approx_roc_auc,
    subgroups.subgroup_metrics,
    subgroups.fairness_audit,
    subgroups.supported_subgroup_gaps,
    subgroups.quantile_band_metrics,
    trials.search_trial_ranking,
    trials.candidate_comparison,
    value.cost_benefit_report,
    category_drift.categorical_psi,
    drift.feature_psi,
    drift.approx_feature_psi,
    drift.drift_report,
    drift.drift_sensitivity_check,
    latency.latency_sla_report,
    latency.approx_latency_percentiles,
    logs.request_traces,
    logs.service_error_rates,
    probes.api_monitor,
    probes.smoke_response_audit,
    quality.offline_monitor,
    quality.feature_summary,
    quality.feature_range_violations,
    quality.batch_fingerprints,
    readiness.workflow_coverage,
    readiness.deployment_readiness,
    readiness.final_readiness_report,
    registry.register_models,
    registry.promotion_records,
    registry.registry_history,
    registry.registry_current_versions,
    registry.model_contract_check,
    reports.report_inventory,
    reports.report_consistency,
    reports.dashboard_metrics,
    retraining.resolve_training_config,
    evidence.stale_evidence_check,
    security.path_rule_scan,
    security.credential_scan,
    security.wording_scan,
    security.security_scan,
    builds.container_user_check,
    builds.dependency_inventory,
    continuous.training_cycle,
    continuous.continuous_training,
    end_to_end.end_to_end_run,
    dashboard.workspace_dashboard,
    dashboard.cycle_dashboard,
    dashboard.stored_versions,
    drift_stream.stream_drift_monitor,
    event_stream.stream_hourly_events,
    reading_streams.stream_hourly_readings,
    reading_streams.stream_next_hour_features,
    service_streams.stream_request_scoring,
    service_streams.stream_latency_sla,
    service_streams.stream_unanswered_requests,
)

# SQL predicates for pass/fail jobs. With ``--fail``, any matching result row causes exit code 1.
FAILURE_CONDITIONS = {
    deliveries.ingest_raw_files: f"status <> '{deliveries.VALID}'",
    validation.raw_data_checks: "NOT table_valid",
    admission.admit_readings: "NOT admitted",
    assessment.evaluate_saved_model: "NOT passed",
    gate.quality_gate: "NOT passed",
    leakage.leakage_check: "NOT passed",
    quality.offline_monitor: "retraining_required",
    drift.drift_report: "retraining_required",
    probes.api_monitor: "response_status = 'failed'",
    latency.latency_sla_report: "NOT sla_met",
    reports.report_consistency: "NOT consistent",
    readiness.deployment_readiness: f"status = '{readiness.BLOCKED}'",
    security.security_scan: "status = 'FAIL'",
    evidence.stale_evidence_check: "true",
    builds.container_user_check: "status = 'FAIL'",
    end_to_end.end_to_end_run: "NOT gate_passed",
    continuous.training_cycle: "NOT promoted",
}

_OUT_DIR_HELP = "folder for the model, tables and reports; default: a new one under spark.checkpoint.dir"


def _add_job_parser(subparsers, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job, fail=False)
    parser.add_argument(
        "data_dir",
        help="the input; unless said otherwise, a folder of tables as NAME.parquet",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            arg_options = {"action": argparse.BooleanOptionalAction}
        else:
            arg_options = {"type": str if default is None else type(default)}
        help_text = _OUT_DIR_HELP if name == "out_dir" else f"default: {default}"
        parser.add_argument(flag, default=default, help=help_text, **arg_options)
    parser.add_argument(
        "--save-to", metavar="FOLDER", help="store the whole result there as a table"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="result rows to print; default: 20",
    )
    if job in FAILURE_CONDITIONS:
        parser.add_argument(
            "--fail",
            action="store_true",
            help="exit with code 1 on a bad verdict, after writing",
        )


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flowgauge", description="Run one job on the tables in a folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        _add_job_parser(subparsers, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = JOBS
) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, fail, save_to, show = (
        options.pop(name) for name in ("job", "fail", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowgauge").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    result = job(spark, **options)
    if save_to:
        result = Table(spark, save_to).replace(result)
    if show:
        result.show(show, truncate=False)
    return int(fail and not result.filter(FAILURE_CONDITIONS[job]).isEmpty())
