"""CI workflow coverage per commit and release readiness per model run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, when

from flowgauge.functions.columns import (
    if_else,
    first_matching_name,
    alias_columns,
    matching_names,
)
from flowgauge.functions.json_values import boolean_at, string_at
from flowgauge.operators.joins import skew_aware_join
from flowgauge.operators.latest import latest_per_key
from flowgauge.release.reports import read_runs_and_reports, report, report_fields
from flowgauge.session import materialize
from flowgauge.sources.tables import read_table
from flowgauge.sources.workspace import Workspace

# The workflows that must succeed on every commit, and the subset that verifies deployment.
EXPECTED_WORKFLOWS = (
    "Bash Script Verification",
    "CI",
    "Continuous Training",
    "Data Preprocessing",
    "Deploy Kind",
    "Docker Build",
    "Final Readiness",
    "Model Analysis",
    "Monitoring",
    "Repository Visibility Check",
    "Security Scan",
    "Train and Evaluate",
)
DEPLOYMENT_WORKFLOWS = ("Docker Build", "Deploy Kind")
READY, BLOCKED = "PASS", "BLOCKED_BY_LOCAL_SETUP"

# Maps each source report to its status column in the readiness report.
_STATUS_COLUMNS = {
    "latest_metrics": "metrics_status",
    "monitoring_report": "monitoring_status",
    "api_monitoring_report": "api_status",
    "drift_report": "drift_status",
}


def latest_workflow_runs(workflow_runs: DataFrame) -> DataFrame:
    """Return the latest run for each commit and workflow."""
    return latest_per_key(
        workflow_runs,
        ["commit_sha", "workflow_name"],
        ["created_at", "workflow_run_id"],
    )


def _aggregate_workflow_results(latest_runs: DataFrame) -> DataFrame:
    """Build a ``succeeded`` array per commit, with one flag per expected workflow (null if it never ran)."""
    succeeded = expr("(run_status = 'completed' AND conclusion = 'success') IS TRUE")
    results = (
        F.max(when(col("workflow_name") == name, succeeded))
        for name in EXPECTED_WORKFLOWS
    )
    return latest_runs.groupBy("commit_sha").agg(array(*results).alias("succeeded"))


def _workflow_gaps(workflows: Sequence[str]) -> dict[str, Column]:
    """Build columns listing missing and unsuccessful ``workflows`` from :func:`_aggregate_workflow_results` output."""
    succeeded = {
        name: get("succeeded", EXPECTED_WORKFLOWS.index(name)) for name in workflows
    }
    return {
        "missing_workflows": matching_names(
            {name: succeeded[name].isNull() for name in workflows}
        ),
        "unsuccessful_workflows": matching_names(
            {name: ~succeeded[name] for name in workflows}
        ),
    }


def _all_succeeded(workflows: Sequence[str]) -> Column:
    conditions = (
        f"get(succeeded, {EXPECTED_WORKFLOWS.index(name)})" for name in workflows
    )
    return expr(f"({' AND '.join(conditions)}) IS TRUE")


def _deployment_readiness_columns() -> dict[str, Column]:
    """Build the readiness columns. A run passes if local tools are ready or its deployment workflows succeeded."""
    local_ready = col("local_tools_ready")
    ci_passed = _all_succeeded(DEPLOYMENT_WORKFLOWS)
    sources = {
        "local_tools_ready": local_ready,
        "github_actions_current_sha": ci_passed,
    }
    return {
        "status": if_else(local_ready | ci_passed, READY, BLOCKED),
        "verification_source": first_matching_name(
            sources, "insufficient_deployment_evidence"
        ),
    }


def check_workflow_coverage(workflow_runs: DataFrame) -> DataFrame:
    """List the expected workflows that are missing or unsuccessful for each commit."""
    results = _aggregate_workflow_results(
        latest_workflow_runs(workflow_runs.drop("trigger_event"))
    )
    all_successful = _all_succeeded(EXPECTED_WORKFLOWS).alias("all_successful")
    return results.select(
        "commit_sha", *alias_columns(_workflow_gaps(EXPECTED_WORKFLOWS)), all_successful
    )


def check_deployment(runs: DataFrame, workflow_runs: DataFrame) -> DataFrame:
    """Return the deployment status, verification source and workflow gaps for each model run."""
    deployment_runs = workflow_runs.filter(
        col("workflow_name").isin(*DEPLOYMENT_WORKFLOWS)
    ).drop("trigger_event")
    with_results = skew_aware_join(
        runs,
        _aggregate_workflow_results(latest_workflow_runs(deployment_runs)),
        ["commit_sha"],
        "left",
    )
    return with_results.select(
        "run_id",
        *alias_columns(
            _workflow_gaps(DEPLOYMENT_WORKFLOWS) | _deployment_readiness_columns()
        ),
    )


def build_readiness_report(
    runs: DataFrame, reports: DataFrame, latest_ci_runs: DataFrame
) -> DataFrame:
    """Summarize each model run's readiness from its saved reports and its commit's latest workflow runs."""
    status = if_else(report().isNull(), "invalid_json", string_at(report(), "$.status"))
    fields = {
        name: {column: status, f"has_{name}": lit(True)}
        for name, column in _STATUS_COLUMNS.items()
    }
    fields["drift_report"]["retraining_required"] = boolean_at(
        report(), "$.retraining_required"
    )
    fields["model_metadata"] = {"model_version": string_at(report(), "$.model_version")}
    fields["quality_gate_report"] = {
        "gate_passed": boolean_at(report(), "$.passed"),
        "gate_decision": string_at(report(), "$.decision"),
    }
    return (
        skew_aware_join(
            runs.select("run_id", "commit_sha", "local_tools_ready"),
            _aggregate_workflow_results(latest_ci_runs),
            ["commit_sha"],
            "left",
        )
        .join(report_fields(reports, fields), "run_id", "left")
        .select(
            "run_id",
            _all_succeeded(EXPECTED_WORKFLOWS).alias("workflows_ok"),
            _deployment_readiness_columns()["status"].alias("deployment_status"),
            *(
                if_else(col(f"has_{name}"), col(c), "missing").alias(c)
                for name, c in _STATUS_COLUMNS.items()
            ),
            "gate_passed",
            "gate_decision",
            "model_version",
            "retraining_required",
        )
    )


def workflow_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per commit, the expected workflows that never ran or whose latest run did not succeed."""
    return check_workflow_coverage(read_table(spark, data_dir, "workflow_runs"))


def deployment_readiness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check whether each run is deployable, based on local tools or its commit's workflow results."""
    runs = read_table(spark, data_dir, "model_runs")
    results = materialize(
        check_deployment(runs, read_table(spark, data_dir, "workflow_runs"))
    )
    Workspace(spark, out_dir).write_report("deployment_readiness.json", results)
    return results


def final_readiness_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the release readiness report, flagging each run's missing or invalid reports."""
    workflow_runs = read_table(spark, data_dir, "workflow_runs")
    latest_ci_runs = materialize(
        latest_workflow_runs(
            workflow_runs.filter(col("workflow_name").isin(*EXPECTED_WORKFLOWS))
        )
    )
    readiness = materialize(
        build_readiness_report(*read_runs_and_reports(spark, data_dir), latest_ci_runs)
    )
    Workspace(spark, out_dir).write_reports(
        {"final_readiness.json": readiness, "latest_workflow_runs.json": latest_ci_runs}
    )
    return readiness
