"""Scan each commit's files for credentials, banned file names and banned phrases.

Each file is scanned in full within a single task. After that, only findings are shuffled, never the matched text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_overlap,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    when,
    zip_with,
)

from flowgauge.functions.columns import (
    if_else,
    with_pushdown_barrier,
    alias_columns,
    unpivot_rows,
    explode_rows_where,
    structs_where,
)
from flowgauge.functions.text import has_whole_word, count_newlines, decode_utf8
from flowgauge.scans import rules
from flowgauge.session import materialize
from flowgauge.sources.tables import read_table, repartition_small_input
from flowgauge.sources.workspace import Workspace

FILE_KEY = ("commit_sha", "file_path")

# Maps each finding kind to its check name.
CHECKS = {
    "credential": "credential_pattern_scan",
    "env": "env_file_scan",
    "internal": "internal_planning_file_scan",
    "cloud": "kind_not_cloud_vm_scan",
    "claim": "fake_success_claim_scan",
}


def _path_flags() -> dict[str, Column]:
    path = col("file_path")
    file_name = substring_index(path, "/", -1)
    is_included = ~arrays_overlap(split(path, "/"), lit(list(rules.IGNORED_FOLDERS)))
    should_scan = is_included & ~path.isin(*rules.SECURITY_EXEMPT_PATHS)
    return {
        "scanned": should_scan,
        "env_finding": is_included
        & file_name.startswith(rules.ENV_PREFIX)
        & ~file_name.isin(*rules.ENV_SAMPLES),
        "name_finding": should_scan & file_name.isin(*rules.PLANNING_FILES),
    }


def classify_paths(files: DataFrame) -> DataFrame:
    """Flag whether each file is scanned, is a private environment file, or has a banned name."""
    return files.select(*FILE_KEY, *alias_columns(_path_flags()))


def _with_text(files: DataFrame) -> DataFrame:
    """Add the path flags and a decoded ``text`` column, which is null for excluded or unreadable files."""
    flagged = repartition_small_input(files).withColumns(_path_flags())
    return with_pushdown_barrier(
        flagged, "text", when(col("scanned"), decode_utf8(col("file_bytes")))
    )


def _credential_matches() -> list[Column]:
    """Build one array column per credential pattern, holding newline counts for each match.

    ``gap`` counts the newlines since the previous match, and ``own`` counts those within the match.
    """
    text = col("text")

    def count_breaks(gap: Column, match: Column) -> Column:
        return when(
            match.isNotNull(),
            struct(
                count_newlines(gap).alias("gap"), count_newlines(match).alias("own")
            ),
        )

    def locate_matches(pattern: str) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0)
        return when(
            text.rlike(pattern),
            array_compact(zip_with(split(text, pattern), matches, count_breaks)),
        )

    return [
        locate_matches(pattern).alias(name)
        for name, pattern in rules.CREDENTIAL_PATTERNS.items()
    ]


def _explode_credential_matches(file_matches: DataFrame) -> DataFrame:
    columns_by_pattern = {
        name: {"matches": col(name)} for name in rules.CREDENTIAL_PATTERNS
    }
    # Each window partition holds one file's matches for one pattern, all exploded from a single row.
    cumulative_window = Window.partitionBy(*FILE_KEY, "pattern_name").orderBy("index")
    line_no = (
        1
        + F.sum(col("feeds.gap") + col("feeds.own")).over(cumulative_window)
        - col("feeds.own")
    )
    return (
        file_matches.select(*FILE_KEY, unpivot_rows("pattern_name", columns_by_pattern))
        .select(
            *FILE_KEY, "pattern_name", posexplode("matches").alias("index", "feeds")
        )
        .select(
            *FILE_KEY,
            "pattern_name",
            expr("index + 1 AS match_no"),
            line_no.cast("int").alias("line_no"),
        )
    )


def _banned_phrase_checks() -> list[tuple[str, str, Column]]:
    """Return a ``(phrase, kind, match condition)`` tuple for each banned phrase."""
    text = col("text")
    checks = [
        (phrase, "internal", ~col("name_finding") & text.contains(phrase))
        for phrase in rules.SECURITY_PHRASES
    ]
    for kind, patterns in rules.WHOLE_WORD_PHRASES.items():
        checks += [
            (phrase, kind, has_whole_word(text, f"(?iu){pattern}"))
            for phrase, pattern in patterns.items()
        ]
    return checks


def find_credentials(files: DataFrame) -> DataFrame:
    """Return one row per credential match, with its match number (per file and pattern) and line number."""
    return _explode_credential_matches(
        _with_text(files).select(*FILE_KEY, *_credential_matches())
    )


def find_banned_phrases(files: DataFrame) -> DataFrame:
    """Return one row for each banned phrase found in each file."""
    return _with_text(files).select(
        *FILE_KEY, explode_rows_where(("phrase", "kind"), _banned_phrase_checks())
    )


def scan_files(files: DataFrame) -> DataFrame:
    """Compute each file's credential matches and rule violations for all five checks in a single pass."""
    file_name_checks = [
        ("private_environment_file", "env", col("env_finding")),
        ("planning_file_name", "internal", col("name_finding")),
    ]
    violations = structs_where(
        ("rule", "kind"), _banned_phrase_checks() + file_name_checks
    ).alias("broken_rules")
    return _with_text(files).select(*FILE_KEY, *_credential_matches(), violations)


def list_findings(scan_results: DataFrame) -> DataFrame:
    """Explode :func:`scan_files` output into findings: file, ``kind``, ``rule`` and, for credentials, ``line_no``."""
    return (
        _explode_credential_matches(scan_results)
        .selectExpr(
            *FILE_KEY, "'credential' AS kind", "pattern_name AS rule", "line_no"
        )
        .unionByName(
            scan_results.select(*FILE_KEY, inline("broken_rules")),
            allowMissingColumns=True,
        )
    )


def summarize_findings(files: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the finding count and status per check, plus the overall status, for each commit in ``files``."""

    def to_status(count: Column) -> Column:
        return if_else(count == 0, "PASS", "FAIL")

    counts = (
        findings.select("commit_sha", "kind")
        .unionByName(files.select("commit_sha"), allowMissingColumns=True)
        .groupBy("commit_sha")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in CHECKS))
    )
    checks = {
        name: {"finding_count": col(kind), "status": to_status(col(kind))}
        for kind, name in CHECKS.items()
    }
    overall_status = to_status(sum(map(col, CHECKS))).alias("overall_status")
    return counts.select(
        "commit_sha", unpivot_rows("check_name", checks), overall_status
    )


def path_rule_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files by path, flagging files to scan, private environment files and banned names."""
    return classify_paths(read_table(spark, data_dir, "repo_files"))


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate hard-coded credentials by file and line, without exposing their values."""
    return find_credentials(read_table(spark, data_dir, "repo_files"))


def wording_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal planning phrases, cloud VM references and unverified success claims."""
    return find_banned_phrases(read_table(spark, data_dir, "repo_files"))


def security_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the credential, file name and banned phrase checks, and report a pass/fail status for each commit."""
    scan_results = materialize(scan_files(read_table(spark, data_dir, "repo_files")))
    findings = list_findings(scan_results)
    summary = materialize(summarize_findings(scan_results, findings))
    Workspace(spark, out_dir).write_reports(
        {"security_findings.json": findings, "security_summary.json": summary}
    )
    return summary
