"""Scan each commit's build files for the container user and declared dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
)

from flowgauge.functions.clock import utc_now
from flowgauge.functions.columns import if_else, first_matching_name, alias_columns
from flowgauge.functions.text import split_lines, trim_whitespace, decode_utf8
from flowgauge.session import materialize
from flowgauge.sources.tables import read_table
from flowgauge.sources.workspace import Workspace

DOCKERFILE = "Dockerfile"
REQUIREMENTS = "requirements.txt"
ROOT_NAMES = ("root", "0")


def _read_trimmed_lines(build_files: DataFrame, path: str) -> DataFrame:
    """Return the file's trimmed ``lines`` for each commit that contains it (null if not valid UTF-8)."""
    lines = transform(
        split_lines(decode_utf8(col("file_bytes"))), lambda line: trim_whitespace(line)
    )
    return build_files.filter(col("file_path") == path).select(
        "commit_sha", lines.alias("lines")
    )


def check_container_users(build_files: DataFrame, commits: DataFrame) -> DataFrame:
    """Check that the Dockerfile's last USER instruction sets a non-root user, for each commit in either input.

    Build stages and variables are not resolved. An instruction such as ``USER 0:0`` passes with a ``root_warning``.
    """
    user_lines = F.filter("lines", lambda line: line.rlike(r"(?i)\AUSER "))
    dockerfiles = _read_trimmed_lines(build_files, DOCKERFILE).select(
        "commit_sha", isnotnull("lines").alias("readable"), user_lines.alias("users")
    )
    last_user_line = try_element_at("users", lit(-1))
    user_spec = lower(substr(last_user_line, lit(len("USER ") + 1)))
    failure_conditions = {
        "no_dockerfile": isnull("readable"),
        "unreadable": ~col("readable"),
        "no_user": last_user_line.isNull(),
        "root": user_spec.isin(*ROOT_NAMES),
    }
    passed = col("verdict") == "other_user"
    return (
        commits.select("commit_sha")
        .union(build_files.select("commit_sha"))
        .distinct()
        .join(dockerfiles, "commit_sha", "left")
        .withColumn("verdict", first_matching_name(failure_conditions, "other_user"))
        .select(
            "commit_sha",
            coalesce(array_size("users"), lit(0)).alias("user_lines"),
            last_user_line.alias("last_user_line"),
            "verdict",
            if_else(passed, "PASS", "FAIL").alias("status"),
            (
                passed
                & trim_whitespace(substring_index(user_spec, ":", 1)).isin(*ROOT_NAMES)
            ).alias("root_warning"),
        )
    )


def parse_requirements(build_files: DataFrame) -> DataFrame:
    """Parse readable requirements files into one row per non-empty, non-comment line. Only ``==`` is recognized."""
    line, name = col("line"), col("package_name")
    is_pinned = line.contains("==")
    parts = split(line, "==", 2)
    package_columns = {
        "package_name": trim_whitespace(parts[0]),
        "package_version": if_else(
            is_pinned, trim_whitespace(get(parts, 1)), "unpinned"
        ),
        "pinned": is_pinned,
    }
    return (
        _read_trimmed_lines(build_files, REQUIREMENTS)
        .select("commit_sha", posexplode_outer("lines").alias("index", "line"))
        .filter((line != "") & ~line.startswith("#"))
        .select(
            "commit_sha", expr("index + 1 AS line_no"), *alias_columns(package_columns)
        )
        .withColumn(
            "package_id",
            concat(lit("SPDXRef-Package-"), translate(lower(name), "_", "-")),
        )
    )


def build_sboms(packages: DataFrame) -> DataFrame:
    """Build one SPDX 2.3 document per commit. A commit's packages come from a single file, so they fit in one row."""
    package = expr(
        """struct(line_no, struct(package_id AS SPDXID, package_name AS name, package_version AS versionInfo,
            'NOASSERTION' AS downloadLocation, false AS filesAnalyzed) AS described)"""
    )
    return (
        packages.groupBy("commit_sha")
        .agg(sort_array(collect_list(package))["described"].alias("packages"))
        .selectExpr(
            "'SPDX-2.3' AS spdxVersion",
            "'CC0-1.0' AS dataLicense",
            "'SPDXRef-DOCUMENT' AS SPDXID",
            "commit_sha AS name",
            "'urn:flowgauge:sbom:' || commit_sha AS documentNamespace",
            f"struct('{utc_now():%FT%TZ}' AS created, array('Tool: flowgauge') AS creators) AS creationInfo",
            "array_distinct(packages.SPDXID) AS documentDescribes",
            "packages",
        )
    )


def container_user_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag commits whose container image would run as root."""
    tables = (
        read_table(spark, data_dir, name) for name in ("build_files", "repo_files")
    )
    results = materialize(check_container_users(*tables))
    Workspace(spark, out_dir).write_report("container_user_report.json", results)
    return results


def dependency_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each commit's pinned and unpinned dependencies and write its software bill of materials (SBOM)."""
    workspace = Workspace(spark, out_dir)
    packages = workspace.table("dependency_inventory").replace(
        parse_requirements(read_table(spark, data_dir, "build_files"))
    )
    workspace.write_report("sbom.spdx.json", build_sboms(packages))
    return packages
