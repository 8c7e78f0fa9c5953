"""Detect stale or internal content that makes a commit's published release evidence misleading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from flowgauge.functions.columns import with_pushdown_barrier, explode_rows_where
from flowgauge.functions.text import has_whole_word, decode_utf8
from flowgauge.scans import rules
from flowgauge.sources.tables import read_table, repartition_small_input


def find_stale_evidence(files: DataFrame) -> DataFrame:
    """Return one row per file, violated rule and phrase. No directories are excluded from this scan."""
    path, text = col("file_path"), col("text")
    is_exempt = path.isin(*rules.EVIDENCE_EXEMPT_PATHS)
    is_readiness_report = path == concat(
        lit(rules.READINESS_FOLDER), substring_index(path, "/", -1)
    )
    checks = [
        ("internal_file", "", path.isin(*rules.PLANNING_FILES)),
        *(
            ("internal_phrase", phrase, ~is_exempt & text.contains(phrase))
            for phrase in rules.EVIDENCE_PHRASES
        ),
        ("frozen_sha", "", is_readiness_report & has_whole_word(text, rules.COMMIT_ID)),
        *(
            ("stale_phrase", claim, is_readiness_report & text.contains(claim))
            for claim in rules.STATUS_CLAIMS
        ),
    ]
    decoded_files = with_pushdown_barrier(files, "text", decode_utf8(col("file_bytes")))
    return decoded_files.select(
        "commit_sha", "file_path", explode_rows_where(("rule", "phrase"), checks)
    )


def stale_evidence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal planning files and phrases, and commit SHAs or status claims hard-coded in readiness reports."""
    return find_stale_evidence(
        repartition_small_input(read_table(spark, data_dir, "repo_files"))
    )
