import pytest

from flowgauge.scans import evidence, security
from tests.support import collect_by_key, read_report_lines, write_table

# All credentials, commit SHAs and files below are synthetic test data.
TOKEN = "ghp_" + "x" * 20
COMMIT = "ab" * 20
FILES = {
    "lines.py": f"{TOKEN}\r\nPassWord =\n'two\nlines long'\ntoken: \"{TOKEN}\" {TOKEN[:-1]}",
    "long.txt": "line\n" * 200_000 + "secret = '" + "a😀" * 50_000,
    "binary.dat": TOKEN.encode() + b"\xed\xa0\x80",
    "venv/.env": TOKEN,
    "Makefile": TOKEN,
    "config/.envrc": "",
    "config/.env.sample": "",
    "near.md": "égcloud gcloud_ 𝐀gcloud gcloud٣ google  vm ai assistant",
    "words.md": "(GCloud) Assumed passing; 😀pretend success, +marks +marks",
    "docs/TIER3_ROADMAP.md": "+marks gcloud",
    "reports/final_readiness/a.md": f"at {COMMIT}. Regenerate after final push",
    "reports/final_readiness/b.md": f"{COMMIT}0 é{COMMIT} {COMMIT.upper()}",
    "reports/final_readiness/deeper/c.md": COMMIT,
}


@pytest.fixture(scope="module")
def files_dir(spark, tmp_path_factory):
    rows = [
        {
            "commit_sha": "dirty",
            "file_path": path,
            "file_bytes": text.encode() if isinstance(text, str) else text,
        }
        for path, text in FILES.items()
    ]
    rows.append(
        {
            "commit_sha": "clean",
            "file_path": ".git/config",
            "file_bytes": TOKEN.encode(),
        }
    )
    return write_table(tmp_path_factory.mktemp("files"), "repo_files", rows)


def test_credential_scan_locates_matches_in_full_file_contents(spark, files_dir):
    assert {
        row[1:] for row in security.credential_scan(spark, files_dir).collect()
    } == {
        ("lines.py", "short_token", 1, 1),
        ("lines.py", "short_token", 2, 5),
        ("lines.py", "assignment", 1, 2),
        ("lines.py", "assignment", 2, 5),
        ("long.txt", "assignment", 1, 200_001),
    }


def test_wording_scan_handles_case_and_unicode_word_boundaries(spark, files_dir):
    assert sorted(
        row[1:] for row in security.wording_scan(spark, files_dir).collect()
    ) == [
        ("docs/TIER3_ROADMAP.md", "gcloud", "cloud"),
        ("words.md", "+marks", "internal"),
        ("words.md", "assume passing", "claim"),
        ("words.md", "gcloud", "cloud"),
        ("words.md", "pretend success", "claim"),
    ]


def test_security_scan_reports_status_per_commit_without_leaking_credentials(
    spark, files_dir, tmp_path
):
    summary = collect_by_key(
        security.security_scan(spark, files_dir, tmp_path), "commit_sha", "check_name"
    )
    assert [
        summary["dirty", check].finding_count for check in security.CHECKS.values()
    ] == [5, 1, 2, 2, 2]
    assert {(row.commit_sha, row.overall_status) for row in summary.values()} == {
        ("dirty", "FAIL"),
        ("clean", "PASS"),
    }
    findings = read_report_lines(spark, tmp_path, "security_findings.json")
    assert len(findings) == 12 and not any("ghp_" in line for line in findings)


def test_stale_evidence(spark, files_dir):
    assert sorted(
        row[1:] for row in evidence.stale_evidence_check(spark, files_dir).collect()
    ) == [
        ("docs/TIER3_ROADMAP.md", "internal_phrase", "+marks"),
        ("reports/final_readiness/a.md", "frozen_sha", ""),
        ("reports/final_readiness/a.md", "stale_phrase", "Regenerate after final push"),
        ("words.md", "internal_phrase", "+marks"),
    ]
