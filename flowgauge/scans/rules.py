"""Patterns, banned phrases and exclusions for the scans. Paths are relative to the scanned repository's root."""

# Tool and cache directories; everything under them is excluded from the security scan.
IGNORED_FOLDERS = (
    ".git",
    ".mypy_cache",
    ".pytest_cache",
    ".ruff_cache",
    ".venv",
    "__pycache__",
    "venv",
)

# Per-scan allowlists of files that need to contain the banned text.
SECURITY_EXEMPT_PATHS = (
    "scripts/security_scan.py",
    "tests/test_workflows.py",
    "Makefile",
)
EVIDENCE_EXEMPT_PATHS = ("scripts/check_stale_evidence.py", "scripts/security_scan.py")

# Environment files are assumed to contain secrets, except for these samples.
ENV_PREFIX = ".env"
ENV_SAMPLES = (".env.example", ".env.sample")

# Internal planning files that must not be published.
PLANNING_FILES = ("CLAUDE.md", "TIER3_ROADMAP.md", "TIER3_COMPLETE_IMPLEMENTATION.md")

# Regex patterns for hard-coded credentials.
CREDENTIAL_PATTERNS = {
    "short_token": r"ghp_[A-Za-z0-9_]{20,}",
    "long_token": r"github_pat_[A-Za-z0-9_]{20,}",
    "access_key": r"AKIA[0-9A-Z]{16}",
    "private_key": r"(?iU)begin (rsa|openssh|dsa|ec|private) private key",
    "assignment": r"""(?iU)(api[_-]?key|password|secret|token)\s*[:=]\s*['"][^'"]{8,}""",
}

# Internal planning phrases banned by each scan, matched as case-sensitive substrings.
SECURITY_PHRASES = (
    "CLAUDE",
    "AI assistant",
    "estimated marks",
    "estimated score",
    "+marks",
    "marking strategy",
    "to maximise marks",
    "tier-three roadmap",
    "prompt-engineering",
)
EVIDENCE_PHRASES = (
    "CLAUDE",
    "AI assistant",
    "estimated marks",
    "estimated score",
    "+marks",
    "marking strategy",
    "to maximise marks",
    "tier-three roadmap",
    "TIER3_COMPLETE_IMPLEMENTATION",
)

# Phrases matched case-insensitively as whole words: {finding kind: {phrase: regex}}.
WHOLE_WORD_PHRASES = {
    "cloud": {
        "google vm": "google vm",
        "gcloud": "gcloud",
        "compute engine": "compute engine",
    },
    "claim": {
        "fake success": "fake success",
        "assume passing": "assumed? passing",
        "pretend success": "pretend(?:ed)? success",
    },
}

# Readiness reports persist across commits, so they must not hard-code a commit SHA or status.
READINESS_FOLDER = "reports/final_readiness/"
COMMIT_ID = "[0-9a-f]{40}"
STATUS_CLAIMS = (
    "Expected latest-SHA workflows successful",
    "missing_expected_workflows_on_latest_sha",
    "unsuccessful_expected_workflows_on_latest_sha",
    "latest run snapshot from GitHub CLI",
    "Regenerate after final push",
)
