"""DuckDB reference queries for the scan jobs. Tests compare each job's output against its query."""

from flowgauge.scans import rules

PATH_RULE_SCAN = f"""
SELECT commit_sha, file_path, visible AND file_path NOT IN {rules.SECURITY_EXEMPT_PATHS} AS scanned,
    visible AND starts_with(name, '.env') AND name NOT IN {rules.ENV_SAMPLES} AS env_finding,
    scanned AND name IN {rules.PLANNING_FILES} AS name_finding
FROM (
    SELECT *, string_split(file_path, '/')[-1] AS name,
        NOT list_has_any(string_split(file_path, '/'), {list(rules.IGNORED_FOLDERS)}) AS visible
    FROM repo_files)"""

_TEXTS = (
    "(SELECT commit_sha, file_path, TRY(decode(file_bytes)) AS body FROM repo_files)"
)
_SCANNED = f"(SELECT * FROM {_TEXTS} JOIN ({PATH_RULE_SCAN}) USING (commit_sha, file_path) WHERE scanned)"


def _to_regex_literal(pattern: str) -> str:
    """Convert a regex to a DuckDB literal, expanding Unicode whitespace because DuckDB has no flag for it."""
    duckdb_pattern = pattern.replace("(?iU)", "(?i)").replace(r"\s", r"[\s\v\x{85}\pZ]")
    return "'" + duckdb_pattern.replace("'", "''") + "'"


def _has_word(pattern: str) -> str:
    return rf"regexp_matches(body, '(^|[^\pL\pN_])({pattern})($|[^\pL\pN_])')"


_PATTERNS = ", ".join(map(_to_regex_literal, rules.CREDENTIAL_PATTERNS.values()))

CREDENTIAL_SCAN = f"""
WITH pieces AS (
    SELECT commit_sha, file_path, pattern_name, regexp_extract_all(body, pattern) AS hits,
        string_split_regex(body, pattern) AS gaps, unnest(range(1, len(hits) + 1))::INT AS match_no
    FROM (SELECT *, unnest({list(rules.CREDENTIAL_PATTERNS)}) AS pattern_name, unnest([{_PATTERNS}]) AS pattern
          FROM {_SCANNED}))
SELECT commit_sha, file_path, pattern_name, match_no,
    len(string_split(array_to_string(gaps[:match_no] || hits[:match_no - 1], ''), chr(10)))::INT AS line_no
FROM pieces"""

_WORD_FINDINGS = " UNION ALL ".join(
    f"SELECT commit_sha, file_path, '{phrase}', '{kind}' FROM texts WHERE {_has_word(f'(?i){pattern}')}"
    for kind, patterns in rules.WHOLE_WORD_PHRASES.items()
    for phrase, pattern in patterns.items()
)

WORDING_SCAN = f"""
WITH texts AS {_SCANNED}
SELECT commit_sha, file_path, phrase, 'internal' AS kind
FROM (SELECT *, unnest({list(rules.SECURITY_PHRASES)}) AS phrase FROM texts)
WHERE contains(body, phrase) AND NOT name_finding
UNION ALL {_WORD_FINDINGS}"""

SECURITY_SCAN = f"""
WITH findings AS (
    SELECT commit_sha, 'credential' AS kind FROM ({CREDENTIAL_SCAN})
    UNION ALL SELECT commit_sha, 'env' FROM ({PATH_RULE_SCAN}) WHERE env_finding
    UNION ALL SELECT commit_sha, 'internal' FROM ({PATH_RULE_SCAN}) WHERE name_finding
    UNION ALL SELECT commit_sha, kind FROM ({WORDING_SCAN})),
checks AS (
    SELECT commit_sha, unnest(['credential', 'env', 'internal', 'cloud', 'claim']) AS kind,
        unnest(['credential_pattern_scan', 'env_file_scan', 'internal_planning_file_scan',
                'kind_not_cloud_vm_scan', 'fake_success_claim_scan']) AS check_name
    FROM (SELECT DISTINCT commit_sha FROM repo_files))
SELECT *, if(finding_count = 0, 'PASS', 'FAIL') AS status,
    min(status) OVER (PARTITION BY commit_sha) AS overall_status
FROM (SELECT commit_sha, check_name, count(findings.kind) AS finding_count
      FROM checks LEFT JOIN findings USING (commit_sha, kind) GROUP BY ALL)"""

STALE_EVIDENCE_CHECK = f"""
WITH texts AS {_TEXTS},
readiness AS (SELECT * FROM texts WHERE regexp_full_match(file_path, '{rules.READINESS_FOLDER}[^/]*'))
SELECT commit_sha, file_path, 'internal_file' AS rule, '' AS phrase FROM texts WHERE file_path IN {rules.PLANNING_FILES}
UNION ALL
SELECT commit_sha, file_path, 'internal_phrase', phrase
FROM (SELECT *, unnest({list(rules.EVIDENCE_PHRASES)}) AS phrase FROM texts)
WHERE contains(body, phrase) AND file_path NOT IN {rules.EVIDENCE_EXEMPT_PATHS}
UNION ALL
SELECT commit_sha, file_path, 'frozen_sha', '' FROM readiness WHERE {_has_word(rules.COMMIT_ID)}
UNION ALL
SELECT commit_sha, file_path, 'stale_phrase', phrase
FROM (SELECT *, unnest({list(rules.STATUS_CLAIMS)}) AS phrase FROM readiness) WHERE contains(body, phrase)"""


def _trim_whitespace(text: str) -> str:
    return (
        rf"regexp_replace({text}, '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g')"
    )


def _build_file_lines(path: str) -> str:
    return rf"""(
    SELECT commit_sha, file_path, [{_trim_whitespace("line")} FOR line IN string_split_regex(body, '\r\n?|\n')] AS lines
    FROM (SELECT *, TRY(decode(file_bytes)) AS body FROM build_files WHERE file_path = '{path}'))"""


CONTAINER_USER_CHECK = f"""
SELECT commit_sha, coalesce(len(users), 0)::INT AS user_lines, users[-1] AS last_user_line,
    CASE WHEN file_path IS NULL THEN 'no_dockerfile' WHEN lines IS NULL THEN 'unreadable'
         WHEN user_lines = 0 THEN 'no_user' WHEN upper(users[-1]) IN ('USER ROOT', 'USER 0') THEN 'root'
         ELSE 'other_user' END AS verdict,
    if(verdict = 'other_user', 'PASS', 'FAIL') AS status,
    status = 'PASS' AND lower({_trim_whitespace("split_part(users[-1][5:], ':', 1)")}) IN ('root', '0') AS root_warning
FROM (
    SELECT *, [line FOR line IN lines IF line ILIKE 'USER %'] AS users
    FROM (SELECT commit_sha FROM repo_files UNION SELECT commit_sha FROM build_files)
    LEFT JOIN {_build_file_lines("Dockerfile")} USING (commit_sha))"""

DEPENDENCY_INVENTORY = f"""
SELECT commit_sha, line_no, {_trim_whitespace("split_part(line, '==', 1)")} AS package_name,
    if(contains(line, '=='), {_trim_whitespace("line[instr(line, '==') + 2:]")}, 'unpinned') AS package_version,
    contains(line, '==') AS pinned, 'SPDXRef-Package-' || replace(lower(package_name), '_', '-') AS package_id
FROM (SELECT commit_sha, unnest(lines) AS line, unnest(range(1, len(lines) + 1))::INT AS line_no
      FROM {_build_file_lines("requirements.txt")})
WHERE line <> '' AND NOT starts_with(line, '#')"""
