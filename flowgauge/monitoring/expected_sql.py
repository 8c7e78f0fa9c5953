"""DuckDB reference queries that give the expected output of each monitoring job in tests."""

from flowgauge.domain import ALLOWED_RANGES, FEATURES, KNOWN_WEATHER, NUMERIC_FEATURES
from flowgauge.functions.expected_sql import (
    flag_at,
    integer_at,
    json_object,
    number_at,
    text_at,
)

NUMERIC_CELLS = f"""(
    SELECT batch_name, feature, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT batch_name, unnest({list(NUMERIC_FEATURES)}) AS feature,
              unnest([{", ".join(NUMERIC_FEATURES)}]) AS x FROM feature_records))"""

_SORTED_VALUES = f"""(
    SELECT batch_name, feature, coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), []) AS xs,
        avg(x) AS mean, stddev_samp(x) AS std
    FROM {NUMERIC_CELLS} GROUP BY ALL)"""


def _with_psi(subquery: str) -> str:
    """Build SQL that adds ``edges``, ``bins`` and ``psi`` to rows with sorted lists ``base`` and ``moved``."""

    def count_in_bin(column: str) -> str:
        in_bin = "(b = 1 OR x >= edges[b] - 1e-6) AND (b = len(edges) - 1 OR x < edges[b + 1] - 1e-6)"
        return f"len(list_filter({column}, lambda x: {in_bin}))"

    shares = "greatest(bin[2] / len(moved), 1e-6)", "greatest(bin[1] / len(base), 1e-6)"
    return f"""(
        WITH sized AS (SELECT *, len(base) - 1 AS n FROM {subquery}),
        cut AS (
            SELECT *, list_sort(list_distinct(list_transform(range(11), lambda k: base[k * n // 10 + 1]
                + (base[(k * n + 9) // 10 + 1] - base[k * n // 10 + 1]) * (k * n % 10 / 10)))) AS edges
            FROM sized),
        binned AS (
            SELECT *, list_transform(range(1, len(edges)), lambda b: [{count_in_bin("base")}, {count_in_bin("moved")}]) AS bins
            FROM cut)
        SELECT *, CASE WHEN len(base) > 0 AND len(moved) > 0 THEN if(len(edges) < 3, 0, list_sum(
            list_transform(bins, lambda bin: ({" - ".join(shares)}) * ln({" / ".join(shares)})))) END AS psi
        FROM binned)"""


REFERENCE_COMPARISON = _with_psi(f"""(
    SELECT c.batch_name, c.feature, r.xs AS base, c.xs AS moved, r.mean AS reference_mean, c.mean AS current_mean,
        r.std AS reference_std, c.std AS current_std
    FROM {_SORTED_VALUES} c LEFT JOIN {_SORTED_VALUES} r ON r.feature = c.feature AND r.batch_name = 'reference'
    WHERE c.batch_name <> 'reference')""")

FEATURE_PSI = f"""
SELECT batch_name, feature, psi, coalesce(psi >= 0.2, false) AS drifted, reference_mean, current_mean,
    reference_std, current_std
FROM {REFERENCE_COMPARISON}"""

_SHIFTED = f"""(
    SELECT batch_name, feature, xs AS base, list_transform(xs, lambda x: CASE feature
        WHEN 'temp' THEN x + 8 WHEN 'clouds_all' THEN least(x + 30, 100)
        WHEN 'lag_1h_volume' THEN least(x * 1.25, 8000) ELSE greatest(x * 0.75, 0) END) AS moved
    FROM {_SORTED_VALUES} WHERE feature IN ('temp', 'clouds_all', 'lag_1h_volume', 'rolling_24h_volume'))"""

DRIFT_SENSITIVITY_CHECK = f"""
SELECT batch_name, feature, psi, coalesce(psi >= 0.2, false) AS drifted,
    bool_or(drifted) OVER (PARTITION BY batch_name) AS batch_detected
FROM {_with_psi(_SHIFTED)}"""

FEATURE_SUMMARY = f"""
SELECT batch_name, feature, count(*) - count(x) AS missing_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, NULL::BIGINT AS unique_values, NULL::BIGINT AS top_frequency
FROM {NUMERIC_CELLS} GROUP BY batch_name, feature
UNION ALL
SELECT batch_name, 'weather_main', count(*) - count(weather_main), NULL, NULL, NULL, NULL,
    count(DISTINCT weather_main), coalesce(list_max(map_values(histogram(weather_main))), 0)::BIGINT
FROM feature_records GROUP BY batch_name"""


def _filter_features(names_col: str) -> str:
    return (
        f"list_filter({list(FEATURES)}, lambda name: list_contains({names_col}, name))"
    )


OFFLINE_MONITOR = f"""
WITH gaps AS (
    SELECT batch_name, sum(missing_count)::BIGINT AS missing_values, list(feature) FILTER (missing_count > 0) AS names
    FROM ({FEATURE_SUMMARY}) GROUP BY batch_name),
outcomes AS (
    SELECT batch_name, count(*) AS row_count, min(high_traffic) AS target_min, max(high_traffic) AS target_max,
        avg(high_traffic) AS target_mean, avg(traffic_volume) AS volume_mean
    FROM feature_records GROUP BY batch_name)
SELECT batch_name, row_count, missing_values, {_filter_features("names")} AS incomplete_features,
    if(missing_values = 0, 'passed', 'failed') AS status, missing_values > 0 AS retraining_required,
    target_min, target_max, target_mean, volume_mean
FROM gaps JOIN outcomes USING (batch_name)"""

DRIFT_REPORT = f"""
WITH scores AS (
    SELECT batch_name, coalesce(max(psi), 0) AS max_psi, list(feature) FILTER (drifted) AS names
    FROM ({FEATURE_PSI}) GROUP BY batch_name)
SELECT batch_name, row_count, max_psi, {_filter_features("names")} AS drifted_features,
    max_psi >= 0.2 AS retraining_required, status AS data_quality_status
FROM scores JOIN ({OFFLINE_MONITOR}) USING (batch_name)"""

_RANGES = ", ".join(str((name, *bounds)) for name, bounds in ALLOWED_RANGES.items())

FEATURE_RANGE_VIOLATIONS = f"""
SELECT batch_name, feature, count(*) - count(x) AS missing_count, count(*) FILTER (x < lowest) AS below_count,
    count(*) FILTER (x > highest) AS above_count, 0::BIGINT AS unknown_count,
    avg(((x BETWEEN lowest AND highest) IS NOT TRUE)::INT) AS violation_share
FROM {NUMERIC_CELLS} JOIN (VALUES {_RANGES}) ranges(feature, lowest, highest) USING (feature)
GROUP BY batch_name, feature
UNION ALL
SELECT batch_name, 'weather_main', count(*) - count(weather_main), 0, 0,
    count(*) FILTER (weather_main NOT IN {KNOWN_WEATHER}), avg(((weather_main IN {KNOWN_WEATHER}) IS NOT TRUE)::INT)
FROM feature_records GROUP BY batch_name"""

CATEGORICAL_PSI = """
WITH lists AS (
    SELECT batch_name, feature, coalesce(list(x) FILTER (x IS NOT NULL), []) AS xs
    FROM (SELECT batch_name, unnest(['weather_main', 'is_weekend', 'is_holiday']) AS feature,
              unnest([weather_main, is_weekend::VARCHAR, is_holiday::VARCHAR]) AS x FROM feature_records)
    GROUP BY ALL),
sides AS (
    SELECT c.batch_name, c.feature, c.xs AS moved, coalesce(r.xs, []) AS base
    FROM lists c LEFT JOIN lists r ON r.feature = c.feature AND r.batch_name = 'reference'
    WHERE c.batch_name <> 'reference'),
binned AS (
    SELECT *, list_transform(list_distinct(moved || base), lambda bin: [
        greatest(len(list_filter(moved, lambda x: x = bin)) / len(moved), 1e-6),
        greatest(len(list_filter(base, lambda x: x = bin)) / len(base), 1e-6)]) AS shares
    FROM sides),
scored AS (
    SELECT *, CASE WHEN len(moved) > 0 AND len(base) > 0
        THEN list_sum(list_transform(shares, lambda s: (s[1] - s[2]) * ln(s[1] / s[2]))) END AS psi
    FROM binned)
SELECT batch_name, feature, len(shares)::INT AS categories, psi, coalesce(psi >= 0.2, false) AS drifted,
    len(list_filter(moved, lambda x: NOT list_contains(base, x))) AS unseen_rows
FROM scored"""

LOG_EVENTS = f"""(
    SELECT log_id, pod, logged_at, {text_at("doc", "event")} AS event, {text_at("doc", "request_id")} AS request_id,
        {text_at("doc", "model_version")} AS model_version, {text_at("doc", "error_type")} AS error_type,
        {number_at("doc", "latency_ms")} AS latency_ms, {number_at("doc", "execution_time_ms")} AS execution_time_ms,
        {integer_at("doc", "prediction_count", "BIGINT")} AS prediction_count,
        event IN ('response_sent', 'validation_error', 'prediction_failed') AS closes
    FROM (SELECT DISTINCT *, {json_object("message")} AS doc FROM service_logs))"""

LATENCY_SLA_REPORT = f"""
SELECT model_version, len(xs) AS samples, xs[samples * 50 // 100 + 1] AS p50_ms, xs[samples * 95 // 100 + 1] AS p95_ms,
    xs[samples * 99 // 100 + 1] AS p99_ms, xs[1] AS min_ms, xs[-1] AS max_ms, list_avg(xs) AS mean_ms,
    coalesce(list_stddev_samp(xs), 0) AS stdev_ms, p99_ms < 200 AS sla_met
FROM (
    SELECT coalesce(model_version, 'unknown') AS model_version, list(latency_ms ORDER BY latency_ms) AS xs
    FROM {LOG_EVENTS} WHERE event = 'response_sent' AND latency_ms IS NOT NULL GROUP BY 1)"""

SERVICE_ERROR_RATES = f"""
SELECT *, event_count / sum(event_count) OVER (PARTITION BY log_date) AS day_share
FROM (
    SELECT logged_at::DATE AS log_date, event, coalesce(error_type, 'none') AS error_type, count(*) AS event_count
    FROM {LOG_EVENTS} WHERE closes GROUP BY 1, 2, 3)"""

REQUEST_TRACES = f"""
WITH lines AS (SELECT * FROM {LOG_EVENTS} WHERE event IS NOT NULL AND request_id IS NOT NULL),
requests AS (
    SELECT request_id, count(*) AS event_count,
        min(logged_at) FILTER (event = 'prediction_request_started') AS started_at
    FROM lines GROUP BY request_id),
computed AS (
    SELECT DISTINCT ON (request_id) * FROM lines WHERE event = 'predictions_computed'
    ORDER BY request_id, logged_at DESC, log_id DESC),
closed AS (SELECT DISTINCT ON (request_id) * FROM lines WHERE closes ORDER BY request_id, logged_at DESC, log_id DESC)
SELECT requests.*, computed.execution_time_ms,
    CASE c.event WHEN 'response_sent' THEN 'ok' WHEN 'validation_error' THEN 'invalid'
        WHEN 'prediction_failed' THEN 'failed' ELSE 'open' END AS outcome,
    c.logged_at AS ended_at, c.latency_ms, c.prediction_count, c.model_version, c.error_type
FROM requests LEFT JOIN computed USING (request_id) LEFT JOIN closed c USING (request_id)"""

_PROBES = f"""(
    SELECT *, {json_object("health_body")} AS health, {json_object("predict_body")} AS answer,
        nullif({text_at("health", "model_version")}, '') AS health_version,
        nullif({text_at("answer", "model_version")}, '') AS answer_version
    FROM api_probes)"""

API_MONITOR = f"""
SELECT probe_id, rtrim(api_url, '/') AS base_url, coalesce(answer_version, health_version) AS model_version,
    {number_at("answer", "prediction")} IS NOT NULL AND model_version IS NOT NULL AS schema_valid,
    if(health_status = 200 AND predict_status = 200 AND schema_valid, 'passed', 'failed') AS response_status,
    response_status = 'failed' AS retraining_required, model_version = expected_version AS version_matches
FROM {_PROBES}"""

_RESPONSE_RULES = {
    "health_call": "health_status = 200 AND health IS NOT NULL",
    "health_state": f"{text_at('health', 'status')} = 'healthy' AND {flag_at('health', 'model_loaded')}",
    "task_type": f"{text_at('health', 'task_type')} = 'classification'",
    "health_version": "health_version IS NOT NULL",
    "feature_count": f"{number_at('health', 'feature_count')} = 15",
    "predict_call": "predict_status = 200 AND answer IS NOT NULL",
    "prediction": f"{number_at('answer', 'prediction')} IN (0, 1)",
    "prediction_label": f"{text_at('answer', 'prediction_label')} IN ('normal traffic', 'high traffic')",
    "predict_version": "answer_version IS NOT NULL",
    "target": f"{text_at('answer', 'target')} = 'high_traffic'",
    "confidence": "json_exists(answer, '$.confidence')",
}
_FIRST_FAILED_RULE = " ".join(
    f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in _RESPONSE_RULES.items()
)

SMOKE_RESPONSE_AUDIT = f"""
SELECT *, probes / sum(probes) OVER (PARTITION BY expected_version) AS version_share
FROM (
    SELECT coalesce(expected_version, 'unknown') AS expected_version,
        CASE {_FIRST_FAILED_RULE} ELSE 'passed' END AS outcome, count(*) AS probes
    FROM {_PROBES} GROUP BY 1, 2)"""
