"""Batch DuckDB queries that tests use to compute the expected final output of each streaming job."""

from flowgauge.monitoring.expected_sql import REFERENCE_COMPARISON, LOG_EVENTS
from flowgauge.readings.expected_sql import deduplicated_readings

STREAM_HOURLY_READINGS = f"""
SELECT station_id, date_time, reading_id, received_at, temp, weather_main, traffic_volume,
    (traffic_volume >= 3800)::INT AS high_traffic
FROM {deduplicated_readings()}"""

STREAM_NEXT_HOUR_FEATURES = f"""
SELECT station_id, next_hour, xs[1] AS lag_1h_volume, xs[24] AS lag_24h_volume, xs[168] AS lag_168h_volume,
    CASE WHEN len(xs) >= 3 THEN list_avg(xs[:3]) END AS rolling_3h_volume,
    CASE WHEN len(xs) >= 24 THEN list_avg(xs[:24]) END AS rolling_24h_volume
FROM (
    SELECT station_id, max(date_time) + INTERVAL 1 HOUR AS next_hour,
        list(traffic_volume::DOUBLE ORDER BY date_time DESC) AS xs
    FROM {deduplicated_readings()} GROUP BY station_id)"""

STREAM_HOURLY_EVENTS = """
SELECT date_trunc('hour', ts) AS hour_start, coalesce(event_type, 'unknown') AS event_type, count(*) AS event_count,
    sum(value) FILTER (isfinite(value)) AS value_sum, max(value) FILTER (isfinite(value)) AS value_max
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2"""

STREAM_DRIFT_MONITOR = f"""
SELECT batch_name, feature, bin_no, bins[bin_no][1] AS reference_count, bins[bin_no][2] AS current_count, psi,
    psi >= 0.2 AS drifted
FROM (SELECT batch_name, feature, bins, psi, unnest(range(1, len(edges)))::INT AS bin_no
      FROM {REFERENCE_COMPARISON} WHERE len(edges) >= 3 AND psi IS NOT NULL)"""

STREAM_LATENCY_SLA = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS samples,
    count(*) FILTER (latency_ms >= 200) AS slow_count, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
    list(latency_ms ORDER BY latency_ms)[count(*) * 99 // 100 + 1] < 200 AS sla_met
FROM {LOG_EVENTS} WHERE event = 'response_sent' AND latency_ms IS NOT NULL GROUP BY 1"""

STREAM_UNANSWERED_REQUESTS = f"""
SELECT request_id, min(logged_at) FILTER (event = 'prediction_request_started') AS started_at,
    min(logged_at) FILTER (closes) AS ended_at, if(ended_at IS NULL, 'no_answer', 'late_answer') AS alert
FROM {LOG_EVENTS} WHERE request_id IS NOT NULL GROUP BY request_id
HAVING started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at + INTERVAL 10 SECOND)"""
