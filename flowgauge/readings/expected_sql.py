"""DuckDB reference queries for the readings jobs. Tests compare each job's output against its query."""

from flowgauge.domain import KNOWN_WEATHER

_VALID = f"""coalesce(
    isfinite(temp) AND isfinite(rain_1h) AND isfinite(snow_1h) AND isfinite(clouds_all)
    AND weather_main IN {KNOWN_WEATHER} AND weather_description IS NOT NULL AND date_time IS NOT NULL
    AND traffic_volume >= 0, false)"""

_REJECTION_RULES = {
    "missing_temp": "isfinite(temp) IS NOT TRUE",
    "missing_rain_1h": "isfinite(rain_1h) IS NOT TRUE",
    "missing_snow_1h": "isfinite(snow_1h) IS NOT TRUE",
    "missing_clouds_all": "isfinite(clouds_all) IS NOT TRUE",
    "missing_weather_main": "weather_main IS NULL",
    "missing_weather_description": "weather_description IS NULL",
    "missing_date_time": "date_time IS NULL",
    "missing_traffic_volume": "traffic_volume IS NULL",
    "unknown_weather": f"weather_main NOT IN {KNOWN_WEATHER}",
    "negative_volume": "traffic_volume < 0",
}

_HISTORY_COLUMNS = "lag_1h_volume, lag_24h_volume, lag_168h_volume, rolling_3h_volume, rolling_24h_volume"


def deduplicated_readings(condition: str = "true") -> str:
    return f"""(
        SELECT * FROM traffic_readings WHERE {_VALID} AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY station_id, date_time ORDER BY received_at DESC, reading_id DESC) = 1)"""


def _with_history(
    source_sql: str,
    partition_clause: str = "PARTITION BY station_id",
    volume_col: str = "traffic_volume",
) -> str:
    return f"""(
        SELECT *,
            lag({volume_col}, 1) OVER w::DOUBLE AS lag_1h_volume,
            lag({volume_col}, 24) OVER w::DOUBLE AS lag_24h_volume,
            lag({volume_col}, 168) OVER w::DOUBLE AS lag_168h_volume,
            avg({volume_col}) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3h_volume,
            avg({volume_col}) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_24h_volume
        FROM {source_sql} WINDOW w AS ({partition_clause} ORDER BY date_time)
        QUALIFY row_number() OVER w > 168)"""


PREPROCESS_FEATURES = f"""
SELECT station_id, date_time, temp, rain_1h, snow_1h, clouds_all,
    hour(date_time)::INT AS hour, month(date_time)::INT AS month, (isodow(date_time) - 1)::INT AS day_of_week,
    (isodow(date_time) > 5)::INT AS is_weekend, (coalesce(holiday, '') NOT IN ('', 'None'))::INT AS is_holiday,
    weather_main, {_HISTORY_COLUMNS}, traffic_volume, (traffic_volume >= 3800)::INT AS high_traffic
FROM {_with_history(deduplicated_readings())}"""

_BEFORE_CUTOFF = (
    "received_at <= (SELECT max(received_at) - INTERVAL 48 HOUR FROM traffic_readings)"
)

INCREMENTAL_FEATURE_REFRESH = f"""
WITH stored AS (
    SELECT station_id, date_time, (reading_id, {_HISTORY_COLUMNS}) AS content
    FROM {_with_history(deduplicated_readings(_BEFORE_CUTOFF))})
SELECT station_id, date_time, reading_id, traffic_volume, {_HISTORY_COLUMNS},
    CASE WHEN content IS NULL THEN 'inserted' WHEN content <> (reading_id, {_HISTORY_COLUMNS}) THEN 'updated'
         ELSE 'unchanged' END AS change_kind
FROM {_with_history(deduplicated_readings())} LEFT JOIN stored USING (station_id, date_time)"""

_NETWORK = f"""(
    SELECT date_time, count(*) AS stations, avg(traffic_volume) AS mean_volume
    FROM {deduplicated_readings()} GROUP BY date_time)"""

NETWORK_SERIES_FEATURES = f"""
SELECT *, (mean_volume >= 3800)::INT AS high_traffic FROM {_with_history(_NETWORK, "", "mean_volume")}"""

CLOCK_LAG_FEATURES = f"""
WITH kept AS {deduplicated_readings()}
SELECT k.station_id, k.date_time, k.traffic_volume, a.traffic_volume::DOUBLE AS lag_1h_volume,
    b.traffic_volume::DOUBLE AS lag_24h_volume, c.traffic_volume::DOUBLE AS lag_168h_volume,
    CASE WHEN count(*) OVER short >= 3 THEN avg(k.traffic_volume) OVER short END AS rolling_3h_volume,
    CASE WHEN count(*) OVER long >= 24 THEN avg(k.traffic_volume) OVER long END AS rolling_24h_volume
FROM kept k
LEFT JOIN kept a ON a.station_id = k.station_id AND a.date_time = k.date_time - INTERVAL 1 HOUR
LEFT JOIN kept b ON b.station_id = k.station_id AND b.date_time = k.date_time - INTERVAL 24 HOUR
LEFT JOIN kept c ON c.station_id = k.station_id AND c.date_time = k.date_time - INTERVAL 168 HOUR
WINDOW
    short AS (PARTITION BY k.station_id ORDER BY k.date_time
              RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    long AS (PARTITION BY k.station_id ORDER BY k.date_time
             RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

LAG_ALIGNMENT_AUDIT = f"""
WITH steps AS (
    SELECT station_id,
        greatest((epoch_us(date_time) - epoch_us(lag(date_time) OVER w)) // 3600000000 - 1, 0) AS gap,
        lag(date_time, 1) OVER w <> date_time - INTERVAL 1 HOUR AS off_1,
        lag(date_time, 24) OVER w <> date_time - INTERVAL 24 HOUR AS off_24,
        lag(date_time, 168) OVER w <> date_time - INTERVAL 168 HOUR AS off_168
    FROM {deduplicated_readings()} WINDOW w AS (PARTITION BY station_id ORDER BY date_time))
SELECT station_id, count(*) AS hours_present, count(*) FILTER (gap > 0) AS gap_count,
    sum(gap)::BIGINT AS missing_hours, max(gap) AS longest_gap, count(*) FILTER (off_1) AS misaligned_1h,
    count(*) FILTER (off_24) AS misaligned_24h, count(*) FILTER (off_168) AS misaligned_168h
FROM steps GROUP BY station_id"""

PREPROCESS_REPORT = f"""
WITH raw AS (
    SELECT station_id, count(*) AS raw_rows, count(*) FILTER ({_VALID}) AS valid_rows,
        count(DISTINCT date_time) FILTER ({_VALID}) AS hours
    FROM traffic_readings GROUP BY station_id)
SELECT station_id, raw_rows, raw_rows - valid_rows AS invalid_rows, valid_rows - hours AS duplicate_rows,
    least(168, hours) AS warmup_rows, count(high_traffic) AS processed_rows,
    count(*) FILTER (high_traffic = 0) AS normal_rows, count(*) FILTER (high_traffic = 1) AS high_rows
FROM raw LEFT JOIN ({PREPROCESS_FEATURES}) USING (station_id)
GROUP BY station_id, raw_rows, valid_rows, hours"""

_REJECTION_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', count(*), count(*) = 0 FROM traffic_readings WHERE {rule}"
    for name, rule in _REJECTION_RULES.items()
)

RAW_DATA_CHECKS = f"""
SELECT *, bool_and(passed) OVER () AS table_valid FROM (
    SELECT 'min_rows' AS check_name, count(*) AS observed, count(*) >= 48000 AS passed FROM traffic_readings
    UNION ALL {_REJECTION_COUNTS})"""

_REASONS = ", ".join(
    f"CASE WHEN {rule} THEN '{name}' END" for name, rule in _REJECTION_RULES.items()
)

QUARANTINE_READINGS = f"""
SELECT DISTINCT reading_id, station_id, list_filter([{_REASONS}], lambda r: r IS NOT NULL) AS reasons
FROM traffic_readings WHERE NOT {_VALID}"""

RAW_TARGET_PROFILE = """
SELECT station_id, count(*) AS row_count, count(*) FILTER (traffic_volume < 3800) AS normal_rows,
    count(*) FILTER (traffic_volume >= 3800) AS high_rows, min(traffic_volume) AS volume_min,
    max(traffic_volume) AS volume_max, avg(traffic_volume) AS volume_mean,
    median(traffic_volume)::DOUBLE AS volume_median,
    coalesce(list_sort(list_distinct(list(weather_main))), []) AS weather_values
FROM traffic_readings GROUP BY ROLLUP (station_id)"""

HOURLY_EVENT_BUCKETS = """
WITH timed AS (SELECT *, date_trunc('hour', ts) AS hour_start FROM events WHERE ts IS NOT NULL),
commonest AS (
    SELECT hour_start, event_type AS top_event_type FROM timed WHERE event_type IS NOT NULL
    GROUP BY hour_start, event_type
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, event_type) = 1)
SELECT hour_start, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    avg(value) FILTER (isfinite(value)) AS mean_value, top_event_type
FROM timed LEFT JOIN commonest USING (hour_start) GROUP BY hour_start, top_event_type"""
