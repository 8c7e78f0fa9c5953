"""DuckDB reference queries for the request validation jobs. Tests compare each job's output against its query."""

from flowgauge.domain import ALLOWED_RANGES, FEATURES, KNOWN_WEATHER

_FIELDS = r"""
WITH parsed AS (SELECT DISTINCT payload_id, TRY_CAST(payload AS JSON) AS doc FROM predict_requests),
bodies AS (
    SELECT *, json_exists(doc, '$.features') AS wrapped, if(wrapped, doc -> '$.features', doc) AS body,
        if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [body]) AS items
    FROM parsed),
records AS (
    SELECT payload_id, wrapped, unnest(range(len(items)))::INT AS record_index, unnest(items) AS item FROM bodies
    WHERE list_bool_and(list_transform(items, lambda i: json_type(i) IS NOT DISTINCT FROM 'OBJECT'))),
entries AS (
    SELECT payload_id, record_index, unnest(json_keys(item)) AS field_name, unnest(json_extract(item, '$.*')) AS cell,
        unnest(range(len(json_keys(item)))) AS place
    FROM records),
fields AS (
    SELECT payload_id, record_index, field_name, true AS present,
        CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$' END AS word,
        CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN TRY_CAST(cell AS DOUBLE)
             ELSE TRY_CAST(regexp_extract(word, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1)
                           AS DOUBLE) END AS number
    FROM entries QUALIFY place = max(place) OVER (PARTITION BY payload_id, record_index, field_name))"""

_FEATURE_COLUMNS = ", ".join(
    f"max({'number' if name in ALLOWED_RANGES else 'word'}) FILTER (field_name = '{name}') AS {name}"
    for name in FEATURES
)

PARSE_REQUESTS = f"""{_FIELDS}
SELECT payload_id, record_index, wrapped, {_FEATURE_COLUMNS}
FROM records LEFT JOIN fields USING (payload_id, record_index) GROUP BY payload_id, record_index, wrapped"""

_RANGES = ", ".join(str((name, *bounds)) for name, bounds in ALLOWED_RANGES.items())

_ERRORS = f"""{_FIELDS},
errors AS (
    SELECT payload_id, record_index, field_name,
        CASE WHEN field_name NOT IN {FEATURES} THEN 'unknown_feature'
             WHEN present IS NULL THEN 'missing_feature'
             WHEN field_name = 'weather_main' THEN if(word IN {KNOWN_WEATHER}, NULL, 'unknown_weather')
             WHEN number IS NULL THEN 'not_numeric'
             WHEN number NOT BETWEEN lowest AND highest THEN 'out_of_range' END AS error_code
    FROM (SELECT payload_id, record_index, unnest({list(FEATURES)}) AS field_name FROM records)
    FULL JOIN fields USING (payload_id, record_index, field_name)
    LEFT JOIN (VALUES {_RANGES}) ranges(field_name, lowest, highest) USING (field_name)
    WHERE error_code IS NOT NULL)"""

REQUEST_RECORD_ERRORS = f"{_ERRORS} SELECT * FROM errors"

REQUEST_QUARANTINE = f"""{_ERRORS},
firsts AS (
    SELECT DISTINCT ON (payload_id) * FROM errors
    ORDER BY payload_id, record_index,
        list_position(['unknown_feature', 'missing_feature', 'unknown_weather'], error_code) NULLS LAST,
        list_position({list(FEATURES)}, field_name), field_name),
sizes AS (SELECT payload_id, count(*)::INT AS size FROM records GROUP BY payload_id)
SELECT payload_id, size IS NOT NULL AND firsts.error_code IS NULL AS accepted, coalesce(size, 0) AS record_count,
    CASE WHEN doc IS NULL THEN 'invalid_json' WHEN size IS NULL THEN 'bad_shape' ELSE firsts.error_code END
        AS error_code,
    record_index, field_name
FROM parsed LEFT JOIN sizes USING (payload_id) LEFT JOIN firsts USING (payload_id)"""
