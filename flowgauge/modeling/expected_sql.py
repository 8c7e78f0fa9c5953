"""Reference DuckDB queries for the deterministic modeling jobs. Tests compare each job's output against them."""

from flowgauge.domain import NUMERIC_FEATURES

_IS_COMPLETE = " AND ".join(
    ["weather_main IS NOT NULL", *(f"isfinite({name})" for name in NUMERIC_FEATURES)]
)
_LABELED_RECORDS = (
    f"(SELECT * FROM feature_records WHERE {_IS_COMPLETE} AND high_traffic IN (0, 1))"
)

SPLIT_REPORT = f"""
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (high_traffic = 1) AS p, ceil(n / 5) AS t, floor(t * p / n + 0.5) AS tp,
        ceil((n - t) / 4) AS v, floor(v * (p - tp) / greatest(n - t, 1) + 0.5) AS vp
    FROM {_LABELED_RECORDS} HAVING n > 0),
splits AS (
    SELECT unnest(['test', 'validation', 'train', 'train_plus_validation']) AS split_name,
        unnest([t, v, n - t - v, n - t])::BIGINT AS split_rows, unnest([tp, vp, p - tp - vp, p - tp])::BIGINT AS high
    FROM sizes),
classes AS (
    SELECT split_name, unnest([0, 1]) AS label, unnest([split_rows - high, high]) AS class_rows, split_rows
    FROM splits)
SELECT *, class_rows / split_rows AS class_share,
    split_rows / (count(*) OVER (PARTITION BY split_name) * class_rows) AS class_weight
FROM classes WHERE class_rows > 0"""

TIME_SPLIT = f"""
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY date_time) AS place, count(*) OVER () AS n FROM {_LABELED_RECORDS}),
cut AS (
    SELECT *, max(date_time) FILTER (place = ceil(3 * n / 5)) OVER () AS first_cut,
        max(date_time) FILTER (place = ceil(4 * n / 5)) OVER () AS second_cut
    FROM ranked)
SELECT record_id, date_time,
    CASE WHEN date_time <= first_cut THEN 'train' WHEN date_time <= first_cut + INTERVAL 168 HOUR THEN 'gap'
         WHEN date_time <= second_cut THEN 'validation' WHEN date_time <= second_cut + INTERVAL 168 HOUR THEN 'gap'
         ELSE 'test' END AS split_name
FROM cut"""

_STANDARDIZED = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM learned))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM learned) AS {name}"""
    for name in NUMERIC_FEATURES
)

ENCODE_FEATURES = f"""
WITH learned AS (SELECT * FROM feature_records WHERE {_IS_COMPLETE} AND batch_name = 'reference')
SELECT record_id, {_STANDARDIZED}, list_transform(known, lambda k: (k = weather_main)::INT) AS weather_indicators
FROM (SELECT *, (SELECT list_sort(list(DISTINCT weather_main)) FROM learned) AS known FROM feature_records)
WHERE {_IS_COMPLETE} AND known IS NOT NULL"""
