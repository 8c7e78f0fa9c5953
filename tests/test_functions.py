from datetime import datetime

from pyspark.sql.functions import col

from flowgauge.functions import json_values
from flowgauge.functions.clock import epoch_micros, truncate_to_hour


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text STRING")


def test_parses_only_single_valid_json_values(spark):
    valid = ['{"a": 1}', ' \r\n{"a": 1, "a": 2}\n', "[]", "null", '"x"', "12"]
    # Synthetic inputs, intentionally malformed.
    malformed = [
        None,
        "",
        " ",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}{}',
        "1, 2",
        "1, 2]",
    ]
    malformed += ["{'a': 1}", '{"a": NaN}', '{"a":']
    parsed_df = json_values.with_json(
        create_text_df(spark, valid + malformed), "document", col("text")
    )
    assert [
        row.text
        for row in parsed_df.filter("document IS NOT NULL").select("text").collect()
    ] == valid


def test_json_field_is_null_on_type_mismatch(spark):
    cases = {
        '{"a": "1"}': ("1", None, None, None),
        '{"a": "true"}': ("true", None, None, None),
        '{"a": 0, "a": 2.0}': (None, 2.0, 2, None),
        '{"a": 25e-1}': (None, 2.5, None, None),
        '{"a": 1e30}': (None, 1e30, None, None),
        '{"a": true}': (None, None, None, True),
        **dict.fromkeys(
            ['{"a": null}', '{"a": [1]}', '{"A": 1}', '{"b": {"a": 1}}', '[{"a": 1}]'],
            (None,) * 4,
        ),
    }
    extractors = (
        json_values.string_at,
        json_values.number_at,
        json_values.integer_at,
        json_values.boolean_at,
    )
    parsed_df = json_values.with_json_object(
        create_text_df(spark, cases), "document", col("text")
    )
    rows = parsed_df.select(
        "text", *(extract(col("document"), "$.a") for extract in extractors)
    ).collect()
    assert {row[0]: row[1:] for row in rows} == cases


def test_timestamp_functions_ignore_daylight_saving(spark):
    timestamp_in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 7)
    time_col = col("time")
    df = spark.createDataFrame([(timestamp_in_dst_gap,)], "time TIMESTAMP_NTZ")
    assert df.select(truncate_to_hour(time_col), epoch_micros(time_col)).first() == (
        datetime(2024, 3, 10, 2),
        1710037800000007,
    )
