from datetime import datetime

import pandas as pd
import pytest

from flowgauge import cli
from flowgauge.domain import SOURCE_COLUMNS
from flowgauge.readings import expected_sql
from flowgauge.readings.features import preprocess_features
from flowgauge.sources.plain_csv import read_csv_readings
from flowgauge.sources.tables import MissingColumnsError
from tests.support import assert_matches_sql, hours_after_start

HEADER = ",".join(SOURCE_COLUMNS)


def test_csv_and_parquet_produce_same_features(spark, data_dir, tmp_path):
    readings = pd.read_parquet(
        f"{data_dir}/traffic_readings.parquet", dtype_backend="numpy_nullable"
    )
    for batch in (readings[:5], readings):
        batch.to_csv(tmp_path / "readings.csv", index=False)
        assert (
            cli.main(
                [
                    "load_csv",
                    str(tmp_path / "readings.csv"),
                    "--out-dir",
                    str(tmp_path / "out"),
                ]
            )
            == 0
        )
    assert_matches_sql(
        preprocess_features(spark, str(tmp_path / "out")),
        expected_sql.PREPROCESS_FEATURES,
        data_dir,
    )


def test_each_file_in_directory_is_parsed_with_its_own_header(spark, tmp_path):
    first_csv = f"{HEADER},lane,reading_id,station_id,received_at\r\n"
    first_csv += '"",NaN,1.0E-4,x,4,Rain ,"a, ""b"" \\ é",2024-03-10 02:00:00,7,9,1,2,2024-03-10T02:30:00.000001\r\n\r\n'
    (tmp_path / "first.csv").write_text(first_csv)
    (tmp_path / "second.csv").write_text(
        f"reading_id,{','.join(reversed(SOURCE_COLUMNS))}\n5,1.5,{hours_after_start(1)}"
    )
    ts = datetime(2024, 3, 10, 2)
    assert sorted(read_csv_readings(spark, tmp_path, station_id=8).collect()) == [
        (
            1,
            2,
            ts.replace(minute=30, microsecond=1),
            "None",
            None,
            1e-4,
            None,
            4,
            "Rain ",
            'a, "b" \\ é',
            ts,
            7,
        ),
        (5, 8, hours_after_start(1), "None", *[None] * 6, hours_after_start(1), None),
    ]


def test_nine_column_file_gets_sequential_ids_across_partitions(spark, tmp_path):
    lines = (
        f",280,0,0,0,Clear,clear sky,{hours_after_start(n // 2)},{n}\n"
        for n in range(500)
    )
    (tmp_path / "station.csv").write_text(f"{HEADER}\n{''.join(lines)}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    df = read_csv_readings(session, tmp_path / "station.csv").select(
        "reading_id", "station_id", "traffic_volume"
    )
    assert sorted(df.collect()) == [(n + 1, 1, n) for n in range(500)]


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "narrow.csv").write_text(
        HEADER.replace("temp", "Temp").replace(",date_time", "")
    )
    with pytest.raises(MissingColumnsError, match="narrow.csv.*temp, date_time"):
        read_csv_readings(spark, tmp_path)
