import math

import numpy as np
import pytest

from flowgauge.domain import FEATURES, HISTORY_FEATURES, SOURCE_COLUMNS
from flowgauge.readings import features, profiles, validation
from flowgauge.sources.tables import MissingColumnsError, read_table
from flowgauge.sources.workspace import Table, Workspace
from tests.support import (
    assert_same_rows,
    collect_by_key,
    hours_after_start,
    load_pandas,
    make_reading,
    write_table,
)


def make_edge_case_readings() -> list[dict]:
    """Build readings that include late, invalid and duplicate rows.

    Station 1 is dense and spans a DST transition, station 2 is sparse over several years, and
    station 3 only gets past the warm-up period because of a late-arriving row.
    """
    rows = [make_reading(hour, 1, hour) for hour in range(1500, 1900)]
    rows += [make_reading(10_000 + n, 2, 1700 - n * 100.5) for n in range(200)]
    rows += [make_reading(20_000 + hour, 3, hour) for hour in range(168)]
    late_arrival = {"received_at": hours_after_start(1899)}
    rows += [
        make_reading(30_000, 3, -5, **late_arrival),
        make_reading(30_001, 1, 1600, traffic_volume=1, **late_arrival),
        make_reading(30_002, 1, 1600, traffic_volume=3800, holiday="", **late_arrival),
        make_reading(30_003, 1, 1800, received_at=hours_after_start(0)),
        make_reading(30_004, 1, 1801, holiday=None, temp=0.0),
        make_reading(30_005, 1, 1802, holiday="none"),
        make_reading(
            30_006,
            1,
            1803,
            temp=math.nan,
            weather_main="clear",
            traffic_volume=-1,
            **late_arrival,
        ),
        make_reading(30_007, 1, 1804, rain_1h=math.inf, **late_arrival),
        *(
            make_reading(29_000 + hour, 1, hour + 1700, traffic_volume=2**63 - 1)
            for hour in range(2)
        ),
        make_reading(
            30_008, 4, 0, date_time=None, traffic_volume=None, weather_main=None
        ),
    ]
    return rows + rows[-20:] + [rows[200]] * 300


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("readings"),
        "traffic_readings",
        make_edge_case_readings(),
    )


def test_every_reading_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    quarantined = collect_by_key(
        validation.quarantine_readings(spark, odd_dir, tmp_path), "reading_id"
    )
    assert quarantined[30_006].reasons == [
        "missing_temp",
        "unknown_weather",
        "negative_volume",
    ]
    valid = collect_by_key(
        Workspace(spark, tmp_path).table("valid_readings").read(), "reading_id"
    )
    assert sorted([*valid, *quarantined]) == sorted(
        {row["reading_id"] for row in make_edge_case_readings()}
    )


def test_error_lists_missing_columns(spark, data_dir, tmp_path):
    incomplete_pdf = load_pandas(data_dir, "traffic_readings").drop(
        columns=["temp", "date_time"]
    )
    incomplete_pdf.to_parquet(tmp_path / "traffic_readings.parquet")
    with pytest.raises(MissingColumnsError, match="temp, date_time"):
        features.preprocess_features(spark, str(tmp_path))


def test_load_processed_builds_table_only_once(spark, odd_dir, tmp_path):
    built_df = features.load_processed(spark, odd_dir, tmp_path)
    loaded_df = features.load_processed(spark, "no such folder", tmp_path)
    assert loaded_df.columns[2:17] == list(FEATURES)
    report = Workspace(spark, tmp_path).read_document("preprocessing.json")
    assert (
        report["rows"]
        == sum(report["class_counts"].values())
        == built_df.count()
        == loaded_df.count()
    )


def test_time_and_row_based_lags_match_without_missing_hours(spark, odd_dir):
    columns = ["date_time", *HISTORY_FEATURES]
    time_based_df = (
        features.clock_lag_features(spark, odd_dir).where("station_id = 1").dropna()
    )
    row_based_df = features.preprocess_features(spark, odd_dir).where("station_id = 1")
    assert_same_rows(
        time_based_df.select(columns).collect(), row_based_df.select(columns).collect()
    )


@pytest.mark.parametrize("source", ["odd_dir", "larger_data_dir"])
def test_approximate_profile_is_close_to_exact_profile(spark, request, source):
    data_dir = request.getfixturevalue(source)
    readings_pdf = load_pandas(data_dir, "traffic_readings").replace(math.inf, math.nan)
    profile = collect_by_key(
        profiles.approx_raw_profile(spark, data_dir), "column_name"
    )
    assert list(profile) == list(SOURCE_COLUMNS)
    for name, row in profile.items():
        values = readings_pdf[name].dropna()
        assert row.present_count == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)
        if values.dtype == float:
            assert (
                np.quantile(values, 0.495)
                <= row.median_estimate
                <= np.quantile(values, 0.505)
            )
        else:
            assert row.median_estimate is None


def test_hourly_buckets_handle_null_and_non_finite_values(spark, tmp_path):
    events = [
        (0.1, 1, "b", 1.0),
        (0.2, 1, "B", math.nan),
        (0.3, None, None, 2.0),
        (0.4, 2, None, math.inf),
    ]
    events += [(None, 1, "a", 1.0), (5, None, None, None)]
    rows = [
        {
            "event_id": 1,
            "ts": hour and hours_after_start(hour),
            "user_id": user,
            "event_type": kind,
            "value": value,
        }
        for hour, user, kind, value in events
    ]
    buckets_df = profiles.hourly_event_buckets(
        spark, write_table(tmp_path, "events", rows)
    )
    assert_same_rows(
        buckets_df.collect(),
        [
            (hours_after_start(0), 4, 2, 1.5, "B"),
            (hours_after_start(5), 1, 0, None, None),
        ],
    )
