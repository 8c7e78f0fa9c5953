"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import wraps
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flowgauge.sources.tables import declared_schema, read_table
from flowgauge.sources.workspace import Workspace

START = datetime(2024, 1, 1)
SAMPLE_FEATURES = {
    "temp": 281.5,
    "rain_1h": 0.4,
    "snow_1h": 0,
    "clouds_all": 75,
    "hour": 17,
    "month": 4,
    "day_of_week": 3,
    "is_weekend": 0,
    "is_holiday": 0,
    "weather_main": "Rain",
    "lag_1h_volume": 5600,
    "lag_24h_volume": 5750,
    "lag_168h_volume": 5900,
    "rolling_3h_volume": 5100,
    "rolling_24h_volume": 3450,
}


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def write_table(
    data_dir: Path, name: str, rows: Iterable[Mapping], part: str | None = None
) -> str:
    """Write an input table, or one ``part`` file of a multi-file table. Omitted columns are null."""
    path = data_dir / f"{name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(declared_schema(name))), path
    )
    return str(data_dir)


def create_table(
    spark: SparkSession, data_dir: Path, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return read_table(spark, write_table(data_dir, name, rows), name)


def load_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def make_reading(
    reading_id: int, station_id: int, hour_offset: float, **overrides
) -> dict:
    """Build a valid reading taken ``hour_offset`` hours after ``START`` and received one hour later."""
    return {
        "reading_id": reading_id,
        "station_id": station_id,
        "received_at": hours_after_start(hour_offset + 1),
        "holiday": "None",
        "temp": 280.0,
        "rain_1h": 0.0,
        "snow_1h": 0.0,
        "clouds_all": 40.0,
        "weather_main": "Clear",
        "weather_description": "clear sky",
        "date_time": hours_after_start(hour_offset),
        "traffic_volume": reading_id * 937 % 7000,
    } | overrides


def make_feature_record(
    record_id: int, batch_name: str = "reference", **overrides
) -> dict:
    """Build a complete, labeled feature record."""
    identifiers = {
        "record_id": record_id,
        "batch_name": batch_name,
        "station_id": 1,
        "date_time": hours_after_start(record_id),
    }
    return (
        identifiers
        | SAMPLE_FEATURES
        | {"traffic_volume": 5000, "high_traffic": 1}
        | overrides
    )


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def interrupted(
    owner, method: str, when: Callable[..., bool] = lambda *_: True, after: bool = False
) -> Iterator[None]:
    """Inject and expect a failure before, or just ``after``, a call to ``method`` whose arguments satisfy ``when``."""
    original = getattr(owner, method)

    @wraps(original)
    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Interrupted("Interrupted")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="Interrupted"
    ):
        yield


@contextmanager
def unreadable(folders: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in ``folders`` to verify that the block does not read them."""
    original_contents = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.glob("*.parquet")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "a key occurs twice"
    return rows_by_key


def read_report_lines(spark: SparkSession, out_dir: Path, name: str) -> list[str]:
    """Return the lines of the latest version of a report."""
    report_dir = Path(Workspace(spark, out_dir).report(name).newest())
    return [
        line
        for part in sorted(report_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, within float tolerance. Non-float columns must uniquely identify a row."""

    def sort_key(row: Sequence) -> str:
        return repr(
            [
                value
                for value in row
                if value is not None and not isinstance(value, float)
            ]
        )

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_rows_match_sql(
    columns: Sequence[str], rows: Iterable[Sequence], sql: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        expected = connection.sql(sql)
        assert list(columns) == expected.columns
        assert_same_rows(rows, expected.fetchall())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB over the same tables."""
    assert_rows_match_sql(df.columns, df.collect(), sql, data_dir)
