"""Build calendar, lag and rolling features and the label from hourly readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, col, count, count_if, hour, lag, month, weekday
from pyspark.sql.types import IntegralType

from flowgauge.domain import (
    FEATURES,
    HIGH_TRAFFIC_VOLUME,
    LAGS,
    LONGEST_LAG,
    NO_HOLIDAY,
    ROLLING_MEANS,
    TARGET,
    WEATHER_MEASURES,
)
from flowgauge.functions.columns import is_true
from flowgauge.operators.latest import latest_per_key
from flowgauge.operators.series import (
    look_back_hours,
    look_back_rows,
    mean_of_previous_hours,
    mean_of_previous_rows,
    segment_of,
    value_hours_earlier,
)
from flowgauge.readings.validation import find_invalid_readings, is_valid
from flowgauge.session import concurrently
from flowgauge.sources.tables import read_table
from flowgauge.sources.workspace import Table, Workspace

STATION_HOUR = ("station_id", "date_time")
ARRIVAL_ORDER = ("received_at", "reading_id")
FEATURE_INPUTS = ("holiday", *WEATHER_MEASURES, "weather_main", "traffic_volume")


def is_high_traffic(volume_col: str = "traffic_volume") -> Column:
    return col(volume_col) >= HIGH_TRAFFIC_VOLUME


def deduplicate_readings(
    readings_df: DataFrame, columns: Sequence[str] = FEATURE_INPUTS
) -> DataFrame:
    """Return the most recently received valid reading for each station and hour, with the given ``columns``."""
    valid_df = readings_df.filter(is_valid(readings_df)).select(
        *STATION_HOUR, *ARRIVAL_ORDER, *columns
    )
    return latest_per_key(valid_df, STATION_HOUR, ARRIVAL_ORDER)


def with_row_lag_features(
    df: DataFrame, keys: Sequence[str], volume_col: str
) -> DataFrame:
    """Add row-based lag and rolling features, and drop rows with insufficient history."""

    def rolling_mean(window: WindowSpec, num_rows: int) -> Column:
        if isinstance(df.schema[volume_col].dataType, IntegralType):
            return mean_of_previous_rows(col(volume_col), window, num_rows)
        return avg(volume_col).over(window.rowsBetween(-num_rows, -1))

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        lags = {
            name: lag(volume_col, offset).over(window).cast("double")
            for name, offset in LAGS.items()
        }
        return lags | {
            name: rolling_mean(window, num_rows)
            for name, num_rows in ROLLING_MEANS.items()
        }

    features_df = look_back_rows(
        df, keys, "date_time", [volume_col], LONGEST_LAG, build_window_features
    )
    return features_df.dropna(subset=list(LAGS))


def calendar_features(timestamp_col: str) -> dict[str, Column]:
    return {
        "hour": hour(timestamp_col),
        "month": month(timestamp_col),
        "day_of_week": weekday(timestamp_col),
        "is_weekend": (weekday(timestamp_col) >= 5).cast("int"),
    }


def is_holiday() -> Column:
    return is_true(~col("holiday").isin("", NO_HOLIDAY))


def build_features(hourly_df: DataFrame) -> DataFrame:
    """Build model-ready rows from :func:`deduplicate_readings` output; ``reading_id`` identifies the source reading."""
    derived_cols = calendar_features("date_time") | {
        "is_holiday": is_holiday().cast("int"),
        TARGET: is_high_traffic().cast("int"),
    }
    features_df = with_row_lag_features(
        hourly_df, ["station_id"], "traffic_volume"
    ).withColumns(derived_cols)
    return features_df.select(
        *STATION_HOUR, *FEATURES, "traffic_volume", TARGET, "reading_id"
    )


def build_time_lag_features(readings_df: DataFrame) -> DataFrame:
    """Build time-based lag and rolling features, which are null if any required hour is missing."""

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        volume = col("traffic_volume")
        lags = {
            name: value_hours_earlier(volume, window, hours).cast("double")
            for name, hours in LAGS.items()
        }
        return lags | {
            name: mean_of_previous_hours(volume, window, hours)
            for name, hours in ROLLING_MEANS.items()
        }

    hourly_df = deduplicate_readings(readings_df, ["traffic_volume"]).drop(
        *ARRIVAL_ORDER
    )
    return look_back_hours(
        hourly_df, ["station_id"], "date_time", LONGEST_LAG, build_window_features
    )


def build_network_features(readings_df: DataFrame) -> DataFrame:
    """Build lag and rolling features and the label for the hourly mean volume across all stations."""
    network_df = (
        deduplicate_readings(readings_df, ["traffic_volume"])
        .groupBy("date_time")
        .agg(count("*").alias("stations"), avg("traffic_volume").alias("mean_volume"))
    )
    return with_row_lag_features(network_df, [], "mean_volume").withColumn(
        TARGET, is_high_traffic("mean_volume").cast("int")
    )


def processed_table(workspace: Workspace) -> Table:
    return workspace.table(
        "processed", STATION_HOUR, partition=segment_of(col("date_time"))
    )


def preprocess(readings_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the processed and quarantine tables, write a row count report, and return the processed rows."""
    processed_df, quarantined_count = concurrently(
        workspace.spark,
        lambda: processed_table(workspace).replace(
            build_features(deduplicate_readings(readings_df))
        ),
        lambda: workspace.table("quarantined_readings")
        .replace(find_invalid_readings(readings_df))
        .count(),
    )
    row_count, high_traffic_count = processed_df.agg(
        count("*"), count_if(col(TARGET) == 1)
    ).first()
    report = {
        "status": "processed",
        "rows": row_count,
        "class_counts": {"0": row_count - high_traffic_count, "1": high_traffic_count},
        "quarantined_readings": quarantined_count,
        "feature_columns": FEATURES,
        "target": TARGET,
        "high_traffic_volume": HIGH_TRAFFIC_VOLUME,
    }
    workspace.write_document("preprocessing.json", report)
    return processed_df


def load_processed(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the processed table, building it first if it does not exist."""
    workspace = Workspace(spark, out_dir)
    table = processed_table(workspace)
    return (
        table.read()
        if table.exists()
        else preprocess(read_table(spark, data_dir, "traffic_readings"), workspace)
    )


def preprocess_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the model-ready table: one labelled row of 15 features per station and hour."""
    readings_df = read_table(spark, data_dir, "traffic_readings")
    return preprocess(readings_df, Workspace(spark, out_dir)).drop("reading_id")


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build time-based lag and rolling features, where a missing hour yields null."""
    return build_time_lag_features(read_table(spark, data_dir, "traffic_readings"))


def network_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and rolling features and the label for the road network as a whole."""
    return build_network_features(read_table(spark, data_dir, "traffic_readings"))
