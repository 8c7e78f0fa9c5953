"""Features for each station's next hour, which has no reading yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from flowgauge.domain import FEATURES, LAGS, LONGEST_LAG, ROLLING_MEANS
from flowgauge.functions.clock import hours
from flowgauge.operators.latest import top_n_per_key, latest_per_key
from flowgauge.readings.features import (
    ARRIVAL_ORDER,
    FEATURE_INPUTS,
    STATION_HOUR,
    calendar_features,
    is_holiday,
)
from flowgauge.readings.validation import is_valid

RECENT_FIELDS = ("date_time", *ARRIVAL_ORDER, "traffic_volume")


def build_next_hour_state(
    volumes_df: DataFrame, fields: Sequence[str] = RECENT_FIELDS
) -> DataFrame:
    """Return each station's ``recent`` deduplicated readings, latest first, and next-hour lag and rolling features.

    Hours are never deleted, so an hour older than the latest 168 can never affect the features again.
    ``recent`` is therefore the only state that needs to be stored per station.
    """
    deduplicated_df = latest_per_key(volumes_df, STATION_HOUR, ARRIVAL_ORDER)
    recent_df = top_n_per_key(
        deduplicated_df, ["station_id"], [desc("date_time")], LONGEST_LAG
    )
    recent_readings = sort_array(collect_list(struct(*fields)), asc=False)
    recent_volumes = col("recent.traffic_volume").cast("array<double>")

    def rolling_mean(num_rows: int) -> Column:
        total = aggregate(
            F.slice(recent_volumes, 1, num_rows),
            lit(0.0),
            lambda acc, volume: acc + volume,
        )
        return when(size(recent_volumes) >= num_rows, total / num_rows)

    features = {
        "next_hour": get("recent", 0)["date_time"] + hours(1),
        **{name: get(recent_volumes, offset - 1) for name, offset in LAGS.items()},
        **{name: rolling_mean(num_rows) for name, num_rows in ROLLING_MEANS.items()},
    }
    return (
        recent_df.groupBy("station_id")
        .agg(recent_readings.alias("recent"))
        .withColumns(features)
    )


def build_next_hour_features(readings_df: DataFrame) -> DataFrame:
    """Build all features for each station's ``next_hour``, forward-filling the last reported weather."""
    fields = ("date_time", *ARRIVAL_ORDER, *FEATURE_INPUTS)
    state_df = build_next_hour_state(
        readings_df.filter(is_valid(readings_df)).select("station_id", *fields), fields
    )
    is_still_holiday = is_holiday() & (
        col("next_hour").cast("date") == col("date_time").cast("date")
    )
    return (
        state_df.withColumn("latest", get("recent", 0))
        .select("*", "latest.*")
        .withColumns(
            calendar_features("next_hour")
            | {"is_holiday": is_still_holiday.cast("int")}
        )
        .select("station_id", "next_hour", *FEATURES)
    )
