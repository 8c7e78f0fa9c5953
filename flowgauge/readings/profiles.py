"""Profiling of raw data and hourly aggregation of event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from flowgauge.domain import SOURCE_COLUMNS, WEATHER_MEASURES
from flowgauge.functions.clock import truncate_to_hour
from flowgauge.functions.columns import (
    if_else,
    finite,
    is_present,
    alias_columns,
    unpivot_rows,
)
from flowgauge.operators.ordering import with_cumulative_weight, quantile
from flowgauge.readings.features import is_high_traffic
from flowgauge.sources.tables import read_table, create_small_dataframe

# Sketch sizes that give a standard error of 0.8% for distinct counts, and under 0.1% for ranks.
_CARDINALITY_SKETCH_BITS = 14
_RANK_SKETCH_SIZE = 2000


def _counts_by_station_and_overall(readings_df: DataFrame, column: str) -> DataFrame:
    """Count each value as ``weight``, per station and overall (null ``station_id``)."""
    grouping_sets = [["station_id", column], [column]]
    return readings_df.groupingSets(grouping_sets, "station_id", column).agg(
        F.count("*").alias("weight")
    )


def profile_volumes(readings_df: DataFrame) -> DataFrame:
    """Compute class counts, volume statistics and weather values, per station and overall (null ``station_id``)."""
    volume = col("traffic_volume")
    weight = col("weight")
    volume_counts_df = _counts_by_station_and_overall(
        readings_df.filter(volume.isNotNull()), "traffic_volume"
    )
    cumulative_df = with_cumulative_weight(
        volume_counts_df, ["station_id"], ["traffic_volume"], "weight"
    )
    weather_counts_df = _counts_by_station_and_overall(
        readings_df, "weather_main"
    ).withColumnRenamed("weight", "rows")
    default_total_df = create_small_dataframe(
        readings_df.sparkSession, [{"rows": 0}], "rows BIGINT"
    )
    return (
        cumulative_df.unionByName(weather_counts_df, allowMissingColumns=True)
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(if_else(~is_high_traffic(), weight, 0)).alias("normal_rows"),
            F.sum(if_else(is_high_traffic(), weight, 0)).alias("high_rows"),
            F.min(volume).alias("volume_min"),
            F.max(volume).alias("volume_max"),
            (F.sum(volume.cast("double") * weight) / F.sum(weight)).alias(
                "volume_mean"
            ),
            quantile("traffic_volume", 1, 2).alias("volume_median"),
            sort_array(collect_list("weather_main")).alias("weather_values"),
        )
    )


def sketch_columns(readings_df: DataFrame) -> DataFrame:
    """Count the non-missing values in each source column and estimate their cardinality and median."""
    sketches, estimates = {}, {}
    for name in SOURCE_COLUMNS:
        has_value = is_present(readings_df, name)
        count = col(f"{name}_count")
        sketches[f"{name}_count"] = count_if(has_value)
        sketches[f"{name}_variety"] = hll_sketch_agg(
            when(has_value, xxhash64(name)), _CARDINALITY_SKETCH_BITS
        )
        median = lit(None).cast("double")
        if name in (*WEATHER_MEASURES, "traffic_volume"):
            values = when(has_value, col(name).cast("double"))
            sketches[f"{name}_ranks"] = kll_sketch_agg_double(values, _RANK_SKETCH_SIZE)
            median = when(
                count > 0, kll_sketch_get_quantile_double(f"{name}_ranks", lit(0.5))
            )
        estimates[name] = {
            "present_count": count,
            "distinct_estimate": hll_sketch_estimate(f"{name}_variety"),
            "median_estimate": median,
        }
    return readings_df.agg(*alias_columns(sketches)).select(
        unpivot_rows("column_name", estimates)
    )


def bucket_by_hour(events_df: DataFrame) -> DataFrame:
    """Compute the event count, distinct user count, mean value and most frequent event type per hour.

    Events are pre-aggregated by (hour, user) and by (hour, event type) to reduce skew from busy hours.
    """
    timestamped_df = events_df.filter(col("ts").isNotNull()).select(
        truncate_to_hour(col("ts")).alias("hour_start"),
        "user_id",
        "event_type",
        finite(col("value")).alias("value"),
    )
    grouping_sets = [["hour_start", "user_id"], ["hour_start", "event_type"]]
    subtotals_df = timestamped_df.groupingSets(
        grouping_sets, "hour_start", "user_id", "event_type"
    ).agg(
        (grouping("user_id") == 1).alias("by_type"),
        F.count("*").alias("events"),
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_count"),
    )

    def sum_over_types(name: str) -> Column:
        return F.sum(when(col("by_type"), col(name)))

    frequency_sort_key = when(
        col("event_type").isNotNull(), struct(-col("events"), "event_type")
    )
    return subtotals_df.groupBy("hour_start").agg(
        sum_over_types("events").alias("event_count"),
        F.count("user_id").alias("user_count"),
        try_divide(sum_over_types("value_sum"), sum_over_types("value_count")).alias(
            "mean_value"
        ),
        F.min(frequency_sort_key)["event_type"].alias("top_event_type"),
    )


def raw_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile volumes, classes and weather per station and overall, with exact medians."""
    return profile_volumes(read_table(spark, data_dir, "traffic_readings"))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column in one scan, estimating distinct counts and medians."""
    return sketch_columns(read_table(spark, data_dir, "traffic_readings"))


def hourly_event_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate an event log to one row per hour, the grain at which features are built."""
    return bucket_by_hour(read_table(spark, data_dir, "events"))
