"""Per-station audits of preprocessing row counts and of row-based lags misaligned by missing hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from flowgauge.domain import LAGS, LONGEST_LAG
from flowgauge.functions.clock import hours
from flowgauge.functions.columns import if_else
from flowgauge.operators.latest import top_n_per_key
from flowgauge.operators.series import look_back_rows
from flowgauge.readings.features import ARRIVAL_ORDER, STATION_HOUR, is_high_traffic
from flowgauge.readings.validation import is_valid
from flowgauge.session import materialize
from flowgauge.sources.tables import read_table


def reconcile_row_counts(readings_df: DataFrame) -> DataFrame:
    """Break down each station's raw row count into invalid, duplicate, warm-up and processed rows."""
    # Group each station's invalid rows under a null hour.
    hourly_df = readings_df.groupBy(
        "station_id", when(is_valid(readings_df), col("date_time")).alias("hour")
    ).agg(
        count("*").alias("copies"),
        max_by(is_high_traffic(), struct(*ARRIVAL_ORDER)).alias("high"),
    )
    hourly_df = materialize(hourly_df)
    is_valid_hour = col("hour").isNotNull()
    row_count = col("copies")
    totals_df = hourly_df.groupBy("station_id").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(if_else(is_valid_hour, 0, row_count)).alias("invalid_rows"),
        F.sum(if_else(is_valid_hour, row_count - 1, 0)).alias("duplicate_rows"),
        count_if(is_valid_hour).alias("kept"),
        count_if(is_valid_hour & col("high")).alias("kept_high"),
    )
    warmup_df = (
        top_n_per_key(
            hourly_df.filter(is_valid_hour), ["station_id"], [asc("hour")], LONGEST_LAG
        )
        .groupBy("station_id")
        .agg(count("*").alias("warmup_rows"), count_if("high").alias("warmup_high"))
    )
    return (
        totals_df.join(warmup_df, "station_id", "left")
        .fillna(0, ["warmup_rows", "warmup_high"])
        .selectExpr(
            "station_id",
            "raw_rows",
            "invalid_rows",
            "duplicate_rows",
            "warmup_rows",
            "kept - warmup_rows AS processed_rows",
            "(kept - kept_high) - (warmup_rows - warmup_high) AS normal_rows",
            "kept_high - warmup_high AS high_rows",
        )
    )


def audit_lags(readings_df: DataFrame) -> DataFrame:
    """Summarize each station's gaps and count the rows whose n-row lag is not exactly n hours earlier."""

    def build_lag_intervals(window: WindowSpec) -> dict[str, Column]:
        return {
            f"back_{n}": col("date_time") - lag("date_time", n).over(window)
            for n in LAGS.values()
        }

    station_hours_df = (
        readings_df.filter(is_valid(readings_df)).select(*STATION_HOUR).distinct()
    )
    elapsed_hours = floor(col("back_1").cast("bigint") / 3600)
    return (
        look_back_rows(
            station_hours_df,
            ["station_id"],
            "date_time",
            [],
            LONGEST_LAG,
            build_lag_intervals,
        )
        .withColumn("gap", greatest(elapsed_hours - 1, lit(0)))
        .groupBy("station_id")
        .agg(
            count("*").alias("hours_present"),
            count_if(col("gap") > 0).alias("gap_count"),
            F.sum("gap").alias("missing_hours"),
            F.max("gap").alias("longest_gap"),
            *(
                count_if(col(f"back_{n}") != hours(n)).alias(f"misaligned_{n}h")
                for n in LAGS.values()
            ),
        )
    )


def preprocess_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's row counts by preprocessing outcome, and the class counts of its processed rows."""
    return reconcile_row_counts(read_table(spark, data_dir, "traffic_readings"))


def lag_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's missing hours and the row-based lags they misalign."""
    return audit_lags(read_table(spark, data_dir, "traffic_readings"))
