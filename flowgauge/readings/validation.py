"""Validation rules for readings, and the jobs that count or quarantine invalid readings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from flowgauge.domain import KNOWN_WEATHER, REQUIRED_SOURCE_COLUMNS, SOURCE_COLUMNS
from flowgauge.functions.columns import (
    is_present,
    is_true,
    alias_columns,
    matching_names,
    unpivot_rows,
)
from flowgauge.session import concurrently
from flowgauge.sources.tables import read_table, require_columns
from flowgauge.sources.workspace import Workspace

MIN_ROWS = 48_000


def rejection_rules(readings_df: DataFrame) -> dict[str, Column]:
    """Map each rejection reason, in reporting order, to a condition that is never null."""
    require_columns(readings_df, SOURCE_COLUMNS, "The readings table")
    return {
        **{
            f"missing_{name}": ~is_present(readings_df, name)
            for name in REQUIRED_SOURCE_COLUMNS
        },
        "unknown_weather": is_true(~col("weather_main").isin(*KNOWN_WEATHER)),
        "negative_volume": is_true(col("traffic_volume") < 0),
    }


def rejection_categories(readings_df: DataFrame) -> dict[str, Column]:
    """Return :func:`rejection_rules` with all missing-value rules combined into one category."""
    rules = rejection_rules(readings_df)
    missing_value_rules = [
        rules.pop(f"missing_{name}") for name in REQUIRED_SOURCE_COLUMNS
    ]
    return {"missing_values": reduce(operator.or_, missing_value_rules), **rules}


def is_valid(readings_df: DataFrame) -> Column:
    """Return whether a reading matches none of the :func:`rejection_rules`. Never null."""
    require_columns(readings_df, SOURCE_COLUMNS, "The readings table")
    in_domain = expr(f"weather_main IN {KNOWN_WEATHER} AND traffic_volume >= 0")
    return is_present(readings_df, *REQUIRED_SOURCE_COLUMNS) & in_domain


def find_invalid_readings(readings_df: DataFrame) -> DataFrame:
    """Return the distinct invalid readings with all their columns and rejection ``reasons``."""
    return (
        readings_df.filter(~is_valid(readings_df))
        .distinct()
        .withColumn("reasons", matching_names(rejection_rules(readings_df)))
    )


def check_table(readings_df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Run the table-level data quality checks in a single scan and return one row per check."""
    rules = rejection_rules(readings_df)
    counts = {
        "min_rows": count("*"),
        **{name: count_if(rule) for name, rule in rules.items()},
    }
    pass_conditions = {
        "min_rows": col("min_rows") >= min_rows,
        **{name: col(name) == 0 for name in rules},
    }
    checks = {
        name: {"observed": col(name), "passed": passed}
        for name, passed in pass_conditions.items()
    }
    return readings_df.agg(*alias_columns(counts)).select(
        unpivot_rows("check_name", checks),
        reduce(operator.and_, pass_conditions.values()).alias("table_valid"),
    )


def raw_data_checks(
    spark: SparkSession, data_dir: str, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Check the raw table for minimum row count, missing values, unknown weather and negative volumes."""
    return check_table(read_table(spark, data_dir, "traffic_readings"), min_rows)


def quarantine_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each reading to the valid or quarantine table, and return the reasons for each rejection."""
    readings_df = read_table(spark, data_dir, "traffic_readings")
    workspace = Workspace(spark, out_dir)
    quarantined_df, _ = concurrently(
        spark,
        lambda: workspace.table("quarantined_readings").replace(
            find_invalid_readings(readings_df)
        ),
        lambda: workspace.table("valid_readings").replace(
            readings_df.filter(is_valid(readings_df)).distinct()
        ),
    )
    return quarantined_df.select("reading_id", "station_id", "reasons")
