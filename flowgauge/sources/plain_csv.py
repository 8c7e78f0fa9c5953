"""Parallel reader for traffic readings in plain CSV files of any size.

Spark's CSV source matches columns by position. This module instead reads the files as text, which is
equally splittable across tasks, and parses each line using the header of its own file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from flowgauge.domain import SOURCE_COLUMNS
from flowgauge.functions.columns import if_else
from flowgauge.operators.joins import skew_aware_join
from flowgauge.operators.ordering import with_cumulative_weight
from flowgauge.session import materialize
from flowgauge.sources.csv_cells import (
    ANY_PRECISION,
    places_of,
    split_cells,
    typed_in_steps,
)
from flowgauge.sources.tables import MissingColumnsError, declared_schema


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines, with a ``position`` that increases monotonically within each file."""
    text_df = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).filter(
        ~col("value").isin("", "\r")
    )
    value = make_valid_utf8("value")
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "position"
        ),
        if_else(value.endswith("\r"), left(value, length(value) - 1), value).alias(
            "line"
        ),
    )


def read_csv_readings(spark: SparkSession, path: str, station_id: int = 1) -> DataFrame:
    """Read a CSV file, or all files under a directory, into one ``traffic_readings`` row per data line.

    Columns are matched by name, and values that cannot be cast become null. Only the nine source
    columns are required. When the others are missing, the station defaults to ``station_id``,
    ``received_at`` defaults to ``date_time``, and ``reading_id`` is assigned in line order so that
    deduplication keeps the last line for each hour.
    """
    lines = _read_lines(spark, path)
    columns = declared_schema("traffic_readings").names
    first_blocks = lines.filter("position.file_block_start = 0")
    headers = first_blocks.groupBy("file").agg(
        min_by("line", "position").alias("header")
    )
    headers = materialize(
        headers.withColumn("places", places_of(columns, split_cells(col("header"))))
    )
    missing = headers.agg(
        *(
            F.min(when(col("places")[name] < 0, col("file"))).alias(name)
            for name in columns
        )
    )
    missing = {name: file for name, file in missing.first().asDict().items() if file}
    if missing_required := [name for name in SOURCE_COLUMNS if name in missing]:
        raise MissingColumnsError(
            f"CSV files such as {missing[missing_required[0]]} lack the columns: {', '.join(missing_required)}"
        )

    df = (
        skew_aware_join(lines, headers, ["file"])
        .filter("line != header")
        .withColumn("cells", split_cells(col("line")))
    )
    df = typed_in_steps(df, ["file", "position", "places"], columns, ANY_PRECISION)
    if "reading_id" in missing:
        df = with_cumulative_weight(
            df.withColumn("whole", lit(0)), ["whole"], ["file", "position"]
        )
    defaults = {
        "reading_id": col("before") + 1,
        "station_id": lit(station_id),
        "received_at": col("date_time"),
    }
    fill_exprs = {
        name: when(col("places")[name] < 0, defaults[name]).otherwise(col(name))
        for name in missing
    }
    return df.withColumns(fill_exprs).select(*columns)
