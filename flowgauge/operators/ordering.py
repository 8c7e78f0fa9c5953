"""Ranks, running totals and exact quantiles within groups of any size.

A window function sorts an entire group in one task. To avoid that skew, rows are first range-partitioned
evenly by sort order, so a large group is spread over many tasks while small groups share one.
Only the subtotals of each partition are ever combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from flowgauge.session import materialize

RANGE_ID = "_slice"


def with_range_id(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_partitions: int = 0,
) -> DataFrame:
    """Range-partition the rows and add ``RANGE_ID``, which is non-decreasing along ``order_by`` within a group.

    Spark resamples the range boundaries each time the result is evaluated, so use it once or materialize it.
    ``num_partitions`` defaults to the session's number of shuffle partitions.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *keys, *order_by)
        if num_partitions
        else df.repartitionByRange(*keys, *order_by)
    )
    return partitioned_df.withColumn(RANGE_ID, spark_partition_id())


def exclusive_cumsum(
    value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value`` over the preceding rows in the group. Use only for groups known to be small."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def with_cumulative_weight(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str | None = None,
    num_partitions: int = 0,
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    Without ``weight_col``, every row has weight 1 and ``before`` is its zero-based rank. Tied rows go to
    the same partition, so add a tiebreaker to ``order_by`` or pre-aggregate equal rows into a weight.
    If the row count is known, set ``num_partitions`` to control the number of tasks.
    """
    weight = col(weight_col) if weight_col else lit(1)
    partitioned_df = materialize(with_range_id(df, keys, order_by, num_partitions))
    range_keys = [*keys, RANGE_ID]

    group_window = Window.partitionBy(*keys)
    subtotals_df = partitioned_df.groupBy(*range_keys).agg(
        F.sum(weight).alias("_subtotal")
    )
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    offsets_df = subtotals_df.select(
        struct(*range_keys).alias("_piece"),
        exclusive_cumsum(col("_subtotal"), keys, [RANGE_ID]).alias("_offset"),
        F.sum("_subtotal").over(group_window).alias("_total"),
        count("*").over(group_window).alias("_pieces"),
    ).filter("_pieces > 1")

    local_sums = {
        "before": exclusive_cumsum(weight, range_keys, order_by),
        "total": F.sum(weight).over(Window.partitionBy(*range_keys)),
    }
    return (
        (
            partitioned_df.repartition(num_partitions, *range_keys)
            if num_partitions
            else partitioned_df
        )
        .withColumns(local_sums)
        .join(broadcast(offsets_df), struct(*range_keys) == col("_piece"), "left")
        .select(
            *df.columns,
            expr("before + coalesce(_offset, 0) AS before"),
            expr("coalesce(_total, total) AS total"),
        )
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count each group's distinct values as ``weight`` and add cumulative weights in ascending value order."""
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("weight"))
    return with_cumulative_weight(counts_df, keys, [value_col], "weight")


def _value_at_sql(value_col: str, position_sql: str) -> str:
    return f"max(CASE WHEN before <= {position_sql} THEN `{value_col}` END)"


def _quantile_sql(value_col: str, index: int, num_bins: int) -> str:
    scaled_position = f"{index} * (total - 1)"
    lower, upper = (
        f"double({_value_at_sql(value_col, f'({scaled_position} + {offset}) div {num_bins}')})"
        for offset in (0, num_bins - 1)
    )
    return f"{lower} + ({upper} - {lower}) * ({index} * (max(total) - 1) % {num_bins} / {num_bins})"


def value_at_position(value_col: str, position_sql: str) -> Column:
    """Aggregate rows with cumulative weights to the value at a zero-based position, given as SQL over ``total``."""
    return expr(_value_at_sql(value_col, position_sql))


def quantile(value_col: str, index: int, num_bins: int) -> Column:
    """Aggregate rows with cumulative weights to the ``index / num_bins`` quantile, using linear interpolation.

    The position uses integer arithmetic, so a quantile that falls on a value returns exactly that value.
    """
    return expr(_quantile_sql(value_col, index, num_bins))


def quantiles(value_col: str, num_bins: int) -> Column:
    """Aggregate rows with cumulative weights to an array of quantiles from 0 to 1 in steps of ``1 / num_bins``."""
    return expr(
        f"array({', '.join(_quantile_sql(value_col, index, num_bins) for index in range(num_bins + 1))})"
    )


def quantile_edges(value_col: str, num_bins: int) -> Column:
    """Aggregate rows with cumulative weights to distinct equal-frequency bin edges, including the min and max."""
    return array_distinct(quantiles(value_col, num_bins))
