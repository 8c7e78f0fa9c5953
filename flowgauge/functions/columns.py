"""Null-safe predicates, ratios and reshaping."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

# Values this close to a threshold are treated as equal to it, so floating-point error cannot flip a check.
TOLERANCE = 1e-9

# A decimal number with optional sign and exponent. Spark's cast alone would also accept "NaN" and "1d".
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def is_present(df: DataFrame, *names: str) -> Column:
    """Check that all named columns are non-null and, if floating-point, finite. Never returns null."""
    float_cols = (
        name
        for name in names
        if isinstance(df.schema[name].dataType, DoubleType | FloatType)
    )
    predicates = [f"`{name}` IS NOT NULL" for name in names] + [
        f"abs(`{name}`) < double('inf')" for name in float_cols
    ]
    return F.expr(" AND ".join(predicates))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 when ``denominator`` is 0."""
    return when(denominator == 0, 0.0).otherwise(numerator / denominator)


def at_least(value: Column, threshold: Column | float) -> Column:
    """Check ``value >= threshold`` within the tolerance; false when either is null."""
    return is_true(value >= threshold - TOLERANCE)


def at_most(value: Column, threshold: Column | float) -> Column:
    """Check ``value <= threshold`` within the tolerance; false when either is null."""
    return is_true(value <= threshold + TOLERANCE)


def is_below(value: Column, threshold: float) -> Column:
    """Check that ``value`` is below ``threshold`` by more than the tolerance; null for null input."""
    return value < threshold - TOLERANCE


def if_else(condition: Column, if_true, otherwise) -> Column:
    """Return ``if_true`` when ``condition`` is true, and ``otherwise`` when it is false or null."""
    return when(condition, if_true).otherwise(otherwise)


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def first_matching_name(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first name whose condition is true, or ``default`` if none match."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit(default)
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def unpivot_rows(name_column: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build a generator that unpivots a wide row into one row per entry, with its key in ``name_column``."""
    structs = (
        struct(lit(name).alias(name_column), *alias_columns(row))
        for name, row in rows.items()
    )
    return inline(array(*structs))


def structs_where(field_names: Sequence[str], rows: Sequence[tuple]) -> Column:
    """Build an array of literal structs from the ``(*values, condition)`` rows whose condition is true."""
    structs = (
        when(
            condition,
            struct(
                *(lit(value).alias(name) for name, value in zip(field_names, values))
            ),
        )
        for *values, condition in rows
    )
    return array_compact(array(*structs))


def explode_rows_where(field_names: Sequence[str], rows: Sequence[tuple]) -> Column:
    """Explode the result of :func:`structs_where` into one row per struct."""
    return inline(structs_where(field_names, rows))


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier so downstream filters don't recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, once
    per reference. It does not push such a filter below a generator.
    """
    return df.withColumn(name, explode(array(expr)))
