"""Unpivot numeric features to long format so that a single aggregation covers all of them.

Features are identified by index rather than name to keep grouping keys small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode

from flowgauge.domain import NUMERIC_FEATURES
from flowgauge.functions.columns import finite


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return ``id_cols``, ``feature_no`` and ``value`` per record and feature. Non-finite values become null."""
    feature_array = expr(
        f"array({', '.join(f'double(`{name}`)' for name in features)})"
    )
    long_df = df.select(
        *id_cols, posexplode(feature_array).alias("feature_no", "value")
    )
    return long_df.withColumn("value", finite(col("value")))


def unpivot_finite_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return the rows of :func:`unpivot_features` with a non-null ``value``."""
    return unpivot_features(df, id_cols, features).filter(col("value").isNotNull())


def feature_name(features: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Return a ``feature`` column that maps ``feature_no`` to the feature name."""
    return get(lit(list(features)), col("feature_no")).alias("feature")


def lookup_feature_array(
    feature_arrays: Sequence[Sequence[float]], element_type: str = "double"
) -> Column:
    """Look up the array for ``feature_no``, given one constant numeric array per feature."""
    literals = (
        ", ".join(f"'{value!r}'" for value in values) for values in feature_arrays
    )
    lookup = expr(f"array({', '.join(f'array({items})' for items in literals)})")
    return get(lookup.cast(f"array<array<{element_type}>>"), "feature_no")
