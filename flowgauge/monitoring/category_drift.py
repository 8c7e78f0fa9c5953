"""Drift detection for weather and binary features, whose cardinality is too low for quantile binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from flowgauge.functions.columns import if_else, unpivot_rows
from flowgauge.monitoring.drift import is_reference
from flowgauge.operators.joins import skew_aware_join
from flowgauge.operators.stability import has_drifted, psi_term
from flowgauge.session import materialize
from flowgauge.sources.tables import read_table

CATEGORY_FEATURES = ("weather_main", "is_weekend", "is_holiday")


def compute_categorical_psi(
    records: DataFrame, features: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Compute the population stability index (PSI) against the reference, per batch and feature.

    Each category is one bin. To avoid joining batches to reference categories they don't contain,
    start from the PSI of a batch missing every category and add a correction for each one present.
    """
    keys = ["batch_name", "feature"]
    has_value = col("value").isNotNull()
    unpivoted = unpivot_rows(
        "feature", {name: {"value": col(name).cast("string")} for name in features}
    )
    counts = materialize(
        records.select("batch_name", unpivoted)
        .groupBy(*keys, "value")
        .agg(count("value").alias("rows"))
    )
    shares = skew_aware_join(
        counts, counts.groupBy(*keys).agg(F.sum("rows").alias("total")), keys
    ).select(*keys, "value", "rows", try_divide("rows", "total").alias("share"))
    reference = shares.filter(is_reference() & has_value).select(
        "feature", "value", col("share").alias("expected")
    )

    expected = coalesce("expected", lit(0.0))
    term_if_missing = psi_term(expected, lit(0.0))
    # One row per feature, so it is safe to broadcast.
    per_feature = reference.groupBy("feature").agg(
        count("*").alias("known_values"),
        F.sum(term_if_missing).alias("psi_if_all_lacking"),
    )
    is_unseen = has_value & col("expected").isNull()
    per_batch = (
        skew_aware_join(
            shares.filter(~is_reference()), reference, ["feature", "value"], "left"
        )
        .groupBy(*keys)
        .agg(
            F.sum(
                when(has_value, psi_term(expected, col("share")) - term_if_missing)
            ).alias("correction"),
            count_if(is_unseen).alias("unseen_values"),
            F.sum(if_else(is_unseen, col("rows"), 0)).alias("unseen_rows"),
        )
    )
    psi = col("psi_if_all_lacking") + col("correction")
    # Floating-point error can make the PSI slightly negative for a batch identical to the reference.
    psi = if_else(psi < 0, 0.0, psi)
    return per_batch.join(broadcast(per_feature), "feature", "left").select(
        *keys,
        expr("int(coalesce(known_values, 0) + unseen_values) AS categories"),
        psi.alias("psi"),
        has_drifted(psi).alias("drifted"),
        "unseen_rows",
    )


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's PSI for weather, weekend and holiday, and count rows with unseen categories."""
    return compute_categorical_psi(read_table(spark, data_dir, "feature_records"))
