"""Streaming drift detection for feature records, using fixed bins computed from the reference batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, size

from flowgauge.monitoring.drift import exact_edges, histograms, is_reference
from flowgauge.operators.feature_values import feature_name, lookup_feature_array
from flowgauge.operators.stability import FEWEST_EDGES, has_drifted, psi
from flowgauge.sources.tables import read_table
from flowgauge.sources.workspace import Workspace
from flowgauge.streaming.runner import (
    BATCHES,
    run_available_batches,
    small_state_settings,
    read_table_stream,
)


def load_or_compute_reference_bins(
    reference_df: DataFrame, workspace: Workspace
) -> dict[str, list]:
    """Return the bin ``edges`` and reference ``counts`` of each numeric feature, computed once per workspace."""
    bins = workspace.read_document("reference_bins.json")
    if bins is None:
        edges = exact_edges(reference_df)
        counts = dict(histograms(reference_df, edges).collect())
        bins = {
            "edges": edges,
            "counts": [
                counts.get(feature_index, []) for feature_index in range(len(edges))
            ],
        }
        workspace.write_document("reference_bins.json", bins)
    return bins


def explode_histogram_bins(
    histograms_df: DataFrame, bins: dict[str, list]
) -> DataFrame:
    """Explode each batch's feature histograms into one row per bin, with reference and current counts and PSI."""
    reference_counts = lookup_feature_array(bins["counts"], "bigint")
    edge_count = size(lookup_feature_array(bins["edges"]))
    return (
        histograms_df.filter(edge_count >= FEWEST_EDGES)
        .withColumn("psi", psi(reference_counts, col("counts"), edge_count))
        .dropna(subset="psi")
        .select(
            "*",
            posexplode(F.slice("counts", 1, edge_count - 1)).alias(
                "bin", "current_count"
            ),
        )
        .select(
            "batch_name",
            feature_name(),
            (col("bin") + 1).alias("bin_no"),
            get(reference_counts, "bin").alias("reference_count"),
            "current_count",
            "psi",
            has_drifted(col("psi")).alias("drifted"),
        )
    )


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor incoming batches for drift against fixed reference bins, with a per-bin breakdown."""
    workspace = Workspace(spark, out_dir)
    bins = load_or_compute_reference_bins(
        read_table(spark, data_dir, "feature_records").filter(is_reference()), workspace
    )
    drift_table = workspace.table("drift_bins", ["batch_name", "feature", "bin_no"])
    current_df = read_table_stream(
        workspace, data_dir, "feature_records", batches
    ).filter(~is_reference())
    histograms_df = histograms(current_df, bins["edges"], ["batch_name"])
    run_available_batches(
        histograms_df,
        workspace,
        "drift_bins",
        lambda batch_df: drift_table.upsert(explode_histogram_bins(batch_df, bins)),
        small_state_settings(spark),
    )
    return drift_table.read()
