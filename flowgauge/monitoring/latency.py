"""Latency percentiles and SLA checks for the scoring service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    percentile_approx,
    stddev_samp,
    when,
)

from flowgauge.functions.columns import if_else
from flowgauge.monitoring.logs import RESPONDED, read_parsed_logs
from flowgauge.operators.ordering import with_cumulative_weight, value_at_position
from flowgauge.session import materialize
from flowgauge.sources.workspace import Workspace

# SLA threshold: p99 latency must stay below this value.
LATENCY_LIMIT_MS = 200.0
PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}

_SKETCH_ACCURACY = 2000


def latency_samples(parsed_logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated ``log_id``, ``latency_ms`` and ``columns`` for responses with a recorded latency."""
    responses = parsed_logs.filter(
        (col("event") == RESPONDED) & col("latency_ms").isNotNull()
    )
    return responses.select("log_id", "latency_ms", *columns).distinct()


def summarize_latency_by_version(
    parsed_logs: DataFrame, limit_ms: float = LATENCY_LIMIT_MS
) -> DataFrame:
    """Compute exact latency percentiles (without interpolation) and SLA status per model version."""
    samples = latency_samples(
        parsed_logs, coalesce("model_version", lit("unknown")).alias("model_version")
    )
    # Only distinct latencies are sorted. Each version also gets a zero-weight subtotal row with its mean and stddev.
    grouping_sets = [["model_version", "latency_ms"], ["model_version"]]
    is_subtotal = grouping("latency_ms") == 1
    counts = (
        samples.withColumn("sample", col("latency_ms"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            if_else(is_subtotal, 0, count("*")).alias("weight"),
            when(is_subtotal, avg("sample")).alias("mean"),
            when(is_subtotal, stddev_samp("sample")).alias("stdev"),
        )
    )
    return (
        with_cumulative_weight(counts, ["model_version"], ["latency_ms"], "weight")
        .groupBy("model_version")
        .agg(
            F.sum("weight").alias("samples"),
            *(
                value_at_position("latency_ms", f"total * {p} div 100").alias(n)
                for n, p in PERCENTILES.items()
            ),
            F.min("latency_ms").alias("min_ms"),
            F.max("latency_ms").alias("max_ms"),
            F.max("mean").alias("mean_ms"),
            coalesce(F.max("stdev"), lit(0.0)).alias("stdev_ms"),
        )
        .withColumn("sla_met", col("p99_ms") < limit_ms)
    )


def sketch_latency_by_pod(parsed_logs: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per pod, both daily and overall (period ``all``)."""
    samples = latency_samples(
        parsed_logs, "pod", col("logged_at").cast("date").alias("day")
    )
    estimates = percentile_approx(
        "latency_ms", [p / 100 for p in PERCENTILES.values()], _SKETCH_ACCURACY
    )
    periods = explode(array(col("day").cast("string"), lit("all"))).alias("period")
    return (
        samples.select("pod", periods, "latency_ms")
        .groupBy("pod", "period")
        .agg(
            count("*").alias("samples"),
            F.min("latency_ms").alias("min_ms"),
            F.max("latency_ms").alias("max_ms"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def latency_sla_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit_ms: float = LATENCY_LIMIT_MS,
) -> DataFrame:
    """Report exact latency percentiles per served model version, and check p99 against the SLA."""
    report = materialize(
        summarize_latency_by_version(
            read_parsed_logs(spark, data_dir, RESPONDED), limit_ms
        )
    )
    rounded_cols = {
        name: F.round(name, 2) for name in report.columns if name.endswith("_ms")
    }
    output_df = report.withColumns({**rounded_cols, "limit_ms": lit(limit_ms)})
    Workspace(spark, out_dir).write_report("api_sla_report.json", output_df)
    return report


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall latency percentiles per pod."""
    return sketch_latency_by_pod(read_parsed_logs(spark, data_dir, RESPONDED))
