"""Tests for partitioning binned records across the tasks of a training pass."""

from collections import Counter, defaultdict

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, lit, spark_partition_id

from flowgauge.domain import NUMERIC_FEATURES
from flowgauge.learners import growing, passes
from flowgauge.learners.boosting import BoostedTrees


@pytest.mark.parametrize(("dealt_records", "tasks"), [(100_000, 4), (0, 8)])
def test_uneven_samples_from_one_partition_are_balanced_across_tasks(
    spark, monkeypatch, dealt_records, tasks
):
    records_per_task = Counter()
    fits_by_task = defaultdict(set)

    def capture_block_distribution(blocks, growers):
        table = blocks.withColumn("task", spark_partition_id()).toArrow()
        for task, block in zip(
            table["task"].to_pylist(), passes._deserialize_blocks(table.to_batches())
        ):
            records_per_task[task] += len(block.labels)
            fits_by_task[task].update(block.fits)
        return growers

    monkeypatch.setattr(growing, "run_passes", capture_block_distribution)
    monkeypatch.setattr(growing, "_MOST_RECORDS_PER_TASK", 30_000)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    feature_exprs = (
        f"double(pmod(hash(id), 9)) AS {name}" for name in NUMERIC_FEATURES
    )
    records_df = spark.range(200_000, numPartitions=1)
    records_df = records_df.selectExpr(
        "id AS record_id",
        "int(id % 2) AS label",
        "'Clear' AS weather_main",
        *feature_exprs,
    )
    growing.fit_tree_models(
        records_df,
        [col("record_id") < 40_000, lit(True)],
        [BoostedTrees()],
        10_000,
        dealt_records,
    )

    assert len(records_per_task) == tasks and records_per_task.total() == 240_000
    assert max(records_per_task.values()) < 1.1 * records_per_task.total() / tasks
    assert sum(len(fits) for fits in fits_by_task.values()) <= tasks + 1
