"""Train any number of tree ensembles on Spark in shared passes over the data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, starmap
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from flowgauge.domain import SEED
from flowgauge.learners.binning import MAX_BINS, fit_bin_grids
from flowgauge.learners.extra_trees import ExtraTrees
from flowgauge.learners.parties import order_by_similarity
from flowgauge.learners.passes import BLOCK_SCHEMA, Grower, serialize_block, run_passes
from flowgauge.learners.trees import GRID_FEATURES, Block, BinGrid, TreeModel
from flowgauge.session import materialize, ship_package
from flowgauge.sources.tables import repartition_small_input

# A block of this many binned records takes 3 MB.
RECORDS_PER_BLOCK = 100_000
# Inputs up to this size are repartitioned by record. Larger inputs are binned first and repartitioned by block.
REPARTITION_RECORDS_PER_CORE = 2_000_000

# Minimum work per task (records times fits) to amortize the cost of sending its partial aggregates.
_LEAST_WORK_PER_TASK = 15_000
_MOST_RECORDS_PER_TASK = 2_000_000


class TreeModelSpec(Protocol):
    def start(self, fit: int, grid: BinGrid, class_counts: list[int]) -> Grower:
        """Create the grower for fit ID ``fit``, given the class counts of its training records."""


def fit_tree_models(
    df: DataFrame,
    sample_filters: Sequence[Column],
    specs: Sequence[TreeModelSpec],
    records_per_block: int = RECORDS_PER_BLOCK,
    repartition_records_per_core: int = REPARTITION_RECORDS_PER_CORE,
    max_bins: int = MAX_BINS,
) -> list[list[TreeModel]]:
    """Fit every model spec on every sample, and return the models indexed by sample and spec.

    ``df`` must have ``record_id``, ``label`` and no missing features. Each filter selects a sample,
    whose scaling, weather categories, bins and class weights are fitted on its own records only.
    Numeric features get up to ``max_bins`` bins. ``records_per_block`` and
    ``repartition_records_per_core`` control how work is distributed and do not affect the models.
    """
    spark = df.sparkSession
    ship_package(spark)
    sample_ids = array_compact(
        array(
            *(
                when(condition, sample)
                for sample, condition in enumerate(sample_filters)
            )
        )
    )
    record_hash = xxhash64(lit(f"trees:{SEED}"), "record_id").alias("draw")
    train_df = materialize(
        repartition_small_input(df).select(
            sample_ids.alias("samples"), "label", record_hash, *GRID_FEATURES
        )
    )

    growers, sample_configs, sample_sizes = {}, [], []
    for grid, class_counts in fit_bin_grids(train_df, len(sample_filters), max_bins):
        fit_ids = range(len(growers), len(growers) + len(specs))
        growers |= {
            fit: spec.start(fit, grid, class_counts)
            for fit, spec in zip(fit_ids, specs)
        }
        sample_configs.append((grid, fit_ids))
        sample_sizes.append(sum(class_counts))

    num_cores = spark.sparkContext.defaultParallelism
    total_records = sum(sample_sizes)
    cluster_records = any(isinstance(spec, ExtraTrees) for spec in specs)
    if total_records <= num_cores * repartition_records_per_core:
        partitioned_df = _repartition_samples(
            train_df,
            sample_sizes,
            min(
                num_cores, math.ceil(total_records * len(specs) / _LEAST_WORK_PER_TASK)
            ),
        )
        blocks_df = _build_binned_blocks(
            partitioned_df, sample_configs, records_per_block, cluster_records
        )
    else:
        num_partitions = num_cores * math.ceil(
            total_records / (num_cores * _MOST_RECORDS_PER_TASK)
        )
        blocks_df = _repartition_blocks(
            _build_binned_blocks(
                train_df, sample_configs, records_per_block, cluster_records
            ),
            num_partitions,
        )
    models = run_passes(blocks_df, growers)
    return [[models[fit] for fit in fit_ids] for _, fit_ids in sample_configs]


def _repartition_samples(
    rows: DataFrame, sample_sizes: Sequence[int], num_partitions: int
) -> DataFrame:
    """Distribute the samples' rows evenly across partitions, keeping the number of samples per partition low."""
    offset, size = (
        get(lit(np.array(values, np.int64)), "sample")
        for values in ([0, *accumulate(sample_sizes)], sample_sizes)
    )
    position = offset + pmod("draw", size)
    exploded_df = rows.select(
        explode("samples").alias("sample"), "label", "draw", *GRID_FEATURES
    )
    partitioned_df = exploded_df.repartitionById(
        num_partitions, (position * num_partitions / sum(sample_sizes)).cast("int")
    )
    return partitioned_df.withColumn("samples", array("sample")).drop("sample")


def _repartition_blocks(blocks_df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition blocks by sample so each partition holds few samples, regardless of the input file layout.

    Without this shuffle, every task would hold and send partial aggregates for all samples in every pass.
    """
    return materialize(blocks_df).repartitionByRange(
        num_partitions, col("fits")[0], xxhash64("content")
    )


def _build_binned_blocks(
    rows: DataFrame,
    sample_configs: Sequence[tuple[BinGrid, range]],
    records_per_block: int,
    cluster_records: bool,
) -> DataFrame:
    """Bin each partition's rows into blocks, once per sample. ``cluster_records`` makes similar records adjacent."""

    def build_block(
        sample: int, chunks: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        bins, labels = map(np.hstack, zip(*chunks))
        if cluster_records:
            order = order_by_similarity(bins, labels)
            bins = bins.take(order, axis=1)
            labels = labels.take(order)
        return serialize_block(Block(sample_configs[sample][1], bins, labels))

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in batches:
            sample_ids = batch["samples"].flatten()
            row_indices = pc.list_parent_indices(batch["samples"])
            for sample in pc.unique(sample_ids).to_pylist():
                grid = sample_configs[sample][0]
                sample_batch = batch.take(
                    row_indices.filter(pc.equal(sample_ids, sample))
                )
                labels = sample_batch["label"].to_numpy().astype(np.uint8)
                buffers[sample].append(
                    (grid.cells(sample_batch.select(GRID_FEATURES).columns), labels)
                )
                if sum(len(chunk_labels) for _, chunk_labels in buffers[sample]) >= min(
                    records_per_block, grid.records_at_once
                ):
                    yield build_block(sample, buffers.pop(sample))
        yield from starmap(build_block, buffers.items())

    return rows.drop("draw").mapInArrow(bin_partition, BLOCK_SCHEMA)
