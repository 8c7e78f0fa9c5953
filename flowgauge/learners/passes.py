"""Distributed training passes over binned records for tree ensembles.

In each pass, every task computes partial sums over its blocks for all active fits, a shuffle merges
the sums by fit, and each fit advances one step. The sums have a fixed size, so records are never
shuffled, and a search over fifty fits takes no more passes than its longest fit. The blocks are
checkpointed, so recovering from a lost executor only requires rereading its blocks.
"""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from flowgauge.learners.trees import SplitOutcomes, Block, Forest, BinGrid, TreeModel
from flowgauge.session import materialize

BLOCK_SCHEMA = "fits ARRAY<INT>, content BINARY"

_SUMS_SCHEMA = "fit INT, source INT, content BINARY"
# Maximum number of partial sums per fit that one reducer merges.
_FAN_IN = 32
# Number of passes between updates of the cached block scores with newly finished trees.
_PASSES_PER_SCORE_UPDATE = 16
# Broadcast size limit. A pass is split into several jobs if its serialized fits exceed it.
_MOST_BYTES_SENT = 48 << 20
# Up to this many partial sums, collecting them to the driver is faster than another stage.
_MAX_COLLECTED_SUMS = 8


class Grower(Protocol):
    """Training state of a single fit."""

    grid: BinGrid
    done: bool

    def summarize(self, block: Block, outcomes: SplitOutcomes) -> list[np.ndarray]:
        """Return integer statistics for a block that can be summed across blocks."""

    def advance(self, sums: list[np.ndarray]) -> None:
        """Run one training step, given the sums over all blocks."""

    def finished_trees(self) -> Forest | None:
        """Return the finalized trees whose total score :meth:`summarize` needs."""

    def model(self) -> TreeModel:
        """Return the fitted model. Only valid once ``done`` is true."""


def run_passes(blocks: DataFrame, growers: dict[int, Grower]) -> dict[int, TreeModel]:
    """Advance ``growers``, one job per pass, until all are done."""
    cached_dfs = [materialize(blocks).persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        tasks = (
            cached_dfs[0]
            .select(spark_partition_id().alias("task"))
            .agg(F.max("task") + 1)
            .first()[0]
        )
        num_passes = 0
        while active := {
            fit_id: grower for fit_id, grower in growers.items() if not grower.done
        }:
            num_passes += 1
            finished = {
                fit_id: (grower.grid, trees)
                for fit_id, grower in active.items()
                if (trees := grower.finished_trees())
            }
            if finished and num_passes % _PASSES_PER_SCORE_UPDATE == 0:
                updated_df = cached_dfs[-1].mapInArrow(
                    partial(_update_cached_scores, finished), BLOCK_SCHEMA
                )
                cached_dfs.append(updated_df.persist(StorageLevel.MEMORY_AND_DISK))
            for group in _group_for_broadcast(active):
                growers.update(_one_pass(cached_dfs[-1], tasks, group))
            if len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
    finally:
        for df in cached_dfs:
            df.unpersist()
    return {fit_id: grower.model() for fit_id, grower in growers.items()}


def _group_for_broadcast(active: dict[int, Grower]) -> Iterator[dict[int, Grower]]:
    """Split the active fits into groups under the broadcast size limit.

    A single fit is never split. Its size is bounded by its settings regardless of the data: at most
    26 MB for the default extra trees.
    """
    group, remaining_bytes = {}, _MOST_BYTES_SENT
    for fit_id, grower in active.items():
        size = len(pickle.dumps(grower, pickle.HIGHEST_PROTOCOL))
        if group and size > remaining_bytes:
            yield group
            group, remaining_bytes = {}, _MOST_BYTES_SENT
        group[fit_id], remaining_bytes = grower, remaining_bytes - size
    yield group


def _one_pass(
    blocks: DataFrame, tasks: int, active: dict[int, Grower]
) -> dict[int, Grower]:
    sc = blocks.sparkSession.sparkContext
    shared = sc.broadcast(active)
    try:
        sums_df, num_sources = (
            blocks.mapInArrow(partial(_compute_partial_sums, shared), _SUMS_SCHEMA),
            tasks,
        )
        while num_sources > _FAN_IN:
            num_sources = math.ceil(num_sources / _FAN_IN)
            num_reducers = min(len(active) * num_sources, tasks)
            shuffled_df = sums_df.repartitionById(
                num_reducers, col("fit") * num_sources + col("source") % num_sources
            )
            sums_df = shuffled_df.mapInArrow(
                lambda batches: _serialize_fit_payloads(
                    _merge_partial_sums(_deserialize_fit_payloads(batches))
                ),
                _SUMS_SCHEMA,
            )
        if len(active) * num_sources <= _MAX_COLLECTED_SUMS:
            return _advance_growers(active, sums_df.toArrow().to_batches())
        by_fit_df = sums_df.repartitionById(
            min(len(active), sc.defaultParallelism), "fit"
        )
        return dict(
            _deserialize_fit_payloads(
                by_fit_df.mapInArrow(partial(_advance_partition, shared), _SUMS_SCHEMA)
                .toArrow()
                .to_batches()
            )
        )
    finally:
        shared.destroy()


def _compute_partial_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def summarize_blocks() -> Iterator[tuple[int, list[np.ndarray]]]:
        for block in _deserialize_blocks(batches):
            if fit_ids := [fit_id for fit_id in block.fits if fit_id in shared.value]:
                outcomes = SplitOutcomes(shared.value[fit_ids[0]].grid, block.cells)
                yield from (
                    (fit_id, shared.value[fit_id].summarize(block, outcomes))
                    for fit_id in fit_ids
                )

    return _serialize_fit_payloads(_merge_partial_sums(summarize_blocks()))


def _advance_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _serialize_fit_payloads(_advance_growers(shared.value, batches))


def _advance_growers(
    growers: dict[int, Grower], batches: Iterable[pa.RecordBatch]
) -> dict[int, Grower]:
    advanced = {}
    for fit_id, sums in _merge_partial_sums(_deserialize_fit_payloads(batches)).items():
        # Copy first, because a task that is retried in the same worker must find the state unchanged.
        advanced[fit_id] = copy.deepcopy(growers[fit_id])
        advanced[fit_id].advance(sums)
    return advanced


def _update_cached_scores(
    finished: dict[int, tuple[BinGrid, Forest]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _deserialize_blocks(batches):
        if fit_ids := [fit_id for fit_id in block.fits if fit_id in finished]:
            outcomes = SplitOutcomes(finished[fit_ids[0]][0], block.cells)
            for fit_id in fit_ids:
                block.settle(fit_id, finished[fit_id][1], outcomes)
        yield serialize_block(block)


def _merge_partial_sums(
    partial_sums: Iterable[tuple[int, list[np.ndarray]]],
) -> dict[int, list[np.ndarray]]:
    totals: dict[int, list[np.ndarray]] = {}
    for fit_id, arrays in partial_sums:
        if fit_id in totals:
            for total, array in zip(totals[fit_id], arrays):
                total += array.astype(np.int64, copy=False)
        else:
            totals[fit_id] = [array.astype(np.int64) for array in arrays]
    return totals


def _serialize(content: Any) -> bytes:
    """Pickle with LZ4 compression, because sums are mostly zeros and Spark copies each value several times."""
    pickled = pickle.dumps(content, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "lz4", asbytes=True)


def _deserialize(cell: pa.Scalar) -> Any:
    buffer = cell.as_buffer()
    return pickle.loads(pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "lz4"))


def _serialize_fit_payloads(payloads: dict[int, Any]) -> Iterator[pa.RecordBatch]:
    source = pa.array([TaskContext.get().partitionId()], pa.int32())
    for fit_id, payload in payloads.items():
        yield pa.record_batch(
            {
                "fit": pa.array([fit_id], pa.int32()),
                "source": source,
                "content": [_serialize(payload)],
            }
        )


def _deserialize_fit_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Any]]:
    for batch in batches:
        yield from zip(batch["fit"].to_pylist(), map(_deserialize, batch["content"]))


def serialize_block(block: Block) -> pa.RecordBatch:
    """Serialize a block as a single row.

    Every pass rereads the row, so bins are stored as offsets from each feature's minimum, which
    usually fit in a byte.
    """
    min_bins = block.cells.min(axis=1, keepdims=True)
    offsets = block.cells - min_bins
    content = _serialize(
        (
            replace(block, cells=offsets.astype(np.min_scalar_type(offsets.max()))),
            min_bins,
        )
    )
    return pa.record_batch(
        {
            "fits": pa.array([list(block.fits)], pa.list_(pa.int32())),
            "content": [content],
        }
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    payloads = (_deserialize(cell) for batch in batches for cell in batch["content"])
    return (
        replace(block, cells=block.cells + min_bins) for block, min_bins in payloads
    )
