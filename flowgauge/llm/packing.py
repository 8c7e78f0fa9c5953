"""Sequence packing for token chunks: Martello and Toth's reduction (1990), then best-fit decreasing.

Chunks of equal length are interchangeable, so both steps need only a histogram of chunk lengths and
operate on runs of identical sequences. The plan size is bounded by the capacity regardless of corpus
size, and the result is as tight as packing on a single machine. Spark computes the histogram, ranks
the chunks within each length, and joins each rank to its slot in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from flowgauge.llm.tokens import tokenize_and_chunk
from flowgauge.operators.ordering import with_cumulative_weight
from flowgauge.session import materialize
from flowgauge.sources.tables import create_small_dataframe

CAPACITY = 2048
_SLOTS_SCHEMA = "slot_length LONG, first_rank LONG, end_rank LONG, per_sequence LONG, first_sequence LONG, first_offset LONG"


class Run(NamedTuple):
    """A group of ``sequences`` identically packed sequences, each with ``free`` tokens of unused capacity.

    ``contents`` lists the chunks in each sequence as ``(length, count)`` pairs.
    """

    free: int
    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def filled(self, num_sequences: int, length: int, num_chunks: int) -> Run:
        return Run(
            self.free - length * num_chunks,
            num_sequences,
            (*self.contents, (length, num_chunks)),
        )


def _find_dominant_lengths(free_space: int, counts: np.ndarray) -> list[int] | None:
    """Return a dominant set of up to two lengths for ``free_space``, or None if dominance cannot be proven.

    Set A dominates set B if B can be partitioned into subsets that each fit within a distinct chunk of A.
    Swapping B for A never requires an extra sequence, so some optimal packing contains A.
    """
    feasible_lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(feasible_lengths):
        return []
    longest = int(feasible_lengths[-1])
    shortest_three = np.repeat(
        feasible_lengths[:3], np.minimum(counts[feasible_lengths[:3]], 3)
    )[:3]
    max_chunks = np.count_nonzero(np.cumsum(shortest_three) <= free_space)
    if longest == free_space or max_chunks == 1:
        return [longest]
    if max_chunks > 2:
        return None

    shorter = feasible_lengths[2 * feasible_lengths <= free_space]
    longer = feasible_lengths[
        np.searchsorted(feasible_lengths, free_space - shorter, side="right") - 1
    ]
    is_pair = (longer > shorter) | (counts[shorter] > 1)
    tighter_fits = shorter[is_pair & (shorter + longer > longest)]
    complements = shorter[is_pair & (longer == longest)]
    if not len(tighter_fits):
        return [longest]
    return (
        [longest, int(complements[-1])]
        if len(complements) and tighter_fits[-1] <= complements[-1]
        else None
    )


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[Run], np.ndarray]:
    """Pack dominant sets until none remain, and return their runs and the remaining length histogram.

    ``counts`` is indexed by length, up to the capacity. A set stays dominant as its alternatives
    are used up, so it is packed as many times as the available chunks allow.
    """
    capacity, counts, runs = len(counts) - 1, counts.copy(), []
    while True:
        prev_num_runs = len(runs)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                dominant_lengths = _find_dominant_lengths(capacity - length, counts)
                counts[length] += 1
                if dominant_lengths is None:
                    break
                contents = Counter([length, *dominant_lengths])
                num_sequences = min(
                    int(counts[size]) // num_chunks
                    for size, num_chunks in contents.items()
                )
                counts[list(contents)] -= [
                    num_sequences * num_chunks for num_chunks in contents.values()
                ]
                runs.append(
                    Run(
                        capacity - length - sum(dominant_lengths),
                        num_sequences,
                        tuple(contents.items()),
                    )
                )
        if len(runs) == prev_num_runs:
            return runs, counts


def best_fit_decreasing(counts: np.ndarray) -> list[Run]:
    """Assign each chunk, longest first, to the fullest sequence that still has room for it."""
    capacity, runs = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit_idx = bisect_left(runs, (length,))
            run = (
                runs.pop(best_fit_idx)
                if best_fit_idx < len(runs)
                else Run(capacity, remaining)
            )
            num_chunks = min(run.free // length, remaining)
            num_sequences = min(run.sequences, remaining // num_chunks)
            insort(runs, run.filled(num_sequences, length, num_chunks))
            if run.contents and num_sequences < run.sequences:
                insort(runs, run._replace(sequences=run.sequences - num_sequences))
            remaining -= num_sequences * num_chunks
    return runs


def _assign_slots(runs: Iterable[Run]) -> Iterator[dict]:
    """Yield slots that map rank ranges of each chunk length to sequence IDs and offsets."""
    ranks, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, num_chunks in run.contents:
            first_rank, ranks[length] = (
                ranks[length],
                ranks[length] + run.sequences * num_chunks,
            )
            yield {
                "slot_length": length,
                "first_rank": first_rank,
                "end_rank": ranks[length],
                "per_sequence": num_chunks,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            offset += length * num_chunks
        sequence_id += run.sequences


def pack_pieces(
    chunks_df: DataFrame,
    capacity: int = CAPACITY,
    order_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` within it.

    Existing columns with those two names are replaced; all others are preserved. Chunks of equal
    length are assigned in ``order_cols`` order; ties and duplicate rows each get their own position.
    Raises ValueError if a length is null or outside 1 to ``capacity``.
    """
    payload_df = chunks_df.drop("sequence_id", "offset")
    rank_by = struct(*order_cols, monotonically_increasing_id())
    keyed_df = materialize(
        payload_df.select(
            "length", rank_by.alias("rank_by"), struct("*").alias("piece")
        )
    )

    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in keyed_df.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}.")
    fixed_runs, remaining_counts = fix_dominant_sets(counts)
    slots_df = create_small_dataframe(
        chunks_df.sparkSession,
        list(_assign_slots(fixed_runs + best_fit_decreasing(remaining_counts))),
        _SLOTS_SCHEMA,
    )

    join_condition = expr(
        "length = slot_length AND before >= first_rank AND before < end_rank"
    )
    assigned_df = with_cumulative_weight(keyed_df, ["length"], ["rank_by"]).join(
        broadcast(slots_df), join_condition
    )
    return assigned_df.selectExpr(
        "piece.*",
        "first_sequence + (before - first_rank) div per_sequence AS sequence_id",
        "first_offset + (before - first_rank) % per_sequence * slot_length AS offset",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns ``sequence_id``, ``ids`` (little-endian 32-bit), ``doc_ids`` and their ``offsets``.
    Edge cases are handled as in ``tokenize_and_chunk``. Empty input produces no sequences.
    """
    packed_df = pack_pieces(
        tokenize_and_chunk(
            docs, tokenizer_path, capacity, eos_token_id, id_col, text_col
        ),
        capacity,
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
