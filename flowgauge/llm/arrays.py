"""Helpers for converting between Arrow batches and NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and each list's length. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists that start at ``offsets``."""
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def list_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened value's list index and its position within that list."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(lengths) - lengths)[list_indices],
    )


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive chunks with a total weight of at most ``limit`` plus one row's weight."""
    starts = np.flatnonzero(is_run_start((np.cumsum(weights) - weights) // limit))
    for start, stop in pairwise([*starts.tolist(), len(weights)]):
        yield slice(start, stop)
