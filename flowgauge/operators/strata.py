"""Stratified random splits with exact sizes per class, without shuffling the records.

Each record's id is hashed to 64 bits, and a split is a range of hashes within a class. Once the range
boundaries are found, assigning a record is a simple column expression. The result is therefore
independent of row order, and only a few numbers need to be stored to reapply it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from flowgauge.session import materialize

_HASH_BITS = 64
_BITS_PER_PASS = 10
_MAX_COLLECT_ROWS = 20_000

# Maps the row counts of classes 0 and 1 to the split sizes within each class.
PartSizes = Callable[[int, int], Sequence[Sequence[int]]]


def _hash_record_id(salt: str) -> Column:
    """Return a salted hash of ``record_id``. It is collision-free because it permutes the 64-bit integers."""
    return xxhash64(lit(salt), col("record_id").cast("bigint"))


@dataclass(frozen=True)
class StratifiedSplit:
    """An assignment of records to splits. Records must have a unique ``record_id`` and a ``label`` of 0 or 1.

    ``sizes[label][split]`` is the record count. ``starts[label]`` holds the lowest hash of each split
    after the first, omitting trailing empty splits.
    """

    salt: str
    sizes: list[list[int]]
    starts: list[list[int]]

    def part(self) -> Column:
        """Return the zero-based index of the record's split."""
        record_hash = _hash_record_id(self.salt)
        normal, high = (
            sum(((record_hash >= s).cast("int") for s in starts), lit(0))
            for starts in self.starts
        )
        return when(col("label") == 1, high).otherwise(normal)


@dataclass(frozen=True)
class _BoundarySearch:
    """Radix select state: the boundary is at index ``rank`` of its class's ``among`` hashes with this ``prefix``."""

    label: int
    rank: int
    among: int
    prefix: int = 0

    def narrowed(self, buckets: list[tuple[int, int]]) -> _BoundarySearch:
        cumulative_counts = list(accumulate(count for _, count in buckets))
        index = bisect_right(cumulative_counts, self.rank)
        prefix, count = buckets[index]
        return _BoundarySearch(
            self.label, self.rank - (cumulative_counts[index] - count), count, prefix
        )


def stratify(
    df: DataFrame,
    salt: str,
    get_split_sizes: PartSizes,
    fetch_rows: int = _MAX_COLLECT_ROWS,
) -> StratifiedSplit:
    """Find the hash ranges that give every split its exact size.

    Each pass reduces the candidates for every boundary by about 1000x, until at most ``fetch_rows``
    remain. The input is scanned twice; later passes read only the candidates.
    """
    hashes_df = df.select("label", _hash_record_id(salt).alias("draw"))
    remaining_bits = _HASH_BITS - _BITS_PER_PASS
    buckets = _count_buckets(hashes_df, lit(0), remaining_bits)
    class_counts = [sum(count for _, count in buckets[label, 0]) for label in (0, 1)]
    sizes = [list(split_sizes) for split_sizes in get_split_sizes(*class_counts)]
    searches = [
        _BoundarySearch(label, rank, row_count).narrowed(buckets[label, 0])
        for label, row_count in enumerate(class_counts)
        for rank in accumulate(sizes[label][:-1])
        if rank < row_count
    ]
    while searches and remaining_bits:
        prefix = shiftright("draw", remaining_bits)
        can_collect = max(search.among for search in searches) <= fetch_rows
        remaining_bits = 0 if can_collect else max(remaining_bits - _BITS_PER_PASS, 0)
        candidates_df = hashes_df.filter(
            prefix.isin([search.prefix for search in searches])
        )
        hashes_df = candidates_df if can_collect else materialize(candidates_df)
        buckets = _count_buckets(hashes_df, prefix, remaining_bits)
        searches = [
            search.narrowed(buckets[search.label, search.prefix]) for search in searches
        ]
    return StratifiedSplit(
        salt,
        sizes,
        [[s.prefix for s in searches if s.label == label] for label in (0, 1)],
    )


def _count_buckets(
    hashes_df: DataFrame, prefix: Column, remaining_bits: int
) -> dict[tuple, list[tuple[int, int]]]:
    """Map each (label, known prefix) to a sorted list of (extended prefix, hash count) pairs."""
    counts_df = hashes_df.groupBy(
        "label", prefix.alias("known"), shiftright("draw", remaining_bits)
    ).count()
    buckets = defaultdict(list)
    for label, known_prefix, extended_prefix, count in sorted(counts_df.collect()):
        buckets[label, known_prefix].append((extended_prefix, count))
    return buckets
