"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

By the pigeonhole principle, two fingerprints within a small Hamming distance are even closer in at
least one segment. Each segment has an index from its value to the fingerprints with that value. Each
fingerprint probes a small Hamming ball around each of its segments, and candidates are verified against
the full distance. Fingerprints are deduplicated first, so only distinct values are searched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)
from xxhash import xxh64_intdigest

from flowgauge.llm.columns import null_to_empty, row_key, unique_column_name
from flowgauge.llm.components import BROADCAST_BYTES, with_component_minimum
from flowgauge.operators.joins import skew_aware_join
from flowgauge.session import materialize, ship_package

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 2048
_HASH_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash as a long: the bitwise majority of the XXH64 hashes of the text's word shingles.

    Only ASCII letters are lowercased. Text shorter than a shingle forms one shingle; text without words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_udf(null_to_empty(text).cast("binary"))


def _mask(bits: Iterable[int]) -> int:
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(BITS // 8), signed=True
    )


def _hamming_ball(centre: Column, bits: Iterable[int], radius: int) -> Column:
    """Return all values obtained from ``centre`` by flipping at most ``radius`` of the given ``bits``."""
    flip_masks = ", ".join(
        f"{_mask(flipped_bits)}L"
        for size in range(radius + 1)
        for flipped_bits in combinations(bits, size)
    )
    return transform(
        expr(f"array({flip_masks})"), lambda flip_mask: centre.bitwiseXOR(flip_mask)
    )


def _plan_segment_search(
    num_segments: int, max_distance: int
) -> Iterator[tuple[range, int]]:
    """Yield each segment's bit range and search radius. A pair outside every radius exceeds ``max_distance``."""
    base_radius, remainder = divmod(max_distance, num_segments)
    for segment in range(num_segments):
        if (radius := base_radius if segment <= remainder else base_radius - 1) >= 0:
            yield range(
                segment * BITS // num_segments, (segment + 1) * BITS // num_segments
            ), radius


def find_similar_fingerprints(
    nodes_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
    crowded: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Given distinct fingerprints in ``node``, return all pairs within ``max_distance`` bits as ``(node, neighbours)``.

    By default, uses the fewest segments (at least two) that keep every search radius at most one. Hot
    buckets, with more than ``crowded`` fingerprints, are split to avoid an all-pairs comparison: each side
    also enumerates half the distance over the remaining bits. This meet-in-the-middle search misses no pairs.
    """
    num_segments = num_segments or max(2, max_distance // 2 + 1)
    if max_distance < 0 or not 1 <= num_segments <= BITS:
        raise ValueError(
            f"The distance cannot be negative, and there must be 1 to {BITS} segments."
        )
    search_plan = list(_plan_segment_search(num_segments, max_distance))
    node = col("node")

    def explode_segments(values: list[Column]) -> DataFrame:
        segments_df = nodes_df.select(
            "node", posexplode(array(*values)).alias("segment", "values")
        )
        return segments_df.select("node", "segment", explode("values").alias("value"))

    def get_probe_values(bits: range, radius: int) -> Column:
        """Return the segment values to probe, skipping larger ones so that each pair of values is found once."""
        segment_value = node.bitwiseAND(_mask(bits))
        return F.filter(
            _hamming_ball(segment_value, bits, radius),
            lambda value: value <= segment_value,
        )

    index_df = explode_segments(
        [array(node.bitwiseAND(_mask(bits))) for bits, _ in search_plan]
    )
    probes_df = explode_segments(
        [get_probe_values(bits, radius) for bits, radius in search_plan]
    )
    hot_buckets_df = materialize(
        index_df.groupBy("segment", "value").count().filter(col("count") > crowded)
    )

    def split_hot_buckets(df: DataFrame, radius: int) -> DataFrame:
        sub_buckets = when(isnull("count"), array(lit(0).cast("long")))
        for segment, (bits, _) in enumerate(search_plan):
            other_bits = [bit for bit in range(BITS) if bit not in bits]
            sub_buckets = sub_buckets.when(
                col("segment") == segment,
                _hamming_ball(node.bitwiseAND(_mask(other_bits)), other_bits, radius),
            )
        joined_df = skew_aware_join(
            df, hot_buckets_df, ["segment", "value"], "left", BROADCAST_BYTES
        )
        return joined_df.select(
            "node", "segment", "value", explode(sub_buckets).alias("cell")
        )

    join_keys = ["segment", "value", "cell"]
    buckets_df = (
        split_hot_buckets(index_df, max_distance // 2)
        .groupBy(*join_keys)
        .agg(collect_list("node").alias("members"))
    )
    candidates_df = split_hot_buckets(probes_df, max_distance - max_distance // 2).join(
        buckets_df, join_keys
    )
    neighbours = F.filter(
        "members",
        lambda other: bit_count(other.bitwiseXOR(node)).between(1, max_distance),
    )
    return candidates_df.select("node", neighbours.alias("neighbours")).filter(
        F.size("neighbours") > 0
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    ship_package(docs.sparkSession)
    key = row_key(id_col, text_col)
    fingerprint = simhash_fingerprint(text_col, shingle_words)
    return materialize(docs.select(key.alias("key"), fingerprint.alias("node")))


def _cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, crowded: int
) -> DataFrame:
    """Return each distinct fingerprint with its smallest row key (``first``) and that of its component (``minimum``)."""
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("key").alias("first"))
    )
    return with_component_minimum(
        nodes_df,
        find_similar_fingerprints(nodes_df, max_distance, crowded=crowded),
        "first",
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowded: int = HOT_BUCKET_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Null and empty texts have a zero fingerprint and are clustered normally. Duplicate rows are preserved.
    Rows with a null ID are clustered too, but do not determine the component ID. Other columns are ignored.
    """
    fingerprints_df = _fingerprint_documents(docs, shingle_words, id_col, text_col)
    components_df = _cluster_fingerprints(
        fingerprints_df, max_distance, crowded
    ).select("node", col("minimum.id").alias("component_id"))
    joined_df = skew_aware_join(
        fingerprints_df, components_df, ["node"], broadcast_bytes=BROADCAST_BYTES
    )
    return joined_df.select(
        col("key.id").alias("doc_id"), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    crowded: int = HOT_BUCKET_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each ``simhash_components`` cluster, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    components_df = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words, id_col, text_col),
        max_distance,
        crowded,
    )
    canonical_keys_df = components_df.filter("first = minimum").select(
        col("first").alias(key_col)
    )
    deduplicated_df = docs.withColumn(
        key_col, row_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return deduplicated_df.join(canonical_keys_df, key_col, "left_semi").drop(key_col)
