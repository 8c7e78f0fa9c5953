"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences produce every residue modulo a
period. Short word windows (anchors) are hashed only at positions in the cover, which guarantees
that two copies of a long passage share an anchor regardless of their relative offset. Only repeated
anchors are extended to full windows, and each window's document id is then compared with the
smallest id containing that window. Document pairs are never generated.

Both stages use the same hash shuffle. Each task first resolves duplicates within a chunk of text
(a map-side combine), so even a very frequent passage is sent for comparison only once per chunk.
If that could still overload a bucket, the bucket is salted and partially aggregated first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    concat_ws,
    expr,
    flatten,
    isnotnull,
    isnull,
    octet_length,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowgauge.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_indices_and_positions,
    is_run_start,
    chunk_by_weight,
)
from flowgauge.llm.columns import split_words
from flowgauge.session import ship_package

WINDOW = 13
# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
MIN_ANCHOR_WORDS = 6
TEXT_BYTES_PER_BUCKET = 8 << 20
TEXT_BYTES_PER_SALT = 64 << 30
_WORD_BATCH_SIZE = 500_000
# Two independent odd multipliers: one hash selects the bucket, the other identifies windows within it.
_BUCKET_MULTIPLIER = np.uint64(0x9E3779B185EBCA87)
_KEY_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


class _Occurrences(NamedTuple):
    """Hashed word windows with their document ids and start positions."""

    buckets: np.ndarray
    keys: np.ndarray
    docs: np.ndarray
    places: np.ndarray

    def take(self, indexer: np.ndarray) -> _Occurrences:
        return _Occurrences(*(column[indexer] for column in self))

    def grouped(self) -> tuple[_Occurrences, np.ndarray]:
        """Return the occurrences sorted by hash, and a mask marking the start of each group of equal windows."""
        ordered = self.take(
            np.argsort(self.keys + (self.buckets.astype(np.int64) << 32), kind="stable")
        )
        return ordered, is_run_start(ordered.keys, ordered.buckets)


def _flag_repeated_anchors(
    found: _Occurrences, opens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for locally repeated anchors and for anchors still to be compared with other chunks."""
    return ~(opens & np.roll(opens, -1)), opens


def _flag_duplicate_windows(
    found: _Occurrences, opens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for windows found locally in an earlier document and for those still to be compared with other chunks."""
    is_duplicate = (
        found.docs
        > np.minimum.reduceat(found.docs, np.flatnonzero(opens))[np.cumsum(opens) - 1]
    )
    return is_duplicate, ~is_duplicate


def _window_hashes(
    words: np.ndarray, starts: np.ndarray, length: int, multiplier: np.uint64
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes += words.view(np.uint64)[offset:][starts]
        hashes *= multiplier
        hashes ^= hashes >> 29
    return hashes


@dataclass(frozen=True)
class _WindowExtractor:
    window: int
    period: int
    buckets: int
    salts: int

    def _hashed(
        self, words: np.ndarray, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets = _window_hashes(words, starts, length, _BUCKET_MULTIPLIER) % np.uint64(
            self.buckets
        )
        return buckets.astype(np.int32), _window_hashes(
            words, starts, length, _KEY_MULTIPLIER
        ).view(np.int64)

    def anchors(self, chunk: pa.RecordBatch) -> _Occurrences:
        """Extract hashed anchors. A 32-bit key is enough, as a collision only adds a few windows to the second stage."""
        words, lengths = flatten_lists(chunk["words"])
        rows, positions = list_indices_and_positions(lengths)
        length = self.window - self.period + 1
        starts = np.flatnonzero(
            np.isin(positions % self.period, DIFFERENCE_COVERS[self.period])
            & (positions + length <= lengths[rows])
        )
        buckets, keys = self._hashed(words, starts, length)
        doc_ids = chunk["doc_id"].to_numpy()[rows[starts]]
        return _Occurrences(
            buckets, keys.astype(np.int32), doc_ids, positions[starts].astype(np.int32)
        )

    def extensions(self, chunk: pa.RecordBatch) -> _Occurrences:
        """Extract the full windows around repeated anchors. Positions store the text's ``variant`` in their upper 32 bits."""
        words, lengths = flatten_lists(chunk["words"])
        (firsts, counts), lasts = (
            flatten_lists(chunk["firsts"]),
            flatten_lists(chunk["lasts"])[0],
        )
        range_rows = list_indices_and_positions(counts)[0]
        firsts = (firsts - self.period + 1).clip(0)
        lasts = np.minimum(lasts, lengths[range_rows] - self.window)
        range_indices, offsets = list_indices_and_positions(
            (lasts - firsts + 1).clip(0)
        )
        rows = range_rows[range_indices]
        positions = firsts[range_indices] + offsets
        doc_ids, variants = (
            chunk[name].to_numpy()[rows] for name in ("doc_id", "variant")
        )
        starts = (np.cumsum(lengths) - lengths)[rows] + positions
        return _Occurrences(
            *self._hashed(words, starts, self.window),
            doc_ids,
            variants << 32 | positions,
        )


def _group_by_bucket(found: _Occurrences, settled: bool) -> pa.RecordBatch:
    """Pack occurrences into one row of arrays per bucket, sorted by document to improve shuffle compression."""
    found = found.take(np.lexsort((found.places, found.docs, found.buckets)))
    starts = np.flatnonzero(is_run_start(found.buckets))
    keys, doc_ids, positions = (to_list_array(column, starts) for column in found[1:])
    keys = pa.nulls(len(starts), keys.type) if settled else keys
    return pa.record_batch(
        {
            "bucket": found.buckets[starts],
            "keys": keys,
            "docs": doc_ids,
            "places": positions,
        }
    )


def _bucket_by_document(matches: _Occurrences, buckets: int) -> pa.RecordBatch:
    hashed_ids = matches.docs.view(np.uint64) * _BUCKET_MULTIPLIER >> 32
    return _group_by_bucket(
        matches._replace(buckets=(hashed_ids % buckets).astype(np.int32)), settled=True
    )


def _find_matches(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], _Occurrences],
    flag_matches: Callable[[_Occurrences, np.ndarray], tuple[np.ndarray, np.ndarray]],
    extractor: _WindowExtractor,
    element_type: str,
) -> DataFrame:
    """Return the ``docs`` and ``places`` flagged by ``flag_matches`` across the whole corpus, bucketed by document."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_by_weight(
                batch["words"].value_lengths().to_numpy(), _WORD_BATCH_SIZE
            ):
                occurrences, is_group_start = extract(batch[rows]).grouped()
                matched, unresolved = flag_matches(occurrences, is_group_start)
                yield _group_by_bucket(occurrences.take(unresolved), settled=False)
                yield _bucket_by_document(occurrences.take(matched), extractor.buckets)

    def reduce_bucket(bucket: pa.Table, is_final: bool) -> pa.Table:
        resolved, unresolved = bucket.filter(bucket["keys"].is_null()), bucket.filter(
            bucket["keys"].is_valid()
        )
        keys, doc_ids, positions = (
            flatten_lists(unresolved[name])[0] for name in ("keys", "docs", "places")
        )
        occurrences, is_group_start = _Occurrences(
            bucket["bucket"].to_numpy()[:1].repeat(len(keys)), keys, doc_ids, positions
        ).grouped()
        matched, unresolved = flag_matches(occurrences, is_group_start)
        batches = [_bucket_by_document(occurrences.take(matched), extractor.buckets)]
        if not is_final:
            batches.append(
                _group_by_bucket(occurrences.take(unresolved), settled=False)
            )
        return pa.Table.from_batches(
            batches + resolved.cast(batches[0].schema).to_batches()
        )

    # Sort deterministically so that a retried task builds the same chunks and emits the same rows.
    ordered = texts.sortWithinPartitions("doc_id", "variant")
    hashed = ordered.withColumn(
        "words", transform(split_words("text"), lambda word: xxhash64(word))
    ).drop("text")
    schema = f"bucket INT, keys ARRAY<{element_type}>, docs ARRAY<LONG>, places ARRAY<{element_type}>"
    partial_results = hashed.mapInArrow(map_partition, schema)
    if extractor.salts > 1:
        salted_groups = partial_results.withColumn(
            "salt", spark_partition_id() % extractor.salts
        ).groupBy("bucket", "salt")
        partial_results = salted_groups.applyInArrow(
            lambda group: reduce_bucket(group.drop_columns("salt"), is_final=False),
            schema,
        )
    return (
        partial_results.groupBy("bucket")
        .applyInArrow(lambda bucket: reduce_bucket(bucket, is_final=True), schema)
        .drop("keys")
    )


def _merge_match_ranges(matches: DataFrame, gap: int) -> DataFrame:
    """Merge each document's match positions at most ``gap`` apart into inclusive ranges (``firsts``, ``lasts``)."""

    def merge_ranges(bucket: pa.Table) -> pa.Table:
        doc_ids, positions = (
            flatten_lists(bucket[name])[0] for name in ("docs", "places")
        )
        order = np.lexsort((positions, doc_ids))
        doc_ids = doc_ids[order]
        positions = positions[order]
        is_range_start = is_run_start(doc_ids) | (np.diff(positions, prepend=0) > gap)
        starts = np.flatnonzero(is_run_start(doc_ids[is_range_start]))
        firsts = to_list_array(positions[is_range_start], starts)
        lasts = to_list_array(positions[np.roll(is_range_start, -1)], starts)
        return pa.table(
            {
                "doc_id": doc_ids[is_range_start][starts],
                "firsts": firsts,
                "lasts": lasts,
            }
        )

    array_type = matches.schema["places"].dataType.simpleString()
    return matches.groupBy("bucket").applyInArrow(
        merge_ranges, f"doc_id LONG, firsts {array_type}, lasts {array_type}"
    )


def _remove_spans(words: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], size(words))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("first"), (end - 1).alias("last")),
    )
    non_empty_gaps = F.filter(gaps, lambda gap: gap["first"] <= gap["last"])
    retained_positions = flatten(
        transform(non_empty_gaps, lambda gap: sequence(gap["first"], gap["last"]))
    )
    return when(size(spans) == 0, words).otherwise(
        transform(retained_positions, lambda i: words[i])
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller integer id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (word positions, end exclusive)
    and ``text`` (the remaining words joined by spaces) for each row. Windows are matched against the
    original input using a 64-bit hash, within bounded-size buckets assigned by a second hash.

    A null or empty text has no words. Rows with the same id, identical or not, are not deduplicated
    against each other. Rows with a null id cannot be ordered, so they have no words removed and
    cause no removals from other rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    ship_package(spark)
    text_hash = xxhash64(text_col).bitwiseAND(0x7FFFFFFF).alias("variant")
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text"), text_hash
    )
    texts_with_id = texts.filter(isnotnull("doc_id"))

    text_bytes = texts_with_id.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or window - period + 1 >= MIN_ANCHOR_WORDS
    )
    num_buckets = max(min_buckets, text_bytes // TEXT_BYTES_PER_BUCKET)
    num_salts = text_bytes // TEXT_BYTES_PER_SALT + 1
    extractor = _WindowExtractor(window, period, num_buckets, num_salts)

    anchor_ranges = _merge_match_ranges(
        _find_matches(
            texts_with_id, extractor.anchors, _flag_repeated_anchors, extractor, "INT"
        ),
        period,
    )
    candidates = texts_with_id.join(anchor_ranges, "doc_id")
    duplicate_ranges = _merge_match_ranges(
        _find_matches(
            candidates, extractor.extensions, _flag_duplicate_windows, extractor, "LONG"
        ),
        window,
    )
    # Keep this join as the union's second branch so that it reuses the text shuffle from the join above.
    annotated = texts.filter(isnull("doc_id")).unionByName(
        texts_with_id.join(duplicate_ranges, "doc_id", "left"), True
    )

    variant_ranges_sql = (
        "filter(arrays_zip(firsts, lasts), run -> shiftright(run.firsts, 32) = variant)"
    )
    span_sql = f"named_struct('start', int(run.firsts % {1 << 32}), 'end', int(run.lasts % {1 << 32}) + {window})"
    spans = expr(
        f"coalesce(transform({variant_ranges_sql}, run -> {span_sql}), array()) AS removed_spans"
    )
    tokenized = annotated.select("doc_id", split_words("text").alias("words"), spans)
    return tokenized.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        "removed_spans",
        concat_ws(" ", _remove_spans(col("words"), col("removed_spans"))).alias("text"),
    )
