import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from flowgauge.llm.queries import simhash_near_duplicates
from flowgauge.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    simhash_components,
)
from tests.llm.support import (
    assert_extra_columns_intact,
    generate_text,
    min_node_by_component,
    table,
)
from tests.support import load_pandas


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints: dict, max_distance: int) -> set[tuple]:
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    }


@pytest.mark.parametrize(
    ("distance", "segments", "crowded"),
    [(2, None, 2048), (2, None, 3), (3, 3, 5), (5, None, 99)],
)
def test_index_finds_all_similar_pairs_including_in_skewed_buckets(
    spark, distance, segments, crowded
):
    rng, nodes = random.Random(distance), set()
    for base_fingerprint in [0, 2**64 - 1, rng.getrandbits(64)] * 70:
        fingerprint = base_fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 4))
        )
        nodes.add(fingerprint - (fingerprint >> 63 << 64))
    edges_df = find_similar_fingerprints(
        table(spark, [(node,) for node in nodes], "node LONG"),
        distance,
        segments,
        crowded,
    )
    pairs = {
        tuple(sorted((row.node, neighbour)))
        for row in edges_df.collect()
        for neighbour in row.neighbours
    }
    assert pairs == find_pairs_within_distance({node: node for node in nodes}, distance)


def test_job_matches_brute_force(spark, data_dir):
    docs_pdf = load_pandas(data_dir, "documents")
    fingerprints = dict(zip(docs_pdf.doc_id, map(plain_fingerprint, docs_pdf.text)))
    component_ids = min_node_by_component(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    assert len(set(component_ids.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, simhash_near_duplicates(spark, data_dir).collect()))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (5, None),
        (3, ""),
        (4, "\t\n"),
        (6, "One É"),
        (7, "one\x0bÉ"),
        (8, "one é"),
        (9, long_text),
    ]
    rows += [
        (10, f"{long_text} more"),
        (11, generate_text(2)),
        (11, generate_text(2)),
        (None, generate_text(2)),
        (None, generate_text(3)),
    ]
    docs_df = table(spark, rows)
    actual = Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in simhash_components(docs_df).collect()
    )
    expected_component_ids = [3, 3, 3, 6, 6, 8, 9, 9, 11, 11, 11, None]
    assert actual == Counter(
        (doc_id, plain_fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(rows, expected_component_ids)
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 6, 8, 9, 11, None]
    )
    assert_extra_columns_intact(deduplicated_df, docs_df)


def test_handles_empty_input(spark):
    assert simhash_components(table(spark, [])).collect() == []
