import random
import re
from collections import Counter

import pytest

from flowgauge.llm import expected_sql, substrings
from flowgauge.llm.queries import repeated_passages
from flowgauge.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import generate_words, get_executed_plan, generate_text, table
from tests.support import assert_matches_sql, collect_by_key


def brute_force_deduplicate(rows: list[tuple], window: int) -> Counter:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    results = Counter()
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        ).decode()
        results[doc_id, len(words), len(removed_indices), deduplicated_text] += 1
    return results


def run_passage_deduplication(spark, rows: list[tuple], window: int = 13) -> Counter:
    return Counter(
        map(
            tuple,
            remove_repeated_passages(table(spark, rows), window)
            .drop("removed_spans")
            .collect(),
        )
    )


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_full_window_at_every_offset_and_ignores_shorter_passages(
    spark, many_tasks
):
    rng = random.Random(1)
    rows = []
    expected_spans = {}
    for length in (12, 13):
        for first_offset in range(7):
            for second_offset in range(7):
                passage = generate_words(rng, length)
                for offset in (first_offset, second_offset):
                    rows.append(
                        (len(rows), " ".join([f"x{len(rows)}"] * offset + passage))
                    )
                expected_spans |= {
                    len(rows) - 2: [],
                    len(rows)
                    - 1: [(second_offset, second_offset + 13)] * (length == 13),
                }
    actual = collect_by_key(remove_repeated_passages(table(spark, rows)), "doc_id")
    assert {
        doc_id: list(map(tuple, row.removed_spans)) for doc_id, row in actual.items()
    } == expected_spans


@pytest.mark.parametrize(
    ("window", "bytes_per_salt"), [(2, 2**30), (13, 2**30), (13, 60_000), (50, 2**30)]
)
def test_overlapping_texts_match_brute_force(
    spark, many_tasks, monkeypatch, window, bytes_per_salt
):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_SALT", bytes_per_salt)
    rng, rows = random.Random(window), []
    source_words = generate_words(rng, 2000) + ["la"] * 200
    for doc_id in rng.sample(range(-(2**62), 2**62, 2**50), 90):
        passages = [
            source_words[start : start + rng.randint(0, 90)]
            for start in rng.sample(range(len(source_words)), 3)
        ]
        rows.append(
            (doc_id, " ".join(word for passage in passages for word in passage))
        )
    assert run_passage_deduplication(spark, rows, window) == brute_force_deduplicate(
        rows, window
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (4, generate_text(1).upper()),
        (7, long_text),
    ]
    rows += [
        (5, f"{generate_text(2)} {generate_text(2)}"),
        (6, f"é\xa0x\t{generate_text(1)}\r\nend"),
        (6, generate_text(7)),
        (8, f"new {long_text}"),
    ]
    assert run_passage_deduplication(spark, rows) == brute_force_deduplicate(rows, 13)
    assert run_passage_deduplication(spark, []) == Counter()
    assert run_passage_deduplication(spark, [(1, None)]) == {(1, 0, 0, ""): 1}


def test_texts_are_shuffled_only_once(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = remove_repeated_passages(
        session.read.parquet(f"{data_dir}/documents.parquet")
    )
    result_df.collect()
    assert re.search(
        r"ReusedExchange \[doc_id#\w+, text#", get_executed_plan(result_df)
    )


def test_repeated_passages_matches_sql(spark, larger_data_dir):
    assert_matches_sql(
        repeated_passages(spark, larger_data_dir),
        expected_sql.REPEATED_PASSAGES,
        larger_data_dir,
    )
