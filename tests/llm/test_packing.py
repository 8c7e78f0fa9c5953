import math
import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowgauge.llm.packing import (
    best_fit_decreasing,
    fix_dominant_sets,
    pack_documents,
    pack_pieces,
)
from flowgauge.llm.queries import TOKENIZER_FILE, packed_pieces
from flowgauge.llm.tokens import TextEncoder
from tests.llm.support import generate_text, table
from tests.support import load_pandas


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_without_special_tokens(
    text: str | None, name: str = TOKENIZER_FILE
) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def fewest_bins(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    options = [
        (*rooms[:i], free - lengths[0], *rooms[i + 1 :])
        for i, free in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(option)))
        for option in options
        if min(option) >= 0
    )


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, set_sizes = random.Random(1), Counter()
    for _ in range(600):
        lengths = sorted(
            (rng.randint(rng.choice([2, 6]), rng.choice([14, 30])) for _ in range(9)),
            reverse=True,
        )
        fixed_runs, remaining_counts = fix_dominant_sets(
            np.bincount(lengths, minlength=31)
        )
        remaining_lengths = tuple(
            np.repeat(np.arange(31), remaining_counts)[::-1].tolist()
        )
        assert sum(run.sequences for run in fixed_runs) + fewest_bins(
            remaining_lengths, 30
        ) == fewest_bins(tuple(lengths), 30)
        set_sizes.update(sum(count for _, count in run.contents) for run in fixed_runs)
    assert set(set_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        lengths, free_capacities = rng.choices(rng.sample(range(1, 51), 8), k=120), []
        for length in sorted(lengths, reverse=True):
            if (
                best_fit := min(
                    (free for free in free_capacities if free >= length), default=50
                )
            ) < 50:
                free_capacities.remove(best_fit)
            free_capacities.append(best_fit - length)
        runs = best_fit_decreasing(np.bincount(lengths, minlength=51))
        assert sorted(run.free for run in runs for _ in range(run.sequences)) == sorted(
            free_capacities
        )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(1).integers(1, 10**9, 2049) * (np.arange(2049) > 0)
    fixed_runs, remaining_counts = fix_dominant_sets(counts)
    assert (
        sum(
            len(run.contents)
            for run in fixed_runs + best_fit_decreasing(remaining_counts)
        )
        < 50_000
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoding_matches_tokenizer_ids(name, by_word):
    encoder = TextEncoder(tokenizer(name).to_str())
    rng = random.Random(1)
    assert encoder.by_word == by_word
    fragments = [
        *"aBßÿª's 1.,#\n\t\x0b\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}ΣİéЖ😀中\0",
        "<|endoftext|>",
        "'re",
    ]
    fragments += ["  ", " Été", " word"] * 3
    for text in (
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)
    ):
        assert np.frombuffer(
            encoder.encode(text.encode()), "<u4"
        ).tolist() == encode_without_special_tokens(text, name)


def test_edge_case_rows_round_trip_through_packing(spark, many_tasks):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 9)),
        (4, generate_text(3, 30_000)),
        (5, "a " * 63),
        (6, "a " * 64),
    ]
    rows += [(3, generate_text(2, 5))] * 40
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        token_ids = [*encode_without_special_tokens(text), 0]
        expected.update(
            (doc_id, tuple(token_ids[start : start + 64]))
            for start in range(0, len(token_ids), 64)
        )
    for sequence in pack_documents(
        table(spark, rows), tokenizer_path(), capacity=64
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) <= 64
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(token_ids, sequence.offsets[1:])))
        )
    assert actual == expected
    assert pack_documents(table(spark, []), tokenizer_path()).collect() == []


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(spark, [(1, 9), (2, None), (3, 8)], "doc_id LONG, length LONG"),
            capacity=8,
        )


def test_job_packs_all_pieces_contiguously_and_near_optimally(spark, data_dir):
    pieces_pdf = packed_pieces(spark, data_dir).toPandas()
    expected = []
    for doc in load_pandas(data_dir, "documents").itertuples():
        token_ids = np.array([*encode_without_special_tokens(doc.text), 0], "<u4")
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                [
                    doc.doc_id,
                    piece_index,
                    2048 * piece_index,
                    len(piece),
                    zlib.crc32(piece),
                ]
            )
    assert sorted(pieces_pdf.iloc[:, :5].values.tolist()) == sorted(expected)
    for _, sequence in pieces_pdf.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length)
        assert sequence.length.sum() <= 2048
    assert (
        pieces_pdf.sequence_id.nunique()
        <= math.ceil(pieces_pdf.length.sum() / 2048) + 1
    )
