"""The insults and their obfuscated spellings in this module are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from flowgauge.llm.queries import toxicity_scores
from flowgauge.llm.string_kernel import DEGREE, GAP_DECAY, LandmarkKernel
from flowgauge.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tests.llm.support import generate_text, table
from tests.support import load_pandas

INSULTS = ("idiot", "moron", "worthless")
LABEL_SCHEMA = "doc_id LONG, toxic INT"


def generate_text_with_words(seed: int, words: list[str], length: int = 40) -> str:
    tokens = generate_text(seed, length).split()
    rng = random.Random(seed)
    for word in words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            doc_id,
            generate_text_with_words(doc_id, [INSULTS[doc_id % 3]] * (doc_id % 4 == 0)),
        )
        for doc_id in range(400)
    ]
    docs += [(400, None), (401, ""), (None, "idiot"), docs[0], docs[1]]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        table(spark, docs),
        table(spark, labels, LABEL_SCHEMA),
        TrainingConfig(texts_per_class=200),
    )


def test_kernel_matches_brute_force_subsequence_sum():
    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i] + padded[j] + padded[k]] += GAP_DECAY ** (k - i - 2)
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[key]
            for key, weight in extract_features(left).items()
        )

    words = ["idiot", "idxiot", "a", "banana", "é😀é"]
    landmarks = ["idiot", "ananas", "é😀", "a"]
    cosines = [
        [dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)) for b in landmarks] for a in words
    ]
    assert LandmarkKernel(landmarks)(words) == pytest.approx(
        np.array(cosines) ** DEGREE, abs=1e-5
    )


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated = [
        "IDIOT",
        "i.d.i.o.t",
        "i d i o t",
        "mo-ron",
        "idiiot",
        "mooron",
        "worthxless",
        "wor7thless",
        "moronn",
    ]
    rows = [
        (doc_id, generate_text_with_words(1000 + doc_id, [word]))
        for doc_id, word in enumerate(obfuscated)
    ]
    rows += [(doc_id, generate_text(1000 + doc_id, 300)) for doc_id in range(100, 200)]
    flagged = score_toxicity(table(spark, rows), model).where("predicted = 1").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(len(obfuscated)))


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(1, 200_000)} {'x' * 100_000}"
    rows = [
        (1, None),
        (2, ""),
        (None, "you moron"),
        (3, "?!"),
        (3, "?!"),
        (4, long_text),
        (5, f"{long_text} idiot"),
    ]
    actual = score_toxicity(table(spark, rows), model).collect()
    expected = Counter((doc_id, int(doc_id in (None, 5))) for doc_id, _ in rows)
    assert Counter((row.doc_id, row.predicted) for row in actual) == expected
    assert all(0 <= row.score <= 1 for row in actual)
    assert len({row.score for row in actual if row.doc_id in (1, 2, 3)}) == 1
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, 1), (2, 0)], 0.5)]
)
def test_score_equals_class_prior_without_training_signal(spark, labels, score):
    docs_df = table(spark, [(1, "same words"), (2, "same words")])
    scores_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    )
    assert [row.score for row in scores_df.collect()] == [score, score]


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, data_dir):
    """Only the largest sample has enough toxic texts in each language for training."""
    largest_data_dir = str(Path(data_dir).with_name("sf0.1"))
    scored = (
        toxicity_scores(spark, largest_data_dir)
        .toPandas()
        .merge(load_pandas(largest_data_dir, "labels"))
    )
    held_out = scored[scored.held_out]
    assert 0.15 < len(held_out) / len(scored) < 0.35
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.85
