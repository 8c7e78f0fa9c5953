"""Toxicity scoring with a sentence-level string-kernel SVM.

Labels may apply to sentences or whole documents, so training uses multiple-instance learning: every
sentence of a clean text is clean, and a toxic text has at least one toxic sentence. It alternates
between selecting each sampled text's top-scoring candidate sentences in Spark and fitting the SVM
on them. Each toxic sentence is augmented with a positive example that has a character inserted and
a negative example that has its high-scoring words removed. A text's score is a calibrated function
of its highest sentence margins.
"""

from __future__ import annotations

import random
import string
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    xxhash64,
)

from flowgauge.llm.arrays import list_indices_and_positions, chunk_by_weight
from flowgauge.llm.columns import null_to_empty, split_words
from flowgauge.llm.string_kernel import Sentence, SentenceSVM
from flowgauge.session import materialize, ship_package

THRESHOLD = 0.3
# Words and sentences longer than these limits are split.
WORD_CHARACTERS, SENTENCE_WORDS = 20, 16
_CLEANING_RULES = (
    (r"[.!?](?=\s)|[。！？]", "\n"),
    (r"[^a-z \n\p{L}\p{N}\p{M}\s\p{Z}]++", ""),
    (r" (?<=(?<!\S)\S )(?=\S(?!\S))", ""),
    (rf"\S{{{WORD_CHARACTERS}}}", "$0 "),
)
_STEM_CHARACTERS = 5
_CANDIDATES_PER_TEXT = 3
_WITNESS_QUANTILES = (0.5, 0.95)
_MAX_CANDIDATE_WORDS = 20_000
_WORD_CACHE_SIZE = 600_000
_BATCH_BYTES = 4 << 20

WordScorer = Callable[[Sequence[str]], Sequence[float]]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Up to ``texts_per_class`` texts are sampled by hash from each class."""

    texts_per_class: int = 2500
    landmarks: int = 256
    cost: float = 1.0
    passes: int = 2
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. If ``machine`` is None, every text scores ``prior``."""

    prior: float
    machine: SentenceSVM | None = None
    calibration: np.ndarray | None = None


def _normalize_text(text: Column | str) -> Column:
    """Lowercase the text, put one sentence per line, and strip the punctuation and spacing in "i.d.i.o.t" or "i d i o t"."""
    cleaned = F.lower(null_to_empty(text))
    for pattern, replacement in _CLEANING_RULES:
        cleaned = regexp_replace(cleaned, pattern, replacement)
    return cleaned


class _ScoredSentences:
    """Sentences and their margins for a batch of normalized texts. A text with no words has one empty sentence."""

    def __init__(self, texts: pa.Array, scorer: WordScorer, bias: float) -> None:
        lines = pc.split_pattern(texts, "\n")
        words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(lines.flatten()))
        line_indices, positions = list_indices_and_positions(
            words.value_lengths().to_numpy()
        )
        self.words, self.bias = words.flatten(), bias
        self.starts = np.flatnonzero(positions % SENTENCE_WORDS == 0)
        self.owners = list_indices_and_positions(lines.value_lengths().to_numpy())[0][
            line_indices[self.starts]
        ]
        self.firsts = np.searchsorted(self.owners, np.arange(len(texts)))
        encoded = self.words.dictionary_encode()
        scores = np.asarray(
            scorer(encoded.dictionary.to_numpy(zero_copy_only=False).tolist()),
            np.float64,
        )
        self.margins = bias + np.add.reduceat(
            scores[encoded.indices.to_numpy()], self.starts
        )

    def evidence(self) -> np.ndarray:
        """Return calibration features per text: an intercept term, the maximum margin and the mean candidate margin.

        Missing candidates count as empty sentences.
        """
        candidates = self._suspects()
        means = (
            self.bias
            + np.bincount(self.owners[candidates], self.margins[candidates] - self.bias)
            / _CANDIDATES_PER_TEXT
        )
        return np.column_stack(
            [np.ones(len(means)), np.maximum.reduceat(self.margins, self.firsts), means]
        )

    def suspects(self) -> list[list[list[str]]]:
        """Return each text's top candidate sentences in descending order of margin."""
        candidates = [[] for _ in self.firsts]
        ends = np.append(self.starts[1:], len(self.words))
        for i in self._suspects():
            candidates[self.owners[i]].append(
                self.words[self.starts[i] : ends[i]].to_pylist()
            )
        return candidates

    def _suspects(self) -> np.ndarray:
        ranks = np.arange(len(self.owners)) - self.firsts[self.owners]
        return np.lexsort((-self.margins, self.owners))[ranks < _CANDIDATES_PER_TEXT]


def _score_batches(
    batches: Iterator[pa.RecordBatch], scorer: WordScorer, bias: float
) -> Iterator[tuple[pa.RecordBatch, _ScoredSentences]]:
    score_cache: dict[str, float] = {}

    def score_with_cache(words: Sequence[str]) -> list[float]:
        if len(score_cache) > _WORD_CACHE_SIZE:
            score_cache.clear()
        cache_misses = list(filterfalse(score_cache.__contains__, words))
        score_cache.update(zip(cache_misses, map(float, scorer(cache_misses))))
        return list(map(score_cache.__getitem__, words))

    for batch in batches:
        for rows in chunk_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            yield batch[rows], _ScoredSentences(
                batch["text"][rows], score_with_cache, bias
            )


def _collect_candidates(
    sample: DataFrame, scorer: WordScorer, bias: float = 0.0
) -> tuple[np.ndarray, list, np.ndarray]:
    """Collect each sampled text's label, candidate sentences and calibration features to the driver.

    The order is deterministic, and the amount of data collected per text is bounded.
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sentences in _score_batches(batches, scorer, bias):
            with_candidates = batch.drop_columns("text").append_column(
                "suspects", pa.array(list(sentences.suspects()))
            )
            yield with_candidates.append_column(
                "evidence", pa.array(sentences.evidence().tolist())
            )

    schema = "draw LONG, toxic BOOLEAN, suspects ARRAY<ARRAY<STRING>>, evidence ARRAY<DOUBLE>"
    collected = (
        sample.select("draw", "toxic", "text")
        .mapInArrow(extract_candidates, schema)
        .toArrow()
        .sort_by("draw")
    )
    candidates = [
        [tuple(map(sys.intern, words)) for words in sentences.as_py()]
        for sentences in collected["suspects"]
    ]
    return (
        collected["toxic"].to_numpy(),
        candidates,
        np.array(collected["evidence"].to_pylist()),
    )


def _compute_word_associations(
    sample: DataFrame, num_toxic: int, num_clean: int
) -> dict[str, float]:
    """Score the words and stems most associated with toxic texts. Used only to select initial candidates and landmarks."""
    stems = regexp_extract_all("text", lit(rf"(\S{{{_STEM_CHARACTERS}}})\S*"), 1)
    terms = sample.select(
        "toxic", explode(array_union(split_words("text"), stems)).alias("word")
    )
    counts = terms.groupBy("word").agg(
        expr("count_if(toxic) AS toxic"), expr("count_if(NOT toxic) AS clean")
    )
    strength = expr(
        f"sqrt(toxic) * ln(toxic / {num_toxic} / ((clean + 1) / {num_clean}))"
    )
    ranked = (
        counts.select("word", strength.alias("strength"))
        .filter("strength > 0")
        .orderBy(desc("strength"), "word")
    )
    return dict(ranked.limit(_MAX_CANDIDATE_WORDS).collect())


def _obfuscate_sentence(
    sentence: Sentence, scores: Mapping[str, float], rng: random.Random
) -> Sentence:
    """Obfuscate the highest-scoring word by duplicating a character or inserting a random one."""
    top_word = max(sentence, key=scores.get)
    position = rng.randrange(len(top_word) + 1)
    inserted = rng.choice(
        [
            top_word[position : position + 1],
            rng.choice(string.ascii_lowercase + string.digits),
        ]
    )
    return tuple(
        (
            top_word[:position] + inserted + top_word[position:]
            if word == top_word
            else word
        )
        for word in sentence
    )


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features * weights).sum(axis=1)))


def _fit_platt_scaling(
    features: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Fit Platt scaling with smoothed targets, reweighting the classes to match the prior before sampling."""
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    sample_weights = len(is_toxic) * np.where(
        is_toxic, prior / num_toxic, (1 - prior) / num_clean
    )
    weights = np.zeros(features.shape[1])
    penalty = np.diag([1e-3, 1, 1])
    for _ in range(50):
        probabilities = _predict_probabilities(features, weights)
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features + penalty
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (targets - probabilities))
            - penalty @ weights,
        )
        weights += step / max(1, np.abs(step).max())
    return weights


def _select_witnesses(
    is_toxic: np.ndarray, candidates: list[list[Sentence]], scores: Mapping[str, float]
) -> dict[Sentence, Sentence]:
    """Select positive instances (witnesses) from toxic texts, mapping each to a copy without its high-scoring words.

    Thresholds are quantiles of the clean texts' maximum word scores. A text's top-scoring sentence
    has a lower threshold than its other sentences.
    """
    max_scores = [
        [max(map(scores.get, sentence)) for sentence in sentences]
        for sentences in candidates
    ]
    lower, upper = np.quantile(
        [max(max_scores[i]) for i in np.flatnonzero(~is_toxic)], _WITNESS_QUANTILES
    )
    return {
        sentence: tuple(
            word
            for word in sentence
            if scores[word] < max_score and scores[word] <= upper
        )
        or ("",)
        for i in np.flatnonzero(is_toxic)
        for sentence, max_score in zip(candidates[i], max_scores[i])
        if max_score == max(max_scores[i]) >= lower
        or (max_score > upper and 4 * max_score >= max(max_scores[i]))
    }


def _fit(
    sample: DataFrame,
    associations: dict[str, float],
    prior: float,
    config: TrainingConfig,
) -> ToxicityModel:
    def score_association(word: str) -> float:
        return sum(
            associations.get(term, 0.0) ** 2 for term in {word, word[:_STEM_CHARACTERS]}
        )

    scorer = lambda words: list(map(score_association, words))
    rng = random.Random(config.seed)
    negatives = {}
    is_toxic, candidates, features = _collect_candidates(sample, scorer)

    for _ in range(config.passes):
        negatives |= {
            sentence: None
            for i in np.flatnonzero(~is_toxic)
            for sentence in candidates[i]
        }
        vocabulary = sorted(set(chain(*negatives, *chain(*candidates))))
        scores = dict(zip(vocabulary, scorer(vocabulary)))
        witnesses = _select_witnesses(is_toxic, candidates, scores)
        positives = [
            *witnesses,
            *(_obfuscate_sentence(sentence, scores, rng) for sentence in witnesses),
        ]
        top_word_counts = Counter(
            max(sentence, key=scores.get) for sentence in witnesses
        )
        toxic_words = [
            word
            for word, _ in top_word_counts.most_common(
                max(1, config.landmarks * 2 // 3)
            )
            if word
        ]
        hard_negative_words = sorted(
            set(chain(*negatives)) - {"", *toxic_words},
            key=lambda word: (-scores[word], word),
        )
        landmarks = (toxic_words + hard_negative_words)[: config.landmarks]
        svm = SentenceSVM.fit(
            positives, [*negatives, *witnesses.values()], landmarks, config.cost
        )
        scorer = svm.word_scores
        is_toxic, candidates, features = _collect_candidates(sample, scorer, svm.bias)
    return ToxicityModel(prior, svm, _fit_platt_scaling(features, is_toxic, prior))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the labeled texts, treating any nonzero label as toxic.

    Null ids and labels are ignored. Duplicate ids are reduced to their maximum label and a single
    text. If either class is missing or no word is associated with toxic texts, the model scores every
    text with the fraction of toxic labels, or zero if there are none. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    valid_labels = labels.select(
        col(id_col).alias("id"), (col(label_col).cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(
        doc_labels.withColumn("draw", xxhash64("id", lit(config.seed)))
    )
    prior = doc_labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0

    ordered_labels = doc_labels.orderBy("draw")
    toxic, clean = (
        ordered_labels.filter(condition).limit(config.texts_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_docs = (
        docs.select(id_col, text_col)
        .toDF("id", "text")
        .join(broadcast(toxic.union(clean)), "id")
    )
    sample = materialize(
        sampled_docs.groupBy("draw", "toxic").agg(
            _normalize_text(F.max("text")).alias("text")
        )
    )
    num_toxic, num_clean = sample.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    associations = (
        _compute_word_associations(sample, num_toxic, num_clean)
        if num_toxic and num_clean
        else {}
    )
    return (
        _fit(sample, associations, prior, config)
        if associations
        else ToxicityModel(prior)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``).

    The score depends only on the row's full text. Null texts are scored as empty strings. Ids may be
    null or duplicated. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sentences in _score_batches(
            batches, model.machine.word_scores, model.machine.bias
        ):
            scores = _predict_probabilities(sentences.evidence(), model.calibration)
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    texts = docs.select(
        col(id_col).alias("doc_id"), _normalize_text(text_col).alias("text")
    )
    scored = texts.select("doc_id", lit(model.prior).alias("score"))
    if model.machine:
        scored = texts.mapInArrow(score_partition, scored.schema.toNullable())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
