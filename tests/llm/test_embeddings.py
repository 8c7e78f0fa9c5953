import math
from collections import Counter

import numpy as np

from flowgauge.llm.embeddings import IndexSettings, embedding_components
from flowgauge.llm.quantizer import ProductQuantizer
from flowgauge.llm.queries import embedding_near_duplicates
from tests.llm.support import min_node_by_component, table
from tests.support import load_pandas

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosines(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return unit vectors with exactly the given cosine similarities to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_components(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    component_ids = min_node_by_component(
        range(len(labels)), zip(*np.nonzero(adjacency))
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(labels))
    ]


def run_embedding_components(
    spark, vectors: np.ndarray, labels: np.ndarray, settings: IndexSettings
) -> list[tuple]:
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return sorted(
        map(
            tuple,
            embedding_components(
                table(spark, rows, SCHEMA), settings=settings
            ).collect(),
        )
    )


def test_asymmetric_distances_are_within_quantization_error():
    vectors = normalize_vectors(np.random.default_rng(1).normal(size=(900, 30)))
    quantizer = ProductQuantizer.fit(vectors[:600], lists=4, subspaces=8)
    codes, errors = quantizer.encode(vectors, np.full(900, 2))
    exact = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    approximate = np.sqrt(
        quantizer.asymmetric_distances(codes, vectors[:50], 2).clip(0)
    )
    assert (np.abs(approximate - exact) <= errors[:, None] + 1e-3).all()
    assert errors.mean() < 0.5


def test_probing_all_lists_is_exact_when_dense_cluster_is_tiled(spark, many_tasks):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(200, 16)))
    cluster = rotate_to_cosines(originals[[0] * 200], rng.uniform(0.93, 1, 200), rng)
    near_threshold = rotate_to_cosines(
        originals[1:101], np.tile([0.92999, 0.93001], 50), rng
    )
    vectors = np.vstack(
        [originals, cluster, near_threshold, cluster[[0] * 50], 3 * originals[:20]]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    settings = IndexSettings(lists=4, sample_size=100, tile=64)
    assert run_embedding_components(
        spark, vectors, labels, settings
    ) == brute_force_components(vectors, labels)


def test_recall_just_above_threshold_with_default_probes(spark):
    rng = np.random.default_rng(3)
    originals = normalize_vectors(rng.normal(size=(2500, 64)))
    vectors = np.vstack(
        [originals, rotate_to_cosines(originals, np.full(2500, 0.931), rng)]
    ).astype(np.float32)
    actual = run_embedding_components(
        spark, vectors, np.zeros(5000, int), IndexSettings()
    )
    assert all(
        (degree, component_id) in ((1, vec_id % 2500), (0, vec_id))
        for vec_id, degree, component_id, _ in actual
    )
    assert sum(row[1] for row in actual) / 5000 >= 0.99


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [(14, [1.0, 2.0, 0.0], 1), (15, [1.0, 2.0], 2)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (None, [1e30, 2.1e30], 1),
        (21, [1e-30, 2e-30], 1),
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    rows += [(30, [1.0] * 5000, 1), (31, [1.0] * 4999 + [2.0], 1)]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert Counter(
        map(tuple, embedding_components(table(spark, rows, SCHEMA)).collect())
    ) == Counter(expected)
    assert embedding_components(table(spark, [], SCHEMA)).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    embeddings_pdf = load_pandas(data_dir, "embeddings").sort_values("vec_id")
    expected = brute_force_components(
        np.stack(embeddings_pdf.embedding), embeddings_pdf.label.to_numpy()
    )
    assert (
        sorted(map(tuple, embedding_near_duplicates(spark, data_dir).collect()))
        == expected
    )
