"""Compare the generic operators with brute-force results on data skewed toward one hot key."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, desc

from flowgauge.modeling.splits import split_sizes
from flowgauge.operators.joins import skew_aware_join
from flowgauge.operators.metrics import approximate_auc, outcomes_with_auc
from flowgauge.operators.ordering import (
    with_cumulative_weight,
    quantile,
    compute_cumulative_counts,
)
from flowgauge.operators.strata import stratify
from tests.support import assert_same_rows, collect_by_key, hours_after_start

pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_skewed_keys(count: int) -> list[str | None]:
    return random.Random(1).choices(["a", "hot", "z", None], [1, 12, 1, 5], k=count) + [
        "lone"
    ]


def test_cumulative_weight_handles_groups_spanning_partitions(spark):
    rows = [
        (key, i * 7919 % 1000, i % 3) for i, key in enumerate(generate_skewed_keys(600))
    ]
    df = spark.createDataFrame(rows, "key STRING, value INT, amount INT")
    expected = [
        (
            *row,
            sum(a for k, v, a in rows if k == row[0] and v > row[1]),
            sum(a for k, _, a in rows if k == row[0]),
        )
        for row in rows
    ]
    assert_same_rows(
        with_cumulative_weight(df, ["key"], [desc("value")], "amount").collect(),
        expected,
    )


def test_quantiles_match_numpy_with_ties_and_single_row_group(spark):
    rng = random.Random(2)
    rows = [
        (key, rng.choice([0.0, 0.0, rng.gauss(0, 50)]))
        for key in generate_skewed_keys(900)
    ]
    ranked_df = compute_cumulative_counts(
        spark.createDataFrame(rows, "key STRING, value DOUBLE"), ["key"], "value"
    )
    deciles_df = ranked_df.groupBy("key").agg(
        array(*(quantile("value", step, 10) for step in range(11)))
    )
    for key, actual in deciles_df.collect():
        assert actual == pytest.approx(
            np.quantile([v for k, v in rows if k == key], np.linspace(0, 1, 11))
        )


def pairwise_auc(rows):
    finite = [
        (label, score)
        for _, label, _, score in rows
        if score is not None and np.isfinite(score)
    ]
    positives, negatives = (
        np.array([score for label, score in finite if label == target])
        for target in (1, 0)
    )
    return (
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        if len(positives) and len(negatives)
        else None
    )


@pytest.fixture(scope="module")
def scored_rows():
    rng = random.Random(3)
    cases = {
        "hot": (9000, lambda label: rng.gauss(label, 1)),
        "crowded": (3000, lambda label: 0.5 + rng.gauss(label, 2) * 1e-12),
        "coarse": (700, lambda label: float(round(rng.gauss(label, 1)))),
        "all tied": (40, lambda label: 0.5),
        "odd": (
            60,
            lambda label: rng.choice([None, np.nan, np.inf, -0.0, 0.0, label / 2]),
        ),
        "tiny": (7, lambda label: rng.random()),
    }
    rows = [
        (key, n % 2, n % 3 % 2, score_fn(n % 2))
        for key, (count, score_fn) in cases.items()
        for n in range(count)
    ]
    return [
        *rows,
        ("one class", 1, 1, 0.9),
        ("no scores", 0, 0, None),
        ("no scores", 1, 0, None),
    ]


def test_exact_auc_matches_pairwise_auc(spark, scored_rows):
    df = spark.createDataFrame(
        scored_rows, "key STRING, label INT, prediction INT, score DOUBLE"
    )
    for key, actual in collect_by_key(outcomes_with_auc(df, ["key"]), "key").items():
        group_rows = [row for row in scored_rows if row[0] == key]
        counts = Counter(row[1:3] for row in group_rows)
        assert actual["roc_auc"] == pytest.approx(pairwise_auc(group_rows), abs=1e-12)
        assert (actual.tn, actual.fp, actual.fn, actual.tp) == (
            counts[0, 0],
            counts[0, 1],
            counts[1, 0],
            counts[1, 1],
        )


def test_approximate_auc_is_within_error_bound(spark, scored_rows):
    df = spark.createDataFrame(
        scored_rows, "key STRING, label INT, prediction INT, score DOUBLE"
    )
    estimates = collect_by_key(approximate_auc(df, ["key"]), "key")
    assert "no scores" not in estimates
    assert (estimates["hot"].positives, estimates["hot"].negatives) == (4500, 4500)
    for key, actual in estimates.items():
        assert actual["roc_auc"] == pytest.approx(
            pairwise_auc([r for r in scored_rows if r[0] == key]), abs=0.004
        )


@pytest.fixture(scope="module")
def series_rows():
    """Return four time series: dense, sparse with half-hour timestamps, single-row, and pre-1970."""
    rng = random.Random(4)
    offsets = {
        1: range(1500, 1900),
        2: sorted(half_hours / 2 for half_hours in rng.sample(range(3000), 90)),
        3: [5],
        4: range(-473_400, -473_300),
    }
    return [
        (key, hours_after_start(hour), rng.randrange(-20, 100))
        for key, hours in offsets.items()
        for hour in hours
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_skew_aware_join_matches_plain_join_regardless_of_broadcast_threshold(
    spark, how, broadcast_bytes
):
    skewed_df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(generate_skewed_keys(80))],
        "key STRING, id INT",
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("absent", 3), (None, 4)], "key STRING, fact INT"
    )
    joined_df = skew_aware_join(
        skewed_df, lookup_df, ["key"], how, broadcast_bytes, hot_keys=2
    )
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_strata_have_exact_sizes_regardless_of_search_depth(spark):
    df = spark.range(-5000, 25_003).selectExpr(
        "id AS record_id", "int(id % 7 = 0) AS label"
    )
    strata = stratify(df, "test", split_sizes)
    assert stratify(df.repartition(5), "test", split_sizes, fetch_rows=1) == strata
    counts = collect_by_key(
        df.groupBy("label", strata.part().alias("part")).agg(
            F.count("*"), avg("record_id")
        ),
        0,
        1,
    )
    assert [
        [counts[label, part][2] for part in range(3)] for label in (0, 1)
    ] == strata.sizes
    assert all(abs(row[3] - 10_000) < 1000 for row in counts.values())
