"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flowgauge.sources.tables import create_small_dataframe

# Column names that the operators also use, added to test inputs to detect collisions.
COLLIDING_COLUMNS = (
    *(
        "key",
        "KEY_",
        "node",
        "found",
        "spans",
        "copies",
        "size",
        "words",
        "places",
        "count",
        "counts",
        "kept",
    ),
    *(
        "score",
        "length",
        "piece",
        "first",
        "minimum",
        "matches",
        "vector",
        "digest",
        "before",
        "id",
        "draw",
    ),
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    """Create a three-partition DataFrame from the rows, adding extra columns that each hold their own name."""
    columns = StructType.fromDDL(schema).names
    df = create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )
    return df.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS if name not in columns}
    ).repartition(3)


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = (
        "ba",
        "ke",
        "li",
        "mo",
        "nu",
        "ra",
        "se",
        "ti",
        "vo",
        "wen",
        "dor",
        "pla",
    )
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int = 80) -> str:
    """Generate synthetic text in which every fifth word is a stop word and every twelfth ends a sentence."""
    rng = random.Random(seed)
    words = generate_words(rng, word_count)
    words[2::5] = rng.choices(["the", "of", "and", "with"], k=len(words[2::5]))
    words[11::12] = [f"{word}." for word in words[11::12]]
    return " ".join(words)


def min_node_by_component(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_extra_columns_intact(result_df: DataFrame, source_df: DataFrame) -> None:
    assert result_df.dtypes == source_df.dtypes
    assert {tuple(row) for row in result_df.select(*COLLIDING_COLUMNS).collect()} == {
        COLLIDING_COLUMNS
    }
