"""Personal data (PII) detection by bootstrapped contextual extraction (Agichtein and Gravano, 2000).

Well-formed entities are the seeds. Every candidate identifier is an instance, and its surrounding
words form its patterns. Two steps alternate on the bipartite graph of patterns and instances: each
pattern is scored by the confidence of the instances it matches, and each instance takes the confidence
of its best trusted pattern. For example, "reach me at" is learned from the addresses that follow it and
then detects a username that no regex matches; that username may in turn support another pattern.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

from flowgauge.llm.columns import row_key, unique_column_name
from flowgauge.llm.entities import Span, find_valid_entities
from flowgauge.operators.joins import skew_aware_join
from flowgauge.session import materialize, ship_package

DISCOVERED_ENTITY_TYPE = "identifier"

_SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, kind: STRING>>"
_MENTIONS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, kind: STRING, instance: LONG, patterns: ARRAY<STRING>>>"
# An instance is a token, or a sequence of digit groups, that contains one of these characters.
_IDENTIFIER_HINT = r"[0-9@_]"
_TOKEN = re.compile(r"[+@]?\w++(?:(?:[.@+/:-]|(?<=[0-9]) (?=[0-9]))\w++)*+")
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_SHORTEST_INSTANCE = 6
_CONTEXT_CHARACTERS = 64
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class BootstrapSettings:
    """Iteration count and thresholds for pattern bootstrapping.

    A pattern is trusted if it reaches ``min_confidence`` and matches at least ``min_support`` distinct
    known instances. Its confidence is ``sum(confidence) / (count + 1)`` over all its distinct instances.
    """

    iterations: int = 3
    min_confidence: float = 0.75
    min_support: int = 5


def _extract_context_patterns(text: str, span: Span) -> list[str]:
    """Build patterns from the two and three tokens before a span, and from one token on each side.

    Each pattern must contain a word and no identifier hint characters.
    """
    before = _CONTEXT_TOKEN.findall(
        text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start].lower()
    )
    after = _CONTEXT_TOKEN.findall(
        text[span.end : span.end + _CONTEXT_CHARACTERS].lower()
    )
    contexts = [(before[-2:], []), (before[-3:], []), (before[-1:], after[:1])]
    return sorted(
        {
            " ".join([*left, "<*>", *right])
            for left, right in contexts
            if any(map(str.isalpha, left + right))
            and not re.search(_IDENTIFIER_HINT, "".join(left + right))
        }
    )


def _find_candidate_spans(text: str, seeds: list[Span]) -> Iterator[Span]:
    """Yield candidate identifiers that do not overlap a seed. Only text near a hint character is tokenized."""
    seed_starts = [seed.start for seed in seeds]
    max_seed_ends = [0, *accumulate((seed.end for seed in seeds), max)]
    hint_regex, pos = re.compile(_IDENTIFIER_HINT), 0
    while hint_match := hint_regex.search(text, pos):
        tokens = _TOKEN.finditer(
            text, max(pos, text.rfind(" ", pos, hint_match.start()))
        )
        token = next(
            (token for token in tokens if token.end() > hint_match.start()), None
        )
        if token is None:
            return
        pos = token.end()
        is_disjoint = (
            max_seed_ends[bisect_left(seed_starts, token.end())] <= token.start()
        )
        if (
            is_disjoint
            and len(token[0]) >= _SHORTEST_INSTANCE
            and hint_regex.search(token[0])
        ):
            yield Span(*token.span(), DISCOVERED_ENTITY_TYPE)


def _extract_mentions(text: str) -> list[tuple]:
    seeds = find_valid_entities(text)
    mentions = []
    for span in sorted(
        [*seeds, *_find_candidate_spans(text, seeds)], key=lambda span: span.start
    ):
        instance_hash = xxh64_intdigest(
            text[span.start : span.end].lower().encode(), _SPARK_HASH_SEED
        )
        mentions.append(
            (
                *span,
                instance_hash - (instance_hash >> 63 << 64),
                _extract_context_patterns(text, span),
            )
        )
    return mentions


def _extract_document_mentions(
    docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return ``key`` and ``mentions`` for each distinct row with a mention. Instances are stored only as hashes."""
    ship_package(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(_MENTIONS_SCHEMA))

    @arrow_udf(_MENTIONS_SCHEMA)
    def extract_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_mentions(text.as_py().decode(errors="replace"))
                for text in texts
            ],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for the filter on its result.
    mentions = extract_mentions_udf.asNondeterministic()(col(text_col).cast("binary"))
    candidates_df = docs.where(col(text_col).rlike(_IDENTIFIER_HINT))
    mentions_df = candidates_df.select(
        row_key(id_col, text_col).alias("key"), mentions.alias("mentions")
    )
    return materialize(mentions_df.where(size("mentions") > 0).distinct())


def _bootstrap(
    mentions_df: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the known instances, each with a ``confidence`` score."""
    edges_df = materialize(
        mentions_df.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    seed_instances_df = mentions_df.where(col("kind") != DISCOVERED_ENTITY_TYPE).select(
        "instance"
    )
    if seeds is not None:
        seed_instances_df = seed_instances_df.union(
            seeds.select(xxhash64(lower(seeds[0].cast("string"))))
        )
    known_df = seed_instances_df = materialize(
        seed_instances_df.distinct().withColumn("confidence", lit(1.0))
    )

    for _ in range(settings.iterations):
        # Sum as decimals so the result does not depend on row order.
        confidence = F.sum(col("confidence").cast("decimal(20,9)")).cast("double") / (
            count("*") + 1
        )
        pattern_scores = edges_df.join(known_df, "instance", "left").groupBy("pattern")
        pattern_scores = pattern_scores.agg(
            confidence.alias("confidence"), count("confidence").alias("support")
        )
        trusted_df = pattern_scores.where(
            f"confidence >= {settings.min_confidence} AND support >= {settings.min_support}"
        )
        matched_df = (
            skew_aware_join(edges_df, trusted_df, ["pattern"])
            .select("instance", "confidence")
            .unionByName(seed_instances_df)
        )
        known_df = materialize(
            matched_df.groupBy("instance").agg(F.max("confidence").alias("confidence"))
        )
    return trusted_df, known_df


def learn_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the trusted patterns used by ``find_personal_data``, with their ``confidence`` and ``support``."""
    return _bootstrap(
        _extract_document_mentions(docs, id_col, text_col).select(inline("mentions")),
        seeds,
        settings,
    )[0]


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add a column of ``(start, end, kind)`` spans, sorted by start, for well-formed and discovered entities.

    The first column of ``seeds`` may list additional known identifiers. Discovered spans have the kind
    ``identifier`` and never overlap another span. Null or empty text has no spans. IDs may be null or
    duplicated, and duplicate texts do not increase a pattern's support. All columns are preserved,
    except that an existing ``spans_col`` is replaced.
    """
    mentions_df = (
        _extract_document_mentions(docs, id_col, text_col)
        .select("key", posexplode("mentions"))
        .select("key", "pos", "col.*")
    )
    _, known_df = _bootstrap(mentions_df, seeds, settings)
    discovered_df = skew_aware_join(
        mentions_df.where(col("kind") == DISCOVERED_ENTITY_TYPE),
        known_df,
        ["instance"],
        "left_semi",
    )
    accepted_df = mentions_df.where(col("kind") != DISCOVERED_ENTITY_TYPE).unionByName(
        discovered_df
    )
    sorted_spans = sort_array(
        collect_list(struct("pos", struct("start", "end", "kind").alias("span")))
    )["span"]

    key_col = unique_column_name(docs, "key")
    temp_spans_col = unique_column_name(docs, "found")
    spans_df = accepted_df.groupBy(col("key").alias(key_col)).agg(
        sorted_spans.alias(temp_spans_col)
    )
    joined_df = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        materialize(spans_df).hint("shuffle_hash"), key_col, "left"
    )
    return joined_df.withColumn(
        spans_col, coalesce(temp_spans_col, array().cast(_SPANS_SCHEMA))
    ).drop(key_col, temp_spans_col)


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders, repeating until no well-formed entity remains.

    Masking can expose another entity, such as a card number that directly follows a phone number.
    """
    while spans:
        parts, pos = [], 0
        for start, end, kind in spans:
            if start >= pos:
                parts += [text[pos:start], f"[{kind.upper()}]"]
            pos = max(pos, end)
        text = "".join([*parts, text[pos:]])
        spans = find_valid_entities(text)
    return text


def _redact_column(text: Column, spans: Column) -> Column:
    @arrow_udf("string")
    def mask_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(
            texts.to_pylist(),
            ([Span(**span) for span in spans] for spans in span_lists.to_pylist()),
        )
        return pa.array(
            [
                text and _mask_spans(text.decode(errors="replace"), spans)
                for text, spans in rows
            ],
            pa.string(),
        )

    return coalesce(
        mask_spans_udf(when(size(spans) > 0, text.cast("binary")), spans), text
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged, and no well-formed entity remains. All rows and columns are
    preserved. Text without spans, including null, is unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    annotated_df = find_personal_data(
        docs, seeds, settings, id_col, text_col, spans_col
    )
    return annotated_df.withColumn(
        text_col, _redact_column(col(text_col), col(spans_col))
    ).drop(spans_col)
