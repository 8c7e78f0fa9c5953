"""License detection using the Dice coefficient of word bigrams.

A license may be a whole file, a multi-line header or a single sentence within a page, so every
contiguous span of sentences and lines is a candidate passage. Dice is ``2 * overlap / (a + b)`` for sets of
``a`` and ``b`` bigrams. It can reach a threshold ``t`` only if each size is at least ``t / (2 - t)``
times the other. This size filter prunes most templates for a passage and stops passage expansion early.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, col, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flowgauge.llm.columns import null_to_empty
from flowgauge.llm.license_templates import TEMPLATES
from flowgauge.session import ship_package

MIN_DICE = 0.8

_MATCHES_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, license: STRING, dice: DOUBLE>>"
_WORD = re.compile(r"[^\W_]+")
_SEGMENT = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_SPELLING_VARIANTS = {
    "licenc": "licens",
    "https": "http",
    " & ": " and ",
    "released": "licensed",
    "distributed": "licensed",
}
# Common prefixes of one-line notices. These are shortened so they don't outweigh the license name.
_OPENING = re.compile(
    r"this \w+ is licensed under(?: the terms of)?|licensed under the terms of"
)
# Stop extending a repetitive passage once more than this many consecutive segments add no new bigrams.
_MAX_UNMATCHED_SEGMENTS = 3
_TOLERANCE = 1e-9

Bigram = tuple[str, str]


class Template(NamedTuple):
    size: int
    license: str
    bigrams: frozenset[Bigram]


class Match(NamedTuple):
    start: int
    end: int
    license: str
    dice: float


def normalize_words(text: str) -> list[str]:
    """Tokenize into lowercase NFKC words, normalizing spellings and notice prefixes and dropping punctuation."""
    text = unicodedata.normalize("NFKC", text).lower()
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = text.replace(variant, canonical)
    return _WORD.findall(_OPENING.sub("licensed under", text))


class LicenseMatcher:
    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        min_dice: float = MIN_DICE,
    ) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError(
                "The least Dice coefficient must be above 0 and at most 1."
            )
        self.min_dice = min_dice
        self.size_ratio = min_dice / (2 - min_dice) - _TOLERANCE
        self.holders: dict[Bigram, list[Template]] = defaultdict(list)
        for license_id, text in templates:
            bigrams = frozenset(pairwise(normalize_words(text)))
            for bigram in bigrams:
                self.holders[bigram].append(Template(len(bigrams), license_id, bigrams))

    def _possible(self, text: str) -> list[Template]:
        """Return the templates that share enough bigrams with the full text to allow a match, sorted by size."""
        shared_bigrams = self.holders.keys() & pairwise(normalize_words(text))
        overlaps = Counter(
            chain.from_iterable(self.holders[bigram] for bigram in shared_bigrams)
        )
        candidates = (
            template
            for template, overlap in overlaps.items()
            if overlap >= self.size_ratio * template.size
        )
        return sorted(candidates, key=lambda template: template.size)

    def _passages(
        self, text: str, templates: list[Template]
    ) -> Iterator[tuple[int, Match]]:
        """Yield ``(shared bigram count, match)`` for matching passages whose first segment has a template word."""
        sizes = [template.size for template in templates]
        vocabulary = {
            word
            for template in templates
            for bigram in template.bigrams
            for word in bigram
        }
        segments = [
            (segment, words)
            for segment in _SEGMENT.finditer(text)
            if (words := normalize_words(segment[0]))
        ]
        for start_index, (start_segment, words) in enumerate(segments):
            if vocabulary.isdisjoint(words):
                continue
            bigrams = set()
            last_word = []
            redundant_segments = 0
            for end_segment, words in map(
                segments.__getitem__, range(start_index, len(segments))
            ):
                previous_size = len(bigrams)
                bigrams.update(pairwise(last_word + words))
                redundant_segments = (
                    redundant_segments + 1
                    if (size := len(bigrams)) == previous_size
                    else 0
                )
                if (
                    size * self.size_ratio > sizes[-1]
                    or redundant_segments > _MAX_UNMATCHED_SEGMENTS
                ):
                    break
                last_word = words[-1:]
                end = end_segment.start() + len(end_segment[0].rstrip())
                size_range = slice(
                    bisect_left(sizes, size * self.size_ratio),
                    bisect_right(sizes, size / self.size_ratio),
                )
                for template in templates[size_range]:
                    overlap = len(bigrams & template.bigrams)
                    if (dice := 2 * overlap / (size + template.size)) >= self.min_dice:
                        yield overlap, Match(
                            start_segment.start(), end, template.license, dice
                        )

    def matches(self, text: str) -> list[Match]:
        """Return non-overlapping matches, sorted by start offset.

        Prefer more shared bigrams and higher similarity. Break ties by position, then by license name.
        """
        if not (templates := self._possible(text)):
            return []
        ranked = sorted(
            self._passages(text, templates),
            key=lambda item: (-item[0] * item[1].dice ** 2, item[1]),
        )
        selected: list[Match] = []
        for _, match in ranked:
            index = bisect_left(selected, (match.end,))
            if not index or selected[index - 1].end <= match.start:
                selected.insert(index, match)
        return selected


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each document's full text against ``(license, text)`` templates, without a shuffle.

    Each output row has ``doc_id``, the sorted ``licenses`` detected, and ``matches`` with ``start`` and
    ``end`` (code point offsets, end exclusive), ``license`` and ``dice``. Both arrays are empty for null or
    empty text. Rows are scanned independently, so IDs may be null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    matcher = spark.sparkContext.broadcast(LicenseMatcher(templates, min_dice))
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    @arrow_udf(_MATCHES_SCHEMA)
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matcher.value.matches(text.as_py().decode(errors="replace"))
                for text in texts
            ],
            arrow_type,
        )

    matches_df = docs.select(
        col(id_col).alias("doc_id"),
        find_matches(null_to_empty(text_col).cast("binary")).alias("matches"),
    )
    return matches_df.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
