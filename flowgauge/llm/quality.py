"""Quality rules: a table of thresholds, compiled into one projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from flowgauge.llm.columns import WORD_PATTERN, let, null_to_empty, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE = r"\A\s*+[-*•‣◦]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+\z"
_NGRAM_SIZE = 3

# The commonest function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    de la que el en y los se del las un por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """Bounds, ends included, on one of ``COUNTS``, or on its ratio to the count named by ``per``.

    A ratio to a count of zero is undefined, and passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per} - {*COUNT_COLUMNS, None}:
            raise ValueError(
                f"Rule {self.name} names unknown counts: {', '.join(sorted(unknown))}"
            )
        if self.at_least is None and self.at_most is None:
            raise ValueError(f"Rule {self.name} sets no bound.")

    def broken_by(self, counts: Column | Mapping[str, Column]) -> Column:
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return coalesce(
            (value < lit(self.at_least)) | (value > lit(self.at_most)), lit(False)
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.35),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _repeated_ngram_coverage(windows: Column) -> Column:
    """Sorting puts equal windows side by side; each repeated one adds the words that the one before left over."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                get(ordered, at - 1)["window"], get(ordered, at + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, at: least(lit(_NGRAM_SIZE), start - get(starts, at - 1)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    placed = transform(
        windows, lambda window, at: struct(window.alias("window"), at.alias("start"))
    )
    return let(let(sort_array(placed), repeated_starts), covered)


def _count_repeated_words(words: Column) -> Column:
    openers = F.slice(words, 1, greatest(size(words) - _NGRAM_SIZE + 1, lit(0)))
    return let(
        transform(
            openers,
            lambda _, at: concat_ws(
                " ", *(words[at + step] for step in range(_NGRAM_SIZE))
            ),
        ),
        lambda windows: when(
            size(array_distinct(windows)) == size(windows), 0
        ).otherwise(_repeated_ngram_coverage(windows)),
    )


def text_counts(text: Column | str, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """A struct of all ``COUNTS`` of the whole text, each zero for a null or empty one.

    Lines are split at line feeds and count only if they hold a word. ``n_repeat_words`` counts the
    words of three-word windows that occur more than once. A stop word counts in lower case or capitalized.
    """
    text = null_to_empty(text)
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    filled_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(filled_lines, lambda lines: counted(words, lines)),
    )


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    names = array(*(when(rule.broken_by(counts), rule.name) for rule in rules))
    return array_compact(names.cast("array<string>"))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Give every row its ``doc_id``, ``COUNTS``, ``broken_rules`` and ``kept``, without a shuffle.

    Rows are judged one by one, so null or repeated ids and repeated rows pass through. A null or
    empty text has no words. Other columns are ignored.
    """
    measured = docs.select(
        col(id_col).alias("doc_id"), text_counts(text_col, stop_words).alias("counts")
    )
    judged = measured.select(
        "doc_id", "counts.*", _failed_rules(col("counts"), rules).alias("broken_rules")
    )
    return judged.withColumn("kept", size("broken_rules") == 0)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with all their columns."""
    return docs.filter(
        let(
            text_counts(text_col, stop_words),
            lambda counts: size(_failed_rules(counts, rules)) == 0,
        )
    )
