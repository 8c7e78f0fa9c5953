"""Column expressions for decoding, searching and splitting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_extract,
    replace,
    split,
    try_validate_utf8,
)

_NON_WORD_CHAR = r"[^\p{L}\p{N}_]"
_NON_WHITESPACE = r"\P{IsWhite_Space}"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(content.cast("string"))


def has_whole_word(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches with no adjacent Unicode letter, digit or underscore."""
    # Prefilter with the plain pattern, which is several times cheaper and rules out most rows.
    return text.rlike(pattern) & text.rlike(
        rf"(?:\A|{_NON_WORD_CHAR})(?:{pattern})(?:{_NON_WORD_CHAR}|\z)"
    )


def count_newlines(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF, CRLF or CR line endings."""
    return split(text, r"\r\n?|\n")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return regexp_extract(text, f"(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?", 0)
