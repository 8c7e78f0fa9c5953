"""Pattern-based PII detection for email and IP addresses, card numbers and phone numbers.

Each search is linear in the text length, even on megabyte-long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

ENTITY_TYPES = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])")


class Span(NamedTuple):
    """An entity's code point range, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_card_number(text: str) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain and scan backwards for its local part, rather than attempting a match at every character."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span(start, domain.end(), "email")
            min_start = domain.end()
        else:
            min_start = domain.start()


def find_valid_entities(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each entity type that pass validation.

    Spans are sorted by start offset, with ties in ``ENTITY_TYPES`` order.
    """
    detectors = (
        ("ip", _IP, lambda candidate: all(map(_OCTET.fullmatch, candidate.split(".")))),
        ("card", _CARD, _is_valid_card_number),
        ("phone", _PHONE, lambda candidate: 9 <= len(_extract_digits(candidate)) <= 15),
    )
    spans = list(_find_emails(text))
    for entity_type, pattern, is_valid in detectors:
        spans += [
            Span(*match.span(), entity_type)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)
