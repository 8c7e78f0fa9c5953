"""Detect comments and teasers from DOM structure on pages with uninformative class names.

Both are entries: sibling containers rendered from the same template, each with some text and a short
label such as an author or a linked title. Article sections start with plain headings instead.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby

from flowgauge.llm.markup import HEADING_TAGS, Page, TextNode

_LABEL_CHARACTERS = 80
_SENTENCE_ENDS = tuple(".!?…。！？")


def _is_heading(block: list[TextNode]) -> bool:
    return block[0].path.block_tag in HEADING_TAGS


def _is_label(block: list[TextNode]) -> bool:
    if _is_heading(block):
        return block[0].in_link
    text = "".join(node.text for node in block).strip()
    return len(text) <= _LABEL_CHARACTERS and not text.endswith(_SENTENCE_ENDS)


def _is_signature(block: list[TextNode]) -> bool:
    has_link_or_time = any(node.in_link or node.path.tag == "time" for node in block)
    return has_link_or_time and not _is_heading(block) and _is_label(block)


def _find_covered_blocks(
    block_ids: list[int], spans: Iterable[tuple[int, int]]
) -> set[int]:
    covered, max_stop = set(), 0
    for start, stop in sorted(spans):
        covered.update(block_ids[max(start, max_stop) : stop])
        max_stop = max(max_stop, stop)
    return covered


def find_entry_blocks(page: Page) -> tuple[set[int], set[int]]:
    """Return the block IDs of all entries, and of entries that start with a byline (a linked name or timestamp)."""
    non_blank_nodes = (node for node in page.nodes if not node.text.isspace())
    blocks = [
        list(block) for _, block in groupby(non_blank_nodes, lambda node: node.block)
    ]
    block_ids = [block[0].block for block in blocks]

    spans_by_template = defaultdict(list)
    for box in page.boxes:
        start, stop = bisect_left(block_ids, box.first_block), bisect_right(
            block_ids, box.last_block
        )
        if stop - start > 1:
            spans_by_template[
                box.holder, blocks[start][0].path.shape, blocks[stop - 1][0].path.shape
            ].append((start, stop))
    entries = [
        (start, stop)
        for spans in spans_by_template.values()
        if len(spans) > 1
        for start, stop in spans
        if _is_label(blocks[start])
        or (_is_label(blocks[stop - 1]) and not _is_heading(blocks[start]))
    ]
    return _find_covered_blocks(block_ids, entries), _find_covered_blocks(
        block_ids, (span for span in entries if _is_signature(blocks[span[0]]))
    )
