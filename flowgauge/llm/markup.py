"""Parse possibly malformed HTML into text nodes annotated with their tag path and block index."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video select textarea button".split()
)
LAYOUT_TAGS = frozenset(
    "html body main article section div aside nav header footer form dialog".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = LAYOUT_TAGS.union(
    HEADING_TAGS,
    """p hgroup ul ol menu li dl dt dd blockquote pre address figure figcaption details summary
    table caption thead tbody tfoot tr td th fieldset legend center br hr""".split(),
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, set()),
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A root-to-element path, shared by elements with the same tags and class, id and role tokens.

    Unnamed layout elements can only be distinguished by position, so each gets its own path.
    ``shape`` is a position-independent ID for the path to the enclosing block, whose tag is ``block_tag``.
    """

    parent: TagPath | None
    tag: str
    names: frozenset[str] = frozenset()
    unseen: bool = False
    block_tag: str = "html"
    shape: int = 0
    elements: int = 0


class TextNode(NamedTuple):
    text: str
    path: TagPath
    block: int
    in_link: bool


class Container(NamedTuple):
    """A layout element or list item, with its parent element's index and the range of blocks it spans."""

    holder: int
    first_block: int
    last_block: int


class Page(NamedTuple):
    """A parsed page: tag paths (parents first), visible text nodes in document order, and containers."""

    paths: list[TagPath]
    nodes: list[TextNode]
    boxes: list[Container]


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [TagPath(None, "html")]
        self.paths: dict[tuple, TagPath] = {(): self.open[0]}
        self.nodes: list[TextNode] = []
        self.open_tags: Counter[str] = Counter()
        self.shapes: dict[tuple, int] = {}
        self.boxes: list[Container] = []
        # (element index, first block index) for each open element.
        self.openings = [(0, 0)]
        self.block = self.elements = 0

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            path, (_, first_block) = self.open.pop(), self.openings.pop()
            self.open_tags[path.tag] -= 1
            if (path.tag in LAYOUT_TAGS or path.tag == "li") and not path.unseen:
                self.boxes.append(
                    Container(self.openings[-1][0], first_block, self.block)
                )

    def _close(
        self, tags: set[str], boundary_tags: set[str] | frozenset[str] = frozenset()
    ) -> None:
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.close_from(depth)
                return
            if self.open[depth].tag in boundary_tags:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.block += tag in _BLOCK_TAGS and not self.open[-1].unseen
        if tag in _VOID_TAGS or tag in ("html", "head"):
            return
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _SKIPPED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

        attr_map = {name: value or "" for name, value in attrs}
        parent = self.open[-1]
        raw_names = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
        names = frozenset(map(str.lower, _NAME_PARTS.findall(raw_names)))
        is_hidden = (
            "hidden" in attr_map
            or attr_map.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        path_fields = (
            parent,
            tag,
            names,
            parent.unseen or tag in _SKIPPED_TAGS or bool(is_hidden),
        )
        css_class = attr_map.get("class", "") if tag in LAYOUT_TAGS else ""
        path_key = (
            *path_fields,
            self.block if tag in LAYOUT_TAGS and not names else css_class,
        )
        if path_key not in self.paths:
            block_fields = parent.block_tag, parent.shape
            if tag in _BLOCK_TAGS:
                block_fields = tag, self.shapes.setdefault(
                    (parent.shape, tag, css_class), len(self.shapes) + 1
                )
            self.paths[path_key] = TagPath(*path_fields, *block_fields)
        self.paths[path_key].elements += 1
        self.elements += 1
        self.open.append(self.paths[path_key])
        self.openings.append((self.elements, self.block))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(
            {tag},
            frozenset() if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS else LAYOUT_TAGS,
        )
        self.block += tag in _BLOCK_TAGS and not self.open[-1].unseen

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.nodes.append(
                TextNode(data, self.open[-1], self.block, self.open_tags["a"] > 0)
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard library parser may raise on it."""
        return self.parse_bogus_comment(i)


def parse_page(html: str) -> Page:
    """Parse a full HTML page and decode its character references."""
    parser = _PageParser()
    # Truncate long numeric references: they aren't valid code points and can exceed Python's int conversion limit.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    parser.close_from(1)
    return Page(list(parser.paths.values()), parser.nodes, parser.boxes)
