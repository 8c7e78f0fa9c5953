"""Main content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Article text is concentrated in a few tag paths with long, punctuated text, while menus and teasers use
paths with many short nodes. Each path's length and punctuation ratios are smoothed over neighboring
paths, so headings and inline emphasis inherit the ratios of the surrounding paragraphs. The two ratios
are combined into one score, and nodes on paths scoring close enough to the page's maximum are kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import dropwhile, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from flowgauge.llm.columns import null_to_empty
from flowgauge.llm.markup import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    TagPath,
    TextNode,
    parse_page,
)
from flowgauge.llm.page_entries import find_entry_blocks
from flowgauge.session import ship_package

THRESHOLD = 0.3

# Tags, and tokens in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead topbar footer foot
    contentinfo copyright sidebar side aside complementary widget related recommended teaser share sharing social
    cookie cookies consent gdpr notice alert banner popup modal dialog newsletter subscribe signup login search
    ad ads advert adverts advertisement advertising sponsor sponsored promo announcement disclaimer paywall
    trending""".split()
)
_COMMENT_NAMES = frozenset(
    "comment comments commentlist reply replies respond responses discussion".split()
)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")
_SEPARATORS = " \t\r\n|·•>/»"
_ROOT_TAGS = ("html", "body")
_LINK_DENSITY_THRESHOLD = 0.8
_MIN_TEXT_FRACTION = 0.2
# Smoothing decay across unnamed and named layout boundaries, and the weight of paths outside the article region.
_ACROSS_PLAIN = 0.5
_ACROSS_NAMED = 0.2
_OUTSIDE_REGION = 0.15


def _text_length_by_path(nodes: Iterable[TextNode]) -> Counter[TagPath]:
    lengths = Counter()
    for node in nodes:
        lengths[node.path] += len(node.text.strip())
    return lengths


def _sum_subtrees(paths: list[TagPath], counts: Counter[TagPath]) -> Counter[TagPath]:
    totals = counts.copy()
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _is_landmark(path: TagPath) -> bool:
    return path.tag in ("main", "article", "h1")


def _count_subtree_headlines(paths: list[TagPath]) -> Counter[TagPath]:
    return _sum_subtrees(paths, Counter(path for path in paths if path.tag == "h1"))


def _filter_boilerplate(
    paths: list[TagPath], lengths: Counter[TagPath]
) -> list[TagPath]:
    """Return the paths outside boilerplate elements such as menus, ads and comments.

    An element containing most of the text and all landmarks is kept as a page wrapper regardless of its
    name, unless it is a comment thread. A header containing an article's headline is kept with the article.
    """
    subtree_lengths = _sum_subtrees(paths, lengths)
    landmarks = _sum_subtrees(paths, Counter(filter(_is_landmark, paths)))
    in_landmark = {paths[0]: False}
    headlines = _count_subtree_headlines(paths)
    for path in paths[1:]:
        markers = (path.names & _BOILERPLATE_NAMES) | ({path.tag} & _BOILERPLATE_TAGS)
        is_article_header = (
            markers == {"header"} and landmarks[path] and in_landmark.get(path.parent)
        )
        is_page_wrapper = (
            2 * subtree_lengths[path] > subtree_lengths[paths[0]]
            and landmarks[path] == landmarks[paths[0]] > 0
        )
        is_comment_thread = path.names & _COMMENT_NAMES and not headlines[path]
        is_content = (
            not markers or is_article_header or is_page_wrapper
        ) and not is_comment_thread
        if path.parent in in_landmark and (
            is_content or path.tag in ("body", "main", "h1")
        ):
            in_landmark[path] = in_landmark[path.parent] or _is_landmark(path)
    return list(in_landmark)


def _find_headline_container(
    paths: list[TagPath], lengths: Counter[TagPath]
) -> list[TagPath]:
    """Return the smallest container with a headline and at least ``_MIN_TEXT_FRACTION`` of the text, if any."""
    subtree_lengths = _sum_subtrees(paths, lengths)
    headlines = _count_subtree_headlines(paths)
    containers = (
        path
        for path in reversed(paths)
        if headlines[path] and path.tag not in (*_ROOT_TAGS, "h1")
    )
    return sorted(
        (
            path
            for path in containers
            if subtree_lengths[path]
            >= _MIN_TEXT_FRACTION * subtree_lengths[paths[0]]
            > 0
        ),
        key=subtree_lengths.get,
    )[:1]


def _find_prose_container(
    paths: list[TagPath], lengths: Counter[TagPath], prose_lengths: Counter[TagPath]
) -> list[TagPath]:
    """Return the container of the same-shape blocks with the most prose, expanded to adjacent headings and lists."""
    containers = {}
    direct_lengths = Counter()
    shape_groups = defaultdict(Counter)
    for path in paths:
        containers[path] = path if path.tag in LAYOUT_TAGS else containers[path.parent]
        direct_lengths[containers[path]] += lengths[path]
        parent = containers[containers[path].parent or containers[path]]
        shape_groups[
            containers[path] if parent.tag in _ROOT_TAGS else parent, path.shape
        ][path] = prose_lengths[path]
    largest_group = max(shape_groups.values(), key=Counter.total)
    group_totals = _sum_subtrees(paths, largest_group)
    prose_totals = _sum_subtrees(paths, prose_lengths)
    ancestors = [
        path
        for path in reversed(paths)
        if path is containers[path] and group_totals[path] == largest_group.total() > 0
    ]
    selected = [path for path in ancestors if path.elements == 1][:1]
    for inner, outer in pairwise(
        dropwhile(lambda path: path not in selected, ancestors)
    ):
        if (
            prose_totals[outer] - prose_totals[inner] - direct_lengths[outer]
            > _MIN_TEXT_FRACTION * prose_totals[outer]
        ):
            break
        if direct_lengths[outer]:
            selected = [outer]
    return selected


def _find_article_region(
    paths: list[TagPath], lengths: Counter[TagPath], prose_lengths: Counter[TagPath]
) -> dict[TagPath, TagPath]:
    """Map each path in the likely article region to its topmost ancestor in that region.

    Try ``article`` elements, the headline's container, ``main``, then the container with the most
    prose. ``prose_lengths`` counts the text outside headings, comments and teasers.
    """
    subtree_totals = _sum_subtrees(
        paths, prose_lengths + Counter(path for path in paths if path.tag == "h1")
    )
    roots = set(
        [path for path in paths if path.tag == "article" and subtree_totals[path]]
        or _find_headline_container(paths, prose_lengths)
        or _find_headline_container(paths, lengths)
        or [path for path in paths if path.tag == "main"]
        or _find_prose_container(paths, lengths, prose_lengths)
    )
    region = {}
    for path in paths:
        if path.parent in region or path in roots:
            region[path] = region.get(path.parent, path)
    return region


def _smooth_ratios(
    paths: list[TagPath],
    ratios: Mapping[TagPath, float],
    region: Mapping[TagPath, TagPath],
) -> dict[TagPath, float]:
    """Propagate the maximum ratio between neighbors in the path tree, decaying it at layout boundaries."""

    def decay_factor(path: TagPath) -> float:
        if path.tag not in LAYOUT_TAGS or (
            path.parent in region and region[path].tag == "article"
        ):
            return 1.0
        return (
            _ACROSS_NAMED if path.names or region.get(path) is path else _ACROSS_PLAIN
        )

    smoothed = {
        path: ratios.get(path, 0) * (1 if path in region else _OUTSIDE_REGION)
        for path in paths
    }
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent],
            smoothed[path] * (1 if path.parent in region else decay_factor(path)),
        )
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * decay_factor(path))
    return smoothed


def _drop_link_blocks(nodes: list[TextNode]) -> list[TextNode]:
    """Drop blocks with high link density as navigation, except headlines and blocks whose path is mostly prose."""
    lengths = _text_length_by_path(nodes)
    content_nodes = []

    def is_nav_link(node: TextNode) -> bool:
        path, parent = node.path, node.path.parent
        return (
            node.in_link
            and "h1" not in (path.tag, parent.tag)
            and lengths[path] > lengths[parent]
        )

    for _, group in groupby(nodes, lambda node: node.block):
        block = list(group)
        link_length = sum(len(node.text.strip()) for node in filter(is_nav_link, block))
        if not link_length or link_length < _LINK_DENSITY_THRESHOLD * sum(
            len(node.text.strip(_SEPARATORS)) for node in block
        ):
            content_nodes += block
    return content_nodes


def _find_content_candidates(
    html: str,
) -> tuple[list[TagPath], list[TextNode], dict[TagPath, TagPath]]:
    """Return the candidate paths and nodes to score, and the article region.

    Entry blocks outside the region are excluded. Those inside it, such as the steps of a guide, are excluded
    only if they have a byline and the region has other prose, since a live blog consists of such entries.
    """
    page = parse_page(html)
    (entries, bylined_entries), nodes = find_entry_blocks(page), _drop_link_blocks(
        page.nodes
    )
    lengths = _text_length_by_path(nodes)
    prose_lengths = _text_length_by_path(
        node
        for node in nodes
        if node.block not in entries and node.path.block_tag not in HEADING_TAGS
    )
    paths = _filter_boilerplate(page.paths, lengths)
    region = _find_article_region(paths, lengths, prose_lengths)
    excluded_inside = (
        bylined_entries if any(prose_lengths[path] for path in region) else ()
    )
    excluded_outside = entries if region else ()
    return (
        paths,
        [
            node
            for node in nodes
            if node.block
            not in (excluded_inside if node.path in region else excluded_outside)
        ],
        region,
    )


def extract_article_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of paths scoring at least ``threshold`` times the maximum score, one block per line."""
    paths, nodes, region = _find_content_candidates(html)
    node_counts = Counter()
    lengths = _text_length_by_path(nodes)
    punctuation_counts = Counter(paths)
    for node in nodes:
        if text := node.text.strip():
            node_counts[node.path] += 1
            punctuation_counts[node.path] += len(_PUNCTUATION.findall(text))

    def compute_ratios(totals: Counter[TagPath]) -> dict[TagPath, float]:
        """Smooth the geometric mean of the total and per-node average, so one long notice can't outweigh an article."""
        return _smooth_ratios(
            paths,
            {path: totals[path] / math.sqrt(node_counts[path]) for path in node_counts},
            region,
        )

    text_ratios = compute_ratios(lengths)
    punctuation_ratios = compute_ratios(punctuation_counts)
    scores = {
        path: math.sqrt(text_ratios[path] * punctuation_ratios[path]) for path in paths
    }
    min_score = threshold * max(scores.values())
    content_nodes = (
        node for node in nodes if node.path in scores and scores[node.path] >= min_score
    )
    blocks = (
        "".join(node.text for node in block).split()
        for _, block in groupby(content_nodes, lambda node: node.block)
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def main_text_column(html: Column | str, threshold: float = THRESHOLD) -> Column:
    @arrow_udf("string")
    def extract_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article_text(page.as_py().decode(errors="replace"), threshold)
                for page in pages
            ],
            pa.string(),
        )

    return extract_texts(null_to_empty(html).cast("binary"))


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, html_col: str = "html"
) -> DataFrame:
    """Replace the HTML column with a ``text`` column containing the extracted article, without a shuffle.

    Null pages, empty pages and pages without an article produce an empty string. Unclosed tags are closed
    as in a browser, and ``<br>`` ends a block. Rows are processed independently. All other columns are
    preserved, except that an existing ``text`` column is overwritten.
    """
    ship_package(pages.sparkSession)
    extracted_df = pages.withColumn("text", main_text_column(html_col, threshold))
    return extracted_df if html_col == "text" else extracted_df.drop(html_col)
